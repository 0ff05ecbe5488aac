"""I/O for landed text files, CSV exports, warehouse tables and scratch storage."""
