SELECT file_path, line_no, table_name, reason, line_text FROM $landed_lines WHERE reason IS NOT NULL
