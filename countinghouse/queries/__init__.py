"""Ready-to-run queries over a directory of tables.

Each query takes a SparkSession and `data_dir` (a warehouse or a directory of `<table>.parquet`
files) and returns a DataFrame. Queries that write tables also accept `warehouse_dir`, which
defaults to a new directory under `spark.checkpoint.dir`.
"""
