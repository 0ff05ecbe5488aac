"""Load the base tables from the landing folders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.concurrency import map_concurrently
from countinghouse.functions.aggregates import total
from countinghouse.operators.joins import union_by_name, filter_not_null
from countinghouse.schemas import BASE_TABLES, LEDGER, BaseTable
from countinghouse.sources.bank import Bank
from countinghouse.sources.delimited import REJECTS_SCHEMA
from countinghouse.sources.landing import list_files, list_hidden_files, require_root
from countinghouse.sources.warehouse import Warehouse
from countinghouse.streaming.feeds import (
    quarantine_table,
    start_feed,
    start_feeds,
    schema_with_source_file,
)
from countinghouse.streaming.runner import await_all_streams


def create_base_tables(warehouse: Warehouse) -> None:
    """Create eight empty, typed base tables and their quarantine tables, replacing existing ones."""

    def create_table(table: BaseTable) -> None:
        quarantine_table(warehouse, table.name).create(REJECTS_SCHEMA)
        warehouse.table(table.name).create(schema_with_source_file(table))

    map_concurrently(warehouse.spark, create_table, BASE_TABLES)


def import_base_tables(warehouse: Warehouse, bank: Bank) -> None:
    """Seed any base tables missing from the warehouse with the data in `bank`."""
    map_concurrently(
        warehouse.spark,
        lambda table: warehouse.table(table.name).seed(bank.read(table)),
        BASE_TABLES,
    )


def copy_into(warehouse: Warehouse, landing_root: str, table: BaseTable) -> DataFrame:
    """Append the files for `table` that have not been loaded yet, and return the full table."""
    await_all_streams(start_feed(warehouse, landing_root, table))
    return warehouse.table(table.name).read(table.schema)


def load_ledger_incrementally(warehouse: Warehouse, landing_root: str) -> DataFrame:
    """Load ledger files that landed since the last run and return one row of control metrics."""
    ledger_table = warehouse.table(LEDGER.name)
    initial_row_count = (
        ledger_table.read(LEDGER.schema).count() if ledger_table.exists() else 0
    )
    return copy_into(warehouse, landing_root, LEDGER).agg(
        (F.count("*") - initial_row_count).alias("rows_added"),
        F.count("*").alias("table_rows"),
        total("amount").alias("amount_total"),
    )


def load_new_files(warehouse: Warehouse, landing_root: str) -> None:
    """Append all files that have not been loaded yet, blocking until every stream finishes."""
    await_all_streams(*start_feeds(warehouse, landing_root).values())


def load_base_tables(
    warehouse: Warehouse, landing_root: str, database: str
) -> DataFrame:
    """Run a full load from the landing folders and return the `summarize_load` result.

    Once published, `database` exposes every warehouse table and reflects all subsequent writes.
    """
    require_root(warehouse.spark, landing_root)
    create_base_tables(warehouse)
    load_new_files(warehouse, landing_root)
    warehouse.publish_as(database)
    return summarize_load(warehouse, landing_root)


def summarize_load(warehouse: Warehouse, landing_root: str) -> DataFrame:
    """Count landed files, stored rows, rejected lines and null values for each base table."""
    folder_to_table = {table.landing_folder: table.name for table in BASE_TABLES}
    metric_dfs = [
        list_files(warehouse.spark, landing_root)
        .filter(F.col("folder").isin(*folder_to_table))
        .select(F.col("folder").alias("table_name"), F.lit(1).alias("file_count"))
        .replace(folder_to_table, subset="table_name")
    ]
    for table in BASE_TABLES:
        name_col = F.lit(table.name).alias("table_name")
        null_count = F.count("*") * len(table.columns) - sum(
            map(F.count, table.columns)
        )
        df = warehouse.table(table.name).read(table.schema)
        metric_dfs.append(
            df.agg(
                name_col,
                F.count("*").alias("row_count"),
                null_count.alias("null_count"),
            )
        )
        quarantine = quarantine_table(warehouse, table.name)
        if quarantine.exists():
            metric_dfs.append(
                quarantine.read(REJECTS_SCHEMA).select(
                    name_col, F.lit(1).alias("rejected_count")
                )
            )
    count_columns = ("file_count", "row_count", "rejected_count", "null_count")
    return (
        union_by_name(metric_dfs)
        .groupBy("table_name")
        .agg(*(total(column).alias(column) for column in count_columns))
    )


def audit_hidden_files(warehouse: Warehouse, landing_root: str) -> DataFrame:
    """Return the `file_path` of each hidden file not yet quarantined for any base table.

    Feeds only check for hidden files at startup. This audit is read-only and can run alongside them.
    """
    require_root(warehouse.spark, landing_root)
    hidden_files = list_hidden_files(warehouse.spark, landing_root)
    if hidden_files is None:
        return warehouse.spark.createDataFrame([], "file_path string")
    for table in BASE_TABLES:
        quarantine = quarantine_table(warehouse, table.name)
        if quarantine.exists():
            quarantined_files = quarantine.read(REJECTS_SCHEMA).filter(
                F.col("reason") == "hidden"
            )
            hidden_files = hidden_files.join(
                quarantined_files, "file_path", "left_anti"
            )
    return hidden_files.select("file_path")


def summarize_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return the row count and key range for each source file with rows in a base table."""
    keys = union_by_name(
        warehouse.table(table.name)
        .read(schema_with_source_file(table))
        .select(
            "file_path",
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("id"),
        )
        for table in BASE_TABLES
    )
    return (
        filter_not_null(keys, "file_path")
        .groupBy("file_path", "table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
