"""Run load, merge, ingest and refresh on one database, capturing control metrics after each step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.concurrency import map_concurrently, run_concurrently
from countinghouse.functions.dates import in_year_range
from countinghouse.operators.joins import union_by_name
from countinghouse.plans import loading, merging
from countinghouse.plans.kpis import CONTROL_COLUMNS
from countinghouse.plans.refresh import rebuild_derived_tables
from countinghouse.schemas import BASE_TABLES, CLEAN_CLIENTS, CLEAN_LEDGER, LEDGER
from countinghouse.sources.bank import Bank
from countinghouse.sources.catalog import qualified_name
from countinghouse.sources.landing import read_lines, require_root
from countinghouse.sources.scratch import materialize
from countinghouse.sources.warehouse import Warehouse

TABLES = (
    *(table.name for table in BASE_TABLES),
    CLEAN_CLIENTS,
    CLEAN_LEDGER,
    *CONTROL_COLUMNS,
)


def run_live_database(
    warehouse: Warehouse,
    database: str,
    data_dir: str,
    card_folder: str,
    loan_folder: str,
    landing_root: str,
    year: int = 2017,
) -> DataFrame:
    """Run the four steps and return a `query_control_metrics` snapshot taken after each `step`.

    `load` initializes the base tables from `data_dir` and builds the derived ones. `merge` applies
    the raw extracts, and `ingest` appends the landed files. Only `refresh` rebuilds the derived
    tables. Invalid lines are quarantined, and every table remains readable if a step fails.
    """
    spark = warehouse.spark
    bank = Bank(warehouse.spark, data_dir)
    for folder in (data_dir, card_folder, loan_folder, landing_root):
        require_root(spark, folder)

    def run_initial_load() -> None:
        sources = {table.name: bank.read(table) for table in BASE_TABLES}
        map_concurrently(
            spark, lambda name: warehouse.table(name).start_over(sources[name]), sources
        )
        warehouse.publish_as(database)
        rebuild_derived_tables(warehouse)

    def merge_extracts() -> None:
        run_concurrently(
            spark,
            lambda: merging.upsert_cards(warehouse, read_lines(spark, card_folder)),
            lambda: merging.merge_loans(warehouse, read_lines(spark, loan_folder)),
        )

    steps = {
        "load": run_initial_load,
        "merge": merge_extracts,
        "ingest": lambda: loading.load_new_files(warehouse, landing_root),
        "refresh": lambda: rebuild_derived_tables(warehouse),
    }
    snapshots = []
    for name, step in steps.items():
        step()
        metrics = query_control_metrics(spark, database, year).select(
            F.lit(name).alias("step"), "*"
        )
        snapshots.append(materialize(metrics, "control-figures"))
    return union_by_name(snapshots)


def query_control_metrics(spark: SparkSession, database: str, year: int) -> DataFrame:
    """Query catalog tables for row counts, KPI control totals and null ledger banks in `year`."""

    def compute_table_metrics(name: str) -> DataFrame:
        control_total = null_bank_count = F.lit(None)
        if name in CONTROL_COLUMNS:
            control_total = F.sum(F.col(CONTROL_COLUMNS[name]).cast("decimal(38,4)"))
        if name in (LEDGER.name, CLEAN_LEDGER):
            null_bank_count = F.count_if(
                F.col("bank").isNull() & in_year_range("date", year, year)
            )
        return spark.table(qualified_name(database, name)).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            control_total.cast("decimal(38,4)").alias("control_total"),
            null_bank_count.cast("long").alias("null_bank_count"),
        )

    return union_by_name(map_concurrently(spark, compute_table_metrics, TABLES))
