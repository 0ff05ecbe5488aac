"""File validation, merge and export queries. Landed files and extracts are read as line tables."""

from pyspark.sql import DataFrame, SparkSession

from countinghouse.operators import deliveries
from countinghouse.plans import merging
from countinghouse.schemas import CARDS, LEDGER, LOANS
from countinghouse.sources.bank import Bank, read_table
from countinghouse.sources.csv_files import export_csv, read_csv
from countinghouse.sources.landing import LANDED_LINES_SCHEMA, LINES_SCHEMA
from countinghouse.sources.warehouse import Warehouse


def stage_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the rejected staged lines with their reject reason, without loading any data."""
    lines = read_table(spark, data_dir, "stage_line", LANDED_LINES_SCHEMA)
    return Warehouse(spark, warehouse_dir).store(
        "stage_rejects", deliveries.find_rejects(lines)
    )


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and previously delivered rows per landed ledger file."""
    lines = read_table(spark, data_dir, "stage_line", LANDED_LINES_SCHEMA)
    return deliveries.late_delivery_report(lines, Bank(spark, data_dir).ledger)


def card_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the card extract into the cards table, which is seeded with deduplicated base rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.table(CARDS.name).seed(Bank(spark, data_dir).cards)
    return merging.upsert_cards(
        warehouse, read_table(spark, data_dir, "card_extract", LINES_SCHEMA)
    )


def loan_status_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the loan extract into the loans table and report status transitions."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.table(LOANS.name).seed(Bank(spark, data_dir).loans)
    return merging.merge_loans(
        warehouse, read_table(spark, data_dir, "loan_extract", LINES_SCHEMA)
    )


def csv_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the ledger as load-ready CSV and read the exported files back."""
    target = Warehouse(spark, warehouse_dir).table(f"{LEDGER.name}_export")
    return read_csv(
        spark, export_csv(Bank(spark, data_dir).ledger, target), LEDGER.schema
    )
