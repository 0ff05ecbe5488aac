"""Convert the source system's raw extracts into load-ready CSV."""

from pyspark.sql import DataFrame

from countinghouse.operators import extracts
from countinghouse.schemas import CARDS, DISTRICTS, LOANS, BaseTable
from countinghouse.sources.csv_files import export_csv, read_csv
from countinghouse.sources.delimited import get_accepted_lines, get_rejected_lines
from countinghouse.sources.scratch import materialize
from countinghouse.sources.warehouse import Table, Warehouse

PARSERS = {
    CARDS: extracts.parse_cards,
    LOANS: extracts.parse_loans,
    DISTRICTS: extracts.parse_districts,
}


def prepared_files_table(warehouse: Warehouse, table: BaseTable) -> Table:
    return warehouse.table(f"{table.name}_prepared")


def extract_rejects_table(warehouse: Warehouse, table: BaseTable) -> Table:
    return warehouse.table(f"{table.name}_extract_rejects")


def prepare_extract(
    warehouse: Warehouse, lines: DataFrame, table: BaseTable
) -> DataFrame:
    """Write valid lines as CSV for `table` and quarantine the rest with their source file path.

    A rerun overwrites both outputs. Returns the rows read back from the written CSV files.
    """
    parsed = materialize(PARSERS[table](lines), "extract")
    extract_rejects_table(warehouse, table).replace(get_rejected_lines(parsed))
    valid_rows = get_accepted_lines(parsed).select(table.columns)
    output_dir = export_csv(valid_rows, prepared_files_table(warehouse, table))
    return read_csv(
        warehouse.spark, output_dir, table.schema, extracts.EXTRACT_NULL_VALUES
    )
