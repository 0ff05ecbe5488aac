"""Builders for small test DataFrames and files. Rows are dicts, and omitted columns are null."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DateType, DecimalType, StructType

from countinghouse.schemas import BASE_TABLES, CAMPAIGN, LEDGER
from countinghouse.sources.landing import LANDED_LINES_SCHEMA, LINES_SCHEMA

SCHEMAS = {table.name: table.schema for table in BASE_TABLES} | {
    "campaign_offer": CAMPAIGN,
    "stage_line": LANDED_LINES_SCHEMA,
    "card_extract": LINES_SCHEMA,
    "loan_extract": LINES_SCHEMA,
    "district_extract": LINES_SCHEMA,
}


def make_df(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_ledger_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a ledger DataFrame. Rows default to account 1 and sequential transaction IDs."""
    rows_with_defaults = (
        {"trans_id": trans_id, "account_id": 1} | row
        for trans_id, row in enumerate(rows, 1)
    )
    return make_df(spark, LEDGER.schema, *rows_with_defaults)


def make_lines_df(
    spark: SparkSession, *data_lines: str, file_path: str = "extract.csv"
) -> DataFrame:
    """Build a DataFrame of one file's lines: a header followed by `data_lines`."""
    return make_df(spark, LINES_SCHEMA, *make_file_lines(file_path, data_lines))


def make_file_lines(file_path: str, data_lines) -> list[dict]:
    return [
        {"file_path": file_path, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(["header", *data_lines], 1)
    ]


def write_rows(path: Path, schema: StructType, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write every table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", schema, rows_by_table.get(name, []))
    return str(folder)


def write_landing_file(root: Path, file_path: str, *data_lines: str) -> Path:
    """Atomically write a file with a header followed by `data_lines`."""
    path = root / file_path
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_text(
        "".join(f"{line}\n" for line in ["header", *data_lines]), encoding="utf-8"
    )
    return temp_path.rename(path)


def _to_arrow_table(schema: StructType, rows) -> pa.Table:
    coerced_rows = [
        {
            name: _coerce_value(value, schema[name].dataType)
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(coerced_rows, to_arrow_schema(schema))


def _coerce_value(value: object, data_type: DataType) -> object:
    if isinstance(data_type, DateType) and isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(data_type, DecimalType) and value is not None:
        return Decimal(value)
    return value
