"""Helpers for comparing Spark results with DuckDB results over the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from countinghouse.queries.definitions import expand_references

DUCKDB_TYPES = {"string": "varchar", "int": "integer", "timestamp_ntz": "timestamp"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet file in `data_dir`."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement in DuckDB and return its rows, expanding `$name` to that query's SQL."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_references(statement)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving Spark's row order."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-12
) -> None:
    """Assert that rows match in any order, applying a relative tolerance to floats only."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        rows_match = actual_row == expected_row or all(
            _close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for the statement."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        expected_schema = list(
            zip(expected.columns, (str(t).lower() for t in expected.types), strict=True)
        )
        actual_schema = [
            (name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in df.dtypes
        ]
        assert (
            actual_schema == expected_schema
        ), f"columns {actual_schema} instead of {expected_schema}"
        assert_same_rows(collect_rows(df), expected.fetchall())


def _close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance)
    return actual == expected


def _row_sort_key(row: tuple) -> tuple:
    return tuple((value is None, value) for value in row)
