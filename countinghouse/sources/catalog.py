"""Expose warehouse tables as SQL views. Replacing a view never deletes data."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from countinghouse.schemas import BASE_TABLES, CLEAN_LEDGER, LEDGER
from countinghouse.sources.storage import escape_glob

# These tables are stored with extra lineage columns, which the views exclude.
_VISIBLE_COLUMNS = {table.name: table.columns for table in BASE_TABLES} | {
    CLEAN_LEDGER: LEDGER.columns
}


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist. Dropping it does not delete warehouse tables."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :folder",
        args={"folder": location},
    )


def create_or_replace_view(
    spark: SparkSession, database: str, path: str, folders: Sequence[str]
) -> None:
    """Create or replace a view over `folders` under `path`, named after the last path segment."""
    view_name = path.rpartition("/")[2]
    relative_paths = ",".join(folder.removeprefix(f"{path}/") for folder in folders)
    select_list = (
        ", ".join(map(_quote_identifier, _VISIBLE_COLUMNS.get(view_name, ()))) or "*"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified_name(database, view_name)} AS "
        f"SELECT {select_list} FROM parquet.{_quote_identifier(f'{escape_glob(path)}/{{{relative_paths}}}')}"
    )


def qualified_name(database: str, name: str) -> str:
    return f"{_quote_identifier(database)}.{_quote_identifier(name)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
