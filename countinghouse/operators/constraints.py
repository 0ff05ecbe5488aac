"""Data quality checks for declared base table constraints, which Parquet does not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.operators.joins import (
    lookup_join,
    skew_aware_salted_join,
    union_by_name,
    filter_not_null,
)
from countinghouse.schemas import BASE_TABLES, LEDGER, BaseTable
from countinghouse.sources.bank import Bank


def row_counts(bank: Bank) -> DataFrame:
    """Return the row count of each base table."""
    return union_by_name(
        bank.read(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in BASE_TABLES
    )


def find_key_violations(bank: Bank) -> DataFrame:
    """Return null or duplicate primary key values with their row counts."""
    keys = union_by_name(
        bank.read(table).select(
            F.lit(table.name).alias("table_name"), F.col(table.key).alias("key_value")
        )
        for table in BASE_TABLES
    )
    return (
        keys.groupBy("table_name", "key_value")
        .agg(F.count("*").alias("row_count"))
        .filter((F.col("row_count") > 1) | F.col("key_value").isNull())
    )


def find_orphan_rows(bank: Bank) -> DataFrame:
    """Return one row per non-null foreign key reference that has no matching parent row."""
    return union_by_name(
        _find_column_orphans(bank, table, column)
        for table in BASE_TABLES
        for column in table.parents
    )


def audit_text_lengths(bank: Bank) -> DataFrame:
    """Report each text column's declared length, maximum length and count of oversized values."""
    return union_by_name(
        _audit_table_text_lengths(bank.read(table), table) for table in BASE_TABLES
    )


def _find_column_orphans(bank: Bank, table: BaseTable, fk_column: str) -> DataFrame:
    parent = table.parents[fk_column]
    child_rows = filter_not_null(bank.read(table), fk_column).select(
        F.col(table.key).alias("child_id"), F.col(fk_column).alias("fk_value")
    )
    parent_keys = (
        bank.read(parent).select(F.col(parent.key).alias("fk_value")).distinct()
    )
    if table is LEDGER:
        unmatched = skew_aware_salted_join(
            child_rows, parent_keys, ["fk_value"], "left_anti"
        )
    else:
        unmatched = lookup_join(child_rows, parent_keys, ["fk_value"], "left_anti")
    return unmatched.select(
        F.lit(table.name).alias("child_table"),
        F.lit(fk_column).alias("fk_column"),
        "child_id",
        "fk_value",
    )


def _audit_table_text_lengths(rows: DataFrame, table: BaseTable) -> DataFrame:
    length_stats = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(declared_length).alias("declared_length"),
            F.max(F.length(column)).alias("max_length"),
            F.count_if(F.length(column) > declared_length).alias("too_long_count"),
        )
        for column, declared_length in table.text_lengths.items()
    ]
    return rows.agg(F.array(*length_stats).alias("findings")).select(
        F.inline("findings")
    )
