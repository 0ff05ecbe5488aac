"""Data profiling queries to run on loaded data, before and after cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.aggregates import top_label_by_weight, total
from countinghouse.functions.dates import in_year_range
from countinghouse.functions.entries import txn_year
from countinghouse.operators.cleaning import (
    clean_ledger,
    clean_ledger_year,
    corrected_date,
)
from countinghouse.operators.joins import count_copies, union_by_name


def get_date_range(loaded_ledger: DataFrame) -> DataFrame:
    """Return the min and max date for the 'loaded' and 'cleaned' phases in a single pass."""
    dates_by_phase = {"loaded": F.col("date"), "cleaned": corrected_date()}
    phase_ranges = [
        F.struct(
            F.lit(phase).alias("phase"),
            F.min(date_col).alias("min_date"),
            F.max(date_col).alias("max_date"),
        )
        for phase, date_col in dates_by_phase.items()
    ]
    return loaded_ledger.agg(F.array(*phase_ranges).alias("phases")).select(
        F.inline("phases")
    )


def count_entries_per_year(ledger: DataFrame) -> DataFrame:
    """Count total entries and entries with a null bank per year."""
    return (
        ledger.groupBy(txn_year())
        .agg(
            F.count("*").alias("tot_trxns"),
            F.count_if(F.col("bank").isNull()).alias("null_bank_trxns"),
        )
        .orderBy(F.asc_nulls_last("txn_year"))
    )


def find_entries_without_bank(ledger: DataFrame, year: int | None = None) -> DataFrame:
    """Return entries with a null bank, optionally filtered to `year`."""
    entries = ledger.filter(F.col("bank").isNull())
    return (
        entries if year is None else entries.filter(in_year_range("date", year, year))
    )


def find_cleaned_entries_without_bank(loaded_ledger: DataFrame) -> DataFrame:
    """Return entries whose bank is still null after cleaning, reading only null-bank input rows."""
    return find_entries_without_bank(
        clean_ledger(find_entries_without_bank(loaded_ledger))
    )


def get_banks_in_year(loaded_ledger: DataFrame, year: int) -> DataFrame:
    """Return the distinct banks in the cleaned ledger for `year`, including null."""
    return clean_ledger_year(loaded_ledger, year).select("bank").distinct()


def card_issue_years(cards: DataFrame) -> DataFrame:
    """Return the distinct card issue years in ascending order."""
    years = cards.select(F.year("issued").alias("issue_year")).distinct()
    return years.orderBy(F.asc_nulls_last("issue_year"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and most frequent value of every column.

    Each column is scanned and counted separately in its native type. With columnar files this adds
    up to one full scan, and only distinct values are cast to string.
    """
    return union_by_name(_profile_column(df, column) for column in df.columns)


def _profile_column(df: DataFrame, column: str) -> DataFrame:
    value_counts = count_copies(df, column).select(
        F.col(column).cast("string").alias("text"), "copies"
    )
    is_null = F.col("text").isNull()
    return value_counts.agg(
        F.lit(column).alias("column_name"),
        total(F.when(is_null, F.col("copies"))).alias("null_count"),
        F.count("text").alias("distinct_count"),
        top_label_by_weight("text", "copies").alias("top_value"),
        F.zeroifnull(F.max(F.when(~is_null, F.col("copies")))).alias("top_count"),
    )
