"""Cleaning rules for the ledger and client tables.

Order matters: ages are computed from the raw dates, then dates are shifted, then missing banks are
filled by the shifted year. The shift is not idempotent, so cleaning always starts from raw tables.
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from countinghouse.functions.dates import in_year_range
from countinghouse.functions.entries import latest_date, txn_year
from countinghouse.schemas import INTEGER

# The source system dates the entries of these years one year too early.
DATE_SHIFT_FIRST_YEAR = 2016
DATE_SHIFT_LAST_YEAR = 2021
DATE_SHIFT_YEARS = 1

# Defaults for entries with a null bank, keyed by corrected year. There is no default for 2020.
DEFAULT_BANK_BY_YEAR = {
    2017: "ADB Bank",
    2018: "Southern Bank",
    2019: "Northern Bank",
    2021: "DBS Bank",
    2022: "Sky Bank",
}


def corrected_date(
    first_year: int = DATE_SHIFT_FIRST_YEAR,
    last_year: int = DATE_SHIFT_LAST_YEAR,
    years: int = DATE_SHIFT_YEARS,
) -> Column:
    """Shift `date` forward by `years` if it is in the year range. 29 February can become the 28th."""
    needs_shift = in_year_range("date", first_year, last_year)
    return F.when(needs_shift, F.add_months("date", 12 * years)).otherwise(
        F.col("date")
    )


def shift_dates(ledger: DataFrame) -> DataFrame:
    """Correct the dates in a raw ledger."""
    return ledger.withColumn("date", corrected_date())


def fill_missing_banks(
    ledger: DataFrame, bank_by_year: Mapping[int, str] = DEFAULT_BANK_BY_YEAR
) -> DataFrame:
    """Fill null `bank` values with the default for the entry's year, if there is one."""
    bank_map = F.create_map(*map(F.lit, chain.from_iterable(bank_by_year.items())))
    default_bank = F.try_element_at(bank_map.cast("map<int,string>"), F.year("date"))
    return ledger.withColumn("bank", F.coalesce("bank", default_bank))


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Correct dates, then fill missing banks. Operates row by row in batch or streaming mode."""
    return fill_missing_banks(shift_dates(ledger))


def clean_ledger_year(ledger: DataFrame, year: int) -> DataFrame:
    """Return one year of the cleaned ledger, reading only the raw years that can map to it."""
    candidates = ledger.filter(in_year_range("date", year - DATE_SHIFT_YEARS, year))
    return clean_ledger(candidates).filter(in_year_range("date", year, year))


def clean_ledger_with_flags(ledger: DataFrame) -> DataFrame:
    """Clean the ledger and flag each row's changes in `date_shifted` and `bank_filled`."""
    with_raw_values = ledger.withColumns(
        {"_loaded_date": F.col("date"), "_loaded_bank": F.col("bank")}
    )
    return clean_ledger(with_raw_values).select(
        *ledger.columns,
        (~F.col("date").eqNullSafe(F.col("_loaded_date"))).alias("date_shifted"),
        (~F.col("bank").eqNullSafe(F.col("_loaded_bank"))).alias("bank_filled"),
    )


def summarize_changes(flagged_ledger: DataFrame) -> DataFrame:
    """Summarize the changes flagged by `clean_ledger_with_flags` per year and bank."""
    return flagged_ledger.groupBy(txn_year(), "bank").agg(
        F.count("*").alias("row_count"),
        F.count_if("date_shifted").alias("shifted_count"),
        F.count_if("bank_filled").alias("filled_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def add_column_if_absent(df: DataFrame, name: str, data_type: DataType) -> DataFrame:
    """Add a column of nulls unless one with that name already exists (case-insensitive)."""
    if _spelling(df, name) is not None:
        return df
    return df.withColumn(name, F.lit(None).cast(data_type))


def age_reference_year(ledger: DataFrame) -> Column:
    """Return the reference year for ages, which is the year of the raw ledger's latest entry."""
    return F.year(latest_date(ledger))


def set_ages(clients: DataFrame, year: Column) -> DataFrame:
    """Set `age` to `year` minus the birth year, keeping any existing age if `birth_date` is null."""
    clients = add_column_if_absent(clients, "age", INTEGER)
    age_col = _spelling(clients, "age")
    computed_age = F.when(F.col("birth_date").isNotNull(), year - F.year("birth_date"))
    return clients.withColumn(
        age_col, computed_age.otherwise(F.col(age_col)).cast(INTEGER)
    )


def _spelling(df: DataFrame, name: str) -> str | None:
    return next(
        (column for column in df.columns if column.lower() == name.lower()), None
    )
