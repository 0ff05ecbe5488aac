"""Data profiling and data quality checks for the base tables."""

from pyspark.sql import DataFrame, SparkSession

from countinghouse.operators import constraints, ledger_audits, profiling
from countinghouse.operators.cleaning import clean_ledger
from countinghouse.sources.bank import Bank


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each base table."""
    return constraints.row_counts(Bank(spark, data_dir))


def txn_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's earliest and latest dates, before and after cleaning."""
    return profiling.get_date_range(Bank(spark, data_dir).ledger)


def txns_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw ledger entries per year, in total and with a null bank."""
    return profiling.count_entries_per_year(Bank(spark, data_dir).ledger)


def null_bank_rows_in_year(
    spark: SparkSession, data_dir: str, year: int = 2016
) -> DataFrame:
    """Return the raw ledger entries in `year` that have a null bank."""
    return profiling.find_entries_without_bank(Bank(spark, data_dir).ledger, year)


def null_bank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger entries that still have a null bank after cleaning."""
    return profiling.find_cleaned_entries_without_bank(Bank(spark, data_dir).ledger)


def banks_in_year(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Return the distinct banks in the cleaned ledger for `year`."""
    return profiling.get_banks_in_year(Bank(spark, data_dir).ledger, year)


def card_issue_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years in which cards were issued."""
    return profiling.card_issue_years(Bank(spark, data_dir).cards)


def distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct client IDs."""
    return Bank(spark, data_dir).clients.select("client_id").distinct()


def ledger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and most frequent value of each ledger column."""
    return profiling.profile_columns(Bank(spark, data_dir).ledger)


def pk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate primary keys across all base tables."""
    return constraints.find_key_violations(Bank(spark, data_dir))


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose foreign key has no matching parent row, across all base tables."""
    return constraints.find_orphan_rows(Bank(spark, data_dir))


def declared_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report string values that exceed their column's declared length."""
    return constraints.audit_text_lengths(Bank(spark, data_dir))


def balance_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose balance does not reconcile with the previous balance and their amount."""
    return ledger_audits.find_balance_mismatches(Bank(spark, data_dir).ledger)


def standing_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments and missed months for each standing order."""
    bank = Bank(spark, data_dir)
    return ledger_audits.reconcile_standing_orders(
        bank.orders, clean_ledger(bank.ledger)
    )


def unusual_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals exceeding five times the account's mean over the preceding 90 days."""
    return ledger_audits.find_unusual_withdrawals(
        clean_ledger(Bank(spark, data_dir).ledger)
    )
