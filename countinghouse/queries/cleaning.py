"""Queries that clean the ledger and client tables."""

from pyspark.sql import DataFrame, SparkSession

from countinghouse.operators import cleaning, ledger_audits
from countinghouse.plans.cleaning import (
    run_cleaning,
    store_clients_with_age,
    store_clean_ledger,
)
from countinghouse.schemas import LEDGER
from countinghouse.sources.bank import Bank
from countinghouse.sources.warehouse import Warehouse


def shift_txn_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with only its dates corrected, for inspection before banks are imputed."""
    return cleaning.shift_dates(Bank(spark, data_dir).ledger)


def clean_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the ledger with dates corrected and missing banks imputed by year."""
    stored = store_clean_ledger(Bank(spark, data_dir), Warehouse(spark, warehouse_dir))
    return stored.select(LEDGER.columns)


def client_age(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the clients with their age as of the ledger's latest date."""
    return store_clients_with_age(
        Bank(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def cleaning_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store both cleaned tables and return a summary of changes by year and bank."""
    return run_cleaning(Bank(spark, data_dir), Warehouse(spark, warehouse_dir)).report


def dedup_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the deduplicated ledger, flagging transaction IDs shared by different rows."""
    deduplicated = ledger_audits.deduplicate(Bank(spark, data_dir).ledger)
    return Warehouse(spark, warehouse_dir).store("distinct_txn", deduplicated)


def impute_bank_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing banks from other transactions with the same counterparty account."""
    return ledger_audits.infer_missing_banks(Bank(spark, data_dir).ledger)


def bank_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly mismatches between the default bank and the one inferred from the counterparty."""
    return ledger_audits.audit_bank_fill(Bank(spark, data_dir).ledger)
