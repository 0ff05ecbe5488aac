"""The cleaning job.

Reads the base tables and writes separate cleaned tables. The base tables are never modified, so the
job is idempotent: a rerun or a restart after an interruption cannot shift a date twice.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from countinghouse.operators import cleaning
from countinghouse.schemas import CLEAN_CLIENTS, CLEAN_LEDGER
from countinghouse.sources.bank import Bank
from countinghouse.sources.warehouse import Warehouse


class CleaningResult(NamedTuple):
    """The stored cleaned tables and a summary of changes by year and bank."""

    clients: DataFrame
    ledger: DataFrame
    report: DataFrame


def store_clients_with_age(bank: Bank, warehouse: Warehouse) -> DataFrame:
    """Store clients with their age as of the latest transaction date, before date correction."""
    clients_with_age = cleaning.set_ages(
        bank.clients, cleaning.age_reference_year(bank.ledger)
    )
    return warehouse.table(CLEAN_CLIENTS).replace(
        clients_with_age, expected_rows=bank.clients.count()
    )


def store_clean_ledger(bank: Bank, warehouse: Warehouse) -> DataFrame:
    """Store the cleaned ledger with two flag columns that record what changed in each row."""
    cleaned = cleaning.clean_ledger_with_flags(bank.ledger)
    return warehouse.table(CLEAN_LEDGER).replace(
        cleaned, expected_rows=bank.ledger.count()
    )


def run_cleaning(bank: Bank, warehouse: Warehouse) -> CleaningResult:
    """Clean and store clients and ledger. Each is overwritten only if its row count check passes."""
    clients = store_clients_with_age(bank, warehouse)
    ledger = store_clean_ledger(bank, warehouse)
    report = cleaning.summarize_changes(ledger).withColumn(
        "age_year", cleaning.age_reference_year(bank.ledger)
    )
    return CleaningResult(clients, ledger, report)
