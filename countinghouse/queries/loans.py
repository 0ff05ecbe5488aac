"""Loan portfolio queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.operators import loans, networks
from countinghouse.operators.activity import count_entries_per_bank
from countinghouse.operators.cleaning import clean_ledger
from countinghouse.sources.bank import Bank
from countinghouse.sources.warehouse import Warehouse


def loan_portfolio(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write loan totals per bank, month, account type and status, weighted by account activity."""
    bank = Bank(spark, data_dir)
    entry_counts = count_entries_per_bank(clean_ledger(bank.ledger))
    portfolio = loans.loan_portfolio(entry_counts, bank.loans, bank.accounts)
    stored_df = Warehouse(spark, warehouse_dir).store("loan_portfolio", portfolio)
    sort_columns = ("bank", "loan_year", "loan_month", "loan_aggregate")
    return stored_df.orderBy(*map(F.asc_nulls_last, sort_columns))


def loan_book_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loans and bad loans by the borrower's region, sex and age band."""
    bank = Bank(spark, data_dir)
    return loans.summarize_loans_by_segment(
        bank.loans, bank.links, bank.clients, bank.districts
    )


def loan_book_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loans by status and the borrowing account's main spending purpose."""
    bank = Bank(spark, data_dir)
    return loans.summarize_loans_by_purpose(bank.loans, bank.ledger)


def loan_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's instalments due with its loan payments in the ledger."""
    bank = Bank(spark, data_dir)
    return loans.compute_loan_arrears(bank.loans, clean_ledger(bank.ledger))


def loan_vintage_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrears by origination month and months on book."""
    bank = Bank(spark, data_dir)
    return loans.compute_vintage_arrears(bank.loans, clean_ledger(bank.ledger))


def bad_loan_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reachable by transfers from accounts with bad loans, by minimum hop count."""
    bank = Bank(spark, data_dir)
    return networks.compute_bad_loan_exposure(bank.ledger, bank.loans, bank.accounts)
