"""Queries for account usage, balances and payments between accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.operators import accounts, balances, bundles, networks, sketches
from countinghouse.operators.cleaning import clean_ledger
from countinghouse.sources.bank import Bank
from countinghouse.sources.warehouse import Warehouse


def account_usage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the transaction count, total balance and volume per account type."""
    bank = Bank(spark, data_dir)
    usage = accounts.compute_account_usage(
        accounts.compute_account_totals(bank.ledger), bank.accounts
    )
    stored = Warehouse(spark, warehouse_dir).store("account_usage", usage)
    return stored.orderBy(F.asc_nulls_last("account_type"))


def salary_bonus(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the tiered yearly bonus of salary accounts."""
    bank = Bank(spark, data_dir)
    totals = accounts.compute_yearly_totals(clean_ledger(bank.ledger))
    bonuses = accounts.compute_salary_bonus(totals, bank.accounts)
    return Warehouse(spark, warehouse_dir).store("salary_bonus", bonuses)


def bonus_tier_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current salary bonus cost per tier with the cost using time-weighted balances."""
    bank = Bank(spark, data_dir)
    ledger = clean_ledger(bank.ledger)
    bonuses = accounts.compute_salary_bonus(
        accounts.compute_yearly_totals(ledger), bank.accounts
    )
    return accounts.compute_bonus_tier_changes(
        bonuses, balances.compute_average_daily_balance(ledger)
    )


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with no client-initiated activity for more than 180 days."""
    bank = Bank(spark, data_dir)
    return accounts.find_dormant_accounts(clean_ledger(bank.ledger), bank.accounts)


def account_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each opening-month cohort of accounts active in each later month."""
    bank = Bank(spark, data_dir)
    return accounts.compute_cohort_retention(clean_ledger(bank.ledger), bank.accounts)


def monthly_closing_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closing balance per account and month, forward-filling inactive months."""
    return balances.compute_monthly_closing_balance(
        clean_ledger(Bank(spark, data_dir).ledger)
    )


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average balance per account and year."""
    return balances.compute_average_daily_balance(
        clean_ledger(Bank(spark, data_dir).ledger)
    )


def overdraft_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each continuous period in which an account was overdrawn."""
    return balances.find_overdraft_periods(clean_ledger(Bank(spark, data_dir).ledger))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate balance quantiles per account type and year."""
    bank = Bank(spark, data_dir)
    return sketches.estimate_balance_quantiles(clean_ledger(bank.ledger), bank.accounts)


def service_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four services used by at least 20% of all accounts."""
    return bundles.find_service_bundles(Bank(spark, data_dir).ledger)


def frequent_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counterparty accounts involved in at least 0.5% of all transfers."""
    return sketches.find_frequent_counterparties(Bank(spark, data_dir).ledger)


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts and external payees by incoming payment flow."""
    return networks.compute_flow_rank(Bank(spark, data_dir).ledger)
