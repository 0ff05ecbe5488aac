"""Queries for the bank's transaction processing costs."""

from pyspark.sql import DataFrame, SparkSession

from countinghouse.operators import costs, recurring
from countinghouse.operators.cleaning import clean_ledger
from countinghouse.sources.bank import Bank
from countinghouse.sources.warehouse import Warehouse


def processing_cost(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each transaction's processing cost, based on its type, amount and operation."""
    txn_costs = costs.processing_cost(Bank(spark, data_dir).ledger)
    return Warehouse(spark, warehouse_dir).store("processing_cost", txn_costs)


def processing_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up processing costs by year, bank and operation, with subtotals."""
    return costs.compute_cost_rollup(clean_ledger(Bank(spark, data_dir).ledger))


def high_cost_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients with at least six high-cost transactions in a year."""
    bank = Bank(spark, data_dir)
    usage = costs.compute_high_cost_usage(clean_ledger(bank.ledger), bank.links)
    return costs.find_high_cost_clients(usage).drop("top_operation_count")


def account_type_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the prevalence, usage and processing cost of each account type."""
    bank = Bank(spark, data_dir)
    return costs.compute_account_type_costs(bank.ledger, bank.accounts)


def automation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments made in three consecutive months without a standing order, with their cost."""
    bank = Bank(spark, data_dir)
    return recurring.find_automation_candidates(clean_ledger(bank.ledger), bank.orders)
