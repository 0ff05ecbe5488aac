"""Transaction processing costs by period, bank, client and account type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse import labels
from countinghouse.functions.aggregates import top_label_by_weight, total
from countinghouse.functions.arithmetic import safe_divide
from countinghouse.functions.entries import txn_month, txn_year
from countinghouse.functions.fees import STANDARD_FEES, FeeSchedule
from countinghouse.operators.accounts import get_account_owners
from countinghouse.operators.joins import lookup_join, filter_not_null
from countinghouse.schemas import MONEY, MONEY_TOTAL
from countinghouse.sources.scratch import materialize


def processing_cost(ledger: DataFrame, fees: FeeSchedule = STANDARD_FEES) -> DataFrame:
    """Compute the processing cost of each ledger entry."""
    cost = fees.cost().cast(MONEY).alias("processing_cost")
    return ledger.select("trans_id", "type", "operation", "amount", cost)


def monthly_cost(ledger: DataFrame, fees: FeeSchedule = STANDARD_FEES) -> DataFrame:
    """Aggregate entry count, amount and cost by month and bank. Supports batch and streaming."""
    return ledger.groupBy(txn_year(), txn_month(), "bank").agg(
        F.count("*").alias("txn_count"),
        total("amount").alias("amount_total"),
        F.sum(fees.cost()).cast(MONEY_TOTAL).alias("total_cost"),
    )


def compute_cost_rollup(
    ledger: DataFrame, fees: FeeSchedule = STANDARD_FEES
) -> DataFrame:
    """Roll up costs by year, bank and operation, with each row's share of the grand total.

    `depth` is the number of those three columns that a row is grouped by. It distinguishes a
    subtotal from a group whose key is null.
    """
    rollup_columns = ("txn_year", "bank", "operation")
    cost_details = ledger.groupBy(txn_year(), "bank", "operation").agg(
        F.count("*").alias("entries"), F.sum(fees.cost()).alias("cost")
    )
    cost_details = materialize(cost_details, "cost-details")
    grand_total = cost_details.select(F.sum("cost")).scalar()
    return (
        cost_details.rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("entries").alias("txn_count"),
            F.sum("cost").cast(MONEY_TOTAL).alias("total_cost"),
        )
        .select("depth", *rollup_columns, "txn_count", "total_cost")
        .withColumn("cost_share", safe_divide(F.col("total_cost"), grand_total))
    )


def compute_high_cost_usage(
    ledger: DataFrame, links: DataFrame, fees: FeeSchedule = STANDARD_FEES
) -> DataFrame:
    """Count high-cost `entries` and sum their `cost` by account owner, year and operation."""
    per_account = (
        filter_not_null(ledger, "date")
        .filter(fees.is_high_cost())
        .groupBy("account_id", txn_year(), "operation")
        .agg(F.count("*").alias("entries"), F.sum(fees.cost()).alias("cost"))
    )
    return (
        lookup_join(get_account_owners(links), per_account, ["account_id"])
        .groupBy("client_id", "txn_year", "operation")
        .agg(F.sum("entries").alias("entries"), F.sum("cost").alias("cost"))
    )


def find_high_cost_clients(usage: DataFrame, min_entries: int = 6) -> DataFrame:
    """Return the client-years in `compute_high_cost_usage` with at least `min_entries` entries."""
    return (
        usage.groupBy("client_id", "txn_year")
        .agg(
            F.sum("entries").alias("high_cost_count"),
            F.sum("cost").cast(MONEY_TOTAL).alias("high_cost_total"),
            top_label_by_weight("operation", "entries").alias("top_operation"),
            F.max("entries").alias("top_operation_count"),
        )
        .filter(F.col("high_cost_count") >= min_entries)
    )


def compute_account_type_costs(
    ledger: DataFrame, accounts: DataFrame, fees: FeeSchedule = STANDARD_FEES
) -> DataFrame:
    """Aggregate account count, entry count, processing cost and interest by account type."""
    interest = F.when(F.col("operation") == labels.INTEREST_CREDIT, F.col("amount"))
    per_account = ledger.groupBy("account_id").agg(
        F.count("*").alias("entries"),
        F.sum(fees.cost()).alias("cost"),
        F.sum(interest).alias("interest"),
    )
    total_cost = F.col("processing_total") + F.col("interest_total")
    return (
        accounts.select("account_id", "account_type")
        .distinct()
        .join(per_account, "account_id", "left")
        .groupBy("account_type")
        .agg(
            F.count("*").alias("account_count"),
            total("entries").alias("txn_count"),
            total("cost").cast(MONEY_TOTAL).alias("processing_total"),
            total("interest").alias("interest_total"),
        )
        .withColumn("cost_per_account", safe_divide(total_cost, F.col("account_count")))
    )
