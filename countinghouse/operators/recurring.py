"""Detect recurring monthly payments that clients make manually."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.functions.dates import month_index, month_start
from countinghouse.functions.entries import is_withdrawal
from countinghouse.functions.fees import STANDARD_FEES, FeeSchedule
from countinghouse.operators.joins import filter_not_null
from countinghouse.schemas import MONEY_TOTAL


def find_automation_candidates(
    ledger: DataFrame,
    orders: DataFrame,
    min_months: int = 3,
    fees: FeeSchedule = STANDARD_FEES,
) -> DataFrame:
    """Find account-payee pairs with recurring payments but no standing order.

    A pair needs payments in at least `min_months` consecutive months. Returns its longest streak
    (the latest if tied) and totals over all of its payments. Duplicate entries count once.
    """
    pair_keys = ["account_id", "payee"]
    agg_exprs = [
        F.sum(name).alias(name)
        for name in ("payment_count", "amount_total", "total_cost")
    ]
    agg_exprs.append(F.max("last_paid").alias("last_paid"))
    payments = (
        filter_not_null(ledger, "date", "account_id", "account")
        .filter(is_withdrawal() & (F.col("amount") > 0))
        .distinct()
        .select(
            "account_id",
            F.col("account").alias("payee"),
            month_start("date").alias("month"),
            F.lit(1).alias("payment_count"),
            F.col("amount").alias("amount_total"),
            fees.cost().alias("total_cost"),
            F.col("date").alias("last_paid"),
        )
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    streak_id = month_index("month") - F.row_number().over(
        Window.partitionBy(pair_keys).orderBy("month")
    )
    streak_length = F.count("*").cast("int")
    streak_start = F.min("month")
    standing_orders = orders.select(
        "account_id", F.col("account_to").alias("payee")
    ).distinct()
    return (
        payments.groupBy(*pair_keys, "month")
        .agg(*agg_exprs)
        .withColumn("streak", streak_id)
        .groupBy(*pair_keys, "streak")
        .agg(
            streak_length.alias("streak_months"),
            streak_start.alias("streak_start"),
            *agg_exprs
        )
        .groupBy(pair_keys)
        .agg(
            F.max(F.struct("streak_months", "streak_start")).alias("longest"),
            *agg_exprs
        )
        .filter(F.col("longest.streak_months") >= min_months)
        .join(standing_orders, pair_keys, "left_anti")
        .withColumn("total_cost", F.col("total_cost").cast(MONEY_TOTAL))
        .select(
            *pair_keys,
            "longest.*",
            "payment_count",
            "amount_total",
            "total_cost",
            "last_paid"
        )
    )
