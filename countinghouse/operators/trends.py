"""Activity metrics by calendar month. Each transaction is counted once, in the month it occurred."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.functions.aggregates import total
from countinghouse.functions.arithmetic import percent_change
from countinghouse.functions.dates import month_start
from countinghouse.functions.entries import (
    is_credit,
    is_withdrawal,
    txn_month,
    txn_year,
)
from countinghouse.operators.joins import filter_not_null


def compute_monthly_activity_kpi(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate active accounts, deposits and withdrawals by month, bank and account type."""
    metrics = {
        "txn_count": F.count("*"),
        "deposit_count": F.count_if(is_credit()),
        "deposit_amount": F.sum(F.when(is_credit(), F.col("amount"))),
        "withdrawal_count": F.count_if(is_withdrawal()),
        "withdrawal_amount": F.sum(F.when(is_withdrawal(), F.col("amount"))),
    }
    return (
        ledger.groupBy("account_id", txn_year(), txn_month(), "bank")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(
            accounts.select("account_id", "account_type").distinct(),
            "account_id",
            "left",
        )
        .groupBy("txn_year", "txn_month", "bank", "account_type")
        .agg(
            F.count("account_id").alias("active_accounts"),
            *(total(name).alias(name) for name in metrics),
        )
    )


def compute_calendar_month_growth(ledger: DataFrame) -> DataFrame:
    """Compute monthly and YTD counts and MoM/YoY growth per bank, including inactive months."""
    next_active_month = F.lead("busy_month").over(
        Window.partitionBy("bank").orderBy("busy_month")
    )
    fill_end_month = F.coalesce(F.add_months(next_active_month, -1), "busy_month")
    monthly_counts = (
        filter_not_null(ledger, "date")
        .groupBy("bank", month_start("date").alias("busy_month"))
        .agg(F.count("*").alias("entries"))
        .withColumn("until", fill_end_month)
        .withColumn(
            "month_start",
            F.explode(F.sequence("busy_month", "until", F.expr("INTERVAL 1 MONTH"))),
        )
        .withColumn(
            "txn_count",
            F.when(
                F.col("month_start") == F.col("busy_month"), F.col("entries")
            ).otherwise(0),
        )
    )
    txn_count = F.col("txn_count")
    bank_window = Window.partitionBy("bank").orderBy("month_start")
    ytd_window = Window.partitionBy("bank", F.year("month_start")).orderBy(
        "month_start"
    )
    return monthly_counts.select(
        "bank",
        "month_start",
        "txn_count",
        F.sum(txn_count).over(ytd_window).alias("ytd_count"),
        percent_change(txn_count, F.lag(txn_count, 1).over(bank_window)).alias(
            "mom_pct"
        ),
        percent_change(txn_count, F.lag(txn_count, 12).over(bank_window)).alias(
            "yoy_pct"
        ),
    )
