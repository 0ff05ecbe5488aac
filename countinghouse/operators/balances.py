"""Account balances over time.

Entries are aggregated to one row per account and day, or month, before any window function runs.
This bounds each window partition by the number of days or months, regardless of entry volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.functions.arithmetic import divide_and_round
from countinghouse.functions.dates import month_index, month_start
from countinghouse.functions.entries import last_entry, latest_date
from countinghouse.operators.joins import filter_not_null
from countinghouse.schemas import MONEY


def filter_balance_entries(ledger: DataFrame) -> DataFrame:
    """Keep entries with a non-null `account_id`, `date` and `balance`."""
    return filter_not_null(ledger, "account_id", "date", "balance")


def get_day_end_balances(ledger: DataFrame) -> DataFrame:
    """Return each account's end-of-day `balance` for every `date` on which it has entries."""
    return (
        filter_balance_entries(ledger)
        .groupBy("account_id", "date")
        .agg(last_entry()["balance"].alias("balance"))
    )


def get_latest_balances(ledger: DataFrame) -> DataFrame:
    """Return each account's latest balance and the entry that set it, in batch or streaming mode."""
    return (
        filter_balance_entries(ledger)
        .groupBy("account_id")
        .agg(last_entry().alias("last"), F.count("*").alias("entry_count"))
        .select(
            "account_id",
            F.col("last.date").alias("balance_date"),
            "last.trans_id",
            "last.balance",
            "entry_count",
        )
    )


def compute_monthly_closing_balance(ledger: DataFrame) -> DataFrame:
    """Compute each account's monthly closing balance, forward-filled to the ledger's last month."""
    entries = filter_balance_entries(ledger)
    next_active_month = F.lead("month").over(
        Window.partitionBy("account_id").orderBy("month")
    )
    end_month_exclusive = F.coalesce(
        next_active_month, F.add_months(latest_date(entries), 1)
    )
    return (
        entries.groupBy("account_id", month_start("date").alias("month"))
        .agg(last_entry().alias("last"), F.count("*").alias("entries"))
        .withColumn(
            "months_held", month_index(end_month_exclusive) - month_index("month")
        )
        .withColumn(
            "idle_months", F.explode(F.sequence(F.lit(0), F.col("months_held") - 1))
        )
        .select(
            "account_id",
            F.add_months("month", "idle_months").alias("month_start"),
            F.col("last.balance").alias("closing_balance"),
            F.col("last.date").alias("balance_date"),
            F.when(F.col("idle_months") == 0, F.col("entries"))
            .otherwise(0)
            .alias("txn_count"),
        )
    )


def compute_average_daily_balance(ledger: DataFrame) -> DataFrame:
    """Compute the time-weighted average and minimum end-of-day balance per account and year.

    Each balance is weighted by its duration in days, which avoids generating rows for idle days.
    """
    year = F.col("balance_year")
    first_day = F.greatest("date", F.make_date(year, F.lit(1), F.lit(1)))
    last_day = F.least("held_through", F.make_date(year, F.lit(12), F.lit(31)))
    avg_balance = divide_and_round(
        F.sum(F.col("balance") * F.col("days")), F.sum("days"), places=2
    )
    return (
        _build_balance_periods(ledger)
        .withColumn(
            "balance_year",
            F.explode(F.sequence(F.year("date"), F.year("held_through"))),
        )
        .withColumn("days", F.datediff(last_day, first_day) + 1)
        .groupBy("account_id", "balance_year")
        .agg(
            F.sum("days").alias("day_count"),
            avg_balance.cast(MONEY).alias("avg_daily_balance"),
            F.min("balance").alias("min_daily_balance"),
        )
    )


def find_overdraft_periods(ledger: DataFrame) -> DataFrame:
    """Find each account's runs of negative end-of-day balances, with duration and lowest balance."""
    is_overdrawn = F.col("balance") < 0
    # Gaps and islands: days in one overdraft share the same running count of non-overdrawn days.
    period_id = F.count_if(~is_overdrawn).over(
        Window.partitionBy("account_id").orderBy("date")
    )
    return (
        _build_balance_periods(ledger)
        .withColumn("spell", period_id)
        .filter(is_overdrawn)
        .groupBy("account_id", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max_by("next_date", "date").alias("cleared_date"),
            F.sum(F.datediff("held_through", "date") + 1).alias("days_overdrawn"),
            F.min("balance").alias("lowest_balance"),
        )
        .drop("spell")
    )


def _build_balance_periods(ledger: DataFrame) -> DataFrame:
    """Return end-of-day balances with `next_date` and the inclusive end date, `held_through`."""
    next_date = F.lead("date").over(Window.partitionBy("account_id").orderBy("date"))
    ledger_end = latest_date(filter_balance_entries(ledger))
    return (
        get_day_end_balances(ledger)
        .withColumn("next_date", next_date)
        .withColumn("held_through", F.coalesce(F.date_sub("next_date", 1), ledger_end))
    )
