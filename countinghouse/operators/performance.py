"""Month-end balances, the banking KPI, and the growth reports derived from it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.functions.arithmetic import (
    percent,
    percent_change,
    safe_divide,
    divide_and_round,
)
from countinghouse.functions.dates import month_start
from countinghouse.functions.entries import is_credit, txn_month, txn_year
from countinghouse.operators.activity import ActivitySummary
from countinghouse.operators.joins import (
    count_copies,
    lookup_join,
    skew_aware_salted_join,
    union_by_name,
    filter_not_null,
)
from countinghouse.operators.sizing import (
    repartition_and_aggregate,
    estimate_task_count,
)
from countinghouse.schemas import MONEY_TOTAL

KPI_GRAIN = ("txn_year", "txn_month", "bank", "account_type")


def filter_last_active_days(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Filter `entries` to each account's last active day of each month in `ledger`."""
    last_active_days = (
        filter_not_null(ledger, "account_id", "date")
        .groupBy("account_id", month_start("date"))
        .agg(F.max("date").alias("date"))
    )
    return skew_aware_salted_join(
        entries, last_active_days, ["account_id", "date"], "left_semi"
    )


def get_credit_balances(last_day_entries: DataFrame) -> DataFrame:
    """Return the credits from `filter_last_active_days` as month-end balance rows."""
    return last_day_entries.filter(is_credit()).select(
        "account_id",
        txn_year(),
        txn_month(),
        F.col("date").alias("latest_txn_date"),
        "balance",
    )


def month_end_balance(ledger: DataFrame) -> DataFrame:
    """Return the balance of each credit on an account's last active day of each month.

    A last active day with no credit produces no row, and one with two credits produces two. For
    exactly one balance per month, use `balances.compute_monthly_closing_balance`.
    """
    credits = ledger.filter(is_credit()).select("account_id", "date", "type", "balance")
    return get_credit_balances(filter_last_active_days(credits, ledger))


def banking_kpi(activity: ActivitySummary, months: DataFrame) -> DataFrame:
    """Compute account, transaction, deposit share and balance KPIs by month, bank and account type.

    The metrics reflect a fan-out join of each month-end row with every entry in the account's
    history and every matching account row. The month comes from the month-end row and the bank from
    the entry, so an entry counts in multiple months and percentages can exceed 100. To count each
    entry once, use `trends.compute_monthly_activity_kpi`.

    `months` is the output of `account_months`. It is read twice, so it should be materialized.
    """
    per_account = activity.per_account.join(months, "account_id").select(
        *KPI_GRAIN,
        "account_id",
        F.col("unique_ids").alias("ids"),
        (F.col("credits") * F.col("month_end_rows")).alias("credits"),
        (F.col("withdrawals") * F.col("month_end_rows")).alias("withdrawals"),
        (F.col("entries") * F.col("balance")).alias("balance"),
    )
    totals = (
        union_by_name(
            [per_account, _count_duplicate_ids_per_month(activity.repeated_ids, months)]
        )
        .groupBy(*KPI_GRAIN)
        .agg(
            F.count("account_id").alias("tot_account"),
            F.sum("ids").alias("tot_txns"),
            F.sum("credits").alias("deposit_count"),
            F.sum("withdrawals").alias("withdrawal_count"),
            F.sum("balance").cast(MONEY_TOTAL).alias("tot_balance"),
        )
    )
    account_count = F.col("tot_account")
    txn_count = F.col("tot_txns")
    return totals.withColumns(
        {
            "deposit_perc": percent(F.col("deposit_count"), txn_count),
            "withdrawal_perc": percent(F.col("withdrawal_count"), txn_count),
            "avg_balance": F.zeroifnull(
                safe_divide(F.col("tot_balance"), account_count)
            ),
            "tpa": divide_and_round(txn_count, account_count, places=0).cast("long"),
        }
    )


def account_months(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count `month_end_balance` rows and sum their `balance` by account, account type and month.

    Both metrics are multiplied by the account's row count in `accounts`. Unknown accounts get a
    null type. The ledger is shuffled once into small partitions, aggregated by day, and then
    reduced to the last active day of each month.
    """
    account_types = count_copies(accounts, "account_id", "account_type")
    account_row_count = F.coalesce("copies", F.lit(1))
    metric_cols = ("month_end_rows", "balance")
    month_keys = ("account_id", "txn_year", "txn_month")
    entries = filter_not_null(ledger, "account_id", "date").select(
        "account_id",
        txn_year(),
        txn_month(),
        "date",
        F.when(is_credit(), 1).otherwise(0).alias("month_end_rows"),
        F.when(is_credit(), F.col("balance")).alias("balance"),
    )

    def aggregate_by_day(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*month_keys, "date").agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )

    return (
        repartition_and_aggregate(
            entries,
            month_keys,
            aggregate_by_day,
            estimate_task_count(ledger.sparkSession, ledger.count()),
        )
        .groupBy(*month_keys)
        .agg(*(F.max_by(name, "date").alias(name) for name in metric_cols))
        .filter(F.col("month_end_rows") > 0)
        .join(account_types, "account_id", "left")
        .withColumns({name: F.col(name) * account_row_count for name in metric_cols})
        .drop("copies")
    )


def month_sets(months: DataFrame) -> DataFrame:
    """Roll up `account_months` by year, encoding each year's months in the `month_set` bitmask."""
    return months.groupBy("account_id", "account_type", "txn_year").agg(
        F.bit_or(F.expr("shiftleft(1, txn_month)")).alias("month_set")
    )


def explode_months(rows: DataFrame) -> DataFrame:
    """Explode the `month_set` bitmask into one row per `txn_month`."""
    return (
        rows.withColumn("txn_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .filter(F.bit_get("month_set", "txn_month") == 1)
        .drop("month_set")
    )


def _count_duplicate_ids_per_month(
    repeated_ids: DataFrame, months: DataFrame
) -> DataFrame:
    """Count each duplicate transaction ID once per month in which any of its accounts appears.

    Months stay encoded as bitmasks until the IDs are counted, so cost scales by year, not by month.
    """
    yearly_grain = ("txn_year", "bank", "account_type")
    month_sets_per_id = (
        lookup_join(repeated_ids, month_sets(months), ["account_id"])
        .groupBy(*yearly_grain, "trans_id")
        .agg(F.bit_or("month_set").alias("month_set"))
    )
    return explode_months(
        count_copies(month_sets_per_id, *yearly_grain, "month_set", name="ids")
    )


def count_expected_kpi_rows(
    ledger: DataFrame, month_ends: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute the expected row count of `banking_kpi` from its inputs."""
    months = month_ends.select("account_id", "txn_year", "txn_month").distinct()
    account_banks = ledger.select("account_id", "bank").distinct()
    account_types = accounts.select("account_id", "account_type").distinct()
    kpi_groups = (
        account_banks.join(account_types, "account_id", "left")
        .join(months, "account_id")
        .select(*KPI_GRAIN)
    )
    return kpi_groups.distinct().agg(F.count("*").alias("group_count"))


def bank_performance(kpi: DataFrame) -> DataFrame:
    """Format the KPI as a monthly report, dropping `account_type` without merging its rows."""
    mean_balance = divide_and_round(
        F.col("tot_balance"), F.col("tot_account"), places=2
    )
    return kpi.select(
        "bank",
        "txn_month",
        "txn_year",
        "tot_account",
        F.col("tot_balance").alias("total_balance"),
        F.zeroifnull(mean_balance).cast(MONEY_TOTAL).alias("average_balance"),
        "tpa",
    ).orderBy("txn_year", "txn_month", F.asc_nulls_last("bank"))


def mom_txn_growth(kpi: DataFrame) -> DataFrame:
    """Compute transaction growth relative to the bank's previous KPI row.

    The previous row is often another account type in the same month, and may be several months
    earlier. For growth by calendar month, use `trends.compute_calendar_month_growth`.
    """
    bank_window = Window.partitionBy("bank").orderBy(
        "txn_year", "txn_month", F.asc_nulls_last("account_type")
    )
    return kpi.select(
        "txn_month",
        "txn_year",
        "bank",
        "tot_txns",
        F.lag("tot_txns").over(bank_window).alias("prev_month_txn"),
    ).withColumn(
        "mom_growth_pct", percent_change(F.col("tot_txns"), F.col("prev_month_txn"))
    )


def yoy_txn_growth(kpi: DataFrame) -> DataFrame:
    """Sum `tot_txns` by bank and year, with growth over the previous available year."""
    return (
        kpi.groupBy("txn_year", "bank")
        .agg(F.sum("tot_txns").alias("yearly_trxn"))
        .withColumn("prev_year_txn", _previous_year_value("yearly_trxn"))
        .withColumn(
            "yoy_growth_pct",
            percent_change(F.col("yearly_trxn"), F.col("prev_year_txn")),
        )
        .orderBy(F.asc_nulls_last("bank"), "txn_year")
    )


def yoy_balance_growth(kpi: DataFrame) -> DataFrame:
    """Average `tot_balance` by bank and year, with growth over the previous available year."""
    yearly_totals = kpi.groupBy("txn_year", "bank").agg(
        F.sum("tot_balance").alias("balance"), F.count("tot_balance").alias("rows")
    )
    balance = F.col("balance")
    row_count = F.col("rows")
    prev_balance = _previous_year_value("balance")
    prev_row_count = _previous_year_value("rows")
    # Cross-multiply to compare the two means without rounding error.
    growth_pct = percent_change(balance * prev_row_count, prev_balance * row_count)
    return yearly_totals.select(
        "txn_year",
        "bank",
        safe_divide(balance, row_count).alias("yearly_balance"),
        safe_divide(prev_balance, prev_row_count).alias("prev_year_avg_balance"),
        growth_pct.alias("yoy_avg_balance_growth_pct"),
    ).orderBy(F.asc_nulls_last("bank"), "txn_year")


def _previous_year_value(column: str) -> Column:
    return F.lag(column).over(Window.partitionBy("bank").orderBy("txn_year"))
