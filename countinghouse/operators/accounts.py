"""Account usage metrics and salary account bonuses."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from countinghouse import labels
from countinghouse.functions.arithmetic import safe_divide, divide_and_round
from countinghouse.functions.dates import month_index, month_start
from countinghouse.functions.entries import is_client_activity, latest_date, txn_year
from countinghouse.operators.joins import count_copies, filter_not_null
from countinghouse.schemas import MONEY, MONEY_TOTAL

# Bonus rates for salary accounts, keyed by the threshold that the average balance must exceed.
BONUS_RATES = {
    20_000: Decimal("0.02"),
    40_000: Decimal("0.03"),
    60_000: Decimal("0.04"),
    80_000: Decimal("0.05"),
}
BONUS_TYPE = DecimalType(38, 4)


def ledger_aggregates() -> list[Column]:
    """Return aggregate expressions that sum `balance` and `amount` and count non-null `balances`."""
    return [
        F.sum("balance").alias("balance"),
        F.sum("amount").alias("amount"),
        F.count("balance").alias("balances"),
    ]


def compute_account_totals(ledger: DataFrame, *periods: Column) -> DataFrame:
    """Compute the entry count and `ledger_aggregates` for each account, overall or per period."""
    entry_count = F.count("*").alias("entries")
    return ledger.groupBy("account_id", *periods).agg(entry_count, *ledger_aggregates())


def compute_yearly_totals(ledger: DataFrame) -> DataFrame:
    return compute_account_totals(ledger, txn_year())


def aggregate_usage_by_type(per_account: DataFrame) -> DataFrame:
    """Sum per-account `entries`, `balance` and `amount` by account type, weighted by `copies`."""
    row_count = F.col("copies")
    return per_account.groupBy("account_type").agg(
        F.sum(F.col("entries") * row_count).alias("trxn_count_by_account"),
        F.sum(F.col("balance") * row_count)
        .cast(MONEY_TOTAL)
        .alias("total_balance_by_acc"),
        F.sum(F.col("amount") * row_count).alias("trxn_volume_vy_acc"),
    )


def compute_account_usage(totals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the entry count, total balance and transaction volume per account type.

    Accepts `compute_account_totals` output at any grain. An entry counts once per matching row in
    `accounts`, so entries of unknown accounts are excluded.
    """
    account_types = count_copies(accounts, "account_id", "account_type")
    return aggregate_usage_by_type(totals.join(account_types, "account_id"))


def compute_salary_bonus(
    totals: DataFrame, accounts: DataFrame, rates: Mapping[int, Decimal] = BONUS_RATES
) -> DataFrame:
    """Compute each account's yearly bonus from `compute_yearly_totals` output.

    For a salary account, the rounded average of the year's entry balances determines the rate
    applied to their sum. Where no rate applies, the bonus column holds that average rather than 0.
    """
    avg_balance = divide_and_round(F.col("balance"), F.col("balances"), places=2)
    yearly_balances = totals.join(
        count_copies(accounts, "account_id", "account_type"), "account_id"
    ).select(
        "account_id",
        F.col("txn_year").alias("year_x"),
        avg_balance.cast(MONEY).alias("avg_balance"),
        (F.col("balance") * F.col("copies")).cast(MONEY_TOTAL).alias("year_blnc"),
        "account_type",
    )
    rate = _bonus_rate("avg_balance", rates)
    is_eligible = (F.col("account_type") == labels.SALARY_ACCOUNT) & (rate > 0)
    bonus = F.when(is_eligible, F.col("year_blnc") * rate).otherwise(
        F.col("avg_balance")
    )
    return yearly_balances.withColumn("bonus_salaried_account", bonus.cast(BONUS_TYPE))


def compute_bonus_tier_changes(
    bonuses: DataFrame,
    daily_balances: DataFrame,
    rates: Mapping[int, Decimal] = BONUS_RATES,
) -> DataFrame:
    """How salary accounts would change bonus tier if their time-weighted mean balance decided it.

    Takes `salary_bonus` and `balances.average_daily_balance`. Gives one row per year and pair of
    rates, where 0 means no bonus, with the bonuses really due at each rate.
    """
    with_rates = (
        bonuses.filter(F.col("account_type") == labels.SALARY_ACCOUNT)
        .withColumnRenamed("year_x", "balance_year")
        .join(daily_balances, ["account_id", "balance_year"])
        .filter(F.col("year_blnc").isNotNull())
        .withColumn("rate", _bonus_rate("avg_balance", rates))
        .withColumn("time_weighted_rate", _bonus_rate("avg_daily_balance", rates))
    )
    bonus_base = F.col("year_blnc")
    return with_rates.groupBy("balance_year", "rate", "time_weighted_rate").agg(
        F.count("*").alias("account_count"),
        F.sum(bonus_base * F.col("rate")).cast(BONUS_TYPE).alias("bonus_total"),
        F.sum(bonus_base * F.col("time_weighted_rate"))
        .cast(BONUS_TYPE)
        .alias("time_weighted_total"),
    )


def find_dormant_accounts(
    ledger: DataFrame, accounts: DataFrame, max_idle_days: int = 180
) -> DataFrame:
    """Find accounts with no client activity for over `max_idle_days`, as of the latest entry.

    Accounts that were never used count as idle from their opening date.
    """
    last_activity = (
        ledger.filter(is_client_activity())
        .groupBy("account_id")
        .agg(F.max("date").alias("last_activity"))
    )
    idle_days = F.datediff(
        latest_date(ledger), F.coalesce("last_activity", "opened")
    ).cast("long")
    return (
        accounts.select("account_id", "account_type", F.col("date").alias("opened"))
        .distinct()
        .join(last_activity, "account_id", "left")
        .select(
            "account_id", "account_type", "last_activity", idle_days.alias("idle_days")
        )
        .filter(F.col("idle_days") > max_idle_days)
    )


def compute_cohort_retention(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the share of each opening-month cohort with client activity, by months since opening."""
    cohorts = (
        filter_not_null(accounts, "date")
        .select("account_id", month_start("date").alias("cohort_month"))
        .distinct()
    )
    active_months = (
        filter_not_null(ledger, "date")
        .filter(is_client_activity())
        .select("account_id", month_start("date").alias("month"))
        .distinct()
    )
    cohort_activity = (
        active_months.join(cohorts, "account_id")
        .withColumn("months_since", month_index("month") - month_index("cohort_month"))
        .filter(F.col("months_since") >= 0)
    )
    return (
        count_copies(
            cohort_activity, "cohort_month", "months_since", name="active_accounts"
        )
        .join(count_copies(cohorts, "cohort_month", name="cohort_size"), "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_accounts")
        .withColumn(
            "active_share", safe_divide(F.col("active_accounts"), F.col("cohort_size"))
        )
    )


def get_account_owners(links: DataFrame) -> DataFrame:
    """Return the distinct pairs of `account_id` and owner `client_id`."""
    owners = links.filter(F.col("type") == labels.OWNER).select(
        "account_id", "client_id"
    )
    return filter_not_null(owners, "account_id", "client_id").distinct()


def _bonus_rate(avg_balance_col: str, rates: Mapping[int, Decimal]) -> Column:
    rate_expr = F.lit(Decimal(0))
    for threshold, rate in sorted(rates.items()):
        rate_expr = F.when(F.col(avg_balance_col) > threshold, rate).otherwise(
            rate_expr
        )
    return rate_expr
