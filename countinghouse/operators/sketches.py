"""Approximate metrics from mergeable sketches, avoiding the shuffles that exact results need."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.concurrency import run_concurrently
from countinghouse.functions.entries import is_credit, txn_month, txn_year
from countinghouse.operators.activity import summarize_activity
from countinghouse.operators.joins import (
    lookup_join,
    skew_aware_salted_join,
    union_by_name,
    filter_not_null,
)
from countinghouse.operators.performance import KPI_GRAIN, month_sets, explode_months
from countinghouse.schemas import MONEY
from countinghouse.sources.scratch import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%, so 5% is six standard errors.
HLL_BITS = 14
# A KLL sketch of this size has a rank error of about 0.1%.
KLL_SIZE = 3000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_active_account_sketches(ledger: DataFrame) -> DataFrame:
    """Compute the exact `txn_count` and an HLL sketch of active `accounts` per bank and month."""
    return (
        filter_not_null(ledger, "account_id", "date")
        .groupBy("bank", txn_year(), txn_month())
        .agg(
            F.count("*").alias("txn_count"),
            F.hll_sketch_agg("account_id", HLL_BITS).alias("accounts"),
        )
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate each bank's active accounts by month, year and overall."""
    group_cols = ["bank", "txn_year", "txn_month"]
    return sketches.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.sum("txn_count").alias("txn_count"),
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts"),
    )


def estimate_banking_kpi_counts(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Estimate the banking KPI's distinct counts, skipping balances and the duplicate ID shuffle.

    Counts of accounts and of transaction IDs that occur once are additive. Only duplicate IDs are
    sketched, per KPI group and before the shuffle.
    """
    activity, months = run_concurrently(
        ledger.sparkSession,
        lambda: summarize_activity(ledger),
        lambda: _get_months_ending_in_credit(ledger, accounts),
    )
    exact_counts = explode_months(
        activity.per_account.join(months, "account_id")
    ).select(*KPI_GRAIN, "account_id", F.col("unique_ids").alias("ids"))
    estimated_counts = (
        explode_months(lookup_join(activity.repeated_ids, months, ["account_id"]))
        .groupBy(*KPI_GRAIN)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("trans_id", HLL_BITS)).alias("ids"))
    )
    return (
        union_by_name([exact_counts, estimated_counts])
        .groupBy(*KPI_GRAIN)
        .agg(F.count("account_id").alias("tot_account"), F.sum("ids").alias("tot_txns"))
    )


def estimate_balance_quantiles(
    ledger: DataFrame, accounts: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of ledger balances per account type and year.

    Balances are sketched as integer cents, so each estimate exactly matches an observed balance.
    """
    balances = filter_not_null(ledger, "balance").select(
        "account_id", txn_year(), (F.col("balance") * 100).cast("long").alias("cents")
    )
    account_types = accounts.select("account_id", "account_type").distinct()
    estimates = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(list(quantiles.values()))
    )
    return (
        skew_aware_salted_join(balances, account_types, ["account_id"])
        .groupBy("account_type", "txn_year")
        .agg(
            F.count("*").alias("value_count"),
            F.kll_sketch_agg_bigint("cents", KLL_SIZE).alias("sketch"),
        )
        .withColumn("cents", estimates.cast("array<decimal(19,0)>"))
        .withColumns(
            {
                name: (F.col("cents")[index] / 100).cast(MONEY)
                for index, name in enumerate(quantiles)
            }
        )
        .drop("sketch", "cents")
    )


def find_frequent_counterparties(
    ledger: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Find counterparties in at least `1 / inverse_support` of the entries that have one.

    A Misra-Gries pass finds at most `2 * inverse_support` candidates with no false negatives. A
    second pass counts only those exactly, so the long tail of rare counterparties is never shuffled.
    """
    counterparties = filter_not_null(ledger, "account").select("account")
    candidates = counterparties.freqItems(
        ["account"], support=0.5 / inverse_support
    ).first()[0]
    return (
        counterparties.filter(F.col("account").isin(candidates))
        .groupBy("account")
        .agg(F.count("*").alias("txn_count"))
        .filter(
            F.col("txn_count") * inverse_support
            >= counterparties.select(F.count("*")).scalar()
        )
    )


def _get_months_ending_in_credit(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return materialized `month_sets` for the months whose last active day has a credit."""
    ends_in_credit = F.max(F.when(is_credit(), F.col("date"))) == F.max("date")
    months = (
        filter_not_null(ledger, "account_id", "date")
        .groupBy("account_id", txn_year(), txn_month())
        .agg(ends_in_credit.alias("ends_in_credit"))
        .filter("ends_in_credit")
        .join(
            accounts.select("account_id", "account_type").distinct(),
            "account_id",
            "left",
        )
    )
    return materialize(month_sets(months), "month-sets")
