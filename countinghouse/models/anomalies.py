"""Detect anomalous monthly account activity for risk review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.functions.dates import month_index, month_start
from countinghouse.functions.entries import is_cash, is_credit, is_withdrawal
from countinghouse.models.features import as_double, log_scale
from countinghouse.operators.joins import null_safe_join, filter_not_null
from countinghouse.sources.scratch import materialize

# Minimum sample size for a z-score, counted in prior months or accounts of the same type.
MIN_COMPARISONS = 3
# Signals are log-scaled. This floor prevents stable accounts from being flagged for small changes.
MIN_STDDEV = 0.25


def compute_anomaly_scores(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Score each active account-month on activity, money flows, balance and preceding inactivity.

    `own_score` is the root mean square of the signals' z-scores against the account's full history,
    after subtracting each month's mean across all accounts. `peer_score` is the equivalent against
    accounts of the same type in the same month. Either is null if its sample is too small.

    `anomaly_score` is their geometric mean, with nulls treated as a neutral 1, so neither
    consistently large accounts nor months that are busy for all accounts rank high. `main_signal`
    names the most anomalous signal.
    """
    signals = _signal_expressions()
    signal_names = [*signals, "idle_gap"]
    month = month_index("month_start")
    idle_months = (
        month - 1 - F.lag(month).over(Window.partitionBy("account_id").orderBy(month))
    )
    account_months = (
        filter_not_null(ledger, "account_id", "date")
        .groupBy("account_id", month_start("date").alias("month_start"))
        .agg(
            F.count("*").alias("txn_count"),
            *(signals[name].alias(name) for name in signals),
        )
        .withColumn("idle_gap", F.log1p(F.zeroifnull(idle_months)))
        .join(
            accounts.select("account_id", "account_type").distinct(),
            "account_id",
            "left",
        )
    )
    with_z_scores = _add_historical_z_scores(
        _add_peer_z_scores(materialize(account_months, "account-months"), signal_names),
        signal_names,
    )
    signal_scores = [
        F.struct(
            _combine_scores(f"own_{name}", f"peer_{name}").alias("score"),
            F.lit(name).alias("name"),
        )
        for name in signal_names
    ]
    scores = {
        f"{prefix}_score": _root_mean_square(prefix, signal_names)
        for prefix in ("own", "peer")
    }
    return with_z_scores.withColumns(scores).select(
        "account_id",
        "month_start",
        "account_type",
        "txn_count",
        *scores,
        _combine_scores(*scores).alias("anomaly_score"),
        F.greatest(*signal_scores)["name"].alias("main_signal"),
    )


def _signal_expressions() -> dict[str, Column]:
    amount = as_double("amount")
    return {
        "activity": F.log1p(F.count("*")),
        "inflow": log_scale(F.sum(F.when(is_credit(), amount)), unit=10_000),
        "outflow": log_scale(F.sum(F.when(is_withdrawal(), amount)), unit=10_000),
        "cash_volume": log_scale(F.sum(F.when(is_cash(), amount)), unit=10_000),
        "lowest_balance": log_scale(F.min("balance"), unit=10_000),
    }


def _add_peer_z_scores(
    account_months: DataFrame, signal_names: Sequence[str]
) -> DataFrame:
    """Add each signal's peer z-score (`peer_*`) and difference from the monthly mean (`net_*`)."""
    peer_keys = ["account_type", "month_start"]
    month_window = Window.partitionBy("month_start")
    weight = F.col("peers") / F.sum("peers").over(month_window)
    peer_stats = (
        account_months.groupBy(peer_keys)
        .agg(
            F.count("*").alias("peers"),
            *(F.avg(name).alias(f"mean_{name}") for name in signal_names),
            *(F.stddev_pop(name).alias(f"deviation_{name}") for name in signal_names),
        )
        .withColumn("weight", weight)
        .withColumns(
            {
                f"overall_{name}": F.sum(F.col(f"mean_{name}") * F.col("weight")).over(
                    month_window
                )
                for name in signal_names
            }
        )
    )
    new_columns = {}
    for name in signal_names:
        mean = F.col(f"mean_{name}")
        stddev = F.col(f"deviation_{name}")
        new_columns[f"peer_{name}"] = _z_score(
            F.col(name), F.col("peers"), mean, stddev
        )
        new_columns[f"net_{name}"] = F.col(name) - F.col(f"overall_{name}")
    return null_safe_join(account_months, peer_stats, peer_keys).withColumns(
        new_columns
    )


def _add_historical_z_scores(
    account_months: DataFrame, signal_names: Sequence[str]
) -> DataFrame:
    """Add `own_*`, the z-score of each `net_*` signal against the account's prior months."""
    account_window = Window.partitionBy("account_id").orderBy("month_start")
    history_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
    new_columns = {}
    for name in signal_names:
        net = F.col(f"net_{name}")
        history_stats = (
            agg.over(history_window)
            for agg in (F.count("*"), F.avg(net), F.stddev_pop(net))
        )
        new_columns[f"own_{name}"] = _z_score(net, *history_stats)
    return account_months.withColumns(new_columns)


def _z_score(
    value: Column, sample_size: Column, mean: Column, stddev: Column
) -> Column:
    abs_z_score = F.abs(value - mean) / F.greatest(stddev, F.lit(MIN_STDDEV))
    return F.when(sample_size >= MIN_COMPARISONS, abs_z_score)


def _root_mean_square(prefix: str, signal_names: Sequence[str]) -> Column:
    return F.sqrt(
        sum(F.col(f"{prefix}_{name}") ** 2 for name in signal_names) / len(signal_names)
    )


def _combine_scores(own_column: str, peer_column: str) -> Column:
    return F.sqrt(
        F.coalesce(own_column, F.lit(1.0)) * F.coalesce(peer_column, F.lit(1.0))
    )
