"""Event logs derived from the ledger stream: high-cost alerts and matched transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countinghouse.functions.entries import (
    is_credit,
    is_withdrawal,
    txn_month,
    txn_year,
)
from countinghouse.functions.fees import STANDARD_FEES, FeeSchedule
from countinghouse.operators.cleaning import shift_dates
from countinghouse.operators.history import prune_history
from countinghouse.operators.joins import (
    count_copies,
    expand_copies,
    skew_aware_salted_join,
    filter_not_null,
)
from countinghouse.operators.sizing import scoped_shuffle_sizing
from countinghouse.sources import parts
from countinghouse.sources.scratch import discard, materialize
from countinghouse.sources.warehouse import Table, Warehouse
from countinghouse.streaming import runner

_TRANSFER_JOIN_KEYS = ["from_account", "to_account", "amount"]


def alert_table(warehouse: Warehouse) -> Table:
    return warehouse.table("high_cost_alerts")


def transfer_table(warehouse: Warehouse) -> Table:
    return warehouse.table("matched_transfers")


def start_high_cost_alerts(
    warehouse: Warehouse,
    ledger: DataFrame,
    follow: bool = False,
    min_entries: int = 3,
    fees: FeeSchedule = STANDARD_FEES,
) -> StreamingQuery:
    """Log one alert when an account reaches `min_entries` distinct high-cost entries in a month.

    The state for each account-month is a theta sketch that retains just enough 64-bit entry hashes
    to count up to the threshold. Unlike `dropDuplicates`, it stays small for high-volume accounts
    and deduplicates resent entries before the shuffle.
    """
    high_cost_df = filter_not_null(ledger, "account_id", "date").filter(
        fees.is_high_cost()
    )
    entry_sketch = F.theta_sketch_agg("entry", max(4, min_entries.bit_length()))
    alerts_df = (
        shift_dates(
            high_cost_df.withColumn("entry", F.to_json(F.struct(*ledger.columns)))
        )
        .groupBy("account_id", txn_year(), txn_month())
        .agg(F.theta_sketch_estimate(entry_sketch).alias("entries"))
        .filter(F.col("entries") >= min_entries)
        .drop("entries")
    )
    target = alert_table(warehouse).create_if_absent(alerts_df.schema)
    partition_col = parts.month_partition(
        F.make_date("txn_year", "txn_month", F.lit(1))
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(batch_df, "alerts")
        existing_df = target.read(
            batch_df.schema, parts.get_affected_partitions(batch_df, partition_col)
        )
        target.append(
            batch_df.join(existing_df, batch_df.columns, "left_anti"),
            label,
            partition_col,
        )
        discard(batch_df)

    return runner.start_aggregate(alerts_df, write_batch, target, follow)


def start_transfer_matching(
    warehouse: Warehouse, ledger: DataFrame, follow: bool = False, max_days: int = 3
) -> StreamingQuery:
    """Log each withdrawal and credit that form the two legs of a transfer between accounts.

    The credit is dated at most `max_days` after the withdrawal, but either leg may arrive any time
    before the other. Legs can never be evicted, so they are kept in a table, not in streaming state.
    The table is partitioned by month, and a batch reads only the months around its own legs.
    """
    target = transfer_table(warehouse)
    legs_table = warehouse.table("transfer_legs")
    nearby_months = [
        parts.month_partition(F.date_add("date", days))
        for days in range(-max_days, max_days + 1)
    ]

    def write_batch(batch_df: DataFrame, label: str) -> None:
        spark = batch_df.sparkSession
        batch_size = batch_df.count()
        with scoped_shuffle_sizing(spark, batch_size):
            new_df = materialize(
                count_copies(batch_df, *batch_df.columns), "transfer-legs"
            )
        history_df = legs_table.create_if_absent(new_df.schema).read(
            new_df.schema, parts.get_affected_partitions(new_df, *nearby_months)
        )
        with scoped_shuffle_sizing(spark, batch_size + history_df.count()):
            existing_df = prune_history(
                history_df, new_df, _TRANSFER_JOIN_KEYS, max_days
            )
            matched_df = _match_transfer_legs(
                new_df, existing_df.unionByName(new_df), max_days
            ).unionByName(_match_transfer_legs(existing_df, new_df, max_days))
            # Write matches first: a replay after a partial failure must not see its own legs stored.
            target.append(expand_copies(matched_df), label)
            legs_table.append(new_df, label, parts.month_partition())
        discard(new_df)

    return runner.start(
        _get_transfer_legs(ledger),
        write_batch,
        target.progress_folder("ledger"),
        follow,
    )


def _get_transfer_legs(ledger: DataFrame) -> DataFrame:
    account = F.col("account_id")
    counterparty = F.col("account")
    return (
        filter_not_null(ledger, "date")
        .filter(
            (is_withdrawal() | is_credit())
            & (account != counterparty)
            & (F.col("amount") > 0)
        )
        .select(
            F.when(is_withdrawal(), account)
            .otherwise(counterparty)
            .alias("from_account"),
            F.when(is_withdrawal(), counterparty)
            .otherwise(account)
            .alias("to_account"),
            "amount",
            "date",
            "trans_id",
            is_withdrawal().alias("is_sent"),
        )
    )


def _match_transfer_legs(
    sent_candidates_df: DataFrame, received_candidates_df: DataFrame, max_days: int
) -> DataFrame:
    """Match legs with a binned range join, so legs that are far apart are never compared.

    A matching credit falls into the same date bin (`period`) as its withdrawal, or the next one.
    """
    current_period, last_period = (
        F.floor((F.unix_date("date") + days) / (max_days + 1)) for days in (0, max_days)
    )
    sent_df = sent_candidates_df.filter(F.col("is_sent")).select(
        *_TRANSFER_JOIN_KEYS,
        F.explode(F.sequence(current_period, last_period)).alias("period"),
        F.col("trans_id").alias("sent_id"),
        F.col("date").alias("sent_date"),
        F.col("copies").alias("sent_copies"),
    )
    received_df = received_candidates_df.filter(~F.col("is_sent")).select(
        *_TRANSFER_JOIN_KEYS,
        current_period.alias("period"),
        F.col("trans_id").alias("received_id"),
        F.col("date").alias("received_date"),
        F.col("copies").alias("received_copies"),
    )
    return (
        skew_aware_salted_join(sent_df, received_df, [*_TRANSFER_JOIN_KEYS, "period"])
        .filter(F.datediff("received_date", "sent_date").between(0, max_days))
        .select(
            "from_account",
            "to_account",
            "sent_id",
            "received_id",
            "sent_date",
            "received_date",
            "amount",
            (F.col("sent_copies") * F.col("received_copies")).alias("copies"),
        )
    )
