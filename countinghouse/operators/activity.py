"""Ledger activity pre-aggregated to one row per account and bank.

Several KPIs are defined over a join of an account's entries with its months, cards or loans. Using
these counts instead avoids the join fan-out and reduces a high-volume account to a few rows.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.entries import is_credit, is_withdrawal
from countinghouse.operators.joins import (
    fits_broadcast,
    skew_aware_salted_join,
    filter_not_null,
)
from countinghouse.sources.scratch import materialize, materialize_and_count


class ActivitySummary(NamedTuple):
    """Aggregates for counting distinct transaction IDs over any set of accounts.

    Nearly every ID occurs once in the ledger. These are counted per account in `unique_ids`, which
    is additive. Possible duplicates are listed individually so that each can be counted once.
    """

    # account_id, bank, entries, credits, withdrawals, unique_ids
    per_account: DataFrame
    # account_id, bank, trans_id
    repeated_ids: DataFrame


def count_entries_per_bank(ledger: DataFrame) -> DataFrame:
    """Count all `entries` and `numbered_entries` (non-null `trans_id`) per account and bank."""
    return ledger.groupBy("account_id", "bank").agg(
        F.count("*").alias("entries"), F.count("trans_id").alias("numbered_entries")
    )


def flag_duplicate_ids(ledger: DataFrame) -> DataFrame:
    """Add `id_may_repeat`, which is false only if no other row has the same transaction ID.

    Duplicate ID bitmaps are computed eagerly in a separate job. If they are small enough to
    broadcast, the entries are not shuffled. Otherwise they are shuffled once.
    """
    bitmaps, bitmap_count = materialize_and_count(
        _build_duplicate_id_bitmaps(ledger), "repeated-ids"
    )
    entries = ledger.withColumn("_block", _id_block())
    if fits_broadcast(bitmap_count):
        with_bitmaps = entries.join(F.broadcast(bitmaps), "_block", "left")
    else:
        with_bitmaps = skew_aware_salted_join(entries, bitmaps, ["_block"], "left")
    is_possible_duplicate = F.bit_get("_repeats", _id_bit()).eqNullSafe(1)
    return with_bitmaps.select(
        *ledger.columns, is_possible_duplicate.alias("id_may_repeat")
    )


def summarize_activity(ledger: DataFrame) -> ActivitySummary:
    """Aggregate entries with a non-null `account_id` into a materialized `ActivitySummary`."""
    entries = flag_duplicate_ids(
        filter_not_null(ledger, "account_id").select(
            "trans_id", "account_id", "bank", "type"
        )
    )
    # Every entry counts towards its account's row. Possible duplicates also emit a row for their ID.
    listed_ids = F.when(F.col("id_may_repeat"), F.array(F.lit(None), "trans_id"))
    summary = materialize(
        entries.withColumn("listed_id", F.explode_outer(listed_ids))
        .groupBy("account_id", "bank", "listed_id")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(is_credit()).alias("credits"),
            F.count_if(is_withdrawal()).alias("withdrawals"),
            F.count_if(F.col("trans_id").isNotNull() & ~F.col("id_may_repeat")).alias(
                "unique_ids"
            ),
        ),
        "activity",
    )
    return ActivitySummary(
        per_account=summary.filter(F.col("listed_id").isNull()).drop("listed_id"),
        repeated_ids=filter_not_null(summary, "listed_id").select(
            "account_id", "bank", F.col("listed_id").alias("trans_id")
        ),
    )


def _build_duplicate_id_bitmaps(ledger: DataFrame) -> DataFrame:
    """Build a `_repeats` bitmap of possible duplicates for each `_block` of 64 transaction IDs.

    IDs increase in booking order, so partial aggregation shuffles one row for a whole block of a
    task's entries. An ID that occurs twice sets its bit in the block's OR but not in its XOR. If
    such pairs do not account for the block's row count, some ID occurs more than twice, and every
    ID present in the block is flagged.
    """
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), _id_bit())
    seen_bits = F.bit_or(bit_mask)
    paired_bits = seen_bits.bitwiseXOR(F.bit_xor(bit_mask))
    occurs_at_most_twice = F.count("*") == F.bit_count(seen_bits) + F.bit_count(
        paired_bits
    )
    return (
        filter_not_null(ledger, "trans_id")
        .groupBy(_id_block().alias("_block"))
        .agg(
            F.when(occurs_at_most_twice, paired_bits)
            .otherwise(seen_bits)
            .alias("_repeats")
        )
        .filter(F.col("_repeats") != 0)
    )


def _id_block() -> Column:
    return F.shiftright("trans_id", 6)


def _id_bit() -> Column:
    return F.col("trans_id").bitwiseAND(63).cast("int")
