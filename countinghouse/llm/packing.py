"""Pack documents into fixed-capacity training sequences with bulk-synchronous best-fit bin packing.

Each superstep matches the longest pending pieces against all gaps (unused sequence capacity):

1. Open new sequences, up to a lower bound on the number those pieces need.
2. Range-partition and sort pieces and gaps together by descending size.
3. Scan in that order, assigning each piece to the smallest free gap that fits it.
   Pieces competing for a gap are assigned by rank, with later ones taking the next larger gaps.
4. Shrink the gaps and repeat with the remaining pieces.

Only the piece and gap counts per size are collected to the driver: at most `2 * capacity` rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.functions.expressions import nested_literal
from countinghouse.llm.arrays import expand_indices
from countinghouse.llm.batches import Batches
from countinghouse.llm.documents import select_document_texts
from countinghouse.llm.tokens import (
    pack_token_ids,
    broadcast_tokenizer,
    tokenize_batches,
)
from countinghouse.operators.joins import union_by_name
from countinghouse.operators.ranking import numbered
from countinghouse.sources.scratch import materialize

# Defer a piece while another is at least this many times as long, saving it for leftover gaps.
PRECEDENCE = 4
# Deferring has no benefit once the longest piece fits into a sequence this many times.
SMALL_PIECES = 8


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns `doc_id`, the 0-based `piece` index, its `start` in the document, its `length`, and its
    `ids` as little-endian unsigned 32-bit integers. Null or empty text yields only `end_id`. Rows
    with a null id are dropped, and the rest are deduplicated by id.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def split_documents(batches: Batches) -> Batches:
        for batch, ids, bounds in tokenize_batches(batches, tokenizer, end_id):
            doc_indices, piece_indices = expand_indices(-(-np.diff(bounds) // capacity))
            piece_bounds = np.append(
                bounds[doc_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_bounds),
                    "ids": pack_token_ids(ids, piece_bounds),
                }
            )

    return select_document_texts(documents).mapInArrow(
        split_documents, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in it, both allocated contiguously from 0.

    Pieces are keyed by `doc_id` and `piece`, which also break ties, and must have a `length` from 1
    to `capacity`. Other columns pass through, so large ones are best joined back afterwards, as in
    `assemble_sequences`. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    state = pieces.select(
        F.struct("*").alias("item"),
        F.col("length").cast("int").alias("size"),
        *(F.lit(None).cast("long").alias(name) for name in ("sequence_id", "offset")),
    )
    states = [materialize(state, "pieces")]
    next_id = 0
    while True:
        state = states[-1]
        piece_counts, gap_counts = _count_sizes(state, capacity)
        if not piece_counts.any():
            break
        shortest, longest = np.flatnonzero(piece_counts)[[0, -1]].tolist()
        min_size = longest // PRECEDENCE + 1 if longest * SMALL_PIECES > capacity else 1
        piece_counts[:min_size] = 0
        n_new = min_sequences_needed(piece_counts, gap_counts)
        new_gaps = pieces.sparkSession.range(next_id, next_id + n_new).select(
            "id", F.lit(capacity)
        )
        gap_counts[capacity] += n_new
        next_id += n_new
        gaps = state.filter(F.col("item").isNull() & (F.col("size") >= shortest))
        gaps = gaps.select("sequence_id", F.col("size").alias("room")).union(new_gaps)
        pending = state.filter(F.col("sequence_id").isNull()).select("item", "size")
        states.append(_run_superstep(pending, gaps, piece_counts, gap_counts))
    assigned = union_by_name(states).filter(F.col("offset").isNotNull())
    return assigned.select("item.*", "sequence_id", "offset")


def assemble_sequences(pieces: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its packed `ids`, `doc_ids` and `lengths`.

    `pieces` is the output of `tokenize_and_split`, and `assignments` the output of `pack_pieces`.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.select("doc_id", "piece", "length", "ids")
        .join(
            assignments.select("doc_id", "piece", "sequence_id", "offset"),
            ["doc_id", "piece"],
        )
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("of"))
        .select(
            "sequence_id",
            F.aggregate(
                "of.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("of.doc_id").alias("doc_ids"),
            F.col("of.length").alias("lengths"),
        )
    )


def min_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences, given piece and gap counts by size.

    For each size, pieces at least that large need enough space and slots in gaps that fit them.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(capacity + 1)
    piece_sizes = np.flatnonzero(piece_counts)
    space_deficit = _reverse_cumsum((piece_counts - gap_counts) * sizes)[piece_sizes]
    available_slots = [gap_counts @ (sizes // size) for size in piece_sizes]
    slot_deficit = _reverse_cumsum(piece_counts)[piece_sizes] - available_slots
    bounds = -(-space_deficit // capacity), -(
        -slot_deficit // (capacity // piece_sizes)
    )
    return int(np.max(bounds, initial=0))


def _count_sizes(state: DataFrame, capacity: int) -> np.ndarray:
    """Count pending pieces and gaps by size."""
    size = F.when(F.col("size").between(1, capacity), F.col("size"))
    grouped = state.filter(F.col("offset").isNull()).groupBy(
        F.col("sequence_id").isNotNull(), size
    )
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in grouped.count().collect():
        if size is None:
            raise ValueError(f"a piece must have a length from 1 to {capacity}")
        counts[int(is_gap), size] = count
    return counts


def _run_superstep(
    pending: DataFrame,
    gaps: DataFrame,
    piece_counts: np.ndarray,
    gap_counts: np.ndarray,
) -> DataFrame:
    """Run one superstep and return the assigned pieces, pending pieces and remaining gaps.

    Only pieces with a size in `piece_counts` are eligible. Each gap yields a slot of its own size,
    plus more while any piece is guaranteed to fit, so it can take several short pieces in one step.
    """
    capacity = len(piece_counts) - 1
    shortest, longest = np.flatnonzero(piece_counts)[[0, -1]].tolist()
    slot_counts = _count_slots(piece_counts, gap_counts)
    slot_sizes = F.sequence("room", F.least("room", F.lit(longest)), F.lit(-longest))
    slots = gaps.withColumn("size", F.explode(slot_sizes))
    slots = slots.filter(F.col("size") <= int(np.flatnonzero(slot_counts)[-1]))
    is_eligible = F.col("size") >= shortest
    order = [
        F.desc("size"),
        F.asc_nulls_last("sequence_id"),
        "item.doc_id",
        "item.piece",
    ]
    with numbered(
        union_by_name([slots, pending]).filter(is_eligible), order
    ) as entries:
        by_depth = Window.partitionBy(_stack_depth(piece_counts, slot_counts)).orderBy(
            "position"
        )
        slot = F.lag(F.struct("sequence_id", "room")).over(by_depth)
        matched = (
            entries.withColumn("slot", slot)
            .filter(F.col("item").isNotNull())
            .select("item", "size", "position", "slot.*")
        )
        state = union_by_name(
            [_fill_gaps(matched, gaps, capacity), pending.filter(~is_eligible)]
        )
        return materialize(state, "packing")


def _count_slots(piece_counts: np.ndarray, gap_counts: np.ndarray) -> np.ndarray:
    """Count slots by size, skipping sizes so large that every piece has a tighter fit."""
    shortest, longest = np.flatnonzero(piece_counts)[[0, -1]]
    counts = np.zeros_like(gap_counts)
    counts[shortest:longest] = gap_counts[shortest:longest]
    slots_needed = piece_counts.sum()
    for size in range(longest, len(counts)):
        if slots_needed > 0:
            counts[size] = gap_counts[size::longest].sum()
            slots_needed -= counts[size]
    return counts


def _stack_depth(piece_counts: np.ndarray, slot_counts: np.ndarray) -> Column:
    """Return the depth of the free-slot stack at which the scan processes each slot or piece.

    In descending size order, each slot is pushed and each piece pops the top (smallest) slot. Depth
    is derived from row position, so tasks run independently. A piece's slot is the previous row at
    the same depth, and each depth has at most one slot and one piece of each size.
    """
    size, position = F.col("size"), F.col("position")
    longer_pieces = nested_literal(
        (_reverse_cumsum(piece_counts) - piece_counts).tolist(), "array<bigint>"
    )
    earlier_slots = nested_literal(
        _reverse_cumsum(slot_counts).tolist(), "array<bigint>"
    )
    slot_depth = position + 1 - 2 * longer_pieces[size]
    return F.when(F.col("item").isNull(), slot_depth).otherwise(
        2 * earlier_slots[size] - position
    )


def _fill_gaps(matched: DataFrame, gaps: DataFrame, capacity: int) -> DataFrame:
    """Assign contiguous offsets to each sequence's pieces and subtract their sizes from its gap."""
    partition_key = F.coalesce("sequence_id", -1 - F.col("position"))
    running_window = Window.partitionBy(partition_key).orderBy(
        F.asc_nulls_last("position")
    )
    remaining = F.col("room") - F.zeroifnull(F.sum("size").over(running_window))
    return (
        union_by_name([matched, gaps])
        .withColumn("left", remaining)
        .select(
            "item",
            F.coalesce("size", "left").cast("int").alias("size"),
            "sequence_id",
            (capacity - F.col("left") - F.col("size")).alias("offset"),
        )
        .filter(F.col("size") > 0)
    )


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    """Return suffix sums: for each size, the total count for that size and all larger ones."""
    return np.cumsum(counts[::-1])[::-1]
