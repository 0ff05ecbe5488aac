"""Score how well a document's word order matches other documents in the same language.

Adjacent word pairs (bigrams) are counted across all documents, keyed by a 64-bit hash. A pair is
typical if more of the other documents contain it in this order than reversed, and atypical if
fewer do. In shuffled text both outcomes are equally likely, regardless of word frequency.
"""

import math
import tempfile
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.llm.arrays import expand_indices, mix64, find_run_starts
from countinghouse.llm.batches import (
    WORD_BYTE_MASK,
    Batches,
    Texts,
    split_batch,
    release_memory,
)
from countinghouse.operators.joins import union_by_name
from countinghouse.sources.scratch import discard, materialize

# Pairs are split across this many passes, so only one pass's data is on disk at a time.
NUM_PASSES = 2
# Target number of pair occurrences per shard. A task holds one shard's distinct pairs in memory.
PAIRS_PER_SHARD = 2**21

_PACKED_DTYPES = {"pairs": np.uint64, "doc_ids": np.int64, "weights": np.float32}
_SHARDS_SCHEMA = "shard long, pairs binary, doc_ids binary, weights binary"
_VOTES_SCHEMA = "shard long, doc_ids binary, votes binary"
_TOTALS_SCHEMA = "doc_id long, lead long, n_pairs long"


def score_word_order(texts: DataFrame, word_count: int) -> DataFrame:
    """Score the word order of each `text`, given its `language` and `weight`.

    Returns one row per `doc_id`. `n_pairs` counts its distinct typical or atypical pairs, and
    `word_order` ranges from -1 (all atypical) to 1 (all typical). Documents with no such pairs
    are omitted. `word_count` only determines the number of shards.
    """
    texts = texts.select("doc_id", "language", "text", "weight")
    shards = max(math.ceil(word_count / NUM_PASSES / PAIRS_PER_SHARD), 1)
    sum_exprs = [F.sum(name).alias(name) for name in ("lead", "n_pairs")]

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _compute_shard_votes(batches, shards)

    pass_totals = []
    for pass_index in range(NUM_PASSES):
        sharded_pairs = texts.mapInArrow(
            partial(_shard_word_pairs, turn=pass_index, shards=shards), _SHARDS_SCHEMA
        )
        votes = sharded_pairs.groupBy("shard").applyInArrow(
            compute_votes, _VOTES_SCHEMA
        )
        pass_totals.append(
            materialize(
                votes.groupBy("shard").applyInArrow(_aggregate_votes, _TOTALS_SCHEMA),
                "votes",
            )
        )
    totals = union_by_name(pass_totals).groupBy("doc_id").agg(*sum_exprs)
    mean_vote = (F.col("lead") / F.col("n_pairs")).alias("word_order")
    scores = materialize(totals.select("doc_id", "n_pairs", mean_vote), "word-order")
    discard(*pass_totals)
    return scores


def _extract_word_pairs(
    rows: pa.RecordBatch, turn: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract each document's distinct pairs for pass `turn`, as arrays matching `_PACKED_DTYPES`.

    Each pair takes its majority direction within the document, and ties are dropped. The hashes
    of a pair and its reverse differ only in the lowest bit.
    """
    texts = Texts.of(pc.utf8_lower(rows["text"]))
    words = texts.words(WORD_BYTE_MASK)
    row_indices, word_offsets = expand_indices(np.maximum(np.diff(words.bounds) - 1, 0))
    hashes = texts.hashes(words)
    left_indices = words.bounds[row_indices] + word_offsets
    selected = np.flatnonzero(
        (hashes[left_indices] + hashes[left_indices + 1]) % NUM_PASSES == turn
    )
    row_indices, left, right = (
        row_indices[selected],
        hashes[left_indices[selected]],
        hashes[left_indices[selected] + 1],
    )
    languages = rows["language"].to_numpy().view(np.uint64)[row_indices]
    pairs = (
        mix64(mix64(np.minimum(left, right) ^ languages) + np.maximum(left, right)) << 1
    )
    doc_pair_keys = pairs + mix64(row_indices.view(np.uint64))
    order = np.argsort(doc_pair_keys)
    starts = find_run_starts(doc_pair_keys[order])
    net_directions = np.add.reduceat(
        ((left < right).astype(np.int64) - (left > right))[order], starts
    )
    pair_indices = order[starts[net_directions != 0]]
    doc_ids, weights = (
        rows[name].to_numpy()[row_indices[pair_indices]]
        for name in ("doc_id", "weight")
    )
    return (
        pairs[pair_indices] | (net_directions[net_directions != 0] > 0),
        doc_ids,
        weights.astype(np.float32),
    )


def _shard_word_pairs(batches: Batches, turn: int, shards: int) -> Batches:
    """Pack pairs into one row per batch and shard, sorted by document so the ids compress well."""
    for batch in batches:
        extracted = [_extract_word_pairs(chunk, turn) for chunk in split_batch(batch)]
        pairs, doc_ids, weights = map(np.concatenate, zip(*extracted, strict=True))
        order = np.argsort(doc_ids)
        pairs = pairs[order]
        doc_ids = doc_ids[order]
        weights = weights[order]
        yield _pack_by_shard(
            pairs >> 1, shards, pairs=pairs, doc_ids=doc_ids, weights=weights
        )
    release_memory()


def _pack_by_shard(
    hashes: np.ndarray, shards: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition `columns` into one row of packed bytes per non-empty shard, preserving order."""
    shard_ids = (hashes % shards).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    starts = find_run_starts(shard_ids[order])
    packed = {"shard": shard_ids[order[starts]].astype(np.int64)}
    for name, values in columns.items():
        buffers = [chunk.tobytes() for chunk in np.split(values[order], starts)[1:]]
        packed[name] = pa.array(buffers, pa.binary())
    return pa.record_batch(packed)


def _compute_shard_votes(batches: Batches, shards: int) -> Batches:
    """Count one shard's pairs, then emit a vote for each typical or atypical occurrence.

    Occurrences are spilled to disk because a single pair may appear in every document.
    """
    seen_pairs = np.empty(0, np.uint64)
    counts = np.empty(0)
    with tempfile.TemporaryFile() as spill_file:
        for batch in batches:
            pairs, doc_ids, weights = (
                np.frombuffer(Texts.of(batch[name]).data, dtype)
                for name, dtype in _PACKED_DTYPES.items()
            )
            unique_pairs, inverse = np.unique(pairs, return_inverse=True)
            for values in (unique_pairs, inverse, doc_ids):
                np.save(spill_file, values)
            seen_pairs = np.append(seen_pairs, unique_pairs)
            counts = np.append(counts, np.bincount(inverse, weights))
            order = np.argsort(seen_pairs, kind="stable")
            starts = find_run_starts(seen_pairs[order])
            seen_pairs, counts = seen_pairs[order[starts]], np.add.reduceat(
                counts[order], starts
            )
        pair_votes = _classify_pair_order(seen_pairs, np.ceil(counts))
        spill_size = spill_file.tell()
        spill_file.seek(0)
        while spill_file.tell() < spill_size:
            unique_pairs, inverse, doc_ids = (np.load(spill_file) for _ in range(3))
            votes = pair_votes[np.searchsorted(seen_pairs, unique_pairs)][inverse]
            doc_ids, votes = doc_ids[votes != 0], votes[votes != 0]
            yield _pack_by_shard(
                mix64(doc_ids.view(np.uint64)), shards, doc_ids=doc_ids, votes=votes
            )
    release_memory()


def _aggregate_votes(rows: pa.Table) -> pa.Table:
    """Return the sum and count of votes for each document in one shard."""
    doc_ids = np.frombuffer(Texts.of(rows["doc_ids"]).data, np.int64)
    votes = np.frombuffer(Texts.of(rows["votes"]).data, np.int8)
    doc_ids, inverse, vote_counts = np.unique(
        doc_ids, return_inverse=True, return_counts=True
    )
    vote_sums = np.bincount(inverse, votes).astype(np.int64)
    return pa.table({"doc_id": doc_ids, "lead": vote_sums, "n_pairs": vote_counts})


def _classify_pair_order(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Classify sorted pairs as typical (1), atypical (-1) or tied (0).

    The contribution of a document and its duplicates is excluded from the pair's count.
    """
    reverse_counts = np.zeros(len(pairs))
    match_indices = np.flatnonzero(pairs[:-1] ^ pairs[1:] == 1)
    reverse_counts[match_indices], reverse_counts[match_indices + 1] = (
        counts[match_indices + 1],
        counts[match_indices],
    )
    return np.sign(counts - 1 - reverse_counts).astype(np.int8)
