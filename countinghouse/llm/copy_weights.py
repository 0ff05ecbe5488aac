"""Downweight exact and near duplicates so that each group counts as at most one document.

Raw corpus statistics are skewed towards heavily duplicated text. Each document gets a few MinHash
values ("probes") computed from its shingles. Their median document frequency estimates how many
documents share most of its text, and is robust to a common line or a few edits.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.llm.arrays import mix64
from countinghouse.llm.batches import WORD_BYTE_MASK, Batches, Texts, split_batch
from countinghouse.operators.joins import broadcast_if_small, lookup_join
from countinghouse.sources.scratch import discard, materialize, materialize_and_count

# About five words.
SHINGLE_BYTES = 32
NUM_MINHASHES = 5

_NORMALIZATION_TABLE = bytes(
    byte if WORD_BYTE_MASK[byte] else ord(" ") for byte in range(256)
).lower()
# This byte never occurs in UTF-8.
_PADDING = b"\xff" * SHINGLE_BYTES


def compute_duplicate_weights(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return a `weight` per `doc_id` with duplicate `text` in its `language`, and the row count.

    Weights are powers of two, so their sums are exact. Matching ignores ASCII case, treats ASCII
    punctuation as spaces, and considers all texts without words to be duplicates.
    """

    def emit_minhashes(batches: Batches) -> Batches:
        for batch in batches:
            doc_ids = np.tile(batch["doc_id"].to_numpy(), NUM_MINHASHES)
            yield pa.record_batch(
                {"doc_id": doc_ids, "probe": _compute_minhashes(batch).ravel()}
            )

    docs = docs.select("doc_id", "language", "text")
    minhashes = materialize(
        docs.mapInArrow(emit_minhashes, "doc_id long, probe long"), "probes"
    )
    shared_hashes, shared_count = materialize_and_count(
        minhashes.groupBy("probe").count().filter(F.col("count") > 1), "shared-probes"
    )
    # Unmatched hashes have the minimum count, 1. The median is null if most hashes are unmatched.
    median_count = F.get(
        F.sort_array(F.collect_list("count"), asc=False), NUM_MINHASHES // 2
    )
    # Compute ceil(log2(copies)) from the bit length to avoid floating-point error.
    ceil_log2_copies = F.length(F.bin(F.col("copies") - 1))
    weights_and_count = materialize_and_count(
        lookup_join(
            minhashes, broadcast_if_small(shared_hashes, shared_count), ["probe"]
        )
        .groupBy("doc_id")
        .agg(median_count.alias("copies"))
        .filter(F.col("copies").isNotNull())
        .select("doc_id", F.pow(0.5, ceil_log2_copies).alias("weight")),
        "copy-weights",
    )
    discard(minhashes, shared_hashes)
    return weights_and_count


def with_weights(df: DataFrame, weights: DataFrame, weight_count: int) -> DataFrame:
    """Join `weight` from `compute_duplicate_weights` on `doc_id`, using 1 for unique documents."""
    weighted_df = lookup_join(
        df, broadcast_if_small(weights, weight_count), ["doc_id"], "left"
    )
    return weighted_df.fillna(1.0, "weight")


def _compute_minhashes(batch: pa.RecordBatch) -> np.ndarray:
    """Compute each row's MinHash for each of `NUM_MINHASHES` hash functions, salted by language."""
    multipliers = mix64(np.arange(NUM_MINHASHES, dtype=np.uint64)) | np.uint64(1)
    minhashes = []
    for chunk in split_batch(batch):
        hashes, offsets = _hash_shingles(Texts.of(chunk["text"]))
        minhashes.append(
            [np.minimum.reduceat(hashes * m, offsets[:-1]) for m in multipliers]
        )
    return np.hstack(minhashes).view(np.int64) ^ batch["language"].to_numpy()


def _hash_shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a shingle hash per word start (at least one per text) and each text's hash offsets."""
    padded = Texts.join(
        [
            b" " + text.translate(_NORMALIZATION_TABLE).strip() + _PADDING
            for text in texts
        ]
    )
    is_space = padded.octets == ord(" ")
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1
    uint64_view = np.ndarray(len(padded.data) - 7, "<u8", padded.data, strides=(1,))
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, SHINGLE_BYTES, 8):
        hashes = mix64(hashes + uint64_view[offset:][starts])
    return hashes, np.searchsorted(starts, padded.bounds)
