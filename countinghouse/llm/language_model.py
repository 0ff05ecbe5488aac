"""Per-language byte-level n-gram models with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Byte-level models need no vocabulary or tokenizer, so every n-gram in every document is counted
without pruning. Text is normalized by lowercasing, mapping all digits to 0 and collapsing
whitespace. Each n-gram is encoded as an integer: a leading 1 bit followed by its bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.llm.arrays import sizes_to_offsets, mix64, find_run_starts
from countinghouse.llm.batches import Batches, Texts, split_batch, release_memory
from countinghouse.operators.joins import broadcast_if_small, lookup_join, union_by_name
from countinghouse.sources.scratch import discard, materialize, materialize_and_count

MAX_ORDER = 7
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Text boundary markers. These two bytes never occur in UTF-8.
_BEGIN, _END = b"\xff", b"\xfe"
_DIGIT_NORMALIZATION_TABLE = bytes.maketrans(b"123456789", b"000000000")
# Key bit that marks an entry as a context's backoff weight.
_CONTEXT_FLAG = 1 << 62
# An arbitrary large odd number, used to avoid key collisions between languages.
_HASH_MULTIPLIER = 0x4F1BBCDCBFA53E0B


def language_key(column: str = "lang") -> Column:
    """Hash a language column into the model's language key. Null counts as a separate language."""
    return F.xxhash64(F.col(column).cast("string")).alias("language")


def train(
    texts_df: DataFrame, order: int, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Train on the `text` of each `language` and return the model and its entry count.

    Each entry has a `language`, a `key` and a base-2 `log_weight`, which is either the interpolated
    probability of an n-gram's last byte or the backoff weight of a context. Each occurrence is
    weighted by its text's `weight` (default 1). Counts are rounded up, so the model retains even
    n-grams that only occur in low-weight texts.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    texts_df = texts_df.withColumn("weight", F.lit(1.0) if weight is None else weight)
    highest_order_df = materialize(
        _count_corpus_ngrams(texts_df, order), "longest-ngrams"
    )
    counts_df = materialize(
        _compute_adjusted_counts(highest_order_df, order), "ngram-counts"
    )
    terms_df = materialize(_compute_interpolation_terms(counts_df), "ngram-terms")
    contexts_df = terms_df.filter("is_first").select(
        "language",
        F.shiftright("gram", 8).bitwiseOR(_CONTEXT_FLAG).alias("key"),
        F.log2("backoff").alias("log_weight"),
    )
    ngrams_df = _interpolate(terms_df, order).select(
        "language", "gram", F.log2("probability")
    )
    model_and_count = materialize_and_count(
        contexts_df.union(ngrams_df), "language-model"
    )
    discard(highest_order_df, counts_df, terms_df)
    return model_and_count


class ModelArrays(NamedTuple):
    """Model entries stored as parallel arrays of sorted hashes and log weights.

    `directory` indexes the hashes by their leading bits. Hashes are uniformly distributed, so a
    lookup typically starts within one position of its target.
    """

    order: int
    hashes: np.ndarray
    weights: np.ndarray
    directory: np.ndarray
    shift: int

    @classmethod
    def of(cls, entries: pa.Table, order: int) -> "ModelArrays":
        hashes = _hash_keys(entries["language"].to_numpy(), entries["key"].to_numpy())
        sort_idx = np.argsort(hashes)
        hashes = np.append(hashes[sort_idx], np.uint64(2**64 - 1))
        weights = np.append(entries["log_weight"].to_numpy()[sort_idx], 0).astype(
            np.float32
        )
        prefix_bits = len(hashes).bit_length()
        directory = np.searchsorted(
            hashes, np.arange(1 << prefix_bits, dtype=np.uint64) << (64 - prefix_bits)
        )
        return cls(order, hashes, weights, directory.astype(np.int32), 64 - prefix_bits)

    def bits(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the negative base-2 log-probability of each `text` under its `language` model."""
        ngrams, offsets = _extract_ngrams(batch["text"], self.order)
        languages = np.repeat(batch["language"].to_numpy(), np.diff(offsets))
        log_probs = self.log_probabilities(languages, ngrams, self.order)
        return -np.add.reduceat(log_probs, offsets[:-1], dtype=np.float64)

    def log_probabilities(
        self, languages: np.ndarray, ngrams: np.ndarray, order: int
    ) -> np.ndarray:
        """Return the log-probability of each n-gram's last byte, backing off for unseen n-grams."""
        if not order:
            return np.full(len(ngrams), -8.0)
        log_probs, found = self._look_up(languages, ngrams)
        unseen = np.flatnonzero(~found)
        languages = languages[unseen]
        ngrams = ngrams[unseen]
        backoffs, _ = self._look_up(languages, (ngrams >> 8) | _CONTEXT_FLAG)
        log_probs[unseen] = backoffs + self.log_probabilities(
            languages, _suffix(ngrams, order - 1), order - 1
        )
        return log_probs

    def _look_up(
        self, languages: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        query_hashes = _hash_keys(languages, keys)
        positions = self.directory[(query_hashes >> self.shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self.hashes[positions] < query_hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.hashes[positions[pending]] < query_hashes[pending]]
        found = self.hashes[positions] == query_hashes
        return self.weights[positions] * found, found


def iter_lookup_keys(batch: pa.RecordBatch, order: int) -> Batches:
    """Yield the `language` and `key` of every model entry that may be needed to score `batch`."""
    for language, ngrams, _ in _distinct_ngrams(batch, order, np.ones(len(batch))):
        suffixes = np.concatenate(
            [_suffix(ngrams, length) for length in range(1, order + 1)]
        )
        keys = np.union1d(suffixes, (suffixes >> 8) | _CONTEXT_FLAG)
        yield pa.record_batch({"language": np.full(len(keys), language), "key": keys})


def _hash_keys(languages: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mix64((languages * _HASH_MULTIPLIER ^ keys).view(np.uint64))


def _suffix[Grams: (np.ndarray, Column)](ngrams: Grams, length: int) -> Grams:
    return ngrams % 256**length + 256**length


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each normalized byte or end marker, and per-text offsets."""
    normalized = [b" ".join(text.split()) for text in Texts.of(pc.utf8_lower(texts))]
    padded = b"".join(_BEGIN * (order - 1) + text + _END for text in normalized)
    byte_values = np.frombuffer(padded.translate(_DIGIT_NORMALIZATION_TABLE), np.uint8)
    ngrams = np.ones(len(byte_values) - order + 1, np.int64)
    for i in range(order):
        ngrams <<= 8
        ngrams |= byte_values[i : i + len(ngrams)]
    return ngrams[byte_values[order - 1 :] != _BEGIN[0]], sizes_to_offsets(
        [len(text) + 1 for text in normalized]
    )


def _distinct_ngrams(
    batch: pa.RecordBatch, order: int, weights: np.ndarray
) -> Iterator[tuple[np.int64, np.ndarray, np.ndarray]]:
    """Yield each language in `batch` with its distinct n-grams and their weighted counts."""
    languages = batch["language"].to_numpy()
    for language in np.unique(languages):
        language_mask = languages == language
        partial_counts = []
        for weight in np.unique(weights[language_mask]):
            for chunk in split_batch(
                batch.filter(language_mask & (weights == weight)), size=2**20
            ):
                ngrams, counts = np.unique(
                    _extract_ngrams(chunk["text"], order)[0], return_counts=True
                )
                partial_counts.append((ngrams, weight * counts))
        ngrams, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        sort_idx = np.argsort(ngrams)
        run_starts = find_run_starts(ngrams[sort_idx])
        yield language, ngrams[sort_idx[run_starts]], np.add.reduceat(
            counts[sort_idx], run_starts
        )


def _count_corpus_ngrams(texts_df: DataFrame, order: int) -> DataFrame:
    def count_partition_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            weights = batch["weight"].to_numpy()
            for language, ngrams, counts in _distinct_ngrams(batch, order, weights):
                languages = np.full(len(ngrams), language)
                yield pa.record_batch(
                    {"language": languages, "gram": ngrams, "count": counts}
                )
        release_memory()

    return (
        texts_df.select("language", "text", "weight")
        .mapInArrow(count_partition_ngrams, "language long, gram long, count double")
        .groupBy("language", "gram")
        .agg(F.ceil(F.sum("count")).alias("count"))
    )


def _compute_adjusted_counts(highest_order_df: DataFrame, order: int) -> DataFrame:
    """Add continuation counts (the number of distinct preceding bytes) for all lower orders."""
    counts_df = highest_order_df.withColumn("order", F.lit(order))
    if order == 1:
        return counts_df
    extensions = [
        F.struct(
            F.lit(length).alias("order"),
            _suffix(F.col("gram"), length).alias("gram"),
            _suffix(F.col("gram"), length + 1).alias("extended"),
        )
        for length in range(1, order)
    ]
    lower_order_df = highest_order_df.select(
        "language", F.inline(F.array(extensions))
    ).distinct()
    return counts_df.unionByName(
        lower_order_df.groupBy("language", "order", "gram").count()
    )


def _estimate_discounts(counts_df: DataFrame) -> DataFrame:
    """Estimate the `discounts` for counts of 1, 2 and 3+ per language and order."""
    count_of_counts = [F.count_if(F.col("count") == k) for k in range(5)]
    scale = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    discounts = []
    for k, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        estimate = k - (k + 1) * scale * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        discounts.append(
            F.when((estimate > 0) & (estimate < k), estimate).otherwise(fallback)
        )
    return counts_df.groupBy("language", "order").agg(
        F.array(discounts).alias("discounts")
    )


def _compute_interpolation_terms(counts_df: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`share`) and its context's `backoff` weight.

    Each context has at most 256 n-grams, exactly one of which is flagged `is_first`.
    """
    discounts_df = broadcast_if_small(
        *materialize_and_count(_estimate_discounts(counts_df), "discounts")
    )
    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    context_window = Window.partitionBy("language", "context")
    context_total = F.sum("count").over(context_window)
    return (
        lookup_join(counts_df, discounts_df, ["language", "order"])
        .withColumns({"context": F.shiftright("gram", 8), "discount": discount})
        .select(
            "language",
            "order",
            "gram",
            ((F.col("count") - F.col("discount")) / context_total).alias("share"),
            (F.sum("discount").over(context_window) / context_total).alias("backoff"),
            (F.col("gram") == F.min("gram").over(context_window)).alias("is_first"),
        )
    )


def _interpolate(terms_df: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's `probability` as `share` + `backoff` * its suffix's probability."""

    def compute_probabilities(df: DataFrame) -> DataFrame:
        probability = F.col("share") + F.col("backoff") * F.col("lower")
        return df.select("language", "gram", probability.alias("probability"))

    order_dfs = [
        compute_probabilities(
            terms_df.filter(F.col("order") == 1).withColumn("lower", F.lit(1 / 256))
        )
    ]
    for length in range(1, order):
        higher_order_df = terms_df.filter(F.col("order") == length + 1)
        higher_order_df = higher_order_df.withColumn(
            "suffix", _suffix(F.col("gram"), length)
        )
        lower_order_df = order_dfs[-1].toDF("language", "suffix", "lower")
        order_dfs.append(
            compute_probabilities(
                higher_order_df.join(lower_order_df, ["language", "suffix"])
            )
        )
    return union_by_name(order_dfs)
