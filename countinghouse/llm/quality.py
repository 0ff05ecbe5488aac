"""Quality filtering of documents that are too short, repetitive, or outliers for their language."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.llm.arrays import expand_indices, hash_windows
from countinghouse.llm.batches import WORD_BYTE_MASK, Batches, Spans, Texts, iter_chunks
from countinghouse.llm.copy_weights import compute_duplicate_weights, with_weights
from countinghouse.llm.documents import select_document_texts, exclude_documents
from countinghouse.llm.language_model import (
    ModelArrays,
    language_key,
    iter_lookup_keys,
    train,
)
from countinghouse.llm.word_order import score_word_order
from countinghouse.operators.joins import broadcast_if_small, lookup_join
from countinghouse.sources.scratch import (
    discard,
    materialize_and_count,
    materialize_and_measure,
)

SYMBOLS = b"#*$%&|<>"
# Models with up to this many entries (about 65 MB as arrays) are broadcast.
MAX_BROADCAST_ENTRIES = 4_000_000
# For larger models, documents are scored in hash buckets of about this many bytes of text.
BUNDLE_BYTES = 2**25
# Resolution of the log-scale score histogram used to compute quartiles.
BINS_PER_DOUBLING = 512

_METRICS_SCHEMA = (
    "doc_id long, language long, n_words long, word_chars long, n_symbols long, "
    "n_dup_lines long, n_repeat_words long, n_spoken_words long, log_perplexity double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Each language's bounds are centred on its median log-perplexity. They extend on each side by
    `spread` interquartile ranges or `margin` times the median, whichever is larger.

    A document fails the word order check if its score is closer to 0 (shuffled text) than to the
    language median, and is below that median by more than both `spread` standard errors and
    `margin`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 4
    spread: float = 4.0
    margin: float = 0.25


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Compute quality metrics and a `kept` flag for each document. Requires a `lang` column.

    Words are split on ASCII whitespace. Besides `doc_id` and `n_words`, the result contains:

    - `word_chars` and `n_symbols`: the number of characters in words, and how many are `SYMBOLS`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by trigrams that repeat within the text.
    - `base_failed`: whether there are too few words, or too many repeated ones.
    - `log_perplexity`: bits per word under a model trained on all documents in the language.
      Punctuation adds bits but is excluded from this word count, so it cannot dilute the score.
    - `lower_band` and `upper_band`: the language's log-perplexity bounds, computed from documents
      that pass the base rules. Text below the range is formulaic or made of n-grams found nowhere
      else. Text above it is noisy or has words run together.
    - `word_order` and `min_word_order`: how well the order of adjacent words agrees with other
      documents, and the minimum accepted score. Null if other documents provide no evidence.

    All documents contribute to the model and bounds, but exact and near duplicates share one
    weight. This keeps duplication from biasing a text's own score or the thresholds for others.

    Null or empty texts have no words and fail the base rules. Null is treated as its own language.
    Rows with a null id are ignored, and rows that share an id are treated as one document.
    """
    texts = select_document_texts(documents, "lang").select(
        "doc_id", "text", language_key()
    )
    weights, weight_count = compute_duplicate_weights(texts)
    weighted_texts = with_weights(texts, weights, weight_count)
    model, entry_count = train(weighted_texts, rules.order, F.col("weight"))
    metrics_fn = (
        _compute_metrics_broadcast
        if entry_count <= broadcast_entries
        else _compute_metrics_partitioned
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    metrics = metrics_fn(texts, model, rules.order).withColumn(
        "base_failed", base_failed
    )
    metrics, word_count = materialize_and_measure(
        metrics, "quality", F.sum("n_spoken_words")
    )
    discard(model)
    metrics = lookup_join(
        metrics, score_word_order(weighted_texts, word_count), ["doc_id"], "left"
    )
    bounds = _compute_perplexity_bounds(
        with_weights(metrics.filter(~base_failed), weights, weight_count), rules
    )
    bounds = broadcast_if_small(*materialize_and_count(bounds, "perplexity-bands"))
    discard(weights)
    perplexity_ok = F.col("log_perplexity").between(
        F.col("lower_band"), F.col("upper_band")
    )
    median_order = F.col("usual_order")
    pair_count = F.col("n_pairs")
    tolerance = F.greatest(
        median_order / 2, rules.spread / F.sqrt(pair_count), F.lit(rules.margin)
    )
    word_order_ok = F.coalesce(
        F.col("word_order") >= F.col("min_word_order"), F.lit(True)
    )
    return (
        lookup_join(metrics, bounds, ["language"], "left")
        .withColumn("min_word_order", F.when(pair_count > 0, median_order - tolerance))
        .withColumn("kept", ~F.col("base_failed") & perplexity_ok & word_order_ok)
        .drop("language", "n_spoken_words", "n_pairs", "usual_order")
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `assess_quality`, preserving all columns."""
    return exclude_documents(
        documents, assess_quality(documents, rules).filter(~F.col("kept"))
    )


def _compute_metrics_broadcast(
    texts: DataFrame, model: DataFrame, order: int
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    broadcast_model = sc.broadcast(tuple(ModelArrays.of(model.toArrow(), order)))
    return texts.mapInArrow(
        lambda batches: _compute_metrics(batches, ModelArrays(*broadcast_model.value)),
        _METRICS_SCHEMA,
    )


def _compute_metrics_partitioned(
    texts: DataFrame, model: DataFrame, order: int
) -> DataFrame:
    """Compute metrics for any model size by joining each bucket to the model entries it needs."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    bucket_id = F.pmod(
        F.xxhash64("doc_id"), F.lit(math.ceil(total_bytes / BUNDLE_BYTES))
    )
    buckets = texts.withColumn("bundle", bucket_id).groupBy("bundle")

    def emit_lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys in iter_lookup_keys(batch, order):
                yield keys.append_column(
                    "asker", pa.repeat(batch["bundle"][0], len(keys))
                )

    def score_bucket(rows: pa.Table, entries: pa.Table) -> pa.Table:
        model_arrays = ModelArrays.of(entries, order)
        return pa.Table.from_batches(_compute_metrics(rows.to_batches(), model_arrays))

    lookup_keys = buckets.applyInArrow(
        emit_lookup_keys, "language long, key long, asker long"
    ).distinct()
    entries_by_bucket = lookup_join(lookup_keys, model, ["language", "key"]).groupBy(
        "asker"
    )
    return buckets.cogroup(entries_by_bucket).applyInArrow(
        score_bucket, _METRICS_SCHEMA
    )


def _compute_metrics(batches: Batches, model: ModelArrays) -> Batches:
    for batch in iter_chunks(batches):
        texts = Texts.of(batch["text"])
        words = texts.words()
        lexical_word_counts = np.diff(texts.words(WORD_BYTE_MASK).bounds)
        space_counts, symbol_counts, dup_line_counts = np.array(
            [_count_text_stats(text) for text in texts], np.int64
        ).T
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "language": batch["language"],
                "n_words": np.diff(words.bounds),
                "word_chars": pc.utf8_length(batch["text"]).to_numpy() - space_counts,
                "n_symbols": symbol_counts,
                "n_dup_lines": dup_line_counts,
                "n_repeat_words": _count_repeated_words(texts, words),
                "n_spoken_words": lexical_word_counts,
                "log_perplexity": model.bits(batch)
                / np.maximum(lexical_word_counts, 1),
            }
        )


def _count_text_stats(text: bytes) -> tuple[int, int, int]:
    """Count the whitespace characters, symbols and duplicate lines in a text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    space_count = len(text) - len(text.translate(None, b" \t\n\v\f\r"))
    symbol_count = len(text) - len(text.translate(None, SYMBOLS))
    return space_count, symbol_count, len(lines) - len(set(lines))


def _count_repeated_words(texts: Texts, words: Spans) -> np.ndarray:
    doc_indices, offsets = expand_indices(np.maximum(np.diff(words.bounds) - 2, 0))
    trigram_starts = words.bounds[doc_indices] + offsets
    trigram_keys = hash_windows(texts.hashes(words), 3)[
        trigram_starts
    ] + doc_indices.view(np.uint64)
    order = np.argsort(trigram_keys)
    duplicates = np.flatnonzero(np.diff(trigram_keys[order]) == 0)
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        trigram_starts[order[np.append(duplicates, duplicates + 1)], None]
        + np.arange(3)
    ] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_repeated), words.bounds))


def _compute_perplexity_bounds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's log-perplexity bounds and median word order score (`usual_order`)."""
    bin_index = F.round(F.log2("log_perplexity") * BINS_PER_DOUBLING)
    median = F.col("median")
    half_width = F.greatest(
        rules.spread * (F.col("upper") - F.col("lower")), rules.margin * median
    )
    bounds = _compute_quartiles(
        metrics, F.pow(2.0, bin_index / BINS_PER_DOUBLING)
    ).select(
        "language",
        (median - half_width).alias("lower_band"),
        (median + half_width).alias("upper_band"),
    )
    order_quartiles = _compute_quartiles(
        metrics.filter(F.col("n_pairs") > 0), F.round("word_order", 3)
    )
    return bounds.join(
        order_quartiles.select("language", median.alias("usual_order")),
        "language",
        "left",
    )


def _compute_quartiles(metrics: DataFrame, score: Column) -> DataFrame:
    """Compute each language's quartiles from a weighted histogram of its scores."""
    histogram = metrics.groupBy("language", score.alias("score"))
    window = Window.partitionBy("language")
    cumulative_fraction = F.sum("count").over(window.orderBy("score")) / F.sum(
        "count"
    ).over(window)

    def quantile(probability: float, name: str) -> Column:
        return F.min(F.when(F.col("reached") >= probability, F.col("score"))).alias(
            name
        )

    return (
        histogram.agg(F.sum("weight").alias("count"))
        .withColumn("reached", cumulative_fraction)
        .groupBy("language")
        .agg(quantile(0.25, "lower"), quantile(0.5, "median"), quantile(0.75, "upper"))
    )
