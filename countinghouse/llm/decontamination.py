"""Detect exact and edited copies of benchmark items in a corpus using seeded local alignment.

Rare n-grams from the benchmark items (seeds) are the join keys between document passages and
items. Each candidate passage is then aligned with its item at word level using Smith-Waterman.
Neither table is broadcast. Instead, a fixed-size bit filter is broadcast to drop most words before
the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.llm.arrays import merge_ranges, hash_windows
from countinghouse.llm.batches import (
    WORD_BYTE_MASK,
    Batches,
    Texts,
    build_list_array,
    iter_chunks,
)
from countinghouse.llm.documents import select_document_texts, exclude_documents
from countinghouse.operators.joins import fits_broadcast, lookup_join, filter_not_null
from countinghouse.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

# Per-word alignment scores for a match, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1
FILTER_BITS = 2**24


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for seed selection and contamination detection.

    An n-gram's rarity is the total surprisal of its words in the corpus, in bits, minus log2 of
    its frequency across benchmark items. It is a seed if its rarity is at least `seed_bits`, or if
    it is among the item's `min_seeds` rarest n-grams.

    A passage is contaminated if it scores at least `min_similarity` times the exact-match score.
    This threshold is clamped between the scores of `min_words` and `enough_words` consecutive
    matching words. Items shorter than `min_words` require an exact match.
    """

    seed_words: tuple[int, ...] = (2, 3, 5)
    seed_bits: float = 28.0
    min_seeds: int = 8
    min_similarity: float = 0.4
    min_words: int = 7
    enough_words: int = 13

    def required_score(self, item_length: int) -> float:
        words = min(
            max(self.min_similarity * item_length, self.min_words), self.enough_words
        )
        return MATCH * min(words, item_length)


class Alignment(NamedTuple):
    """A local alignment's score and its word offsets in the passage."""

    score: int
    start: int
    end: int


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per (`doc_id`, `item_id`) where a document matches a benchmark item's `text`.

    Each row has the best alignment's `score`, its `similarity` as a fraction of the exact-match
    score, and its `start` and `end` word offsets in the document. Case and ASCII punctuation are
    ignored. Null or empty texts, and items too short for a seed, never match. Items are
    deduplicated by text, keeping the smallest id. Documents are deduplicated by `doc_id`, and rows
    with a null `doc_id` are dropped.
    """
    texts = select_document_texts(documents)
    items = materialize(_prepare_benchmark_items(benchmark), "items")
    seeds = materialize(_choose_seeds(items, texts, rules), "seeds")
    hits = _extract_ngrams(
        texts, "doc_id", rules, _build_bit_filter(seeds.select("gram"))
    )
    candidates = (
        lookup_join(hits, seeds, ["gram"])
        .groupBy("doc_id", "item")
        .agg(F.collect_set(F.col("place") - F.col("item_place")).alias("diagonals"))
    )
    candidates, candidate_count = materialize_and_count(
        lookup_join(candidates, items.drop("text"), ["item"])
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "words", "diagonals")).alias("items")),
        "suspects",
    )
    if fits_broadcast(candidate_count):
        texts = texts.join(
            F.broadcast(candidates.select("doc_id")), "doc_id", "left_semi"
        )
    item_id_ddl = f"item_id {items.schema['item_id'].dataType.simpleString()}"
    return texts.join(candidates, "doc_id").mapInArrow(
        lambda batches: _align_candidates(batches, rules),
        f"doc_id long, {item_id_ddl}, score long, similarity double, start long, end long",
    )


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return each document's `contaminated` flag, matched item count and most similar item."""
    best_match = F.min(F.struct((-F.col("similarity")).alias("rank"), "item_id"))
    matches = find_contamination(documents, benchmark, rules).groupBy("doc_id")
    matches = matches.agg(
        F.count("*").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    doc_ids = filter_not_null(
        documents.select(F.col("doc_id").cast("long")), "doc_id"
    ).distinct()
    return doc_ids.join(matches, "doc_id", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "item_id",
        F.zeroifnull("similarity").alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the uncontaminated documents, preserving all columns."""
    return exclude_documents(
        documents,
        find_contamination(documents, benchmark, rules).select("doc_id").distinct(),
    )


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, locating its start by aligning backwards from its end."""
    score, item_end, end = _find_best_cell(item, passage)
    _, _, length = _find_best_cell(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the first maximum in the Smith-Waterman matrix."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row_idx, word in enumerate(item, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        col_idx = int(row.argmax())
        if row[col_idx] > best[0]:
            best = (int(row[col_idx]), row_idx, col_idx)
    return best


def _align_candidates(batches: Batches, rules: ContaminationRules) -> Batches:
    for batch in iter_chunks(batches):
        words, offsets = _words(batch["text"])
        candidates = batch["items"].flatten()
        row_indices = np.repeat(np.arange(len(batch)), batch["items"].value_lengths())
        item_lengths = candidates.field("words").value_lengths().to_numpy()
        min_scores = [rules.required_score(length) for length in item_lengths]
        best_alignments = []
        for i, candidate, min_score in zip(
            row_indices, candidates, min_scores, strict=True
        ):
            item, diagonals = (
                candidate[name].values.to_numpy() for name in ("words", "diagonals")
            )
            matches = _align_seeded(
                item, words[offsets[i] : offsets[i + 1]], diagonals, min_score
            )
            best_alignments.append(
                max(matches, key=lambda m: m.score, default=Alignment(0, 0, 0))
            )
        scores, starts, ends = np.array(best_alignments, np.int64).T
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "item_id": candidates.field("item_id"),
                "score": scores,
                "similarity": scores / (MATCH * item_lengths),
                "start": starts,
                "end": ends,
            }
        ).filter(scores >= min_scores)


def _align_seeded(
    item: np.ndarray, document: np.ndarray, diagonals: np.ndarray, min_score: float
) -> Iterator[Alignment]:
    """Align the item around each seed diagonal, skipping passages that share too few words."""
    starts, ends = merge_ranges(
        np.maximum(diagonals - len(item), 0), diagonals + 2 * len(item)
    )
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        passage = document[start:end]
        if MATCH * np.isin(item, passage).sum() >= min_score:
            score, match_start, match_end = align(item, passage)
            yield Alignment(score, start + match_start, start + match_end)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets that delimit each text."""
    lowercased = Texts.of(pc.utf8_lower(texts))
    words = lowercased.words(WORD_BYTE_MASK)
    return lowercased.hashes(words).view(np.int64), words.bounds


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate items by text, adding a hash key (`item`) and word hashes (`words`)."""

    def add_words(batches: Batches) -> Batches:
        for batch in iter_chunks(batches):
            yield batch.append_column("words", build_list_array(*_words(batch["text"])))

    items = (
        filter_not_null(
            benchmark.select("item_id", F.col("text").cast("string")), "text"
        )
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"), F.xxhash64("text").alias("item"))
    )
    return items.mapInArrow(add_words, f"{items.schema.toDDL()}, words array<long>")


def _extract_ngrams(
    texts: DataFrame,
    key_column: str,
    rules: ContaminationRules,
    bitmap: Broadcast | None = None,
) -> DataFrame:
    """Return each n-gram's hash (`gram`), word offset (`place`) and `length`.

    If `bitmap` is given, keep only the n-grams that pass that bit filter.
    """

    def generate_ngrams(batches: Batches) -> Batches:
        for batch in iter_chunks(batches):
            words, offsets = _words(batch["text"])
            for length in rules.seed_words:
                ngrams = hash_windows(words.view(np.uint64), length).view(np.int64)
                starts = (
                    _probe_bit_filter(ngrams, bitmap.value)
                    if bitmap
                    else np.arange(len(ngrams))
                )
                row_indices = np.searchsorted(offsets, starts, "right") - 1
                yield pa.record_batch(
                    {
                        key_column: batch[key_column].take(row_indices),
                        "gram": ngrams[starts],
                        "place": starts - offsets[row_indices],
                        "length": np.full(len(starts), length),
                    }
                ).filter(starts + length <= offsets[row_indices + 1])

    schema = f"{key_column} long, gram long, place long, length long"
    return texts.select(key_column, "text").mapInArrow(generate_ngrams, schema)


def _choose_seeds(
    items: DataFrame, texts: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Select each item's rare n-grams as seeds.

    Rarity uses unigram frequencies, so the n-grams of a widely copied item still count as rare.
    """
    words = items.select("item", F.posexplode("words").alias("word_place", "word"))
    counts, total_words = _count_words(texts, _build_bit_filter(words.select("word")))
    surprisal = F.log2((total_words + 1) / (F.zeroifnull("count") + 1))
    words = lookup_join(words, counts, ["word"], "left").withColumn("bits", surprisal)
    word_positions = F.sequence("place", F.col("place") + F.col("length") - 1)
    ngrams = materialize(
        _extract_ngrams(items, "item", rules)
        .withColumn("word_place", F.explode(word_positions))
        .join(words, ["item", "word_place"])
        .groupBy("item", "place", "gram")
        .agg(F.round(F.sum("bits"), 6).alias("bits")),
        "item-ngrams",
    )
    rarity_window = Window.partitionBy("item").orderBy(
        F.desc("rarity"), "place", "gram"
    )
    return (
        lookup_join(ngrams, ngrams.groupBy("gram").count(), ["gram"])
        .withColumn("rarity", F.col("bits") - F.log2("count"))
        .withColumn("rank", F.row_number().over(rarity_window))
        .filter(
            (F.col("rarity") >= rules.seed_bits) | (F.col("rank") <= rules.min_seeds)
        )
        .select("gram", "item", F.col("place").alias("item_place"))
    )


def _count_words(texts: DataFrame, bitmap: Broadcast) -> tuple[DataFrame, int]:
    """Return the `count` of each `word` that passes the bit filter, and the corpus word count."""

    def count_batches(batches: Batches) -> Batches:
        for batch in iter_chunks(batches, size=2**20):
            words, _ = _words(batch["text"])
            hits, counts = np.unique(
                words[_probe_bit_filter(words, bitmap.value)], return_counts=True
            )
            yield pa.record_batch({"word": hits, "count": counts})
            unmatched_count = [len(words) - counts.sum()]
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "count": unmatched_count}
            )

    counts = texts.select("text").mapInArrow(count_batches, "word long, count long")
    counts = counts.groupBy("word").agg(F.sum("count").alias("count"))
    return materialize_and_measure(counts, "word-counts", F.sum("count"))


def _build_bit_filter(hashes: DataFrame) -> Broadcast:
    """Broadcast a single-hash Bloom filter of `FILTER_BITS` bits. False positives are possible."""
    bit = F.col("hash").bitwiseAND(FILTER_BITS - 1)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    set_bits = (
        hashes.toDF("hash").groupBy(F.shiftright(bit, 6)).agg(F.bit_or(mask)).toArrow()
    )
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[set_bits[0].to_numpy()] = set_bits[1].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitmap)


def _probe_bit_filter(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bits = hashes & (FILTER_BITS - 1)
    return np.flatnonzero((bitmap[bits >> 6] >> (bits & 63)) & 1)
