"""Group all identical windows in a corpus into blocks small enough for one task to index.

A window is a fixed number of consecutive symbols, such as words or bytes. Its anchor (minimizer) is
its n-gram with the lowest hash, so identical windows share an anchor. Consecutive windows with the
same anchor form a passage, and each window belongs to exactly one passage. The anchor is the
blocking key, so matching within blocks is equivalent to matching against the whole corpus.

Three optimisations reduce the number and size of blocks without losing matches:

- Passages are first listed without their text, and dropped if their anchor occurs only once.
- Identical passages, keyed by anchor and a separate 64-bit digest, are deduplicated to two
  representatives: one for occurrences in the earliest document, and one for the rest.
- If an anchor is skewed (has too many distinct passages), its passages are split again with a
  longer anchor. The longest anchor is the whole window, which cannot be skewed.
"""

from collections.abc import Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.llm.arrays import (
    merge_ranges,
    find_run_starts,
    sliding_reduce,
    hash_windows,
)
from countinghouse.llm.batches import Batches, Spans, Texts, iter_chunks, rebatch_by_key
from countinghouse.llm.documents import select_document_texts
from countinghouse.operators.joins import lookup_join
from countinghouse.sources.scratch import discard, materialize, materialize_and_measure

# An anchor with more distinct passages than this is treated as skewed (the `crowded` column).
MAX_BLOCK_SIZE = 1000

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class Matcher(Protocol):
    """Interface for splitting text into symbols and finding repeats within a block."""

    window: int
    block_bytes: int

    def normalise(self, texts: Texts) -> Texts:
        """Normalise the texts so that equal symbols have identical bytes."""

    def symbols(self, texts: Texts) -> tuple[np.ndarray, Spans]:
        """Return the 64-bit value and byte span of each symbol in the normalised texts."""

    def match(self, block: Texts, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of repeats in `block.data`, each within one passage."""


def with_repeats(
    documents: DataFrame, matcher: Matcher, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return each document's `doc_id`, `text` and repeat offsets for `iter_repeated_ranges`."""
    if matcher.window < 1:
        raise ValueError("a window needs at least one symbol")
    documents = select_document_texts(documents)
    texts = documents.select(F.col("doc_id").alias("id"), "doc_id", "text")
    anchor_lengths = {
        max(matcher.window // 6, 1),
        max(matcher.window * 4 // 5, 1),
        matcher.window,
    }
    repeats = (
        _find_repeats(texts, matcher, sorted(anchor_lengths), max_block_size)
        .groupBy(F.col("id").alias("doc_id"))
        .agg(
            F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
        )
    )
    return documents.join(repeats, "doc_id", "left")


def iter_repeated_ranges(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the merged repeated byte ranges in the normalised text of each `with_repeats` row."""
    empty = np.empty(0, np.int64)
    columns = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("starts", "ends")
    )
    for starts, ends in zip(*columns, strict=True):
        yield (empty, empty) if starts is None else merge_ranges(starts, ends)


def _find_repeats(
    texts: DataFrame,
    matcher: Matcher,
    anchor_lengths: Sequence[int],
    max_block_size: int,
) -> DataFrame:
    """Return the `start` and `end` of the repeats in each text, keyed by an `id` of any type."""
    anchor_length, *remaining_lengths = anchor_lengths
    candidates = _passages_with_shared_anchor(texts, matcher, anchor_length)
    variants, skewed_count = materialize_and_measure(
        _fetch_texts(_deduplicate_passages(candidates, max_block_size), texts, matcher),
        "variants",
        F.count_if("crowded"),
    )
    intermediates = [candidates, variants]
    if skewed_count and remaining_lengths:
        skewed = _select_representatives(variants.filter("crowded"))
        intermediates.append(
            _find_repeats(skewed, matcher, remaining_lengths, max_block_size)
        )
        matches = _match_blocks(
            _select_representatives(variants.filter("not crowded")), matcher
        ).union(intermediates[-1])
    else:
        matches = _match_blocks(_select_representatives(variants), matcher)
    matches = matches.select(
        "id.*", F.col("start").alias("since"), F.col("end").alias("until")
    )
    repeats = (
        lookup_join(candidates, matches, ["anchor", "digest"])
        .filter(F.col("is_copy") == (F.col("doc_id") > F.col("first_doc")))
        .select(
            "id",
            (F.col("start") + F.col("since")).alias("start"),
            (F.col("start") + F.col("until")).alias("end"),
        )
    )
    repeats = materialize(repeats, "repeats")
    discard(*intermediates)
    return repeats


def _passages_with_shared_anchor(
    texts: DataFrame, matcher: Matcher, anchor_length: int
) -> DataFrame:
    def extract_passages(batches: Batches) -> Batches:
        for batch in iter_chunks(batches):
            normalised = matcher.normalise(Texts.of(batch["text"]))
            text_idx, passages = _split_passages(normalised, matcher, anchor_length)
            id_columns = {name: batch[name].take(text_idx) for name in ("id", "doc_id")}
            yield pa.record_batch(id_columns | passages)

    columns_ddl = (
        "doc_id long, anchor long, digest long, start long, end long, uses long"
    )
    passages = materialize(
        texts.mapInArrow(extract_passages, _schema_with_id(texts, columns_ddl)),
        "passages",
    )
    shared = (
        passages.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    candidates = lookup_join(passages.drop("uses"), shared, ["anchor"], "left_semi")
    candidates = materialize(candidates, "candidates")
    discard(passages)
    return candidates


def _split_passages(
    texts: Texts, matcher: Matcher, anchor_length: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Split texts into passages, returning their source text indices and the passage columns.

    `uses` is the number of distinct anchor positions among a passage's windows. A passage with more
    than one may contain an internal repeat.
    """
    window = matcher.window
    values, symbols = matcher.symbols(texts)
    hashes = hash_windows(values, anchor_length)
    # Pack the position into each hash's low 32 bits so a window's minimum also locates its anchor.
    packed = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    minima = sliding_reduce(packed, window - anchor_length + 1, np.minimum)
    first_pos = np.union1d(
        find_run_starts(minima), symbols.bounds[symbols.bounds < len(minima)]
    )
    text_idx = np.searchsorted(symbols.bounds, first_pos, "right") - 1
    within_text = first_pos + window <= symbols.bounds[text_idx + 1]
    first_pos = first_pos[within_text]
    text_idx = text_idx[within_text]
    anchors = hashes[minima[first_pos] & _LOW_32_BITS_MASK]
    # The anchor never changes in periodic text, so also split once per window length.
    run_starts = find_run_starts(
        text_idx, anchors, (first_pos - symbols.bounds[text_idx]) // window
    )
    anchor_counts = np.diff(run_starts, append=len(first_pos))
    first_pos = first_pos[run_starts]
    text_idx = text_idx[run_starts]
    next_pos = np.append(first_pos, len(values))[1:]
    last_pos = np.minimum(next_pos - 1 + window, symbols.bounds[text_idx + 1]) - 1
    starts = symbols.starts[first_pos]
    ends = symbols.ends[last_pos]
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, texts.slices(starts, ends)), np.uint64
    )
    return text_idx, {
        "anchor": anchors[run_starts].view(np.int64),
        "digest": digests.view(np.int64),
        "start": starts - texts.bounds[text_idx],
        "end": ends - texts.bounds[text_idx],
        "uses": anchor_counts,
    }


def _deduplicate_passages(candidates: DataFrame, max_block_size: int) -> DataFrame:
    """Return the distinct passages, each with the location of its first occurrence."""
    variants = candidates.groupBy("anchor", "digest").agg(
        F.min(F.struct(F.col("doc_id").alias("first_doc"), "id", "start", "end")).alias(
            "first"
        ),
        F.when(F.count("*") > 1, F.max("doc_id")).alias("last_doc"),
    )
    skewed_anchors = (
        variants.groupBy("anchor")
        .agg((F.count("*") > max_block_size).alias("crowded"))
        .filter(F.col("crowded"))
    )
    return lookup_join(variants, skewed_anchors, ["anchor"], "left").select(
        "anchor",
        "digest",
        "first.*",
        "last_doc",
        F.col("crowded").isNotNull().alias("crowded"),
    )


def _fetch_texts(variants: DataFrame, texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Replace each distinct passage's location with its `text`."""
    meta_cols = ["anchor", "digest", "first_doc", "last_doc", "crowded"]

    def slice_passages(batches: Batches) -> Batches:
        for batch in iter_chunks(batches):
            normalised = matcher.normalise(Texts.of(batch["text"]))
            spans = batch["wanted"].flatten()
            offsets = np.repeat(normalised.bounds[:-1], batch["wanted"].value_lengths())
            starts, ends = (
                offsets + spans.field(name).to_numpy() for name in ("start", "end")
            )
            text = pa.array(normalised.slices(starts, ends), pa.binary())
            yield pa.record_batch(
                {name: spans.field(name) for name in meta_cols} | {"text": text}
            )

    spans = F.collect_list(F.struct(*meta_cols, "start", "end")).alias("wanted")
    return texts.join(variants.groupBy("id").agg(spans), "id").mapInArrow(
        slice_passages,
        f"{variants.select(meta_cols).schema.toNullable().toDDL()}, text binary",
    )


def _select_representatives(variants: DataFrame) -> DataFrame:
    """Emit each distinct passage for its first document and, if duplicated, again for its last."""
    doc_ids = F.posexplode(F.array_compact(F.array("first_doc", "last_doc")))
    is_copy = (F.col("number") > 0).alias("is_copy")
    return variants.select("*", doc_ids.alias("number", "doc_id")).select(
        F.struct("anchor", "digest", "first_doc", is_copy).alias("id"), "doc_id", "text"
    )


def _match_blocks(passages: DataFrame, matcher: Matcher) -> DataFrame:
    def match_blocks(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "anchor", matcher.block_bytes):
            block = Texts.of(batch["text"])
            starts, ends = matcher.match(block, batch["doc_id"].to_numpy())
            text_idx = np.searchsorted(block.bounds, starts, "right") - 1
            offsets = block.bounds[text_idx]
            yield pa.record_batch(
                {
                    "id": batch["id"].take(text_idx),
                    "start": starts - offsets,
                    "end": ends - offsets,
                }
            )

    return (
        passages.repartition("id.anchor")
        .sortWithinPartitions("id.anchor")
        .select("*", "id.anchor", F.octet_length("text").alias("weight"))
        .mapInArrow(match_blocks, _schema_with_id(passages, "start long, end long"))
    )


def _schema_with_id(texts: DataFrame, columns_ddl: str) -> str:
    return f"id {texts.schema['id'].dataType.simpleString()}, {columns_ddl}"
