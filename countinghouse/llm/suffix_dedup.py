"""Exact substring deduplication using a run-length Burrows-Wheeler transform (BWT) index."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from countinghouse.llm.arrays import sizes_to_offsets, merge_ranges, find_run_starts
from countinghouse.llm.batches import (
    RANGES_TYPE,
    Batches,
    Spans,
    Texts,
    remove_ranges,
    iter_chunks,
    build_range_array,
)
from countinghouse.llm.passages import (
    MAX_BLOCK_SIZE,
    iter_repeated_ranges,
    with_repeats,
)
from countinghouse.llm.suffixes import (
    common_prefix_lengths,
    build_suffix_array,
    append_sentinels,
)


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 200, crowd: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once.

    All occurrences are removed, whether they are in different documents, in the same document or
    overlapping. Duplicates are detected on the original input and never span documents.

    Returns one row per document with `doc_id`, `n_bytes`, the maximal `removed` byte ranges and
    the `kept` bytes. `kept` is binary because a range boundary may split a multi-byte character.
    Nothing is removed from null, empty or short texts. Rows with a null id are ignored, and rows
    sharing an id are treated as one document. `crowd` only affects how the work is partitioned.

    One index is built per block (see `passages`). Blocks group similar text, which produces long
    runs in the BWT.
    """

    def remove_bytes(batches: Batches) -> Batches:
        for batch in iter_chunks(batches):
            texts, removed_ranges = Texts.of(batch["text"]), list(
                iter_repeated_ranges(batch)
            )
            deduplicated = [
                remove_ranges(text, *ranges)
                for text, ranges in zip(texts, removed_ranges, strict=True)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(texts.bounds),
                    "removed": build_range_array(removed_ranges),
                    "kept": pa.array(deduplicated, pa.binary()),
                }
            )

    return with_repeats(documents, _ByteMatcher(min_bytes), crowd).mapInArrow(
        remove_bytes, f"doc_id long, n_bytes long, removed {RANGES_TYPE}, kept binary"
    )


@dataclass(frozen=True)
class RunLengthIndex:
    """Run-length encoded BWT of sentinel-terminated passages.

    The suffix array is sampled only at the first and last row of each run (Gagie, Navarro and
    Prezza, 2018), so the index size scales with the number of runs rather than the text length.
    """

    heads: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> "RunLengthIndex":
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        starts = find_run_starts(bwt)
        lengths = np.diff(starts, append=len(suffix_array))
        return cls(
            bwt[starts],
            lengths,
            suffix_array[starts],
            suffix_array[starts + lengths - 1],
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return, for each indexed position, the length of the longest match starting elsewhere.

        The longest match is with the suffix in the previous or next row. Each passage is traversed
        backwards using the last-to-first (LF) mapping. Within a run, both neighbours stay adjacent
        and their longest common prefix (LCP) grows by one. At a run boundary the neighbour changes,
        and the suffix array samples give the positions to compare.
        """
        run_order = np.argsort(
            self.heads.astype(np.min_scalar_type(symbols.max())), kind="stable"
        )
        run_starts = sizes_to_offsets(self.lengths)
        lf_shifts, first_row_lcp, last_row_lcp = np.zeros((3, len(run_order)), np.int64)
        lf_shifts[run_order] = (
            sizes_to_offsets(self.lengths[run_order])[:-1] - run_starts[run_order]
        )
        first_row_lcp[run_order[1:]] = last_row_lcp[run_order[:-1]] = (
            common_prefix_lengths(
                symbols,
                (self.first_samples[run_order[1:]] - 1) % len(symbols),
                (self.last_samples[run_order[:-1]] - 1) % len(symbols),
            )
        )
        row_to_run = np.repeat(np.arange(len(run_order)), self.lengths)
        last_rows = run_starts[1:] - 1

        # The sentinel of passage i is in row i. Sort passages by descending length so that the
        # active ones always form a prefix of the array.
        sizes = np.diff(offsets) - 1
        rows = np.argsort(-sizes)
        ends = offsets[1:][rows] - 1
        prev_lcp = next_lcp = np.zeros(len(rows), np.int64)
        match_lengths = np.zeros(len(symbols), np.int64)
        for step, num_active in enumerate(
            len(sizes) - np.cumsum(np.bincount(sizes))[:-1], 1
        ):
            rows = rows[:num_active]
            runs = row_to_run[rows]
            prev_lcp = np.where(
                rows == run_starts[runs], first_row_lcp[runs], prev_lcp[:num_active] + 1
            )
            next_lcp = np.where(
                rows == last_rows[runs], last_row_lcp[runs], next_lcp[:num_active] + 1
            )
            rows = rows + lf_shifts[runs]
            match_lengths[ends[:num_active] - step] = np.maximum(prev_lcp, next_lcp)
        return match_lengths


@dataclass(frozen=True)
class _ByteMatcher:
    """A `passages.Matcher` whose symbols are bytes."""

    window: int
    block_bytes: int = 2**18

    def normalise(self, texts: Texts) -> Texts:
        return texts

    def symbols(self, texts: Texts) -> tuple[np.ndarray, Spans]:
        positions = np.arange(len(texts.data) + 1)
        return texts.octets.astype(np.uint64), Spans(
            positions[:-1], positions[1:], texts.bounds
        )

    def match(self, block: Texts, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols, offsets = append_sentinels(block.octets, block.bounds)
        match_lengths = RunLengthIndex.build(symbols).matching_statistics(
            symbols, offsets
        )
        # Skip a match that is one byte shorter than the previous one, as it is just its suffix.
        is_maximal = np.diff(match_lengths, prepend=0) >= 0
        positions = np.flatnonzero(is_maximal & (match_lengths >= self.window))
        starts, ends = merge_ranges(positions, positions + match_lengths[positions])
        preceding_sentinels = np.searchsorted(offsets, starts, "right") - 1
        return starts - preceding_sentinels, ends - preceding_sentinels
