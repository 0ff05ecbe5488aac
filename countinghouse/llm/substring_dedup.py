"""Word-level substring deduplication across documents, using relative Lempel-Ziv parsing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from countinghouse.llm.arrays import sizes_to_offsets, expand_indices, merge_ranges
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


def remove_copied_passages(
    documents: DataFrame, min_words: int = 50, crowd: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Remove passages of at least `min_words` words that occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matches are computed on the original
    input, so the first document keeps a passage even if it contains it twice. Returns each
    document's `doc_id`, `n_words`, `removed` word index ranges, and remaining `text` with its
    whitespace preserved. Nothing is removed from null, empty or short texts. Rows with a null id
    are ignored, and rows that share an id are treated as one document. `crowd` only affects
    partitioning.

    Each passage is factorized against a single reference block containing all text that could
    share `min_words` words with it. See the `passages` module for how blocks are built.
    """

    def remove_words(batches: Batches) -> Batches:
        for batch in iter_chunks(batches):
            texts = Texts.of(batch["text"])
            words = texts.words()
            normalized_offsets = sizes_to_offsets(words.ends - words.starts + 1)
            removed_ranges, deduplicated_texts = [], []
            rows = zip(
                texts,
                iter_repeated_ranges(batch),
                texts.bounds,
                words.bounds,
                strict=False,
            )
            for text, ranges, byte_offset, word_offset in rows:
                start_words, end_words = np.searchsorted(
                    normalized_offsets, np.add(ranges, normalized_offsets[word_offset])
                )
                removed_ranges.append(
                    (start_words - word_offset, end_words - word_offset)
                )
                starts = words.starts[start_words] - byte_offset
                ends = words.ends[end_words - 1] - byte_offset
                deduplicated_texts.append(remove_ranges(text, starts, ends))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(words.bounds),
                    "removed": build_range_array(removed_ranges),
                    "text": pa.array(deduplicated_texts, pa.binary()).view(pa.string()),
                }
            )

    return with_repeats(documents, _WordMatcher(min_words), crowd).mapInArrow(
        remove_words, f"doc_id long, n_words long, removed {RANGES_TYPE}, text string"
    )


class ReferenceIndex:
    """Suffix array index over a block that matches passages only against earlier documents."""

    def __init__(self, symbols: np.ndarray, doc_ids: np.ndarray):
        """Index the sentinel-terminated passages in `symbols`, given each symbol's document id."""
        self.symbols = symbols
        suffix_array = build_suffix_array(symbols)
        self.neighbours = [
            _find_nearest_earlier_suffix(order, doc_ids)
            for order in (suffix_array, suffix_array[::-1])
        ]

    def longest_matches(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest match in an earlier document for each position."""
        max_lengths = np.zeros(len(positions), np.int64)
        for neighbours in self.neighbours:
            found = np.flatnonzero(neighbours[positions] >= 0)
            lengths = common_prefix_lengths(
                self.symbols, positions[found], neighbours[positions[found]]
            )
            max_lengths[found] = np.maximum(max_lengths[found], lengths)
        return max_lengths

    def factor(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedily parse all passages and return each factor's start and length, in order.

        Sentinels and symbols absent from earlier documents are literals with length 0.
        """
        lengths = np.full(len(self.symbols), -1)
        cursors, ends = bounds[:-1], bounds[1:]
        while len(cursors):
            lengths[cursors] = self.longest_matches(cursors)
            cursors = cursors + np.maximum(lengths[cursors], 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        starts = np.flatnonzero(lengths >= 0)
        return starts, lengths[starts]

    def windows_across_boundaries(
        self, starts: np.ndarray, lengths: np.ndarray, window_size: int
    ) -> np.ndarray:
        """Return the start positions of duplicate windows that cross a factor boundary.

        Any suffix of a duplicate window is also a match, so the next factor extends at least to
        the window's end. Only windows within two adjacent factors therefore need to be checked.
        """
        boundaries = starts[1:]
        min_starts = np.maximum(boundaries - lengths[:-1], boundaries - window_size) + 1
        max_starts = np.minimum(boundaries - 1, boundaries + lengths[1:] - window_size)
        boundary_indices, offsets = expand_indices(
            np.maximum(max_starts - min_starts + 1, 0)
        )
        positions = min_starts[boundary_indices] + offsets
        return positions[self.longest_matches(positions) >= window_size]


def _find_nearest_earlier_suffix(order: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return each suffix's nearest predecessor in `order` from an earlier document, or -1."""
    sorted_ids = doc_ids[order]
    pointers = np.arange(len(order)) - 1
    active = np.arange(len(order))
    while len(active):
        candidates = pointers[active]
        active = active[
            (candidates >= 0) & (sorted_ids[candidates] >= sorted_ids[active])
        ]
        pointers[active] = pointers[pointers[active]]
    nearest = np.empty_like(pointers)
    nearest[order] = np.append(order, -1)[pointers]
    return nearest


@dataclass(frozen=True)
class _WordMatcher:
    """A `passages.Matcher` whose symbols are words, each followed by a single space."""

    window: int
    block_bytes: int = 2**20

    def normalise(self, texts: Texts) -> Texts:
        return Texts.join([b" ".join([*text.split(), b""]) for text in texts])

    def symbols(self, texts: Texts) -> tuple[np.ndarray, Spans]:
        words = texts.words()
        return texts.hashes(words), Spans(words.starts, words.ends + 1, words.bounds)

    def match(self, block: Texts, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = block.words()
        word_ids = block.cut_at(words.starts).dictionary_encode().indices.to_numpy()
        symbols, bounds = append_sentinels(word_ids, words.bounds)
        index = ReferenceIndex(symbols, np.repeat(doc_ids, np.diff(bounds)))
        starts, lengths = index.factor(bounds)
        meets_min_length = lengths >= self.window
        crossing_starts = index.windows_across_boundaries(starts, lengths, self.window)
        match_starts, match_ends = merge_ranges(
            np.append(starts[meets_min_length], crossing_starts),
            np.append(
                (starts + lengths)[meets_min_length], crossing_starts + self.window
            ),
        )
        sentinel_counts = np.searchsorted(bounds, match_starts, "right") - 1
        return (
            words.starts[match_starts - sentinel_counts],
            words.ends[match_ends - sentinel_counts - 1] + 1,
        )
