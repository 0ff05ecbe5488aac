"""Helpers for splitting Arrow batches within a task and reading text columns as flat arrays."""

import ctypes
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countinghouse.llm.arrays import (
    sizes_to_offsets,
    expand_indices,
    mix64,
    find_run_starts,
)

Batches = Iterable[pa.RecordBatch]

# Small enough for arrays with one element per input byte to fit in the CPU cache.
CHUNK_BYTES = 2**18
# Lookup table of word bytes: everything except ASCII whitespace (space, and tab through CR).
NON_SPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
# Lookup table that also excludes punctuation: ASCII letters and digits, plus all non-ASCII bytes.
WORD_BYTE_MASK = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
# Spark type of the column returned by `build_range_array`. End offsets are exclusive.
RANGES_TYPE = "array<struct<start:long,end:long>>"


class Spans(NamedTuple):
    """Byte ranges in `Texts.data`. The spans of text i are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Texts concatenated into one buffer. Text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create an instance from a string or binary column, which must not contain nulls."""
        return cls.join(column.cast(pa.large_binary()).to_numpy(zero_copy_only=False))

    @classmethod
    def join(cls, texts: Sequence[bytes]) -> "Texts":
        return cls(b"".join(texts), sizes_to_offsets([len(text) for text in texts]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return iter(self.slices(self.bounds[:-1], self.bounds[1:]))

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def flags(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes whose entry in `lookup_table` is 1."""
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self.data
        return [
            data[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]

    def cut_at(self, starts: np.ndarray) -> pa.Array:
        """Return zero-copy slices from each offset in `starts` to the next, or to the buffer end."""
        buffers = [
            None,
            pa.py_buffer(np.append(starts, len(self.data))),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)

    def words(self, word_mask: bytes = NON_SPACE_MASK) -> Spans:
        """Tokenize each text into maximal runs of the bytes selected by `word_mask`."""
        is_word_byte = self.flags(word_mask)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each non-empty span, reading it in 8-byte blocks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        block_counts = (spans.ends - spans.starts + 7) >> 3
        span_idx, block_idx = expand_indices(block_counts)
        offsets = spans.starts[span_idx] + (block_idx << 3)
        remaining = (spans.ends[span_idx] - offsets).view(np.uint64)
        blocks = uint64_view[offsets] << (64 - (np.minimum(remaining, 8) << 3))
        return np.add.reduceat(
            mix64(mix64(blocks) + remaining), sizes_to_offsets(block_counts)[:-1]
        )


def iter_chunks(
    batches: Batches, column: str = "text", size: int = CHUNK_BYTES
) -> Batches:
    """Yield chunks of a task's batches using `split_batch`, then release unused memory."""
    for batch in batches:
        yield from split_batch(batch, column, size)
    release_memory()


def split_batch(
    batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES
) -> Batches:
    """Split a batch at row boundaries into chunks with about `size` bytes in `column`."""
    row_offsets = sizes_to_offsets(
        pc.binary_length(batch[column]).fill_null(0).to_numpy()
    )[:-1]
    for start, end in pairwise([*find_run_starts(row_offsets // size), len(batch)]):
        yield batch[start:end]


def release_memory() -> None:
    """Return freed memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def rebatch_by_key(batches: Batches, key: str, target_weight: int) -> Batches:
    """Rebatch input sorted by `key` so that rows with the same key stay in one batch.

    Each output batch's `weight` column sums to less than `target_weight`, excluding its last key.
    """
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        group_starts = find_run_starts(combined[key].to_numpy())
        weight_offsets = sizes_to_offsets(combined["weight"].to_numpy())[group_starts]
        bounds = [
            *group_starts[find_run_starts(weight_offsets // target_weight)],
            len(combined),
        ]
        chunks = [combined[start:end] for start, end in pairwise(bounds)]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending
    release_memory()


def build_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row i contains `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_range_array(rows: Sequence[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    """Build a `RANGES_TYPE` column from each row's start and end offsets."""
    starts, ends = zip(*rows, strict=True)
    fields = [np.concatenate(offsets, dtype=np.int64) for offsets in (starts, ends)]
    ranges = pa.StructArray.from_arrays(fields, ["start", "end"])
    return build_list_array(ranges, sizes_to_offsets([len(row) for row in starts]))


def remove_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given byte ranges from `text`. The ranges must be sorted and disjoint."""
    retained_ranges = zip(
        [0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True
    )
    return b"".join(text[start:end] for start, end in retained_ranges)
