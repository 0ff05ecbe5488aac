"""NumPy routines that the tasks of several operators share."""

from collections.abc import Callable

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of some consecutive parts begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of some consecutive parts: its part, and its place in that part."""
    parts = np.repeat(np.arange(len(sizes)), sizes)
    return parts, np.arange(len(parts)) - sizes_to_offsets(sizes)[parts]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places at which a run of equal rows begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal ranges, in order, that some half-open ranges cover."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    apart = starts[1:] > ends[:-1]
    return starts[np.append(True, apart)], ends[np.append(apart, True)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values. Different values stay different."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every `width` consecutive values, by combining two halves that may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive unsigned 64-bit values."""
    return mix64(sliding_reduce(values, width, _combine_hashes))


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    chained = left * _FIRST_MULTIPLIER
    chained ^= chained >> 32
    chained += right
    return chained
