"""Suffix array utilities for a single block of passages."""

import numpy as np

from countinghouse.llm.arrays import sizes_to_offsets


def append_sentinels(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a unique sentinel to each passage so that matches cannot cross passage boundaries.

    Passage i gets sentinel i, which sorts before all real symbols. Returns the updated symbols
    and offsets.
    """
    num_passages = len(offsets) - 1
    terminated = np.insert(
        symbols.astype(np.int32) + num_passages, offsets[1:], np.arange(num_passages)
    )
    return terminated, offsets + np.arange(num_passages + 1)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of sentinel-terminated passages using prefix doubling."""
    positions = np.arange(len(symbols))
    position_bits = len(symbols).bit_length()
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        max_packed_ranks = (63 - position_bits) // rank_bits
        ranks_per_key = max(max_packed_ranks, 2)
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            shifted_ranks = ranks[i * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        if ranks_per_key == max_packed_ranks:
            # Packing positions into the low bits and sorting is several times faster than `argsort`.
            keys <<= position_bits
            keys |= positions
            keys.sort()
            order = keys & ((1 << position_bits) - 1)
            keys >>= position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        new_ranks = sizes_to_offsets(keys[1:] != keys[:-1])
        if new_ranks[-1] == len(symbols) - 1:
            return order
        ranks[order] = new_ranks
        prefix_length *= ranks_per_key


def common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length for each pair of distinct positions.

    The passages in `symbols` must be sentinel-terminated.
    """
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    num_compared = 0
    while len(active_pairs):
        # Most pairs mismatch immediately, so compare the few that remain in longer strides.
        stride = min(max(8192 // len(active_pairs), 1), 64)
        offsets = np.arange(num_compared, num_compared + stride)[:, None]
        is_equal = symbols.take(left + offsets, mode="clip") == symbols.take(
            right + offsets, mode="clip"
        )
        num_matched = (
            np.logical_and.accumulate(is_equal).sum(axis=0)
            if stride > 1
            else is_equal[0]
        )
        lengths[active_pairs] = num_compared + num_matched
        still_matching = np.flatnonzero(num_matched == stride)
        active_pairs = active_pairs[still_matching]
        left = left[still_matching]
        right = right[still_matching]
        num_compared += stride
    return lengths
