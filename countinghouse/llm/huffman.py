"""A canonical, length-limited Huffman code for token ids."""

from functools import cached_property

import numpy as np

from countinghouse.llm.arrays import sizes_to_offsets, find_run_starts

# The decoder reads a four-byte window, and a code may start at any bit of the first byte.
MAX_CODE_LENGTH = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each symbol's code length in an optimal prefix code limited to `max_bits`.

    Uses package-merge (Larmore and Hirschberg, 1990). A single-symbol alphabet gets a one-bit code.
    """
    if not 0 < max_bits <= MAX_CODE_LENGTH or len(counts) > 2**max_bits:
        raise ValueError(
            f"{len(counts)} symbols cannot be coded in at most {max_bits} bits"
        )
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    packages, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        merge_order = np.argsort(weights, kind="stable")
        leaf_masks.append(merge_order < len(leaves))
        packages = (
            weights[merge_order[: len(weights) // 2 * 2]].reshape(-1, 2).sum(axis=1)
        )
    lengths = np.zeros(len(counts), np.int64)
    selected_count = max(2 * len(counts) - 2, 0)
    for is_leaf in reversed(leaf_masks):
        leaf_count = int(is_leaf[:selected_count].sum())
        lengths[order[:leaf_count]] += 1
        selected_count = 2 * (selected_count - leaf_count)
    return np.maximum(lengths, 1)


class HuffmanCode:
    """A canonical Huffman code, with codes assigned in ascending order of (length, token id)."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids = np.asarray(ids, np.uint32)[order]
        self.lengths = np.asarray(lengths, np.int64)[order]
        self.longest = int(self.lengths.max(initial=1))

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode `ids` as an MSB-first bitstream and return it with each block's bit offset."""
        codes, lengths = (table[ids] for table in self._encoding_table)
        offsets = sizes_to_offsets(lengths)
        word_indices = offsets[:-1] >> 5
        shifts = (offsets[:-1] & 31).view(np.uint64)
        # Pack each code into a 64-bit window aligned to the 32-bit word containing its first bit.
        word_pairs = np.add.reduceat(codes >> shifts, find_run_starts(word_indices))
        words = np.zeros(len(word_pairs) + 1, ">u4")
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return words.tobytes()[: (offsets[-1] + 7) // 8], offsets[:-1:block_size].copy()

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, block_size: int, count: int
    ) -> np.ndarray:
        """Decode the first `count` ids of the blocks at `block_offsets`, vectorized over blocks."""
        ids, lengths = self._decoding_table
        padded = payload + bytes(4)
        windows = np.ndarray(len(payload) + 1, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        offsets = np.array(block_offsets, np.int64)
        decoded = np.empty((min(block_size, count), len(offsets)), np.uint32)
        for next_ids in decoded:
            prefix = windows.take(offsets >> 3, mode="clip") >> (
                32 - self.longest - (offsets & 7)
            )
            prefix &= len(ids) - 1
            next_ids[:] = ids[prefix]
            offsets += lengths[prefix]
        return decoded.T.ravel()[:count]

    @cached_property
    def _encoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Codes (left-aligned in 64 bits) and code lengths, indexed by token id."""
        table_offsets = sizes_to_offsets(1 << (self.longest - self.lengths))[
            :-1
        ].astype(np.uint64)
        codes = np.zeros(int(self.ids.max()) + 1, np.uint64)
        lengths = np.zeros(len(codes), np.uint8)
        codes[self.ids], lengths[self.ids] = (
            table_offsets << (64 - self.longest),
            self.lengths,
        )
        return codes, lengths

    @cached_property
    def _decoding_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and code lengths, indexed by the next `longest` bits of the stream."""
        repeats = 1 << (self.longest - self.lengths)
        return np.repeat(self.ids, repeats), np.repeat(
            self.lengths.astype(np.uint8), repeats
        )
