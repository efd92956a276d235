"""Length-limited canonical Huffman coding for arrays of token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from hourmesh.llm.arrays import sizes_to_offsets, find_run_offsets

# A code and its offset within a byte must fit into the 32 bits that the decoder reads at a time.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length for each id given its count, or 0 for unused ids.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(f"cannot code {len(used_ids)} ids in at most {max_bits} bits")
    sorted_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[sorted_ids].astype(np.int64)
    packages, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = items[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), dtype=np.uint8)
    num_items = max(2 * len(leaves) - 2, len(leaves))
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_items].sum())
        lengths[sorted_ids[:num_leaves]] += 1
        num_items = 2 * (num_items - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code, defined by its lengths: codes are assigned by length, then id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self.bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._spans = 1 << (self.bits - lengths[self._ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.lengths), dtype=np.uint64)
        codes[self._ids] = sizes_to_offsets(self._spans)[:-1]
        return codes << np.uint64(64 - self.bits)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding lookup table that maps the next `bits` bits to `id * 32 + code length`."""
        entries = np.repeat(self._ids << 5 | self.lengths[self._ids], self._spans)
        return np.pad(entries, (0, (1 << self.bits) - len(entries))).astype(np.uint32)

    def encode(self, ids: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids, returning the packed bitstream and each block's bit offset."""
        bit_offsets = sizes_to_offsets(self.lengths[ids])
        shifted = self._codes[ids] >> (bit_offsets[:-1] & 31).view(np.uint64)
        # Codes that start in the same 32-bit word are summed, and may spill into the next word.
        sums = np.add.reduceat(shifted, find_run_offsets(bit_offsets[:-1] >> 5)[:-1])
        words = np.append(sums >> np.uint64(32), np.uint64(0))
        words[1:] |= sums & np.uint64(0xFFFFFFFF)
        return (
            words.astype(">u4").tobytes()[: (bit_offsets[-1] + 7) // 8],
            bit_offsets[:-1:block_size],
        )

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode a row of `block_size` ids per bit offset. Values past the last id are padding.

        Blocks are independent, which allows random access and vectorised decoding across blocks.
        """
        padded = payload + bytes(3 * block_size + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_positions = block_offsets.astype(np.int64)
        entries = np.empty((block_size, len(bit_positions)), dtype=np.uint32)
        for step_entries in entries:
            lookahead = windows[bit_positions >> 3] >> (
                32 - self.bits - (bit_positions & 7)
            )
            step_entries[:] = self._table[lookahead & (len(self._table) - 1)]
            bit_positions += step_entries & 31
        return np.ascontiguousarray(entries.T >> 5)
