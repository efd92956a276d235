"""Ragged arrays as flat NumPy arrays: item `i` is `values[offsets[i]:offsets[i + 1]]`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def flatten(column: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's values (zero-copy) and offsets. Nulls count as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each item's values into one byte string. The inverse of `flatten`."""
    parts = offsets.astype(np.int64) * values.itemsize, np.ascontiguousarray(values)
    buffers = [None, *map(pa.py_buffer, parts)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return each sliding 8-byte window as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1).copy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for shift in (32, 29):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def hash_items(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each item's bytes, deterministic across processes."""
    positions = np.arange(1, len(values) + 1) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(positions << 8 | values))]
    )
    return mix64(np.diff(prefix_sums[offsets]))


def connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its component, given `left`-`right` edges."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
        left, right = left[left != right], right[left != right]
    return root
