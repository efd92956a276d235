"""NumPy kernels for a single mesh tile. `mesh_graph` builds the tiles and merges their results.

Two cells are adjacent if and only if they share a corner, so adjacency is found by assigning corner
ids rather than by comparing cells pairwise.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

UNREACHED = 2**31 - 1

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_components(tile: pd.DataFrame, link_step: int | None) -> np.ndarray:
    """Label each node in a tile with the index of the first node in its connected component."""
    nodes = np.arange(len(tile))
    layer = tile["layer"].to_numpy()
    corners = _corner_ids(tile, layer)
    node_by_corner = np.empty(corners.max() + 1, dtype=np.int64)
    node_by_corner[corners] = nodes
    src = np.tile(nodes, 4)
    dst = node_by_corner[corners].ravel()
    if link_step is not None:
        cell_ids = tile["cell_id"].to_numpy()
        node_keys, successor_keys = _factorize_keys(
            np.tile(cell_ids, 2), np.r_[layer, layer + link_step]
        ).reshape(2, -1)
        successors = pd.Index(node_keys).get_indexer(successor_keys)
        src = np.r_[src, nodes[successors >= 0]]
        dst = np.r_[dst, successors[successors >= 0]]

    root = nodes.copy()
    while (root[src] != root[dst]).any():
        src_root, dst_root = root[src], root[dst]
        np.minimum.at(
            root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def spread_donors(tile: pd.DataFrame) -> pd.DataFrame:
    """Propagate the minimum (hops, donor) between adjacent sites until convergence."""
    donors, donor_rank = np.unique(tile["donor"].to_numpy(), return_inverse=True)
    hop_cost = len(donors)
    costs = tile["hops"].to_numpy(np.int64) * hop_cost + donor_rank
    corners = _corner_ids(tile, np.zeros(len(tile), dtype=np.int64))
    corner_costs = np.full(corners.max() + 1, UNREACHED * hop_cost)
    while True:
        np.minimum.at(corner_costs, corners.ravel(), np.tile(costs, 4))
        new_costs = np.minimum(costs, corner_costs[corners].min(axis=0) + hop_cost)
        if (new_costs == costs).all():
            return tile.assign(hops=costs // hop_cost, donor=donors[costs % hop_cost])
        costs = new_costs


def _corner_ids(tile: pd.DataFrame, layer: np.ndarray) -> np.ndarray:
    """Return the ids of each node's four corners within its layer, as a 4 x n array."""
    row = tile["row"].to_numpy()
    col = tile["col"].to_numpy()
    corner_rows = np.r_[row, row, row + 1, row + 1]
    corner_cols = np.r_[col, col + 1, col, col + 1]
    return _factorize_keys(np.tile(layer, 4), corner_rows, corner_cols).reshape(4, -1)


def _factorize_keys(*keys: np.ndarray) -> np.ndarray:
    """Assign a dense integer id to each distinct combination of key values."""
    ids = np.zeros(len(keys[0]), dtype=np.int64)
    for key in keys:
        codes, uniques = pd.factorize(key)
        ids = pd.factorize(ids * len(uniques) + codes)[0]
    return ids
