"""Exact top-k search over sparse unit vectors using a block-max index (Ding and Suel, 2011).

Vectors are grouped into blocks, and each term's posting list stores its maximum weight per block.
A query's dot product with those maxima is an upper bound on its similarity to any vector in the
block. Each query scores the block with the highest bound first, then prunes blocks whose bound is
below its current k-th best score. Queries and maxima are also sparse, so no dense query-by-term or
block-by-term matrix is allocated.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from hourmesh.llm import arrays

# Quantize similarities to six decimal places so that ties do not depend on summation order.
_STEPS = 1e6
_LAST_NUMBER = 2**32 - 1
_MAX_PRODUCTS_PER_BATCH = 1 << 20


class BlockMaxIndex:
    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
        term_count: int,
        block_size: int = 128,
    ) -> None:
        """Index vectors with positive weights in CSR form: `i` spans `bounds[i]:bounds[i + 1]`."""
        vector_ids = arrays.parent_indices(bounds)
        nonempty_ids = np.flatnonzero(np.diff(bounds))
        # Sort vectors by their top-weighted term, then by its weight, to keep block bounds tight.
        top_term_idx = np.lexsort((-weights, vector_ids))[bounds[nonempty_ids]]
        self._vectors = nonempty_ids[
            np.lexsort((weights[top_term_idx], terms[top_term_idx]))
        ]
        positions = np.zeros(len(bounds), dtype=np.int64)
        positions[self._vectors] = np.arange(len(nonempty_ids))
        block, slot = np.divmod(positions[vector_ids], block_size)

        order = np.lexsort((terms, block))
        self._block_size = block_size
        self._block_bounds = arrays.find_run_offsets(block[order])
        self._postings = terms[order], slot[order].astype(np.int16), weights[order]

        order = np.lexsort((-weights, block, terms))
        max_idx = order[arrays.find_run_offsets(terms[order], block[order])[:-1]]
        self._maxima = block[max_idx], weights[max_idx]
        self._term_bounds = arrays.sizes_to_offsets(
            np.bincount(terms[max_idx], minlength=term_count)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the `k` nearest vectors, one row per query.

        Ties are broken by lowest id. If fewer than `k` vectors share a term with a query, its row
        is padded with id -1 and similarity 0.
        """
        ranges = self._term_bounds[terms], self._term_bounds[terms + 1]
        block_count = len(self._block_bounds) - 1
        max_scores = np.ceil(
            _sparse_matmul(weights, bounds, ranges, self._maxima, block_count) * _STEPS
        )
        is_top_block = (
            max_scores == max_scores.max(axis=1, keepdims=True, initial=0)
        ) & (max_scores > 0)
        # Pack each neighbour into one int64 that sorts by similarity, then by descending vector id.
        top_k = np.zeros((len(max_scores), k), dtype=np.int64)
        for is_candidate in (is_top_block, ~is_top_block & (max_scores > 0)):
            for block in np.flatnonzero(is_candidate.any(axis=0)):
                query_ids = np.flatnonzero(
                    is_candidate[:, block] & (max_scores[:, block] >= top_k[:, 0] >> 32)
                )
                sizes = bounds[query_ids + 1] - bounds[query_ids]
                term_idx = arrays.concat_ranges(bounds[query_ids], sizes)
                scored = self._scored(
                    terms[term_idx],
                    weights[term_idx],
                    arrays.sizes_to_offsets(sizes),
                    block,
                )
                top_k[query_ids] = np.sort(np.hstack([top_k[query_ids], scored]))[
                    :, -k:
                ]
        scores, inverted_ids = np.divmod(top_k[:, ::-1], 2**32)
        return np.where(scores > 0, _LAST_NUMBER - inverted_ids, -1), scores / _STEPS

    def _scored(
        self, terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray, block: int
    ) -> np.ndarray:
        block_slice = slice(*self._block_bounds[block : block + 2])
        block_terms, *postings = (column[block_slice] for column in self._postings)
        vector_ids = self._vectors[block * self._block_size :][: self._block_size]
        ranges = np.searchsorted(block_terms, terms), np.searchsorted(
            block_terms, terms, "right"
        )
        cosines = _sparse_matmul(weights, bounds, ranges, postings, len(vector_ids))
        return (
            np.rint(cosines * _STEPS).astype(np.int64) << 32 | _LAST_NUMBER - vector_ids
        )


def _sparse_matmul(
    weights: np.ndarray,
    bounds: np.ndarray,
    ranges: Sequence[np.ndarray],
    postings: Sequence[np.ndarray],
    n_cols: int,
) -> np.ndarray:
    """Multiply sparse queries by `n_cols` sparse columns, in batches to limit memory use.

    `postings` is (columns, values); `ranges` is the (starts, ends) into it for each query weight.
    """
    (starts, ends), (columns, values) = ranges, postings
    rows = arrays.parent_indices(bounds)
    result = np.zeros((len(bounds) - 1, n_cols))
    batch_size = _MAX_PRODUCTS_PER_BATCH // (n_cols + 1) + 1
    for batch_start in range(0, len(weights), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        sizes = ends[batch] - starts[batch]
        posting_idx = arrays.concat_ranges(starts[batch], sizes)
        flat_idx = np.repeat(rows[batch] * n_cols, sizes) + columns[posting_idx]
        np.add.at(
            result.ravel(),
            flat_idx,
            np.repeat(weights[batch].astype(float), sizes) * values[posting_idx],
        )
    return result
