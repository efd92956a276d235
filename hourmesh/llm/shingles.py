"""Word n-gram shingling, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hourmesh.llm import arrays
from hourmesh.llm.words import hash_lowercase_words, split_words

_MAX_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct lowercase word n-grams as sorted 64-bit hashes, plus offsets.

    A text with fewer than `ngram_size` words is padded to a single shingle, so no set is empty.
    """
    words = split_words(texts)
    pad_counts = np.maximum(ngram_size - np.diff(words.bounds), 0)
    word_hashes = hash_lowercase_words(words.distinct)[words.codes]
    word_hashes = np.insert(word_hashes, np.repeat(words.bounds[1:], pad_counts), 0)
    word_offsets = words.bounds + arrays.sizes_to_offsets(pad_counts)
    ngram_hashes = np.zeros(len(word_hashes) - ngram_size + 1, dtype=np.uint64)
    for shift in range(ngram_size):
        ngram_hashes = (
            ngram_hashes * arrays.ODD_MULTIPLIER
            + word_hashes[shift : shift + len(ngram_hashes)]
        )
    counts = np.diff(word_offsets) - ngram_size + 1
    shingles = arrays.mix64(
        ngram_hashes[arrays.concat_ranges(word_offsets[:-1], counts)]
    )
    offsets = arrays.sizes_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    distinct_idx = arrays.find_run_offsets(shingles, arrays.parent_indices(offsets))[
        :-1
    ]
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a MinHash signature of `num_hashes` values for each shingle set.

    The fraction of positions at which two signatures match estimates their Jaccard similarity.
    """
    hashes32 = shingles.astype(np.uint32)
    multipliers = arrays.mix64(np.arange(1, num_hashes + 1)).astype(
        np.uint32
    ) | np.uint32(1)
    return np.stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
            for multiplier in multipliers
        ],
        axis=1,
    )


def jaccard_matrix(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity for a bounded block of sets. The diagonal is 0."""
    shingles = shingles[offsets[0] : offsets[-1]]
    sizes = np.diff(offsets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(arrays.find_run_offsets(shingles[order]))
    # Only shingles in at least two sets need a column. Multiply in column chunks to limit memory.
    row_idx = arrays.parent_indices(offsets)[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    column_offsets = arrays.sizes_to_offsets(doc_freqs[doc_freqs > 1])
    chunk_width = _MAX_MATRIX_CELLS // len(sizes) + 1
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(column_offsets) - 1, chunk_width):
        chunk_offsets = column_offsets[start : start + chunk_width + 1]
        incidence = np.zeros((len(sizes), len(chunk_offsets) - 1), dtype=np.float32)
        incidence[
            row_idx[chunk_offsets[0] : chunk_offsets[-1]],
            arrays.parent_indices(chunk_offsets),
        ] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, 0)
    return intersections / (sizes[:, None] + sizes - intersections)
