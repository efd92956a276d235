"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np

from hourmesh.llm.arrays import eight_byte_windows


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    # Row r holds the symbols at positions 3i + r, zero-padded at the end.
    num_mod0 = (size + 2) // 3
    padded = np.zeros(3 * num_mod0 + 3, dtype=np.int64)
    padded[:size] = symbols
    mod0, mod1, mod2 = padded.reshape(-1, 3).T.copy()
    num_mod2 = size // 3
    symbol_bits = int(padded.max()).bit_length()

    # The sample is all positions 3i + 1, then all 3i + 2. Sort and rank its triples. If any ranks
    # are tied, recurse on the sequence of ranks to break the ties.
    triples = [
        (np.concatenate([mod1[:num_mod0], mod2[:num_mod2]]), symbol_bits),
        (np.concatenate([mod2[:num_mod0], mod0[1 : num_mod2 + 1]]), symbol_bits),
        (np.concatenate([mod0[1:], mod1[1 : num_mod2 + 1]]), symbol_bits),
    ]
    sample, is_new_triple = _argsort_rows(*triples)
    if not is_new_triple.all():
        triple_ranks = np.empty_like(sample)
        triple_ranks[sample] = np.cumsum(is_new_triple)
        sample = build_suffix_array(triple_ranks)
    ranks = np.zeros(2 * num_mod0 + 1, dtype=np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)
    rank1 = np.append(ranks[:num_mod0], 0)
    rank2 = ranks[num_mod0:]
    rank_bits = len(sample).bit_length()

    # Sort the non-sample suffixes (at 3i) by first symbol, then by the next sample suffix's rank.
    order0, _ = _argsort_rows(
        (mod0[:num_mod0], symbol_bits), (rank1[:num_mod0], rank_bits)
    )

    # Merge: a suffix at 3i is compared with one at 3j + 1 by one symbol and a rank, and with one
    # at 3j + 2 by two symbols and a rank.
    sample = sample[int(size % 3 == 1) :]
    is_mod1 = sample < num_mod0
    order1 = sample.compress(is_mod1)
    order2 = sample.compress(~is_mod1) - num_mod0
    insert_positions = _count_smaller(
        (mod1[order1], mod0[order0], symbol_bits),
        (rank2[order1], rank1[order0], rank_bits),
    ) + _count_smaller(
        (mod2[order2], mod0[order0], symbol_bits),
        (mod0[order2 + 1], mod1[order0], symbol_bits),
        (rank1[order2 + 1], rank2[order0], rank_bits),
    )
    return np.insert(
        3 * sample + 1 + ~is_mod1 * (1 - 3 * num_mod0), insert_positions, 3 * order0
    )


def find_repeated_prefixes(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the `is_start` positions that share a `length`-byte prefix with another."""
    order = build_suffix_array(data.astype(np.int16) + 1)
    order = order.compress(is_start[order])
    left, right = order[:-1], order[1:]
    windows = eight_byte_windows(data) << np.uint64(8 * max(8 - length, 0))
    for offset in [max(length - 8, 0), *range(0, length - 8, 8)]:
        is_match = windows[offset:][left] == windows[offset:][right]
        if not is_match.all():
            left = left.compress(is_match)
            right = right.compress(is_match)
    is_repeated = np.zeros(len(data), dtype=bool)
    is_repeated[left] = is_repeated[right] = True
    return is_repeated


def _argsort_rows(*fields: tuple[np.ndarray, int]) -> tuple[np.ndarray, np.ndarray]:
    """Argsort rows by (values, bits) fields and flag sorted rows that differ from the previous."""
    size = len(fields[0][0])
    index_bits = size.bit_length()
    if index_bits + sum(bits for _, bits in fields) <= 64:
        # Sorting keys with the row index in the low bits is several times faster than an argsort.
        packed_rows = np.sort(
            _packed(*fields, (np.arange(size), index_bits)).view(np.uint64)
        ).view(np.int64)
        order, keys = packed_rows & ((1 << index_bits) - 1), [packed_rows >> index_bits]
    else:
        order = np.lexsort([values for values, _ in reversed(fields)])
        keys = [values[order] for values, _ in fields]
    return order, np.append(
        True, np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    )


def _count_smaller(*fields: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """Count the sorted rows smaller than each query row. Fields are (sorted, query, bits)."""
    return np.searchsorted(
        _packed(*((values, bits) for values, _, bits in fields)),
        _packed(*((values, bits) for _, values, bits in fields)),
    )


def _packed(*fields: tuple[np.ndarray, int]) -> np.ndarray:
    if sum(bits for _, bits in fields) > 64:
        raise ValueError("the text is too long for one suffix array")
    key = fields[0][0].copy()
    for values, bits in fields[1:]:
        key <<= bits
        key |= values
    return key.view(np.uint64)
