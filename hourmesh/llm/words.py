"""Batch tokenization with dictionary encoding, so each distinct word is processed only once."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourmesh.llm.arrays import to_binary_array, sizes_to_offsets, flatten, hash_items

# Word shape classes: X for uppercase, x for lowercase, 9 for digits and u for non-ASCII bytes.
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint8)
_SHAPE_OF_BYTE[list(string.ascii_uppercase.encode())] = ord("X")
_SHAPE_OF_BYTE[list(string.ascii_lowercase.encode())] = ord("x")
_SHAPE_OF_BYTE[list(string.digits.encode())] = ord("9")
_SHAPE_OF_BYTE[128:] = ord("u")


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. Text `i` has words `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 32) | (data - np.uint8(9) < 5)


def split_words(texts: pa.Array, split_before: bytes = b"") -> TokenizedTexts:
    """Split texts on ASCII whitespace, and before `split_before` bytes that follow an ASCII letter.

    Null and blank texts produce no tokens.
    """
    data, text_offsets = flatten(texts)
    is_token_byte = ~is_space(data)
    is_boundary = np.ones(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = ~(is_token_byte[1:] & is_token_byte[:-1])
    is_boundary[text_offsets] = True
    if split_before:
        is_split_byte = np.logical_or.reduce(
            [data[1:] == byte for byte in split_before]
        )
        is_boundary[1:-1] |= is_split_byte & (
            (data[:-1] | 32) - np.uint8(ord("a")) < 26
        )
    starts = np.flatnonzero(is_token_byte & is_boundary[:-1])
    inclusive_ends = np.flatnonzero(is_token_byte & is_boundary[1:])
    encoded = to_binary_array(
        data[is_token_byte], sizes_to_offsets(inclusive_ends + 1 - starts)
    ).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_string())
    return TokenizedTexts(
        distinct, encoded.indices.to_numpy(), np.searchsorted(starts, text_offsets)
    )


def hash_lowercase_words(words: pa.Array) -> np.ndarray:
    return hash_items(*flatten(pc.utf8_lower(words)))


def terms(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, string.punctuation + "«»„“”‘’¿¡…"))


def to_character_classes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' bytes mapped to character classes, along with the word offsets."""
    data, offsets = flatten(words)
    return _SHAPE_OF_BYTE[data], offsets


def hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's shape with runs collapsed: `Ab-12` and `Word-2024` are both `Xx-9`."""
    classes, offsets = to_character_classes(words)
    is_run_start = np.ones(len(classes) + 1, dtype=bool)
    is_run_start[1:-1] = classes[1:] != classes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    return hash_items(classes[run_starts], np.searchsorted(run_starts, offsets))
