"""Encode full texts to token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hourmesh.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten,
    parent_indices,
)
from hourmesh.llm.corpus import select_texts
from hourmesh.llm.tasks import Columns, map_texts
from hourmesh.llm.words import split_words

# Enough for about 700,000 words in each Python worker.
CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 2048
_COMMON_MARKS = ",.;:!?*#$%&)"
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_SPACING_PROBE = " It's  a\tprobe:\n\n12 3 , .\r\nÉté - x "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes batches of texts, without special tokens, truncation or padding.

    The encoder is pickled as its JSON definition, so executors do not need the tokenizer file. If
    the tokenizer discards whitespace, a word's ids are independent of context, so each distinct
    word is encoded once and cached.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self._cache = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    @classmethod
    def from_file(cls, path: str):
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self):
        return type(self), (self.definition,)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def id_count(self) -> int:
        return max(self.tokenizer.get_vocab().values()) + 1

    @cached_property
    def id_type(self) -> type:
        """The narrowest dtype that fits every token id, used for shuffles and storage."""
        return np.uint16 if self.id_count <= 1 << 16 else np.uint32

    @cached_property
    def ignores_spacing(self) -> bool:
        has_whitespace_token = any(
            token.split() != [token] for token in self._added_tokens
        )
        return not has_whitespace_token and self._is_same_apart(
            _SPACING_PROBE, _SPACING_PROBE.split()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        if not self.ignores_spacing:
            packed_ids = [
                self._packed(*self.encode_each([text or ""]))
                for text in texts.to_pylist()
            ]
            return flatten(pa.concat_arrays(packed_ids), self.id_type)
        words = split_words(texts, self._loose_marks)
        ids, offsets = flatten(
            self._encode_cached(words.distinct).take(words.codes), self.id_type
        )
        return ids, offsets[words.bounds]

    def encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, for a single text, or for words if the tokenizer ignores whitespace."""
        encoding = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        # Encoding one joined text is much faster than many short ones. Split the result by offset.
        separator_positions = sizes_to_offsets([len(text) + 1 for text in texts]) - 1
        token_offsets = np.searchsorted(
            [start for start, _ in encoding.offsets], separator_positions
        )
        return np.array(encoding.ids), np.append(token_offsets[:-1], len(encoding))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, for words that are already normalized and pre-tokenized."""
        ids = []
        offsets = [0]
        model = self.tokenizer.model
        for word in words:
            ids += [token.id for token in model.tokenize(word)]
            offsets.append(len(ids))
        return np.array(ids), np.array(offsets)

    def _words(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """A translation table from each Latin letter to its normalized, pre-tokenized form.

        The table bypasses both steps, which cost more than the subword merges. It is empty unless
        every sequence of these letters is treated as a single word.
        """
        translation_table = {
            ord(letter): "".join(self._words(letter)) for letter in _LATIN_LETTERS
        }
        pairs = "".join(
            first + second for first in _LATIN_LETTERS for second in _LATIN_LETTERS
        )
        is_single_word = self._words(pairs) == [pairs.translate(translation_table)]
        may_contain_added_token = any(
            map(set(string.punctuation).isdisjoint, self._added_tokens)
        )
        return (
            translation_table if is_single_word and not may_contain_added_token else {}
        )

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _loose_marks(self) -> bytes:
        """Punctuation that does not merge with the preceding letter.

        Splitting before these marks reduces the number of distinct words to encode.
        """
        marks = set(_COMMON_MARKS).difference(*self._added_tokens)
        return bytes(
            ord(m) for m in marks if self._is_same_apart(f"the{m}s", ["the", f"{m}s"])
        )

    def _is_same_apart(self, text: str, parts: list[str]) -> bool:
        full_encoding, *part_encodings = (
            self.tokenizer.encode(t, add_special_tokens=False) for t in [text, *parts]
        )
        word_counts = [len(set(encoding.word_ids)) for encoding in part_encodings]
        word_counts_match = len(set(full_encoding.word_ids)) == sum(word_counts)
        return word_counts_match and full_encoding.ids == [
            token_id for encoding in part_encodings for token_id in encoding.ids
        ]

    def _packed(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return to_binary_array(ids.astype(self.id_type), bounds)

    def _encode_cached(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct words, encoding only the cache misses.

        Entries are never evicted, since frequent words tend to appear before the cache fills up.
        """
        cached_words, packed_ids = self._cache
        match_idx = pc.index_in(cached_words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[match_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            match_idx.is_valid()
        ).to_numpy()
        miss_idx = np.flatnonzero(cache_idx < 0)
        cache_idx[miss_idx] = len(cached_words) + np.arange(len(miss_idx))

        uncached_words = words.take(miss_idx)
        packed_ids = pa.concat_arrays([packed_ids, self._encode_new(uncached_words)])
        if (
            cached_words.nbytes + uncached_words.nbytes + packed_ids.nbytes
            <= CACHE_BYTES
        ):
            self._cache = pa.concat_arrays([cached_words, uncached_words]), packed_ids
        return packed_ids.take(cache_idx)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode words to packed ids. Letter-only words take a fast path directly to the model."""
        trimmed = pc.utf8_ltrim(words, "".join(map(chr, self._spelling)))
        is_slow_path = pc.binary_length(trimmed).to_numpy() > 0
        packed_ids = [pa.array([], pa.large_binary())]
        for batch in _batch_words(words.filter(~is_slow_path)):
            normalized_words = " ".join(batch).translate(self._spelling).split(" ")
            packed_ids.append(self._packed(*self.encode_words(normalized_words)))
        packed_ids += [
            self._packed(*self.encode_each(batch))
            for batch in _batch_words(words.filter(is_slow_path))
        ]
        return pa.concat_arrays(packed_ids).take(
            np.argsort(np.argsort(is_slow_path, kind="stable"))
        )


def _batch_words(words: pa.Array) -> list[list[str]]:
    texts = words.to_numpy(zero_copy_only=False).tolist()
    return [
        texts[i : i + _WORDS_PER_CALL] for i in range(0, len(texts), _WORDS_PER_CALL)
    ]


def tokenize(
    docs: DataFrame, encoder: TextEncoder, eos_id: int, piece_tokens: int = 2**62
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into chunks of at most `piece_tokens`.

    Returns one row per chunk (by default, one per document) with `doc_id`, the chunk's `start`
    offset, the document's token count `doc_tokens`, and `ids` packed as `encoder.id_type`.
    """
    if not 0 <= eos_id < encoder.id_count:
        raise ValueError(f"the tokenizer has no id {eos_id}")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = broadcast_encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        chunk_offsets = sizes_to_offsets(-(-np.diff(offsets) // piece_tokens))
        row_idx = parent_indices(chunk_offsets)
        start = (np.arange(len(row_idx)) - chunk_offsets[row_idx]) * piece_tokens
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "start": start,
            "doc_tokens": np.diff(offsets)[row_idx],
            "ids": to_binary_array(ids, np.append(offsets[row_idx] + start, len(ids))),
        }

    return map_texts(
        select_texts(docs),
        encode_batch,
        "doc_id long, start long, doc_tokens long, ids binary",
    )
