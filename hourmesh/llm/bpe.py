"""BPE encoding and decoding of a corpus with a compiled tokenization automaton.

Texts are split into words by the normalizer and pre-tokenizer defined in the tokenizer file.
Encoding runs each word through the automaton instead of applying the merges, and decoding maps
token ids back to their labels.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmesh.llm.arrays import to_list_array, sizes_to_offsets
from hourmesh.llm.automaton import TokenAutomaton
from hourmesh.llm.corpus import select_texts
from hourmesh.llm.tasks import (
    BATCH_BYTES,
    Columns,
    split_batches_by_size,
    map_partitions,
    map_texts,
)
from hourmesh.llm.tokens import TextEncoder

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class AutomatonCodec(TextEncoder):
    """BPE codec that matches the `tokenizers` library when the vocabulary covers all characters."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            self._model["type"] != "BPE"
            or any(map(self._model.get, _MODEL_OPTIONS))
            or any(
                token[option]
                for token in added_tokens
                for option in _ADDED_TOKEN_OPTIONS
            )
            or (
                config["normalizer"]
                and any(token["normalized"] for token in added_tokens)
            )
        ):
            raise ValueError("only plain BPE with literal added tokens can be compiled")
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def automaton(self) -> TokenAutomaton:
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in self._model["merges"]
        ]
        word_suffix = self._model.get("end_of_word_suffix") or ""
        return TokenAutomaton(self._model["vocab"], merges, word_suffix)

    @cached_property
    def _labels(self) -> pa.Array:
        return pa.array(
            map(self.tokenizer.id_to_token, range(self.id_count)), pa.string()
        )

    def encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = list(map(self._pieces, texts))
        flat_pieces = list(chain.from_iterable(pieces))
        added_positions = [
            i for i, piece in enumerate(flat_pieces) if isinstance(piece, int)
        ]
        added_ids = [flat_pieces[i] for i in added_positions]
        for i in added_positions:
            flat_pieces[i] = ""
        ids, offsets = self.automaton.encode(flat_pieces)
        piece_offsets = sizes_to_offsets(list(map(len, pieces)))
        text_offsets = offsets[piece_offsets] + np.searchsorted(
            added_positions, piece_offsets
        )
        return np.insert(ids, offsets[added_positions], added_ids), text_offsets

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return self.automaton.encode(words)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to text, skipping out-of-vocabulary ids."""
        is_known = (ids >= 0) & (ids < self.id_count)
        labels = self._labels.take(pa.array(ids, mask=~is_known))
        if labels.null_count:
            offsets = sizes_to_offsets(
                labels.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = to_list_array(labels.drop_null(), offsets)
        decoder = self.tokenizer.decoder
        if decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(decoder.decode, token_lists.to_pylist()), pa.string())

    def _pieces(self, text: str) -> list[str | int]:
        """Split text into normalized words interleaved with the ids of any added tokens."""
        pieces = []
        for part in self._at_added.split(text):
            if part in self._added:
                pieces.append(self._added[part])
            else:
                pieces += self._words(part)
        return pieces


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decoded: bool = False
) -> DataFrame:
    """Return each document's `doc_id` and token `ids`. Null or empty text gives an empty list.

    If `decoded` is true, add a `decoded` column with the round-tripped text, which shows where
    tokenization is lossy.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(
        AutomatonCodec.from_file(tokenizer_path)
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = codec_bc.value.encode(batch["text"])
        columns = {"ids": to_list_array(ids.astype(np.int32), offsets)}
        return (
            columns | {"decoded": codec_bc.value.decode(ids, offsets)}
            if decoded
            else columns
        )

    schema = "ids array<int>, decoded string" if decoded else "ids array<int>"
    return map_texts(select_texts(docs), encode_batch, schema, keep=["doc_id"])


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids` and return `doc_id` and `text`, keeping special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    codec_bc = encoded.sparkSession.sparkContext.broadcast(
        AutomatonCodec.from_file(tokenizer_path)
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches, "ids", BATCH_BYTES // 4):
            ids = batch["ids"].flatten().fill_null(-1).to_numpy()
            offsets = sizes_to_offsets(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            )
            yield {
                "doc_id": batch["doc_id"],
                "text": codec_bc.value.decode(ids, offsets),
            }

    df = encoded.select(F.col("doc_id").cast("bigint"), "ids")
    return map_partitions(df, decode_partition, "doc_id long, text string")
