"""Exact deduplication using content-defined chunking.

Texts are split at content-defined boundaries, and every distinct chunk is assigned an id. A text's
recipe is its ordered list of chunk ids, so texts are equal if and only if their recipes are.
Aggregations and joins then shuffle eight bytes per chunk instead of whole documents.

A chunk's id is its fingerprint, once a byte comparison has ruled out collisions. That check
shuffles the bounded-size chunks once, after map-side deduplication. No result depends on a hash
alone.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmesh.llm import arrays
from hourmesh.llm.corpus import filter_by_verdicts, row_key, text_key, select_texts
from hourmesh.llm.tasks import Columns, map_texts
from hourmesh.llm.words import is_space
from hourmesh.operators.joins import join_dimension
from hourmesh.session import materialize


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters. On average, a chunk ends `mean_extra_bytes` past `min_bytes`."""

    min_bytes: int = 256
    mean_extra_bytes: int = 1024
    max_bytes: int = 8192
    fingerprint_bits: int = 63

    def cut(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offsets of the chunks and each text's offsets into the chunk list."""
        hashes = arrays.eight_byte_windows(data) * arrays.ODD_MULTIPLIER
        candidates = (
            np.flatnonzero(hashes < 2**64 // self.mean_extra_bytes) + 8
        ).tolist()
        candidates.append(len(data) + self.max_bytes)
        cut_points = [0]
        for end in text_offsets.tolist():
            while cut_points[-1] < end:
                next_candidate = candidates[
                    bisect_left(candidates, cut_points[-1] + self.min_bytes)
                ]
                cut_points.append(
                    min(next_candidate, cut_points[-1] + self.max_bytes, end)
                )
        return np.array(cut_points), np.searchsorted(cut_points, text_offsets)

    def fingerprints(self, data: np.ndarray, cut_points: np.ndarray) -> np.ndarray:
        hashes = [
            xxhash.xxh3_64_intdigest(data[a:b])
            for a, b in zip(cut_points, cut_points[1:])
        ]
        return (
            np.array(hashes, np.uint64) >> np.uint64(64 - self.fingerprint_bits)
        ).view(np.int64)

    def __post_init__(self) -> None:
        if (
            not 8 <= self.min_bytes <= self.max_bytes
            or not 1 <= self.fingerprint_bits <= 63
        ):
            raise ValueError(f"cannot cut chunks by {self}")


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Assign each row to a duplicate group by text, collapsing ASCII whitespace runs to one space.

    Returns one row per input row with `doc_id`, `keep_id` (the group's smallest id), `group_size`,
    `kept`, `text_sha256` of the normalised text, and `text_key`. Null and empty texts form one
    group. Exactly one row per group is `kept`, even among identical rows. Null ids sort last.
    """
    texts = select_texts(docs, text_key())
    recipes = _resolve_hash_collisions(
        _build_chunk_recipes(texts, chunking), _split_into_chunks(texts, chunking)
    )
    first_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_no"))
    duplicate_groups = materialize(
        recipes.groupBy("recipe")
        .agg(first_row.alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
        .selectExpr(
            "recipe", "size", "first.doc_id AS first_id", "first.row_no AS first_row"
        )
    )
    return join_dimension(recipes, duplicate_groups, ["recipe"]).selectExpr(
        "doc_id",
        "if(size IS NULL, doc_id, first_id) AS keep_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(row_no = first_row, true) AS kept",
        "text_sha256",
        "text_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns unchanged."""
    return filter_by_verdicts(
        docs, find_exact_duplicates(docs, chunking).filter("group_size > 1")
    )


def _normalise_whitespace(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten(texts)
    space_mask = is_space(data)
    continues_run = np.zeros(len(data) + 1, dtype=bool)
    continues_run[1:-1] = space_mask[1:] & space_mask[:-1]
    continues_run[offsets] = False
    drop_indices = np.flatnonzero(continues_run)
    normalised = np.maximum(data, space_mask.view(np.uint8) * np.uint8(32))
    return np.delete(normalised, drop_indices), offsets - np.searchsorted(
        drop_indices, offsets
    )


def _build_chunk_recipes(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = _normalise_whitespace(batch["text"])
        cut_points, chunk_offsets = chunking.cut(data, offsets)
        digests = [
            hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])
        ]
        recipes = arrays.to_list_array(
            chunking.fingerprints(data, cut_points), chunk_offsets
        )
        return {"text_sha256": digests, "recipe": recipes}

    schema = "text_sha256 string, recipe array<long>"
    recipes = map_texts(texts, fingerprint_batch, schema, keep=["doc_id", "text_key"])
    return materialize(recipes.withColumn("row_no", F.monotonically_increasing_id()))


def _split_into_chunks(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = _normalise_whitespace(batch["text"])
        cut_points, chunk_offsets = chunking.cut(data, offsets)
        row_idx = arrays.parent_indices(chunk_offsets)
        return {
            "row_key": batch["row_key"].take(row_idx),
            "place": np.arange(len(row_idx)) - chunk_offsets[row_idx],
            "fingerprint": chunking.fingerprints(data, cut_points),
            "content": arrays.to_binary_array(data, cut_points),
        }

    schema = "row_key array<long>, place int, fingerprint long, content binary"
    return map_texts(texts.select(row_key(), "text"), chunk_batch, schema)


def _resolve_hash_collisions(recipes: DataFrame, chunks: DataFrame) -> DataFrame:
    """Assign unique negative ids to distinct chunks that share a fingerprint.

    A few collisions are expected among billions of chunks, and one may involve a chunk common to
    much of the corpus. The lookup joins spread that skewed key's rows and avoid shuffling recipes.
    """
    distinct_chunks = chunks.select("fingerprint", "content").distinct()
    collisions = materialize(
        distinct_chunks.groupBy("fingerprint").count().filter("count > 1")
    )
    if collisions.isEmpty():
        return recipes
    colliding_chunks = materialize(
        join_dimension(chunks, collisions, ["fingerprint"], "left_semi")
    )
    surrogate_id = -1 - F.monotonically_increasing_id()
    chunk_ids = materialize(
        colliding_chunks.select("content").distinct().withColumn("id", surrogate_id)
    )
    id_overrides = materialize(
        join_dimension(colliding_chunks, chunk_ids, ["content"], "inner")
        .groupBy("row_key")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("place", "id"))).alias("renamed")
        )
    )
    resolved_recipe = F.expr(
        "transform(recipe, (id, n) -> coalesce(try_element_at(renamed, n), id))"
    )
    joined = join_dimension(recipes.select("*", row_key()), id_overrides, ["row_key"])
    return materialize(
        joined.withColumn("recipe", resolved_recipe).select(*recipes.columns)
    )
