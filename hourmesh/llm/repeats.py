"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a fixed-length byte substring, i.e. the prefix of a suffix. Equal windows are adjacent
in a suffix array. The array is built in shards, partitioned so that equal windows are co-located:

1. A window's *anchor* is its minimizer: the minimum hash of its shorter substrings. Equal windows
   have equal anchors. Consecutive windows usually share one and are grouped into a *tile* of text.
2. An anchor that occurs only once in the corpus cannot be part of a duplicate across tiles, so its
   tile is filtered out. The remaining tiles are repartitioned by anchor.
3. Each shard is sorted with the difference-cover algorithm, and adjacent prefixes are compared byte
   by byte. Identical tiles are sorted only once, and all their windows are marked as duplicates.
   Hashes are used only for partitioning, so collisions cannot cause false matches.
4. Tiles of a skewed anchor (too frequent for one task) are deduplicated and processed recursively
   with longer anchors, which spread them over more keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmesh.llm import arrays
from hourmesh.llm.corpus import row_key, stage_to_parquet, text_key, select_texts
from hourmesh.llm.suffix_array import find_repeated_prefixes
from hourmesh.llm.tasks import (
    Columns,
    split_batches_by_size,
    map_partitions,
    map_texts,
    align_batches_to_groups,
)
from hourmesh.operators.joins import join_dimension
from hourmesh.session import materialize

# Shards and hashing strides are sized to fit in the CPU cache.
SHARD_BYTES = 80_000
STRIDE_BYTES = 32_768
_HASH_BASE = 0x2545F491


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, anchor_bytes: int = 1_600_000
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Matches never cross
    document boundaries. Returns `doc_id`, `n_bytes`, `n_removed`, the merged removed spans
    (`span_starts` inclusive, `span_ends` exclusive), and the `kept` bytes, which may contain
    partial characters. Nothing is removed from null, empty or short texts. Repeated rows count as
    duplicates, and null ids are preserved. An anchor whose tiles may exceed `anchor_bytes` is
    treated as skewed and split further.
    """
    if min_bytes < 1:
        raise ValueError("a repeat must be at least one byte long")
    texts = select_texts(docs, row_key(text_key())).withColumn(
        "text", F.col("text").cast("binary")
    )
    passages = texts.select("row_key", F.lit(0).alias("start"), "text")
    anchor_sizes = [
        max(min_bytes * percent // 100, 1) for percent in (32, 80, 100, 100)
    ]
    max_tiles_per_anchor = max(anchor_bytes // (2 * min_bytes), 1)
    spans = materialize(
        _merge_spans(
            _find_duplicate_spans(
                passages, min_bytes, anchor_sizes, max_tiles_per_anchor
            )
        )
    )
    schema = "n_bytes long, n_removed long, span_starts array<int>, span_ends array<int>, kept binary"
    return map_texts(
        join_dimension(texts, spans, ["row_key"]),
        _remove_spans,
        schema,
        keep=["doc_id"],
    )


def _find_duplicate_spans(
    passages: DataFrame,
    window_size: int,
    anchor_sizes: Sequence[int],
    max_tiles_per_anchor: int,
) -> DataFrame:
    """Return spans (`row_key`, `start`, `end`) that together cover all duplicate windows."""
    anchor_size, *remaining_sizes = anchor_sizes
    passages = passages.filter(F.length("text") >= window_size)
    passages = passages.withColumn("passage", F.xxhash64("row_key", "start"))

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        tiles = _Tiles(batch["text"], window_size, anchor_size)
        return {
            "passage": batch["passage"].take(tiles.row),
            "number": tiles.number,
            "anchor": tiles.anchor,
            "uses": tiles.uses,
        }

    def extract_tiles(batch: pa.RecordBatch) -> Columns:
        tiles = _Tiles(batch["text"], window_size, anchor_size)
        tile_idx = tiles.numbered(batch["numbers"])
        row_idx = tiles.row[tile_idx]
        return {
            "anchor": tiles.anchor[tile_idx],
            "row_key": batch["row_key"].take(row_idx),
            "start": batch["start"].to_numpy()[row_idx] + tiles.offset[tile_idx],
            "text": tiles.contents(tile_idx),
        }

    def get_tiles_for_anchors(selected_anchors: DataFrame) -> DataFrame:
        tile_numbers = join_dimension(
            anchors, selected_anchors.select("anchor"), ["anchor"], "left_semi"
        )
        tile_numbers = materialize(
            tile_numbers.groupBy("passage").agg(F.expr("collect_set(number) numbers"))
        )
        schema = "anchor long, row_key array<long>, start int, text binary"
        return map_texts(
            join_dimension(passages, tile_numbers, ["passage"], "inner"),
            extract_tiles,
            schema,
        )

    def find_partition_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for shard in align_batches_to_groups(
            split_batches_by_size(batches, "text", 2 * SHARD_BYTES), "anchor"
        ):
            yield _find_duplicates_in_shard(shard, window_size)

    anchors = map_texts(
        passages, extract_anchors, "passage long, number int, anchor long, uses int"
    )
    anchors = stage_to_parquet(anchors, "anchors")
    is_skewed = (F.count("*") > max_tiles_per_anchor) & F.lit(bool(remaining_sizes))
    repeated_anchors = materialize(
        anchors.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"), is_skewed.alias("is_crowded"))
        .filter("uses > 1")
    )
    shards = get_tiles_for_anchors(
        repeated_anchors.filter("NOT is_crowded")
    ).repartition("anchor")
    schema = "row_key array<long>, start int, end int"
    spans = map_partitions(
        shards.sortWithinPartitions("anchor"), find_partition_duplicates, schema
    )
    if repeated_anchors.filter("is_crowded").isEmpty():
        return spans

    skewed_tiles = stage_to_parquet(
        get_tiles_for_anchors(repeated_anchors.filter("is_crowded")).drop("anchor"),
        "crowded-tiles",
    )
    distinct_tiles = materialize(
        skewed_tiles.groupBy("text")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("row_key", "start")).alias("first"),
        )
        .select("first.*", "text", "copies")
    )
    duplicate_tiles = join_dimension(
        skewed_tiles,
        distinct_tiles.filter("copies > 1").select("text"),
        ["text"],
        "left_semi",
    )
    return spans.union(
        duplicate_tiles.selectExpr("row_key", "start", "start + length(text)")
    ).union(
        _find_duplicate_spans(
            distinct_tiles.drop("copies"),
            window_size,
            remaining_sizes,
            max_tiles_per_anchor,
        )
    )


class _Tiles:
    """The tiles of a batch of texts, stored as parallel arrays.

    Each tile has a source `row`, an index (`number`) and byte `offset` within that row, and an
    `anchor`. `uses` is 2 if the tile may contain the same window more than once, otherwise 1.
    """

    def __init__(self, texts: pa.Array, window_size: int, anchor_size: int) -> None:
        self._data, offsets = arrays.flatten(texts)
        # Windows starting at or after these positions would cross into the next text.
        start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
        minimizers, tie_positions = _compute_minimizers(
            self._data, window_size, anchor_size
        )
        run_offsets = np.union1d(
            arrays.find_run_offsets(minimizers), np.append(offsets, start_limits)
        )
        row_idx = np.searchsorted(offsets, run_offsets[:-1], "right") - 1
        # Only periodic text keeps an anchor for more windows. Split such runs to cap tile size.
        max_windows = window_size - anchor_size + 1
        tile_offsets = arrays.sizes_to_offsets(
            -(-np.diff(run_offsets) // max_windows)
            * (run_offsets[:-1] < start_limits[row_idx])
        )
        run_idx = arrays.parent_indices(tile_offsets)
        self._starts = (
            run_offsets[run_idx]
            + (np.arange(len(run_idx)) - tile_offsets[run_idx]) * max_windows
        )
        self._ends = (
            np.minimum(self._starts + max_windows, run_offsets[run_idx + 1])
            + window_size
            - 1
        )
        self.row, self.anchor = row_idx[run_idx], minimizers[self._starts]
        self._firsts = np.searchsorted(self.row, np.arange(len(offsets)))
        self.number = np.arange(len(run_idx)) - self._firsts[self.row]
        self.offset = self._starts - offsets[self.row]
        self.uses = 1 + (
            tie_positions.searchsorted(self._starts)
            < tie_positions.searchsorted(self._ends)
        )

    def numbered(self, tile_numbers: pa.ListArray) -> np.ndarray:
        """Convert per-row tile numbers to batch-level indices, dropping any out of range."""
        row_idx = np.repeat(np.arange(len(tile_numbers)), tile_numbers.value_lengths())
        tile_idx = self._firsts[row_idx] + tile_numbers.flatten().to_numpy()
        return tile_idx[tile_idx < self._firsts[row_idx + 1]]

    def contents(self, tile_idx: np.ndarray) -> list[bytes]:
        data = self._data.tobytes()
        return [
            data[start:end]
            for start, end in zip(
                self._starts[tile_idx].tolist(), self._ends[tile_idx].tolist()
            )
        ]


def _compute_minimizers(
    data: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizer of the window at each position, and the positions of ties.

    A tie occurs when the next hash to enter the sliding window equals its current minimizer.
    There is always a tie between two equal windows in the same tile.
    """
    padded = np.concatenate([data, np.zeros(window_size, np.uint8)])
    minimizers = np.empty(len(data) + 1, dtype=np.int64)
    is_tie = np.empty(len(data), dtype=bool)
    for start in range(0, len(data), STRIDE_BYTES):
        span = min(anchor_size, 8)
        hashes = arrays.eight_byte_windows(
            padded[start : start + STRIDE_BYTES + window_size]
        )
        hashes *= arrays.ODD_MULTIPLIER << np.uint64(64 - 8 * span)
        hashes = (hashes ^ (hashes >> np.uint64(32)))[: len(hashes) - span + 1].view(
            np.int64
        )
        while span < anchor_size:
            step = min(span, anchor_size - span)
            hashes = hashes[:-step] * pow(_HASH_BASE, span, 2**63) + hashes[step:]
            span += step
        minima = hashes
        while span < window_size:
            step = min(span - anchor_size + 1, window_size - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        minimizers[start : start + len(minima)] = minima
        is_tie[start : start + len(minima) - 1] = (
            minima[:-1] == hashes[window_size - anchor_size + 1 :]
        )
    return minimizers[:-1], np.flatnonzero(is_tie)


def _find_duplicates_in_shard(shard: pa.RecordBatch, window_size: int) -> Columns:
    """Build a suffix array over a shard's distinct tiles and return each tile's duplicate spans."""
    encoded = shard["text"].dictionary_encode()
    data, offsets = arrays.flatten(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    sizes = np.diff(offsets)
    is_window_start = np.repeat(offsets[1:] - window_size, sizes) >= np.arange(
        len(data)
    )
    in_duplicate_tile = np.repeat(np.bincount(codes) > 1, sizes)
    starts = np.flatnonzero(
        find_repeated_prefixes(data, is_window_start, window_size)
        | (is_window_start & in_duplicate_tile)
    )

    tile_idx = arrays.parent_indices(offsets)[starts]
    run_offsets = arrays.find_run_offsets(starts - np.arange(len(starts)), tile_idx)
    tile_idx = tile_idx[run_offsets[:-1]]
    first_starts = starts[run_offsets[:-1]]
    last_starts = starts[run_offsets[1:] - 1]
    run_counts = np.bincount(tile_idx, minlength=len(sizes))
    run_idx = arrays.concat_ranges(
        arrays.sizes_to_offsets(run_counts)[codes], run_counts[codes]
    )
    row_idx = np.repeat(np.arange(len(codes)), run_counts[codes])
    shift = shard["start"].to_numpy()[row_idx] - offsets[tile_idx[run_idx]]
    return {
        "row_key": shard["row_key"].take(row_idx),
        "start": shift + first_starts[run_idx],
        "end": shift + last_starts[run_idx] + window_size,
    }


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each row.

    Starts and ends are sorted independently; a start greater than the previous end marks a gap.
    """
    starts, ends = (F.sort_array(F.collect_list(column)) for column in ("start", "end"))
    return (
        spans.distinct()
        .groupBy("row_key")
        .agg(starts.alias("starts"), ends.alias("ends"))
        .selectExpr(
            "row_key",
            "filter(starts, (at, n) -> coalesce(at > get(ends, n - 1), true)) AS span_starts",
            "filter(ends, (at, n) -> coalesce(get(starts, n + 1) > at, true)) AS span_ends",
        )
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    data, offsets = arrays.flatten(batch["text"])
    span_offsets = arrays.sizes_to_offsets(
        batch["span_starts"].value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        batch[name].flatten().to_numpy() for name in ("span_starts", "span_ends")
    )
    shift = offsets[arrays.parent_indices(span_offsets)]
    boundaries = np.column_stack([shift + starts, shift + ends]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    cumulative_removed = arrays.sizes_to_offsets(ends - starts)[span_offsets]
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(cumulative_removed),
        "span_starts": arrays.to_list_array(starts, span_offsets),
        "span_ends": arrays.to_list_array(ends, span_offsets),
        "kept": arrays.to_binary_array(data[keep_mask], offsets - cumulative_removed),
    }
