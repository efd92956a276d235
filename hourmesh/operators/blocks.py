"""Deduplication of wide rows by key, shuffling them as compressed columnar blocks.

Spark's row-oriented shuffle compression leaves hourly rows at ten times their Parquet size. Here
each task sorts and deduplicates one buffer at a time, then emits the remaining rows as blocks per
key range. A hot key therefore contributes only one row per buffer to its range partition.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

_SAMPLES_PER_RANGE = 100
_BUFFER_BYTES = 32 << 20
_BLOCK_ROWS = 8192
# Types that Arrow and Spark sort identically, followed by types supported only as payload columns.
_ORDERED_TYPES = (LongType(), IntegerType(), DateType(), TimestampType(), StringType())
_CARRIED_TYPES = (FloatType(), DoubleType(), ShortType(), BooleanType())

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Descending(NamedTuple):
    """A descending sort order on a column. Unlike `F.desc`, it also works for Arrow sorts."""

    column: str
    nulls_first: bool = False


# A plain column name sorts ascending, with nulls first.
SortOrder = Column | Descending | str


def supports_range_dedup(
    rows: DataFrame, key: Sequence[str], order: Sequence[SortOrder]
) -> bool:
    """Check for the flat schema and plain sort columns that `deduplicate_by_range` requires."""
    if any(isinstance(by, Column) for by in order):
        return False
    sort_columns = {*key, *(by if isinstance(by, str) else by.column for by in order)}
    sortable_columns = {
        field.name for field in rows.schema if field.dataType in _ORDERED_TYPES
    }
    is_flat = all(
        field.dataType in _ORDERED_TYPES + _CARRIED_TYPES for field in rows.schema
    )
    return is_flat and sort_columns <= sortable_columns


def deduplicate_by_range(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[SortOrder],
    num_partitions: int,
    row_count: int,
) -> DataFrame:
    """Return the first row per key by `order`, sorted by key within and across partitions.

    Range bounds are computed eagerly from a sample of the `row_count` rows, so a retried task
    partitions its rows the same way. Each task holds its entire range in memory.
    """
    key, arrow_schema = list(key), to_arrow_schema(rows.schema)
    bounds = _sample_range_bounds(rows.select(*key), num_partitions, row_count)

    def deduplicate_and_pack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buffer in _buffer_batches(batches):
            yield _packed(_firsts(buffer.cast(arrow_schema), key, order), bounds)

    def unpack_and_deduplicate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            _deserialize_block(block, arrow_schema)
            for batch in batches
            for block in batch["_block"]
        )
        deduplicated = _firsts(pa.Table.from_batches(blocks, arrow_schema), key, order)
        yield from deduplicated.to_batches(_BLOCK_ROWS)

    blocks_df = rows.mapInArrow(deduplicate_and_pack, "_range int, _block binary")
    return blocks_df.repartitionById(num_partitions, "_range").mapInArrow(
        unpack_and_deduplicate, rows.schema
    )


def _sample_range_bounds(
    keys: DataFrame, num_partitions: int, row_count: int
) -> pa.Table:
    """Sample the keys to find the lower bound of each range partition after the first."""
    fraction = min(_SAMPLES_PER_RANGE * num_partitions / max(row_count, 1), 1.0)
    sample = keys.sample(fraction, seed=0).toArrow()
    if not len(sample):
        return sample
    bound_indices = np.arange(1, num_partitions) * len(sample) // num_partitions
    return sample.take(_stable_sort_indices(sample, sample.column_names)[bound_indices])


def _stable_sort_indices(rows: pa.Table, order: Sequence[SortOrder]) -> np.ndarray:
    """Return the indices that sort the rows by `order`. Ties keep their input order."""
    columns = []
    for by in order:
        if isinstance(by, str):
            columns.append((rows[by], "ascending"))
            continue
        if not by.nulls_first:
            columns.append((rows[by.column].is_null(), "ascending"))
        columns.append((rows[by.column], "descending"))
    sort_table = pa.table(
        {f"by{n}": column for n, (column, _) in enumerate(columns)}
    ).combine_chunks()
    sort_keys = [(f"by{n}", direction) for n, (_, direction) in enumerate(columns)]
    return pc.sort_indices(sort_table, sort_keys, null_placement="at_start").to_numpy()


def _firsts(rows: pa.Table, key: Sequence[str], order: Sequence[SortOrder]) -> pa.Table:
    """Return the first row per key, sorted by key. Key comparison is null-safe."""
    if len(rows) < 2:
        return rows
    sort_indices = _stable_sort_indices(rows, [*key, *order])
    is_duplicate = np.ones(len(rows) - 1, bool)
    for column in rows.select(key).take(sort_indices).columns:
        current, previous = column[1:], column[:-1]
        both_null = pc.and_(current.is_null(), previous.is_null())
        is_duplicate &= pc.coalesce(pc.equal(current, previous), both_null).to_numpy()
    return rows.take(sort_indices[np.append(True, ~is_duplicate)])


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, size_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        size_bytes += batch.nbytes
        if size_bytes >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, size_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _packed(rows: pa.Table, bounds: pa.Table) -> pa.RecordBatch:
    """Serialize key-sorted rows into compressed blocks, each tagged with its range partition id."""
    keys = rows.select(bounds.column_names)
    bounds_and_keys = pa.concat_tables([bounds.cast(keys.schema), keys])
    is_bound = _stable_sort_indices(bounds_and_keys, keys.column_names) < len(bounds)
    split_indices = np.flatnonzero(is_bound) - np.arange(len(bounds))
    partition_ids, blocks = [], []
    for partition_id, (start, end) in enumerate(
        pairwise([0, *split_indices, len(rows)])
    ):
        for batch in rows[start:end].to_batches(_BLOCK_ROWS):
            partition_ids.append(partition_id)
            blocks.append(pa.compress(batch.serialize(), "zstd", asbytes=True))
    columns = [pa.array(partition_ids, pa.int32()), pa.array(blocks, pa.binary())]
    return pa.record_batch(columns, ["_range", "_block"])


def _deserialize_block(block: pa.BinaryScalar, schema: pa.Schema) -> pa.RecordBatch:
    decompressed = pa.input_stream(block.as_buffer(), compression="zstd").read()
    return pa.ipc.read_record_batch(pa.py_buffer(decompressed), schema)
