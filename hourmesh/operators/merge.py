"""Deduplication by key and upserts of incoming rows into stored data.

Every operator here reduces hot keys before the shuffle, so even a key with a billion duplicates
reaches its reducer as one row per map task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmesh.operators.blocks import (
    Descending,
    SortOrder,
    supports_range_dedup,
    deduplicate_by_range,
)
from hourmesh.operators.joins import fits_broadcast, row_size_bytes
from hourmesh.operators.sizing import (
    get_plain_shuffle_bytes,
    get_task_bytes,
    estimate_task_count,
)
from hourmesh.schemas import FACT_KEY

# Conservative size estimate for one key column value.
_KEY_BYTES = 32
# Skew is measured per hash bin. A hot bin exceeds twice the mean by this fraction of the task size.
_NUM_BINS = 256
_HOT_KEY_FRACTION = 1 / 16
# Rows with fewer columns gain too little from being shuffled in blocks.
_WIDE_COLUMN_THRESHOLD = 16


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def first_per_key(rows: DataFrame, key: Sequence[str], *order: SortOrder) -> DataFrame:
    """Return the first row per key by `order`, with all its columns.

    Spark plans this as a partial group limit on the map side and a final one after the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*map(_sort_order, order))
    )
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def _sort_order(by: SortOrder) -> Column | str:
    if isinstance(by, Descending):
        return (
            F.desc_nulls_first(by.column)
            if by.nulls_first
            else F.desc_nulls_last(by.column)
        )
    return by


def first_per_key_sized(
    rows: DataFrame, key: Sequence[str], *order: SortOrder, in_key_order: bool = False
) -> DataFrame:
    """Apply `first_per_key` to data that is too large or too wide to sort in its input partitions.

    The input is measured eagerly. If it exceeds the task size or `in_key_order` is set, it is
    shuffled once into task-sized key ranges and sorted only there. Only hot keys are deduplicated
    beforehand. The input is read more than once, so materialize it if it is expensive.

    With `in_key_order`, large, wide inputs are shuffled as compressed blocks with all their columns
    (`blocks.deduplicate_by_range`), provided `order` contains only names and `Descending` columns.
    """
    spark = rows.sparkSession
    key_bin = F.pmod(F.xxhash64(*key), F.lit(_NUM_BINS))
    bin_stats = (
        rows.groupBy(key_bin).agg(F.sum(row_size_bytes(rows)), F.count("*")).collect()
    )
    bin_sizes = {bin_id: size for bin_id, size, _ in bin_stats}
    row_count = sum(count for *_, count in bin_stats)
    total_bytes = sum(bin_sizes.values())
    task_bytes = get_task_bytes(spark)
    if total_bytes <= task_bytes and not in_key_order:
        return first_per_key(rows, key, *order)
    is_wide_and_large = len(
        rows.columns
    ) >= _WIDE_COLUMN_THRESHOLD and total_bytes > get_plain_shuffle_bytes(spark)
    if in_key_order and is_wide_and_large and supports_range_dedup(rows, key, order):
        # Double the size because each task holds both its input and its deduplicated output.
        return deduplicate_by_range(
            rows, key, order, estimate_task_count(spark, 2 * total_bytes), row_count
        )
    if hot_bins := [
        bin_id
        for bin_id, size in bin_sizes.items()
        if size > 2 * total_bytes / _NUM_BINS + _HOT_KEY_FRACTION * task_bytes
    ]:
        is_hot = key_bin.isin(hot_bins)
        rows = rows.filter(~is_hot).union(
            first_per_key(rows.filter(is_hot), key, *order)
        )
    partition_args = (
        [estimate_task_count(spark, total_bytes)] if total_bytes > task_bytes else []
    )
    return first_per_key(rows.repartitionByRange(*partition_args, *key), key, *order)


def get_latest_records(loads: DataFrame, all_variables: bool = False) -> DataFrame:
    """Return the row from the latest load for each fact key.

    Set `all_variables` if every variable is read downstream, so the sort is sized for full rows.
    """
    deduplicate = first_per_key_sized if all_variables else first_per_key
    return deduplicate(loads, FACT_KEY, F.desc("load_id"))


def deduplicate_loads(loads: DataFrame) -> DataFrame:
    """Deduplicate each load. Rows in the same load that share a fact key are duplicates."""
    return first_per_key_sized(loads, ("load_id", *FACT_KEY), "load_id")


def load_order_desc() -> Descending:
    """Sort by load, latest first. A null `load_id` counts as the oldest."""
    return Descending("load_id")


def fetch_time_desc() -> Descending:
    """Sort by fetch time, latest first. A null `inserted_at` counts as the most recent."""
    return Descending("inserted_at", nulls_first=True)


def overwrite(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    incoming_count: int | None = None,
) -> DataFrame:
    """Upsert with last write wins: columns in `incoming` replace stored values, even with null.

    Other columns keep their stored values and are null in inserted rows. Both sides must have
    one row per key. If `incoming_count` is given and small enough, the incoming keys are broadcast.
    """
    key = list(key)
    incoming_keys_df = incoming.select(*key)
    if incoming_count and fits_broadcast(
        stored.sparkSession, incoming_count * len(key) * _KEY_BYTES
    ):
        incoming_keys_df = F.broadcast(incoming_keys_df)
    elif incoming_count:
        incoming_keys_df = incoming_keys_df.hint("merge")
    unchanged_df = stored.join(incoming_keys_df, key, "left_anti")
    missing_columns = [name for name in stored.columns if name not in incoming.columns]
    if missing_columns:
        incoming = incoming.join(stored.select(*key, *missing_columns), key, "left")
    return unchanged_df.unionByName(incoming).selectExpr(*stored.columns)


def merge_keep_first(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], *order: SortOrder
) -> DataFrame:
    """Merge both sides, keeping the first row per key by `order` and preferring incoming on ties.

    Columns are matched by name and the selected row is kept intact, so columns missing from its
    side are null. Both sides may have duplicate keys, and merges may be applied in any order and
    grouping. The result is sorted by key within and across partitions.
    """
    tagged_dfs = [
        incoming.withColumn("_side", F.lit(0)),
        stored.withColumn("_side", F.lit(1)),
    ]
    combined_df = union_by_name(tagged_dfs)
    return first_per_key_sized(
        combined_df, key, *order, "_side", in_key_order=True
    ).drop("_side")


def classify_merge_outcomes(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Label each key from either side with its merge outcome: 'kept', 'updated' or 'inserted'."""
    combined_df = stored.select(*key, F.lit(False).alias("new")).union(
        incoming.select(*key, F.lit(True))
    )
    outcome = (
        F.when(F.min("new"), "inserted").when(F.max("new"), "updated").otherwise("kept")
    )
    return combined_df.groupBy(*key).agg(outcome.alias("outcome"))
