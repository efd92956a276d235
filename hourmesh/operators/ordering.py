"""Operations over a global sort order that avoid moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmesh.session import materialize


def range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows by `order`, adding the partition id as `slice_no`.

    Range bounds are sampled, so the result is materialized to keep the partitioning stable across
    later passes and retries. Each bound is an actual row, so partition ids have no gaps.
    """
    partitioned_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(partitioned_df.withColumn("slice_no", F.spark_partition_id()))


def with_running_total(
    df: DataFrame, order: Sequence[str], amount: Column, output_column: str
) -> DataFrame:
    """Add a running total of the integer `amount`, including rows tied with the current row.

    Each partition computes a local running total, offset by the sum of the preceding partitions.
    Only one value per partition is collected to the driver.
    """
    partitioned_df = range_partition(df.withColumn("_amount", amount), order)
    partition_totals = dict(
        partitioned_df.groupBy("slice_no").agg(F.sum("_amount")).collect()
    )
    prefix_sums = accumulate(
        (partition_totals.get(n) or 0 for n in range(max(partition_totals, default=0))),
        initial=0,
    )
    offsets = F.expr(f"array({', '.join(f'{total}L' for total in prefix_sums)})")
    local_total = F.sum("_amount").over(Window.partitionBy("slice_no").orderBy(*order))
    return partitioned_df.withColumn(
        output_column, offsets[F.col("slice_no")] + local_total
    ).drop("slice_no", "_amount")


def with_previous_value(
    df: DataFrame, key: Sequence[str], order: str, value_column: str
) -> DataFrame:
    """Add the lagged value as `previous` and drop each key's first row. `order` must have no ties.

    A window partitioned only by key would send all rows of a hot key to one task. Here a key may
    span many range partitions, and each gets a copy of the previous partition's last row.
    """
    partitioned_df = range_partition(
        df.select(*key, order, value_column), [*key, order]
    )
    boundary_df = (
        partitioned_df.groupBy("slice_no")
        .agg(F.max(F.struct(*key, order, value_column)).alias("last"))
        .selectExpr("last.*", "slice_no + 1 AS slice_no")
    )
    lagged = F.lag(F.struct(value_column)).over(
        Window.partitionBy("slice_no", *key).orderBy(order)
    )
    return (
        partitioned_df.unionByName(boundary_df)
        .withColumn("earlier", lagged)
        .filter("earlier IS NOT NULL")
        .select(
            *key, order, value_column, F.col("earlier")[value_column].alias("previous")
        )
    )


def build_range_predicates(df: DataFrame, column: str, num_ranges: int) -> list[Column]:
    """Build predicates that split the rows into up to `num_ranges` ascending ranges of similar size.

    Rows with equal values fall in the same range, and the predicates push down to a Parquet scan.
    """
    if num_ranges < 1:
        raise ValueError(f"cannot cut rows into {num_ranges} parts")
    if num_ranges == 1:
        return [F.lit(True)]
    fractions = [n / num_ranges for n in range(1, num_ranges)]
    quantiles, max_value = df.agg(
        F.percentile_approx(column, fractions, 50 * num_ranges), F.max(column)
    ).first()
    upper_bounds = sorted({*quantiles, max_value}) if quantiles else []
    lower_predicates = [F.lit(True), *(F.col(column) > bound for bound in upper_bounds)]
    return [
        predicate & (F.col(column) <= bound)
        for predicate, bound in zip(lower_predicates, upper_bounds)
    ]


def range_index(value: Column, starts: Sequence[int]) -> Column:
    """Binary search ascending `starts` for the index of the last one <= `value`, or 0 if none."""
    if len(starts) < 2:
        return F.lit(0).cast("int")
    starts_array = F.expr(f"array({', '.join(f'{start}L' for start in starts)})")
    steps = F.lit([1 << bit for bit in reversed(range(len(starts).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(starts_array, index + step) <= value, index + step
        ).otherwise(index),
    )
