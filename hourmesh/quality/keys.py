"""Data quality checks on fact keys: orphan cells, duplicates, missing hours and coverage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType

from hourmesh.config import HISTORICAL
from hourmesh.functions.local_time import HOUR_US, local_day, local_midnight, add_hours
from hourmesh.operators.joins import join_dimension
from hourmesh.schemas import FACT_KEY, struct

# 2**14 registers keep an HLL sketch under 17 KB and its standard error under 1%.
_SKETCH_BITS = 14
COVERAGE_SKETCH_SCHEMA = struct(
    source=StringType(),
    local_day=DateType(),
    n_rows=LongType(),
    cells=BinaryType(),
    cell_hours=BinaryType(),
)


def find_orphan_cells(loads: DataFrame, grid_master: DataFrame) -> DataFrame:
    """Return the key count, load count and time range of each cell missing from the dimension."""
    load_keys = loads.select(*FACT_KEY, "load_id")
    return (
        join_dimension(
            load_keys, grid_master.select("cell_id"), ["cell_id"], "left_anti"
        )
        .groupBy("cell_id")
        .agg(
            F.count_distinct("valid_time", "data_type").alias("n_keys"),
            F.count_distinct("load_id").alias("n_loads"),
            F.min("valid_time").alias("first_time"),
            F.max("valid_time").alias("last_time"),
        )
    )


def find_duplicate_keys(loads: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Count the rows, loads and distinct value sets of each duplicated fact key.

    Values are shuffled as a 128-bit hash rather than as dozens of columns. Hash functions skip
    nulls, so nulls are replaced with NaN to preserve position. Null and NaN thus compare equal.
    """
    values_sql = ", ".join(f"coalesce({name}, float('NaN'))" for name in variables)
    hashed = loads.selectExpr(
        *FACT_KEY, "load_id", f"array({values_sql}) AS measured"
    ).selectExpr(
        *FACT_KEY,
        "load_id",
        "xxhash64(measured) AS print_a",
        "xxhash64(1, measured) AS print_b",
    )
    hash_counts = hashed.groupBy(*hashed.columns).count()
    return (
        hash_counts.groupBy(*FACT_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_loads"),
            F.count_distinct("print_a", "print_b").alias("n_versions"),
        )
        .filter("n_rows > 1")
    )


def find_history_gaps(
    df: DataFrame, grid_master: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find ranges of whole local hours with no history, per dimension cell, in the date range.

    Gaps are derived from consecutive observed hours, so no full hourly range is generated. A
    sentinel just past the last hour closes the trailing gap and gives empty cells a single gap.
    """
    start = F.lit(local_midnight(first_day))
    duration = local_midnight(last_day + timedelta(1)) - local_midnight(first_day)
    n_hours = duration // timedelta(hours=1)
    elapsed_us = F.unix_micros("valid_time") - F.unix_micros(start)
    observed_hours = df.filter(
        (F.col("data_type") == HISTORICAL)
        & F.col("valid_time").between(start, add_hours(start, n_hours - 1))
        & (elapsed_us % HOUR_US == 0)
    ).select("cell_id", (elapsed_us / HOUR_US).cast("bigint").alias("hour"))
    sentinels = grid_master.select("cell_id", F.lit(n_hours).alias("hour"))
    previous_hour = F.lag("hour", 1, -1).over(
        Window.partitionBy("cell_id").orderBy("hour")
    )
    return (
        observed_hours.distinct()
        .unionByName(sentinels)
        .withColumn("first_missing", previous_hour + 1)
        .select(
            "cell_id",
            add_hours(start, F.col("first_missing")).alias("gap_start"),
            add_hours(start, F.col("hour") - 1).alias("gap_end"),
            (F.col("hour") - F.col("first_missing")).alias("n_hours"),
        )
        .filter("n_hours > 0")
        .join(grid_master, "cell_id", "left_semi")
    )


def build_daily_sketches(df: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HLL sketches of cells and cell-hours per local day."""
    return df.groupBy(local_day()).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("cell_id", _SKETCH_BITS).alias("cells"),
        F.hll_sketch_agg(F.xxhash64("cell_id", "valid_time"), _SKETCH_BITS).alias(
            "cell_hours"
        ),
    )


def coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per source from sketches, by day and overall (null `local_day`)."""
    grouping_sets = [["source", "local_day"], ["source"]]
    return sketches.groupingSets(grouping_sets, "source", "local_day").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("approx_cells"),
        F.hll_sketch_estimate(F.hll_union_agg("cell_hours")).alias("approx_cell_hours"),
    )


def find_heavy_hitter_cells(df: DataFrame, min_share: float) -> DataFrame:
    """Return the cells that account for at least `min_share` of all rows.

    Counts are exact: map-side aggregation makes that as cheap as a sketch would be.
    """
    total = df.count()
    return (
        df.groupBy("cell_id")
        .agg(
            F.count("*").alias("approx_rows"),
            F.lit(total).cast("bigint").alias("total_rows"),
        )
        .filter(F.try_divide("approx_rows", "total_rows") >= min_share)
    )


def compute_row_counts(loads: DataFrame) -> DataFrame:
    """Compute a store's row count, cell count and time range, per data type and in total.

    The total row has a null `data_type`. A store has one row per key, so the distinct keys of its
    loads are enough. An all-null placeholder row ensures that an empty store still gets a total.
    """
    null_row = loads.sparkSession.range(1, numPartitions=1).drop("id")
    keys = (
        loads.select(*FACT_KEY)
        .distinct()
        .unionByName(null_row, allowMissingColumns=True)
    )
    cells = keys.groupingSets(
        [["cell_id", "data_type"], ["cell_id"]], "cell_id", "data_type"
    ).agg(
        F.count("valid_time").alias("n_rows"),
        F.min("valid_time").alias("first_time"),
        F.max("valid_time").alias("last_time"),
    )
    return cells.groupBy("data_type").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("cell_id").alias("n_cells"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
