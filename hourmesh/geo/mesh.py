"""Regular latitude/longitude meshes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmesh.config import DEFAULTS, Region, Settings
from hourmesh.functions.cost import calls, cost_units
from hourmesh.geo.boundaries import Boundaries
from hourmesh.geo.containment import in_country, near_country

_DECIMALS = 4
_END_TOLERANCE_DEG = 1e-9


def build_full_mesh(spark: SparkSession, region: Region) -> DataFrame:
    """Return (cell_id, lat, lon) for every mesh point in the region's inclusive bounding box.

    Cell IDs start at 0 in the south-west corner and follow row-major order. They are assigned
    before filtering, so they are stable for a given bounding box and resolution.
    """
    step = region.resolution_deg
    n_rows = _axis_length(region.lat_min, region.lat_max, step)
    n_columns = _axis_length(region.lon_min, region.lon_max, step)
    row_index = F.expr(f"id DIV {n_columns}")
    column_index = F.col("id") % n_columns
    return spark.range(n_rows * n_columns).select(
        F.col("id").alias("cell_id"),
        F.round(row_index * float(step) + region.lat_min, _DECIMALS).alias("lat"),
        F.round(column_index * float(step) + region.lon_min, _DECIMALS).alias("lon"),
    )


def _axis_length(start: float, end: float, step: float) -> int:
    return math.floor((end - start + _END_TOLERANCE_DEG) / step) + 1


def build_region_cells(
    spark: SparkSession, region: Region, boundaries: Boundaries
) -> DataFrame:
    """Build the region's mesh, filtered to the country and its buffer if `country_only` is set."""
    cells_df = build_full_mesh(spark, region)
    if not region.country_only:
        return cells_df
    if region.buffer_deg > 0:
        return near_country(cells_df, boundaries, region.buffer_deg).drop("offshore")
    return in_country(cells_df, boundaries)


def summarise_meshes(cells_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarise the count, extent and run cost of the `kept` cells per `resolution_deg`."""
    extent_aggs = [
        agg_func(F.when(F.col("kept"), F.col(axis))).alias(f"{axis}_{suffix}")
        for axis in ("lat", "lon")
        for suffix, agg_func in (("min", F.min), ("max", F.max))
    ]
    summary_df = cells_df.groupBy("resolution_deg").agg(
        F.count("*").alias("n_mesh"), F.count_if("kept").alias("n_kept"), *extent_aggs
    )
    n_kept = F.col("n_kept")
    run_cost_units = sum(
        cost_units(n_kept, len(source.variables), days)
        for source in settings.sources
        for days in (settings.trailing_days, source.forecast_days)
    )
    return summary_df.select(
        "*",
        F.ceil(n_kept / settings.cells_per_request).alias("n_batches"),
        (1 - n_kept / F.col("n_mesh")).alias("saved_share"),
        calls(run_cost_units).alias("run_cost"),
    )
