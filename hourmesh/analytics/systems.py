"""Pollution patches and rain systems, detected as connected components of adjacent cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmesh.analytics.views import observed
from hourmesh.functions.local_time import HOUR_US, local_day
from hourmesh.operators.joins import join_dimension
from hourmesh.operators.mesh_graph import (
    compute_mesh_positions,
    with_connected_components,
)


def find_pollution_patches(
    air_df: DataFrame, grid_df: DataFrame, threshold: float
) -> DataFrame:
    """Return cells whose daily mean PM2.5 exceeds `threshold`, with their patch ID and size."""
    polluted_df = (
        observed(air_df, "pm2_5")
        .groupBy(F.unix_date(local_day()).cast("bigint").alias("layer"), "cell_id")
        .agg(F.avg("pm2_5").alias("mean_pm2_5"))
        .filter(F.col("mean_pm2_5") > threshold)
        .join(compute_mesh_positions(grid_df), "cell_id")
    )
    cells_df = with_connected_components(polluted_df).selectExpr(
        "date_from_unix_date(int(layer)) AS local_day",
        "cell_id",
        "mean_pm2_5",
        "component.cell_id AS patch_id",
    )
    patch_key = ["local_day", "patch_id"]
    patch_sizes_df = cells_df.groupBy(*patch_key).agg(F.count("*").alias("patch_cells"))
    return join_dimension(cells_df, patch_sizes_df, patch_key)


def track_rain_systems(
    weather_df: DataFrame, grid_df: DataFrame, threshold_mm: float
) -> DataFrame:
    """Return one summary row per rain system, a connected component of wet cell-hours.

    Edges link adjacent cells in the same hour and consecutive hours in the same cell.
    """
    wet_hours_df = (
        observed(weather_df, "precipitation", "mm")
        .filter(F.col("mm") >= threshold_mm)
        .select("cell_id", F.unix_micros("valid_time").alias("layer"), "mm")
        .join(compute_mesh_positions(grid_df), "cell_id")
    )
    return (
        with_connected_components(wet_hours_df, link_step=HOUR_US)
        .groupBy(
            F.timestamp_micros("component.layer").alias("start_time"),
            F.col("component.cell_id").alias("first_cell_id"),
        )
        .agg(
            F.timestamp_micros(F.max("layer")).alias("end_time"),
            F.count_distinct("cell_id").alias("n_cells"),
            F.count("*").alias("n_rows"),
            F.sum("mm").alias("total_mm"),
            F.max("mm").alias("peak_mm"),
        )
    )
