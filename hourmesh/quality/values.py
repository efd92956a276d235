"""Data quality checks on measured values. They only report and never reject rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmesh.config import HISTORICAL
from hourmesh.functions.air_index import US_SUB_INDICES, argmax_column_name
from hourmesh.functions.local_time import local_day
from hourmesh.functions.values import finite_or_null, is_finite
from hourmesh.operators.ordering import with_previous_value

EARTH_RADIUS_KM = 6371


def profile_variables(store: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Count null, NaN, infinite and finite values per data type and variable.

    Also computes the min, max, mean and standard deviation of the finite values.
    """
    unpivoted = store.selectExpr(
        "data_type", f"posexplode(array({', '.join(variables)}))"
    )
    summary = (
        unpivoted.withColumn("number", finite_or_null("col"))
        .groupBy("data_type", "pos")
        .agg(
            F.count_if(F.isnull("col")).alias("n_null"),
            F.count_if(F.isnan("col")).alias("n_nan"),
            F.count_if(F.abs("col") == math.inf).alias("n_infinite"),
            F.count("number").alias("n_finite"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.avg("number").alias("mean_value"),
            F.stddev_pop("number").alias("stddev_value"),
        )
    )
    return summary.withColumns(
        {
            "pos": F.lit(list(variables))[F.col("pos")],
            "is_empty": F.col("n_finite") == 0,
        }
    ).withColumnRenamed("pos", "variable_name")


def check_headline_aqi(air_quality: DataFrame) -> DataFrame:
    """Compare `us_aqi` with its maximum sub-index, per data type and dominant sub-index."""
    aqi_columns = [
        finite_or_null(name).alias(name) for name in ("us_aqi", *US_SUB_INDICES)
    ]
    differences = air_quality.select("data_type", *aqi_columns).select(
        "data_type",
        F.coalesce(argmax_column_name(US_SUB_INDICES), F.lit("none")).alias("driver"),
        (F.col("us_aqi") - F.greatest(*US_SUB_INDICES)).alias("gap"),
    )
    return differences.groupBy("data_type", "driver").agg(
        F.count("*").alias("n_rows"),
        F.count("gap").alias("n_compared"),
        F.count_if(F.col("gap") > 0).alias("n_above"),
        F.count_if(F.col("gap") < 0).alias("n_below"),
        F.max(F.abs("gap")).alias("max_gap"),
    )


def compute_snap_offsets(
    store: DataFrame, grid_master: DataFrame, far_km: float
) -> DataFrame:
    """Summarise the distances from the source's sampled points to each cell's grid point."""
    points = (
        store.filter(is_finite("src_lat") & is_finite("src_lon"))
        .groupBy("cell_id", "src_lat", "src_lon")
        .count()
    )
    return (
        points.join(grid_master, "cell_id")
        .withColumn(
            "km", _great_circle_km("src_lat", "src_lon", "latitude", "longitude")
        )
        .groupBy("cell_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_points"),
            F.min("km").alias("min_km"),
            F.max("km").alias("max_km"),
            F.sum(F.when(F.col("km") > far_km, F.col("count")).otherwise(0)).alias(
                "n_far"
            ),
        )
    )


def _great_circle_km(*column_names: str) -> Column:
    lat1, lon1, lat2, lon2 = (F.col(name).cast("double") for name in column_names)
    hav_lat, hav_lon = (
        F.sin(F.radians(delta) / 2) ** 2 for delta in (lat2 - lat1, lon2 - lon1)
    )
    haversine = hav_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * hav_lon
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))


def summarise_revisions(loads: DataFrame, variable: str) -> DataFrame:
    """Summarise changes between consecutive loads of each historical cell-hour, per local day."""
    load_values = (
        loads.filter(F.col("data_type") == HISTORICAL)
        .groupBy("cell_id", "valid_time", "load_id")
        .agg(F.max(finite_or_null(variable)).alias("later"))
    )
    pairs = with_previous_value(
        load_values, ["cell_id", "valid_time"], "load_id", "later"
    )
    previous = F.col("previous")
    current = F.col("later")
    abs_change = F.when(current != previous, F.abs(current - previous))
    return pairs.groupBy(local_day()).agg(
        F.count("*").alias("n_pairs"),
        F.count(abs_change).alias("n_changed"),
        F.count_if(previous.isNull() & current.isNotNull()).alias("n_gained"),
        F.count_if(previous.isNotNull() & current.isNull()).alias("n_lost"),
        F.avg(abs_change).alias("mean_change"),
        F.max(abs_change).alias("max_change"),
    )
