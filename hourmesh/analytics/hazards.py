"""Hazard warnings based on thresholds derived from each district's historical data."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from hourmesh.functions.local_time import local_day
from hourmesh.functions.values import finite_or_null
from hourmesh.operators.joins import join_dimension
from hourmesh.operators.merge import union_by_name
from hourmesh.operators.ordering import with_running_total
from hourmesh.schemas import struct
from hourmesh.session import materialize

# Maps each hazard to its source variable and daily aggregate function.
HAZARDS = {
    "heat": ("temperature_2m", F.max),
    "rain": ("precipitation", F.sum),
    "dust": ("pm2_5", F.avg),
}
MIN_HOURS = 20

_AREA_FIELDS = {"state": StringType(), "district": StringType()}
_THRESHOLD_FIELDS = {"n_past": LongType(), "threshold": DoubleType()}
THRESHOLDS_SCHEMA = struct(**_AREA_FIELDS, hazard=StringType(), **_THRESHOLD_FIELDS)
WARNINGS_SCHEMA = struct(
    **_AREA_FIELDS,
    local_day=DateType(),
    hazard=StringType(),
    n_cells=LongType(),
    peak_value=DoubleType(),
    **_THRESHOLD_FIELDS,
    n_warned=LongType(),
)


def compute_daily_measures(
    weather: DataFrame, air: DataFrame, grid_master: DataFrame
) -> DataFrame:
    """Compute each hazard's daily `measure` for the cells in `grid_master`.

    A measure requires at least `MIN_HOURS` finite hourly values.
    """

    def aggregate_daily(hourly: DataFrame) -> DataFrame:
        measures = [
            F.when(
                F.count(finite_or_null(variable)) >= MIN_HOURS,
                agg_func(finite_or_null(variable)),
            ).alias(hazard)
            for hazard, (variable, agg_func) in HAZARDS.items()
            if variable in hourly.columns
        ]
        daily = hourly.groupBy("cell_id", local_day()).agg(*measures)
        return daily.unpivot(
            ["cell_id", "local_day"], None, "hazard", "measure"
        ).dropna()

    cells = grid_master.select("cell_id", *_AREA_FIELDS)
    return join_dimension(
        union_by_name([aggregate_daily(weather), aggregate_daily(air)]),
        cells,
        ["cell_id"],
        "inner",
    )


def thresholds(measures: DataFrame, percent: float) -> DataFrame:
    """Compute the exact nearest-rank percentile of `measure` per area and hazard.

    The data can be skewed, with most cells in one area, so ranks come from a distributed running
    count over all sorted measures.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, got {percent}")
    quantile = Fraction(str(percent)) / 100
    group_key = F.struct(*_AREA_FIELDS, "hazard").alias("group")
    counts = measures.groupBy(group_key, "measure").count()
    ranked = with_running_total(counts, ["group", "measure"], F.col("count"), "rank")
    group_stats = ranked.groupBy("group").agg(
        F.expr("min(rank - count) AS before"), F.sum("count").alias("n_past")
    )
    rank_condition = (
        f"(rank - before) * {quantile.denominator} >= n_past * {quantile.numerator}"
    )
    return (
        join_dimension(
            ranked, materialize(group_stats), ["group"], "inner", rank_condition
        )
        .groupBy("group", "n_past")
        .agg(F.min("measure").alias("threshold"))
        .select("group.*", *_THRESHOLD_FIELDS)
    )


def compute_warnings(measures: DataFrame, area_thresholds: DataFrame) -> DataFrame:
    """Compute the forecast cell count, peak and threshold exceedances per area, day and hazard."""
    join_key = F.struct(*_AREA_FIELDS, "hazard").alias("group")
    return (
        join_dimension(
            measures.select("*", join_key),
            area_thresholds.select(join_key, *_THRESHOLD_FIELDS),
            ["group"],
        )
        .groupBy(*_AREA_FIELDS, "local_day", "hazard")
        .agg(
            F.count("*").alias("n_cells"),
            F.max("measure").alias("peak_value"),
            F.coalesce(F.max("n_past"), F.lit(0)).alias("n_past"),
            F.max("threshold").alias("threshold"),
            F.expr("sum(int(measure > threshold)) AS n_warned"),
        )
    )
