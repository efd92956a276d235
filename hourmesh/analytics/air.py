"""Reports on historical air quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmesh.analytics.views import filter_historical, observed
from hourmesh.functions.air_index import (
    NATIONAL_BREAKPOINTS,
    UNHEALTHY_US_AQI,
    argmax_column_name,
    national_sub_index,
)
from hourmesh.functions.local_time import local_day, local_hour, add_hours
from hourmesh.functions.values import finite_or_null

# Minimum daily coverage for the national AQI: hours per pollutant and number of pollutants.
MIN_HOURS = 16
MIN_POLLUTANTS = 3
EIGHT_HOUR_POLLUTANTS = ("ozone", "carbon_monoxide")


def compute_national_aqi(air: DataFrame) -> DataFrame:
    """Compute the national AQI and dominant pollutant per cell and local day.

    Both are null unless at least `MIN_POLLUTANTS` pollutants qualify, including PM2.5 or PM10.
    """
    pollutants = list(NATIONAL_BREAKPOINTS)
    valid_concentrations = [
        F.when(F.col(name) >= 0, finite_or_null(name)).alias(name)
        for name in pollutants
    ]
    sub_indices = (
        filter_historical(air)
        .select(
            "cell_id",
            local_day(),
            F.floor(local_hour() / 8).alias("third"),
            *valid_concentrations,
        )
        .groupBy("cell_id", "local_day")
        .agg(*[_daily_concentration(name).alias(name) for name in pollutants])
        .withColumns({name: national_sub_index(name) for name in pollutants})
    )
    n_pollutants = sum(F.isnotnull(name).cast("int") for name in pollutants)
    has_coverage = (n_pollutants >= MIN_POLLUTANTS) & F.coalesce(
        "pm2_5", "pm10"
    ).isNotNull()
    return sub_indices.select(
        "cell_id",
        "local_day",
        n_pollutants.alias("n_pollutants"),
        F.when(has_coverage, F.greatest(*pollutants)).alias("aqi"),
        F.when(has_coverage, argmax_column_name(pollutants)).alias("driver"),
    )


def _daily_concentration(pollutant: str) -> Column:
    """Return the daily mean or, for ozone and CO, the highest of the three eight-hour means."""
    mean = F.avg(pollutant)
    if pollutant in EIGHT_HOUR_POLLUTANTS:
        eight_hour_means = [
            F.avg(F.when(F.col("third") == i, F.col(pollutant))) for i in range(3)
        ]
        mean = F.greatest(*eight_hour_means)
    return F.when(F.count(pollutant) >= MIN_HOURS, mean)


def find_pollution_episodes(air: DataFrame, min_hours: int) -> DataFrame:
    """Find runs of consecutive unhealthy hours per cell. A missing hour or value ends a run."""
    cell_window = Window.partitionBy("cell_id").orderBy("valid_time")
    is_unhealthy = F.col("aqi") > UNHEALTHY_US_AQI
    previous_unhealthy_hour = F.lag(F.when(is_unhealthy, F.col("valid_time"))).over(
        cell_window
    )
    continues_episode = previous_unhealthy_hour.eqNullSafe(add_hours("valid_time", -1))
    return (
        filter_historical(air)
        .select("cell_id", "valid_time", finite_or_null("us_aqi").alias("aqi"), "pm2_5")
        .withColumn("opens_at", F.when(~continues_episode, F.col("valid_time")))
        .filter(is_unhealthy)
        .withColumn("start_time", F.max("opens_at").over(cell_window))
        .groupBy("cell_id", "start_time")
        .agg(
            F.max("valid_time").alias("end_time"),
            F.count("*").alias("n_hours"),
            F.max("aqi").alias("peak_aqi"),
            F.min_by("valid_time", F.struct(-F.col("aqi"), "valid_time")).alias(
                "peak_time"
            ),
            F.avg(finite_or_null("pm2_5")).alias("mean_pm2_5"),
        )
        .filter(F.col("n_hours") >= min_hours)
    )


def rank_districts_by_pm25(
    air: DataFrame, grid_master: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` districts by mean PM2.5 per local day, with their rank in `place`."""
    cell_days = (
        observed(air, "pm2_5")
        .groupBy("cell_id", local_day())
        .agg(F.sum("pm2_5").alias("total"), F.count("*").alias("hours"))
    )
    rank_window = Window.partitionBy("local_day").orderBy(
        F.desc("mean_pm2_5"), "state", "district"
    )
    return (
        cell_days.join(
            grid_master.filter("state IS NOT NULL AND district IS NOT NULL"), "cell_id"
        )
        .groupBy("local_day", "state", "district")
        .agg(
            (F.sum("total") / F.sum("hours")).alias("mean_pm2_5"),
            F.count("*").alias("n_cells"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("local_day", "place", "state", "district", "mean_pm2_5", "n_cells")
    )


def compute_pm25_percentiles(
    air: DataFrame, grid_master: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate PM2.5 percentiles per state using mergeable sketches, with at most 0.1% rank error."""
    estimates = F.percentile_approx(
        "pm2_5", [percentile / 100 for percentile in percentiles], 1_000
    )
    return (
        observed(air, "pm2_5")
        .join(grid_master, "cell_id")
        .groupBy("state")
        .agg(
            F.count("*").alias("n_values"),
            *[
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )
