"""Time series reports over each cell's weather data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmesh.analytics.views import observed
from hourmesh.config import DATA_TYPES, FORECAST, HISTORICAL
from hourmesh.functions.local_time import HOUR_US, local_day, local_hour, add_hours
from hourmesh.functions.values import finite_or_null, nan_as_null
from hourmesh.operators.merge import first_per_key


def compute_daily_summary(weather_df: DataFrame) -> DataFrame:
    """Aggregate hourly weather by cell, data type and local day, ignoring non-finite values."""
    temperature = finite_or_null("temperature_2m")
    hottest_first = F.when(
        temperature.isNotNull(), F.struct(-temperature, "valid_time")
    )
    return weather_df.groupBy("cell_id", "data_type", local_day()).agg(
        F.count("*").alias("n_hours"),
        F.min(temperature).alias("temperature_min"),
        F.max(temperature).alias("temperature_max"),
        F.avg(temperature).alias("temperature_mean"),
        F.sum(finite_or_null("precipitation")).alias("precipitation_sum"),
        F.max(finite_or_null("wind_gusts_10m")).alias("gust_max"),
        (F.sum(finite_or_null("sunshine_duration")) / 3600).alias("sunshine_hours"),
        F.min_by(local_hour(), hottest_first).alias("hottest_hour"),
    )


def select_best_available(store_df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return one row per cell and hour, preferring historical data over forecasts."""
    is_historical = F.col("data_type") == HISTORICAL
    return (
        store_df.filter(F.col("data_type").isin(*DATA_TYPES))
        .groupBy("cell_id", "valid_time")
        .agg(
            F.when(F.max(is_historical), HISTORICAL)
            .otherwise(FORECAST)
            .alias("data_type"),
            *[
                F.max_by(nan_as_null(name), is_historical).alias(name)
                for name in variables
            ],
            F.max_by("inserted_at", is_historical).alias("inserted_at"),
            F.max(~is_historical).alias("has_forecast"),
        )
    )


def interpolate_gaps(
    store_df: DataFrame, variable: str, alias: str, max_hours: int
) -> DataFrame:
    """Return a variable's observations with short gaps filled by linear interpolation.

    A gap is filled only if the observations on either side are at most `max_hours` apart.
    Interpolated rows are flagged in the `filled` column.
    """
    cell_window = Window.partitionBy("cell_id").orderBy("valid_time")
    epoch_us = F.unix_micros("valid_time")
    span = F.col("span")
    step = F.col("step")
    value = F.col(alias)
    last_step = F.when(span <= max_hours, F.ceil(span) - 1).otherwise(0)
    interpolated = value + (F.col("next_value") - value) * step / span
    return (
        observed(store_df, variable, alias)
        .withColumns(
            {
                "span": (F.lead(epoch_us).over(cell_window) - epoch_us) / HOUR_US,
                "next_value": F.lead(alias).over(cell_window),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), last_step)))
        .select(
            "cell_id",
            add_hours("valid_time", step).alias("valid_time"),
            F.when(step == 0, value).otherwise(interpolated).alias(alias),
            (step > 0).alias("filled"),
        )
    )


def detect_anomalies(
    store_df: DataFrame, variable: str, alias: str, threshold: float, min_values: int
) -> DataFrame:
    """Return observations at least `threshold` from the cell's median for that local hour."""
    hour_window = Window.partitionBy("cell_id", "local_hour")
    return (
        observed(store_df, variable, alias)
        .select("*", local_hour())
        .withColumns(
            {
                "usual": F.median(alias).over(hour_window),
                "n_values": F.count("*").over(hour_window),
            }
        )
        .withColumn("anomaly", F.col(alias) - F.col("usual"))
        .filter((F.col("n_values") >= min_values) & (F.abs("anomaly") >= threshold))
        .select("cell_id", "valid_time", alias, "usual", "anomaly", "n_values")
    )


def find_peak_rainfall(weather_df: DataFrame, window_hours: Sequence[int]) -> DataFrame:
    """Return the peak rolling rainfall and its first occurrence per cell and window length.

    A dry hour cannot set a new peak, so only wet hours and each cell's first row are summed.
    Each window is summed directly, because subtracting cumulative sums would introduce
    floating-point error that affects tie-breaking.
    """
    cell_window = Window.partitionBy("cell_id").orderBy("instant")
    rain_df = observed(weather_df, "precipitation", "mm").filter("mm >= 0")
    counts_before_window = {
        f"older_{hours}": F.count("*").over(
            cell_window.rangeBetween(Window.unboundedPreceding, -hours * HOUR_US)
        )
        for hours in window_hours
    }
    candidates_df = (
        rain_df.withColumn("instant", F.unix_micros("valid_time"))
        .withColumns(
            {"row_no": F.row_number().over(cell_window), **counts_before_window}
        )
        .filter("mm > 0 OR row_no = 1")
    )
    stats = [
        F.struct(
            F.lit(hours).alias("window_hours"),
            F.sum("mm")
            .over(cell_window.rangeBetween(1 - hours * HOUR_US, 0))
            .alias("peak_mm"),
            F.col("valid_time").alias("peak_end"),
            (F.col("row_no") - F.col(f"older_{hours}")).alias("n_values"),
        )
        for hours in window_hours
    ]
    sums_df = candidates_df.withColumn("windows", F.array(*stats)).select(
        "cell_id", F.inline("windows")
    )
    return first_per_key(
        sums_df, ["cell_id", "window_hours"], F.desc("peak_mm"), "peak_end"
    )
