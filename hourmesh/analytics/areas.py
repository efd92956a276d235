"""Weather reports by area. Location always comes from `cell_id`, never from a row's coordinates.

Where possible, hourly rows are pre-aggregated per cell before joining the dimension table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmesh.analytics.views import filter_historical
from hourmesh.functions.classes import weather_class, wind_sector
from hourmesh.functions.local_time import local_day
from hourmesh.functions.values import finite_or_null, nan_as_null
from hourmesh.schemas import FACT_KEY


def filter_by_state(facts: DataFrame, grid_master: DataFrame, state: str) -> DataFrame:
    """Filter to one state's cells and add the state and district columns.

    Unlike an inner join, the semi-join can be pushed down below the latest-row deduplication.
    """
    cells = grid_master.filter(F.col("state") == state).select(
        "cell_id", "state", "district"
    )
    return facts.join(cells, "cell_id", "left_semi").join(cells, "cell_id")


def join_weather_and_air(
    weather: DataFrame,
    air: DataFrame,
    grid_master: DataFrame,
    weather_variables: Sequence[str],
    air_variables: Sequence[str],
) -> DataFrame:
    """Inner-join weather and air quality on cell, hour and data type, and add location columns."""
    left = weather.select(*FACT_KEY, *map(nan_as_null, weather_variables))
    right = air.select(*FACT_KEY, *map(nan_as_null, air_variables))
    return (
        left.join(right, list(FACT_KEY))
        .join(grid_master, "cell_id")
        .select(*FACT_KEY, "state", "district", *weather_variables, *air_variables)
    )


def compute_correlations(
    weather: DataFrame,
    air: DataFrame,
    grid_master: DataFrame,
    weather_variables: Sequence[str],
    pollutants: Sequence[str],
) -> DataFrame:
    """Compute the historical Pearson correlation per state, weather variable and pollutant."""
    hourly = join_weather_and_air(
        filter_historical(weather),
        filter_historical(air),
        grid_master,
        weather_variables,
        pollutants,
    )
    variable_pairs = list(product(weather_variables, pollutants))
    pairs_sql = ", ".join(f"struct({x} AS x, {y} AS y)" for x, y in variable_pairs)
    x, y = F.col("col.x"), F.col("col.y")
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    x_names, y_names = (F.lit(list(names)) for names in zip(*variable_pairs))
    return (
        hourly.withColumns(
            {name: finite_or_null(name) for name in (*weather_variables, *pollutants)}
        )
        .selectExpr("state", f"posexplode(array({pairs_sql}))")
        .filter(x.isNotNull() & y.isNotNull())
        .groupBy("state", "pos")
        .agg(
            x_names[F.col("pos")].alias("weather_variable"),
            y_names[F.col("pos")].alias("pollutant"),
            F.count("*").alias("n_pairs"),
            F.when(has_variance, pearson).alias("correlation"),
        )
        .drop("pos")
    )


def _share_of_hours(*partition_cols: str) -> Column:
    return (
        F.col("n_hours") / F.sum("n_hours").over(Window.partitionBy(*partition_cols))
    ).alias("share")


def hours_by_weather_class(weather: DataFrame, grid_master: DataFrame) -> DataFrame:
    """Return the count and share of historical cell-hours per state, local day and weather class."""
    class_col = weather_class(F.col("weather_code")).alias("weather_class")
    return (
        filter_historical(weather)
        .groupBy("cell_id", local_day(), "weather_code")
        .count()
        .join(grid_master, "cell_id")
        .groupBy("state", "local_day", class_col)
        .agg(F.sum("count").alias("n_hours"))
        .select("*", _share_of_hours("state", "local_day"))
    )


def hours_by_wind_sector(weather: DataFrame, grid_master: DataFrame) -> DataFrame:
    """Compute historical wind frequency and speed per state and compass sector."""
    speed = finite_or_null("wind_speed_10m")
    direction = finite_or_null("wind_direction_10m")
    return (
        filter_historical(weather)
        .filter((speed >= 0) & direction.between(0, 360))
        .groupBy("cell_id", wind_sector(speed, direction).alias("sector"))
        .agg(
            F.count("*").alias("hours"),
            F.sum(speed).alias("total"),
            F.max(speed).alias("top"),
        )
        .join(grid_master, "cell_id")
        .groupBy("state", "sector")
        .agg(
            F.sum("hours").alias("n_hours"),
            (F.sum("total") / F.sum("hours")).alias("mean_speed"),
            F.max("top").alias("max_speed"),
        )
        .select(
            "state",
            "sector",
            "n_hours",
            _share_of_hours("state"),
            "mean_speed",
            "max_speed",
        )
    )


def compute_daily_rollup(weather: DataFrame, grid_master: DataFrame) -> DataFrame:
    """Roll up daily temperature and rain by district, state and country, weighting cells equally."""
    cell_days = (
        filter_historical(weather)
        .groupBy("cell_id", local_day())
        .agg(
            F.avg(finite_or_null("temperature_2m")).alias("temperature"),
            F.sum(finite_or_null("precipitation")).alias("rain"),
        )
    )
    group_cols = ["state", "district", "local_day"]
    level = (
        F.when(F.grouping("state") == 1, "country")
        .when(F.grouping("district") == 1, "state")
        .otherwise("district")
    )
    measures = {
        "n_cells": F.count("*"),
        "temperature_mean": F.avg("temperature"),
        "rain_mean": F.avg("rain"),
        "rain_max": F.max("rain"),
    }
    return (
        cell_days.join(grid_master, "cell_id")
        .groupingSets([group_cols, ["state", "local_day"], ["local_day"]], *group_cols)
        .agg(
            level.alias("area_level"),
            *[value.alias(name) for name, value in measures.items()],
        )
        .select("area_level", *group_cols, *measures)
    )


def regrid(weather: DataFrame, grid_master: DataFrame, step_deg: float) -> DataFrame:
    """Snap cells to the nearest point of a coarser grid (rounding half up) and average per hour."""
    lat, lon = (
        F.floor(F.col(axis).cast("double") / step_deg + 0.5) * float(step_deg)
        for axis in ("latitude", "longitude")
    )
    return (
        weather.join(
            grid_master.select("cell_id", lat.alias("lat"), lon.alias("lon")), "cell_id"
        )
        .groupBy("lat", "lon", "valid_time", "data_type")
        .agg(
            F.count("*").alias("n_cells"),
            F.avg(finite_or_null("temperature_2m")).alias("temperature_mean"),
            F.avg(finite_or_null("precipitation")).alias("precipitation_mean"),
        )
    )
