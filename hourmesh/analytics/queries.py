"""Report queries over the latest loaded rows in a data directory, or a warehouse's fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmesh.analytics import air, areas, hazards, series, systems, verification
from hourmesh.analytics.views import forecasts
from hourmesh.config import (
    AIR_QUALITY,
    FORECAST,
    PINCODE_MAX_DISTANCE_DEG,
    SOURCES,
    WEATHER,
)
from hourmesh.functions.local_time import local_midnight
from hourmesh.functions.values import nan_as_null
from hourmesh.session import new_scratch_path
from hourmesh.sources.tables import TableSource, open_tables
from hourmesh.storage.table import Table

MONITORED_STATE = "Velmora"

# Weather variables with the strongest effect on pollutant accumulation and dispersion.
DISPERSION_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "boundary_layer_height",
)
VERIFIED_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "wind_speed_10m",
    "precipitation",
)


def state_forecast(
    spark: SparkSession, data: TableSource, state: str = MONITORED_STATE
) -> DataFrame:
    """Return one state's hourly temperature forecast with location columns."""
    tables = open_tables(spark, data)
    state_forecasts = areas.filter_by_state(
        forecasts(tables.store(WEATHER)), tables.grid_master(), state
    )
    return state_forecasts.select(
        "cell_id", "state", "district", "valid_time", nan_as_null("temperature_2m")
    )


def state_preview(
    spark: SparkSession,
    data: TableSource,
    state: str = MONITORED_STATE,
    count: int = 10,
) -> DataFrame:
    """Return one state's latest stored rows to spot-check the location join."""
    tables = open_tables(spark, data)
    preview_cols = ["cell_id", "state", "district", "valid_time", "data_type"]
    return (
        areas.filter_by_state(tables.store(WEATHER), tables.grid_master(), state)
        .select(*preview_cols, nan_as_null("temperature_2m"))
        .orderBy(F.desc("valid_time"), "cell_id", "data_type")
        .limit(count)
    )


def weather_air_join(spark: SparkSession, data: TableSource) -> DataFrame:
    """Join weather and air quality on cell, hour and data type, and add location columns."""
    tables = open_tables(spark, data)
    stores = tables.store(WEATHER), tables.store(AIR_QUALITY)
    pollutants = ("pm2_5", "pm10", "us_aqi")
    return areas.join_weather_and_air(
        *stores, tables.grid_master(), DISPERSION_VARIABLES, pollutants
    )


def weather_air_correlation(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute correlations between weather variables and pollutants per state."""
    tables = open_tables(spark, data)
    stores = tables.store(WEATHER), tables.store(AIR_QUALITY)
    pollutants = ("pm2_5", "pm10", "ozone")
    return areas.compute_correlations(
        *stores, tables.grid_master(), DISPERSION_VARIABLES, pollutants
    )


def weather_code_hours(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count cell-hours per state, local day and weather class."""
    tables = open_tables(spark, data)
    return areas.hours_by_weather_class(tables.store(WEATHER), tables.grid_master())


def wind_rose(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute wind frequency and speed per state and compass sector."""
    tables = open_tables(spark, data)
    return areas.hours_by_wind_sector(tables.store(WEATHER), tables.grid_master())


def area_daily_rollup(spark: SparkSession, data: TableSource) -> DataFrame:
    """Roll up daily temperature and rainfall to district, state and country level."""
    tables = open_tables(spark, data)
    return areas.compute_daily_rollup(tables.store(WEATHER), tables.grid_master())


def regrid_coarse(
    spark: SparkSession, data: TableSource, step_deg: float = 0.5
) -> DataFrame:
    """Resample hourly weather to a coarser grid."""
    tables = open_tables(spark, data)
    return areas.regrid(tables.store(WEATHER), tables.grid_master(), step_deg)


def daily_weather(spark: SparkSession, data: TableSource) -> DataFrame:
    """Aggregate hourly weather to local calendar days per cell."""
    return series.compute_daily_summary(open_tables(spark, data).store(WEATHER))


def best_available_series(spark: SparkSession, data: TableSource) -> DataFrame:
    """Build one weather time series per cell from historical data, falling back to forecasts."""
    weather = open_tables(spark, data).store(WEATHER)
    return series.select_best_available(weather, ["temperature_2m", "precipitation"])


def fill_short_gaps(
    spark: SparkSession, data: TableSource, max_hours: int = 4
) -> DataFrame:
    """Interpolate short gaps in each cell's temperature history."""
    weather = open_tables(spark, data).store(WEATHER)
    return series.interpolate_gaps(weather, "temperature_2m", "temperature", max_hours)


def temperature_anomalies(
    spark: SparkSession, data: TableSource, threshold: float = 8, min_values: int = 5
) -> DataFrame:
    """Find temperatures at least `threshold` away from the cell's median for that hour of day."""
    weather = open_tables(spark, data).store(WEATHER)
    return series.detect_anomalies(
        weather, "temperature_2m", "temperature", threshold, min_values
    )


def rain_peaks(
    spark: SparkSession, data: TableSource, window_hours: Sequence[int] = (3, 24, 72)
) -> DataFrame:
    """Find each cell's peak rainfall over rolling windows."""
    return series.find_peak_rainfall(
        open_tables(spark, data).store(WEATHER), window_hours
    )


def forecast_skill_by_lead(spark: SparkSession, data: TableSource) -> DataFrame:
    """Verify every issued forecast against later observations, by variable and lead day."""
    return verification.compute_skill_by_lead(
        open_tables(spark, data).loads(WEATHER), VERIFIED_VARIABLES
    )


def rain_forecast_scores(
    spark: SparkSession,
    data: TableSource,
    thresholds_mm: Sequence[float] = (0, 2.5, 7.5),
) -> DataFrame:
    """Score the stored rain forecasts per state by hits, misses and false alarms."""
    tables = open_tables(spark, data)
    return verification.score_rain_forecasts(
        tables.store(WEATHER), tables.grid_master(), thresholds_mm
    )


def national_aqi(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute a daily national-style air quality index from raw concentrations."""
    return air.compute_national_aqi(open_tables(spark, data).store(AIR_QUALITY))


def pollution_episodes(
    spark: SparkSession, data: TableSource, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive hours with unhealthy AQI per cell."""
    return air.find_pollution_episodes(
        open_tables(spark, data).store(AIR_QUALITY), min_hours
    )


def top_polluted_districts(
    spark: SparkSession, data: TableSource, count: int = 10
) -> DataFrame:
    """Return the districts with the highest mean PM2.5 on each local day."""
    tables = open_tables(spark, data)
    return air.rank_districts_by_pm25(
        tables.store(AIR_QUALITY), tables.grid_master(), count
    )


def pm_percentiles(
    spark: SparkSession, data: TableSource, percentiles: Sequence[int] = (50, 90, 98)
) -> DataFrame:
    """Compute approximate PM2.5 percentiles per state."""
    tables = open_tables(spark, data)
    return air.compute_pm25_percentiles(
        tables.store(AIR_QUALITY), tables.grid_master(), percentiles
    )


def pollution_patches(
    spark: SparkSession, data: TableSource, threshold: float = 60
) -> DataFrame:
    """Group adjacent polluted cells into connected components (patches) for each local day."""
    tables = open_tables(spark, data)
    return systems.find_pollution_patches(
        tables.store(AIR_QUALITY), tables.grid_master(), threshold
    )


def rain_systems(
    spark: SparkSession, data: TableSource, threshold_mm: float = 0.5
) -> DataFrame:
    """Track rain systems as connected components in space and time."""
    tables = open_tables(spark, data)
    return systems.track_rain_systems(
        tables.store(WEATHER), tables.grid_master(), threshold_mm
    )


def district_warnings(
    spark: SparkSession,
    data: TableSource,
    output_dir: str | None = None,
    issue_day: date = date(2024, 6, 13),
    percent: float = 95,
) -> DataFrame:
    """Compare heat, rain and PM2.5 forecasts with a percentile of each district's daily history.

    Writes the `thresholds` and `warnings` tables.
    """
    tables = open_tables(spark, data)
    root = output_dir or new_scratch_path(spark, "hazards")
    cells = tables.grid_master()
    is_past = F.col("valid_time") < local_midnight(issue_day)
    history_dfs = [tables.long_history(source).filter(is_past) for source in SOURCES]
    forecast_dfs = [
        forecasts(tables.store(source)).filter(~is_past) for source in SOURCES
    ]
    thresholds_table = Table(spark, f"{root}/thresholds", hazards.THRESHOLDS_SCHEMA)
    thresholds_table.write(
        hazards.thresholds(hazards.compute_daily_measures(*history_dfs, cells), percent)
    )
    warnings_table = Table(spark, f"{root}/warnings", hazards.WARNINGS_SCHEMA)
    warnings_table.write(
        hazards.compute_warnings(
            hazards.compute_daily_measures(*forecast_dfs, cells),
            thresholds_table.read(),
        )
    )
    return warnings_table.read()
