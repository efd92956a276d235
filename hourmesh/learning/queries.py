"""Entry points for training models on the current records of the loads in a data directory.

Each function saves its model artifacts under `output_dir`, by default a new directory under
`spark.checkpoint.dir`, and returns its predictions.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hourmesh.config import AIR_QUALITY, TIME_ZONE, WEATHER
from hourmesh.functions.local_time import local_midnight
from hourmesh.learning import calibration, dust, zones
from hourmesh.learning.forecaster import MAX_LEAD_DAYS, GridForecaster
from hourmesh.session import new_scratch_path
from hourmesh.sources.tables import TableSource, open_tables
from hourmesh.storage.table import Table

# Train/test split: models train on the hours before the cutoff and are evaluated on the rest.
DEFAULT_CUT = local_midnight(date(2024, 6, 6), TIME_ZONE)


def learn_temperature_correction(
    spark: SparkSession,
    data: TableSource,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUT,
) -> DataFrame:
    """Train on past forecast errors and return bias-corrected temperature forecasts."""
    path = output_dir or new_scratch_path(spark, "temperature-model")
    return calibration.correct_temperature(
        open_tables(spark, data).store(WEATHER), cutoff, path
    )


def learn_rain_probability(
    spark: SparkSession,
    data: TableSource,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUT,
) -> DataFrame:
    """Predict the probability of rain for each cell and hour from forecast values."""
    path = output_dir or new_scratch_path(spark, "rain-model")
    return calibration.rain_probability(
        open_tables(spark, data).store(WEATHER), cutoff, path
    )


def learn_pm_next_day(
    spark: SparkSession,
    data: TableSource,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUT,
) -> DataFrame:
    """Predict fine particulate matter per cell 24 hours ahead from air and weather history."""
    tables = open_tables(spark, data)
    path = output_dir or new_scratch_path(spark, "dust-model")
    return dust.predict_next_day(
        tables.store(AIR_QUALITY), tables.store(WEATHER), cutoff, path
    )


def climate_zones(
    spark: SparkSession,
    data: TableSource,
    output_dir: str | None = None,
    n_zones: int = 6,
) -> DataFrame:
    """Cluster cells into climate zones, write the centroids and return the cell assignments."""
    cells = zones.assign_zones(open_tables(spark, data).store(WEATHER), n_zones)
    centroids = Table(
        spark, output_dir or new_scratch_path(spark, "zones"), zones.CENTROIDS_SCHEMA
    )
    centroids.write(zones.compute_zone_centroids(cells))
    return cells


def train_grid_forecaster(
    spark: SparkSession,
    data: TableSource,
    output_dir: str | None = None,
    days_ahead: int = 3,
    issue_day: date | None = None,
) -> DataFrame:
    """Forecast hourly weather and air quality per cell, by default after the last day of data."""
    tables = open_tables(spark, data)
    root = output_dir or new_scratch_path(spark, "forecaster")
    inputs = tables.store(WEATHER), tables.store(AIR_QUALITY), tables.grid_master()
    max_lead_days = max(days_ahead, MAX_LEAD_DAYS)
    forecaster = GridForecaster(
        root, *inputs, issue_day=issue_day, max_lead_days=max_lead_days
    )
    forecaster.train()
    return forecaster.serve(days_ahead)
