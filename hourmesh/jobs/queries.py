"""Run jobs end to end on the tables in a data directory and report on their written output.

Jobs write to a new warehouse under `spark.checkpoint.dir`, so they are safe for testing a
deployment. For a persistent warehouse, use the commands in `hourmesh.cli`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmesh.config import (
    AIR_QUALITY,
    DEFAULTS,
    MESH_STEP_DEG,
    SOURCES,
    WEATHER,
    Region,
    Source,
)
from hourmesh.functions.values import finite_sum
from hourmesh.jobs import extracts, publish
from hourmesh.jobs.backfill import Backfill
from hourmesh.operators.merge import classify_merge_outcomes, union_by_name
from hourmesh.schemas import FACT_KEY
from hourmesh.session import materialize
from hourmesh.sources.tables import Tables
from hourmesh.storage.warehouse import Warehouse, from_csv_names

RUN_DAYS = (date(2024, 6, 14), date(2024, 6, 15))

# The representative variable reported for each source.
_REPORTED_VARIABLES = {WEATHER.name: "temperature_2m", AIR_QUALITY.name: "pm10"}
_REPORTED_FORECAST_VARIABLES = {
    WEATHER.name: "temperature_2m",
    AIR_QUALITY.name: "pm2_5",
}


def _literal_columns(**values) -> list[Column]:
    return [F.lit(value).alias(name) for name, value in values.items()]


def _read_extract_rows(extract: extracts.Extract, *value_exprs: str) -> DataFrame:
    base_columns = ["cell_id", "valid_time", "src_lat", "src_lon"]
    return from_csv_names(extract.output.read()).selectExpr(
        f"'{extract.pull.tag}' AS output_name",
        *base_columns,
        *value_exprs,
        "data_type",
        "insertion_id",
    )


def database_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dimension and loads into the configured database and return each load's status."""
    return publish.publish_loads(
        publish.get_configured_database(spark), Tables(spark, data_dir)
    )
