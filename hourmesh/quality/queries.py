"""Data quality queries over the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmesh.config import AIR_QUALITY, DEFAULTS, SOURCES, TIME_ZONE, WEATHER, Settings
from hourmesh.operators.merge import union_by_name
from hourmesh.quality import keys, runs, values
from hourmesh.quality.calendars import compute_daily_coverage
from hourmesh.schemas import FACT_KEY
from hourmesh.session import new_scratch_path
from hourmesh.sources.tables import TableSource, open_tables
from hourmesh.storage.table import Table

# The variable monitored for revisions in each source.
_MONITORED_VARIABLES = {WEATHER: "temperature_2m", AIR_QUALITY: "pm2_5"}


def orphan_cells(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find cells that have facts but are missing from the location dimension."""
    tables = open_tables(spark, data)
    return tables.per_source(
        lambda s: keys.find_orphan_cells(tables.loads(s), tables.grid_master())
    )


def duplicate_keys(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate fact keys, distinguishing exact duplicates from conflicting values."""
    tables = open_tables(spark, data)
    return tables.per_source(
        lambda source: keys.find_duplicate_keys(tables.loads(source), source.variables),
        settings.sources,
    )


def history_gaps(
    spark: SparkSession,
    data: TableSource,
    first_day: date = date(2024, 5, 25),
    last_day: date = date(2024, 6, 8),
) -> DataFrame:
    """Find gaps in historical data that need a backfill, per source and cell."""
    tables = open_tables(spark, data)
    return tables.per_source(
        lambda s: keys.find_history_gaps(
            tables.loads(s), tables.grid_master(), first_day, last_day
        )
    )


def distinct_coverage(
    spark: SparkSession, data: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches, then estimate distinct cells and cell-hours per day and overall."""
    tables = open_tables(spark, data)
    sketch_table = Table(
        spark,
        output_dir or new_scratch_path(spark, "coverage"),
        keys.COVERAGE_SKETCH_SCHEMA,
    )
    sketch_table.write(
        tables.per_source(
            lambda source: keys.build_daily_sketches(tables.loads(source))
        )
    )
    return keys.coverage(sketch_table.read())


def most_refetched_cells(
    spark: SparkSession, data: TableSource, min_share: float = 0.01
) -> DataFrame:
    """Find cells with a disproportionate share of loaded rows, and therefore of the API quota."""
    tables = open_tables(spark, data)
    return tables.per_source(
        lambda source: keys.find_heavy_hitter_cells(tables.loads(source), min_share)
    )


def store_row_counts(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return row counts, cell counts and time ranges per table and data type, with totals.

    Also registers the `weather`, `air_quality` and `grid_master` temp views for ad hoc SQL.
    """
    tables = open_tables(spark, data)
    tables.register_views()
    store_counts = [
        keys.compute_row_counts(tables.loads(s)).select(
            F.lit(s.name).alias("table_name"), "*"
        )
        for s in SOURCES
    ]
    dimension_counts = spark.sql(
        "SELECT 'grid_master' AS table_name, count(*) AS n_rows, "
        "count(DISTINCT cell_id) AS n_cells FROM grid_master"
    )
    return union_by_name([*store_counts, dimension_counts])


def aqi_headline_check(spark: SparkSession, data: TableSource) -> DataFrame:
    """Check whether the headline AQI equals its maximum sub-index, per dominant pollutant."""
    return values.check_headline_aqi(open_tables(spark, data).store(AIR_QUALITY))


def variable_profile(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile every variable to identify those that are empty and not worth fetching."""
    tables = open_tables(spark, data)
    return tables.per_source(
        lambda source: values.profile_variables(
            tables.store(source, all_variables=True), source.variables
        ),
        settings.sources,
    )


def source_snap_offsets(
    spark: SparkSession, data: TableSource, far_km: float = 16
) -> DataFrame:
    """Summarise the distances from each source's sampled points to each cell's grid point."""
    tables = open_tables(spark, data)
    return tables.per_source(
        lambda source: values.compute_snap_offsets(
            tables.store(source), tables.grid_master(), far_km
        )
    )


def history_revisions(spark: SparkSession, data: TableSource) -> DataFrame:
    """Measure the frequency and size of history revisions, to tune the lag and trailing window."""
    tables = open_tables(spark, data)
    return tables.per_source(
        lambda s: values.summarise_revisions(tables.loads(s), _MONITORED_VARIABLES[s])
    )


def recent_runs(spark: SparkSession, data: TableSource, count: int = 5) -> DataFrame:
    """Return the latest run log entries."""
    return runs.get_latest_entries(open_tables(spark, data).run_log(), count)


def run_log_health(spark: SparkSession, data: TableSource) -> DataFrame:
    """Summarise successes, skips, rows written and duration per day, source and phase."""
    return runs.summarise_daily_health(open_tables(spark, data).run_log())


def run_log_reconcile(spark: SparkSession, data: TableSource) -> DataFrame:
    """Reconcile loaded rows with the run log to find unlogged, missing or miscounted loads."""
    tables = open_tables(spark, data)
    loads = tables.per_source(
        lambda source: tables.loads(source).select(*FACT_KEY, "insertion_id")
    )
    return runs.reconcile(tables.run_log(), loads)


def request_failure_classes(spark: SparkSession, data: TableSource) -> DataFrame:
    """Classify failed attempts as retryable or fatal, and count requests recovered by a retry."""
    return runs.classify_failures(open_tables(spark, data).requests())


def time_zone_days(
    spark: SparkSession,
    data: TableSource,
    zones: Sequence[str] = (TIME_ZONE, "UTC", "America/New_York"),
) -> DataFrame:
    """Return each time zone's calendar days as UTC windows, with their `long_history` coverage."""
    tables = open_tables(spark, data)
    coverage = tables.per_source(
        lambda source: compute_daily_coverage(tables.long_history(source), zones)
    )
    return coverage.select("time_zone", *coverage.drop("time_zone").columns)
