"""Fetch planning queries over the orders, cells and requests in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmesh.analytics.views import filter_historical
from hourmesh.config import DEFAULTS, Settings, Source
from hourmesh.functions.local_time import local_day
from hourmesh.plans import backfills, requests, windows
from hourmesh.quality.keys import find_history_gaps
from hourmesh.sources.tables import TableSource, open_tables


def request_plan(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan one run's requests for the stored cells, with cost, running cost and quota flags."""
    return requests.plan_run(open_tables(spark, data).grid_master(), settings)


def run_quota_totals(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of each host's hourly, daily and monthly quotas used by a daily run."""
    return requests.compute_run_totals(open_tables(spark, data).grid_master(), settings)


def refetch_requests(
    spark: SparkSession,
    data: TableSource,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Plan the request batches that fill all gaps in the history, one row per batch and cell.

    The date range defaults to the first and last day on which each source has historical data.
    """
    tables = open_tables(spark, data)

    def find_source_gaps(source: Source) -> DataFrame:
        loads = tables.loads(source)
        cells = tables.grid_master()
        earliest, latest = (
            filter_historical(loads).agg(F.min(local_day()), F.max(local_day())).first()
        )
        start_date = first_day or earliest
        end_date = last_day or latest
        if start_date is None or end_date is None:
            return find_history_gaps(
                loads, cells.limit(0), source.first_day, source.first_day
            )
        return find_history_gaps(loads, cells, start_date, end_date)

    return requests.plan_gap_requests(tables.per_source(find_source_gaps))


def quota_usage(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check sent requests against each host's rolling minute, hour and day quotas."""
    tables = open_tables(spark, data)
    return requests.compute_rolling_usage(
        tables.requests(), tables.request_cells(), settings.sources
    )


def run_windows(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve recurring orders into trailing history windows and forecast horizons."""
    return windows.resolve_recurring_windows(
        open_tables(spark, data).job_orders(), settings
    )


def month_chunk_plan(spark: SparkSession, data: TableSource) -> DataFrame:
    """Split order date ranges into calendar-month chunks per source, clipped to its first day."""
    chunks = windows.plan_historical_chunks(open_tables(spark, data).job_orders())
    return chunks.select(
        "order_id", "source", "chunk_start", "chunk_end", "n_days", "tag"
    )


def pending_chunks(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the historical chunks still to be fetched, given the existing output files."""
    tables = open_tables(spark, data)
    return windows.find_pending_chunks(tables.job_orders(), tables.output_files())


def pending_batches(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the batches each backfill order still has to fetch, according to its manifest."""
    tables = open_tables(spark, data)
    return backfills.find_pending_batches(tables.job_orders(), tables.output_files())


def backfill_year_costs(spark: SparkSession, data: TableSource) -> DataFrame:
    """Estimate rows and weighted API calls for backfill orders, per region and calendar year."""
    return backfills.compute_yearly_costs(open_tables(spark, data).job_orders())


def quota_day_packing(spark: SparkSession, data: TableSource) -> DataFrame:
    """Schedule each region's backfill orders across days under the daily quota."""
    return backfills.schedule_backfills(open_tables(spark, data).job_orders())
