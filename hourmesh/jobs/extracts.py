"""Jobs that write each pull to its own CSV output, with lineage columns but no quality checks."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import functions as F

from hourmesh.config import DEFAULTS, HISTORICAL, SOURCES, Settings, Source
from hourmesh.ingest.lineage import Run
from hourmesh.ingest.pulls import Pull, deliveries
from hourmesh.ingest.responses import Landing
from hourmesh.plans.windows import split_into_month_chunks
from hourmesh.storage.table import Table
from hourmesh.storage.warehouse import Warehouse, to_csv_names

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Extract:
    """A pull's output table and status: 'written', 'exists', 'failed' or 'not_reached'."""

    pull: Pull
    output: Table
    status: str


def extract_trailing_history(
    landing: Landing, warehouse: Warehouse, run_day: date, settings: Settings = DEFAULTS
) -> list[Extract]:
    """Write each source's trailing window under daily/, using the lag and length in `settings`."""
    pulls = [
        Pull.trailing_history(source, run_day, settings) for source in settings.sources
    ]
    return _run_extracts(landing, warehouse, "daily", pulls, rewrite=True)


def extract_forecasts(
    landing: Landing,
    warehouse: Warehouse,
    run_day: date,
    horizons: Mapping[str, int | None] | None = None,
    settings: Settings = DEFAULTS,
) -> list[Extract]:
    """Write each source's forecast under forecast/, with a separate output per issue date."""
    pulls = [
        Pull.forecast(s, run_day, (horizons or {}).get(s.name))
        for s in settings.sources
    ]
    return _run_extracts(landing, warehouse, "forecast", pulls, rewrite=True)


def extract_history(
    landing: Landing,
    warehouse: Warehouse,
    start: date,
    end: date,
    sources: Sequence[Source] = SOURCES,
    chunk_months: int = 1,
    rewrite: bool = False,
) -> list[Extract]:
    """Write a date range in calendar-month chunks under historical/, one source at a time.

    Completed chunks are skipped unless `rewrite` is set, so a restart resumes where it stopped.
    """
    if chunk_months < 1:
        raise ValueError(f"chunk_months must be at least 1, got {chunk_months}")
    date_range_df = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(start).alias("start_date"),
        F.lit(end).alias("end_date"),
        F.lit(chunk_months).alias("chunk_months"),
        F.lit([source.name for source in sources]).alias("sources"),
    )
    chunks = (
        split_into_month_chunks(date_range_df, sources)
        .select("chunk_start", "chunk_end", "source")
        .collect()
    )
    pulls = [
        Pull(source, HISTORICAL, chunk.chunk_start, chunk.chunk_end)
        for source in sources
        for chunk in sorted(chunks)
        if chunk.source == source.name
    ]
    return _run_extracts(landing, warehouse, "historical", pulls, rewrite)


def _run_extracts(
    landing: Landing,
    warehouse: Warehouse,
    extract_type: str,
    pulls: Sequence[Pull],
    rewrite: bool,
) -> list[Extract]:
    """Write the pulls in order, stopping at the first request error or malformed response."""
    run = Run()
    outputs = {
        pull: warehouse.extract(extract_type, pull.source, pull.tag) for pull in pulls
    }
    statuses = {
        pull: "exists"
        for pull, output in outputs.items()
        if not rewrite and output.exists()
    }
    for delivery in deliveries(
        landing, [pull for pull in outputs if pull not in statuses]
    ):
        pull = delivery.pull
        if delivery.problem is not None:
            logger.error("%s: %s", pull.tag, delivery.problem)
            statuses[pull] = "failed"
            break
        if not delivery.was_requested:
            logger.warning(
                "%s: nothing was requested; rewrite it once responses land", pull.tag
            )
        outputs[pull].write(to_csv_names(run.stamp(delivery.rows(), pull.source)))
        logger.info("%s: written to %s", pull.tag, outputs[pull].path)
        statuses[pull] = "written"
    return [
        Extract(pull, output, statuses.get(pull, "not_reached"))
        for pull, output in outputs.items()
    ]
