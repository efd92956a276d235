"""Resumable bulk backfill of weather history, with one Parquet partition per request batch."""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable, Collection, Iterator
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from hourmesh.config import HISTORICAL, WEATHER, Source
from hourmesh.ingest.pulls import Pull
from hourmesh.ingest.responses import Landing, hour_rows, once_each
from hourmesh.operators.merge import union_by_name
from hourmesh.operators.ordering import build_range_predicates
from hourmesh.schemas import LINEAGE_COLUMNS, load_schema, struct
from hourmesh.session import materialize
from hourmesh.storage.table import Table
from hourmesh.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_WAVES = 8
# Spark commits and lists one directory per batch on the driver, so keep waves small.
WAVE_BATCHES = 20_000
_MANIFEST_SCHEMA = struct(attempt=StringType(), batch_id=LongType())


class Backfill:
    """A resumable backfill for one region and date range.

    Pending batches are written in waves (groups of batches that share a Spark job) to
    ``batches/attempt=<id>/batch_id=<n>/``. A wave is committed to the manifest only after its
    files are complete, and readers see only committed attempts. An interruption therefore loses at
    most one wave, and a restart never rewrites a completed batch.
    """

    def __init__(
        self,
        landing: Landing,
        warehouse: Warehouse,
        region: str,
        start: date,
        end: date,
        source: Source = WEATHER,
    ) -> None:
        if source.name != WEATHER.name:
            raise ValueError(
                f"only {WEATHER.name} can be backfilled, not {source.name}"
            )
        self._spark = warehouse.spark
        self._source = source
        self._landing = landing.of_requests(
            Pull(source, HISTORICAL, start, end).holds_request()
        )
        backfill_dir = warehouse.backfill_folder(source, region, start, end)
        self._batches = f"{backfill_dir}/batches"
        self.manifest = Table(
            self._spark,
            f"{backfill_dir}/manifest",
            _MANIFEST_SCHEMA,
            partition=F.col("attempt"),
        )

    def run(self, n_waves: int = DEFAULT_WAVES) -> None:
        """Write all pending batches. Those with request errors or malformed data stay pending."""
        for attempt_id in self.waves(n_waves):
            logger.info("backfill: wrote %s/attempt=%s", self._batches, attempt_id)

    def waves(self, n_waves: int = DEFAULT_WAVES) -> Iterator[str]:
        """Write pending batches one wave at a time, yielding each committed attempt ID.

        `n_waves` is increased if a wave would otherwise exceed `WAVE_BATCHES` batches.
        """
        pending_df = self._landing.requests.filter("error IS NULL").join(
            self.manifest.read(), "batch_id", "left_anti"
        )
        n_waves = max(n_waves, math.ceil(pending_df.count() / WAVE_BATCHES))
        for predicate in build_range_predicates(pending_df, "batch_id", n_waves):
            yield self._write(
                replace(self._landing, requests=pending_df).of_batches(predicate)
            )

    def _write(self, wave: Landing) -> str:
        responses_df = materialize(once_each(wave.matched()))
        malformed_df = responses_df.filter("malformed").select("batch_id")
        valid_df = responses_df.join(malformed_df, "batch_id", "left_anti").hint(
            "rebalance", "batch_id"
        )
        attempt_id = str(uuid.uuid4())
        hourly_df = hour_rows(valid_df, self._source).drop("ordinal", "data_type")
        hourly_df.write.partitionBy("batch_id").parquet(
            f"{self._batches}/attempt={attempt_id}"
        )
        completed_df = wave.requests.join(malformed_df, "batch_id", "left_anti")
        self.manifest.write(
            completed_df.select(F.lit(attempt_id).alias("attempt"), "batch_id")
        )
        return attempt_id

    def rows(self) -> DataFrame:
        """Read the hourly rows of all completed batches, with `batch_id`. See also `summarize`."""
        return self._read(self.manifest.latest().folders)

    def summarize(
        self, aggregate_batches: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `aggregate_batches` to `rows`, listing only one wave's directories at a time."""
        attempts = self.manifest.latest().folders
        summary_dfs = [
            materialize(aggregate_batches(self._read([attempt])))
            for attempt in attempts
        ]
        return union_by_name(summary_dfs or [aggregate_batches(self._read([]))])

    def _read(self, attempts: Collection[str]) -> DataFrame:
        excluded_columns = ("load_id", *LINEAGE_COLUMNS)
        fields = [
            f
            for f in load_schema(self._source.variables)
            if f.name not in excluded_columns
        ]
        schema = StructType([*fields, *_MANIFEST_SCHEMA])
        paths = [f"{self._batches}/attempt={attempt}" for attempt in attempts]
        if not paths:
            return self._spark.createDataFrame([], schema).drop("attempt")
        reader = self._spark.read.schema(schema).option("basePath", self._batches)
        return reader.parquet(*paths).drop("attempt")

    def progress(self) -> DataFrame:
        """Return every batch in the backfill with a `done` flag."""
        batches_df = self._landing.requests.join(
            self.manifest.read(), "batch_id", "left"
        )
        return batches_df.selectExpr("batch_id", "attempt IS NOT NULL AS done")
