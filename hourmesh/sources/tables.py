"""Input tables, each stored as a `<name>.parquet` file or directory under a common root."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourmesh import schemas
from hourmesh.config import HISTORICAL, SOURCES, Source
from hourmesh.operators.merge import (
    get_latest_records,
    first_per_key_sized,
    union_by_name,
)
from hourmesh.session import run_concurrently


@dataclass(frozen=True)
class Tables:
    """Lazy readers for the tables in `folder`. Only the tables that a job reads need to exist."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .option("mode", "FAILFAST")
        )
        return reader.load(f"{self.folder}/{name}.{self.file_format}")

    def loads(self, source: Source) -> DataFrame:
        """Read all raw rows loaded for a source, without validation or deduplication."""
        return self._read(source.loads_table, schemas.load_schema(source.variables))

    def store(self, source: Source, all_variables: bool = False) -> DataFrame:
        """Return the source's latest record per fact key (see `merge.get_latest_records`)."""
        return get_latest_records(self.loads(source), all_variables)

    def long_history(self, source: Source) -> DataFrame:
        """Return the latest historical record per cell and hour, falling back to the archive.

        Variables missing from the archive are null in archived rows.
        """
        archive = self._read(
            source.archive_table, schemas.load_schema(source.variables)
        )
        df = (
            self.loads(source)
            .filter(F.col("data_type") == HISTORICAL)
            .unionByName(archive)
        )
        latest = first_per_key_sized(
            df, ["cell_id", "valid_time"], F.desc_nulls_last("load_id")
        )
        return latest.select("cell_id", "valid_time", *source.variables)

    def grid_master(self) -> DataFrame:
        return self._read("grid_master", schemas.GRID_MASTER_SCHEMA)

    def requests(self) -> DataFrame:
        return self._read("fetch_requests", schemas.FETCH_REQUESTS_SCHEMA)

    def request_cells(self) -> DataFrame:
        return self._read("request_cells", schemas.REQUEST_CELLS_SCHEMA)

    def responses(self) -> DataFrame:
        return self._read("fetch_responses", schemas.FETCH_RESPONSES_SCHEMA)

    def admin_areas(self) -> DataFrame:
        return self._read("admin_areas", schemas.ADMIN_AREAS_SCHEMA)

    def postal_lines(self) -> DataFrame:
        return self._read("postal_lines", schemas.POSTAL_LINES_SCHEMA)

    def run_log(self) -> DataFrame:
        return self._read("etl_run_log", schemas.RUN_LOG_SCHEMA)

    def job_orders(self) -> DataFrame:
        return self._read("job_orders", schemas.JOB_ORDERS_SCHEMA)

    def output_files(self) -> DataFrame:
        return self._read("output_files", schemas.OUTPUT_FILES_SCHEMA)

    def register_views(self) -> None:
        """Register the fact stores and the location dimension as temp views."""
        for source in SOURCES:
            self.store(source).drop("load_id").createOrReplaceTempView(source.name)
        self.grid_master().createOrReplaceTempView("grid_master")

    def per_source(
        self,
        build_report: Callable[[Source], DataFrame],
        sources: Sequence[Source] = SOURCES,
    ) -> DataFrame:
        """Build each source's report concurrently and union them with a leading `source` column."""
        reports = run_concurrently(self.spark, build_report, sources)
        return union_by_name(
            df.select(F.lit(source.name).alias("source"), "*")
            for source, df in zip(sources, reports)
        )


# Query input: a directory of input tables, or an existing `Tables` instance.
TableSource = str | Tables


def open_tables(spark: SparkSession, data: TableSource) -> Tables:
    return data if isinstance(data, Tables) else Tables(spark, data)
