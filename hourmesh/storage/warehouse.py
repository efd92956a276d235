"""The storage layout of all job outputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from hourmesh.config import DATA_TYPES, SOURCES, Source
from hourmesh.functions.local_time import local_day, get_local_time_zone
from hourmesh.schemas import (
    FACT_KEY,
    GRID_MASTER_SCHEMA,
    csv_schema,
    prepend_columns,
    fact_schema,
)
from hourmesh.session import new_scratch_path
from hourmesh.storage.run_log import RunLog
from hourmesh.storage.table import Table

CSV_KEY = ("cell_id", "time", "data_type")
ZONE_BYTES_KEY = "spark.hourmesh.zoneBytes"
# Unvalidated rows may have any `data_type`. Unrecognised values share this partition prefix.
_OTHER_TYPES_PARTITION = "other"


def zone_bytes(spark: SparkSession) -> int:
    """Return the size threshold for splitting a part, which limits how much a small merge rewrites."""
    return int(spark.conf.get(ZONE_BYTES_KEY, str(64 << 20)))


def hourly_table(
    spark: SparkSession, path: str, schema: StructType, key: Sequence[str] = FACT_KEY
) -> Table:
    """Return a table partitioned by data type, local day and cell zone, to match incoming loads."""
    data_type = F.when(
        F.col("data_type").isin(*DATA_TYPES), F.col("data_type")
    ).otherwise(_OTHER_TYPES_PARTITION)
    partition = F.concat_ws("_", data_type, local_day())
    return Table(
        spark,
        path,
        schema,
        key,
        partition,
        "parquet",
        zone_bytes(spark),
        get_local_time_zone(),
    )


def fact_table(
    spark: SparkSession, path: str, source: Source, **extra_columns: DataType
) -> Table:
    """Return a fact table. `extra_columns`, such as the load ID, rank rows with the same key."""
    return hourly_table(
        spark, path, prepend_columns(fact_schema(source.variables), **extra_columns)
    )


def csv_dataset(
    spark: SparkSession, path: str, source: Source, **extra_columns: DataType
) -> Table:
    """Return a cumulative CSV dataset, sorted by cell and hour and merged per cell zone."""
    schema = prepend_columns(csv_schema(source.variables), **extra_columns)
    return Table(
        spark, path, schema, CSV_KEY, file_format="csv", zone_bytes=zone_bytes(spark)
    )


def to_csv_names(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("valid_time", "time")


def from_csv_names(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("time", "valid_time")


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str
    sources: Sequence[Source] = SOURCES

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the cluster's shared folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def facts(self, source: Source) -> Table:
        return fact_table(self.spark, f"{self.root}/tables/{source.name}", source)

    def facts_between(self, source: Source, start: date, end: date) -> DataFrame:
        """Read facts for an inclusive range of local days, without listing other days' files."""
        days = [start + timedelta(n) for n in range((end - start).days + 1)]
        data_types = (*DATA_TYPES, _OTHER_TYPES_PARTITION)
        return self.facts(source).read(
            [f"{data_type}_{day}" for data_type in data_types for day in days]
        )

    def facts_by_day(self, source: Source) -> DataFrame:
        """Read facts with a `local_day` column. Filters on it and on `data_type` prune partitions."""
        data_type, day = (F.split("part", "[_~]")[n] for n in (0, 1))
        df = (
            self.facts(source)
            .read_with_parts()
            .withColumn("local_day", day.try_cast("date"))
        )
        known_types_df = df.filter(data_type != _OTHER_TYPES_PARTITION).withColumn(
            "data_type", data_type
        )
        if not any(
            part.startswith(_OTHER_TYPES_PARTITION)
            for part in self.facts(source).latest().folders
        ):
            return known_types_df.drop("part")
        return known_types_df.union(
            df.filter(data_type == _OTHER_TYPES_PARTITION)
        ).drop("part")

    def dataset(self, source: Source) -> Table:
        return csv_dataset(self.spark, f"{self.root}/datasets/{source.name}", source)

    def extract(self, extract_type: str, source: Source, name: str) -> Table:
        """Return the CSV table for one extract; `extract_type` is daily, forecast or historical."""
        path = f"{self.root}/{extract_type}/{source.name}/{name}"
        return Table(self.spark, path, csv_schema(source.variables), file_format="csv")

    def backfill_folder(
        self, source: Source, region: str, start: date, end: date
    ) -> str:
        return f"{self.root}/raw/{source.name}/{region}/{start}_{end}"

    @property
    def grid_master(self) -> Table:
        return Table(
            self.spark,
            f"{self.root}/tables/grid_master",
            GRID_MASTER_SCHEMA,
            ["cell_id"],
        )

    @property
    def grid_master_csv(self) -> Table:
        path = f"{self.root}/master/grid_master"
        return Table(
            self.spark, path, GRID_MASTER_SCHEMA, ["cell_id"], file_format="csv"
        )

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.spark, f"{self.root}/tables/etl_run_log")

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders of the fact tables, datasets and dimension table."""
        tables = [
            get_table(source)
            for source in self.sources
            for get_table in (self.facts, self.dataset)
        ]
        tables += [self.grid_master, self.grid_master_csv]
        return [folder for table in tables for folder in table.unused_folders()]

    def register_views(self) -> None:
        """Register the latest version of each table as a temporary view of the same name.

        Each fact table also gets a `<name>_by_day` view with an additional `local_day` column.
        """
        for source in self.sources:
            df = self.facts_by_day(source)
            df.createOrReplaceTempView(f"{source.name}_by_day")
            df.drop("local_day").createOrReplaceTempView(source.name)
        self.grid_master.read().createOrReplaceTempView("grid_master")
        self.run_log.read().createOrReplaceTempView("etl_run_log")

    def sql(self, statement: str) -> DataFrame:
        """Run SQL against the latest `weather`, `air_quality`, `grid_master` and `etl_run_log`."""
        self.register_views()
        return self.spark.sql(statement)
