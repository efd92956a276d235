"""Parquet and CSV tables with atomic writes.

Spark cannot replace files atomically, so each write goes to a new folder and then commits a
small manifest listing the folders that make up the table::

    <table>/version=3-1f0c9e2a/part=forecast_2024-06-08~min~max/part-*.parquet
    <table>/_versions/0000000003.json

Readers use the latest manifest. A job that fails before committing leaves the table unchanged,
and a merge rewrites only the affected parts. Files are never deleted: `unused_folders` lists
what a retention policy may remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hourmesh.operators import merge
from hourmesh.operators.joins import measure_size_bytes
from hourmesh.schemas import LINEAGE_COLUMNS, prepend_columns
from hourmesh.storage.files import Folder, numbered_filename
from hourmesh.storage.zones import Part, find_overlapping_parts, part_name

PLAIN_CSV_BYTES_KEY = "spark.hourmesh.plainCsvBytes"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"

# Standard CSV that round-trips losslessly: whitespace, quotes and line breaks are preserved. A null
# marker that never occurs in the data distinguishes a quoted empty string from an empty (null) field.
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "nullValue": "\0",
        "mode": "FAILFAST",
    },
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table. Version 0 is the empty table before the first commit.

    Uncompressed CSV files are splittable unless `has_line_breaks` marks multiline values. The first
    large merge into a CSV table sets `is_gzipped`; from then on, new files are written as `.csv.gz`.
    """

    number: int
    schema: StructType
    folders: dict[str, str] = field(default_factory=dict)
    rules: tuple[str, ...] = ()
    cuts: tuple[int, ...] = ()
    time_zone: str | None = None
    has_line_breaks: bool = False
    is_gzipped: bool = False


@dataclass(frozen=True, eq=False)
class Table:
    """A table at `path` with one row per `key`, optionally partitioned by the `partition` expression.

    With `zone_bytes`, partitions are also range-partitioned into zones on the first key column. A
    zone is split whenever a merge affects a part above that size. If `partition` depends on a
    `time_zone`, writes using a different one are rejected. Each key must map to a single partition.
    Partitioned tables are sorted by key within each file, and CSV tables are sorted globally.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    partition: Column | None = None
    file_format: str = "parquet"
    zone_bytes: int | None = None
    time_zone: str | None = None

    def latest(self) -> TableVersion:
        manifests = self._records()
        version_number = manifests.last_number()
        if version_number == 0:
            return TableVersion(0, self.schema)
        manifest = json.loads(manifests.read(numbered_filename(version_number)))
        tuple_fields = {
            name: tuple(value)
            for name, value in manifest.items()
            if isinstance(value, list)
        }
        return TableVersion(
            **manifest
            | tuple_fields
            | {"schema": StructType.fromJson(manifest["schema"])}
        )

    def exists(self) -> bool:
        return self._records().last_number() > 0

    def create(self) -> None:
        """Commit an empty first version if the table does not exist."""
        base = self.latest()
        if base.number == 0:
            self._publish(base)

    def read(
        self,
        partitions: Collection[str] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read a table version, defaulting to the latest. A missing table reads as empty."""
        version = version or self.latest()
        part_names = find_overlapping_parts(version.folders, partitions)
        return self._load(version, part_names, version.schema, recursiveFileLookup=True)

    def read_with_parts(self) -> DataFrame:
        """Read a partitioned table with its `part` column, which supports partition pruning."""
        version = self.latest()
        schema = prepend_columns(
            version.schema, version=StringType(), part=StringType()
        )
        return self._load(version, version.folders, schema, basePath=self.path).drop(
            "version"
        )

    def write(self, df: DataFrame) -> TableVersion:
        """Overwrite the partitions present in `df`, or the whole table if `partition` is unset."""
        base = self.latest()
        if self.partition is None:
            return self._commit(replace(base, schema=self.schema), df, base.folders)
        return self._commit(base, df, replaced=None)

    def upsert(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        row_count: int | None = None,
    ) -> TableVersion:
        """Upsert rows with unique keys using last-write-wins semantics (`merge.overwrite`).

        Pass the affected `partitions` and `row_count`, if known, to avoid extra work.
        """
        if self._is_split and set(self._widened(self.latest().schema).names) <= set(
            df.columns
        ):
            return self.upsert_ranked(df, partitions=partitions)
        return self.merge(
            df,
            lambda existing_df: merge.overwrite(existing_df, df, self.key, row_count),
            partitions,
        )

    def upsert_ranked(
        self,
        df: DataFrame,
        *order_by: Column,
        partitions: Collection[str] | None = None,
    ) -> TableVersion:
        """Upsert rows, keeping the first row per key as ranked by `order_by` (`merge.merge_keep_first`).

        Rows are ranked within each part, so one sort both deduplicates and orders them for writing.
        """
        base, affected_parts, existing_df, _ = self._met_by(df, partitions)
        merge_inputs = (
            self._with_part(input_df, base) for input_df in (existing_df, df)
        )
        merged_df = merge.merge_keep_first(
            *merge_inputs, [*self._by_part, *self.key], *order_by
        )
        schema = prepend_columns(
            existing_df.schema, **dict.fromkeys(self._by_part, StringType())
        )
        return self._commit_laid_out(
            base, _conform_to_schema(merged_df, schema), affected_parts
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
    ) -> TableVersion:
        """Rewrite the parts affected by `df` by applying `merge_fn` to their existing rows."""
        base, affected_parts, existing_df, part_count = self._met_by(df, partitions)
        return self._commit(base, merge_fn(existing_df), affected_parts, part_count)

    def partition_set(self) -> Column:
        """Return an aggregate expression that collects the distinct part names of the input rows."""
        return F.collect_set(self._part_of_row(self.latest()))

    def partitions_of(self, df: DataFrame) -> list[str]:
        return df.agg(self.partition_set()).first()[0]

    def record_rules(self, rules: Collection[str]) -> None:
        """Record the names of the rules that future loads must satisfy. Only metadata changes."""
        base = self.latest()
        if set(rules) != set(base.rules):
            self._publish(replace(base, rules=tuple(sorted(rules))))

    def unused_folders(self) -> list[str]:
        """List data folders not in the latest version: superseded, or orphaned by a failed write."""
        all_folders = Folder(self.spark, self.path).names("version=*")
        if self._is_split:
            all_folders = [
                path for name in all_folders for path in self._folders_in(name).values()
            ]
        unused = set(all_folders) - set(self.latest().folders.values())
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    @property
    def _is_split(self) -> bool:
        return self.partition is not None or self.zone_bytes is not None

    @property
    def _by_part(self) -> list[str]:
        return [_PARTITION_COLUMN] * self._is_split

    def _with_part(self, df: DataFrame, version: TableVersion) -> DataFrame:
        return (
            df.withColumn(_PARTITION_COLUMN, self._part_of_row(version))
            if self._is_split
            else df
        )

    def _met_by(
        self, df: DataFrame, partitions: Collection[str] | None
    ) -> tuple[TableVersion, list[str], DataFrame, int]:
        """Return a merge's base version, affected parts, existing rows and incoming part count."""
        base = self.latest()
        if self._is_split and partitions is None and base.folders:
            partitions = self.partitions_of(df)
        affected_parts = find_overlapping_parts(base.folders, partitions)
        existing_df = _conform_to_schema(
            self.read(affected_parts, base), self._widened(base.schema)
        )
        is_gzipped = base.is_gzipped or self._outgrows_plain_csv(
            base, affected_parts, df
        )
        base = replace(
            base, cuts=self._finer_cuts(base, affected_parts), is_gzipped=is_gzipped
        )
        return base, affected_parts, existing_df, len(partitions or ())

    def _outgrows_plain_csv(
        self, base: TableVersion, affected_parts: Collection[str], df: DataFrame
    ) -> bool:
        """Return whether a CSV merge is large enough to compress, as every version stays on disk."""
        if self.file_format != "csv":
            return False
        folder = Folder(self.spark, self.path)
        size_bytes = measure_size_bytes(df) + sum(
            folder.size(base.folders[name]) for name in affected_parts
        )
        return size_bytes > int(self.spark.conf.get(PLAIN_CSV_BYTES_KEY, str(32 << 20)))

    def _records(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_versions")

    def _load(
        self,
        version: TableVersion,
        part_names: Collection[str],
        schema: StructType,
        **options,
    ) -> DataFrame:
        if not part_names:
            return self.spark.createDataFrame([], schema).filter("false")
        options |= _READ_OPTIONS[self.file_format] | {
            "multiLine": version.has_line_breaks
        }
        paths = [f"{self.path}/{version.folders[name]}" for name in part_names]
        return self.spark.read.load(paths, self.file_format, schema, **options)

    def _part_of_row(self, version: TableVersion) -> Column:
        partition = (
            F.lit(_DEFAULT_PARTITION)
            if self.partition is None
            else self.partition.cast("string")
        )
        if self.zone_bytes is None:
            return partition
        return part_name(partition, F.col(self.key[0]), version.cuts)

    def _finer_cuts(
        self, base: TableVersion, affected_parts: Collection[str]
    ) -> tuple[int, ...]:
        """Return the zone boundaries, with split points added for oversized parts.

        Each zone's largest oversized affected part is split into ranges of about half `zone_bytes`.
        """
        if self.zone_bytes is None:
            return base.cuts
        folder = Folder(self.spark, self.path)
        sizes = sorted(
            (folder.size(base.folders[name]), name) for name in affected_parts
        )
        oversized = {
            Part.named(name).low: (name, size)
            for size, name in sizes
            if size > self.zone_bytes
        }
        if not oversized:
            return base.cuts
        part_names, sizes = zip(*oversized.values())
        split_count = math.ceil(2 * sum(sizes) / self.zone_bytes)
        probabilities = [n / split_count for n in range(1, split_count)]
        quantiles = self.read(part_names, base).approxQuantile(
            self.key[0], probabilities, 0.1 / split_count
        )
        return tuple(
            sorted(
                {*base.cuts, *(int(bound) for bound in quantiles if abs(bound) < 2**63)}
            )
        )

    def _widened(self, stored_schema: StructType) -> StructType:
        """Evolve the stored schema with any new table columns, keeping lineage columns last."""
        new_fields = [
            column for column in self.schema if column.name not in stored_schema.names
        ]
        if not new_fields:
            return stored_schema
        return StructType(
            sorted(
                [*stored_schema, *new_fields], key=lambda c: c.name in LINEAGE_COLUMNS
            )
        )

    def _distributed(self, df: DataFrame, part_count: int) -> DataFrame:
        if self.key and self.file_format == "csv":
            return df.repartitionByRange(*self.key)
        if self.key and self._is_split:
            # Rebalancing splits large parts and coalesces small ones. When there are fewer parts
            # than cores, each part is also salted so that the write uses all cores.
            cores = self.spark.sparkContext.defaultParallelism
            salt_buckets = math.ceil(cores / part_count) if part_count else 1
            df = df.withColumn(
                "_lane", F.expr(f"pmod(hash({self.key[0]}), {salt_buckets})")
            )
            return df.hint("rebalance", _PARTITION_COLUMN, "_lane").drop("_lane")
        return df

    def _save(self, df: DataFrame, version_folder: str, is_gzipped: bool) -> bool:
        """Write one version's data files and return whether they contain multiline CSV values."""
        string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
        observation = (
            Observation() if self.file_format == "csv" and string_columns else None
        )
        if observation:
            text = F.concat_ws("", *string_columns)
            has_line_break = text.contains("\n") | text.contains("\r")
            df = df.observe(observation, F.count_if(has_line_break).alias("rows"))
        partition_columns = self._by_part
        if partition_columns or self.key:
            df = df.sortWithinPartitions(*partition_columns, *self.key)
        options = _WRITE_OPTIONS[self.file_format] | (
            _GZIP_OPTIONS if is_gzipped else {}
        )
        df.write.save(
            f"{self.path}/{version_folder}",
            self.file_format,
            partitionBy=partition_columns,
            **options,
        )
        return bool(observation and observation.get["rows"])

    def _commit(
        self,
        base: TableVersion,
        df: DataFrame,
        replaced: Collection[str] | None,
        part_count: int = 0,
    ) -> TableVersion:
        """Commit `df`, overwriting the `replaced` parts or, if None, the partitions present in `df`."""
        df = self._with_part(_conform_to_schema(df, self._widened(base.schema)), base)
        return self._commit_laid_out(base, self._distributed(df, part_count), replaced)

    def _commit_laid_out(
        self, base: TableVersion, df: DataFrame, replaced: Collection[str] | None
    ) -> TableVersion:
        """Commit a DataFrame that already has its final columns and partitioning (see `_commit`)."""
        if base.folders and base.time_zone != self.time_zone:
            raise ValueError(
                f"{self.path} has the days of {base.time_zone}, not {self.time_zone}"
            )
        schema = self._widened(base.schema)
        version_folder = f"version={base.number + 1}-{uuid.uuid4().hex[:8]}"
        has_line_breaks = self._save(df, version_folder, base.is_gzipped)
        new_folders = (
            self._folders_in(version_folder)
            if self._is_split
            else {_DEFAULT_PARTITION: version_folder}
        )
        if replaced is None:
            replaced = find_overlapping_parts(
                base.folders, {Part.named(part).partition for part in new_folders}
            )
        if base.number and not (new_folders or replaced):
            return base
        retained_folders = {
            part: base.folders[part] for part in base.folders.keys() - replaced
        }
        folders = dict(
            sorted(
                (retained_folders | new_folders).items(),
                key=lambda item: Part.named(item[0]),
            )
        )
        has_line_breaks |= base.has_line_breaks and bool(retained_folders)
        layout = {"time_zone": self.time_zone, "has_line_breaks": has_line_breaks}
        return self._publish(replace(base, schema=schema, folders=folders, **layout))

    def _folders_in(self, version_folder: str) -> dict[str, str]:
        folders = Folder(self.spark, f"{self.path}/{version_folder}").names(
            f"{_PARTITION_COLUMN}=*"
        )
        return {
            folder.removeprefix(f"{_PARTITION_COLUMN}="): f"{version_folder}/{folder}"
            for folder in folders
        }

    def _publish(self, pending_version: TableVersion) -> TableVersion:
        version = replace(pending_version, number=pending_version.number + 1)
        manifest = vars(version) | {"schema": version.schema.jsonValue()}
        self._records().publish(numbered_filename(version.number), json.dumps(manifest))
        return version


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema` exactly, filling missing columns with nulls."""
    source_dtypes = dict(df.dtypes)
    target_dtypes = [(column.name, column.dataType.simpleString()) for column in schema]
    if df.dtypes == target_dtypes:
        return df
    return df.selectExpr(
        *[
            f"CAST({name if name in source_dtypes else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in target_dtypes
        ]
    )
