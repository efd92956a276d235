"""Helpers for running NumPy and Arrow code on size-limited batches inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourmesh.session import new_scratch_path
from hourmesh.storage.files import Folder

Columns = Mapping[str, Any]

# Vectorized code needs tens of bytes of working memory per byte of text.
BATCH_BYTES = 2 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "hourmesh-tasks.zip"


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches.

    `func` may yield any number of output batches, each a mapping from column name to array.
    """
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    keep: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to batches of about `batch_bytes` of `text`. A single text is never split.

    Columns in `keep` are passed through ahead of the output columns, which requires `func` to
    return one row per input row.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches, "text", batch_bytes):
            yield {**{name: batch[name] for name in keep}, **func(batch)}

    fields = [df.schema[name] for name in keep] + StructType.fromDDL(schema).fields
    return map_partitions(df, process_partition, StructType(fields))


def transform_documents(
    docs: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Apply a schema-preserving filter or transform to size-limited batches, without a shuffle."""
    _prepare_session(docs.sparkSession)
    # Temporarily alias all columns except `text`: mapInArrow fails on names that need quoting.
    aliases = [
        "text" if name.lower() == "text" else f"c{i}"
        for i, name in enumerate(docs.columns)
    ]
    aliased_docs = docs.toDF(*aliases)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, split_batches_by_size(batches, "text", BATCH_BYTES))

    return aliased_docs.mapInArrow(process_partition, aliased_docs.schema).toDF(
        *docs.columns
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most `target_size` bytes or elements of `column`, plus one row."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_func(values).fill_null(0).to_numpy().astype(np.int64)
        starts = np.unique(
            (np.cumsum(sizes) - sizes) // target_size, return_index=True
        )[1]
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
            # Arrow's allocator would otherwise hold on to the buffers of earlier batches.
            pa.default_memory_pool().release_unused()


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric key so that no group is split across batches.

    Unlike a grouped map, this lets one call process thousands of small groups. The caller must
    ensure that group sizes are bounded.
    """
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (
            pending_batches and pending_batches[0][key][0].as_py() != keys[0]
        ):
            yield pa.concat_batches(
                [*pending_batches, batch.slice(0, last_group_start)]
            )
            pending_batches = []
        pending_batches.append(batch.slice(last_group_start))
    if pending_batches:
        yield pa.concat_batches(pending_batches)


def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship the package to executors."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    if package_dir.is_dir() and not any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        scratch_dir = new_scratch_path(spark, "code")
        Folder(spark, scratch_dir).publish(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{scratch_dir}/{_ARCHIVE_NAME}")
