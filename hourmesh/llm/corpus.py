"""Corpus table readers and DataFrame helpers shared across operators."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmesh.operators.joins import join_dimension
from hourmesh.session import materialize, new_scratch_path
from hourmesh.storage.files import Folder

TASK_BYTES = 512 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `quality` and `toxic` labels (0, 1 or null), which cover a subset of documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` and any extra columns, replacing null texts with empty strings."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text, *extra_cols
    )


def text_key() -> Column:
    """Return a text hash that distinguishes rows with a null or duplicate `doc_id`."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")


def row_key(text_hash: Column | str = "text_key") -> Column:
    """Return a null-safe join key built from a row's id and text hash."""
    doc_id = F.col("doc_id").cast("bigint")
    parts = F.coalesce(doc_id, F.lit(0)), F.xxhash64(doc_id.isNull(), text_hash)
    return F.array(*parts).alias("row_key")


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop documents whose verdict is not `kept`, preserving all columns.

    Verdicts are matched on `doc_id` and `text_key`, and rows without a verdict are retained. Of
    duplicate rows that share both keys, at most one is retained.
    """
    rejected_keys = materialize(
        verdicts.groupBy(row_key())
        .agg(F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay"))
        .filter("NOT all_stay")
        .drop("all_stay")
    )
    joined = join_dimension(
        docs.select(F.struct("*").alias("row"), row_key(text_key())),
        rejected_keys,
        ["row_key"],
    )
    retained = joined.filter("one_stays IS NULL")
    if not rejected_keys.filter("one_stays").isEmpty():
        retained = retained.unionByName(
            joined.filter("one_stays").dropDuplicates(["row_key"])
        )
    return retained.select("row.*")


def sample_by_id(df: DataFrame, size: int) -> DataFrame:
    """Return up to `size` rows with the smallest `doc_id` hashes, in hash order.

    A pre-filter keeps about twice as many, so the final sort does not grow with partition count.
    """
    unit_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(unit_hash < fraction).orderBy(unit_hash, *df.columns).limit(size)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample up to `size` labelled documents by hash, returning `doc_id`, `label` and `text`.

    Null ids and labels are excluded. If an id has multiple labels or texts, the maximum is used.
    """
    texts = select_texts(docs)
    labelled = (
        labels.select(
            F.col("doc_id").cast("bigint"), F.col(label_col).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    examples = texts.join(
        F.broadcast(sample_by_id(materialize(labelled), size)), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def stage_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write a large DataFrame to shared scratch storage as compressed Parquet and read it back."""
    return _write(df, new_scratch_path(df.sparkSession, label))


def stage_if_missing(
    folder: Folder, name: str, source: str, compute: Callable[[], DataFrame]
) -> str:
    """Stage the result of `compute` as Parquet unless a previous run did, and return its path.

    Each attempt writes to a new location, then publishes a `<name>.json` manifest with the table
    name and row count. Raises ValueError if the existing table came from a different `source`.
    """
    manifest_name = f"{name}.json"
    if not folder.exists(manifest_name):
        table = f"{name}-{uuid.uuid4().hex}"
        row_count = _write(compute(), f"{folder.path}/{table}").count()
        folder.publish(
            manifest_name,
            json.dumps({"source": source, "table": table, "rows": row_count}),
        )
    manifest = json.loads(folder.read(manifest_name))
    if manifest["source"] != source:
        raise ValueError(
            f"{folder.path} holds the results of {manifest['source']}, not of {source}"
        )
    return f"{folder.path}/{manifest['table']}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, size_bytes: int) -> int:
    """Return the shuffle partition count, increased if partitions would exceed `TASK_BYTES`."""
    return max(get_shuffle_partitions(spark), math.ceil(size_bytes / TASK_BYTES))


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.option("parquet.block.size", 32 << 20).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
