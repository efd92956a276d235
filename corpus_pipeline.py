"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. `sf_dir` is
the directory containing `documents.parquet` and `labels.parquet`. To run it and save the output:

    spark-submit corpus_pipeline.py /path/to/tables /path/to/pieces

With `--stages FOLDER`, an interrupted run resumes after the last completed stage.

Every stage except the last preserves its input columns, regardless of their names or types.
Texts are never truncated, null text is treated as empty, and empty input yields empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmesh.llm.chunk_dedup import drop_exact_duplicates
from hourmesh.llm.corpus import read_documents, read_labels, stage_if_missing
from hourmesh.llm.near_duplicates import drop_near_duplicates
from hourmesh.llm.packing import pack_documents
from hourmesh.llm.pii import redact_personal_data, train_pii_tagger
from hourmesh.llm.pii_examples import generate_synthetic_examples
from hourmesh.llm.quality import (
    READABLE,
    ratings_from_labels,
    select_by_quality,
    train_quality_model,
)
from hourmesh.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILENAME
from hourmesh.llm.tokens import resolve_tokenizer_path
from hourmesh.session import build_session, new_scratch_path
from hourmesh.storage.files import Folder


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. If there are no labels, keep all documents."""
    model = train_quality_model(docs, ratings_from_labels(read_labels(spark, sf_dir)))
    return select_by_quality(docs, model, READABLE)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and keeping the lowest ID.

    Null IDs sort last, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Null IDs sort last, and identical rows are reduced to one. Blank texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`. Null text stays null."""
    redacted = redact_personal_data(
        docs, train_pii_tagger(generate_synthetic_examples(docs))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into 2,048-token sequences.

    Every row is packed; empty text produces only the EOS token.
    """
    chunks = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", keep_readable),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_duplicate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, stages_dir: str | None = None) -> DataFrame:
    """Run the pipeline and return the packed chunks, checkpointing each stage to Parquet.

    Checkpoints go to `stages_dir`, which defaults to a new shared scratch directory. Stages already
    completed there are skipped, so use a new directory when the input tables change.
    """
    checkpoint_dir = Folder(spark, stages_dir or new_scratch_path(spark, "pipeline"))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_path = stage_if_missing(
            checkpoint_dir,
            name,
            sf_dir.rstrip("/"),
            partial(stage, spark, docs, sf_dir),
        )
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and pack a corpus.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--stages", help="shared folder that keeps finished stages for a restart"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.stages).write.parquet(
        arguments.output
    )
