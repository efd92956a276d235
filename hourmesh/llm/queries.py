"""Queries that run each corpus operator on the full `documents` table with production settings.

Texts and token ids are returned as digests, so that results are small enough to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmesh.llm.bpe import encode_documents
from hourmesh.llm.chunk_dedup import find_exact_duplicates
from hourmesh.llm.corpus import read_documents, read_labels
from hourmesh.llm.near_duplicates import find_near_duplicates
from hourmesh.llm.packing import pack_documents
from hourmesh.llm.pii import find_personal_data, train_pii_tagger
from hourmesh.llm.pii_examples import generate_synthetic_examples
from hourmesh.llm.pii_patterns import PATTERN_KINDS
from hourmesh.llm.quality import (
    READABLE,
    grade_documents,
    ratings_from_labels,
    train_quality_model,
)
from hourmesh.llm.repeats import remove_duplicate_substrings
from hourmesh.llm.token_files import read_token_stream, write_token_stream
from hourmesh.llm.tokens import resolve_tokenizer_path
from hourmesh.llm.toxicity import score_toxicity, train_toxicity_model
from hourmesh.session import new_scratch_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.7


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in cost-balanced sequences of 2,048 tokens."""
    pieces = pack_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        EOS_TOKEN_ID,
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def huffman_token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Huffman-coded token stream and read back each document's offset and checksum."""
    path = new_scratch_path(spark, "token-stream")
    write_token_stream(
        read_documents(spark, data_dir),
        path,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        EOS_TOKEN_ID,
    )
    stream = read_token_stream(spark, path)
    return stream.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode documents with the BPE automaton and return digests of the ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return encode_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings duplicated in the corpus."""
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("span_starts").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being readable, and `kept` flag."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(docs, ratings_from_labels(read_labels(spark, data_dir)))
    grades = grade_documents(docs, model, READABLE)
    return grades.withColumn("kept", F.col("tail_probability") >= 0.5)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts and digest, and all spans as `kind:start:end`."""
    docs = read_documents(spark, data_dir)
    detections = find_personal_data(
        docs, train_pii_tagger(generate_synthetic_examples(docs))
    )
    by_kind = {
        k: F.expr(f"filter(pattern_spans, s -> s.kind = '{k}')") for k in PATTERN_KINDS
    }
    matched = F.concat(*by_kind.values())

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(spans).cast("bigint").alias(f"n_{kind}")
            for kind, spans in by_kind.items()
        ),
        F.sha2(format_spans(matched), 256).alias("base_sha256"),
        format_spans(F.concat(matched, F.sort_array("added_spans"))).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count at a Jaccard threshold of 0.8 on word 5-grams."""
    return find_near_duplicates(read_documents(spark, data_dir)).drop("text_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, with a third of the ids held out."""
    docs = read_documents(spark, data_dir)
    held_out = F.expr("crc32(CAST(doc_id AS string)) % 3 <=> 1")
    model = train_toxicity_model(docs, read_labels(spark, data_dir).filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join("terms", " ").alias("terms"),
        F.to_json("evidence").alias("evidence"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_key")
