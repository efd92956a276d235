"""Read and write a corpus as one Huffman-coded stream of token ids, in ascending `doc_id` order.

A stream is a directory of three Parquet tables, so Spark's committers can write it to any file
system:

- `segments`: batches of whole documents. Each row has its `file`, the `offset` of its first token
  in that file, its `doc_ids` and `doc_tokens`, the encoded `payload`, and `checkpoints`: the bit
  offset of each block of `block_ids` ids. Files and rows are in stream order.
- `files`: the number of `tokens` in each `file`, used to compute file offsets within the stream.
- `code`: the code length in `bits` of each `id`, based on corpus-wide frequencies. It is written
  last, so its presence marks the stream as complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmesh.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten,
)
from hourmesh.llm.corpus import stage_to_parquet, estimate_num_partitions
from hourmesh.llm.huffman import HuffmanCode, compute_code_lengths
from hourmesh.llm.tasks import (
    BATCH_BYTES,
    Columns,
    split_batches_by_size,
    map_partitions,
)
from hourmesh.llm.tokens import TextEncoder, tokenize

SEGMENTS_SCHEMA = (
    "file int, offset long, min_doc_id long, max_doc_id long, doc_ids array<long>, "
    "doc_tokens array<long>, block_ids int, checkpoints array<long>, payload binary"
)
FILES_SCHEMA = "file int, tokens long"
CODEBOOK_SCHEMA = "id int, bits int"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
SEGMENT_BYTES = 1 << 20
# Segment rows are large, so check the page size after every row. By default Parquet buffers 100.
_WRITE_OPTIONS = {
    "compression": "snappy",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_stream(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    max_bits: int = 18,
    block_ids: int = 256,
) -> None:
    """Tokenize all documents, append `eos_id` to each, and write a new stream to `path`.

    A null or empty text produces only `eos_id`. Every row is written: null `doc_id`s sort first,
    and ties are broken by a hash of the tokens. Empty input produces an empty stream. The number
    of files scales with the corpus, and rows of a skewed `doc_id` are spread across several files.
    """
    spark = docs.sparkSession
    encoder = TextEncoder.from_file(tokenizer_path)
    id_type = encoder.id_type
    tokens = stage_to_parquet(tokenize(docs, encoder, eos_id).drop("start"), "tokens")
    counts = _count_token_ids(tokens, id_type, encoder.id_count)
    code_lengths = compute_code_lengths(counts, max_bits)
    total_tokens = int(counts.sum())
    num_files = min(
        estimate_num_partitions(spark, total_tokens * np.dtype(id_type).itemsize),
        total_tokens // block_ids + 1,
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        codec = HuffmanCode(code_lengths)
        tokens_written = 0
        for batch in split_batches_by_size(batches, "ids", SEGMENT_BYTES):
            ids, _ = flatten(batch["ids"], id_type)
            payload, checkpoints = codec.encode(ids, block_ids)
            yield {
                "file": batch["file"][:1],
                "offset": [tokens_written],
                "min_doc_id": [pc.min(batch["doc_id"])],
                "max_doc_id": [pc.max(batch["doc_id"])],
                "doc_ids": to_list_array(batch["doc_id"], [0, len(batch)]),
                "doc_tokens": to_list_array(batch["doc_tokens"], [0, len(batch)]),
                "block_ids": [block_ids],
                "checkpoints": [checkpoints],
                "payload": [payload],
            }
            tokens_written += len(ids)

    segments = map_partitions(
        _partition_in_stream_order(tokens, num_files), encode_partition, SEGMENTS_SCHEMA
    )
    segments.write.options(**_WRITE_OPTIONS).parquet(f"{path}/segments")
    token_count = F.expr(
        "sum(aggregate(doc_tokens, 0L, (total, n) -> total + n)) AS tokens"
    )
    _read_segments(spark, path).groupBy("file").agg(token_count).write.parquet(
        f"{path}/files"
    )
    used_ids = np.flatnonzero(code_lengths)
    codebook = spark.createDataFrame(
        pa.table({"id": used_ids, "bits": code_lengths[used_ids]}), CODEBOOK_SCHEMA
    )
    codebook.coalesce(1).write.parquet(f"{path}/code")


def read_token_stream(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `start` in the stream, `n_tokens`, and `ids` (32-bit little-endian).

    If an inclusive `doc_id_range` is given, only the blocks containing those documents are decoded.
    """
    codebook = spark.read.schema(CODEBOOK_SCHEMA).parquet(f"{path}/code").toArrow()
    code_lengths = np.bincount(
        codebook["id"].to_numpy(), codebook["bits"].to_numpy()
    ).astype(np.uint8)
    file_offsets = _read_file_offsets(spark, path)
    segments = _read_segments(spark, path)
    if doc_id_range:
        segments = segments.filter(
            f"max_doc_id >= {doc_id_range[0]} AND min_doc_id <= {doc_id_range[1]}"
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        codec = HuffmanCode(code_lengths)
        for batch in batches:
            for segment in batch.to_struct_array():
                stream_offset = (
                    file_offsets[segment["file"].as_py()] + segment["offset"].as_py()
                )
                yield _decode_segment(codec, segment, stream_offset, doc_id_range)

    return map_partitions(segments, decode_partition, DOCUMENTS_SCHEMA)


def _partition_in_stream_order(tokens: DataFrame, num_files: int) -> DataFrame:
    """Range-partition and sort the rows, with one partition per `file`.

    The source partition id is a tiebreaker, so duplicate rows can be spread across files.
    """
    return (
        tokens.withColumns(
            {"content": F.xxhash64("ids"), "read_in": F.spark_partition_id()}
        )
        .repartitionByRange(num_files, "doc_id", "content", "read_in")
        .sortWithinPartitions("doc_id", "content")
        .select("doc_id", "doc_tokens", "ids", F.spark_partition_id().alias("file"))
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _read_file_offsets(spark: SparkSession, path: str) -> dict[int, int]:
    sizes = (
        spark.read.schema(FILES_SCHEMA)
        .parquet(f"{path}/files")
        .toArrow()
        .sort_by("file")
    )
    return dict(
        zip(
            sizes["file"].to_pylist(),
            sizes_to_offsets(sizes["tokens"].to_numpy()).tolist(),
        )
    )


def _decode_segment(
    codec: HuffmanCode,
    segment: pa.StructScalar,
    stream_offset: int,
    doc_id_range: tuple[int, int] | None,
) -> Columns:
    doc_ids = segment["doc_ids"].values
    start, end = 0, len(doc_ids)
    if doc_id_range:
        non_null_ids = doc_ids.drop_null().to_numpy()
        start = doc_ids.null_count + np.searchsorted(non_null_ids, doc_id_range[0])
        end = max(
            start,
            doc_ids.null_count
            + np.searchsorted(non_null_ids, doc_id_range[1], "right"),
        )
    offsets = sizes_to_offsets(segment["doc_tokens"].values.to_numpy())[start : end + 1]
    block_ids = segment["block_ids"].as_py()
    blocks = slice(offsets[0] // block_ids, -(-offsets[-1] // block_ids))
    checkpoints = segment["checkpoints"].values.to_numpy()[blocks]
    ids = codec.decode(segment["payload"].as_py(), checkpoints, block_ids)
    return {
        "doc_id": doc_ids[start:end],
        "start": stream_offset + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "ids": to_binary_array(ids.ravel(), offsets - blocks.start * block_ids),
    }


def _count_token_ids(tokens: DataFrame, id_type: type, vocab_size: int) -> np.ndarray:
    """Count occurrences of each token id. Each task pre-aggregates to at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, dtype=np.int64)
        for batch in split_batches_by_size(batches, "ids", BATCH_BYTES):
            counts += np.bincount(
                flatten(batch["ids"], id_type)[0], minlength=vocab_size
            )
        yield {"id": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_partitions(
        tokens.select("ids"), count_partition, "id long, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, dtype=np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts
