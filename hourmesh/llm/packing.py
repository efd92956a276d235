"""Packing documents into training sequences of equal length and similar cost.

With attention masked per document, a sequence of one long document costs more than a sequence of
many short ones, and a training step waits for its most expensive sequence. Pieces are therefore
placed longest first, each in the lowest-cost sequence with enough remaining capacity.

This greedy algorithm is sequential, so pieces are hash-partitioned into pools of a few thousand
sequences, and each pool is packed independently. A pool allocates only as many sequences as its
tokens need, which leaves less than one sequence of padding per pool.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmesh.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten,
    find_run_offsets,
)
from hourmesh.llm.corpus import estimate_num_partitions, select_texts
from hourmesh.llm.tasks import Columns, map_partitions, align_batches_to_groups
from hourmesh.llm.tokens import TextEncoder, tokenize

POOL_BYTES = 8 << 20
PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, ids binary"
)


@dataclass(frozen=True)
class AttentionCost:
    """The cost of training on a piece, in units of one token's pass through the dense layers.

    A transformer layer of width `d` takes 24 d^2 operations per token and 4 d per pair of
    tokens. The default is their ratio for a width of 1024.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def of(self, length):
        return self.linear * length + self.quadratic * length * length


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    Each document is tokenized and terminated with `eos_token_id`, so a null or empty text yields
    only that token. A piece holds `length` of the document's `doc_tokens` tokens from `start`,
    stored in `ids` as little-endian 32-bit integers, and is placed at `offset` in sequence
    `sequence_id`. Sequences have no gaps. Every row is packed, including duplicates and null ids.
    Empty input produces no pieces.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = TextEncoder.from_file(tokenizer_path)
    id_type = encoder.id_type
    text_bytes = (
        select_texts(docs).agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    )
    num_pools = text_bytes // pool_bytes + 1
    num_partitions = min(
        num_pools, estimate_num_partitions(docs.sparkSession, text_bytes)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in align_batches_to_groups(batches, "pool"):
            pool_offsets = find_run_offsets(batch["pool"].to_numpy())
            for start, end in zip(pool_offsets, pool_offsets[1:]):
                yield _pack_pool(batch[start:end], id_type, capacity, cost, num_pools)

    # Salting with the partition id spreads duplicate ids across pools and is stable on task retry.
    pieces = (
        tokenize(docs, encoder, eos_token_id, piece_tokens=capacity)
        .withColumn(
            "pool",
            F.expr(f"pmod(xxhash64(doc_id, start, spark_partition_id()), {num_pools})"),
        )
        .repartitionById(num_partitions, F.expr("int(pool)"))
        .sortWithinPartitions("pool", "doc_id", "start", "doc_tokens", "ids")
    )
    return map_partitions(pieces, pack_partition, PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence: `ids`, `lengths` for attention masking, and `cost`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("cost").alias("cost"))
        .select(
            "sequence_id",
            F.expr(
                "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids"
            ),
            F.col("parts.length").alias("lengths"),
            "cost",
        )
    )


def place_pieces(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> list[tuple]:
    """Assign pieces to sequences as (piece, offset in piece, length, sequence, offset) tuples.

    If a piece fits nowhere, it fills the sequence with the most free space and the remainder is
    requeued. Ties are broken by the lowest piece index and the lowest sequence index.
    """
    queue = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapq.heapify(queue)
    by_cost = [(0.0, sequence, 0) for sequence in range(-(-sum(lengths) // capacity))]
    too_full: list[tuple[int, int, float]] = []
    placements = []
    while queue:
        negative_length, piece, piece_offset = heapq.heappop(queue)
        length = -negative_length
        while too_full and too_full[0][0] + length <= capacity:
            heapq.heappush(by_cost, heapq.heappop(too_full)[::-1])
        while by_cost and by_cost[0][2] + length > capacity:
            heapq.heappush(too_full, heapq.heappop(by_cost)[::-1])
        seq_cost, sequence, used = (
            heapq.heappop(by_cost) if by_cost else heapq.heappop(too_full)[::-1]
        )
        num_placed = min(length, capacity - used)
        placements.append((piece, piece_offset, num_placed, sequence, used))
        if num_placed < length:
            heapq.heappush(
                queue, (num_placed - length, piece, piece_offset + num_placed)
            )
        if used + num_placed < capacity:
            heapq.heappush(
                by_cost, (seq_cost + cost.of(num_placed), sequence, used + num_placed)
            )
    return placements


def _pack_pool(
    pool: pa.RecordBatch,
    id_type: type,
    capacity: int,
    cost: AttentionCost,
    num_pools: int,
) -> Columns:
    ids, id_offsets = flatten(pool["ids"], id_type)
    # Sorted by piece, the placements cover the token ids contiguously, so ids need no reordering.
    placements = sorted(place_pieces(np.diff(id_offsets).tolist(), capacity, cost))
    piece, piece_offset, length, sequence, offset = np.array(placements).T.copy()
    return {
        "doc_id": pool["doc_id"].take(piece),
        "start": pool["start"].to_numpy()[piece] + piece_offset,
        "length": length,
        "doc_tokens": pool["doc_tokens"].take(piece),
        "sequence_id": sequence * num_pools + pool["pool"][0].as_py(),
        "offset": offset,
        "cost": cost.of(length),
        "ids": to_binary_array(ids.astype("<u4"), sizes_to_offsets(length)),
    }
