"""Exact Jaccard similarity links within candidate groups of any size.

Each group is partitioned into blocks of bounded size. Every pair of blocks is compared in a task,
which emits each node's link count and a spanning forest instead of the individual pairs.

The *core* of a large group consists of the nodes close to its medoid. These are known to be linked,
so only pairs that involve a non-core (*rim*) node need to be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmesh.llm import arrays
from hourmesh.llm.shingles import jaccard_matrix, shingle_sets
from hourmesh.llm.tasks import (
    BATCH_BYTES,
    Columns,
    split_batches_by_size,
    map_partitions,
    map_texts,
    align_batches_to_groups,
)
from hourmesh.operators.joins import join_dimension
from hourmesh.session import materialize


@dataclass(frozen=True)
class Linker:
    """Links the members of each candidate group by exact Jaccard similarity.

    With `count_links`, the core radius is half the maximum distance, so the triangle inequality
    guarantees that all core pairs are linked. Otherwise the core is every node linked to the medoid.
    """

    shingle_words: int
    threshold: float
    count_links: bool
    block_docs: int

    def links(self, members: DataFrame) -> DataFrame:
        """Return rows of a `node`, a node connected to it (`tied_to`) and a partial `links` count.

        Each member has a `node`, a group id (`hood`), a `text` and a duplicate count (`copies`).
        """
        load = F.greatest(
            F.lit(1 / self.block_docs), F.octet_length("text") / BATCH_BYTES
        )
        members = members.withColumn("load", F.least(load, F.lit(1)))
        members = join_dimension(members, self._cores(members), ["node"]).fillna(
            {"in_core": False}
        )
        layouts = members.groupBy("hood").agg(
            F.expr("ceil(sum(if(in_core, 0, load))) AS rim_blocks"),
            F.expr("ceil(sum(if(in_core, load, 0))) AS core_blocks"),
            F.expr("sum(if(in_core, copies, 0)) AS core_copies"),
            F.expr("min(if(in_core, node, NULL)) AS core_root"),
        )
        members = join_dimension(members, materialize(layouts), ["hood"])

        local_block_expr = "pmod(hash(node), if(in_core, core_blocks, rim_blocks))"
        block_expr = f"if(in_core, rim_blocks, 0) + {local_block_expr} AS block"
        other_block_expr = "explode(sequence(0, rim_blocks - 1 + if(in_core, 0, core_blocks))) AS other"
        pair_key = F.xxhash64(
            "hood", F.least("block", "other"), F.greatest("block", "other")
        )
        block_pairs = (
            members.filter("rim_blocks > 0")
            .selectExpr("hood", "node", "copies", "text", block_expr, other_block_expr)
            .withColumn("meeting", pair_key)
        )
        block_links = _apply_by_group(
            block_pairs, "meeting", self._compare, "node long, tied_to long, links long"
        )
        core_links = members.filter("in_core").selectExpr(
            "node", "core_root", "core_copies - copies"
        )
        return block_links.union(core_links)

    def _cores(self, members: DataFrame) -> DataFrame:
        """Return the `in_core` nodes, choosing each large group's medoid from one sample block."""
        block_counts = members.groupBy("hood").agg(
            F.ceil(F.sum("load")).alias("blocks")
        )
        large_groups = materialize(block_counts.filter("blocks > 1"))
        sample = join_dimension(
            members, large_groups, ["hood"], "inner", "pmod(hash(node), blocks) = 0"
        )
        medoids = materialize(
            _apply_by_group(
                sample, "hood", self._pick_centres, "hood long, centre string"
            )
        )
        with_medoids = join_dimension(members, medoids, ["hood"], "inner")
        core_flags = map_texts(
            with_medoids, self._measure, "in_core boolean", keep=["node"]
        )
        return materialize(core_flags.filter("in_core"))

    def _pick_centres(self, batch: pa.RecordBatch) -> Columns:
        shingles, offsets = shingle_sets(batch["text"], self.shingle_words)
        medoid_rows = [
            start
            + jaccard_matrix(shingles, offsets[start : end + 1]).sum(axis=1).argmax()
            for start, end in pairwise(
                arrays.find_run_offsets(batch["hood"].to_numpy())
            )
        ]
        return {
            "hood": batch["hood"].take(medoid_rows),
            "centre": batch["text"].take(medoid_rows),
        }

    def _measure(self, batch: pa.RecordBatch) -> Columns:
        medoids = batch["centre"].dictionary_encode()
        all_texts = pa.concat_arrays([batch["text"], medoids.dictionary])
        shingles, offsets = shingle_sets(all_texts, self.shingle_words)
        sets = np.split(shingles, offsets[1:-1])
        similarities = []
        for doc_set, medoid_idx in zip(sets, medoids.indices.to_numpy() + len(batch)):
            overlap = len(np.intersect1d(doc_set, sets[medoid_idx], assume_unique=True))
            similarities.append(
                overlap / (len(doc_set) + len(sets[medoid_idx]) - overlap)
            )
        core_threshold = (
            (1 + self.threshold) / 2 if self.count_links else self.threshold
        )
        return {"in_core": np.array(similarities) > core_threshold}

    def _compare(self, batch: pa.RecordBatch) -> Columns:
        columns = "meeting", "hood", "block", "other", "node", "copies"
        pair_key, group_id, block, other_block, node, copies = (
            batch[name].to_numpy() for name in columns
        )
        shingles, offsets = shingle_sets(batch["text"], self.shingle_words)
        linked_to = np.empty_like(node)
        link_counts = np.empty_like(copies)
        for start, end in pairwise(arrays.find_run_offsets(pair_key, group_id)):
            rows = slice(start, end)
            is_link = (
                jaccard_matrix(shingles, offsets[start : end + 1]) >= self.threshold
            )
            is_link &= other_block[rows, None] == block[rows]
            link_counts[rows] = is_link @ copies[rows]
            linked_to[rows] = node[rows][
                arrays.connected_components(end - start, *np.nonzero(is_link))
            ]
        return {"node": node, "tied_to": linked_to, "links": link_counts}


def _apply_by_group(
    members: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to batches of complete `key` groups, each sorted by `hood` and `node`."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(
            func,
            align_batches_to_groups(
                split_batches_by_size(batches, "text", BATCH_BYTES), key
            ),
        )

    grouped = members.repartition(key).sortWithinPartitions(key, "hood", "node")
    return map_partitions(grouped, process_partition, schema)
