"""Candidate search for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a sketch of sampled tokens. A *run* starts with all sets in one bucket. A
bucket's path hash selects a sketch position, and its sets are split by their token at that
position, so a pair stays together with probability equal to its similarity. Splitting recurses
until a bucket is small enough for brute-force comparison.

A set that needs many splits may fall below the target recall. Its initial buckets are then split
again, with all their members, along additional paths (*branches*, or forks) until it meets the
target. A bucket is shuffled once for all its pending branches, which its task runs sequentially.

Splitting barely shrinks a bucket of near duplicates. If two sampled members indicate that a bucket
is dense, all members are compared with one of them, the pivot. Sets close to the pivot are removed
from the bucket, and every set that could be close to one of those is also linked to the pivot, so
no pair is lost.

The search only links sets into candidate groups and never enumerates all pairs. A set's `home` is
its component label: the smallest node that earlier runs linked it to. Links between sets with the
same label are not emitted again.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmesh.llm import arrays
from hourmesh.llm.corpus import stage_to_parquet
from hourmesh.llm.tasks import (
    BATCH_BYTES,
    Columns,
    split_batches_by_size,
    map_partitions,
    align_batches_to_groups,
)
from hourmesh.operators.joins import join_dimension
from hourmesh.operators.merge import union_by_name
from hourmesh.session import materialize

SKETCH_TOKENS = 128
# Splits applied before the first shuffle. Two 16-bit tokens separate billions of unrelated sets.
FIRST_DEPTH = 2
# Share of the false-negative budget for pairs with no common initial bucket, which no branch finds.
_FIRST_LOSS = 0.75
# Branch count multipliers. Recall is estimated from past branches, so it is rechecked after growth.
_GROWTHS = (2, 4, 8, 16)
_OUTCOMES_SCHEMA = (
    "node long, tied_to long, bucket long, reached array<long>, "
    "next_bucket long, due long, draw long, sketch binary, home long"
)
_SHORT_PATHS_SCHEMA = "node long, forks long, due long"


@dataclass(frozen=True)
class ChosenPathSearch:
    """Finds pairs at `threshold` with probability `recall`, which rises for more similar pairs.

    Buckets of up to `task_sets` sets are split recursively within one task. Larger buckets are
    distributed across tasks and split one level per shuffle, using the same paths and pivots.
    """

    threshold: float = 0.8
    recall: float = 0.999
    brute_force_sets: int = 128
    task_sets: int = 8192

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.brute_force_sets > 0
        ):
            raise ValueError(f"cannot search with {self}")

    @property
    def radius(self) -> float:
        """Maximum Hamming distance between similar sketches: mean plus 4 standard deviations."""
        mean = SKETCH_TOKENS * (1 - self.threshold)
        return mean + 4 * math.sqrt(mean * self.threshold)

    @property
    def runs(self) -> int:
        """Runs needed to reach the target recall for a set with one split past the initial ones."""
        hit_prob = min(self.threshold, 0.99) ** (FIRST_DEPTH + 1)
        max_miss_prob = 1 - self.recall
        runs = math.ceil(math.log(max_miss_prob) / math.log(1 - hit_prob))
        match_rates, weights = self._agreements()
        while (
            1 - match_rates**FIRST_DEPTH
        ) ** runs @ weights > _FIRST_LOSS * max_miss_prob:
            runs += 1
        return runs

    def ties(self, sets: DataFrame) -> DataFrame:
        """Return links from `node` to a smaller `tied_to`, connecting sets by similar `sketch`."""
        sets = sets.select("node", "sketch")
        labelled_sets = sets.withColumn("home", F.col("node"))
        outcomes = self._follow(labelled_sets, _assign_initial_buckets(sets, self.runs))
        deep_members = outcomes[0].filter("size(reached) > 0").select("node", "bucket")
        below_target, first_fork = None, 1
        while True:
            all_outcomes = union_by_name(outcomes)
            if below_target is None:
                path_counts = _count_paths_by_depth(all_outcomes).withColumn(
                    "forks", F.lit(1)
                )
            else:
                path_counts = _count_paths_by_depth(all_outcomes).join(
                    below_target.drop("due"), "node"
                )
            below_target = materialize(
                map_partitions(path_counts, self._judge, _SHORT_PATHS_SCHEMA)
            )
            max_pending = below_target.agg(F.max("due")).first()[0]
            links = all_outcomes.filter("node != tied_to").select("node", "tied_to")
            if max_pending is None:
                return links.distinct()
            components = links.groupBy("node").agg(F.min("tied_to").alias("home"))
            labelled_sets = sets.join(components, "node", "left").withColumn(
                "home", F.coalesce("home", "node")
            )
            paths = deep_members.join(
                below_target.drop("forks"), "node", "left"
            ).fillna({"due": 0})
            outcomes += self._follow(labelled_sets, paths, first_fork)
            first_fork += max_pending

    def _agreements(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the possible token match rates at the threshold and their probabilities."""
        size, similarity = SKETCH_TOKENS, self.threshold
        match_counts = range(max(math.ceil(size - self.radius), 1), size + 1)
        weights = [
            math.comb(size, n) * similarity**n * (1 - similarity) ** (size - n)
            for n in match_counts
        ]
        return np.array(match_counts) / size, np.array(weights)

    def _judge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield sets below the target recall, with pending (`due`) and total (`forks`) branches.

        All runs share one sketch, so the miss probability is computed per token match rate.
        """
        (match_rates, weights), runs = self._agreements(), self.runs

        def misses_target(
            deep_prob: np.ndarray, loss_prob: np.ndarray, branches: np.ndarray
        ) -> np.ndarray:
            miss_prob = (
                1
                - match_rates**FIRST_DEPTH
                + deep_prob * loss_prob ** branches[:, None]
            )
            return miss_prob**runs @ weights > 1 - self.recall

        for batch in split_batches_by_size(
            filter(len, batches), "reached", BATCH_BYTES
        ):
            completed = batch["forks"].to_numpy().astype(np.int64)
            probs = _deep_path_probabilities(
                batch["reached"], runs * completed, match_rates
            )
            is_below_target, branches = misses_target(*probs, completed), completed
            for growth in _GROWTHS:
                branches = np.where(is_below_target, growth * completed, branches)
                # Reserve a third of the branches as a margin, so few sets miss the target again.
                is_below_target &= misses_target(*probs, growth * completed / 1.5)
            node = batch["node"].to_numpy()
            is_pending = branches > completed
            yield {
                "node": node[is_pending],
                "forks": branches[is_pending],
                "due": (branches - completed)[is_pending],
            }

    def _follow(
        self, sets: DataFrame, paths: DataFrame, first_fork: int = 0
    ) -> list[DataFrame]:
        """Run multiple paths to completion together, shuffling only sets that share a bucket."""
        members = self._in_parts(paths.withColumn("draw", F.xxhash64("bucket", "node")))
        members = members.join(sets.select("node", "sketch", "home"), "node")
        outcomes = []
        explore = partial(self._explore, first_fork=first_fork)
        while True:
            members = members.withColumn("depth", F.lit(FIRST_DEPTH + len(outcomes)))
            members = members.repartition("part").sortWithinPartitions("part", "draw")
            # A checkpoint would keep the planner's size estimate, whose digits double each level.
            outcomes.append(
                stage_to_parquet(
                    map_partitions(members, explore, _OUTCOMES_SCHEMA), "paths"
                )
            )
            paths = outcomes[-1].drop("tied_to", "bucket", "reached").dropna()
            if paths.isEmpty():
                return outcomes
            members = self._in_parts(paths.withColumnRenamed("next_bucket", "bucket"))
            explore = self._explore

    def _in_parts(self, paths: DataFrame) -> DataFrame:
        """Salt buckets into bounded parts, replicating the first and last set by `draw` to each."""
        sort_key_bounds = F.min("draw").alias("first"), F.max("draw").alias("last")
        buckets = (
            paths.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                *sort_key_bounds,
                F.max("due").alias("most_due"),
            )
            .filter("size > 1 AND most_due > 0")
            .withColumn("parts", F.ceil(F.col("size") / self.task_sets))
        )
        salts_expr = "if(draw IN (first, last), sequence(0, parts - 1), array(pmod(draw, parts)))"
        return (
            join_dimension(paths, materialize(buckets), ["bucket"], "inner")
            .withColumn("number", F.explode(F.expr(salts_expr)))
            .selectExpr(
                *paths.columns,
                "most_due",
                "due > 0 AS is_short",
                "xxhash64(bucket, number) AS part",
                "parts = 1 AS is_whole",
                "number != pmod(draw, parts) AS is_guest",
            )
        )

    def _explore(
        self, batches: Iterator[pa.RecordBatch], first_fork: int = 0
    ) -> Iterator[Columns]:
        """Link and split buckets. With `first_fork`, they are already linked and only branched."""
        for batch in align_batches_to_groups(batches, "part"):
            node, part, bucket, depth, is_whole, is_replica, is_below_target = (
                batch[name].to_numpy(zero_copy_only=False, writable=True)
                for name in (
                    "node",
                    "part",
                    "bucket",
                    "depth",
                    "is_whole",
                    "is_guest",
                    "is_short",
                )
            )
            sketches = arrays.flatten(batch["sketch"], np.uint16)[0].reshape(
                -1, SKETCH_TOKENS
            )
            nodes, node_idx = np.unique(node, return_inverse=True)
            if first_fork:
                roots = np.arange(len(nodes))
                branches = _iter_branches(batch, first_fork)
            else:
                links, is_active = self._settle(
                    sketches, part, is_whole, is_below_target
                )
                roots = arrays.connected_components(len(nodes), *node_idx[links])
                branches = [(is_active, bucket, is_below_target)]

            path_counts = defaultdict(partial(np.zeros, len(batch), np.int64))
            for is_active, path, is_pending in branches:
                shuffle_rows = np.flatnonzero(is_active & ~is_whole & ~is_replica)
                if len(shuffle_rows):
                    child_buckets = _split_buckets(sketches, shuffle_rows, path)
                    yield _terminal_outcomes(
                        batch, shuffle_rows, node, {depth[0]: is_pending}
                    ) | {
                        "next_bucket": child_buckets,
                        "due": is_pending[shuffle_rows].astype(np.int64),
                        "draw": _bucket_sort_keys(child_buckets, node[shuffle_rows]),
                        "sketch": batch["sketch"].take(shuffle_rows),
                        "home": batch["home"].take(shuffle_rows),
                    }
                rows = np.flatnonzero(is_active & is_whole)
                level = depth[0]
                while len(rows):
                    path[rows] = _split_buckets(sketches, rows, path)
                    path_counts[level][rows] += is_pending[rows]
                    rows = rows[
                        np.lexsort(
                            (_bucket_sort_keys(path[rows], node[rows]), path[rows])
                        )
                    ]
                    links, needs_split = self._settle(
                        sketches[rows], path[rows], is_whole[rows], is_pending[rows]
                    )
                    roots = arrays.connected_components(
                        len(nodes), *roots[node_idx[rows[links]]]
                    )[roots]
                    rows, level = rows[needs_split], level + 1

            is_new_link = _mark_cross_component_links(
                batch["home"].to_numpy(), node_idx, roots[node_idx]
            )
            output_rows = np.flatnonzero(is_new_link | (path_counts[depth[0]] > 0))
            yield _terminal_outcomes(
                batch, output_rows, nodes[roots[node_idx]], path_counts
            )

    def _settle(
        self,
        sketches: np.ndarray,
        part: np.ndarray,
        is_whole: np.ndarray,
        is_pending: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process one level of buckets, returning 2 x N links and a mask of sets to split again."""
        offsets = arrays.find_run_offsets(part)
        part_idx = arrays.parent_indices(offsets)
        pivot = offsets[part_idx]
        end = offsets[part_idx + 1]
        is_small = is_whole & (end - pivot <= self.brute_force_sets)

        links, rows = [], np.flatnonzero(is_small)
        for gap in range(1, self.brute_force_sets):
            rows = rows[rows + gap < end[rows]]
            candidates = rows[is_pending[rows] | is_pending[rows + gap]]
            matches = candidates[
                (sketches[candidates] != sketches[candidates + gap]).sum(axis=1)
                <= self.radius
            ]
            links.append([matches, matches + gap])

        distance = (sketches != sketches[pivot]).sum(axis=1)
        has_pending = np.logical_or.reduceat(is_pending, offsets[:-1])[part_idx]
        is_active = ~is_small & (has_pending | ~is_whole)
        is_dense = is_active & (distance[end - 1] <= self.radius)
        linked_rows = np.flatnonzero(is_dense & (distance <= 2 * self.radius))
        links.append([linked_rows, pivot[linked_rows]])
        return np.hstack(links), is_active & ~(is_dense & (distance <= self.radius))


def _assign_initial_buckets(sets: DataFrame, runs: int) -> DataFrame:
    """Assign each set a `bucket` per run after the initial splits, with one pending path."""
    paths = sets.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))
    paths = paths.withColumn("bucket", F.xxhash64("run"))
    token_expr = (
        f"substring(sketch, 2 * CAST(pmod(bucket, {SKETCH_TOKENS}) AS int) + 1, 2)"
    )
    for _ in range(FIRST_DEPTH):
        paths = paths.withColumn("bucket", F.expr(f"xxhash64(bucket, {token_expr})"))
    return paths.selectExpr("node", "bucket", "1L AS due")


def _iter_branches(
    batch: pa.RecordBatch, first_fork: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the member mask, path hashes and pending mask of each branch.

    A set is pending in its bucket's first `due` branches. In the rest, other sets can still find it.
    """
    bucket, pending, max_pending = (
        batch[name].to_numpy() for name in ("bucket", "due", "most_due")
    )
    for branch in range(max_pending.max()):
        path = arrays.mix64(arrays.mix64(bucket) + np.uint64(first_fork + branch)).view(
            np.int64
        )
        yield max_pending > branch, path, pending > branch


def _split_buckets(
    sketches: np.ndarray, rows: np.ndarray, path: np.ndarray
) -> np.ndarray:
    """Return the child bucket of each given row."""
    token = sketches[rows, path[rows] % SKETCH_TOKENS]
    return arrays.mix64(path[rows] + token + 1).view(np.int64)


def _terminal_outcomes(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    linked_to: np.ndarray,
    path_counts: Mapping[int, np.ndarray],
) -> dict:
    """Build outcomes with no next bucket. `path_counts` counts the paths that passed each depth."""
    counts = np.zeros((len(rows), max(path_counts) - FIRST_DEPTH + 1), np.int64)
    for depth, num_paths in path_counts.items():
        counts[:, depth - FIRST_DEPTH] = num_paths[rows]
    keep_mask = counts[:, ::-1].cumsum(axis=1)[:, ::-1] > 0
    return {
        "node": batch["node"].to_numpy()[rows],
        "tied_to": linked_to[rows],
        "bucket": batch["bucket"].take(rows),
        "reached": arrays.to_list_array(
            counts[keep_mask], arrays.sizes_to_offsets(keep_mask.sum(axis=1))
        ),
        **dict.fromkeys(
            ["next_bucket", "due", "draw", "sketch", "home"], pa.nulls(len(rows))
        ),
    }


def _count_paths_by_depth(outcomes: DataFrame) -> DataFrame:
    """Sum the per-depth path counts (`reached`) of each set split beyond its initial buckets."""
    counts_expr = "collect_list(transform(reached, paths -> paths * count))"
    merge_expr = "(a, b) -> zip_with(a, b, (x, y) -> coalesce(x, 0) + coalesce(y, 0))"
    return (
        outcomes.filter("size(reached) > 0")
        .select("node", "reached")
        .repartition("node")
        .groupBy("node", "reached")
        .count()
        .groupBy("node")
        .agg(F.expr(f"aggregate({counts_expr}, array(0L), {merge_expr}) AS reached"))
    )


def _deep_path_probabilities(
    path_counts: pa.Array, total_paths: np.ndarray, match_rates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the probabilities that a pair recurses in a run and that a branch then separates it.

    A set's path often ends early on exactly the token that its partner lacks. The paths that end
    first are therefore counted as misses, and only the remaining ones as having found the partner.
    """
    sizes = path_counts.value_lengths().to_numpy()
    counts = np.zeros((len(path_counts), sizes.max()))
    counts[np.arange(sizes.max()) < sizes[:, None]] = path_counts.flatten().to_numpy()
    fractions = counts / total_paths[:, None]
    deep_prob = collision_prob = np.minimum(match_rates**FIRST_DEPTH, fractions[:, :1])
    loss_prob = np.zeros_like(deep_prob)
    for fraction in fractions.T:
        continue_prob = np.minimum(collision_prob, fraction[:, None])
        collision_prob = continue_prob * match_rates
        loss_prob += continue_prob - collision_prob
    return deep_prob, loss_prob / deep_prob


def _mark_cross_component_links(
    component: np.ndarray, node_idx: np.ndarray, root_idx: np.ndarray
) -> np.ndarray:
    """Mark one row per (component, root) pair whose root is in a different component."""
    component_by_node = np.zeros(len(component), np.int64)
    is_first = np.zeros(len(component), bool)
    component_by_node[node_idx] = component
    is_first[
        np.unique(np.stack([component, root_idx]), axis=1, return_index=True)[1]
    ] = True
    return is_first & (component != component_by_node[root_idx])


def _bucket_sort_keys(bucket: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Return hash keys that order the sets within a bucket. The first set is the pivot."""
    return arrays.mix64(bucket ^ node).view(np.int64)
