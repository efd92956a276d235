"""Near-duplicate detection using a Jaccard similarity join on word n-grams.

Documents with identical shingle sets collapse into one *node*, so duplicates are never expanded
into pairs. The chosen-path search groups nodes into candidate *neighbourhoods*, links within each
are computed exactly, and each resulting connected component is a duplicate class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmesh.llm import arrays
from hourmesh.llm.chosen_path import SKETCH_TOKENS, ChosenPathSearch
from hourmesh.llm.corpus import (
    filter_by_verdicts,
    row_key,
    stage_to_parquet,
    text_key,
    select_texts,
)
from hourmesh.llm.exact_links import Linker
from hourmesh.llm.shingles import compute_minhashes, shingle_sets
from hourmesh.llm.tasks import BATCH_BYTES, Columns, map_texts
from hourmesh.operators.components import find_component_roots
from hourmesh.operators.joins import join_dimension
from hourmesh.session import materialize


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    search: ChosenPathSearch = ChosenPathSearch(),
    count_links: bool = True,
    block_docs: int = 768,
) -> DataFrame:
    """Return one row per input row, with its near-duplicate class.

    Two rows are linked if the Jaccard similarity of their lowercase word shingles is at least
    `search.threshold`. The columns are `doc_id`, `class_id` (the minimum id in the class),
    `n_links` (to other rows, including exact duplicates), `class_size`, `kept` and `text_key`.
    A text shorter than `shingle_words` is one shingle, and null and blank texts are duplicates of
    each other. Exactly one row per class is `kept`, even among identical rows. Null ids sort last.
    If `count_links` is false, `n_links` is null and large classes are much cheaper to process.
    """
    texts = select_texts(docs, text_key())
    sketches = _compute_sketches(texts, shingle_words)
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key", "row_no")
    )
    copy_count = F.count("*").alias("copies")
    nodes = sketches.groupBy("set_key", "sketch").agg(
        first_row.alias("first"), copy_count
    )
    nodes = stage_to_parquet(
        nodes.withColumn("node", F.col("first.row_no")), "shingle-sets"
    )

    members = (
        _find_component_roots(search.ties(nodes))
        .withColumnRenamed("root", "hood")
        .join(nodes, "node")
    )
    members = members.select("*", "first.*").select("node", "hood", "copies", row_key())
    members = materialize(members)
    members = join_dimension(
        texts.select(row_key(), "text"), members, ["row_key"], "inner"
    )
    members = stage_to_parquet(
        members.drop("row_key").dropDuplicates(["node"]), "neighbourhoods"
    )
    linker = Linker(shingle_words, search.threshold, count_links, block_docs)
    links = materialize(linker.links(members))

    roots = _find_component_roots(
        links.filter("node != tied_to").select("node", "tied_to").distinct()
    )
    duplicate_nodes = materialize(
        nodes.join(roots, "node", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .selectExpr(
            "set_key", "first", "copies", "links", "coalesce(root, node) AS root"
        )
    )
    representative = F.min("first").alias("head")
    class_size = F.sum("copies").alias("size")
    classes = materialize(
        duplicate_nodes.groupBy("root").agg(representative, class_size)
    )
    assignments = join_dimension(duplicate_nodes, classes, ["root"]).selectExpr(
        "set_key",
        "size",
        "head.doc_id AS head_id",
        "head.row_no AS head_row",
        "coalesce(links, 0) + copies - 1 AS links",
    )
    return join_dimension(sketches.drop("sketch"), assignments, ["set_key"]).selectExpr(
        "doc_id",
        "if(size IS NULL, doc_id, head_id) AS class_id",
        f"if({count_links}, coalesce(links, 0), NULL) AS n_links",
        "coalesce(size, 1) AS class_size",
        "coalesce(row_no = head_row, true) AS kept",
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    search: ChosenPathSearch = ChosenPathSearch(),
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all columns unchanged."""
    assignments = find_near_duplicates(docs, shingle_words, search, count_links=False)
    return filter_by_verdicts(docs, assignments.filter("class_size > 1"))


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        minhashes = compute_minhashes(shingles, offsets, SKETCH_TOKENS).astype(
            np.uint16
        )
        digests = [
            xxhash.xxh3_128_hexdigest(s) for s in np.split(shingles, offsets[1:-1])
        ]
        sketches = arrays.to_binary_array(
            minhashes.ravel(), np.arange(len(offsets)) * SKETCH_TOKENS
        )
        return {"set_key": digests, "sketch": sketches}

    schema = "set_key string, sketch binary"
    rows = map_texts(
        texts, sketch_batch, schema, ["doc_id", "text_key"], BATCH_BYTES // 2
    )
    return stage_to_parquet(
        rows.withColumn("row_no", F.monotonically_increasing_id()), "sketches"
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` that has an edge to its `root`, the minimum node in its component."""
    parents = find_component_roots(
        edges.selectExpr("node AS piece", "tied_to AS parent")
    )
    roots = parents.select("parent").distinct().selectExpr("parent AS piece", "parent")
    return parents.unionByName(roots).selectExpr("piece AS node", "parent AS root")
