"""Merkle tree fingerprints of texts, using only built-in Spark functions.

The leaves are paragraphs, defined as a line plus its trailing line breaks. A section hashes its
paragraphs, and the root hashes the sections, all with SHA-256. Equal roots mean equal texts. When
roots differ, only sections with different hashes need to be compared to find the edits.

A section ends at a blank line, or after a paragraph whose hash meets the boundary condition (one
in eight). Boundaries are content-defined, so inserting a paragraph does not shift later sections.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmesh.llm.corpus import select_texts
from hourmesh.session import materialize


def build_merkle_tree(text: Column) -> Column:
    """Build a struct of `root` and `sections`, where each section has a `hash` and `paragraphs`.

    Each paragraph has a `hash`, a zero-based `number` and a length in `chars`. Null is treated as
    an empty text, which has one empty paragraph.
    """
    pieces = F.split(F.coalesce(text, F.lit("")), r"\n(?=[^\n])")
    sections = _let(_let(pieces, _build_paragraph_nodes), _build_section_nodes)
    return _let(
        sections,
        lambda s: F.struct(_node_hash("root", s).alias("root"), s.alias("sections")),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `tree` for every row, including duplicate rows and null ids."""
    return select_texts(docs).select(
        "doc_id", build_merkle_tree(F.col("text")).alias("tree")
    )


def paragraph_similarity(left_tree: Column, right_tree: Column) -> Column:
    """Return the fraction of two texts' characters that are in shared paragraphs, from 0 to 1.

    Duplicate paragraphs within a text count once. Equal roots give 1.
    """

    def get_leaf_keys(tree: Column) -> Column:
        paragraphs = F.flatten(tree["sections"]["paragraphs"])
        return F.transform(
            paragraphs, lambda p: F.concat(p["hash"], p["chars"].cast("string"))
        )

    def count_chars(leaf_keys: Column) -> Column:
        sizes = F.transform(
            F.array_distinct(leaf_keys), lambda key: F.substring(key, 65, 10)
        )
        return F.aggregate(
            sizes.cast("array<bigint>"), F.lit(0).cast("bigint"), lambda a, b: a + b
        )

    left = get_leaf_keys(left_tree)
    right = get_leaf_keys(right_tree)
    overlap = (
        2
        * count_chars(F.array_intersect(left, right))
        / (count_chars(left) + count_chars(right))
    )
    return F.when(left_tree["root"] == right_tree["root"], 1.0).otherwise(overlap)


def diff_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the paragraphs that differ between two `fingerprint_documents` results, by `doc_id`.

    `change` is `removed` or `added`; `section` and `paragraph` are indices in the version that
    contains the paragraph. Matching roots and sections are skipped, and moved paragraphs are not
    reported. A document that is missing from one side or has a null id is reported in full.
    For duplicate ids, a node is unchanged if any row with that id on the other side contains it.
    """

    def expand_unmatched(
        old: DataFrame, new: DataFrame, *exprs: str
    ) -> list[DataFrame]:
        return [
            left.join(
                right.select("doc_id", "hash").distinct(),
                ["doc_id", "hash"],
                "left_anti",
            ).selectExpr("doc_id", *exprs)
            for left, right in ((old, new), (new, old))
        ]

    roots = [
        df.selectExpr("doc_id", "tree.root AS hash", "tree") for df in (before, after)
    ]
    sections = [
        materialize(df.select("doc_id", "section", "node.*"))
        for df in expand_unmatched(
            *roots, "posexplode(tree.sections) AS (section, node)"
        )
    ]
    paragraphs = expand_unmatched(*sections, "section", "inline(paragraphs)")
    removed, added = expand_unmatched(
        *paragraphs, "section", "number AS paragraph", "chars"
    )
    return removed.withColumn("change", F.lit("removed")).unionByName(
        added.withColumn("change", F.lit("added"))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, even if `body` references it inside a loop over an array."""
    return F.transform(F.array(value), body)[0]


def _build_paragraph_nodes(pieces: Column) -> Column:
    def build_leaf(piece: Column, index: Column) -> Column:
        text = F.when(
            index < F.size(pieces) - 1, F.concat(piece, F.lit("\n"))
        ).otherwise(piece)
        return F.struct(
            F.sha2(F.concat(F.lit("paragraph:"), text), 256).alias("hash"),
            index.alias("number"),
            F.length(text).alias("chars"),
            piece.endswith("\n").alias("before_blank"),
        )

    return F.transform(pieces, build_leaf)


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_section_end(p: Column) -> Column:
        return (
            p["before_blank"]
            | (p["hash"] < "2")
            | (p["number"] == F.size(paragraphs) - 1)
        )

    def split_sections(end_indices: Column) -> Column:
        def slice_section(end: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(end_indices, i - 1), F.lit(-1))
            return F.slice(paragraphs, previous_end + 2, end - previous_end)

        return F.transform(end_indices, slice_section)

    return F.transform(
        _let(F.filter(paragraphs, is_section_end)["number"], split_sections),
        lambda s: F.struct(
            _node_hash("section", s).alias("hash"), s.alias("paragraphs")
        ),
    )


def _node_hash(level: str, children: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(level), children["hash"]), 256)
