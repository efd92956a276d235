import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hourmesh.llm.merkle import (
    fingerprint_documents,
    paragraph_similarity,
    diff_paragraphs,
    build_merkle_tree,
)
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text

LINES = [f"Line number {n}." for n in range(60)]


def reference_merkle_root(text: str | None) -> str:
    def digest(*parts: str) -> str:
        return sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for paragraph in re.findall(r"[^\n]+\n*|\n+", text or "") or [""]:
        sections[-1].append(digest("paragraph", paragraph))
        if paragraph.endswith("\n\n") or sections[-1][-1] < "2":
            sections.append([])
    return digest(
        "root", *(digest("section", *leaves) for leaves in sections if leaves)
    )


def test_root_hashes_match_reference_without_python_udfs_or_shuffles(spark):
    variants = ["a\nb", "a\n\nb", "a\nb\n", "\na\nb", "\n", "\n\n\na", "a\r\nb", "b\na"]
    rows = make_edge_case_rows(200_000) + list(enumerate(variants))
    trees = fingerprint_documents(documents(spark, rows))
    assert to_multiset(trees, "doc_id", "tree.root") == Counter(
        (n, reference_merkle_root(text)) for n, text in rows
    )
    assert len({reference_merkle_root(text) for text in variants}) == len(variants)
    plan = trees._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_similarity_is_fraction_of_characters_in_shared_paragraphs(spark):
    cases = [
        ("abc\ndefgh\nx", "abc\ndefgh\nyz", 20 / 23),
        ("abc\nabc\nabc\nx", "abc\ny", 8 / 10),
        ("abc", "abd", 0.0),
        ("", "abc", 0.0),
        (None, "", 1.0),
        (generate_text(1, 500), generate_text(1, 500), 1.0),
    ]
    pairs = spark.createDataFrame(cases, "one string, other string, expected double")
    similarity = paragraph_similarity(
        build_merkle_tree(F.col("one")), build_merkle_tree(F.col("other"))
    )
    for row in pairs.select("expected", similarity.alias("found")).collect():
        assert row.found == pytest.approx(row.expected)


def test_insertion_changes_only_enclosing_section(spark):
    rows = [
        (0, "\n".join(LINES)),
        (1, "\n".join([*LINES[:5], "Something new.", *LINES[5:]])),
    ]
    trees = fingerprint_documents(documents(spark, rows)).orderBy("doc_id").collect()
    before, after = ({section.hash for section in row.tree.sections} for row in trees)
    assert len(before) > 3 and len(before - after) <= 1


def test_diff_locates_added_and_removed_paragraphs(spark):
    edited = [*LINES[:10], *LINES[11:40], "Changed.", *LINES[41:]]
    before = [(1, "\n".join(LINES)), (2, "same"), (2, "same"), (3, "gone"), (5, None)]
    after = [(1, "\n".join(edited)), (2, "same"), (None, "new"), (5, "")]
    edits = diff_paragraphs(
        *(fingerprint_documents(documents(spark, rows)) for rows in (before, after))
    )
    removed = [(1, "removed", 10), (1, "removed", 40), (3, "removed", 0)]
    added = [(1, "added", 39), (None, "added", 0)]
    assert to_multiset(edits, "doc_id", "change", "paragraph") == Counter(
        removed + added
    )
