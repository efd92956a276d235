import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from hourmesh.llm.chunk_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from hourmesh.llm.duckdb_sql import EXACT_COPIES
from hourmesh.llm.queries import exact_copies
from tests.compare import assert_matches_sql
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text

ROWS = make_edge_case_rows() + [
    *enumerate(["a b", "a \t\r\n b", " a b", "a b ", "A b", "a\u00a0b", "\n", "ab"]),
    (None, "a b"),
    (20, generate_text(9007, 40_000).replace("\n", "  ")),
    (21, generate_text(9007, 40_000)[:-1] + "!"),
    *((100 + n, generate_text(n % 9, 30)) for n in range(90)),
]


def reference_dedup(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), n == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for n, doc_id in enumerate(ids)
    )


def test_chunk_sizes_are_bounded_and_boundaries_resync_after_insertion():
    def split_chunks(*texts: str) -> list[bytes]:
        data = "".join(texts).encode()
        offsets = np.cumsum([0, *(len(text.encode()) for text in texts)])
        boundaries, _ = ChunkingConfig().cut(np.frombuffer(data, np.uint8), offsets)
        return [data[start:end] for start, end in zip(boundaries, boundaries[1:])]

    text = generate_text(1, 20_000) + "a" * 30_000
    assert all(256 <= len(chunk) <= 8192 for chunk in split_chunks(text)[:-1])
    assert len(set(split_chunks(text)) - set(split_chunks(f"A new start. {text}"))) <= 2
    assert split_chunks("another text", text)[1:] == split_chunks(text)


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(16, 64, 256, fingerprint_bits=1)]
)
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(spark, chunking):
    actual_df = find_exact_duplicates(documents(spark, ROWS), chunking).drop("text_key")
    assert to_multiset(actual_df, *actual_df.columns) == reference_dedup(ROWS)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, no_broadcasts):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(
        to_multiset(deduped_df, "doc_id", "text")
    ) <= set(ROWS)
    expected = Counter((row[0],) for row in reference_dedup(ROWS).elements() if row[3])
    assert to_multiset(deduped_df, "doc_id") == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_corpus_duplicates_match_reference_sql(spark, data_dir):
    assert_matches_sql(exact_copies(spark, data_dir), EXACT_COPIES, data_dir)
