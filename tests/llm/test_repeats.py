import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourmesh.llm.corpus import read_documents
from hourmesh.llm.queries import repeated_passages
from hourmesh.llm.repeats import remove_duplicate_substrings
from hourmesh.llm.suffix_array import build_suffix_array
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text


def reference_substring_dedup(rows: list[tuple], min_bytes: int) -> list[tuple]:
    """Return (doc_id, byte count, removed byte count, span starts, span ends, kept bytes) per row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[n : n + min_bytes]
        for text in texts
        for n in range(len(text) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for n in range(len(text) - min_bytes + 1):
            if counts[text[n : n + min_bytes]] > 1:
                duplicate_mask[n : n + min_bytes] = b"\1" * min_bytes
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        starts, ends = (tuple(span[side] for span in spans) for side in (0, 1))
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(text), sum(duplicate_mask), starts, ends, deduped))
    return results


def assert_matches_reference(spark, rows, min_bytes, **options):
    actual_df = remove_duplicate_substrings(
        documents(spark, rows), min_bytes, **options
    )
    assert to_multiset(actual_df, *actual_df.columns) == Counter(
        reference_substring_dedup(rows, min_bytes)
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from([1, 1, 1, 2]), max_size=80), st.sampled_from([1, 2**21])
)
def test_suffix_array_matches_naive_suffix_sort(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert (
        build_suffix_array(np.array(symbols, dtype=np.int64) * scale).tolist()
        == expected
    )


def test_handles_edge_cases_and_repeats_at_length_threshold(spark):
    shared = "".join(random.Random(0).choices("abcdefgh ", k=2000))
    rows = make_edge_case_rows() + [
        (1, f"<{shared[:200]}>"),
        (2, f"[{shared[:200]}]"),
        (3, f"<{shared[300:499]}>"),
        (4, f"[{shared[300:499]}]"),
        (5, shared[600:700]),
        (6, shared[700:800]),
        (7, shared[600:800]),
        (8, f"{shared[900:1150]}, and again: {shared[900:1150]}"),
        (9, "z" * 200),
        (10, "y" * 201),
        (11, (shared[1200:1290] * 4)[:290]),
        (12, f"ä{shared[1400:1700]}ä"),
        (13, f"Ĥ{shared[1400:1700]}ö"),
    ]
    assert_matches_reference(spark, rows, 200)


@pytest.mark.parametrize("size", [3, 14])
def test_removes_overlapping_repeats_in_small_alphabet_texts(spark, size):
    rng = random.Random(size)
    alphabet = "ab" if size > 8 else "abcdefghijklmnopqrstu"
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randint(0, 90)))) for n in range(150)
    ]
    rows += [(200 + n, (chr(65 + n) + "abba"[: n % 5] * 2) * 9) for n in range(20)]
    assert_matches_reference(
        spark, [(n, text[: size + n % 70]) for n, text in rows], size
    )


def test_dedup_stays_exact_when_high_frequency_passages_are_split(spark, no_broadcasts):
    shared = generate_text(1, 70), generate_text(2, 24)
    rows = [
        (n, f"{generate_text(100 + n, 40)} {shared[n % 2]} {generate_text(n % 50, 9)}")
        for n in range(120)
    ]
    assert_matches_reference(spark, rows + [(500, "ab" * 3000)], 200, anchor_bytes=800)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_corpus_repeats_match_brute_force_reference(spark, data_dir):
    rows = read_documents(spark, data_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, n_bytes, n_removed, len(starts), sha256(deduped).hexdigest())
        for doc_id, n_bytes, n_removed, starts, _, deduped in reference_substring_dedup(
            rows, 200
        )
    ]
    assert sorted(map(tuple, repeated_passages(spark, data_dir).collect())) == sorted(
        expected
    )
