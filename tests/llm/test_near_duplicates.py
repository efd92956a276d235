import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from hourmesh.llm.chosen_path import ChosenPathSearch
from hourmesh.llm.corpus import read_documents
from hourmesh.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from hourmesh.llm.queries import near_duplicate_classes
from hourmesh.llm.shingles import jaccard_matrix, compute_minhashes, shingle_sets
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text

COLUMNS = ("doc_id", "class_id", "n_links", "class_size")


def plain_shingles(text: str | None) -> frozenset:
    words = (text or "").lower().encode().split()
    return frozenset(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))


def reference_near_duplicates(rows: list[tuple]) -> Counter:
    sets = [plain_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for n, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(n)
    adjacency = []
    components = [{n} for n in range(len(rows))]
    for n, shingles in enumerate(sets):
        overlaps = Counter(
            m for shingle in shingles for m in inverted_index[shingle] if m != n
        )
        adjacency.append(
            [
                m
                for m, k in overlaps.items()
                if 5 * k >= 4 * (len(shingles) + len(sets[m]) - k)
            ]
        )
        merged = components[n].union(*(components[m] for m in adjacency[n]))
        for m in merged:
            components[m] = merged
    return Counter(
        (
            row[0],
            min({rows[m][0] for m in members} - {None}, default=None),
            len(neighbors),
            len(members),
        )
        for row, neighbors, members in zip(rows, adjacency, components)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for n in rng.sample(range(len(words)), n_edits):
        words[n] = f"new{seed}x{n}"
    return " ".join(words)


def numbered(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


def make_shared_passage_rows(n_passages: int, n_distractors: int) -> list[tuple]:
    """For each passage, build a pair with Jaccard exactly 0.8 and longer, non-matching texts."""
    texts = []
    for n in range(n_passages):
        for n_unique_words in [n % 2, 2 - n % 2] + [6] * n_distractors:
            unique_words = [f"own{len(texts)}x{m}" for m in range(n_unique_words)]
            texts.append(" ".join([numbered(12 * n, 12 * n + 12), *unique_words]))
    return list(enumerate(texts))


def test_jaccard_matrix_is_exact_and_minhash_approximates_it():
    texts = [numbered(0, 104), numbered(20, 104).upper(), numbered(50, 154)]
    texts += ["a b", "a  B", None, " "]
    shingles, offsets = shingle_sets(pa.array(texts), 5)
    sets = list(map(plain_shingles, texts))
    expected = np.array([[len(a & b) / len(a | b) for a in sets] for b in sets])
    np.testing.assert_array_equal(
        jaccard_matrix(shingles, offsets), expected - np.eye(len(sets))
    )
    sketches = compute_minhashes(shingles, offsets, 2000)
    np.testing.assert_allclose(
        (sketches[:, None] == sketches).mean(axis=2), expected, atol=0.04
    )


def test_handles_edge_cases_transitive_chains_and_threshold_pairs(spark):
    at_threshold = [(1, numbered(0, 104)), (2, numbered(20, 104))]
    below_threshold = [(3, numbered(200, 304)), (4, numbered(221, 304))]
    chain = [(10 + n, numbered(1000 + 8 * n, 1104 + 8 * n)) for n in range(12)]
    rows = (
        make_edge_case_rows()
        + at_threshold
        + below_threshold
        + chain
        + [(None, chain[3][1])]
    )
    rows += [(30, apply_random_edits(generate_text(9007, 40_000), 0, 200))]
    docs = documents(spark, rows)
    actual_df = find_near_duplicates(docs)
    assert to_multiset(actual_df, *COLUMNS) == reference_near_duplicates(rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert (
        to_multiset(deduped_df, "doc_id")
        == to_multiset(actual_df.filter("kept"), "doc_id")
        == Counter(
            (n,)
            for n in [
                9001,
                None,
                9004,
                9005,
                9005,
                -(2**62),
                2**62 + 1,
                9008,
                1,
                3,
                4,
                10,
                30,
            ]
        )
    )


def test_finds_all_links_in_clusters_spanning_many_tasks(spark, no_broadcasts):
    dense = [
        (n, apply_random_edits(generate_text(1, 300), n, n % 5)) for n in range(150)
    ]
    sparse = [
        (200 + n, apply_random_edits(generate_text(2, 200), n, 1 + n % 9))
        for n in range(100)
    ]
    templated = [
        (400 + n, f"{generate_text(3, 120)} {generate_text(50 + n // 2, 50)} {n}")
        for n in range(100)
    ]
    rows = dense + sparse + templated
    search = ChosenPathSearch(brute_force_sets=12, task_sets=40)
    actual_df = find_near_duplicates(
        documents(spark, rows), search=search, block_docs=16
    )
    assert to_multiset(actual_df, *COLUMNS) == reference_near_duplicates(rows)
    clusters_df = find_near_duplicates(
        documents(spark, rows), count_links=False, block_docs=16
    )
    assert to_multiset(clusters_df, "doc_id", "class_id") == to_multiset(
        actual_df, "doc_id", "class_id"
    )


def test_recall_at_threshold_meets_target(spark):
    texts = [
        numbered(100 * n, 100 * n + n_words)
        for n in range(3000)
        for n_words in (54, 44)
    ]
    docs = documents(spark, enumerate(texts))
    link_counts = to_multiset(find_near_duplicates(docs), "n_links")
    assert set(link_counts) <= {(0,), (1,)} and link_counts[1,] >= 0.999 * 6000


def test_finds_all_short_text_pairs_when_many_documents_share_a_passage(spark):
    rows = make_shared_passage_rows(300, 40)
    search = ChosenPathSearch(brute_force_sets=2)
    actual = to_multiset(
        find_near_duplicates(documents(spark, rows), search=search), *COLUMNS
    )
    assert (
        reference_near_duplicates(rows) - actual
    ).total() == 0 and actual.total() == len(rows)


def test_links_are_independent_of_task_size(spark):
    docs = documents(spark, make_shared_passage_rows(60, 12))
    # A low recall target makes any extra or skipped search run for a set visible in the links.
    searches = [
        ChosenPathSearch(recall=0.5, brute_force_sets=2, task_sets=n) for n in (8192, 5)
    ]
    unsplit, split = (
        to_multiset(find_near_duplicates(docs, search=search), *COLUMNS)
        for search in searches
    )
    assert (unsplit - split).total() == (split - unsplit).total() == 0


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_corpus_clusters_match_all_pairs_reference(spark, data_dir):
    rows = read_documents(spark, data_dir).select("doc_id", "text").collect()
    assert to_multiset(
        near_duplicate_classes(spark, data_dir), *COLUMNS
    ) == reference_near_duplicates(rows)


def test_additional_runs_do_not_reemit_edges_within_a_cluster():
    cluster_nodes, new_node = range(300), 300
    flags = {"is_short": False, "is_whole": True, "is_guest": False, "depth": 2}
    members = [
        flags
        | {
            "node": n,
            "draw": n,
            "run": run,
            "bucket": run,
            "part": run,
            "sketch": bytes(256),
        }
        | ({"home": n, "is_short": True} if n == new_node else {"home": 0})
        for run in range(20)
        for n in (*cluster_nodes, new_node)
    ]
    batches = ChosenPathSearch()._explore(iter([pa.RecordBatch.from_pylist(members)]))
    edges = [edge for batch in batches for edge in zip(batch["node"], batch["tied_to"])]
    assert set(edges) == {(new_node, 0)} and len(edges) <= 20


def test_large_bucket_is_shuffled_once_for_all_remaining_paths(spark, monkeypatch):
    rows = make_shared_passage_rows(2, 400)
    row_counts = []
    original_in_parts = ChosenPathSearch._in_parts

    def spy_in_parts(search, paths):
        members = original_in_parts(search, paths)
        row_counts.append(members.count())
        return members

    monkeypatch.setattr(ChosenPathSearch, "_in_parts", spy_in_parts)
    actual_df = find_near_duplicates(
        documents(spark, rows), search=ChosenPathSearch(brute_force_sets=2)
    )
    assert to_multiset(actual_df, *COLUMNS) == reference_near_duplicates(rows)
    assert len(row_counts) > 1 and max(row_counts) == row_counts[0] <= 10 * len(rows)
