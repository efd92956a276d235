"""The rude texts here are made up for the tests."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from hourmesh.llm import arrays
from hourmesh.llm.block_max import BlockMaxIndex
from hourmesh.llm.corpus import read_documents, read_labels
from hourmesh.llm.queries import toxicity_scores
from hourmesh.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text

INSULTS = ["dolt", "nitwit", "oaf", "dunce", "lout"]


def make_toxic_text(seed: int) -> str:
    first, second = random.Random(seed).sample(INSULTS, 2)
    return f"{generate_text(seed, 60)} {first.title()}! {generate_text(-seed, 40)} {second}, {generate_text(7 * seed, 9)}"


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else generate_text(n, 110))
        for n in range(1, 600)
    ]
    near_duplicates = [
        (1000 + n, f"{make_toxic_text(5)} harmless {n}") for n in range(60)
    ]
    labels = [(n, int(n % 5 == 0 or n >= 1000)) for n, _ in rows + near_duplicates]
    labels += [
        (None, 1),
        (9001, 0),
        (9004, 0),
        (9004, 0),
        (9005, None),
        (9007, 5),
        (777_777, 1),
    ]
    docs_df = documents(spark, rows + near_duplicates + make_edge_case_rows(50))
    return train_toxicity_model(docs_df, make_labels(spark, labels))


@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_block_max_index_matches_brute_force_search(block_size):
    rng = np.random.default_rng(block_size)
    dense = rng.integers(1, 3, (600, 30)) * (rng.random((600, 30)) < 0.07)
    dense = (
        dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    ).astype(np.float32)
    offsets = arrays.sizes_to_offsets(np.count_nonzero(dense, axis=1))
    vectors = np.nonzero(dense)[1], dense[dense > 0], offsets
    neighbours, similarities = BlockMaxIndex(*vectors, 30, block_size).nearest(
        *vectors, 10
    )
    cosines = (dense.astype(float) @ dense.T.astype(float)).round(6)
    nearest = np.argsort(-cosines, kind="stable")[:, :10]
    expected = np.take_along_axis(cosines, nearest, axis=1)
    np.testing.assert_array_equal(neighbours, np.where(expected > 0, nearest, -1))
    np.testing.assert_allclose(similarities, expected)


def test_vocabulary_includes_insults_and_excludes_near_duplicate_terms(model):
    vocabulary = model.space.vocabulary.to_pylist()
    assert set(vocabulary[:5]) == set(INSULTS) and "harmless" not in vocabulary


def test_vocabulary_keeps_all_discriminative_terms(spark):
    insults = ["oaf" + "".join(letters) for letters in product("abcdefghijk", repeat=3)]
    rng = random.Random(0)
    words = [word for _ in range(6) for word in rng.sample(insults, len(insults))]
    toxic_texts = [" ".join(words[n : n + 25]) for n in range(0, len(words), 25)]
    rows = list(enumerate(toxic_texts + [generate_text(n, 10) for n in range(3000)]))
    labels_df = make_labels(spark, [(n, int(n < len(toxic_texts))) for n, _ in rows])
    model = train_toxicity_model(documents(spark, rows), labels_df)
    assert len(model.space.vocabulary) == len(insults)
    scored = model.score(pa.array([" ".join(insults[-25:])]))
    assert scored["score"][0] >= 0.7 and len(scored["evidence"][0]) == 15


def test_scores_unseen_and_edge_case_rows_with_evidence(spark, model):
    rows = make_edge_case_rows(50) + [
        (1, make_toxic_text(7001)),
        (2, generate_text(7002, 110)),
        (3, "oaf " * 50_000),
    ]
    scored_df = score_toxicity(documents(spark, rows), model)
    expected_scores = [
        model.score(pa.array([text], pa.string()))["score"][0] for _, text in rows
    ]
    assert to_multiset(scored_df, "doc_id", "score") == Counter(
        zip((n for n, _ in rows), expected_scores)
    )
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    assert {doc_id for doc_id, row in rows_by_id.items() if row.score >= 0.7} == {1, 3}
    assert (
        0 < rows_by_id[9001].score == rows_by_id[9002].score < 0.05
        and rows_by_id[9001].evidence == []
    )
    assert rows_by_id[3].terms == ["oaf"]
    similarities = [example.similarity for example in rows_by_id[1].evidence]
    assert len(similarities) == 15 and similarities == sorted(
        similarities, reverse=True
    )
    assert all(example.label == 1 for example in rows_by_id[1].evidence)
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 0)], 1 / 3)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, [(1, "one text"), (2, None)])
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, make_labels(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * 2, abs=1e-3
    )


def test_held_out_scores_meet_brier_score_and_precision_thresholds(spark, data_dir):
    scores_df = toxicity_scores(spark, data_dir)
    assert scores_df.count() == read_documents(spark, data_dir).count()
    held_out_df = scores_df.filter("held_out").join(
        read_labels(spark, data_dir).dropna(), "doc_id"
    )
    brier_score, variance, precision = held_out_df.selectExpr(
        "avg(pow(score - toxic, 2))",
        "var_pop(toxic)",
        "avg(toxic) FILTER (WHERE predicted = 1)",
    ).first()
    assert brier_score < 0.6 * variance and precision > 0.9
