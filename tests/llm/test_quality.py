from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hourmesh.llm import quality
from hourmesh.llm.corpus import read_documents, read_labels
from hourmesh.llm.queries import quality_grades
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text


def make_corrupted_text(seed: int, grade: int) -> str:
    """Generate deliberately corrupted test text, with more corruption at lower grades."""
    words = generate_text(seed, 120).split()
    n_corrupted = {1: 96, 3: 36, 5: 0}[grade]
    return " ".join(
        f"{word.upper()}##" if n < n_corrupted else word for n, word in enumerate(words)
    )


def make_ratings(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    grades = [(n, (1, 3, 5)[n % 3]) for n in range(300)]
    docs = documents(
        spark,
        [(n, make_corrupted_text(n, grade)) for n, grade in grades]
        + make_edge_case_rows(50),
    )
    edge_case_ratings = [
        (None, 1),
        (9001, 1),
        (9004, 5),
        (9004, 5),
        (9005, None),
        (777_777, 9),
    ]
    return quality.train_quality_model(
        docs, make_ratings(spark, grades + edge_case_ratings)
    )


def test_cumulative_link_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 3, 20_000)
    weights = np.array([-2.0, 0.5, 1.5])
    values = rng.normal(size=len(features))
    latent = weights[features] * values + rng.logistic(size=len(values))
    levels = np.searchsorted([-1, 0.5, 2], latent)
    offsets = np.arange(len(features) + 1)
    thresholds, fitted_weights = quality.fit_cumulative_link(
        features, values, offsets, levels, 0.01
    )
    np.testing.assert_allclose(
        [*thresholds, *fitted_weights[:3]], [-1, 0.5, 2, *weights], atol=0.12
    )


def test_predicts_grades_and_monotonic_tail_probabilities_for_unseen_texts(model):
    assert (
        model.grades.tolist() == [1, 3, 5] and model.thresholds[0] < model.thresholds[1]
    )
    grades = [1, 3, 5] * 20
    texts = pa.array(
        make_corrupted_text(1000 + n, grade) for n, grade in enumerate(grades)
    )
    np.testing.assert_allclose(model.grade(texts, 3)[0], grades, atol=0.9)
    tail_probs = np.array([model.grade(texts, min_grade)[1] for min_grade in range(7)])
    assert (
        (tail_probs[:2] == 1).all()
        and (np.diff(tail_probs, axis=0) <= 0).all()
        and (tail_probs[6] == 0).all()
    )


def test_grades_and_filters_edge_case_rows_preserving_columns(spark, model):
    rows = make_edge_case_rows() + [
        (1, make_corrupted_text(1, 1)),
        (2, make_corrupted_text(2, 5)),
    ]
    docs = documents(spark, rows)
    grades, tail_probs = model.grade(pa.array([text for _, text in rows]), 3)
    assert ((1 <= grades) & (grades <= 5)).all() and tail_probs[-2] < 0.5 < tail_probs[
        -1
    ]
    assert to_multiset(
        quality.grade_documents(docs, model, 3), "doc_id", "tail_probability"
    ) == Counter((doc_id, p) for (doc_id, _), p in zip(rows, tail_probs))
    selected_df = quality.select_by_quality(docs, model, 3)
    assert selected_df.columns == docs.columns
    assert to_multiset(selected_df, "doc_id", "text") == Counter(
        row for row, p in zip(rows, tail_probs) if p >= 0.5
    )
    assert quality.select_by_quality(documents(spark, []), model, 3).isEmpty()


@pytest.mark.parametrize("rated, expected", [([], (None, 1.0)), ([(1, 0)], (0.0, 0.0))])
def test_fewer_than_two_grades_produce_constant_model(spark, rated, expected):
    docs = documents(spark, [(1, "one text"), (2, None)])
    model = quality.train_quality_model(docs, make_ratings(spark, rated))
    grades = quality.grade_documents(docs, model, 1)
    assert to_multiset(grades, "expected_grade", "tail_probability") == {expected: 2}


def test_classifies_held_out_corpus_documents_accurately(spark, data_dir):
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    train_df = quality.ratings_from_labels(labels.filter("doc_id % 3 > 0"))
    model = quality.train_quality_model(docs, train_df)
    graded_df = quality.grade_documents(docs, model, quality.READABLE)
    held_out_df = graded_df.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    accuracy = held_out_df.selectExpr(
        "avg(int((tail_probability >= 0.5) = (quality = 1)))"
    )
    assert accuracy.first()[0] > 0.95
    assert quality_grades(spark, data_dir).count() == docs.count()
