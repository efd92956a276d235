"""Grading text quality by ordinal regression with a cumulative logit link (McCullagh, 1980).

A linear model over hashed features scores each text, and ordered thresholds divide the scores
into grades: P(grade is above the k-th) = sigmoid(score - threshold k). This gives an expected
grade for ranking, and the probability of meeting a minimum grade for filtering.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmesh.llm import arrays
from hourmesh.llm.corpus import sample_labelled_documents, select_texts
from hourmesh.llm.optimize import minimize, sigmoid
from hourmesh.llm.tasks import Columns, map_texts, transform_documents
from hourmesh.llm.words import hash_lowercase_words, hash_word_shapes, split_words

FEATURE_BITS = 16
JUNK, READABLE, CIVIL = range(3)


@dataclass(frozen=True)
class QualityModel:
    """The ascending `grades` seen in training, the thresholds between them, and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade(self, texts: pa.Array, min_grade: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's expected grade and P(grade >= `min_grade`)."""
        if not len(self.grades):
            return np.full(len(texts), np.nan), np.ones(len(texts))
        features, values, offsets = extract_hashed_features(texts)
        scores = np.bincount(
            arrays.parent_indices(offsets), values * self.weights[features], len(texts)
        )
        # Column k is the probability of at least the k-th grade; the extra last column is zero.
        tail_probs = sigmoid(scores[:, None] - np.r_[-np.inf, self.thresholds, np.inf])
        expected = -np.diff(tail_probs) @ self.grades
        return expected, tail_probs[:, np.searchsorted(self.grades, min_grade)].copy()


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map binary labels to grades: `JUNK`, `READABLE` (but toxic) or `CIVIL` (also non-toxic)."""
    readable_grade = F.when(F.col("toxic") == 1, READABLE).otherwise(CIVIL)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, readable_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 8000,
    l2_penalty: float = 0.05,
) -> QualityModel:
    """Train on at most `max_examples` documents that have an integer `grade` in `ratings`.

    Features, not texts, are collected to the driver. `l2_penalty` is the regularization strength
    relative to the summed log-likelihood. With one distinct grade, the model always predicts it;
    with none, no text is graded or rejected.
    """

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        features, values, offsets = extract_hashed_features(batch["text"])
        return {
            "features": arrays.to_binary_array(features, offsets),
            "values": arrays.to_binary_array(values, offsets),
        }

    examples = sample_labelled_documents(docs, ratings, "grade", max_examples)
    featurized = map_texts(
        examples, featurize_batch, "features binary, values binary", ["doc_id", "label"]
    )
    table = featurized.toArrow().sort_by("doc_id")
    grades, levels = np.unique(table["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(1 << FEATURE_BITS))
    features, offsets = arrays.flatten(table["features"].combine_chunks(), np.uint16)
    values, _ = arrays.flatten(table["values"].combine_chunks(), np.float32)
    return QualityModel(
        grades, *fit_cumulative_link(features, values, offsets, levels, l2_penalty)
    )


def grade_documents(docs: DataFrame, model: QualityModel, min_grade: int) -> DataFrame:
    """Return `doc_id`, `expected_grade` and `tail_probability`, P(grade >= `min_grade`), per row.

    Null and blank texts are graded on length alone. A model without grades returns null and 1.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def grade_batch(batch: pa.RecordBatch) -> Columns:
        expected, probs = broadcast_model.value.grade(batch["text"], min_grade)
        return {
            "expected_grade": pa.array(expected, from_pandas=True),
            "tail_probability": probs,
        }

    schema = "expected_grade double, tail_probability double"
    return map_texts(select_texts(docs), grade_batch, schema, keep=["doc_id"])


def select_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Keep rows where P(grade >= `min_grade`) is at least `min_probability`, with all columns."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(
            broadcast_model.value.grade(batch["text"], min_grade)[1] >= min_probability
        )

    return transform_documents(docs, filter_batch)


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return square-root feature frequencies as sparse CSR arrays (features, values, offsets).

    Each word contributes its lowercase form, its shape, and its shape bigram with the previous word
    (or a repeat marker if the words are equal). Each text also contributes one log-length bucket.
    """
    words = split_words(texts)
    rows, word_counts = arrays.parent_indices(words.bounds), np.diff(words.bounds)
    shapes = hash_word_shapes(words.distinct)[words.codes]
    has_previous = np.diff(rows, prepend=-1) == 0
    is_repeat = has_previous & (np.diff(words.codes, prepend=-1) == 0)
    bigrams = np.where(
        is_repeat, 1, shapes + np.uint64(3) * np.roll(shapes, 1) * has_previous
    )
    unigrams = hash_lowercase_words(words.distinct)[words.codes]
    word_hashes = unigrams, ~shapes, bigrams * arrays.ODD_MULTIPLIER
    length_hashes = arrays.mix64(np.log2(word_counts + 1).astype(np.int64) + 2)

    def pack_keys(row_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return row_ids << FEATURE_BITS | (hashes >> np.uint64(64 - FEATURE_BITS)).view(
            np.int64
        )

    keys = [
        *(pack_keys(rows, hashes) for hashes in word_hashes),
        pack_keys(np.arange(len(texts)), length_hashes),
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> FEATURE_BITS
    values = np.sqrt(counts / np.maximum(word_counts, 1)[rows]).astype(np.float32)
    return (
        keys.astype(np.uint16),
        values,
        np.searchsorted(rows, np.arange(len(texts) + 1)),
    )


def fit_cumulative_link(
    features: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    levels: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by L2-regularized maximum likelihood.

    `levels` must be consecutive integers from 0. Thresholds are parameterized as the first value
    and the logs of the increments, so they stay ordered.
    """
    num_thresholds, sizes, features = (
        levels.max(),
        np.diff(offsets),
        features.astype(np.intp),
    )

    def get_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(np.r_[params[0], np.exp(params[1:num_thresholds])])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[num_thresholds:]
        edges = np.r_[-np.inf, get_thresholds(params), np.inf]
        scores = np.add.reduceat(weights[features] * values, offsets[:-1])
        p_at_least = sigmoid(scores - edges[levels])
        p_above = sigmoid(scores - edges[levels + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-300)
        grad_lower = p_at_least * (1 - p_at_least) / likelihood
        grad_upper = -p_above * (1 - p_above) / likelihood
        grad_thresholds = (
            np.bincount(levels, grad_lower)[1:] + np.bincount(levels, grad_upper)[:-1]
        )
        grad_increments = (
            np.cumsum(grad_thresholds[::-1])[::-1]
            * np.r_[1, np.exp(params[1:num_thresholds])]
        )
        grad_terms = np.repeat(grad_lower + grad_upper, sizes) * values
        grad_weights = l2_penalty * weights - np.bincount(
            features, grad_terms, len(weights)
        )
        return (
            l2_penalty * (weights @ weights) / 2 - np.log(likelihood).sum(),
            np.r_[grad_increments, grad_weights],
        )

    best_params = minimize(
        loss_and_gradient,
        np.zeros(num_thresholds + (1 << FEATURE_BITS)),
        tolerance=1e-4,
    )
    return get_thresholds(best_params), best_params[num_thresholds:]
