"""Toxicity scoring with k-nearest neighbours, returning the labelled neighbours as evidence.

Texts are TF-IDF vectors, compared by exact cosine similarity using a block-max index. Toxic content
is often just a few words in a text on any topic, so the full vocabulary would match on topic rather
than tone. The vocabulary is therefore limited to terms clearly overrepresented in toxic examples.

Neighbour votes are weighted by similarity. A logistic curve, fitted to the examples' leave-one-out
votes, calibrates the vote into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmesh.llm import arrays
from hourmesh.llm.block_max import BlockMaxIndex
from hourmesh.llm.corpus import (
    sample_labelled_documents,
    stage_to_parquet,
    select_texts,
)
from hourmesh.llm.optimize import minimize, sigmoid
from hourmesh.llm.shingles import compute_minhashes, shingle_sets
from hourmesh.llm.tasks import (
    BATCH_BYTES,
    Columns,
    split_batches_by_size,
    map_partitions,
    map_texts,
)
from hourmesh.llm.words import split_words, terms

SCORES_SCHEMA = (
    "score double, terms array<string>, "
    "evidence array<struct<doc_id: long, label: int, similarity: double>>"
)
CALIBRATION_EXAMPLES = 10_000
# Minimum toxic-to-clean frequency ratio for a term. In a large sample, any gap is significant.
MIN_LIFT = 2
_DEDUP_NUM_HASHES = 4


@dataclass(frozen=True)
class TfIdf:
    vocabulary: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalized (1 + ln count) * `idf` vectors as (term ids, weights, offsets)."""
        row_ids, term_ids, counts = _count_terms(texts, self.vocabulary)[1:]
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        weights /= np.sqrt(np.bincount(row_ids, weights**2))[row_ids]
        offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
        return term_ids.astype(np.int32), weights.astype(np.float32), offsets


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of examples with their `doc_ids` and `labels`, and the calibration `curve`."""

    space: TfIdf
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    curve: tuple[float, float] = (0.0, 0.0)

    def votes(
        self, neighbour_indices: np.ndarray, similarities: np.ndarray
    ) -> np.ndarray:
        """Return the weighted fraction of toxic neighbours, smoothed by one extra clean vote."""
        return (similarities * np.append(self.labels, 0)[neighbour_indices]).sum(1) / (
            similarities.sum(1) + 1
        )

    def score(self, texts: pa.Array) -> Columns:
        term_ids, weights, offsets = self.space.vectors(texts)
        neighbour_indices, similarities = self.index.nearest(
            term_ids, weights, offsets, self.neighbours
        )
        matches, (slope, intercept) = neighbour_indices[similarities > 0], self.curve
        evidence = pa.StructArray.from_arrays(
            [
                self.doc_ids[matches],
                self.labels[matches],
                similarities[similarities > 0],
            ],
            ["doc_id", "label", "similarity"],
        )
        return {
            "score": sigmoid(
                slope * self.votes(neighbour_indices, similarities) + intercept
            ),
            "terms": arrays.to_list_array(
                self.space.vocabulary.take(term_ids), offsets
            ),
            "evidence": arrays.to_list_array(
                evidence, arrays.sizes_to_offsets((similarities > 0).sum(1))
            ),
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    num_neighbours: int = 15,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Train a model on at most `max_examples` documents whose `toxic` value in `labels` is 0 or 1.

    The index is broadcast to every executor and stores a weight per vocabulary term in each example.
    Document frequencies are computed over all documents. With no examples, every score is 0.5.
    """
    valid_labels_df = labels.filter(F.col("toxic").cast("int").isin(0, 1))
    examples = stage_to_parquet(
        sample_labelled_documents(docs, valid_labels_df, "toxic", max_examples),
        "examples",
    )
    unique_examples = _drop_near_duplicates(examples)
    vocabulary = _select_toxic_terms(examples, unique_examples)
    vectorizer = TfIdf(vocabulary, _compute_idf(docs, vocabulary))

    def vectorize_batch(batch: pa.RecordBatch) -> Columns:
        *vectors, offsets = vectorizer.vectors(batch["text"])
        return dict(
            zip(
                ("terms", "weights"),
                (arrays.to_binary_array(v, offsets) for v in vectors),
            )
        )

    vectors_df = map_texts(
        examples, vectorize_batch, "terms binary, weights binary", ["doc_id", "label"]
    )
    table = vectors_df.toArrow().sort_by("doc_id")
    term_ids, offsets = arrays.flatten(table["terms"].combine_chunks(), np.int32)
    weights, _ = arrays.flatten(table["weights"].combine_chunks(), np.float32)
    doc_ids = table["doc_id"].to_numpy()
    example_labels = table["label"].to_numpy()
    index = BlockMaxIndex(term_ids, weights, offsets, len(vocabulary))
    model = ToxicityModel(vectorizer, index, doc_ids, example_labels, num_neighbours)

    calibration_indices = np.searchsorted(doc_ids, unique_examples["doc_id"].to_numpy())
    calibration_indices = calibration_indices[
        np.argsort(arrays.mix64(doc_ids[calibration_indices]))[:CALIBRATION_EXAMPLES]
    ]
    sizes = np.diff(offsets)[calibration_indices]
    entry_indices = arrays.concat_ranges(offsets[calibration_indices], sizes)
    neighbour_indices, similarities = index.nearest(
        term_ids[entry_indices],
        weights[entry_indices],
        arrays.sizes_to_offsets(sizes),
        num_neighbours + 1,
    )
    is_not_self = neighbour_indices != calibration_indices[:, None]
    votes = model.votes(
        neighbour_indices,
        similarities * (is_not_self & (is_not_self.cumsum(axis=1) <= num_neighbours)),
    )
    return replace(
        model, curve=_fit_platt_scaling(votes, example_labels[calibration_indices])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `doc_id`, `score` from 0 to 1, vocabulary `terms` and `evidence`.

    The evidence lists the nearest examples by descending similarity, with ties broken by id. The
    score depends only on the text. A text that shares no terms with any example, such as a null or
    empty one, gets the same score as one whose neighbours are all clean.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return broadcast_model.value.score(batch["text"])

    return map_texts(select_texts(docs), score_batch, SCORES_SCHEMA, keep=["doc_id"])


def _count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> tuple:
    """Return (vocabulary, row ids, term ids, counts). The vocabulary defaults to all terms."""
    tokens = split_words(texts)
    normalized_terms = terms(tokens.distinct).cast(pa.string())
    vocabulary = normalized_terms.unique() if vocabulary is None else vocabulary
    term_ids = (
        pc.index_in(normalized_terms, vocabulary).fill_null(-1).to_numpy()[tokens.codes]
    )
    in_vocab_indices = np.flatnonzero(term_ids >= 0)
    row_ids = np.searchsorted(tokens.bounds, in_vocab_indices, "right") - 1
    pairs, counts = np.unique(
        row_ids << 32 | term_ids[in_vocab_indices], return_counts=True
    )
    return vocabulary, pairs >> 32, pairs & 0xFFFFFFFF, counts


def _drop_near_duplicates(examples: DataFrame) -> pa.Table:
    """Return the id and label of examples that share no MinHash with an earlier same-label example.

    Without deduplication, every word of a frequently copied toxic text would look like a toxic term.
    """

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        hashes = compute_minhashes(*shingle_sets(batch["text"], 5), _DEDUP_NUM_HASHES)
        offsets = np.arange(len(batch) + 1) * _DEDUP_NUM_HASHES
        return {"hashes": arrays.to_binary_array(hashes.ravel(), offsets)}

    table = map_texts(
        examples, compute_signatures, "hashes binary", ["doc_id", "label"]
    ).toArrow()
    table = table.sort_by("doc_id")
    hashes, _ = arrays.flatten(table["hashes"].combine_chunks(), np.uint32)
    first_seen_counts = np.zeros(len(table), dtype=int)
    for column in hashes.reshape(-1, _DEDUP_NUM_HASHES).T.astype(np.int64):
        first_seen_counts[
            np.unique(2 * column + table["label"].to_numpy(), return_index=True)[1]
        ] += 1
    return table.filter(first_seen_counts == _DEDUP_NUM_HASHES).drop_columns("hashes")


def _select_toxic_terms(examples: DataFrame, unique_examples: pa.Table) -> pa.Array:
    """Return terms significantly associated with toxic examples, by descending likelihood ratio."""
    num_examples = len(unique_examples)
    num_toxic = int(unique_examples["label"].to_numpy().sum())
    if num_toxic in (0, num_examples):
        return pa.array([], pa.string())
    doc_ids = unique_examples["doc_id"].combine_chunks()

    def count_by_label(batch: pa.RecordBatch) -> Columns:
        batch = batch.filter(pc.is_in(batch["doc_id"], doc_ids))
        vocabulary, row_ids, term_ids, _ = _count_terms(batch["text"])
        toxic_counts = np.bincount(
            term_ids[batch["label"].to_numpy()[row_ids] == 1], minlength=len(vocabulary)
        )
        return {
            "term": vocabulary,
            "toxic": toxic_counts,
            "clean": np.bincount(term_ids) - toxic_counts,
        }

    def log_likelihood(count_a: Column, count_b: Column) -> Column:
        """Return the log-likelihood of two counts under their observed proportions."""
        total = count_a + count_b
        return sum(
            F.when(n > 0, n * F.log(n / total)).otherwise(0) for n in (count_a, count_b)
        )

    toxic_with_term = F.sum("toxic")
    clean_with_term = F.sum("clean")
    g_statistic = 2 * (
        log_likelihood(toxic_with_term, clean_with_term)
        + log_likelihood(
            num_toxic - toxic_with_term, num_examples - num_toxic - clean_with_term
        )
        - log_likelihood(F.lit(num_toxic), F.lit(num_examples - num_toxic))
    )
    meets_min_lift = toxic_with_term / num_toxic >= MIN_LIFT * clean_with_term / (
        num_examples - num_toxic
    )
    selected_terms = (
        map_texts(
            examples,
            count_by_label,
            "term string, toxic long, clean long",
            (),
            4 * BATCH_BYTES,
        )
        .groupBy("term")
        .agg(F.when(meets_min_lift, g_statistic).alias("ratio"))
        .filter(F.col("ratio") >= 2 * math.log(num_examples))
        .toArrow()
        .sort_by([("ratio", "descending"), ("term", "ascending")])
    )
    return selected_terms["term"].combine_chunks().cast(pa.string())


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's smoothed IDF over all documents. The last count is the document total."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            counts += np.bincount(
                _count_terms(batch["text"], vocabulary)[2], minlength=len(counts)
            )
            counts[-1] += len(batch)
        yield {"term": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts_df = map_partitions(
        select_texts(docs).select("text"), count_doc_frequencies, "term long, n long"
    )
    counts = np.zeros(len(vocabulary) + 1)
    for term_id, n in partial_counts_df.groupBy("term").sum("n").collect():
        counts[term_id] = n
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling. Smoothed targets keep the slope and intercept finite on separable data."""
    num_toxic = labels.sum()
    targets = np.where(
        labels, (num_toxic + 1) / (num_toxic + 2), 1 / (len(labels) - num_toxic + 2)
    )
    features = np.column_stack([votes, np.ones_like(votes)])

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        loss = np.logaddexp(0, logits).sum() - targets @ logits
        return loss, (sigmoid(logits) - targets) @ features

    return tuple(minimize(loss_and_gradient, np.zeros(2), tolerance=1e-10))
