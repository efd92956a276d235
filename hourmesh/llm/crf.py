"""A linear-chain conditional random field that tags words by their shapes (Lafferty et al., 2001).

Training and decoding are both vectorised across sequences, one position at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourmesh.llm import arrays
from hourmesh.llm.optimize import minimize
from hourmesh.llm.words import (
    TokenizedTexts,
    to_character_classes,
    hash_word_shapes,
    terms,
)

# A tag depends on the features of the words at these relative offsets.
CONTEXT_OFFSETS = (-2, -1, 0, 1)
_LENGTH_BUCKETS = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 18, 22, 28, 36)


def extract_word_features(words: pa.Array) -> np.ndarray:
    """Return one row of hashed shape, character-count and spelling features per word."""
    classes, offsets = to_character_classes(words)
    uppercase, lowercase, digits, non_ascii = (
        np.diff(arrays.sizes_to_offsets(classes == ord(char_class))[offsets])
        for char_class in "Xx9u"
    )
    sizes = np.diff(offsets)
    length_bucket = np.searchsorted(_LENGTH_BUCKETS, sizes)
    class_signature = (
        np.minimum(uppercase, 2)
        + 3 * (lowercase > 0)
        + 6 * (digits > 0)
        + 12 * (non_ascii > 0)
    )
    punctuation = np.minimum(sizes - uppercase - lowercase - digits - non_ascii, 6)
    features = [
        hash_word_shapes(words),
        arrays.hash_items(classes, offsets),
        class_signature,
        class_signature << 8 | length_bucket,
        np.minimum(digits, 24) << 8 | punctuation,
        classes[offsets[:-1]].astype(np.int64) << 8 | classes[offsets[1:] - 1],
        arrays.hash_items(*arrays.flatten(terms(words))),
        arrays.hash_items(*arrays.flatten(pc.utf8_slice_codeunits(words, 0, 4)))
        * (sizes > 15),
    ]
    return np.stack(
        [arrays.mix64(values) + np.uint64(n) for n, values in enumerate(features)], 1
    )


class PackedSequences:
    """Word sequences in time-major order: all first words, then all second words, and so on.

    Sequences are sorted longest first, so those continuing past a position form a prefix of it.
    """

    def __init__(self, words: TokenizedTexts) -> None:
        lengths = np.diff(words.bounds)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = arrays.sizes_to_offsets(batch_sizes)
        position = arrays.parent_indices(step_offsets)
        seq_idx = np.argsort(-lengths, kind="stable")[
            np.arange(step_offsets[-1]) - step_offsets[position]
        ]
        self.order = words.bounds[seq_idx] + position
        # (previous, current) slices over the same sequences, for each position after the first.
        starts = step_offsets.tolist()
        self.steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(starts, starts[1:], starts[2:])
        ]
        # Word id at each context offset, or the padding id (vocabulary size) outside the sequence.
        self.context = [
            np.where(
                (position + offset >= 0) & (position + offset < lengths[seq_idx]),
                words.codes.take(self.order + offset, mode="clip"),
                len(words.distinct),
            )
            for offset in CONTEXT_OFFSETS
        ]

    def emissions(self, weights: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return each word's tag scores, summing weights once per distinct word and offset."""
        return sum(
            sum(table.take(column, axis=0) for column in features.T).take(
                neighbours, axis=0
            )
            for table, neighbours in zip(weights, self.context)
        )


@dataclass(frozen=True)
class Crf:
    """A trained CRF with `weights[offset, feature, tag]` and `transitions[tag, next tag]`.

    The feature axis holds the sorted `known` features, then an unknown slot and a padding slot.
    """

    known: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, words: TokenizedTexts, tag_zero_bias: float = 0.0) -> np.ndarray:
        """Return the most likely tags by Viterbi decoding, treating each text as one sequence.

        `tag_zero_bias` is added to each word's score for tag 0.
        """
        sequences = PackedSequences(words)
        features = _index_features(extract_word_features(words.distinct), self.known)
        scores = np.ascontiguousarray(sequences.emissions(self.weights, features).T)
        scores[0] += tag_zero_bias
        for prev, curr in sequences.steps:
            best_incoming = (scores[:, None, prev] + self.transitions[:, :, None]).max(
                axis=0
            )
            # Only score differences matter, and sums over a long sequence would lose precision.
            scores[:, curr] += best_incoming - best_incoming[0]
        path = scores.argmax(axis=0)
        for prev, curr in reversed(sequences.steps):
            path[prev] = (scores[:, prev] + self.transitions[:, path[curr]]).argmax(
                axis=0
            )
        tags = np.empty_like(path)
        tags[sequences.order] = path
        return tags


def train_crf(
    words: TokenizedTexts, tags: np.ndarray, tag_count: int, penalty: float = 0.02
) -> Crf:
    """Fit a CRF by maximizing the conditional log-likelihood of the tags with an L2 `penalty`."""
    sequences = PackedSequences(words)
    feature_hashes = extract_word_features(words.distinct)
    unique_hashes, counts = np.unique(feature_hashes[words.codes], return_counts=True)
    known_features = unique_hashes[counts >= 3]
    features = _index_features(feature_hashes, known_features)
    packed_tags = tags[sequences.order]
    one_hot_tags = np.eye(tag_count)[packed_tags]
    transition_counts = np.zeros((tag_count, tag_count))
    for prev, curr in sequences.steps:
        np.add.at(transition_counts, (packed_tags[prev], packed_tags[curr]), 1)
    shape = (len(CONTEXT_OFFSETS), len(known_features) + 2, tag_count)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        num_transitions = transition_counts.size
        return params[num_transitions:].reshape(shape), params[
            :num_transitions
        ].reshape(transition_counts.shape)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack(params)
        scores = sequences.emissions(weights, features)
        log_partition, marginals, expected_counts = _forward_backward(
            sequences, scores, transitions
        )
        loss = (
            log_partition
            - (scores * one_hot_tags).sum()
            - (transitions * transition_counts).sum()
        )
        errors = np.ascontiguousarray((marginals - one_hot_tags).T)
        weight_grad = np.empty(shape)
        for offset_idx, neighbours in enumerate(sequences.context):
            for tag, error in enumerate(errors):
                word_grad = np.bincount(neighbours, error, len(features)).repeat(
                    features.shape[1]
                )
                weight_grad[offset_idx, :, tag] = np.bincount(
                    features.ravel(), word_grad, shape[1]
                )
        gradient = np.r_[
            (expected_counts - transition_counts).ravel(), weight_grad.ravel()
        ]
        return loss + penalty * (params @ params) / 2, gradient + penalty * params

    best_params = minimize(
        loss_and_gradient,
        np.zeros(transition_counts.size + np.prod(shape)),
        tolerance=1e-3,
    )
    return Crf(known_features, *unpack(best_params.astype(np.float32)))


def _index_features(
    feature_hashes: np.ndarray, known_features: np.ndarray
) -> np.ndarray:
    """Map feature hashes to weight indices, appending a row for the padding word."""
    indices = (
        pc.index_in(feature_hashes.ravel(), pa.array(known_features))
        .fill_null(len(known_features))
        .to_numpy()
    )
    return np.vstack(
        [
            indices.reshape(feature_hashes.shape),
            np.full(feature_hashes.shape[1], len(known_features) + 1),
        ]
    )


def _forward_backward(
    sequences: PackedSequences, scores: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log partition function, tag marginals and expected transition counts."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_emissions = np.exp(scores - max_scores)
    exp_transitions = np.exp(transitions)
    scales = exp_emissions.sum(axis=1, keepdims=True)
    forward = exp_emissions / scales
    backward = np.ones_like(exp_emissions)
    for prev, curr in sequences.steps:
        unscaled = forward[prev] @ exp_transitions * exp_emissions[curr]
        scales[curr] = unscaled.sum(axis=1, keepdims=True)
        forward[curr] = unscaled / scales[curr]
    pair_sums = np.zeros_like(exp_transitions)
    for prev, curr in reversed(sequences.steps):
        message = backward[curr] * exp_emissions[curr] / scales[curr]
        backward[prev] = message @ exp_transitions.T
        pair_sums += forward[prev].T @ message
    return (
        np.log(scales).sum() + max_scores.sum(),
        forward * backward,
        pair_sums * exp_transitions,
    )
