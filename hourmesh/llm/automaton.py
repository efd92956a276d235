"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
Construction starts from a single state with a self-loop for every character, then applies each
merge of `u` and `v` in order:

1. wherever `u` can be followed by `v`, add an arc `uv` to the target state of `v`;
2. redirect `u` to a new copy of its previous target state, with the arc `v` removed.

All arcs with the same label share a target, so the DFA is stored as one target per token and one
bit per (state, token) pair. The bitmaps use copy-on-write pages and total a few megabytes.
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping, Sequence

import numpy as np

from hourmesh.llm import arrays

PAGE_BITS = 9
START = 0
NO_STATE = -1
_MergeRules = Sequence[tuple[int, int, int]]


class TokenAutomaton:
    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str = "",
    ) -> None:
        """Compile merges, highest priority first. `word_suffix` is the end-of-word marker."""
        rules = [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges]
        ranks = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        for rank, (left, right, merged) in enumerate(rules):
            if (
                ranks[merged] != rank
                or max(ranks.get(left, -1), ranks.get(right, -1)) > rank
            ):
                raise ValueError(
                    f"merge {rank} repeats a token or uses one that is made later"
                )
        char_ids = {
            token
            for label, token in vocabulary.items()
            if label[1:] in ("", word_suffix)
        }
        builder = _AutomatonBuilder(
            max(vocabulary.values()) + 1, char_ids - ranks.keys(), rules
        )

        live_states, self._target = np.unique(
            [*builder.target, START], return_inverse=True
        )
        self._target[list(set(range(len(builder.target))) - builder.labelled)] = (
            NO_STATE
        )
        self._column = np.array(builder.column)
        self._arcs = np.array(
            [builder.arcs[state] for state in live_states], dtype=np.uint32
        )
        pages = b"".join(
            page.to_bytes(1 << PAGE_BITS - 3, "little") for page in builder.pages
        )
        self._pages = np.frombuffer(pages, np.uint8).reshape(len(builder.pages), -1)
        labels = {
            label: token
            for label, token in vocabulary.items()
            if token in builder.labelled
        }
        self._labels = _LabelTrie(labels, word_suffix)

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, token) pair, or `NO_STATE` if there is no arc."""
        page, bit = np.divmod(self._column[tokens], 1 << PAGE_BITS)
        has_arc = self._pages[self._arcs[states, page], bit >> 3] >> (bit & 7) & 1
        return np.where(has_arc & (states != NO_STATE), self._target[tokens], NO_STATE)

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids along each word's unique DFA path, and the per-word offsets.

        Every prefix of a word also has a unique path, so a single left-to-right pass that tracks
        one state per position is sufficient. The pass is vectorized across all words.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        offsets = arrays.sizes_to_offsets(sizes + 1)
        word_starts = offsets[:-1]
        word_ends = offsets[1:] - 1
        codepoints = np.frombuffer(
            " ".join([*words, ""]).encode("utf-32-le"), np.uint32
        )
        start, end, token = self._labels.matches(
            codepoints, np.repeat(word_ends, sizes + 1)
        )

        depth = start - np.repeat(word_starts, sizes + 1)[start]
        order = np.argsort(
            depth.astype(np.min_scalar_type(sizes.max(initial=0))), kind="stable"
        )
        states = np.full(len(codepoints), NO_STATE)
        backpointers = np.full(len(codepoints), -1)
        states[word_starts] = START
        for arcs in np.split(order, arrays.find_run_offsets(depth[order])[1:-1]):
            next_states = self.step(states[start[arcs]], token[arcs])
            arcs = arcs[next_states != NO_STATE]
            next_states = next_states[next_states != NO_STATE]
            states[end[arcs]], backpointers[end[arcs]] = next_states, arcs
        if (states[word_ends] == NO_STATE).any():
            invalid_word = words[np.argmin(states[word_ends])]
            raise ValueError(
                f"the vocabulary lacks a character of {invalid_word[:100]!r}"
            )

        is_on_path = np.zeros(len(codepoints), dtype=bool)
        arcs = backpointers[word_ends]
        while len(arcs := arcs[arcs >= 0]):
            is_on_path[end[arcs]] = True
            arcs = backpointers[start[arcs]]
        token_ends = np.flatnonzero(is_on_path)
        return token[backpointers[token_ends]], np.searchsorted(token_ends, offsets)


class _AutomatonBuilder:
    """Builds the DFA. `arcs[state]` holds bitmap page ids; `labelled` holds tokens with arcs."""

    def __init__(self, size: int, char_ids: set[int], rules: _MergeRules) -> None:
        self.column = _assign_preorder_columns(size, rules)
        self.target = [START] * size
        self.labelled = char_ids
        self.arcs = {START: array("I", [0]) * ((size >> PAGE_BITS) + 1)}
        self.pages = [(1 << (1 << PAGE_BITS)) - 1]
        self._page_numbers = {self.pages[0]: 0}

        # A token shares its arcs with its not-yet-merged descendants, whose columns follow its own.
        subtree_end = [
            column + n for column, n in zip(self.column, _subtree_sizes(size, rules))
        ]
        for new_state, (left, right, merged) in enumerate(rules, start=START + 1):
            removed_range = self.column[right], subtree_end[right]
            subtree_end[left] = self.column[merged]
            if {left, right} <= self.labelled and self._has_arc(
                self.target[left], right
            ):
                self.labelled.add(merged)
                self.target[merged] = self.target[right]
                self.arcs[new_state] = self._without(
                    self.arcs[self.target[left]], *removed_range
                )
                self.target[left] = new_state

    def _has_arc(self, state: int, token: int) -> bool:
        page, bit = divmod(self.column[token], 1 << PAGE_BITS)
        return bool(self.pages[self.arcs[state][page]] >> bit & 1)

    def _without(self, arcs: array, start: int, end: int) -> array:
        """Return a copy of a state's arcs with the columns in `[start, end)` cleared."""
        new_arcs = arcs[:]
        for page in range(start >> PAGE_BITS, ((end - 1) >> PAGE_BITS) + 1):
            low = max(start - (page << PAGE_BITS), 0)
            high = min(end - (page << PAGE_BITS), 1 << PAGE_BITS)
            bits = self.pages[new_arcs[page]] & ~((1 << high) - (1 << low))
            new_arcs[page] = self._page_numbers.setdefault(bits, len(self.pages))
            if new_arcs[page] == len(self.pages):
                self.pages.append(bits)
        return new_arcs


class _LabelTrie:
    """Trie for matching token labels in text. Node ids follow sorted edge order, starting at 1."""

    def __init__(self, labels: Mapping[str, int], word_suffix: str) -> None:
        stripped_labels = {label.removesuffix(word_suffix) for label in labels}
        prefixes = {
            label[:n] for label in stripped_labels for n in range(len(label) + 1)
        }
        nodes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: i for i, prefix in enumerate(nodes)}
        edges = (node_ids[prefix[:-1]] << 32 | ord(prefix[-1]) for prefix in nodes[1:])
        self._edges = np.array([-1, *edges, 2**62])
        self._inner = np.array([labels.get(prefix, -1) for prefix in nodes])
        self._final = np.array(
            [labels.get(prefix + word_suffix, -1) for prefix in nodes]
        )

    def matches(self, codepoints: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Return all label matches within words as three rows: start, end and token id."""
        start = end = np.flatnonzero(np.arange(len(codepoints)) < word_ends)
        node = np.zeros_like(start)
        results = [np.zeros((3, 0), dtype=np.int64)]
        while len(start):
            edge = node << 32 | codepoints[end]
            node = np.searchsorted(self._edges, edge)
            has_edge = self._edges[node] == edge
            start = start[has_edge]
            end = end[has_edge] + 1
            node = node[has_edge]
            has_next = end < word_ends[start]
            token = np.where(has_next, self._inner[node], self._final[node])
            results.append(np.stack([start, end, token]).compress(token >= 0, axis=1))
            start = start[has_next]
            end = end[has_next]
            node = node[has_next]
        return np.hstack(results)


def _subtree_sizes(size: int, rules: _MergeRules) -> list[int]:
    """Return each token's subtree size, including itself. A merge's parent is its left token."""
    sizes = [1] * size
    for left, _, merged in reversed(rules):
        sizes[left] += sizes[merged]
    return sizes


def _assign_preorder_columns(size: int, rules: _MergeRules) -> list[int]:
    """Assign columns in preorder: each token precedes its descendants, latest merge first."""
    sizes = _subtree_sizes(size, rules)
    merged_tokens = {merged for _, _, merged in rules}
    columns = [0] * size
    ends = [0] * size
    next_column = 0
    for token in range(size):
        if token not in merged_tokens:
            columns[token], ends[token] = next_column, next_column + sizes[token]
            next_column = ends[token]
    for left, _, merged in rules:
        ends[merged] = ends[left]
        columns[merged] = ends[left] = ends[left] - sizes[merged]
    return columns
