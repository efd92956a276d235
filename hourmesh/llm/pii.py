"""Detection and redaction of personally identifiable information (PII).

Regex patterns with validators detect fixed-format PII. A conditional random field (CRF), trained
on a small labelled dataset, tags every line and adds what the patterns miss: secrets, national
phone formats, account numbers, names after a title, and so on. It never removes or overlaps a
pattern span.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmesh.llm.arrays import sizes_to_offsets, parent_indices
from hourmesh.llm.corpus import select_texts
from hourmesh.llm.crf import Crf, train_crf
from hourmesh.llm.pii_patterns import PREFILTER_PATTERN, Span, pattern_spans
from hourmesh.llm.tasks import Columns, map_texts, transform_documents
from hourmesh.llm.words import split_words

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_WORD_PATTERN = re.compile(r"\S+", re.ASCII)


@dataclass(frozen=True)
class PiiTagger:
    """A CRF tagger where tag 0 is non-PII text and the remaining tags map to `kinds`.

    PII is far rarer in a corpus than in the training data, so `caution` is added to the non-PII
    tag as a log-odds bias.
    """

    kinds: tuple[str, ...]
    crf: Crf
    caution: float = 1.0

    def find(
        self, texts: pa.Array
    ) -> tuple[dict[int, list[Span]], dict[int, list[Span]]]:
        """Return the pattern spans and the additional CRF spans, each keyed by row index."""
        lines = pc.split_pattern(texts.fill_null(""), "\n")
        line_offsets = lines.offsets.to_numpy()
        lines = lines.flatten()
        rows = parent_indices(line_offsets)
        char_offsets = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
        words = split_words(lines)
        tags = self.crf.tag(words, self.caution)
        is_candidate = pc.match_substring_regex(lines, PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_candidate[
            np.searchsorted(words.bounds, np.flatnonzero(tags), "right") - 1
        ] = True

        matched = defaultdict(list)
        added = defaultdict(list)
        for i in np.flatnonzero(is_candidate):
            line, offset = lines[i].as_py(), int(
                char_offsets[i] - char_offsets[line_offsets[rows[i]]]
            )
            regex_spans = pattern_spans(line)
            crf_spans = self._tagged_spans(
                line, tags[words.bounds[i] : words.bounds[i + 1]], regex_spans
            )
            for spans_by_row, spans in ((matched, regex_spans), (added, crf_spans)):
                spans_by_row[rows[i]] += [
                    Span(kind, a + offset, b + offset) for kind, a, b in spans
                ]
        return matched, added

    def _tagged_spans(
        self, line: str, tags: np.ndarray, regex_spans: list[Span]
    ) -> list[Span]:
        """Merge adjacent same-tag words into spans, excluding regex hits and outer punctuation."""
        if not tags.any():
            return []
        is_matched = bytearray(len(line))
        for _, start, end in regex_spans:
            is_matched[start:end] = b"\1" * (end - start)
        offsets = (word.span() for word in _WORD_PATTERN.finditer(line))
        tagged = [
            (0 if 1 in is_matched[a:b] else tag, a, b)
            for tag, (a, b) in zip(tags, offsets)
        ]
        spans = []
        for tag, run in groupby(tagged, key=lambda word: word[0]):
            words = list(run)
            start, end = words[0][1], words[-1][2]
            start = end - len(line[start:end].lstrip("\"'"))
            end = start + len(line[start:end].rstrip("\"'.,;:!?"))
            if tag and start < end:
                spans.append(Span(self.kinds[tag - 1], start, end))
        return spans


def train_pii_tagger(examples: DataFrame, max_examples: int = 20_000) -> PiiTagger:
    """Train on at most `max_examples` lines of `text`, labelled with `spans` (kind, start, end).

    Each word is labelled with the kind of a span it overlaps. Null texts, lists and fields
    contribute no labels, and a tagger trained without any spans adds none.
    """
    rows = (
        examples.select("text", "spans")
        .orderBy(F.xxhash64("text", "spans"))
        .take(max_examples)
    )
    labelled = [
        (text or "", [span for span in spans or [] if span and None not in tuple(span)])
        for text, spans in rows
    ]
    kinds = tuple(sorted({span.kind for _, spans in labelled for span in spans}))

    def get_tag(word: re.Match, spans: list) -> int:
        overlaps = (
            span
            for span in spans
            if span.start < word.end() and word.start() < span.end
        )
        return next((kinds.index(span.kind) + 1 for span in overlaps), 0)

    tags = [
        get_tag(word, spans)
        for text, spans in labelled
        for word in _WORD_PATTERN.finditer(text)
    ]
    words = split_words(pa.array([text for text, _ in labelled], pa.string()))
    return PiiTagger(
        kinds, train_crf(words, np.array(tags, dtype=np.intp), len(kinds) + 1)
    )


def find_personal_data(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Return `doc_id`, `pattern_spans` and `added_spans` per row, with offsets in code points.

    Null, empty and PII-free texts get empty lists. Rows are processed independently, so duplicates
    and null ids pass through.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def find_spans(batch: pa.RecordBatch) -> Columns:
        columns = zip(
            ("pattern_spans", "added_spans"), broadcast_tagger.value.find(batch["text"])
        )
        return {
            name: [spans[row] for row in range(len(batch))] for name, spans in columns
        }

    schema = f"pattern_spans {SPANS_SCHEMA}, added_spans {SPANS_SCHEMA}"
    return map_texts(select_texts(docs), find_spans, schema, keep=["doc_id"])


def redact_personal_data(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each PII span in `text` with its kind, e.g. `[EMAIL]`, keeping all rows and columns.

    Overlapping spans merge into one placeholder, named after the first. A null text stays null.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def redact_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        matched, added = broadcast_tagger.value.find(batch["text"])
        texts = batch["text"].to_pylist()
        for row, spans in matched.items():
            texts[row] = _redact_spans(texts[row], spans + added[row])
        column = batch.schema.get_field_index("text")
        return batch.set_column(
            column, batch.field(column), pa.array(texts, batch["text"].type)
        )

    return transform_documents(docs, redact_batch)


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
