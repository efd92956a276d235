import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from hourmesh.llm.corpus import read_documents
from hourmesh.llm.packing import (
    AttentionCost,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from hourmesh.llm.queries import packed_pieces
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def get_validated_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_places_longest_piece_first_in_lowest_cost_sequence_with_capacity():
    placements = place_pieces(
        [3, 6, 2, 4, 3, 2], 10, AttentionCost(linear=0, quadratic=1)
    )
    # At 4 + 3 tokens, the second sequence is longer than the first but is chosen for its lower cost.
    assert [
        (piece, sequence, offset) for piece, _, _, sequence, offset in placements
    ] == [
        (1, 0, 0),
        (3, 1, 0),
        (0, 1, 4),
        (4, 1, 7),
        (2, 0, 6),
        (5, 0, 8),
    ]


def test_splits_piece_that_does_not_fit_instead_of_adding_a_sequence():
    assert place_pieces([7, 7, 6], 10, AttentionCost())[2:] == [
        (2, 0, 3, 0, 7),
        (2, 3, 3, 1, 7),
    ]


def test_balances_costs_better_than_sequential_packing():
    rng, cost = random.Random(1), AttentionCost()
    lengths = [
        rng.randint(5, 60) if n % 10 else rng.randint(300, 900) for n in range(4000)
    ]
    rng.shuffle(lengths)
    balanced_costs = Counter()
    for _, _, length, sequence, _ in place_pieces(lengths, 2048, cost):
        balanced_costs[sequence] += cost.of(length)
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, sum(lengths), 2048))
    sequential_costs = np.bincount(
        boundaries[:-1] // 2048, cost.of(np.diff(boundaries))
    )
    assert len(balanced_costs) == len(sequential_costs)
    assert max(balanced_costs.values()) < sequential_costs.max()
    assert np.std(list(balanced_costs.values())) < sequential_costs[:-1].std() / 2


def test_packs_every_token_exactly_once_for_edge_case_rows(
    spark, word_bpe, library_ids
):
    rows = make_edge_case_rows() + [
        (n, generate_text(n, 1 + n % 90)) for n in range(300)
    ]
    packed_df = pack_documents(
        documents(spark, rows), word_bpe, 1, capacity=128, pool_bytes=60_000
    )
    pieces = packed_df.collect()
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + n, token)
        for piece in pieces
        for n, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    encoded = [(doc_id, library_ids(text)) for doc_id, text in rows]
    assert actual == Counter(
        (d, len(ids), *indexed_token)
        for d, ids in encoded
        for indexed_token in enumerate(ids)
    )
    lengths = get_validated_lengths(pieces)
    assert max(lengths) == 128 and sum(lengths) > 0.99 * 128 * len(lengths)

    expected = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        expected[piece.sequence_id] += piece.ids
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_partition_count_scales_with_corpus_to_task_size_ratio(
    spark, word_bpe, monkeypatch
):
    docs = documents(spark, [(n, generate_text(n, 50)) for n in range(200)])
    baseline_df = pack_documents(docs, word_bpe, 1, capacity=128, pool_bytes=2_000)
    monkeypatch.setattr("hourmesh.llm.corpus.TASK_BYTES", 5_000)
    small_tasks_df = pack_documents(docs, word_bpe, 1, capacity=128, pool_bytes=2_000)
    assert small_tasks_df.rdd.getNumPartitions() > baseline_df.rdd.getNumPartitions()
    assert sorted(small_tasks_df.collect()) == sorted(baseline_df.collect())


def test_empty_input_returns_no_pieces(spark, word_bpe):
    assert pack_documents(documents(spark, []), word_bpe, 1).isEmpty()


def test_packs_entire_corpus_with_little_padding(spark, data_dir, library_ids):
    ids_by_doc = {
        row.doc_id: library_ids(row.text)
        for row in read_documents(spark, data_dir).collect()
    }
    pieces = packed_pieces(spark, data_dir).collect()
    for piece in pieces:
        expected_ids = ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
    lengths = get_validated_lengths(pieces)
    assert max(lengths) <= 2048
    assert (
        sum(map(len, ids_by_doc.values())) == sum(lengths) > 0.98 * 2048 * len(lengths)
    )
