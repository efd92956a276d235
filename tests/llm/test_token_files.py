import itertools
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from hourmesh.llm.corpus import read_documents
from hourmesh.llm.huffman import HuffmanCode, compute_code_lengths
from hourmesh.llm.queries import huffman_token_stream
from hourmesh.llm.token_files import read_token_stream, write_token_stream
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([1, 2, 3, 9, 40, 900]), min_size=1, max_size=6),
    st.integers(3, 4),
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    feasible = (
        lengths
        for lengths in itertools.product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2.0**-bits for bits in lengths) <= 1
    )
    lengths = compute_code_lengths(np.array([0, *counts]), max_bits).astype(int)
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (2.0 ** -lengths[1:]).sum() <= 1
    )
    assert lengths[1:] @ counts == min(
        np.dot(candidate, counts) for candidate in feasible
    )


def test_rejects_max_bits_too_small_for_vocabulary():
    with pytest.raises(ValueError, match="cannot code"):
        compute_code_lengths(np.ones(9, dtype=int), 3)


def test_canonical_codes_are_ordered_by_length_then_token_id():
    payload, checkpoints = HuffmanCode(np.array([2, 1, 3, 3], np.uint8)).encode(
        np.arange(4), 2
    )
    assert payload == bytes([0b10_0_110_11, 0b1_0000000])
    assert checkpoints.tolist() == [0, 3]


@settings(deadline=None)
@given(st.lists(st.integers(0, 39), min_size=1), st.integers(1, 20), st.integers(6, 24))
def test_blocks_decode_independently(ids, block_size, max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), max_bits))
    payload, checkpoints = code.encode(np.array(ids), block_size)
    assert (
        code.decode(payload, checkpoints, block_size).ravel()[: len(ids)].tolist()
        == ids
    )
    last_block = ids[(len(checkpoints) - 1) * block_size :]
    assert (
        code.decode(payload, checkpoints[-1:], block_size)[
            0, : len(last_block)
        ].tolist()
        == last_block
    )


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, word_bpe, library_ids
):
    rows = make_edge_case_rows(300_000) + [
        (n * 7 % 400, generate_text(n, n % 70)) for n in range(400)
    ]
    docs = documents(spark, rows)
    write_token_stream(docs, str(tmp_path), word_bpe, 1, max_bits=14, block_ids=32)

    def read_rows(*doc_id_range):
        stream = (
            read_token_stream(spark, str(tmp_path), doc_id_range or None)
            .orderBy("start")
            .collect()
        )
        return [
            (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
            for row in stream
        ]

    def sort_key(row):
        content_hash = xxhash.xxh64_digest(np.array(row[1], "<u2").tobytes(), seed=42)
        return (
            row[0] is not None,
            row[0] or 0,
            int.from_bytes(content_hash, signed=True),
        )

    expected = sorted(
        ((doc_id, library_ids(text)) for doc_id, text in rows), key=sort_key
    )
    starts = itertools.accumulate((len(ids) for _, ids in expected), initial=0)
    expected = [(doc_id, start, ids) for (doc_id, ids), start in zip(expected, starts)]
    assert read_rows() == expected
    assert read_rows(37, 250) == [row for row in expected if row[0] in range(37, 251)]
    assert read_rows(500, 600) == []

    files = sorted(tmp_path.glob("segments/*.parquet"))
    segments = [
        segment for file in files for segment in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1
    assert [n for segment in segments for n in segment["doc_ids"]] == [
        row[0] for row in expected
    ]
    counts = np.unique(
        np.concatenate([ids for *_, ids in expected]), return_counts=True
    )[1]
    entropy_bits = -counts @ np.log2(counts / counts.sum())
    assert (
        8 * sum(len(segment["payload"]) for segment in segments) < 1.03 * entropy_bits
    )


def test_file_sizes_stay_bounded_when_half_the_rows_are_duplicates(
    spark, tmp_path, word_bpe, monkeypatch
):
    monkeypatch.setattr("hourmesh.llm.corpus.TASK_BYTES", 1_200)
    docs = spark.range(2_400, numPartitions=8).selectExpr(
        "id * (id % 2) doc_id", "'a word' text"
    )
    write_token_stream(docs, str(tmp_path), word_bpe, 1)
    sizes = pq.read_table(tmp_path / "files")["tokens"].to_pylist()
    assert len(sizes) > 8 and max(sizes) < sum(sizes) / 3
    stream = (
        read_token_stream(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    )
    assert [row.start for row in stream] == list(range(0, 3 * 2_400, 3))


@pytest.mark.parametrize("rows", [[], [(None, None), (None, "")]])
def test_empty_and_single_symbol_streams_round_trip(spark, tmp_path, word_bpe, rows):
    write_token_stream(documents(spark, rows), str(tmp_path), word_bpe, 1)
    stream = read_token_stream(spark, str(tmp_path)).collect()
    assert [tuple(row) for row in stream] == [
        (None, n, 1, b"\1\0\0\0") for n in range(len(rows))
    ]


def test_corpus_round_trip_is_lossless(spark, data_dir, library_ids):
    expected, start = [], 0
    for row in read_documents(spark, data_dir).orderBy("doc_id").collect():
        ids = library_ids(row.text)
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert (
        sorted(map(tuple, huffman_token_stream(spark, data_dir).collect())) == expected
    )
