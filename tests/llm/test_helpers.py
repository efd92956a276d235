import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourmesh.llm import arrays, tokens
from hourmesh.llm.corpus import sample_labelled_documents
from hourmesh.llm.optimize import minimize
from hourmesh.llm.tasks import split_batches_by_size, align_batches_to_groups
from hourmesh.llm.words import hash_word_shapes, split_words
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

# Letters, whitespace, Unicode marks that combine or reorder, and tokenizer special cases.
TEXT_FRAGMENTS = [
    *"aAbJsS \n\t\xa0.,'1-é漢İΣ\u0301\u030c\u0323\u0344\u0f73\u1100\u1161"
]
TEXT_FRAGMENTS += ["<|endoftext|>", "ll", "The"]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return tokens.TextEncoder.from_file(tokens.resolve_tokenizer_path(request.param))


def assert_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@settings(deadline=None, max_examples=400)
@given(TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert_matches_reference_tokenizer(encoder, texts)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text(st.characters(categories=["L"], max_codepoint=0x10F)), min_size=1)
)
def test_latin_word_encoding_matches_full_text_encoding(encoder, texts):
    assert_matches_reference_tokenizer(encoder, texts)


def test_added_token_is_matched_inside_word(word_bpe):
    tokenizer = tokens.TextEncoder.from_file(word_bpe).tokenizer
    tokenizer.add_tokens(["qzx"])
    assert_matches_reference_tokenizer(
        tokens.TextEncoder(tokenizer.to_str()), ["Aqzxb plain QZX"]
    )


def test_full_word_cache_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 50)
    for seed in range(3):
        assert_matches_reference_tokenizer(
            encoder,
            [generate_text(seed, 300), *(t for _, t in make_edge_case_rows(500))],
        )


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_split_on_ascii_whitespace_and_never_span_texts(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = arrays.to_list_array(
        words.distinct.take(words.codes), words.bounds
    ).to_pylist()
    assert actual == [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]


def test_word_shapes_ignore_run_length():
    short, long, other = hash_word_shapes(pa.array(["Ab-12", "Word-2024", "ab-12"]))
    assert short == long != other


def test_batches_split_by_size_then_align_to_group_boundaries():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    batch = pa.record_batch({"key": keys, "text": ["ab"] * 9 + [None]})
    assert [len(part) for part in split_batches_by_size([batch], "text", 4)] == [2] * 5
    aligned = align_batches_to_groups(split_batches_by_size([batch], "text", 4), "key")
    assert [part["key"].to_pylist() for part in aligned] == [
        [1, 1],
        [2] * 5,
        [3],
        [4, 4],
    ]


def test_labelled_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    docs = documents(spark, [(n % 900, "text") for n in range(1000)])
    labels = spark.range(400, 2000).selectExpr("id AS doc_id", "1 AS mark")
    first, second = (
        sorted(
            row.doc_id
            for row in sample_labelled_documents(df, labels, "mark", 30).collect()
        )
        for df in (docs, docs.repartition(7))
    )
    assert (
        first == second and len(set(first)) == 30 and 400 <= first[0] < first[-1] < 900
    )


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1, 30, 900.0])
    optimum = np.array([3, -2, 0.5])
    actual = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), np.zeros(3)
    )
    np.testing.assert_allclose(actual, optimum, atol=1e-4)
