import itertools
import json
import random
from collections import Counter
from functools import reduce
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from hourmesh.llm.automaton import NO_STATE, START, TokenAutomaton
from hourmesh.llm.bpe import AutomatonCodec, decode_documents, encode_documents
from hourmesh.llm.corpus import read_documents
from hourmesh.llm.queries import bpe_round_trip
from hourmesh.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows


def reference_bpe_merge(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    for merge in merges:
        for n in range(len(tokens)):
            if tuple(tokens[n : n + 2]) == merge:
                tokens[n : n + 2] = ["".join(merge)]
    return tokens


@pytest.mark.parametrize("seed", range(40))
def test_automaton_accepts_exactly_the_canonical_bpe_tokenizations(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b"]
    merges = []
    while len(merges) < 9:
        merge = tuple(
            rng.choices(vocabulary, [3.0 ** -len(token) for token in vocabulary], k=2)
        )
        if "".join(merge) not in vocabulary:
            merges.append(merge)
            vocabulary.append("".join(merge))
    automaton = TokenAutomaton({token: n for n, token in enumerate(vocabulary)}, merges)
    paths = np.array(list(itertools.product(range(len(vocabulary)), repeat=3)))
    states = reduce(automaton.step, paths.T, np.full(len(paths), START))
    sequences = [[vocabulary[token_id] for token_id in path] for path in paths]
    ids, offsets = automaton.encode(["".join(tokens) for tokens in sequences])
    for tokens, state, actual in zip(
        sequences, states, np.split(ids, offsets[1:-1]), strict=True
    ):
        expected = reference_bpe_merge("".join(tokens), merges)
        assert (state != NO_STATE) == (tokens == expected)
        assert [vocabulary[token_id] for token_id in actual] == expected


def test_rejects_invalid_merges_unknown_characters_and_dropout(word_bpe):
    vocabulary = {"a": 0, "aa": 1, "aaa": 2}
    with pytest.raises(ValueError, match="made later"):
        TokenAutomaton(vocabulary, [("aa", "a"), ("a", "a")])
    with pytest.raises(ValueError, match="lacks a character"):
        TokenAutomaton(vocabulary, [("a", "a")]).encode(["a", "ab"])
    definition = json.loads(Path(word_bpe).read_text(encoding="utf-8"))
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain BPE"):
        AutomatonCodec(json.dumps(definition))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_cases_and_full_vocabulary_match_reference_tokenizer(spark, name):
    path = resolve_tokenizer_path(name)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(path)
    tokens = [
        tokenizer.decode([n]).replace("</w>", " ")
        for n in range(tokenizer.get_vocab_size())
    ]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.sample(tokens, len(tokens)))) for n in range(2)
    ]
    expected = [
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in rows
    ]
    encoded_df = encode_documents(documents(spark, rows), path)
    assert to_multiset(encoded_df, "doc_id", "ids") == Counter(
        (n, tuple(ids)) for n, ids in expected
    )
    assert to_multiset(decode_documents(encoded_df, path), "doc_id", "text") == Counter(
        (n, tokenizer.decode(ids, skip_special_tokens=False)) for n, ids in expected
    )


def test_skips_null_and_unknown_ids_and_handles_empty_input(spark, word_bpe):
    rows = [(1, None), (2, []), (3, [0, None, 10**6, -1, 2])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), word_bpe
    )
    assert dict(decoded_df.collect()) == {1: "", 2: "", 3: "! #"}
    assert encode_documents(documents(spark, []), word_bpe).isEmpty()


def test_corpus_round_trip_matches_reference_tokenizer(spark, data_dir, word_bpe):
    tokenizer = Tokenizer.from_file(word_bpe)
    expected = []
    for row in read_documents(spark, data_dir).collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (row.doc_id, len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert sorted(map(tuple, bpe_round_trip(spark, data_dir).collect())) == sorted(
        expected
    )
