"""Test BPE encoding and decoding against the `tokenizers` library."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swipesift.errors import InputError
from swipesift.llm import bpe
from swipesift.llm.codec import Codec
from swipesift.operators.arrays import Ragged
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    tokenizer_path,
    with_conflicting_columns,
)

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json"]
)


@cache
def pair(name):
    return Codec(Path(tokenizer_path(name)).read_text()), Tokenizer.from_file(
        tokenizer_path(name)
    )


def assert_matches_reference_tokenizer(name, texts):
    codec, reference = pair(name)
    ids = codec.encode(pa.array(texts, pa.string()))
    expected_ids = [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[i].tolist() for i in range(len(texts))] == expected_ids
    expected_texts = [
        reference.decode(token_ids, skip_special_tokens=False)
        for token_ids in expected_ids
    ]
    assert codec.decode(ids).to_pylist() == expected_texts


@PARAMETRIZE_TOKENIZERS
@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text("ab'sl 1.\nÉ<|>")))
def test_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


def test_matches_reference_on_latin_characters_in_words_and_alone():
    texts = [f"a{char}b {char} '{char}{char}." for char in map(chr, range(0x400))]
    assert_matches_reference_tokenizer("word_bpe_49k.json", texts)


@PARAMETRIZE_TOKENIZERS
def test_joinable_byte_pairs_match_vocabulary(name):
    codec, _ = pair(name)
    tokens = [
        text for text in codec.token_texts.to_pylist() if not text.endswith(b"oftext|>")
    ]
    vocab_pairs = {byte_pair for token in tokens for byte_pair in zip(token, token[1:])}
    assert set(map(tuple, np.argwhere(codec.joinable).tolist())) == vocab_pairs


def test_unknown_ids_are_skipped():
    codec, reference = pair("word_bpe_49k.json")
    ids = Ragged(np.array([320, 4_000_000, 321], np.uint32), np.array([0, 3]))
    assert codec.decode(ids).to_pylist() == [reference.decode([320, 321])]


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(Path(tokenizer_path()).read_text())
    config["model"]["dropout"] = 0.1
    with pytest.raises(InputError):
        Codec(json.dumps(config))


@PARAMETRIZE_TOKENIZERS
def test_encodes_and_decodes_edge_cases_on_spark(spark, name):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    path = tokenizer_path(name)
    reference = pair(name)[1]
    result = bpe.decode(
        bpe.encode(with_conflicting_columns(table(spark, rows)), path), path
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert (row.n_tokens, row.computed) == (len(ids), "x")
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)
        if name.startswith("byte"):
            assert row.decoded == (row.text or "")


def test_handles_empty_input(spark):
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []
