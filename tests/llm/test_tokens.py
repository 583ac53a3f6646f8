"""Fragment-based tokenization produces the same token IDs as the reference tokenizer."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from billfold.llm import tokens
from billfold.llm.tokens import JsonTokenizer, tokenize, get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    serialize_token_ids,
    edge_case_text_strategy,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request) -> tuple[JsonTokenizer, Tokenizer]:
    path = get_vocabulary_path(request.param)
    return JsonTokenizer(path), Tokenizer.from_file(str(path))


def assert_same_ids(
    encoder: JsonTokenizer, reference: Tokenizer, texts: list[str]
) -> None:
    expected = [
        serialize_token_ids(reference.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert (
        encoder.encode(pa.array(texts, pa.string()).cast(pa.binary())).to_pylist()
        == expected
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(edge_case_text_strategy | st.text(), max_size=6))
def test_splitting_text_preserves_token_ids(both, texts):
    assert_same_ids(*both, texts)


def test_low_unicode_code_points_match_reference(both):
    chars = map(chr, range(0x500))
    assert_same_ids(*both, [f"{char}a {char} b{char}{char}." for char in chars])


def test_full_cache_preserves_token_ids(both, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 0)
    for _ in range(2):
        assert_same_ids(*both, EDGE_CASE_TEXTS[1:])


def test_unrecognized_tokenizer_config_falls_back_to_unsplit_text(tmp_path):
    config = json.loads(
        get_vocabulary_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    assert_same_ids(
        JsonTokenizer(path), Tokenizer.from_file(str(path)), EDGE_CASE_TEXTS[1:]
    )


def test_treats_null_as_empty_and_replaces_invalid_utf8(spark, byte_encoder, byte_ids):
    df = spark.sql(
        "SELECT string(text) AS text, 1 AS ids FROM VALUES (NULL), (X'41FF') t(text)"
    )
    encoded = [ids for (ids,) in tokenize(df, byte_encoder, last=2).collect()]
    assert encoded == [
        serialize_token_ids([2]),
        serialize_token_ids([*byte_ids("A\ufffd"), 2]),
    ]
