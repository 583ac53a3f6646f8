"""Tests for parity between the last-token table encoder and the sentencepiece library."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from billfold.llm import queries
from billfold.llm.sentence_pieces import SentencePieceModel, decode_ids, encode_texts
from billfold.llm.tokens import get_vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    serialize_token_ids,
    read_table_rows,
    edge_case_text_strategy,
)

MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model() -> SentencePieceModel:
    return SentencePieceModel(get_vocabulary_path(MODEL_FILE))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(get_vocabulary_path(MODEL_FILE)))


def encode_text(model: SentencePieceModel, text: str) -> bytes:
    normalized = f" {text}".replace("▁", " ") if text else ""
    return model.encode(pa.array([normalized.encode()]))[0].as_py()


@settings(max_examples=500, deadline=None)
@given(edge_case_text_strategy | st.text() | st.text(" a-=*\n", max_size=120))
def test_encode_matches_sentencepiece(model, library, text):
    assert encode_text(model, text) == serialize_token_ids(library.encode(text))


def test_encode_matches_sentencepiece_on_concatenated_vocabulary(model, library):
    pieces = [library.id_to_piece(token_id) for token_id in range(library.vocab_size())]
    for text in ("".join(pieces), "".join(pieces[::-7]).replace("▁", "")):
        assert encode_text(model, text) == serialize_token_ids(library.encode(text))


def test_last_tokens_returns_final_token_of_each_prefix(model, library):
    word = "internationalization"
    expected = [library.encode(word[:length])[-1] for length in range(1, len(word) + 1)]
    assert model.last_tokens(f" {word}")[2:] == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 35, 198, 172, 259, 29871]) | st.integers(0, 400))
)
def test_decode_matches_sentencepiece(model, library, token_ids):
    assert model.decode(pa.array([serialize_token_ids(token_ids)])).to_pylist() == [
        library.decode(token_ids)
    ]


def test_handles_edge_cases_duplicates_and_column_collisions(documents, model, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]
    encoded_df = encode_texts(documents(rows).withColumn("ids", lit("stale")), model)
    actual = decode_ids(encoded_df.withColumn("text", lit(0)), model).collect()
    reference = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, serialize_token_ids(token_ids), library.decode(token_ids))
            for doc_id, token_ids in reference
        ],
    )


def test_empty_input(documents, model):
    assert decode_ids(encode_texts(documents([]), model), model).collect() == []


def test_rejects_non_bpe_model(tmp_path):
    model_proto = ModelProto.FromString(get_vocabulary_path(MODEL_FILE).read_bytes())
    model_proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (path := tmp_path / "other.model").write_bytes(model_proto.SerializeToString())
    with pytest.raises(ValueError, match="no plain BPE model"):
        SentencePieceModel(path)


def test_round_trip_query_matches_sentencepiece(spark, medium_dir, library):
    expected = []
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        token_ids = library.encode(text, add_bos=True, add_eos=True)
        payloads = serialize_token_ids(token_ids), library.decode(token_ids).encode()
        digests = (sha256(payload).hexdigest() for payload in payloads)
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(
        queries.sentencepiece_round_trip(spark, medium_dir).collect(), expected
    )
