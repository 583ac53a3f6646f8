"""Tests for lossless round trips and corruption detection in entropy-coded token files."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from billfold.llm import queries, rans
from billfold.llm.token_files import TokenFile, read_tokens, write_tokens
from billfold.llm.tokens import get_vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    serialize_token_ids,
    generate_text,
    read_table_rows,
)

TEXT = generate_text(random.Random(1), 300)


def generate_skewed_ids(num_tokens: int) -> np.ndarray:
    return (np.random.default_rng(num_tokens).zipf(1.3, num_tokens) % 70_000).astype(
        "<u4"
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 99_999]) | st.integers(0, 50), max_size=300)
)
def test_rans_round_trip_is_lossless(values):
    token_ids = np.array(values, "<u4")
    freq_table = rans.FrequencyTable.from_counts(np.bincount(token_ids) ** 4)
    assert (
        rans.decode(*rans.encode(token_ids, freq_table, 64), freq_table).tolist()
        == values
    )


def test_encoded_size_is_close_to_entropy():
    token_ids = generate_skewed_ids(500_000)
    counts = np.bincount(token_ids)
    checkpoints, words = rans.encode(
        token_ids, rans.FrequencyTable.from_counts(counts), 1 << 15
    )
    entropy_bytes = -np.log2(counts[token_ids] / len(token_ids)).sum() / 8
    assert entropy_bytes < checkpoints.nbytes + words.nbytes < 1.015 * entropy_bytes


def test_rejects_id_missing_from_frequency_table():
    freq_table = rans.FrequencyTable.from_counts(np.array([3, 0, 1]))
    for unknown_id in (1, 3):
        with pytest.raises(ValueError, match="missing from the frequency table"):
            rans.encode(np.array([0, unknown_id], "<u4"), freq_table, 32)


@pytest.fixture(scope="module")
def one_file(
    spark, byte_encoder, tmp_path_factory
) -> tuple[bytes, rans.FrequencyTable]:
    output_dir = tmp_path_factory.mktemp("tokens")
    docs_df = spark.createDataFrame([(1, TEXT)], "doc_id long, text string")
    file_name = (
        write_tokens(docs_df, byte_encoder, str(output_dir), block_tokens=256)
        .first()
        .file_name
    )
    freq_table = rans.FrequencyTable(np.fromfile(output_dir / "frequencies.u32", "<u4"))
    return (output_dir / "data" / file_name).read_bytes(), freq_table


@given(st.integers(0, 700), st.integers(0, 800))
def test_reads_arbitrary_token_range(one_file, byte_ids, start, length):
    expected = byte_ids(TEXT)[start : start + length]
    assert TokenFile.parse(*one_file).ids(start, start + length).tolist() == expected


def test_detects_bit_flips_and_truncation(one_file):
    content, freq_table = one_file
    # Simulate corruption by flipping a bit or truncating the file at every third byte.
    for offset in range(0, len(content), 3):
        flipped = (
            content[:offset] + bytes([content[offset] ^ 0x10]) + content[offset + 1 :]
        )
        for corrupted in (flipped, content[:offset]):
            with pytest.raises(rans.CorruptDataError):
                TokenFile.parse(corrupted, freq_table).ids()


def test_handles_edge_cases_across_multiple_files(
    spark, documents, byte_encoder, byte_ids, tmp_path, small_batches
):
    rows = [(doc_id, TEXT[: doc_id % 90 * 3]) for doc_id in range(-40, 200, 3)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 300),
        *[(400, "twice and more")] * 20,
        (None, "no id"),
    ]
    docs_df = documents(rows[::-1]).withColumns({"position": lit(0), "ids": lit(1)})
    manifest = write_tokens(
        docs_df, byte_encoder, str(tmp_path), None, 200, 64
    ).collect()

    offsets = accumulate((len(byte_ids(text)) for _, text in rows), initial=0)
    expected = [
        (doc_id, offset, serialize_token_ids(byte_ids(text)))
        for (doc_id, text), offset in zip(rows, offsets)
    ]
    assert_same_rows(read_tokens(spark, str(tmp_path)).collect(), expected)
    assert all(entry.n_tokens <= 200 or entry.n_documents == 1 for entry in manifest)
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, byte_encoder, str(tmp_path))

    (tmp_path / "data" / manifest[0].file_name).write_bytes(b"made up for the test")
    with pytest.raises(Exception, match=manifest[0].file_name):
        read_tokens(spark, str(tmp_path)).collect()


def test_empty_input(spark, documents, byte_encoder, tmp_path):
    write_tokens(documents([]), byte_encoder, str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_round_trip_query_matches_reference_tokenizer(spark, medium_dir):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("word_bpe_49k.json")))
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_table_rows(medium_dir, "documents", "doc_id", "text")
    ):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(serialize_token_ids(token_ids)))
        )
        offset += len(token_ids)
    assert_same_rows(
        queries.token_file_round_trip(spark, medium_dir).collect(), expected
    )
