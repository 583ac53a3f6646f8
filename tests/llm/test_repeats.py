"""Tests for Burrows-Wheeler transform merging and passage deduplication against brute force."""

import random
from hashlib import sha256
from itertools import compress, groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from billfold.llm import arrays, bwt, queries
from billfold.llm.repeats import remove_repeats, deduplicate_passages
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    read_table_rows,
)

byte_string_strategy = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=30).map(bytes)
corpus_strategy = st.lists(byte_string_strategy, min_size=1, max_size=4)


@settings(max_examples=300, deadline=None)
@given(st.lists(corpus_strategy, min_size=1, max_size=4), st.integers(1, 40))
def test_merge_sorts_all_suffixes_and_computes_lcp_array(shards, depth):
    transforms = [
        bwt.transform(*arrays.flatten_binary(pa.array(shard, pa.binary())))
        for shard in shards
    ]
    merged = bwt.merge(transforms, depth)
    texts = [text for shard in shards for text in shard]
    suffixes = list(zip(merged.string.tolist(), merged.length.tolist(), strict=True))
    expected_suffixes = [
        (i, length) for i, text in enumerate(texts) for length in range(len(text) + 1)
    ]
    assert sorted(suffixes) == expected_suffixes
    prefixes = [texts[i][len(texts[i]) - length :][:depth] for i, length in suffixes]
    assert prefixes == sorted(prefixes)
    assert merged.common.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(prefixes)),
    ]


def brute_force_remove_repeats(rows: list[tuple], window: int = 100) -> list[tuple]:
    """Return the ID, removed spans and retained bytes of each document."""
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        content = (text or "").encode()
        keep_mask = np.ones(len(content), bool)
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                keep_mask[start : start + window] = False
            seen.add(content[start : start + window])
        removed_runs = (
            list(run)
            for keep, run in groupby(range(len(keep_mask)), keep_mask.item)
            if not keep
        )
        spans = [(run[0], run[-1] + 1) for run in removed_runs]
        results.append((doc_id, spans, bytes(compress(content, keep_mask))))
    return results


def collect_results(result_df) -> list[tuple]:
    return [
        (row.doc_id, list(map(tuple, row.spans)), row.kept)
        for row in result_df.collect()
    ]


def make_repetitive_rows() -> list[tuple]:
    rng = random.Random(1)
    base = generate_text(rng, 300)
    passage = generate_text(rng, 60)
    line = "é" * 20 + generate_text(rng, 8)
    texts = [
        base,
        base,
        *(replace_random_words(rng, base, num_edits) for num_edits in range(1, 12)),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{generate_text(rng, 30)} {passage} {generate_text(rng, 9)}" for _ in range(10)
    ]
    texts += [
        f"{rng.choice('ab') * rng.randrange(30)}{line}{generate_text(rng, 12)}"
        for _ in range(40)
    ]
    texts += [
        f"{passage} {passage}",
        passage[:99],
        passage[3:103],
        passage[:60],
        passage[60:130],
    ]
    return list(zip(rng.sample(range(-50, 10**12), len(texts)), texts, strict=True))


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 2000])
def test_removes_later_occurrences_regardless_of_bucket_size(
    documents, small_batches, bucket_bytes
):
    rows = make_repetitive_rows()
    result_df = remove_repeats(documents(rows), bucket_bytes=bucket_bytes)
    assert_same_rows(collect_results(result_df), brute_force_remove_repeats(rows))


@pytest.mark.parametrize("window", [1, 9, 14])
def test_removes_random_repeats_in_small_alphabet(documents, window):
    rng = random.Random(window)
    rows = [(i, "".join(rng.choices("ab", k=rng.randrange(120)))) for i in range(30)]
    assert_same_rows(
        collect_results(remove_repeats(documents(rows), window)),
        brute_force_remove_repeats(rows, window),
    )


def test_removes_repeats_within_very_long_text(documents):
    rng = random.Random(2)
    first_half = generate_text(rng, 110_000)
    rows = [(1, f"{first_half} {replace_random_words(rng, first_half, 500)}")]
    assert collect_results(
        remove_repeats(documents(rows))
    ) == brute_force_remove_repeats(rows)


def test_handles_duplicates_null_ids_and_column_collisions(documents, small_batches):
    text = generate_text(random.Random(3), 50)
    docs_df = documents([(None, text), *[(5, text)] * 7, (7, text), (7, text)])
    docs_df = docs_df.withColumns(
        {name: lit(1) for name in ("spans", "row", "document", "a.b")}
    )
    result_df = remove_repeats(docs_df)
    assert result_df.columns == [
        "doc_id",
        "text",
        "row",
        "document",
        "a.b",
        "spans",
        "kept",
    ]
    emptied_rows = [(doc_id, [(0, len(text))], b"") for doc_id in (None, 7, 7)]
    assert_same_rows(
        collect_results(result_df), [*[(5, [], text.encode())] * 7, *emptied_rows]
    )


def test_keeps_shared_passage_once_for_texts_with_same_id(documents):
    passage = generate_text(random.Random(4), 50)
    result_df = remove_repeats(documents([(1, f"a{passage}"), (1, f"b{passage}")]))
    assert sorted(len(row.kept) for row in result_df.collect()) == [1, len(passage) + 1]


def test_deduplication_drops_partial_utf8_characters(documents):
    passage = generate_text(random.Random(5), 40)
    rows = [
        (1, f"é{passage}é"),
        (2, f"aĩ{passage}èb"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(rows).withColumns({"n_chars": lit(-1), "kept": lit("own")})
    result_df = deduplicate_passages(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    expected = [(*rows[0], -1), (2, "ab", 2), (4, None, -1), (5, "", -1)]
    assert_same_rows(result_df.collect(), [(*row, "own") for row in expected])


def test_empty_input(documents):
    assert deduplicate_passages(documents([])).collect() == []


def test_repeated_passages_query_matches_brute_force(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, spans, retained_bytes in brute_force_remove_repeats(rows)
    ]
    assert_same_rows(queries.repeated_passages(spark, medium_dir).collect(), expected)
