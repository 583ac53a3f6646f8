"""Tests for balancing shards by bytes, tokens and rows while co-locating duplicates."""

import zlib

import numpy as np
from pyspark.sql.functions import lit

from billfold.llm import queries
from billfold.llm.sharding import (
    assign_shards,
    assign_vectors_to_bins,
    compute_document_stats,
)
from tests.comparison import assert_same_rows, group_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, read_table_rows


def compute_shard_skew(rows: list, num_shards: int, weight_fn) -> float:
    """Return the maximum relative deviation of any shard's load from the mean."""
    loads = np.bincount(
        [row.shard for row in rows], list(map(weight_fn, rows)), num_shards
    )
    return np.abs(loads / loads.mean() - 1).max()


def assert_slots_are_contiguous(rows: list) -> None:
    for shard_rows in group_rows(rows, lambda row: row.shard).values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_assigns_vector_to_feasible_bin_with_highest_dot_product():
    capacity = np.array([[0.6, 0.1], [0.5, 0.9], [0.1, 2.0]])
    for vector, expected in (
        ([0.4, 0.01], 0),
        ([0.4, 0.3], 1),
        ([0.05, 0.3], 2),
        ([0.7, 0.9], 0),
    ):
        assert assign_vectors_to_bins(np.array([vector]), capacity).tolist() == [
            expected
        ]


def test_balances_uncorrelated_weights_regardless_of_partitioning(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "id DIV 2 AS pair",
        "IF(id % 500 = 0, 20000, pmod(hash(id), 1000)) AS size",
        "pmod(hash(id, 1), 50) * pmod(hash(id, 2), 50) AS tokens",
    )
    baseline, repartitioned = (
        assign_shards(
            docs_df.repartition(num_partitions),
            10,
            "pair",
            ["size", "tokens"],
            "doc_id",
            2000,
        ).collect()
        for num_partitions in (1, 5)
    )
    assert_same_rows(baseline, repartitioned)
    assert_slots_are_contiguous(baseline)
    assert len({(row.pair, row.shard) for row in baseline}) == 10_000
    for weight_fn in (lambda row: row.size, lambda row: row.tokens, lambda row: 1):
        assert compute_shard_skew(baseline, 10, weight_fn) < 0.02


def test_splits_group_exceeding_shard_capacity(spark):
    docs_df = spark.sql(
        "SELECT id doc_id, IF(id % 3 = 0, NULL, id) g, 9 size FROM range(9000)"
    )
    assignments = assign_shards(docs_df, 10, "g", ["size"]).collect()
    assert compute_shard_skew(assignments, 10, lambda row: row.size) < 0.01


def test_colocates_many_small_duplicates_without_size_skew(spark):
    size_expr = "1 + id % 3 * pow(pmod(hash(id), 20), 3) AS size"
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "id % 3 * id AS g", size_expr
    )
    assignments = assign_shards(
        docs_df, 10, "g", ["size"], groups_per_lane=600
    ).collect()
    assert len({row.shard for row in assignments if row.g == 0}) == 1
    assert compute_shard_skew(assignments, 10, lambda row: row.size) < 0.01


def test_handles_edge_cases_duplicates_and_column_collisions(
    documents, byte_encoder, byte_ids
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "one"), (None, None)]
    stats_df = compute_document_stats(
        documents(rows).withColumn("size", lit(0)), byte_encoder
    )
    extra_columns = {"load": lit(None).cast("int"), "shard": lit(-1)}
    assignments = assign_shards(
        stats_df.withColumns(extra_columns), 40, "text_hash", ["size", "load"]
    ).collect()
    encoded_docs = [
        (doc_id, (text or "").encode(), len(byte_ids(text))) for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.text_crc32, row.n_tokens) for row in assignments],
        [
            (doc_id, len(data) + 16, zlib.crc32(data), num_tokens)
            for doc_id, data, num_tokens in encoded_docs
        ],
    )
    assert_slots_are_contiguous(assignments)
    assert all(0 <= row.shard < 40 for row in assignments)


def test_empty_input(documents, byte_encoder):
    stats_df = compute_document_stats(documents([]), byte_encoder)
    assert assign_shards(stats_df, 4, "text_hash", ["size"]).collect() == []


def test_balanced_shards_query_limits_skew_and_colocates_duplicates(spark, large_dir):
    assignments = queries.balanced_shards(spark, large_dir).collect()
    texts = dict(read_table_rows(large_dir, "documents", "doc_id", "text"))
    assert sorted(row.doc_id for row in assignments) == sorted(texts)
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )
    assert_slots_are_contiguous(assignments)
    assert compute_shard_skew(assignments, 40, lambda row: row.size) < 0.003
    assert compute_shard_skew(assignments, 40, lambda row: row.n_tokens) < 0.05
    assert compute_shard_skew(assignments, 40, lambda row: 1) < 0.05
