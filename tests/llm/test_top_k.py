"""Branch-and-bound top-k search returns exactly the same results as brute force."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from billfold.definitions import load_definition
from billfold.llm import queries, top_k
from billfold.llm.top_k import search, top_inner_products
from tests.comparison import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query in quantized:
        scores = (
            (sum(map(int.__mul__, query, candidate)), i)
            for i, candidate in quantized
            if i != query_id
        )
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), i) for score, i in scores
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize("width, magnitude", [(1, 3), (3, 2), (64, 50), (20, 2**28)])
def test_pruned_search_is_exact_with_tied_scores(width, magnitude):
    vectors = np.random.default_rng(width).integers(
        -magnitude, magnitude, (5000, width)
    )
    ids = np.arange(len(vectors))
    hits = search(vectors[:150].astype(float), vectors.astype(float), ids[:150], ids, 5)
    scores = vectors[:150] @ vectors.T
    np.fill_diagonal(scores, -(2**62))
    top_indices = np.argsort(-scores, kind="stable")[:, :5]
    assert hits.candidate.tolist() == top_indices.ravel().tolist()
    assert (
        hits.score.tolist()
        == np.take_along_axis(scores, top_indices, 1).ravel().tolist()
    )


def test_bounds_prune_most_candidate_pairs(monkeypatch):
    original_scan = top_k._scan_tile
    candidate_counts = []

    def scan_tile_spy(*args):
        candidate_counts.append(len((hits := original_scan(*args)).query))
        return hits

    monkeypatch.setattr(top_k, "_scan_tile", scan_tile_spy)
    vectors = np.random.default_rng(1).normal(0, 30, (20_000, 64)).round()
    ids = np.arange(20_000)
    search(vectors[:50], vectors, ids[:50], ids, 5)
    assert sum(candidate_counts) < 0.01 * 50 * 20_000


@pytest.mark.parametrize("task_values", [1 << 21, 60])
def test_handles_edge_cases_duplicates_and_column_name_collisions(spark, task_values):
    rows = list(enumerate(np.random.default_rng(2).normal(0, 0.01, (40, 4)).tolist()))
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [-0.001],
        [1e30] * 5,
    ]
    rows += [
        *enumerate(edge_cases, 50),
        rows[3],
        (3, [0.5] * 4),
        (None, [1.0] * 4),
        (60, rows[5][1]),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"row": lit(1), "score": lit(2)}
    )
    result_df = top_inner_products(vectors_df, vectors_df, 3, task_values=task_values)
    assert_same_rows(result_df.collect(), brute_force_top_k(rows, 3))


@pytest.mark.parametrize("rows", [[], [(1, [1.0])], [(1, [1.0]), (2, [-1.0])]])
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5).collect(),
        brute_force_top_k(rows, 5),
    )


def test_nearest_vectors_matches_sql_definition(spark, large_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW embeddings AS FROM '{large_dir}/embeddings.parquet'")
    expected = connection.sql(load_definition("nearest_vectors")).fetchall()
    assert_same_rows(queries.nearest_vectors(spark, large_dir).collect(), expected)
