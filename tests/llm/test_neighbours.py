"""Tests for NN-descent edges and reported recall against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from billfold.llm import queries
from billfold.llm.neighbours import NNDescentConfig, embedding_classes
from tests.comparison import assert_same_rows
from tests.llm.corpora import find_connected_components, read_table_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_neighbours(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = [
        ids[members].min()
        for members in find_connected_components(
            len(ids), np.argwhere(adjacency).tolist()
        )
    ]
    columns = ids, adjacency.sum(axis=1), np.array(component_ids), ids == component_ids
    return list(zip(*(column.tolist() for column in columns), strict=True))


def make_clustered_vector_rows() -> list[tuple]:
    """Generate random vectors with near and exact duplicates, a tight and a loose cluster, and a chain."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=(1500, 32))
    groups = [base, base[:200] + rng.normal(0, 0.19, (200, 32)), base[:30], base[:5]]
    groups += [
        base[300] + rng.normal(0, 0.03, (300, 32)),
        base[301] + rng.normal(0, 0.14, (80, 32)),
    ]
    groups += [base[302] + rng.normal(0, 0.17, (40, 32)).cumsum(axis=0)]
    vectors = np.concatenate([*groups, groups[4][:9]])
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    return list(
        zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), labels.tolist())
    )


@pytest.mark.parametrize("max_links", [2048, 32])
def test_finds_all_edges_between_synthetic_duplicates(spark, max_links):
    rows = make_clustered_vector_rows()
    config = NNDescentConfig(
        cell_size=64, block_size=300, trees=10, max_links=max_links
    )
    actual = embedding_classes(spark.createDataFrame(rows, SCHEMA), config).collect()
    assert_same_rows([row[:4] for row in actual], brute_force_neighbours(rows))
    assert {row.audited_recall for row in actual} == {1.0}


def test_nn_descent_improves_recall_and_audit_estimates_it(spark):
    rows, recalls = make_clustered_vector_rows(), []
    degrees = {
        vec_id: n_links
        for vec_id, n_links, *_ in brute_force_neighbours(rows)
        if n_links
    }
    for rounds in (0, 1):
        config = NNDescentConfig(
            cell_size=16, trees=2, max_rounds=rounds, audit_size=5000
        )
        actual = embedding_classes(
            spark.createDataFrame(rows, SCHEMA), config
        ).collect()
        assert all(row.n_links <= degrees.get(row.vec_id, 0) for row in actual)
        node_recalls = [
            row.n_links / degrees[row.vec_id] for row in actual if row.vec_id in degrees
        ]
        recalls.append(np.mean(node_recalls))
        assert actual[0].audited_recall == pytest.approx(recalls[-1], abs=0.08)
    assert recalls[0] + 0.1 < recalls[1]


def test_handles_edge_cases_duplicates_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [
        (90, [1.0, 0.0], None),
        (91, [1.0, 0.0], None),
        (92, [1.0, 0.0], 2),
        (93, [1.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (7, [1.0, 0.0], 1),
        (7, [1.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
        (5, [1e300, 1e299], 1),
    ]
    rows += [(8, [1e-300, 3e-301], 1)]
    embeddings_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"key": lit(1), "kept": lit(2)}
    )
    connected = [
        (i, degree, 5, i == 5)
        for i, degree in ((7, 3), (7, 3), (None, 3), (5, 4), (8, 1))
    ]
    assert_same_rows(
        [row[:4] for row in embedding_classes(embeddings_df).collect()],
        singletons + connected,
    )


def test_empty_input(spark):
    assert embedding_classes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_embedding_duplicates_query_matches_brute_force(spark, medium_dir):
    rows = read_table_rows(medium_dir, "embeddings", "vec_id", "embedding", "label")
    actual = queries.embedding_duplicates(spark, medium_dir).collect()
    assert_same_rows([row[:4] for row in actual], brute_force_neighbours(rows))
