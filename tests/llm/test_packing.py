"""Tests for bin-packing plans from the configuration LP and the resulting packed sequences."""

import math
import zlib
from collections import Counter
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from billfold.llm import queries
from billfold.llm.cutting_stock import (
    best_fit_decreasing,
    plan_bins,
    price_patterns,
    solve_relaxation,
)
from billfold.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from tests.comparison import assert_same_rows, group_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, serialize_token_ids, read_table_rows


@settings(max_examples=40, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 300, 10**11]), min_size=1, max_size=14))
def test_plan_satisfies_demand_exactly(counts):
    demand = np.array([0, *counts])
    plan = plan_bins(demand)
    packed_counts = np.zeros_like(demand)
    for pattern, num_bins in plan.items():
        assert 0 < sum(pattern) <= len(counts) and num_bins > 0
        np.add.at(packed_counts, list(pattern), num_bins)
    assert packed_counts.tolist() == demand.tolist()
    assert plan.total() <= best_fit_decreasing(demand).total()


def test_pricing_finds_optimal_pattern_for_each_length():
    prices = np.array([0, 0, 0.15, 0.31, 0, 0.44, 0.7, 0, 0, 0.8, 0, 0])
    lengths = np.flatnonzero(prices).tolist()
    candidates = [
        combo
        for n in range(1, 6)
        for combo in combinations_with_replacement(lengths, n)
    ]
    for length, pattern in zip(lengths, price_patterns(prices)[0], strict=True):
        best_value = max(
            prices.take(combo).sum()
            for combo in candidates
            if length in combo and sum(combo) <= 11
        )
        assert length in pattern and sum(pattern) <= 11
        assert prices.take(pattern).sum() == pytest.approx(best_value)


def test_lp_plan_approaches_lower_bound_and_outperforms_best_fit():
    demand = np.bincount(
        np.random.default_rng(1).integers(257, 512, 30_000), minlength=1025
    )
    bound = solve_relaxation(demand).lower_bound
    assert (
        bound
        <= plan_bins(demand).total()
        < 1.003 * bound
        < 0.95 * best_fit_decreasing(demand).total()
    )


def assert_contiguous_packing(rows: list, capacity: int) -> int:
    sequences = group_rows(
        sorted(rows, key=lambda row: row.offset), lambda row: row.sequence_id
    )
    for pieces in sequences.values():
        *offsets, end = accumulate((piece.length for piece in pieces), initial=0)
        assert offsets == [piece.offset for piece in pieces] and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def compute_expected_pieces(rows: list[tuple], tokenize, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenize(text), 2]
        for piece_index, stop in enumerate(range(len(token_ids), 0, -capacity)[::-1]):
            start = max(stop - capacity, 0)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    serialize_token_ids(token_ids[start:stop]),
                )
            )
    return pieces


def test_handles_edge_cases_duplicates_and_column_collisions(
    documents, byte_encoder, byte_ids
):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(4, "one")] * 50, (None, "no id")]
    rows += [(20, " a" * 31), (21, " a" * 32)]
    pieces_df = chunk_documents(
        documents(rows).withColumn("length", lit(0)), byte_encoder, 32, 2
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"rank": lit("own"), "offset": lit(-1)}), 32
    )
    packed_rows = packed_df.collect()
    assert packed_df.columns[5:] == ["rank", "sequence_id", "offset"]
    assert_same_rows(
        [row[:5] for row in packed_rows], compute_expected_pieces(rows, byte_ids, 32)
    )
    assert_contiguous_packing(packed_rows, 32)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert sum(map(len, sequences.values())) == sum(len(row.ids) for row in packed_rows)


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = spark.sql(
        "SELECT id doc_id, 0 piece, id * id % 13 + 1 length FROM range(3000)"
    )
    baseline, repartitioned = (
        pack_pieces(pieces_df.repartition(num_partitions), 16).collect()
        for num_partitions in (1, 7)
    )
    assert Counter(baseline) == Counter(repartitioned)


def test_rejects_pieces_with_invalid_length(spark):
    pieces_df = spark.sql(
        "SELECT 1 AS doc_id, 0 AS piece, explode(array(NULL, 0, 5, 9)) AS length"
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces_df, 8)


def test_empty_input(documents, byte_encoder):
    assert (
        pack_pieces(chunk_documents(documents([]), byte_encoder, 8, 2), 8).collect()
        == []
    )


def test_packed_sequences_query_is_lossless_and_near_optimal(
    spark, medium_dir, byte_ids
):
    packed_rows = queries.packed_sequences(spark, medium_dir).collect()
    pieces = compute_expected_pieces(
        read_table_rows(medium_dir, "documents", "doc_id", "text"), byte_ids, 1024
    )
    assert_same_rows(
        [row[:5] for row in packed_rows], [(*p[:4], zlib.crc32(p[4])) for p in pieces]
    )
    min_sequences = math.ceil(sum(row.length for row in packed_rows) / 1024)
    assert assert_contiguous_packing(packed_rows, 1024) <= 1.005 * min_sequences
