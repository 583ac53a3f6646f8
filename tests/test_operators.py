"""Tests for the generic operators against brute force, on inputs with skewed keys, ties and nulls."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from billfold.operators.components import find_connected_components
from billfold.operators.cooccurrence import find_frequent_pairs
from billfold.operators.joins import with_scalar_columns, null_safe_join, lookup_join
from billfold.operators.keys import with_surrogate_id
from billfold.operators.latest import latest_per_key
from billfold.operators.ordered import (
    SLICE_COLUMN,
    with_preceding_max,
    with_running_sums,
)
from billfold.operators.quantiles import lower_median, weighted_quantiles
from billfold.operators.ranking import top_n_per_group
from billfold.operators.sampling import stratified_sample
from billfold.operators.spelling import find_closest_spelling
from tests.comparison import assert_same_rows, group_rows

SKEWED_KEYS = ["hot"] * 5 + [None, "", "a", "b"]


def test_null_keys_match_in_null_safe_join_but_not_in_lookup_join(spark):
    df = spark.createDataFrame([("a",), ("",), (None,), ("z",)], "key string")
    lookup_df = spark.createDataFrame(
        [("a", 1), ("", 2), (None, 3)], "key string, value int"
    )
    assert dict(null_safe_join(df, lookup_df, ["key"]).collect()) == {
        "a": 1,
        "": 2,
        None: 3,
        "z": None,
    }
    assert dict(lookup_join(df, lookup_df, "key").collect()) == {
        "a": 1,
        "": 2,
        None: None,
        "z": None,
    }


def test_scalar_columns_from_empty_dataframe_are_null(spark):
    empty_df = spark.range(0).toDF("total")
    assert with_scalar_columns(spark.range(2), empty_df).collect() == [
        (0, None),
        (1, None),
    ]


def test_latest_per_key_keeps_entire_latest_row(spark):
    rows = [("a", 1, "x", 5), ("a", 2, "x", 6), ("a", 2, "y", None), (None, 1, "x", 7)]
    df = spark.createDataFrame(rows, "key string, run int, file string, value int")
    latest = latest_per_key(df, ["key"], ["run", "file"], first_run=F.min("run"))
    assert_same_rows(latest.collect(), [("a", 2, "y", None, 1), (None, 1, "x", 7, 1)])


def test_surrogate_ids_stay_unique_and_stable_when_hashes_collide(spark):
    def assign_ids(rows: list[tuple]) -> dict[str, int]:
        df = spark.createDataFrame(rows, "name string, id bigint")
        return dict(with_surrogate_id(df, ["name"], "id", slots=4).collect())

    names = [(f"firm {number}", None) for number in range(40)]
    initial_ids = assign_ids(names[::2])
    assert assign_ids(names[::2][::-1]) == initial_ids

    extended_ids = assign_ids([*initial_ids.items(), *names[1::2]])
    assert initial_ids.items() <= extended_ids.items()
    assert len(set(extended_ids.values())) == 40 and min(extended_ids.values()) > 0


def test_running_aggregates_carry_across_slices(spark):
    rng = Random(2)
    rows = [
        (rng.choice(SKEWED_KEYS), position, rng.randrange(-9, 10))
        for position in range(300)
    ]
    df = spark.createDataFrame(rows, "key string, place int, value int")
    sliced = df.withColumn(SLICE_COLUMN, expr("place div 7"))
    summed = with_running_sums(sliced, ["key"], ["place"], total=col("value"))
    result = with_preceding_max(
        summed, ["key"], ["place"], zero=expr("IF(value = 0, place, NULL)")
    )

    expected, totals, last_zero = [], Counter(), {}
    for key, position, value in rows:
        totals[key] += value
        expected.append((position, totals[key], last_zero.get(key)))
        if value == 0:
            last_zero[key] = position
    assert_same_rows(result.select("place", "total", "zero").collect(), expected)


def test_top_n_per_group(spark):
    rng = Random(3)
    rows = [
        (rng.choice(SKEWED_KEYS), member, rng.randrange(20)) for member in range(9000)
    ]
    rows.append(("alone", 0, -1))
    df = spark.createDataFrame(rows, "key string, member int, value int")

    expected = []
    for group in group_rows(rows, lambda row: row[0]).values():
        top_rows = sorted(group, key=lambda row: (-row[2], row[1]))[:3]
        total = sum(value for *_, value in group)
        expected += [(*row, rank, total) for rank, row in enumerate(top_rows, 1)]
    assert_same_rows(
        top_n_per_group(df, ["key"], "member", "value", 3).collect(), expected
    )


def test_lower_median(spark):
    rng = Random(4)
    rows = [(rng.choice(SKEWED_KEYS), round(rng.gauss(5, 60))) for _ in range(2000)]
    rows += [("one", 7), ("two", 1), ("two", 900), *[("same", -4)] * 6]
    df = spark.createDataFrame(rows, "key string, value int")
    expected = [
        (key, len(group), median_low(value for _, value in group))
        for key, group in group_rows(rows, lambda row: row[0]).items()
    ]
    assert_same_rows(lower_median(df, ["key"], "value").collect(), expected)


def test_weighted_quantiles_are_within_rank_error_bound(spark):
    rng = Random(5)
    weights = [1, 1, 1, 2, 3, 8, 1000]
    rows = [
        (rng.choice(SKEWED_KEYS), rng.random(), rng.choice(weights))
        for _ in range(30_000)
    ]
    rows += [("lopsided", 1.0, 1), ("lopsided", 2.0, 2**40), ("lopsided", 3.0, 1)]
    df = spark.createDataFrame(rows, "key string, value double, weight bigint")
    quantiles = {"p50": 0.5, "p99": 0.99}
    estimates = weighted_quantiles(df, ["key"], "value", "weight", quantiles).collect()

    groups = group_rows(rows, lambda row: row[0])
    assert len(estimates) == len(groups)
    for estimate in estimates:
        values, group_weights = zip(*sorted(row[1:] for row in groups[estimate.key]))
        cum_weights = [0, *accumulate(group_weights)]
        assert estimate.total_weight == cum_weights[-1]
        for name, quantile in quantiles.items():
            assert (
                cum_weights[bisect_left(values, estimate[name])]
                <= (quantile + 0.001) * cum_weights[-1]
            )
            assert (
                cum_weights[bisect_right(values, estimate[name])]
                >= (quantile - 0.001) * cum_weights[-1]
            )


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark):
    rng = Random(6)
    rows = [(rng.choice(SKEWED_KEYS), number) for number in range(6000)] + [
        ("alone", -1)
    ]

    def draw_sample(rows: list[tuple], seed: int = 0) -> set:
        df = spark.createDataFrame(rows, "key string, number int")
        return set(stratified_sample(df, ["key"], "number", 10, seed).collect())

    sample = draw_sample(rows)
    sizes = Counter(key for key, _ in rows)
    assert Counter(row.key for row in sample) == {
        k: math.ceil(n / 10) for k, n in sizes.items()
    }
    assert {row.key: row.stratum_size for row in sample} == sizes
    assert 2700 < sum(row.number for row in sample) / len(sample) < 3300
    assert draw_sample(rows[::-1]) == sample != draw_sample(rows, seed=1)


@pytest.mark.parametrize("large_basket", [3, 1000])
def test_frequent_pairs_are_exact_regardless_of_large_basket_threshold(
    spark, large_basket
):
    rng = Random(7)
    baskets = [rng.choices(range(40), k=rng.choice([1, 2, 5, 12])) for _ in range(60)]
    baskets += [range(60), range(20, 70), range(0, 70, 2)]
    rows = [
        (basket_id, f"item {item}")
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    df = spark.createDataFrame(rows, "number int, good string")

    itemsets = [sorted({f"item {item}" for item in items}) for items in baskets]
    item_counts = Counter(item for items in itemsets for item in items)
    pair_counts = Counter(pair for items in itemsets for pair in combinations(items, 2))
    expected = [
        (a, b, support, item_counts[a], item_counts[b], len(baskets))
        for (a, b), support in pair_counts.items()
        if support >= 3
    ]
    assert_same_rows(
        find_frequent_pairs(df, "number", "good", 3, large_basket).collect(), expected
    )


def test_frequent_pairs_avoid_self_join_on_large_basket(spark):
    """Self-joining the 200,000 items in basket -1 would produce 20 billion pairs."""
    num_items = 200_000
    df = spark.range(num_items).selectExpr(
        "explode(array(-1, id div 2 * 2, id div 2 * 2 + 1)) AS basket", "id AS item"
    )
    pairs = find_frequent_pairs(df, "basket", "item", 3)
    assert pairs.groupBy(expr("item_b - item_a"), "baskets_both").count().collect() == [
        (1, 3, num_items // 2)
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(8).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((400, leaf) for leaf in range(300, 400))]
    edges += [(500, 501), (501, 502), (502, 500), (501, 500), (600, 600)]
    roots = find_connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect()

    expected = {0: range(1, 200), 300: range(301, 401), 500: (501, 502)}
    assert_same_rows(
        roots, [(node, root) for root, nodes in expected.items() for node in nodes]
    )


def edit_distance(source: str, target: str) -> int:
    cost = defaultdict(int)
    for i, j in product(range(len(source) + 1), range(len(target) + 1)):
        if i and j:
            substitution_cost = cost[i - 1, j - 1] + (source[i - 1] != target[j - 1])
            cost[i, j] = min(substitution_cost, cost[i - 1, j] + 1, cost[i, j - 1] + 1)
        else:
            cost[i, j] = i + j
    return cost[len(source), len(target)]


def test_closest_spelling_matches_every_text_within_one_edit(spark):
    rng = Random(9)

    def generate_words(count: int) -> set[str]:
        alphabet = "aAbéÉ \U0001f332"
        return {
            "".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(count)
        }

    texts = generate_words(400)
    known_names = generate_words(120)
    result = find_closest_spelling(
        spark.createDataFrame(
            [(text,) for text in (*texts, "far too long " * 99_999)], ["text"]
        ),
        "text",
        spark.createDataFrame([(name,) for name in known_names], ["name"]),
        "name",
    )
    closest = {
        t: min((edit_distance(t.lower(), k.lower()), k) for k in known_names)
        for t in texts
    }
    expected = [
        (text, name, distance)
        for text, (distance, name) in closest.items()
        if distance <= 1
    ]
    assert_same_rows(result.collect(), expected)
