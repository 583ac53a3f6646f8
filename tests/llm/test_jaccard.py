"""Tests for the prefix-filtered Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest
from pyspark.sql.functions import lit

from billfold.definitions import load_definition
from billfold.llm import jaccard, queries
from billfold.llm.jaccard import (
    JaccardJoin,
    similar_pairs,
    find_similarity_components,
    without_near_duplicates,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    replace_random_words,
    generate_text,
    words,
)


def build_shingles(text: str | None, join: JaccardJoin) -> frozenset[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - join.shingle_words + 1, min(len(tokens), 1)))
    return frozenset(
        tuple(tokens[start : start + join.shingle_words]) for start in starts
    )


def brute_force_jaccard_join(
    rows: list[tuple], join: JaccardJoin = JaccardJoin()
) -> list[tuple]:
    shingle_sets = [build_shingles(text, join) for _, text in rows]
    threshold = Fraction(str(join.threshold))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]
    results = []
    for (doc_id, _), shingles, members in zip(
        rows, shingle_sets, find_connected_components(len(rows), edges), strict=True
    ):
        member_ids = [
            rows[member][0] for member in members if rows[member][0] is not None
        ]
        results.append(
            (doc_id, len(shingles), min(member_ids, default=None), len(members))
        )
    return results


def test_clusters_borderline_duplicates_chains_and_shared_templates(documents):
    rng = random.Random(1)
    base = generate_text(rng, 200)
    template = generate_text(rng, 100)
    chain = [generate_text(rng, 150)]
    while len(chain) < 12:
        chain.append(replace_random_words(rng, chain[-1], 3))
    texts = [
        *chain,
        *(replace_random_words(rng, base, rng.randrange(1, 6)) for _ in range(80)),
    ]
    texts += [
        f"{template} {generate_text(rng, rng.randrange(8, 30))}" for _ in range(60)
    ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts, strict=True))
    assert_same_rows(
        find_similarity_components(documents(rows)).collect(),
        brute_force_jaccard_join(rows),
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(1, 0.8, verify_cost=99),
        JaccardJoin(1, 0.7, max_matches=1),
        JaccardJoin(2, 0.15),
    ],
)
def test_small_sets_from_small_vocabulary_match_brute_force(documents, join):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, rng.randrange(1, 22), 16))) for i in range(250)]
    assert_same_rows(
        find_similarity_components(documents(rows), join).collect(),
        brute_force_jaccard_join(rows, join),
    )


def test_handles_edge_cases_and_similarity_at_threshold(documents):
    tokens = words(random.Random(3), 30_000, 10**9)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "ONE"),
        (21, "Two Words"),
        (22, "two\twords\n"),
    ]
    rows += [
        (23, "É"),
        (24, "é"),
        (25, "a\u00a0b"),
        (26, "a b"),
        (None, "one"),
        (None, "alone"),
    ]
    rows += [
        (30, " ".join(tokens[:104])),
        (31, " ".join(tokens[:84])),
        (32, " ".join(tokens[21:104])),
    ]
    rows += [
        (40, " ".join(tokens)),
        (41, " ".join(tokens[9:])),
        (20, "ONE"),
        (20, "another text"),
    ]
    docs_df = documents(rows).withColumns(
        dict.fromkeys(["size", "node", "component_id"], lit(1))
    )
    actual = find_similarity_components(docs_df).collect()
    assert_same_rows(actual, brute_force_jaccard_join(rows))
    assert {row.doc_id for row in actual if row.component_id == 30} == {30, 31}


@pytest.mark.parametrize("misleading", [False, True])
def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    documents, monkeypatch, misleading
):
    pair_counts = []

    def with_pair_count(func):
        def wrapper(*args):
            pair_counts.append((pairs_df := func(*args)).count())
            return pairs_df

        return wrapper

    for name in ("_central_partners", "_candidates"):
        monkeypatch.setattr(jaccard, name, with_pair_count(getattr(jaccard, name)))
    rng = random.Random(4)
    base = generate_text(rng, 150)
    texts = [f"{replace_random_words(rng, base, 1)} {i}" for i in range(2000)]
    texts += [
        " ".join(base.split()[start : start + 60]) for start in range(0, 91, 10)
    ] * misleading
    components = find_similarity_components(documents(enumerate(texts))).collect()
    assert {row.doc_id for row in components if row.component_id == 0} == set(
        range(2000)
    )
    assert sum(pair_counts) <= (3 if misleading else 1) * len(texts)


def test_prunes_candidate_pairs_for_dissimilar_variants(documents, monkeypatch):
    original_candidates = jaccard._candidates
    candidate_counts = []

    def candidates_spy(*args):
        candidate_counts.append((pairs_df := original_candidates(*args)).count())
        return pairs_df

    monkeypatch.setattr(jaccard, "_candidates", candidates_spy)
    rng = random.Random(6)
    base = generate_text(rng, 150)
    rows = [(i, replace_random_words(rng, base, i % 8)) for i in range(600)]
    assert_same_rows(
        find_similarity_components(documents(rows)).collect(),
        brute_force_jaccard_join(rows),
    )
    assert sum(candidate_counts) < len(rows)


def test_adaptive_prefixes_stop_before_frequent_shingles(spark):
    # Sets of size 100 need an overlap of 89, so a fifth match would pull the 85 frequent shingles in.
    rare = list(range(100))
    frequent = list(range(1000, 1085))
    shingle_sets = [
        rare,
        *([*range(start, start + 15), *frequent] for start in range(2000, 6000, 20)),
    ]
    rows = [
        (node, len(shingles), shingles)
        for node, shingles in enumerate(shingle_sets * 2)
    ]
    shingles_df = spark.createDataFrame(
        rows, "node long, size long, shingles array<long>"
    )
    prefixes_df = jaccard._build_adaptive_prefixes(shingles_df, JaccardJoin()).filter(
        "node IN (0, 1)"
    )
    assert dict(prefixes_df.select("node", "matches").collect()) == {0: 8, 1: 4}


def test_deduplication_keeps_one_row_per_component(documents):
    rng = random.Random(5)
    base = generate_text(rng, 100)
    rows = [
        (9, base),
        (3, replace_random_words(rng, base, 1)),
        (None, base),
        (4, ""),
        (5, ""),
        (6, None),
    ]
    docs_df = documents([*rows, *rows]).withColumns({"row": lit(1), "document": lit(2)})
    deduped_df = without_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.collect(), [(*row, 1, 2) for row in (rows[1], *rows[3:])]
    )


@pytest.mark.parametrize("join", [JaccardJoin(), JaccardJoin(1, 0.7)])
def test_returns_all_similar_pairs_and_each_exact_duplicate_once(documents, join):
    rng = random.Random(7)
    base = generate_text(rng, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *(replace_random_words(rng, base, i % 6) for i in range(60)),
    ]
    texts += [" ".join(words(rng, rng.randrange(1, 22), 16)) for _ in range(100)]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts, strict=True))

    canonical_ids, expected = {}, []
    for doc_id, text in sorted(rows):
        if (shingles := build_shingles(text, join)) and canonical_ids.setdefault(
            shingles, doc_id
        ) != doc_id:
            expected.append((canonical_ids[shingles], doc_id, len(shingles), 1.0))
    for a, b in combinations(canonical_ids, 2):
        if len(a & b) >= Fraction(str(join.threshold)) * len(a | b):
            expected.append(
                (
                    canonical_ids[a],
                    canonical_ids[b],
                    len(a & b),
                    len(a & b) / len(a | b),
                )
            )
    docs_df = documents([*rows, *rows[:30], (None, base)]).withColumn(
        "other_id", lit(1)
    )
    assert_same_rows(similar_pairs(docs_df, join).collect(), expected)


def test_empty_input(documents):
    assert similar_pairs(documents([])).collect() == []
    assert without_near_duplicates(documents([])).collect() == []


def test_jaccard_components_query_matches_duckdb(spark, medium_dir):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'")
    expected = conn.sql(load_definition("jaccard_components")).fetchall()
    assert_same_rows(queries.jaccard_components(spark, medium_dir).collect(), expected)
