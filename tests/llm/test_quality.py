"""Tests for the ordinal quality classifier on held-out documents and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from billfold.llm import quality, queries
from billfold.llm.quality import fit_grades, grade_documents, select_documents
from tests.comparison import assert_same_rows, group_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, read_table_rows

RATINGS_SCHEMA = "doc_id long, grade double"


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    example_indices = rng.integers(0, 30, 80)
    word_indices = rng.integers(0, 5, 80)
    shape_features = rng.random((30, quality._NUM_SHAPES))
    levels = rng.integers(0, 4, 30)
    scales = rng.random(5)
    objective = quality._NegativeLogLikelihood(
        levels, example_indices, word_indices, shape_features, scales, 0.3
    )
    params = rng.normal(0, 0.2, 5 + quality._NUM_SHAPES + 3)
    steps = np.eye(len(params)) * 1e-6
    numerical_gradient = [
        (objective(params + step)[0] - objective(params - step)[0]) / 2e-6
        for step in steps
    ]
    assert objective(params)[1] == pytest.approx(numerical_gradient, abs=1e-5)


def test_predicts_unevenly_spaced_grades_on_held_out_texts(spark, documents):
    rng, grades = random.Random(2), [0, 1, 2, 5, 10]
    rows = [
        (i, f"{generate_text(rng, rng.randrange(5, 200))} marker{i % 5}")
        for i in range(1000)
    ]
    ratings_df = spark.createDataFrame(
        [(i, float(grades[i % 5])) for i in range(700)], RATINGS_SCHEMA
    )
    model = fit_grades(documents(rows), ratings_df, max_examples=600)
    assert model.grades.tolist() == grades and (np.diff(model.thresholds) > 0).all()

    for row in grade_documents(documents(rows[700:]), model, min_grade=5).collect():
        assert row.expected_grade == pytest.approx(grades[row.doc_id % 5], abs=0.4)
        assert row.kept == (row.probability > 0.5) == (row.doc_id % 5 >= 3)


def test_generalizes_to_unseen_variants_of_predictive_word(spark, documents):
    rng = random.Random(4)
    # The synthetic toxic word has a different suffix in every text.
    rows = [
        (i, f"{generate_text(rng, 40)} {'Grumbl' if i % 2 else 'G'}{i}e")
        for i in range(400)
    ]
    ratings_df = spark.createDataFrame(
        [(i, 1.0 - i % 2) for i in range(300)], RATINGS_SCHEMA
    )
    graded_df = grade_documents(
        documents(rows[300:]), fit_grades(documents(rows), ratings_df), 1
    )
    assert {row.doc_id for row in graded_df.collect() if row.kept} == set(
        range(300, 400, 2)
    )


@pytest.mark.parametrize("other", [None, "some words"])
def test_handles_grade_with_only_empty_training_texts(spark, documents, other):
    docs_df = documents([(1, ""), (2, other)])
    model = fit_grades(
        docs_df, spark.createDataFrame([(1, 0.0), (2, 1.0)], RATINGS_SCHEMA)
    )
    assert select_documents(docs_df, model, 1).collect() == [(2, other)] * bool(other)


def test_quality_grades_query_classifies_held_out_documents(spark, large_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    labels_df.filter("doc_id % 4 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    kept_by_id = dict(
        queries.quality_grades(spark, str(tmp_path)).select("doc_id", "kept").collect()
    )

    held_out = (
        row
        for row in read_table_rows(large_dir, "labels", *labels_df.columns)
        if row[0] % 4 == 0
    )
    rows_by_grade = group_rows(held_out, lambda row: (1 + row[1]) * (1 - row[2]))
    keep_rates = {
        grade: np.mean([kept_by_id[row[0]] for row in rows])
        for grade, rows in rows_by_grade.items()
    }
    assert keep_rates[queries.CLEAN] > 0.99
    assert keep_rates[queries.JUNK] < 0.03 and keep_rates[queries.TOXIC] < 0.05


def test_handles_edge_cases_duplicates_and_column_collisions(spark, documents):
    rng = random.Random(3)
    rows = [
        (i, "$$$ ### " * 9 if i % 2 else generate_text(rng, 30))
        for i in range(100, 160)
    ]
    ratings = [(i, 1.0 - i % 2) for i, _ in rows] * 2
    ratings += [(None, 1.0), (0, None), (1, 0.0), (999, 7.0)]
    rows += [*enumerate(EDGE_CASE_TEXTS), rows[0], (None, rows[0][1])]
    docs_df = documents(rows).withColumns(
        {name: lit("own") for name in ("kept", "score", "grade")}
    )
    model = fit_grades(docs_df, spark.createDataFrame(ratings, RATINGS_SCHEMA))
    assert model.grades.tolist() == [0, 1]

    graded_rows = grade_documents(docs_df, model, 1).collect()
    assert len(graded_rows) == len(rows) and all(
        0 <= row.probability <= 1 for row in graded_rows
    )
    assert not any(row.kept for row in graded_rows if not (row.text or "").strip())
    assert all(
        row.kept == (row.doc_id % 2 == 0)
        for row in graded_rows
        if (row.doc_id or 0) >= 100
    )
    expected = [
        (row.doc_id, row.text, "own", "own", "own") for row in graded_rows if row.kept
    ]
    assert_same_rows(select_documents(docs_df, model, 1).collect(), expected)


@pytest.mark.parametrize("grade, kept", [(None, True), (2.0, True), (0.0, False)])
def test_ratings_with_fewer_than_two_grades(spark, documents, grade, kept):
    docs_df = documents([(1, "some words")])
    model = fit_grades(docs_df, spark.createDataFrame([(1, grade)], RATINGS_SCHEMA))
    assert grade_documents(docs_df, model, 2).first()[2:] == (grade, float(kept), kept)
    assert grade_documents(documents([]), model, 2).collect() == []
