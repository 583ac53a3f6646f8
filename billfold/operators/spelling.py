"""Fuzzy string matching within edit distance 1, without approximation or all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, levenshtein, lit, lower, sequence, struct

from billfold.operators.joins import null_safe_join
from billfold.operators.partitions import repartition_for_compute

_PATTERN_COLUMNS = ("before_wildcard", "after_wildcard")


def find_closest_spelling(
    texts: DataFrame, text_column: str, candidates: DataFrame, candidate_column: str
) -> DataFrame:
    """Return the closest candidate within one edit of each distinct text, and its ``distance``.

    Matching is case-insensitive, and ties go to the smallest candidate. Unmatched texts are omitted.

    Two strings are within one edit if and only if they share a pattern with a one-character
    wildcard. Only the smallest candidate per pattern is kept before the join, so a common pattern
    contributes one row instead of causing a many-to-many join.
    """
    texts, candidates = (
        _filter_by_similar_length(texts, text_column, candidates, candidate_column),
        _filter_by_similar_length(candidates, candidate_column, texts, text_column),
    )
    pattern_index = (
        _explode_wildcard_patterns(candidates, candidate_column)
        .groupBy(*_PATTERN_COLUMNS)
        .agg(F.min(candidate_column).alias(candidate_column))
    )
    distance = levenshtein(lower(text_column), lower(candidate_column), 1)
    return (
        null_safe_join(
            _explode_wildcard_patterns(texts, text_column),
            pattern_index,
            _PATTERN_COLUMNS,
            "inner",
        )
        .withColumn("distance", distance)
        .filter("distance >= 0")
        .groupBy(text_column)
        .agg(F.min(struct("distance", candidate_column)).alias("best"))
        .select(text_column, f"best.{candidate_column}", "best.distance")
    )


def _filter_by_similar_length(
    df: DataFrame, column: str, other_df: DataFrame, other_column: str
) -> DataFrame:
    """Drop strings whose length rules out a match, as pattern generation is quadratic in length."""
    length = F.length(lower(other_column))
    valid_lengths = other_df.select(
        explode(sequence(length - 1, length + 1)).alias("length")
    )
    df_with_length = df.select(column, F.length(lower(column)).alias("length"))
    return null_safe_join(df_with_length, valid_lengths.distinct(), ["length"], "inner")


def _explode_wildcard_patterns(df: DataFrame, column: str) -> DataFrame:
    """Insert (even steps) or substitute (odd steps) a wildcard at every position of each string.

    A pattern consists of the hashes of the prefix and suffix around the wildcard. Step -1 is the
    unedited string, so that an exact match isn't masked by a smaller candidate one edit away.
    """
    words = repartition_for_compute(df.select(column), column).withColumn(
        "word", lower(column)
    )
    steps = words.withColumn("step", explode(sequence(lit(-1), 2 * F.length("word"))))
    return steps.selectExpr(
        column,
        "IF(step < 0, NULL, xxhash64(left(word, int(step / 2)))) AS before_wildcard",
        "xxhash64(substr(word, int((step + 3) / 2))) AS after_wildcard",
    )
