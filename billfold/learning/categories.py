"""Derive spend categories from line item descriptions.

Candidate categories are unigrams and bigrams that occur in enough lines, and each description is
assigned its highest-scoring term. Terms are scored by inverse document frequency, as in TF-IDF,
and bigrams also by how consistently their words co-occur. For example, "bench vice" outranks
generic terms such as "coated" and "per week". A second pass weights each term by its win rate,
which removes qualifiers that happen to be rare. The number of categories is determined by the
data, and each has a human-readable name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    max_by,
    md5,
    regexp_extract_all,
    split,
    struct,
    transform,
    unhex,
    when,
)

from billfold.model.measures import LINE_ITEM_COUNT, TOTAL_LINE_ITEM_SPEND
from billfold.operators.joins import with_scalar_columns, null_safe_join
from billfold.sources.scratch import checkpoint

UNCATEGORISED = "(other)"

_WORD_PATTERN = r"\p{L}{2,}"
# Bigrams never span these punctuation marks or a hyphen surrounded by whitespace.
_CLAUSE_BREAK_PATTERN = r"[,;:.!?()\[\]{}/|\u2013\u2014]|\s-\s"


def categorise(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return each description in the line fact table with its ``category``, line count and spend.

    A term is a candidate category if at least ``min_share`` of all lines contain it.
    """
    # Normalise case, digits and punctuation so that most one-off descriptions map to the same text
    # as other descriptions.
    clauses = transform(
        split(lower("description"), _CLAUSE_BREAK_PATTERN),
        lambda clause: array_join(
            regexp_extract_all(clause, lit(_WORD_PATTERN), 0), " "
        ),
    )
    normalised_text = array_join(array_remove(clauses, ""), ",")
    descriptions = checkpoint(
        lines.groupBy("description")
        .agg(LINE_ITEM_COUNT.over_rows(), TOTAL_LINE_ITEM_SPEND.over_rows())
        .withColumn("wording", normalised_text)
        .withColumn("wording_id", unhex(md5("wording")))
    )
    by_wording = descriptions.groupBy("wording_id", "wording")
    terms = _extract_terms(by_wording.agg(F.sum("line_item_count").alias("lines")))
    total_lines = descriptions.agg(F.sum("line_item_count").alias("all_lines"))
    candidates = null_safe_join(
        terms, _score_terms(terms, total_lines, min_share), ["term"], "inner"
    )
    assignments = _winners(_weight_by_win_rate(checkpoint(candidates)))
    return null_safe_join(descriptions, assignments, ["wording_id"]).select(
        coalesce("category", lit(UNCATEGORISED)).alias("category"),
        "description",
        "line_item_count",
        "total_line_item_spend",
    )


def _winners(candidates: DataFrame) -> DataFrame:
    top_term = max_by("term", struct("score", "term"))
    return candidates.groupBy("wording_id").agg(top_term.alias("category"))


def _weight_by_win_rate(candidates: DataFrame) -> DataFrame:
    """Scale each term's score by the share of its lines on which it ranks first."""
    win_count = F.sum(when(col("term") == col("category"), col("lines")).otherwise(0))
    with_category = candidates.join(_winners(candidates), "wording_id")
    win_rates = with_category.groupBy("term").agg(
        (win_count / F.sum("lines")).alias("win_rate")
    )
    with_win_rate = null_safe_join(candidates, win_rates, ["term"], "inner")
    return with_win_rate.withColumn("score", col("score") * col("win_rate"))


def _extract_terms(wordings: DataFrame) -> DataFrame:
    """Explode each normalised description into its distinct unigrams and within-clause bigrams."""
    clauses = "transform(split(wording, ','), clause -> split(clause, ' '))"
    bigrams = "transform(words, (word, i) -> concat_ws(' ', word, get(words, i + 1)))"
    terms = f"array_distinct(flatten(transform({clauses}, words -> concat(words, {bigrams}))))"
    return wordings.selectExpr(
        "wording_id", "lines", f"explode(array_remove({terms}, '')) AS term"
    )


def _score_terms(
    terms: DataFrame, total_lines: DataFrame, min_share: float
) -> DataFrame:
    """Score unigrams by IDF, and bigrams by twice their IDF times their co-occurrence strength."""
    term_counts = with_scalar_columns(
        terms.groupBy("term").agg(F.sum("lines").alias("lines")), total_lines
    )
    frequent_terms = checkpoint(
        term_counts.filter(col("lines") >= col("all_lines") * min_share)
    )
    term_stats = frequent_terms.selectExpr(
        "*",
        "substring_index(term, ' ', 1) AS first",
        "substring_index(term, ' ', -1) AS last",
    )
    for word_col in ("first", "last"):
        word_counts = frequent_terms.selectExpr(
            f"term AS {word_col}", f"lines AS {word_col}_lines"
        )
        term_stats = null_safe_join(term_stats, word_counts, [word_col], "inner")
    cooccurrence = "lines / sqrt(double(first_lines) * last_lines)"
    return term_stats.selectExpr(
        "term",
        f"ln(1 + all_lines / lines) * IF(term = first, 1, 2 * {cooccurrence}) AS score",
    )
