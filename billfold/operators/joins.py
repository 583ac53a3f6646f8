"""Skew-tolerant many-to-one joins.

Nothing here forces a broadcast. Vendors, customers and invoice numbers grow with the data, so
Spark chooses the join strategy from estimated and then runtime sizes, and shuffles above its
broadcast threshold.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, struct


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on grouping keys using null-safe equality.

    The null-safe comparison also protects against skew. With plain equality Spark reuses the
    partitioning of an aggregate before or after the join, and then won't split an oversized
    partition. Here each side gets its own shuffle, so adaptive query execution can split a hot key
    across tasks.

    If ``keys`` is empty, ``right`` must have at most one row, which is added to every ``left`` row.
    """
    if not keys:
        return with_scalar_columns(left, right)
    aliases = {key: f"_matched_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), join_condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join on a foreign key. Null keys never match; skew is handled as in ``null_safe_join``."""
    return null_safe_join(df, lookup_df.filter(f"`{key}` IS NOT NULL"), [key], how)


def with_scalar_columns(df: DataFrame, single_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row result, such as a grand total, using a scalar subquery."""
    values = single_row.select(struct("*")).scalar()
    return (
        df.withColumn("_attached", values).select("*", "_attached.*").drop("_attached")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
