"""Top-N ranking per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, when, xxhash64

NUM_SALTS = 1024


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], member_column: str, value_column: str, n: int
) -> DataFrame:
    """Return each group's top ``n`` members by value, breaking ties by ascending member.

    Adds ``rank`` and ``group_total``, the sum of the value over all members. Each group is first
    ranked in ``NUM_SALTS`` salt buckets, so only each bucket's top rows are shuffled to one task.
    """
    order_by = [desc(value_column), member_column]

    def select_top_n(
        candidates: DataFrame, partition_keys: list[str], contribution: Column
    ) -> DataFrame:
        rank_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {
            "rank": row_number().over(rank_window),
            "group_total": F.sum(contribution).over(full_window),
        }
        return candidates.withColumns(columns).filter(col("rank") <= n)

    salted = df.withColumn("_salt", pmod(xxhash64(member_column), lit(NUM_SALTS)))
    top_per_salt = select_top_n(salted, [*keys, "_salt"], col(value_column))
    salt_subtotal = when(col("rank") == 1, col("group_total"))
    return select_top_n(top_per_salt, list(keys), salt_subtotal).drop("_salt")
