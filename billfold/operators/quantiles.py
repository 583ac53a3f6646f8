"""Exact and approximate quantiles per group, without collecting a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, signum, sqrt

from billfold.operators.joins import null_safe_join
from billfold.operators.ordered import (
    SLICE_COLUMN,
    slice_sums,
    running_sum_in_group,
    with_offsets,
)

SKETCH_ACCURACY = 10_000
SUMMARY_POINTS = 1_000


def lower_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each group's ``row_count`` and exact lower ``median`` of a non-null numeric column.

    Values are counted in buckets that widen with the square root of the value, which limits both
    the buckets per group and the distinct values per bucket. Only the median's bucket is sorted.
    """
    bucket = floor(signum(value_column) * sqrt(F.abs(value_column)))
    histogram = df.groupBy(*keys, value_column).count().withColumn(SLICE_COLUMN, bucket)
    median_bucket = with_offsets(
        slice_sums(histogram, keys, col("count")), keys
    ).filter("2 * sum_before < group_sum AND 2 * (sum_before + slice_sum) >= group_sum")
    return (
        null_safe_join(histogram, median_bucket, [*keys, SLICE_COLUMN], "inner")
        .withColumn("reached", running_sum_in_group(col("count"), keys, [value_column]))
        .filter("2 * (reached - count) < group_sum AND 2 * reached >= group_sum")
        .selectExpr(*keys, "group_sum AS row_count", f"{value_column} AS median")
    )


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's ``total_weight`` and named quantiles, given positive integer weights.

    Spark's quantile sketch doesn't support weights, and the cost of replicating rows would grow
    with the total weight. Instead, one sketch is built per bit of the weight. Each is split into
    ``SUMMARY_POINTS`` equal-frequency buckets, whose medians are then ranked together. Each result
    is an input value whose rank error is within 0.06% of the total weight.
    """
    fractions = ", ".join(
        f"{(i + 0.5) / SUMMARY_POINTS}D" for i in range(SUMMARY_POINTS)
    )
    set_bits = f"filter(sequence(0, int(log2({weight_column})) + 1), bit -> getbit({weight_column}, bit) = 1)"
    summaries = (
        df.selectExpr(*keys, value_column, f"explode({set_bits}) AS bit")
        .groupBy(*keys, "bit")
        .agg(
            expr("shiftleft(count(*), bit) AS mass"),
            expr(
                f"percentile_approx({value_column}, array({fractions}), {SKETCH_ACCURACY}) AS points"
            ),
        )
    )
    running_window = Window.partitionBy(*keys).orderBy("point")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    points = summaries.select(
        *keys, "mass", explode("points").alias("point")
    ).withColumns(
        {
            "reached": F.sum("mass").over(running_window),
            "whole": F.sum("mass").over(full_window),
        }
    )
    return points.groupBy(*keys).agg(
        expr(f"max(whole) div {SUMMARY_POINTS} AS total_weight"),
        *(
            expr(f"min(point) FILTER (WHERE reached >= {quantile}D * whole) AS {name}")
            for name, quantile in quantiles.items()
        ),
    )
