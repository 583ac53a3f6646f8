"""Per-row group totals, with skew handling for hot keys."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count, least, lit, struct

from billfold.operators.joins import null_safe_join
from billfold.sources.scratch import materialise

# A key above this share of all rows, or above this row count, is never shuffled to a single task.
HOT_KEY_SHARE = 0.001
HOT_KEY_ROWS = 1_000_000


class TotalsSpec(NamedTuple):
    """Named aggregates grouped by a key and the additional ``within`` columns."""

    aggregates: Mapping[str, Column]
    within: Sequence[str] = ()

    def record(self, window: WindowSpec | None = None) -> Column:
        """Return the aggregates as one struct, for use in ``agg`` or over a window."""
        named_aggs = self.aggregates.items()
        return struct(
            *(
                (agg.over(window) if window else agg).alias(name)
                for name, agg in named_aggs
            )
        )


def with_totals(
    rows: DataFrame, key: str, stored: DataFrame | None = None, **totals: TotalsSpec
) -> DataFrame:
    """Add each of the totals as a struct column. Null is treated as a regular grouping value.

    Joining totals back shuffles all rows once per total when there are too many keys to broadcast.
    Instead, rows with regular keys are shuffled once and all their totals are computed with
    windows. Only hot keys are aggregated and joined, which distributes them across tasks.

    This takes several passes over the data. If ``rows`` has expensive columns that no total needs,
    pass the same rows without those columns as ``stored``.
    """
    stored = rows if stored is None else stored
    threshold = least(
        stored.agg(count("*")).scalar() * HOT_KEY_SHARE, lit(HOT_KEY_ROWS)
    )
    hot_keys = materialise(
        stored.groupBy(key).count().filter(col("count") > threshold).select(key)
    )
    regular_rows = null_safe_join(rows, hot_keys, [key], "left_anti").repartition(key)
    hot_rows, hot_agg_input = (
        null_safe_join(df, hot_keys, [key], "left_semi") for df in (rows, stored)
    )
    for name, spec in totals.items():
        group_keys = [key, *spec.within]
        regular_rows = regular_rows.withColumn(
            name, spec.record(Window.partitionBy(*group_keys))
        )
        hot_totals = materialise(
            hot_agg_input.groupBy(*group_keys).agg(spec.record().alias(name))
        )
        hot_rows = null_safe_join(hot_rows, hot_totals, group_keys)
    return regular_rows.unionByName(hot_rows)
