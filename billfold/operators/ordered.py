"""Running aggregates over ordered groups that may be too large for one task.

A window shuffles a whole group to one task, so each group is split into consecutive *slices*.
Windows run within a slice, and one summary row per slice supplies the contribution of earlier
slices. Callers number the slices in ``SLICE_COLUMN``, either with any order-preserving rule or with
``assign_range_slices``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, spark_partition_id

from billfold.operators.joins import null_safe_join
from billfold.sources.scratch import checkpoint

SLICE_COLUMN = "slice_no"

Order = Sequence[Column | str]


def assign_range_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition rows on ``order_by`` into similarly sized slices, for any distribution.

    The range boundaries are sampled, so the result is checkpointed: all downstream reads and
    retried tasks must see the same slices.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def slice_sums(df: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    """Sum ``weight`` per group and slice, as ``slice_sum``."""
    return df.groupBy(*keys, SLICE_COLUMN).agg(F.sum(weight).alias("slice_sum"))


def with_offsets(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each slice's offset (``sum_before``) and the ``group_sum`` to ``slice_sums`` output."""
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    offset = F.sum("slice_sum").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return sums.withColumns(
        {
            "sum_before": coalesce(offset, lit(0)),
            "group_sum": F.sum("slice_sum").over(full_window),
        }
    )


def running_sum_in_slice(
    weight: Column, keys: Sequence[str], order_by: Order
) -> Column:
    """Return the running sum from the start of the slice through the current row."""
    slice_window = Window.partitionBy(SLICE_COLUMN, *keys).orderBy(*order_by)
    return F.sum(weight).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def running_sum_in_group(
    weight: Column, keys: Sequence[str], order_by: Order
) -> Column:
    """Return the running sum within the group. Rows must be joined to their slice offsets."""
    return col("sum_before") + running_sum_in_slice(weight, keys, order_by)


def with_running_sums(
    sliced_df: DataFrame, keys: Sequence[str], order_by: Order, **values: Column
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each non-null value."""

    def add(offset: Column, local_sum: Column) -> Column:
        return coalesce(offset + local_sum, local_sum)

    return _with_running_aggregate(
        sliced_df, keys, order_by, values, F.sum, add, Window.currentRow
    )


def with_preceding_max(
    sliced_df: DataFrame, keys: Sequence[str], order_by: Order, **values: Column
) -> DataFrame:
    """Add each value's maximum over the group's preceding rows, or null if there is none.

    For a struct that starts with the ordering columns, the maximum is the nearest preceding
    non-null value, so this can implement both ``lag`` and "last non-null".
    """
    return _with_running_aggregate(
        sliced_df, keys, order_by, values, F.max, greatest, -1
    )


def _with_running_aggregate(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    values: dict[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    frame_end: int,
) -> DataFrame:
    prefix_names = {name: f"_carried_{name}" for name in values}
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only groups that span multiple slices have a prefix aggregate, so few summary rows remain.
    prefix_aggs = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(
            *(
                aggregate(value).alias(prefix_names[name])
                for name, value in values.items()
            )
        )
        .withColumns(
            {
                name: aggregate(col(name)).over(prefix_window)
                for name in prefix_names.values()
            }
        )
        .dropna(how="all", subset=list(prefix_names.values()))
    )
    slice_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    running_aggs = {
        name: combine(col(prefix_names[name]), aggregate(value).over(slice_window))
        for name, value in values.items()
    }
    joined = null_safe_join(sliced_df, prefix_aggs, [*keys, SLICE_COLUMN])
    return joined.withColumns(running_aggs).drop(*prefix_names.values())
