"""Consecutive row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, greatest, lit, pmod, sqrt, xxhash64

from billfold.operators.ordered import (
    SLICE_COLUMN,
    slice_sums,
    running_sum_in_group,
    with_offsets,
)


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    key_col: str,
    order_cols: Sequence[str],
    group_size: Column,
) -> DataFrame:
    """Add zero-based row numbers per non-null ``key_col``, independent of input partitioning.

    Each group is split into slices by a hash of ``order_cols``. The slice count scales with the
    square root of the estimated ``group_size``, keeping both the rows per slice and the slices per
    group small.
    """
    n_slices = greatest(ceil(sqrt(group_size) / 4), lit(1))
    sliced = df.withColumn(SLICE_COLUMN, pmod(xxhash64(*order_cols), n_slices))
    offsets = with_offsets(slice_sums(sliced, [key_col], lit(1)), [key_col])
    row_number = running_sum_in_group(lit(1), [key_col], order_cols) - 1
    return sliced.join(offsets, [SLICE_COLUMN, key_col]).select(
        *df.columns, row_number.alias(output_col)
    )
