"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, shiftright, xxhash64

from billfold.operators.joins import null_safe_join
from billfold.operators.ordered import (
    SLICE_COLUMN,
    slice_sums,
    running_sum_in_group,
    with_offsets,
)

_SLICE_BITS = 12


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    unique_key: str,
    rate_denominator: int,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample ``1 / rate_denominator`` of each stratum, rounding the sample size up.

    Adds ``stratum_size`` and the sample size, ``drawn``. The rows with the lowest key hashes are
    selected. Counting hashes by their leading bits identifies the slices that contain those rows,
    so only about as many rows are sorted as are sampled, and never a whole stratum in one task.
    """
    hashed = df.withColumn("_lot", xxhash64(lit(seed), unique_key)).withColumn(
        SLICE_COLUMN, shiftright("_lot", 64 - _SLICE_BITS)
    )
    candidate_slices = (
        with_offsets(slice_sums(hashed, strata, lit(1)), strata)
        .withColumn(
            "drawn",
            expr(f"(group_sum + {rate_denominator - 1}) div {rate_denominator}"),
        )
        .filter("sum_before < drawn")
    )
    return (
        null_safe_join(hashed, candidate_slices, [*strata, SLICE_COLUMN], "inner")
        .withColumn(
            "_place", running_sum_in_group(lit(1), strata, ["_lot", unique_key])
        )
        .filter("_place <= drawn")
        .selectExpr(*df.columns, "group_sum AS stratum_size", "drawn")
    )
