"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Uses an aggregate rather than a window: with map-side partial aggregation, a hot key shuffles
    only one row per task. ``aggregates`` are computed over all of the key's rows and replace any
    columns with the same names.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest_row = F.max(struct(*dict.fromkeys([*order_by, *value_columns]))).alias(
        "_winner"
    )
    extra_aggs = [value.alias(name) for name, value in aggregates.items()]
    latest_fields = (f"_winner.{name}" for name in value_columns)
    return (
        df.groupBy(*keys)
        .agg(latest_row, *extra_aggs)
        .select(*keys, *latest_fields, *aggregates)
    )
