"""Unique, deterministic surrogate ids that need no global sort or counter.

The natural key is hashed to one of 2**40 slots, and the rare keys that collide are ranked within
their slot. The id combines rank and slot, so hash collisions never produce duplicate ids, and the
same keys get the same ids regardless of ordering or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    pmod,
    xxhash64,
)

NUM_HASH_SLOTS = 2**40


def with_surrogate_id(
    df: DataFrame,
    natural_key: Sequence[str],
    id_column: str,
    slots: int = NUM_HASH_SLOTS,
) -> DataFrame:
    """Assign a positive id to each row of a DataFrame that is unique on ``natural_key``.

    If ``id_column`` already exists, ids previously assigned by this function are preserved, and
    only rows with a null id get a new one.
    """
    if id_column not in df.columns:
        df = df.withColumn(id_column, lit(None).cast("bigint"))
    hashed = df.withColumn("_slot", pmod(xxhash64(*natural_key), lit(slots)) + 1)
    slot_window = Window.partitionBy("_slot").orderBy(
        asc_nulls_last(id_column), *natural_key
    )
    max_existing_id = coalesce(F.max(id_column).over(slot_window), col("_slot") - slots)
    new_rank = count_if(isnull(id_column)).over(slot_window)
    surrogate_id = coalesce(id_column, max_existing_id + new_rank * slots)
    return hashed.withColumn(id_column, surrogate_id).drop("_slot")
