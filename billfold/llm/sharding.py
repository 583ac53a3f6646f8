"""Assigns groups of rows to shards, balancing several weights at once.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., "Heuristics for vector
bin packing", 2011): largest first, each group goes to the shard whose residual capacity has the
highest dot product with the group's weights, both normalized by the target load per shard.

The heuristic is sequential, so it is parallelized over *lanes*: partitions that each get a fraction
of every shard's residual capacity. Groups are assigned in *tiers* of decreasing size. Each tier
starts from the actual residual capacity, which corrects the per-lane rounding of earlier tiers.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    crc32,
    floor,
    greatest,
    length,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from billfold.llm import arrays
from billfold.llm.numbering import with_row_numbers
from billfold.llm.runtime import stored, unwrap_struct, to_utf8_bytes
from billfold.llm.tokens import Encoder, token_count, tokenize
from billfold.operators.joins import null_safe_join, union_all
from billfold.operators.partitions import repartition_for_compute
from billfold.shipping import ship_package

_TIER_RATIO = 256.0
_PARTS_PER_SHARE = 16
_FILLERS_PER_BIN = 2


def compute_document_stats(
    docs: DataFrame, encoder: Encoder, record_overhead: int = 16
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``n_tokens``, ``text_crc32`` and ``text_hash`` for each row.

    ``size`` is the record's size in a shard: the text's UTF-8 byte length plus ``record_overhead``.
    Null text is treated as empty.
    """
    content = to_utf8_bytes("text")
    stats_df = docs.select(
        "doc_id",
        "text",
        (length(content).cast("long") + record_overhead).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64(content).alias("text_hash"),
    )
    return (
        tokenize(stats_df, encoder)
        .withColumn("n_tokens", token_count("ids"))
        .drop("ids")
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    group_col: str,
    weight_cols: Sequence[str],
    key_col: str = "doc_id",
    groups_per_lane: int = 30_000,
) -> DataFrame:
    """Add a ``shard`` that balances ``weight_cols`` and row count, and a consecutive ``slot``.

    The first weight is also a capacity constraint: a group goes to a shard where that weight fits,
    falling back to the one with the most free capacity. Rows with the same ``group_col`` value,
    including null, are co-located. A group is split, by ``key_col``, only if it alone exceeds the
    per-shard target for the first weight.

    Null and negative weights count as 0. Every row gets a slot, including duplicates and rows with
    null keys. Ties are broken by hash, so the result doesn't depend on partitioning. All columns
    are preserved, except that existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("There has to be at least one shard.")
    ship_package(df.sparkSession)
    loads = [
        *(greatest(col(name).cast("double"), lit(0)) for name in weight_cols),
        lit(1.0),
    ]
    items_df = stored(df).select(
        struct("*").alias("row"),
        array(*loads).alias("load"),
        xxhash64(group_col).alias("group"),
        xxhash64(key_col, group_col).alias("tie"),
    )
    load_sum = _sum_load_vectors(len(loads))
    total_load = np.array(items_df.agg(load_sum).first()[0], float)
    target_load = np.where(total_load > 0, total_load / n_shards, 1.0)
    items_df = _split_oversized(items_df, target_load[0])

    max_load_ratio = greatest(
        lit(0), *(col("load")[d] / target for d, target in enumerate(target_load))
    )
    tier = greatest(floor(-log(_TIER_RATIO, max_load_ratio)), lit(0))
    groups_df = stored(items_df.groupBy("group").agg(load_sum).withColumn("tier", tier))
    residual = np.ones((n_shards, len(loads)))
    assignment_dfs = [df.sparkSession.range(0).selectExpr("id AS group", "0 AS shard")]
    tier_stats_df = groups_df.groupBy("tier").agg(count("*"), load_sum)
    for tier_id, n_groups, tier_load in sorted(tier_stats_df.collect()):
        tier_df = groups_df.filter(col("tier") == tier_id)
        n_lanes = math.ceil(n_groups / groups_per_lane)
        assignment_dfs.append(
            stored(
                _assign_tier_to_shards(
                    tier_df, n_lanes, tier_load / target_load, residual, target_load
                )
            )
        )
        for shard, load in assignment_dfs[-1].groupBy("shard").agg(load_sum).collect():
            residual[shard] -= load / target_load

    sharded_df = null_safe_join(
        items_df, union_all(assignment_dfs).select("group", "shard"), ["group"], "inner"
    )
    numbered_df = with_row_numbers(
        stored(sharded_df.select("row", "tie", "shard")),
        "slot",
        "shard",
        ["tie"],
        lit(target_load[-1]),
    )
    return unwrap_struct(numbered_df, "row", "shard", "slot")


def _sum_load_vectors(n_dims: int) -> Column:
    return array(*(F.sum(col("load")[d]) for d in range(n_dims))).alias("load")


def _split_oversized(items_df: DataFrame, target_load: float) -> DataFrame:
    """Salt the key of each group that exceeds ``target_load`` to split it into small subgroups.

    There are fewer oversized groups than shards, so they are safe to broadcast.
    """
    sizes_df = items_df.groupBy("group").agg(
        (F.sum(col("load")[0]) / target_load).alias("shares")
    )
    oversized_df = broadcast(stored(sizes_df.filter("shares > 1")))
    salt = pmod("tie", ceil(col("shares") * _PARTS_PER_SHARE))
    return items_df.join(oversized_df, "group", "left").withColumn(
        "group", xxhash64("group", salt)
    )


def _assign_tier_to_shards(
    groups_df: DataFrame,
    n_lanes: int,
    tier_load: np.ndarray,
    residual: np.ndarray,
    target_load: np.ndarray,
) -> DataFrame:
    """Assign each group a ``shard``. Lanes get capacity by their fraction of ``tier_load``."""

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group")
        vectors = (
            arrays.flatten_lists(lane["load"])[0].reshape(len(lane), -1) / target_load
        )
        load_fraction = vectors.sum(axis=0) / np.where(tier_load > 0, tier_load, 1)
        shard_ids = assign_vectors_to_bins(
            vectors, residual * load_fraction, seed=lane["lane"][0].as_py()
        )
        return lane.select(["group", "load"]).append_column(
            "shard", pa.array(shard_ids)
        )

    partitioned_df = repartition_for_compute(
        groups_df.withColumn("lane", pmod("group", lit(n_lanes))), "lane"
    )
    schema = "group long, load array<double>, shard int"
    return partitioned_df.groupBy("lane").applyInArrow(pack_lane, schema)


def assign_vectors_to_bins(
    vectors: np.ndarray, capacity: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Assign each vector a bin by the dot-product heuristic. ``seed`` sets the tie-break order."""
    bins = np.random.default_rng(seed).permutation(len(capacity))
    residual = capacity[bins]
    assignments = np.empty(len(vectors), np.int32)
    free_capacity = residual[:, 0]
    for idx in _get_placement_order(vectors, _FILLERS_PER_BIN * len(bins)):
        vector = vectors[idx]
        best_bin = np.where(
            free_capacity >= vector[0], residual @ vector, -np.inf
        ).argmax()
        if free_capacity[best_bin] < vector[0]:
            best_bin = free_capacity.argmax()
        residual[best_bin] -= vector
        assignments[idx] = bins[best_bin]
    return assignments


def _get_placement_order(vectors: np.ndarray, n_fillers: int) -> np.ndarray:
    """Return indices sorted by largest component, descending, with fillers last to balance bins.

    Fillers are the ``n_fillers`` vectors with the smallest first weight. A plain descending sort by
    size would end with a long run of short rows, all assigned to whichever bins have bytes free.
    """
    main_idx, filler_idx = np.split(
        np.argsort(-vectors[:, 0], kind="stable"), [-n_fillers]
    )
    main_idx.sort()
    return np.concatenate(
        [
            main_idx[np.argsort(-vectors[main_idx].max(axis=1), kind="stable")],
            filler_idx,
        ]
    )
