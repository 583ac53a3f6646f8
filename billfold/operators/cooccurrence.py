"""Exact co-occurrence counts for frequent item pairs, without self-joining the largest baskets.

Three optimisations avoid generating every pair in every basket, without affecting the result:

* An item in fewer than ``min_baskets`` rows can't be in a frequent pair and is dropped first.
* A frequent pair shares at least one basket that is not among the ``min_baskets - 1`` largest of
  either item (prefix filtering). Each item's largest baskets are therefore skipped during candidate
  generation, and only probed afterwards for the candidate pairs.
* Any large basket that still needs a self-join is split into blocks handled by different tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    row_number,
)

from billfold.operators.joins import with_scalar_columns, null_safe_join
from billfold.operators.keys import with_surrogate_id
from billfold.sources.scratch import materialise

LARGE_BASKET_THRESHOLD = 128


def find_frequent_pairs(
    df: DataFrame,
    basket_column: str,
    item_column: str,
    min_baskets: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_baskets`` baskets.

    Includes the basket counts ``baskets_both``, ``baskets_a``, ``baskets_b`` and ``baskets``.
    """
    basket_items = df.select(
        col(basket_column).alias("basket"), col(item_column).alias("item")
    )
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    item_ids = materialise(
        with_surrogate_id(frequent_items.select("item"), ["item"], "id")
    )

    # Items can be long strings, so from here on only their ids are shuffled.
    entries = materialise(
        null_safe_join(basket_items, item_ids, ["item"], "inner")
        .drop("item")
        .distinct()
    )
    basket_sizes = entries.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialise(
        basket_sizes.filter(col("size") > large_basket_threshold)
    )

    entries_with_size = null_safe_join(entries, large_baskets, ["basket"])
    if large_baskets.isEmpty():
        pairs = _count_pairs(entries_with_size, large_basket_threshold)
    else:
        pairs = _count_pairs_with_pruning(
            entries_with_size, min_baskets, large_basket_threshold
        )
    pairs = pairs.filter(col("shared") >= min_baskets)

    item_counts = item_ids.join(entries.groupBy("id").count(), "id")
    for side in ("one", "other"):
        item_lookup = item_counts.selectExpr(
            f"id AS {side}", f"struct(item, count) AS {side}_item"
        )
        pairs = null_safe_join(pairs, item_lookup, [side], "inner")
    ordered_pairs = pairs.selectExpr(
        "least(one_item, other_item) AS a",
        "greatest(one_item, other_item) AS b",
        "shared",
    )
    basket_count = basket_items.agg(count_distinct("basket").alias("baskets"))
    return with_scalar_columns(ordered_pairs, basket_count).selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "shared AS baskets_both",
        "a.count AS baskets_a",
        "b.count AS baskets_b",
        "baskets",
    )


def _count_pairs_with_pruning(
    entries: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Like ``_count_pairs``, but pairs below ``min_baskets`` may be missing or undercounted."""
    large_basket_entries = entries.filter("size IS NOT NULL")

    # Spark applies this limit on the map side too, so a common item isn't sorted in a single task.
    size_window = Window.partitionBy("id").orderBy(desc("size"), "basket")
    skipped_baskets = materialise(
        large_basket_entries.withColumn("place", row_number().over(size_window))
        .filter(col("place") < min_baskets)
        .groupBy("id")
        .agg(collect_list("basket").alias("skipped"))
    )
    prefix_entries = null_safe_join(entries, skipped_baskets, ["id"]).filter(
        "array_contains(skipped, basket) IS NOT TRUE"
    )
    candidate_pairs = materialise(_count_pairs(prefix_entries, block_size))

    probes = candidate_pairs
    for side in ("one", "other"):
        probes = null_safe_join(
            probes, skipped_baskets.toDF(side, f"{side}_skipped"), [side]
        )
    skipped_sql = (
        "array_union(coalesce(one_skipped, array()), coalesce(other_skipped, array()))"
    )
    probes = probes.filter(f"shared + size({skipped_sql}) >= {min_baskets}").selectExpr(
        "one", "other", f"explode({skipped_sql}) AS basket"
    )
    for side in ("one", "other"):
        basket_items = large_basket_entries.selectExpr("basket", f"id AS {side}")
        probes = null_safe_join(probes, basket_items, ["basket", side], "left_semi")

    partial_counts = candidate_pairs.unionByName(
        probes.selectExpr("one", "other", "1L AS shared")
    )
    return partial_counts.groupBy("one", "other").agg(F.sum("shared").alias("shared"))


def _count_pairs(entries: DataFrame, block_size: int) -> DataFrame:
    """Count the baskets ``shared`` by each pair of ids ``one`` < ``other``.

    ``entries`` has columns ``(basket, id, size)``, where ``size`` is null except for large baskets.
    """
    num_blocks = f"coalesce(ceil(size / {block_size}), 1)"
    left = entries.selectExpr("basket", "id AS one", f"pmod(id, {num_blocks}) AS block")
    right = entries.selectExpr(
        "basket", "id AS other", f"explode(sequence(0, {num_blocks} - 1)) AS block"
    )
    pairs = left.join(right, ["basket", "block"]).filter("one < other")
    return pairs.groupBy("one", "other").agg(count("*").alias("shared"))
