"""Connected components of a graph given as an edge list.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Long chains shrink geometrically, the number of edges
never grows, and a node's neighbours are only aggregated, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from billfold.operators.joins import null_safe_join
from billfold.sources.scratch import checkpoint


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same orderable type. Root nodes have no output row.
    """
    src, dst = edges.columns
    directed_edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    directed_edges = checkpoint(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint(_small_star(_large_star(directed_edges)))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its target points to, if there is one."""
    min_targets = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .toDF("root", "smallest")
    )
    joined = null_safe_join(edges, min_targets, ["root"])
    return joined.selectExpr("node", "coalesce(smallest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its targets to the smallest of those targets."""
    min_targets = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return (
        null_safe_join(edges, min_targets, ["node"], "inner")
        .selectExpr("IF(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one outgoing edge and no target has any."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_source)"
    )
    degrees = endpoints.groupBy("node").agg(
        count_if("is_source").alias("targets"), count("*").alias("ends")
    )
    return degrees.filter("targets > 0 AND ends > 1").isEmpty()
