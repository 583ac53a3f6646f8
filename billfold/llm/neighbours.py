"""Finds near-duplicate embeddings with NN-descent (Dong, Charikar and Li, 2011).

Each distinct vector is a node with a list of its nearest known neighbours. The lists are
initialised from small random-hyperplane LSH buckets. Each round self-joins the graph to compare a
node with its neighbours' neighbours, and emits updates for both nodes of each pair. Neighbours at
or above the threshold are *links*. A list that fills up with links doubles its capacity. After
each round, recall is estimated against brute-force results for a sample of nodes.

In a very large cluster of near duplicates, lists reach their maximum capacity. The links of these
*crowded* nodes are counted exactly in block-pair tiles instead of being listed, so row and task
sizes stay bounded regardless of cluster size.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    flatten,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from billfold.llm import arrays
from billfold.llm.runtime import Batches, stored, stores_result
from billfold.operators.components import find_connected_components
from billfold.operators.joins import null_safe_join, union_all
from billfold.operators.partitions import repartition_for_compute
from billfold.shipping import ship_package

_log = logging.getLogger(__name__)

_UPDATES_SCHEMA = (
    "node long, links array<long>, near array<struct<cosine float, node long>>"
)
_MAX_VALUES_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class NNDescentConfig:
    """Cosine similarity threshold and search parameters for NN-descent.

    A neighbour list's capacity grows from ``neighbours`` to ``max_links``. Each round joins a node
    with ``probes`` of its neighbours and as many reverse neighbours. Initialisation partitions the
    vectors ``trees`` times into buckets of about ``cell_size``, and is repeated while recall on a
    sample of ``audit_size`` nodes is below ``min_recall``. A task compares against ``block_size``
    vectors at a time.
    """

    threshold: float = 0.98
    neighbours: int = 8
    max_links: int = 2048
    probes: int = 2
    trees: int = 6
    cell_size: int = 256
    block_size: int = 2048
    audit_size: int = 1024
    min_recall: float = 0.995
    max_rounds: int = 10


class NeighbourGraph(NamedTuple):
    """Neighbour lists (``node``, ``links``), the final recall estimate and the number of rounds."""

    lists: DataFrame
    recall: float
    rounds: int


@stores_result
def embedding_classes(
    rows: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each row.
    Rows with the same ``label`` are linked if the cosine similarity of their ``embedding``, in
    double precision, is at or above the threshold. ``component_id`` is the smallest id in the
    component, and its row is ``kept``. There are no false positives, but links may be missed.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different lengths are never linked. Duplicate rows link to each
    other. A row with a null id can be linked but is never kept. Other columns are ignored.
    """
    is_valid = """label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    dedup_key = (
        "named_struct('a', xxhash64(label, embedding), 'b', xxhash64(embedding, label))"
    )
    keyed_rows = rows.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding AS vector",
        "xxhash64(label, size(embedding)) AS space",
        f"IF({is_valid}, {dedup_key}, NULL) AS key",
    )
    nodes = stored(
        keyed_rows.filter("key IS NOT NULL")
        .groupBy("key", "space")
        .agg(
            first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    graph = run_nn_descent(nodes, descent)
    summary = _summarise_components(nodes, graph.lists, descent)
    component_id = coalesce("component_id", "vec_id")
    return null_safe_join(keyed_rows.select("vec_id", "key"), summary, ["key"]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
        lit(graph.recall).alias("audited_recall"),
    )


def run_nn_descent(nodes: DataFrame, descent: NNDescentConfig) -> NeighbourGraph:
    """Build the neighbour graph for ``(node, space, vector)`` rows.

    Stops when the link count converges and recall reaches ``min_recall``, or after ``max_rounds``.
    """
    ship_package(nodes.sparkSession)
    space_sizes = nodes.groupBy("space").agg(F.count("*").alias("space_size"))
    nodes = stored(
        null_safe_join(nodes.select("node", "space", "vector"), space_sizes, ["space"])
    )
    exact_degrees = stored(_compute_exact_degrees(nodes, descent))
    adjacency = stored(
        _merge_updates(_build_initial_updates(nodes, descent, 0), descent)
    )
    (n_links, recall), rounds = _estimate_recall(adjacency, exact_degrees), 0
    while rounds < descent.max_rounds:
        rounds += 1
        updates = _score_candidates(
            _neighbours_of_neighbours(adjacency, descent, rounds), nodes, descent
        )
        if rounds > 1 and recall < descent.min_recall:
            updates = updates.unionByName(
                _build_initial_updates(nodes, descent, rounds)
            )
        adjacency = stored(_merge_updates(updates.unionByName(adjacency), descent))
        prev_n_links = n_links
        n_links, recall = _estimate_recall(adjacency, exact_degrees)
        if (
            n_links - prev_n_links <= prev_n_links * 1e-6
            and recall >= descent.min_recall
        ):
            break
    if recall < descent.min_recall:
        _log.warning("After %d rounds the audited recall is only %.3f.", rounds, recall)
    return NeighbourGraph(adjacency, recall, rounds)


def _normalise_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = arrays.flatten_lists(vectors)[0].astype(float).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    for start, count in zip(
        *arrays.find_runs(arrays.changes(values[order])), strict=True
    ):
        yield int(values[order[start]]), order[start : start + count]


def _build_initial_updates(
    nodes: DataFrame, descent: NNDescentConfig, seed: int
) -> DataFrame:
    """Compare nodes within LSH buckets, randomly splitting oversized buckets for each tree."""

    def compute_lsh_codes(vectors: pa.Array) -> pa.Array:
        codes = np.empty((len(vectors), descent.trees), np.int64)
        for dim, indices in _group_indices_by_value(
            np.diff(arrays.flatten_lists(vectors)[1])
        ):
            planes = np.random.default_rng([seed, dim]).normal(
                size=(dim, descent.trees * 32)
            )
            codes[indices] = np.packbits(
                _normalise_rows(vectors.take(indices)) @ planes > 0, 1
            ).view("<u4")
        return arrays.to_list_array(
            codes.ravel(), np.arange(len(vectors) + 1) * descent.trees
        )

    def score_bucket(bucket: pa.Table) -> pa.Table:
        ids = bucket["node"].to_numpy()
        unit_vectors = _normalise_rows(bucket["vector"])
        cosines = unit_vectors @ unit_vectors.T
        kth = max(len(ids) - descent.neighbours - 1, 0)
        cutoff = np.minimum(np.partition(cosines, kth)[:, kth], descent.threshold)
        left, right = np.nonzero(
            np.triu(cosines >= np.minimum.outer(cutoff, cutoff), 1)
        )
        return pa.table(
            _build_updates(ids[left], ids[right], cosines[left, right], descent)
        )

    n_bits = f"int(greatest(floor(log2(space_size / {descent.cell_size})), 0))"
    codes = posexplode(arrow_udf(compute_lsh_codes, "array<long>")("vector")).alias(
        "tree", "code"
    )
    bucketed = nodes.select("*", codes).selectExpr(
        "node",
        "vector",
        f"xxhash64(space, tree, code % shiftleft(1L, {n_bits})) AS cell",
    )
    split_counts = bucketed.groupBy("cell").agg(
        expr(f"count(*) DIV {descent.cell_size} AS parts")
    )
    salted = null_safe_join(
        bucketed, split_counts.filter("parts > 1"), ["cell"]
    ).selectExpr(
        "node",
        "vector",
        f"xxhash64(cell, pmod(xxhash64(cell, {seed}, vector), parts)) AS cell",
    )
    return (
        repartition_for_compute(salted, "cell")
        .groupBy("cell")
        .applyInArrow(score_bucket, _UPDATES_SCHEMA)
    )


def _build_updates(
    left_ids: np.ndarray,
    right_ids: np.ndarray,
    cosines: np.ndarray,
    descent: NNDescentConfig,
) -> pa.RecordBatch:
    """Return all links and the top below-threshold neighbours of each node in the scored pairs."""
    node = np.concatenate([left_ids, right_ids])
    neighbour = np.concatenate([right_ids, left_ids])
    cosines = np.tile(cosines, 2)
    order = np.lexsort((-cosines, node))
    node = node[order]
    neighbour = neighbour[order]
    cosines = cosines[order]
    starts, sizes = arrays.find_runs(arrays.changes(node))
    bounds = arrays.lengths_to_offsets(sizes)
    is_distinct = arrays.changes(node, neighbour)
    is_link = is_distinct & (cosines >= descent.threshold)
    is_near = is_distinct & ~is_link
    is_near &= (
        np.cumsum(is_near)
        - np.repeat(arrays.lengths_to_offsets(is_near)[starts], sizes)
        <= descent.neighbours
    )
    near_entries = pa.StructArray.from_arrays(
        [cosines[is_near].astype(np.float32), neighbour[is_near]], ["cosine", "node"]
    )
    return pa.record_batch(
        {
            "node": node[starts],
            "links": arrays.to_list_array(
                neighbour[is_link], arrays.lengths_to_offsets(is_link)[bounds]
            ),
            "near": arrays.to_list_array(
                near_entries, arrays.lengths_to_offsets(is_near)[bounds]
            ),
        }
    )


def _merge_updates(updates: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Merge updates into one list per node, doubling its capacity until it exceeds the link count."""
    doublings = f"greatest(ceil(log2((size(links) + 1) / {descent.neighbours})), 0)"
    free_slots = f"int({descent.neighbours} * pow(2, {doublings})) - size(links)"
    # Truncate to a different pseudorandom subset per node, so that no node ends up in every list.
    permuted = "sort_array(transform(links, id -> id ^ xxhash64(node)))"
    sampled = f"transform(slice({permuted}, 1, {descent.max_links}), id -> id ^ xxhash64(node))"
    capped_links = (
        f"sort_array(IF(size(links) > {descent.max_links}, {sampled}, links))"
    )
    distinct_near = (
        "filter(near, (entry, i) -> i = 0 OR entry.node != near[i - 1].node)"
    )
    return (
        updates.groupBy("node")
        .agg(
            array_distinct(flatten(collect_list("links"))).alias("links"),
            sort_array(flatten(collect_list("near")), asc=False).alias("near"),
        )
        .selectExpr(
            "node",
            f"{capped_links} AS links",
            f"slice({distinct_near}, 1, {free_slots}) AS near",
        )
    )


def _neighbours_of_neighbours(
    adjacency: DataFrame, descent: NNDescentConfig, seed: int
) -> DataFrame:
    """Return each node's ``candidates``: neighbours of its sampled neighbours not yet in its list."""
    known = adjacency.selectExpr("node", "concat(links, near.node) AS known")
    saturated = adjacency.filter(size("links") == descent.max_links)

    def sample_neighbours(ids_col: str) -> Column:
        sampler = f"i -> get({ids_col}, pmod(hash(node, {seed}, i), greatest(size({ids_col}), 1)))"
        return expr(f"transform(sequence(1, {descent.probes}), {sampler})")

    sampled = array_compact(
        array_union(sample_neighbours("links"), sample_neighbours("near.node"))
    )
    forward = adjacency.select("node", explode(sampled).alias("via"))
    random_rank = row_number().over(
        Window.partitionBy("node").orderBy(F.hash("via", lit(seed)))
    )
    reverse = forward.toDF("via", "node").withColumn("draw", random_rank)
    probes = forward.unionByName(
        reverse.filter(col("draw") <= descent.probes).drop("draw")
    )
    unsaturated_probes = probes.join(saturated, "node", "left_anti")
    two_hop_neighbours = array_distinct(flatten(collect_list("theirs"))).alias(
        "reached"
    )
    return (
        null_safe_join(
            unsaturated_probes, known.toDF("via", "theirs"), ["via"], "inner"
        )
        .groupBy("node")
        .agg(two_hop_neighbours)
        .join(known, "node")
        .selectExpr(
            "node", "array_except(reached, array_append(known, node)) AS candidates"
        )
    )


def _score_candidates(
    candidates: DataFrame, nodes: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Score candidate pairs, shuffling each vector once to every block that holds its candidates."""
    nodes = nodes.withColumn("blocks", ceil(col("space_size") / descent.block_size))
    block_expr = "pmod(hash(id), blocks)"
    candidate_blocks = (
        f"explode(array_distinct(transform(candidates, id -> {block_expr})))"
    )
    queries = (
        candidates.join(nodes, "node")
        .selectExpr("*", f"{candidate_blocks} AS block")
        .withColumn(
            "candidates", expr(f"filter(candidates, id -> {block_expr} = block)")
        )
    )
    targets = nodes.withColumn("id", col("node")).withColumn("block", expr(block_expr))
    combined = targets.unionByName(queries, allowMissingColumns=True).selectExpr(
        "xxhash64(space, block) AS block", "node", "vector", "candidates"
    )
    ordered = repartition_for_compute(combined, "block").sortWithinPartitions(
        "block", isnotnull("candidates"), "node"
    )
    return ordered.mapInArrow(partial(_score_blocks, descent=descent), _UPDATES_SCHEMA)


def _score_blocks(batches: Batches, descent: NNDescentConfig) -> Batches:
    """Buffer one block's target vectors at a time and score its streamed queries against them."""
    current_block, target_batches = None, []
    for batch in batches:
        for block, indices in _group_indices_by_value(batch["block"].to_numpy()):
            rows = batch[indices[0] : indices[-1] + 1]
            n_targets = rows["candidates"].null_count
            if block != current_block:
                current_block, target_batches = block, []
            if n_targets:
                target_batches.append(rows[:n_targets])
            if n_targets < len(rows):
                yield from _score_query_vectors(
                    rows[n_targets:], pa.Table.from_batches(target_batches), descent
                )


def _score_query_vectors(
    queries: pa.RecordBatch, targets: pa.Table, descent: NNDescentConfig
) -> Batches:
    target_ids = targets["node"].to_numpy()
    target_vectors = _normalise_rows(targets["vector"])
    query_ids = queries["node"].to_numpy()
    query_vectors = _normalise_rows(queries["vector"])
    candidate_ids, offsets = arrays.flatten_lists(queries["candidates"])
    chunk_size = max(_MAX_VALUES_PER_CHUNK // target_vectors.shape[1], 1)
    for start in range(0, len(candidate_ids), chunk_size):
        chunk = candidate_ids[start : start + chunk_size]
        query_idx = (
            np.searchsorted(offsets, np.arange(start, start + len(chunk)), "right") - 1
        )
        cosines = np.einsum(
            "pd,pd->p",
            query_vectors[query_idx],
            target_vectors[np.searchsorted(target_ids, chunk)],
        )
        yield _build_updates(query_ids[query_idx], chunk, cosines, descent)


def _compute_exact_degrees(nodes: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Compute the non-zero degrees of sampled nodes by brute force, capped at ``max_links``."""
    sample = nodes.orderBy(xxhash64("vector")).limit(descent.audit_size).toArrow()
    sample_by_space = {
        space: (
            sample["node"].to_numpy()[indices],
            _normalise_rows(sample["vector"].take(indices)),
        )
        for space, indices in _group_indices_by_value(sample["space"].to_numpy())
    }
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(sample_by_space)

    def count_links(batches: Batches) -> Batches:
        for chunk in (
            batch[i : i + 2048] for batch in batches for i in range(0, len(batch), 2048)
        ):
            for space, indices in _group_indices_by_value(chunk["space"].to_numpy()):
                if space in broadcast_sample.value:
                    ids, unit_vectors = broadcast_sample.value[space]
                    is_link = (
                        unit_vectors @ _normalise_rows(chunk["vector"].take(indices)).T
                        >= descent.threshold
                    )
                    counts = (
                        is_link & (ids[:, None] != chunk["node"].to_numpy()[indices])
                    ).sum(axis=1)
                    yield pa.record_batch(
                        {"node": ids[counts > 0], "count": counts[counts > 0]}
                    )

    counts = nodes.mapInArrow(count_links, "node long, count long")
    degree = least(F.sum("count"), lit(descent.max_links))
    return counts.groupBy("node").agg(degree.alias("degree"))


def _estimate_recall(
    adjacency: DataFrame, exact_degrees: DataFrame
) -> tuple[int, float]:
    """Return the total link count and the mean recall over the sampled nodes."""
    link_counts = adjacency.select("node", size("links").alias("found"))
    n_links, n_sampled, recall_sum = (
        link_counts.join(exact_degrees, "node", "full")
        .selectExpr("sum(found)", "count(degree)", "sum(found / degree)")
        .first()
    )
    return n_links or 0, (recall_sum or 0) / n_sampled if n_sampled else 1.0


def _summarise_components(
    nodes: DataFrame, adjacency: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Return the per-row link count and the ``component_id`` for each ``key``."""
    linked = adjacency.filter("size(links) > 0").select("node", "links")
    pairs = linked.selectExpr("node", "explode(links) AS other")
    # Connect each neighbourhood to its smallest node, so a dense cluster has one edge per member.
    edges = linked.selectExpr(
        "least(node, links[0]) AS hub", "explode(array_append(links, node))"
    )
    counts = [nodes.selectExpr("node", "copies - 1 AS rows")]

    saturated = stored(
        linked.filter(size("links") == descent.max_links).selectExpr("node AS other")
    )
    if not saturated.isEmpty():
        linked_to_saturated = null_safe_join(
            pairs, saturated, ["other"], "left_semi"
        ).select("node")
        crowded = stored(
            linked_to_saturated.union(saturated)
            .distinct()
            .withColumn("crowded", lit(True))
        )
        tile_counts = stored(
            _count_links_in_tiles(nodes.join(crowded, "node"), descent)
        )
        counts = [*counts, tile_counts.drop("hub")]
        edges = edges.union(tile_counts.drop("rows"))
        flagged = linked.join(crowded, "node", "left").withColumn(
            "other", explode("links")
        )
        pairs = null_safe_join(
            flagged.drop("links"), crowded.toDF("other", "counted"), ["other"]
        )
        pairs = pairs.filter("(crowded AND counted) IS NOT TRUE")

    duplicates = nodes.filter("copies > 1").selectExpr(
        "node AS other", "copies AS rows"
    )
    counts.append(
        null_safe_join(pairs, duplicates, ["other"]).select("node", "rows").fillna(1)
    )
    with_roots = stored(
        nodes.join(
            union_all(counts).groupBy("node").agg(F.sum("rows").alias("n_links")),
            "node",
        )
        .join(find_connected_components(edges), "node", "left")
        .selectExpr("key", "first_id", "n_links", "coalesce(root, node) AS root")
    )
    components = with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return null_safe_join(with_roots, components, ["root"]).select(
        "key", "n_links", "component_id"
    )


def _count_links_in_tiles(nodes: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return the linked ``rows`` count and local component root (``hub``) per node and block pair."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        ids, block, copies = (
            tile[name].to_numpy() for name in ("node", "block", "copies")
        )
        unit_vectors = _normalise_rows(tile["vector"])
        is_self = np.eye(len(tile), dtype=bool)
        is_link = (unit_vectors @ unit_vectors.T >= descent.threshold) | is_self
        pair_mask = (tile["other_block"].to_numpy()[:, None] == block) & ~is_self
        roots = np.arange(len(tile), dtype=np.int32)
        while (
            (min_roots := np.where(is_link, roots, len(tile)).min(axis=1)) < roots
        ).any():
            roots = min_roots[min_roots]
        return pa.table(
            {"node": ids, "rows": (is_link & pair_mask) @ copies, "hub": ids[roots]}
        )

    n_blocks = ceil(F.count("*") * 2 / descent.block_size).alias("blocks")
    tiled = (
        null_safe_join(nodes, nodes.groupBy("space").agg(n_blocks), ["space"])
        .withColumn("block", expr("pmod(hash(node), blocks)"))
        .withColumn("other_block", expr("explode(sequence(0, blocks - 1))"))
        .withColumn(
            "tile", xxhash64("space", sort_array(array("block", "other_block")))
        )
        .select("tile", "block", "other_block", "node", "copies", "vector")
    )
    schema = "node long, rows long, hub long"
    return (
        repartition_for_compute(tiled, "tile")
        .groupBy("tile")
        .applyInArrow(count_tile_links, schema)
    )
