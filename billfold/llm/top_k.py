"""Exact top-k search by integer inner product, with columnar branch and bound.

Candidates use a columnar layout, one array per dimension, and scores are accumulated one block of
dimensions at a time (de Vries et al., "Efficient k-NN search on vertically decomposed data", 2002).
By Cauchy-Schwarz, the remaining dimensions add at most the product of both vectors' residual norms.
After each block, candidates that cannot reach a query's current k-th best score are pruned.

Both inputs grow with the data, so neither is broadcast. Each task searches one stripe (hash bucket)
of candidates for one block of queries and emits at most k results per query.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from billfold.llm import arrays
from billfold.llm.runtime import stored
from billfold.shipping import ship_package

_INT64_INFO = np.iinfo(np.int64)
_DOUBLE_EXACT_INT_LIMIT = 2.0**52
# Widen bounds by this fraction of the maximum possible score so rounding never prunes a valid hit.
_EPSILON = 1e-9
_DIMENSION_BLOCKS = 4
_QUERIES_AT_ONCE = 128
_LARGEST_TILE = 2048
# Below this fraction of unpruned pairs, scoring them individually is faster than a matrix product.
_SPARSE_THRESHOLD = 0.03


class Hits(NamedTuple):
    """Parallel arrays of query indices, candidate indices and scores."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = 256,
    task_values: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Components are quantised to
    ``floor(scale * x)``. Self-matches by id are excluded, and ties are broken by ascending id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded, and scores are clamped to the int64 range. Duplicate candidates can
    occupy multiple ranks, and each query row is ranked independently. Other columns are ignored.
    Each task holds about ``task_values`` vector components from each input.
    """
    if k < 1:
        raise ValueError("At least one result has to be asked for.")
    spark = queries.sparkSession
    ship_package(spark)
    queries, candidates = (
        stored(_quantise_embeddings(df, scale)) for df in (queries, candidates)
    )
    (n_queries, query_dims), (n_candidates, n_dims) = (
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    )
    n_dims = max(min(query_dims or 0, n_dims or 0), 1)
    n_blocks = max(math.ceil(n_queries * n_dims / task_values), 1)
    min_stripes = math.ceil(spark.sparkContext.defaultParallelism / n_blocks)
    n_stripes = max(math.ceil(n_candidates * n_dims / task_values), min_stripes)

    def group_by_grid_cell(rows: DataFrame, block: Column, stripe: Column) -> DataFrame:
        bucketed_df = rows.select(
            "vec_id", "row", "vector", block.alias("block"), stripe.alias("stripe")
        )
        n_partitions = max(
            n_blocks * n_stripes, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        return bucketed_df.repartition(
            min(n_partitions, 1 << 20), "block", "stripe"
        ).groupBy("block", "stripe")

    def hash_to_bucket(n_buckets: int) -> Column:
        return pmod(F.hash("row"), lit(n_buckets))

    def replicate_to_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    schema = "row long, query_id long, vec_id long, score long"
    hits_df = (
        group_by_grid_cell(
            queries, hash_to_bucket(n_blocks), replicate_to_buckets(n_stripes)
        )
        .cogroup(
            group_by_grid_cell(
                candidates, replicate_to_buckets(n_blocks), hash_to_bucket(n_stripes)
            )
        )
        .applyInArrow(
            lambda block, stripe: _search_block(block, stripe, k, n_dims), schema
        )
    )
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _quantise_embeddings(rows: DataFrame, scale: int) -> DataFrame:
    """Drop invalid rows and quantise embeddings to integers, stored as doubles to avoid overflow."""
    scaled_df = rows.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"transform(embedding, x -> double(x) * {scale}) AS vector",
    )
    all_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return scaled_df.filter(f"vec_id IS NOT NULL AND {all_finite}").selectExpr(
        "vec_id",
        "monotonically_increasing_id() AS row",
        "transform(vector, x -> rint(x) - int(rint(x) > x)) AS vector",
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, n_dims: int
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    matrices = (_to_matrix(table["vector"], n_dims) for table in (queries, candidates))
    hits = search(*matrices, query_ids, candidate_ids, k)
    return pa.table(
        {
            "row": queries["row"].to_numpy()[hits.query],
            "query_id": query_ids[hits.query],
            "vec_id": candidate_ids[hits.candidate],
            "score": hits.score,
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    values, offsets = arrays.flatten_lists(pc.list_slice(vectors, 0, n_dims))
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < np.diff(offsets)[:, None]] = values
    return matrix


def search(
    queries: np.ndarray,
    candidates: np.ndarray,
    query_ids: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> Hits:
    """Return each query's top ``k`` candidates, excluding its own id and breaking ties by index.

    Dimensions with the largest squared magnitudes are scanned first. Candidate tiles start small,
    so the pruning thresholds are already tight when the large tiles are scanned.
    """
    dim_order = np.argsort(
        -np.square(candidates).sum(axis=0) * np.square(queries).sum(axis=0)
    )
    dim_blocks = [
        dims for dims in np.array_split(dim_order, _DIMENSION_BLOCKS) if len(dims)
    ]
    query_columns = _Columns.of(queries, dim_blocks)
    candidate_columns = _Columns.of(candidates, dim_blocks)
    empty_hits = Hits(*np.empty((3, 0), np.int64))
    results = [empty_hits]
    for query_offset in range(0, len(queries), _QUERIES_AT_ONCE):
        batch = query_columns.take(slice(query_offset, query_offset + _QUERIES_AT_ONCE))
        top_hits = empty_hits
        thresholds = np.full(batch.norms.shape[1], -np.inf)
        start = 0
        while start < len(candidates):
            stop = start + min(max(start, 16 * k), _LARGEST_TILE)
            hits = _scan_tile(
                batch, candidate_columns.take(slice(start, stop)), thresholds
            )
            hits = hits._replace(candidate=hits.candidate + start)
            not_self_match = query_ids[query_offset + hits.query] != ids[hits.candidate]
            top_hits, ranks = _merge_top_k(
                top_hits, Hits(*(field[not_self_match] for field in hits)), k
            )
            thresholds[top_hits.query[ranks == k - 1]], start = (
                top_hits.score[ranks == k - 1],
                stop,
            )
        results.append(top_hits._replace(query=top_hits.query + query_offset))
    return Hits(*map(np.concatenate, zip(*results, strict=True)))


class _Columns(NamedTuple):
    """Vectors in columnar layout. ``norms[b]`` holds each vector's norm over ``blocks[b:]``."""

    blocks: list[np.ndarray]
    norms: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, dim_blocks: list[np.ndarray]) -> "_Columns":
        blocks = [np.ascontiguousarray(vectors[:, dims].T) for dims in dim_blocks]
        squared_norms = [
            np.zeros(len(vectors)),
            *(np.square(block).sum(axis=0) for block in blocks[::-1]),
        ]
        return cls(blocks, np.sqrt(np.cumsum(squared_norms, axis=0))[::-1])

    def take(self, vector_slice: slice) -> "_Columns":
        return _Columns(
            [block[:, vector_slice] for block in self.blocks],
            self.norms[:, vector_slice],
        )


def _scan_tile(queries: _Columns, tile: _Columns, thresholds: np.ndarray) -> Hits:
    """Compute exact scores for the query-candidate pairs that can reach the query's threshold."""
    max_scores = queries.norms[0] * tile.norms[0].max()
    cutoffs = thresholds - _EPSILON * max_scores
    active_idx = np.arange(tile.norms.shape[1])
    scores, n_scanned = np.zeros((len(cutoffs), len(active_idx))), 0
    while n_scanned < len(tile.blocks):
        scores += queries.blocks[n_scanned].T @ tile.blocks[n_scanned][:, active_idx]
        n_scanned += 1
        pair_mask = (
            scores
            + np.outer(queries.norms[n_scanned], tile.norms[n_scanned, active_idx])
            >= cutoffs[:, None]
        )
        if np.count_nonzero(pair_mask) <= _SPARSE_THRESHOLD * pair_mask.size:
            break
        is_active = pair_mask.any(axis=0)
        if not is_active.all():
            active_idx, scores, pair_mask = (
                active_idx[is_active],
                scores[:, is_active],
                pair_mask[:, is_active],
            )

    query_idx, column_idx = np.nonzero(pair_mask)
    candidate_idx, scores = active_idx[column_idx], scores[query_idx, column_idx]
    for block in range(n_scanned, len(tile.blocks)):
        scores += (
            queries.blocks[block][:, query_idx] * tile.blocks[block][:, candidate_idx]
        ).sum(axis=0)
        upper_bounds = (
            scores
            + queries.norms[block + 1, query_idx] * tile.norms[block + 1, candidate_idx]
        )
        query_idx, candidate_idx, scores = [
            field[upper_bounds >= cutoffs[query_idx]]
            for field in (query_idx, candidate_idx, scores)
        ]
    if max_scores.max() >= _DOUBLE_EXACT_INT_LIMIT:
        to_python_int = np.frompyfunc(int, 1, 1)
        query_vectors = np.vstack(queries.blocks)[:, query_idx]
        candidate_vectors = np.vstack(tile.blocks)[:, candidate_idx]
        products = to_python_int(query_vectors) * to_python_int(candidate_vectors)
        scores = products.sum(axis=0).clip(_INT64_INFO.min, _INT64_INFO.max)
    return Hits(query_idx, candidate_idx, scores.astype(np.int64))


def _merge_top_k(current_hits: Hits, new_hits: Hits, k: int) -> tuple[Hits, np.ndarray]:
    """Merge two sets of hits and return the top ``k`` per query with their zero-based ranks."""
    hits = Hits(*map(np.concatenate, zip(current_hits, new_hits, strict=True)))
    order = np.lexsort((hits.candidate, ~hits.score, hits.query))
    ranks = arrays.positions_in_row(
        arrays.find_runs(arrays.changes(hits.query[order]))[1]
    )
    return Hits(*(field[order[ranks < k]] for field in hits)), ranks[ranks < k]
