"""Exact top-k inner product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each
(block, shard) pair is processed in its own task, and neither side is broadcast. A task multiplies
them tile by tile and selects each query's top hits without a full sort. The per-shard results are
then merged by tree aggregation, so no task collects more than ``fan_in`` lists per query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ledgerpulse.llm.batches import sizes_to_offsets, to_list_array
from ledgerpulse.llm.workspace import ship_library

_LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class TilingConfig:
    """Limits on vector components per block or shard, scores per tile and lists per merge.

    These settings only affect performance.
    """

    shard_components: int = 1 << 21
    tile_scores: int = 1 << 21
    fan_in: int = 32


def _all_finite(vector: Column) -> Column:
    return forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def quantise(vector: Column, scale: int = 256) -> Column:
    """Quantise each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    quantised = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(_all_finite(vector), quantised)


def _build_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a matrix of their vectors, zero-padded to ``dim``.

    For duplicate ids, the lexicographically smallest vector is kept.
    """
    ids = table["vec_id"].to_numpy()
    vectors = table["vector"].combine_chunks()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(ids), dim), components.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = components
    distinct_ids, row_indices = np.unique(ids, return_index=True)
    if len(distinct_ids) < len(ids):
        order = np.lexsort([*matrix.T[::-1], ids])
        row_indices = order[np.searchsorted(ids[order], distinct_ids)]
    return distinct_ids, matrix[row_indices]


def _select_exact_dtype(queries: np.ndarray, shard: np.ndarray) -> type:
    """Return the fastest dtype that computes integer inner products without rounding or overflow."""
    score_bound = (
        np.abs(queries, dtype=float).sum(axis=1).max()
        * np.abs(shard, dtype=float).max()
    )
    if queries.dtype.kind == "f" or score_bound < 2**52:
        return np.float64
    return np.int64 if score_bound < 2**62 else object


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores; ties go to the lowest index."""
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    is_selected = scores >= threshold
    n_excess = np.count_nonzero(is_selected, axis=1) - k
    tied_rows = np.flatnonzero(n_excess)
    is_tied = (scores[tied_rows] == threshold[tied_rows])[:, ::-1]
    is_selected[tied_rows] &= ~(
        is_tied & (np.cumsum(is_tied, axis=1) <= n_excess[tied_rows, None])
    )[:, ::-1]
    return (np.flatnonzero(is_selected) % scores.shape[1]).reshape(-1, k)


def _search_shard(
    block: pa.Table, shard: pa.Table, dim: int, k: int, tile_scores: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the block's query ids and each query's top ``k`` hits in the shard."""
    (query_ids, queries), (candidate_ids, candidates) = _build_matrix(
        block, dim
    ), _build_matrix(shard, dim)
    dtype = _select_exact_dtype(queries, candidates)
    candidates = candidates.T.astype(dtype)
    k = min(k, len(candidate_ids))
    tile_rows = max(tile_scores // len(candidate_ids), 1)
    top_indices = np.empty((len(queries), k), np.intp)
    top_scores = np.empty((len(queries), k), queries.dtype)
    for start in range(0, len(queries), tile_rows):
        tile = slice(start, start + tile_rows)
        scores = queries[tile].astype(dtype) @ candidates
        if dtype is object:
            scores = scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        top_indices[tile] = _top_k_indices(scores, k)
        top_scores[tile] = np.take_along_axis(scores, top_indices[tile], axis=1)
    hits = pa.StructArray.from_arrays(
        [top_scores.ravel(), candidate_ids[top_indices].ravel()], ["score", "vec_id"]
    )
    return query_ids, to_list_array(sizes_to_offsets(np.full(len(queries), k)), hits)


def _compare_hits(a: Column, b: Column) -> Column:
    ranks_higher = (a.score > b.score) | ((a.score == b.score) & (a.vec_id < b.vec_id))
    return when(a.vec_id == b.vec_id, 0).when(ranks_higher, -1).otherwise(1)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product.

    Both inputs have an integer ``vec_id`` and an array ``vector``. The output has ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id, and ``exclude_own``
    excludes the candidate with the query's own id. Integer vectors produce exact long scores,
    clamped to the range of that type; all others produce doubles.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter and
    empty vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    ship_library(spark)
    element_types = [
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = (
        df.filter(col("vec_id").isNotNull() & _all_finite(col("vector"))).selectExpr(
            "CAST(vec_id AS long) AS vec_id",
            f"CAST(vector AS array<{numeric_type}>) AS vector",
        )
        for df in (queries, candidates)
    )
    (n_queries, query_dim), (n_candidates, dim) = (
        df.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()
        for df in (queries, candidates)
    )
    dim = max(dim, query_dim)
    rows_per_shard = max(tiling.shard_components // dim, 1)
    n_blocks = n_queries // rows_per_shard + 1
    n_shards = (
        max(
            n_candidates // rows_per_shard,
            2 * spark.sparkContext.defaultParallelism // n_blocks,
        )
        + 1
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed = df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")
        )
        replica_ids = explode(sequence(lit(0), lit(n_replicas - 1)))
        return bucketed.withColumn(replica_col, replica_ids).groupBy("block", "shard")

    def search_cogroup(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return pa.table({})
        ids, hits = _search_shard(
            block, shard, dim, k + exclude_own, tiling.tile_scores
        )
        return pa.table(
            {"query_id": ids, "branch": pa.repeat(key[1], len(ids)), "hits": hits}
        )

    schema = f"query_id long, branch int, hits array<struct<score: {numeric_type}, vec_id: long>>"
    results = (
        bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(bucket_and_replicate(candidates, "shard", n_shards, "block", n_blocks))
        .applyInArrow(search_cogroup, schema)
    )
    if exclude_own:
        results = results.withColumn(
            "hits", expr("filter(hits, hit -> hit.vec_id != query_id)")
        )
    merged_hits = F.slice(
        array_sort(flatten(collect_list("hits")), _compare_hits), 1, k
    )
    parent_branch = expr(f"branch div {tiling.fan_in}").alias("branch")
    while True:
        results = results.groupBy("query_id", parent_branch).agg(
            merged_hits.alias("hits")
        )
        n_shards = math.ceil(n_shards / tiling.fan_in)
        if n_shards == 1:
            break
    return results.select("query_id", posexplode("hits").alias("n", "hit")).selectExpr(
        "query_id", "n + 1 AS rank", "hit.vec_id", "hit.score"
    )
