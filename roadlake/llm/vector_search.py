"""Exact maximum inner product search, based on Li et al., "FEXIPRO" (2017).

Candidates are scanned in descending norm order, so a query terminates once the product of the norms
falls below its k-th best score. Vectors are first rotated onto the candidates' singular vectors, which
concentrates most of an inner product in its leading terms. A partial sum plus the product of the residual
norms gives an upper bound, and only pairs whose bound reaches the k-th best score are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    transform,
    when,
)
from pyspark.sql.types import StructType

from roadlake.functions.columns import ColumnLike, finite_or_null, salt
from roadlake.llm.batches import local_indices
from roadlake.operators.frames import create_empty_df, drop_null_rows
from roadlake.sources.scratch import materialize

_MATCH_SCHEMA = "query long, query_id long, vec_id long, score long"
# Cumulative fractions of the candidates' squared norm at which the upper bound is checked.
_BOUND_CHECK_FRACTIONS = (0.5, 0.9)
_TILE_ROWS = 512
_WAVE_GROWTH_FACTOR = 8
_MAX_TERMS_PER_BATCH = 1 << 20
# Relative to the product of the norms, and well above the rounding error of a bound.
_BOUND_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: ColumnLike, scale: int) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    is_finite = forall(vector, lambda x: finite_or_null(x).isNotNull())
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_terms: int = 1 << 21,
    batch_queries: int = 2048,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, one-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `vector` (an integer array). Ties are broken by the smaller id. Rows with
    a null id, vector or component are ignored. Neither queries nor candidates are deduplicated.
    Shorter vectors are zero-padded. Scores are exact, but saturate at the int64 limits.

    Candidates are range-partitioned by norm into blocks of about `block_terms` components, and each task
    holds one block and about `batch_queries` queries. Blocks are searched in descending norm order, in waves
    that grow eightfold. A query's current k-th best match is used to prune the blocks of a wave, and each
    remaining block returns at most k matches that rank at least as high.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(
        _with_norm(queries).withColumn("query", monotonically_increasing_id())
    )
    candidates = materialize(_with_norm(candidates))
    count, width = candidates.agg(
        F.count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    blocks = _assign_blocks(
        candidates, max(-(-count * width // block_terms), min(count, parallelism), 1)
    )
    search = partial(
        _search_block,
        _SearchParams(k, skip_own_id, *_compute_singular_vectors(candidates, width)),
    )

    def probe_blocks(visits: DataFrame) -> DataFrame:
        replicated_blocks = blocks.join(
            visits.select("block", "batch").distinct(), "block"
        )
        grouped_sides = (
            side.toDF(*side.columns).groupBy("block", "batch")
            for side in (visits, replicated_blocks)
        )
        return (
            next(grouped_sides)
            .cogroup(next(grouped_sides))
            .applyInArrow(search, _MATCH_SCHEMA)
        )

    queries = queries.withColumn(
        "batch", salt("query", count=max(-(-queries.count() // batch_queries), 1))
    )
    max_norms = blocks.groupBy("block").agg(F.max("length").alias("longest"))
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    top_k = create_empty_df(
        queries.sparkSession, StructType.fromDDL(f"{_MATCH_SCHEMA}, rank int")
    )
    for first_block, last_block in _iter_wave_ranges(
        blocks.agg(F.max("block")).first()[0] or 0
    ):
        top_k = materialize(top_k) if first_block else top_k
        thresholds = top_k.filter(col("rank") == k).selectExpr(
            "query", "score AS floor", "vec_id AS floor_id"
        )
        visits = queries.join(thresholds, "query", "left").fillna(
            {"floor": _INT64_INFO.min, "floor_id": _INT64_INFO.max}
        )
        visits = visits.withColumn(
            "block", explode(sequence(lit(first_block), lit(last_block)))
        ).join(max_norms, "block")
        viable_visits = visits.filter(
            col("length") * col("longest") * (1 + _BOUND_TOLERANCE) >= col("floor")
        )
        top_k = (
            top_k.drop("rank")
            .union(probe_blocks(viable_visits))
            .withColumn("rank", rank)
            .filter(col("rank") <= k)
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _assign_blocks(candidates: DataFrame, count: int) -> DataFrame:
    """Assign a `block` by descending norm and materialize the result. Blocks stay balanced even with duplicate rows."""
    with_row_id = candidates.withColumn("row", monotonically_increasing_id())
    partitioned = with_row_id.repartitionByRange(count, desc("length"), "vec_id", "row")
    return materialize(
        partitioned.withColumn("block", spark_partition_id()).drop("row")
    )


def _iter_wave_ranges(last_block: int) -> Iterator[tuple[int, int]]:
    """Yield the inclusive block range of each wave."""
    start, stop = 0, 1
    while start <= last_block:
        yield start, min(stop - 1, last_block)
        start, stop = stop, stop * _WAVE_GROWTH_FACTOR


def _with_norm(rows: DataFrame) -> DataFrame:
    """Return `vec_id`, `vector` and its L2 norm as `length`, dropping rows with a null id, vector or component."""
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    vectors = rows.select(
        col("vec_id").cast("long"), explode(array(col("vector").cast("array<long>")))
    )
    return drop_null_rows(
        vectors.toDF("vec_id", "vector").withColumn("length", norm), "vec_id", "length"
    )


def _compute_singular_vectors(
    candidates: DataFrame, width: int
) -> tuple[np.ndarray, list[int]]:
    """Return the candidates' right singular vectors, by descending singular value, and the bound check offsets."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            vectors = _to_padded_matrix(batch["vector"], width).astype(np.float64)
            gram += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_grams = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    cells = partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(width * width)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    singular_vectors, energy, _ = np.linalg.svd(gram.reshape(width, width))
    check_offsets = (
        np.searchsorted(
            np.cumsum(energy), np.multiply(_BOUND_CHECK_FRACTIONS, energy.sum())
        )
        + 1
    )
    return singular_vectors, sorted({0, *check_offsets.tolist()})


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return one zero-padded row per vector. Components beyond `width` are dropped, as they would only multiply zeros."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


@dataclass(frozen=True)
class _SearchParams:
    k: int
    skip_own_id: bool
    directions: np.ndarray
    checks: list[int]


class _RotatedVectors:
    """Vectors in both integer and rotated form. `rest[c]` is the residual norm from rotated component c onward."""

    def __init__(self, rows: pa.Table, search: _SearchParams) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.exact = _to_padded_matrix(rows["vector"], len(search.directions))
        self.rotated = self.exact @ search.directions
        self.rest = {
            offset: np.linalg.norm(self.rotated[:, offset:], axis=1)
            for offset in search.checks
        }
        self.length = self.rest[0]


def _search_block(search: _SearchParams, visits: pa.Table, block: pa.Table) -> pa.Table:
    queries = _RotatedVectors(visits, search)
    candidates = _RotatedVectors(
        block.sort_by([("length", "descending"), ("vec_id", "ascending")]), search
    )
    kth_score, kth_id = (
        visits[name].to_numpy().copy() for name in ("floor", "floor_id")
    )
    top_k = np.empty((3, 0), np.int64)
    start = 0
    while start < len(block):
        upper_bounds = queries.length * candidates.length[start]
        # The int64 minimum cannot be used for pruning, since lower products saturate and tie with it.
        thresholds = (
            np.where(kth_score > _INT64_INFO.min, kth_score, -np.inf)
            - upper_bounds * _BOUND_TOLERANCE
        )
        active_idx = np.flatnonzero(upper_bounds >= thresholds)
        if not len(active_idx):
            break
        # Start with small tiles, since little can be pruned until the thresholds increase.
        tile = np.arange(
            start, min(start + min(start + search.k, _TILE_ROWS), len(block))
        )
        query, candidate = _prune_pairs(
            queries, candidates, active_idx, tile, thresholds, search.checks
        )
        score = _exact_scores(queries, candidates, query, candidate)
        ids = candidates.ids[candidate]
        keep_mask = (score > kth_score[query]) | (
            (score == kth_score[query]) & (ids <= kth_id[query])
        )
        keep_mask &= ~(search.skip_own_id & (queries.ids[query] == ids))
        if keep_mask.any():
            top_k = np.hstack([top_k, np.stack([query, ids, score])[:, keep_mask]])
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            rank = local_indices(np.bincount(top_k[0]))
            filled_idx, last_id, last_score = top_k[:, rank == search.k - 1]
            top_k, kth_score[filled_idx], kth_id[filled_idx] = (
                top_k[:, rank < search.k],
                last_score,
                last_id,
            )
        start += len(tile)
    query, vec_id, score = top_k
    query_columns = {
        "query": visits["query"].take(query),
        "query_id": queries.ids[query],
    }
    return pa.table(query_columns | {"vec_id": vec_id, "score": score})


def _prune_pairs(
    queries: _RotatedVectors,
    candidates: _RotatedVectors,
    active_idx: np.ndarray,
    tile: np.ndarray,
    thresholds: np.ndarray,
    check_offsets: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose Cauchy-Schwarz bound reaches `thresholds`. Each check drops vectors with no such pair."""
    partial_sums = np.zeros((len(active_idx), len(tile)))
    for start, stop in pairwise(check_offsets):
        partial_sums += (
            queries.rotated[active_idx, start:stop]
            @ candidates.rotated[tile, start:stop].T
        )
        is_viable = (
            partial_sums
            + np.outer(queries.rest[stop][active_idx], candidates.rest[stop][tile])
            >= thresholds[active_idx, None]
        )
        row_mask = is_viable.any(axis=1)
        column_mask = is_viable.any(axis=0)
        if not (row_mask.all() and column_mask.all()):
            active_idx = active_idx[row_mask]
            tile = tile[column_mask]
            partial_sums = partial_sums[row_mask][:, column_mask]
            is_viable = is_viable[row_mask][:, column_mask]
    row_idx, column_idx = np.nonzero(is_viable)
    return active_idx[row_idx], tile[column_idx]


def _exact_scores(
    queries: _RotatedVectors,
    candidates: _RotatedVectors,
    query: np.ndarray,
    candidate: np.ndarray,
) -> np.ndarray:
    scores = np.empty(len(query), np.int64)
    batch_size = max(_MAX_TERMS_PER_BATCH // queries.exact.shape[1], 1)
    for start in range(0, len(query), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", queries.exact[query[batch]], candidates.exact[candidate[batch]]
        )
    for pair in np.flatnonzero(
        queries.length[query] * candidates.length[candidate] > _INT64_INFO.max / 2
    ):
        score = queries.exact[query[pair]].astype(object) @ candidates.exact[
            candidate[pair]
        ].astype(object)
        scores[pair] = min(max(score, _INT64_INFO.min), _INT64_INFO.max)
    return scores
