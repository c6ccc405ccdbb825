"""Exact k-nearest-neighbour search by Euclidean distance, using a block join on int8 codes.

Queries and candidates are hash-partitioned into blocks, and each block pair forms one group of
bounded size. Within a group, vectors are quantised to int8 and multiplied tile by tile. The error
in a quantised distance is at most the sum of the two quantisation error norms, which prunes nearly
every pair. The remaining pairs are rescored in double precision and merged into a top-k heap per
query. Only pairs that cannot be in the top k are pruned, so recall is 1.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from stagewright.functions.literals import column as named
from stagewright.llm.arrays import ranges, combine_chunks

# Vector components per block, e.g. 32,768 vectors of 64 dimensions.
BLOCK_VALUES = 1 << 21

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_TILE_VALUES = 1 << 20
# Tolerance for floating-point error in a quantised distance, relative to the vector's norm.
_ROUNDING_TOLERANCE = 1e-6

# A query's current top k, stored as (-distance, -id) so the farthest neighbour is at the root.
_Heap = list[tuple[float, int]]


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the `k` nearest candidates for each query, or all of them if there are fewer.

    The output columns are `query_id`, `rank` (1-based, ties broken by the smaller id), `vec_id` and
    `score`, the distance between the original vectors. With `exclude_own_id`, candidates with the
    same id as the query are skipped.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or has a null or
    non-finite component. Only vectors of the same dimension are compared. Duplicate candidates are
    kept; queries are deduplicated by id, keeping the lexicographically smallest vector. Other
    columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df = _filter_valid_vectors(queries, id_column, vector_column)
    candidate_df = _filter_valid_vectors(candidates, id_column, vector_column)
    grid_rows, grid_cols = (
        _count_blocks(df, block_values) for df in (query_df, candidate_df)
    )
    grid_cols = max(
        grid_cols, queries.sparkSession.sparkContext.defaultParallelism // grid_rows
    )

    def explode_block_ids(n_blocks: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("id", "vector"), lit(n_blocks))

    query_df = query_df.groupBy("id").agg(F.min("vector").alias("vector"))
    left = query_df.select(
        "*",
        hash_to_block(grid_rows).alias("row"),
        explode_block_ids(grid_cols).alias("column"),
    )
    right = candidate_df.select(
        "*",
        explode_block_ids(grid_rows).alias("row"),
        hash_to_block(grid_cols).alias("column"),
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_blocks(query_block, candidate_block, k, exclude_own_id)

    scored_df = (
        left.groupBy("row", "column", F.size("vector"))
        .cogroup(right.groupBy("row", "column", F.size("vector")))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return scored_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = rows.select(
        named(id_column).cast("long").alias("id"), named(vector_column).alias("vector")
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    return vectors.filter(isnotnull("id") & is_finite & is_nonzero)


def _count_blocks(vectors: DataFrame, block_values: int) -> int:
    return (vectors.agg(F.sum(F.size("vector"))).first()[0] or 0) // block_values + 1


class _QuantizedTile:
    """Vectors and their int8 codes. Each vector is `scale * code` plus an error of known norm."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].to_numpy()
        values = combine_chunks(rows["vector"]).flatten().to_numpy()
        self.vectors = values.astype(np.float64).reshape(len(rows), -1)
        max_abs = np.abs(self.vectors).max(axis=1, keepdims=True)
        self.codes = np.rint(self.vectors / max_abs * 127).astype(np.int8)
        self.scales = max_abs[:, 0] / 127
        dequantised = self.codes * self.scales[:, None]
        self.squares = np.square(dequantised).sum(axis=1)
        self.errors = np.linalg.norm(self.vectors - dequantised, axis=1)
        self.errors += _ROUNDING_TOLERANCE * np.sqrt(self.squares)

    def distance_bounds(self, other: _QuantizedTile) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each pairwise distance, computed from the codes."""
        # BLAS has no integer matmul, but floats are exact as long as the sums fit in the mantissa.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 1 << 24 else np.float64
        dot_products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        sq_dists = self.squares[:, None] + other.squares
        sq_dists -= 2 * dot_products * np.outer(self.scales, other.scales)
        distances = np.sqrt(np.maximum(sq_dists, 0))
        errors = self.errors[:, None] + other.errors
        return distances - errors, distances + errors

    def distances(
        self, rows: np.ndarray, other: _QuantizedTile, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the exact distances for the given row pairs, summing in component order."""
        sq_dists = np.empty(len(rows))
        chunk_size = max(1, _TILE_VALUES // self.vectors.shape[1])
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            diffs = self.vectors[rows[chunk]] - other.vectors[other_rows[chunk]]
            sq_dists[chunk] = np.cumsum(diffs * diffs, axis=1)[:, -1]
        return np.sqrt(sq_dists)


def _iter_tiles(rows: pa.Table, size: int) -> Iterator[_QuantizedTile]:
    return (
        _QuantizedTile(rows.slice(start, size)) for start in range(0, len(rows), size)
    )


def _search_blocks(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    candidate_tiles = (
        list(_iter_tiles(candidates, _TILE_CANDIDATES)) if len(queries) else []
    )
    query_ids, neighbour_ids, scores = [], [], []
    for query_tile in _iter_tiles(queries, _TILE_QUERIES):
        heaps: list[_Heap] = [[] for _ in query_tile.ids]
        for candidate_tile in candidate_tiles:
            _update_top_k(query_tile, candidate_tile, heaps, k, exclude_own_id)
        for query_id, heap in zip(query_tile.ids.tolist(), heaps):
            query_ids += [query_id] * len(heap)
            scores += [-score for score, _ in heap]
            neighbour_ids += [-vec_id for _, vec_id in heap]
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.table([query_ids, neighbour_ids, scores], schema=schema)


def _update_top_k(
    query_tile: _QuantizedTile,
    candidate_tile: _QuantizedTile,
    heaps: list[_Heap],
    k: int,
    exclude_own_id: bool,
) -> None:
    lower_bounds, upper_bounds = query_tile.distance_bounds(candidate_tile)
    excluded = (query_tile.ids[:, None] == candidate_tile.ids) & exclude_own_id
    thresholds = np.array([-heap[0][0] if len(heap) == k else np.inf for heap in heaps])
    if len(candidate_tile.ids) >= k:
        upper_bounds[excluded] = np.inf
        thresholds = np.fmin(
            thresholds, np.partition(upper_bounds, k - 1, axis=1)[:, k - 1]
        )

    rows, columns = np.nonzero(~((lower_bounds > thresholds[:, None]) | excluded))
    scores = query_tile.distances(rows, candidate_tile, columns)
    ids = candidate_tile.ids[columns]
    # Duplicates of a vector all pass the bounds check, but at most k of them can enter a heap.
    top_k = np.lexsort((ids, scores, rows))[ranges(0, np.bincount(rows)) < k]
    for row, score, vec_id in zip(
        rows[top_k].tolist(), scores[top_k].tolist(), ids[top_k].tolist()
    ):
        push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
        push(heaps[row], (-score, -vec_id))
