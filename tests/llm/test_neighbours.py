from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from stagewright.llm import jobs, neighbours
from stagewright.llm.neighbours import nearest_neighbours
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_folder,
    get_physical_plan,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def reference_neighbours(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        eligible = [
            row
            for row in candidates
            if row[0] != query_id and len(row[1]) == len(query)
        ]
        nearest = sorted(
            (math.dist(query, vector), vec_id) for vec_id, vector in eligible
        )[:k]
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return results


def make_edge_case_vectors() -> np.ndarray:
    """Build vectors with widely varying norms, one third duplicates, and a cluster below int8 resolution."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8)) * 10.0 ** rng.integers(-20, 20, (600, 1))
    vectors[:200] = 1
    vectors[200:300] = 1 + rng.normal(size=(100, 8)) * 1e-5
    vectors[300:] = np.clip(vectors[300:], -1e4, 1e4) + rng.normal(size=(300, 8))
    return rng.permutation(vectors).astype(np.float32)


def test_full_recall_across_blocks_and_tiles(frame, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE_CANDIDATES", 23)
    monkeypatch.setattr(neighbours, "_TILE_QUERIES", 17)
    rows = list(enumerate(make_edge_case_vectors().tolist()))
    vectors_df = frame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS rank", "2 AS id", "3 AS vector"
    )
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, block_values=800
    )
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Cartesian", "NestedLoop", "Broadcast")
    )
    assert_rows_equal(result_df, reference_neighbours(rows[::4], rows, 10))


def test_excludes_invalid_vectors(frame):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (4, [1.0] * 3),
        (5, [2.0] * 3),
    ]
    duplicate_id_rows = [(3, [0.0, -1.0]), (3, [5.0, 5.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = frame(
        [
            *valid_rows,
            *duplicate_id_rows,
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
        VECTORS_SCHEMA,
    )
    expected = reference_neighbours(valid_rows, valid_rows + duplicate_id_rows, 10)
    assert_rows_equal(nearest_neighbours(vectors_df, vectors_df), expected)


def test_queries_from_separate_table_can_share_candidate_ids(frame):
    vectors_df = frame([(1, [3.0, 4.0])], VECTORS_SCHEMA)
    empty_df = frame([], VECTORS_SCHEMA)
    assert_rows_equal(
        nearest_neighbours(vectors_df, vectors_df, exclude_own_id=False),
        [(1, 1, 1, 0.0)],
    )
    assert nearest_neighbours(empty_df, vectors_df).isEmpty()
    assert nearest_neighbours(vectors_df, empty_df).isEmpty()


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_distance_bounds_are_valid_and_tight(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(60, dimensions)) * 10.0 ** rng.integers(-15, 15, (60, 1))
    tile = neighbours._QuantizedTile(
        pa.table({"id": range(60), "vector": vectors.tolist()})
    )
    lower, upper = tile.distance_bounds(tile)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (
        tile.codes.dtype == np.int8
        and (lower <= distances).all()
        and (distances <= upper).all()
    )
    assert np.median((upper - lower)[distances > 0] / distances[distances > 0]) < 0.05


def test_job_matches_reference_sql(spark):
    folder = get_data_folder("sf0.1")
    sql = jobs.expected_sql("embedding_neighbours")
    assert_matches_sql(jobs.embedding_neighbours(spark, folder), sql, folder)
