from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagewright.llm import jaccard, jobs, sparse_product
from stagewright.llm.components import connected_components
from stagewright.llm.frames import IntermediateStore
from stagewright.llm.jaccard import drop_near_duplicates, similarity_groups
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    apply_random_edits,
    tokenize_lowercase_words,
    random_text,
    sample_rows,
)
from tests.support import assert_rows_equal, get_data_folder


def find_connected_components(
    n_nodes: int, edges: list[tuple[int, int]]
) -> list[set[int]]:
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def reference_clusters(
    rows: list[tuple], width: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (tokenize_lowercase_words(text) for _, text in rows)
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    endpoints = [node for edge in edges for node in edge]
    component_ids = [
        min(
            (rows[node][0] for node in component if rows[node][0] is not None),
            default=None,
        )
        for component in find_connected_components(len(rows), edges)
    ]
    return [
        (row[0], len(shingle_sets[n]), component_ids[n], endpoints.count(n))
        for n, row in enumerate(rows)
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Build rows with edits on both sides of the threshold, many duplicates, a transitive chain and long texts."""
    texts = [
        apply_random_edits(random_text(n % 6, 30 + 25 * (n % 6)), n, n % 5)
        for n in range(90)
    ]
    texts += [apply_random_edits(random_text(7, 120), n, n % 4) for n in range(100)]
    chain_words = random_text(8, 300).split()
    texts += [" ".join(chain_words[pos : pos + 100]) for pos in range(0, 200, 4)]
    texts += [
        random_text(9, 20_000),
        apply_random_edits(random_text(9, 20_000), 1, 100).upper(),
    ]
    texts += [random_text(n, n % 9, 2) for n in range(60)]
    random.Random(1).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.fixture
def small_blocks(monkeypatch, many_bundles, no_broadcast) -> None:
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 16)
    monkeypatch.setattr(sparse_product, "_DENSE_FROM", 4)
    monkeypatch.setattr(sparse_product, "_CELLS_AT_ONCE", 200)


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_clusters_and_edge_counts_match_brute_force(
    frame, small_blocks, width, percent
):
    documents_df = frame(make_near_duplicate_rows(), DOCUMENTS_SCHEMA).repartition(3)
    result_df = similarity_groups(
        documents_df, shingle_words=width, threshold=percent / 100
    )
    assert_rows_equal(
        result_df, reference_clusters(make_near_duplicate_rows(), width, percent)
    )


def test_similarity_threshold_is_inclusive(frame):
    words = random_text(1, 12).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:11])), (3, " ".join(words[:10]))]
    result_df = similarity_groups(
        frame(rows, DOCUMENTS_SCHEMA), shingle_words=3, threshold=0.9
    )
    assert_rows_equal(result_df, [(1, 10, 1, 1), (2, 9, 1, 1), (3, 8, 3, 0)])


def test_dedup_keeps_lowest_id_per_cluster(frame, small_blocks):
    rows = make_near_duplicate_rows()[: -len(EDGE_CASE_ROWS)]
    representative_ids = {
        component for _, _, component, _ in reference_clusters(rows, 5, 80)
    }
    deduplicated_df = drop_near_duplicates(frame(rows, DOCUMENTS_SCHEMA).repartition(3))
    assert_rows_equal(
        deduplicated_df, [row for row in rows if row[0] in representative_ids]
    )


@pytest.fixture
def n_tiles(monkeypatch) -> list[int]:
    """Record the tile count of each matrix multiplication, using blocks of 16 rows."""
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 16)
    original_multiply = jaccard._BlockedSimilarityJoin._multiply
    counts = []

    def multiply_spy(similarity_join, blocked_df, tiles_df, *args):
        counts.append(tiles_df.count())
        return original_multiply(similarity_join, blocked_df, tiles_df, *args)

    monkeypatch.setattr(jaccard._BlockedSimilarityJoin, "_multiply", multiply_spy)
    return counts


def test_dedup_avoids_all_pairs_comparison_in_large_cluster(frame, n_tiles):
    rows = [(n, f"{random_text(1, 100)} number{n}") for n in range(1600)]
    assert_rows_equal(drop_near_duplicates(frame(rows, DOCUMENTS_SCHEMA)), rows[:1])
    assert sum(n_tiles) <= 1600 / 16


def test_counts_edges_in_dense_cluster_with_one_tile_per_block(frame, n_tiles):
    words = random_text(1, 200).split()
    texts = (
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]])
        for n in range(1600)
    )
    result_df = similarity_groups(frame(list(enumerate(texts)), DOCUMENTS_SCHEMA))
    assert_rows_equal(result_df, [(n, 196, 0, 1599) for n in range(1600)])
    assert sum(n_tiles) <= 1600 / 16


@given(
    changes=st.lists(st.sets(st.integers(0, 24), max_size=5), min_size=2, max_size=9),
    threshold=st.fractions(Fraction(1, 2), 1, max_denominator=10),
)
@settings(deadline=None, max_examples=300)
def test_all_clique_pairs_meet_threshold(changes, threshold):
    shingle_sets = [set(range(20)) ^ change for change in changes]
    rows = [
        {
            "node": n,
            "copies": 1,
            "n_shingles": len(shingles),
            "shingles": np.uint64([*shingles]).tobytes(),
        }
        for n, shingles in enumerate(shingle_sets)
    ]
    left_block, right_block = (
        sparse_product.RowBlock(pa.array(rows[start::2])) for start in (0, 1)
    )
    clique_nodes = [
        sparse_product.clique(left_block, block, threshold)["node"]
        for block in (None, right_block)
    ]
    for a, b in combinations(np.concatenate(clique_nodes), 2):
        assert len(shingle_sets[a] & shingle_sets[b]) >= threshold * len(
            shingle_sets[a] | shingle_sets[b]
        )


def test_dedup_preserves_row_values_with_arbitrary_ids_and_columns(frame):
    first_text = random_text(1, 200)
    second_text = random_text(2, 200)
    schema = "bundle string, text string, doc_id long, `c.0` int"
    expected = [
        ("a", apply_random_edits(first_text, 1, 1), 2, 1),
        ("b", second_text, 5, None),
        (None, random_text(3, 9), 5, 2),
    ]
    expected += [
        ("c", None, 7, 3),
        ("c", None, 7, 3),
        ("d", "", 8, 4),
        ("e", "alone", None, 5),
    ]
    duplicates = [("f", first_text, 3, 6), ("g", first_text, None, 7), expected[1]]
    deduplicated_df = drop_near_duplicates(frame(duplicates + expected, schema))
    assert deduplicated_df.columns == ["bundle", "text", "doc_id", "c.0"]
    assert_rows_equal(deduplicated_df, expected)


def test_handles_empty_input(frame):
    assert similarity_groups(frame([], DOCUMENTS_SCHEMA)).isEmpty()


def test_connected_components_of_long_chain_and_large_star(frame):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(n, 700) for n in range(400, 700)]
        + [(350, 350)]
    )
    with IntermediateStore() as store:
        assignments = connected_components(
            frame(edges, "a long, b long"), store
        ).collect()
    members: dict[int, set[int]] = {}
    for node, component in assignments:
        members.setdefault(component, set()).add(node)
    assert sorted(members.values(), key=min) == [set(range(301)), set(range(400, 701))]
    assert all(component in nodes for component, nodes in members.items())


def test_job_matches_brute_force(spark):
    expected = reference_clusters(sample_rows("documents", "doc_id", "text"), 3, 90)
    assert_rows_equal(jobs.jaccard_join(spark, get_data_folder("sf0.001")), expected)
