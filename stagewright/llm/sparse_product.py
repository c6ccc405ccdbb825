"""Compute one tile of the product of a document-by-shingle incidence matrix and its transpose."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from stagewright.llm.arrays import (
    GroupIndex,
    to_bytes_and_offsets,
    segment_ids,
    ranges,
    split_by_weight,
)

# Dense multiplication is cheaper for columns that contribute to at least one in this many cells.
_DENSE_FROM = 256
_CELLS_AT_ONCE = 1 << 20


class RowBlock:
    """Incidence matrix rows in sparse column format. Columns with a single entry may be omitted."""

    def __init__(self, rows: pa.StructArray):
        self.nodes = rows.field("node").to_numpy()
        self.copies = rows.field("copies").to_numpy()
        self.sizes = rows.field("n_shingles").to_numpy()
        data, byte_offsets = to_bytes_and_offsets(rows.field("shingles"))
        columns = GroupIndex(data.view("<u8"))
        self.columns = columns.keys
        self.heights = columns.sizes
        self._starts = columns.starts
        self._rows = segment_ids(np.diff(byte_offsets) // 8)[columns.order]

    def __len__(self) -> int:
        return len(self.nodes)

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        """Return the row indices of the nonzero entries in `columns`, concatenated by column."""
        return self._rows[ranges(self._starts[columns], self.heights[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(columns), len(self)), np.float32)
        matrix[segment_ids(self.heights[columns]), self.rows_of(columns)] = 1
        return matrix


def count_overlaps(left: RowBlock, right: RowBlock) -> np.ndarray:
    """Count the columns that each row of `left` shares with each row of `right`."""
    _, left_idx, right_idx = np.intersect1d(left.columns, right.columns, True, True)
    pair_counts = left.heights[left_idx] * right.heights[right_idx]
    counts = np.zeros((len(left), len(right)), np.int32)
    is_dense = pair_counts * _DENSE_FROM >= counts.size

    dense_idx = np.flatnonzero(is_dense)
    chunk_size = max(1, _CELLS_AT_ONCE // max(counts.shape))
    for start in range(0, len(dense_idx), chunk_size):
        chunk = dense_idx[start : start + chunk_size]
        counts += (
            left.dense(left_idx[chunk]).T @ right.dense(right_idx[chunk])
        ).astype(np.int32)

    sparse_idx = np.flatnonzero(~is_dense)
    for span in split_by_weight(pair_counts[sparse_idx], _CELLS_AT_ONCE):
        left_cols = left_idx[sparse_idx[span]]
        right_cols = right_idx[sparse_idx[span]]
        matched_cols = np.repeat(right_cols, left.heights[left_cols])
        rows = np.repeat(left.rows_of(left_cols), right.heights[matched_cols])
        np.add.at(
            counts.ravel(), rows * len(right) + right.rows_of(matched_cols), np.int32(1)
        )
    return counts


def summarize_edges(
    left: RowBlock, right: RowBlock | None, threshold: Fraction
) -> dict[str, np.ndarray]:
    """Aggregate the similarity edges between two blocks, or within `left` if `right` is None.

    Returns one entry per row with at least one edge. `root` is the representative node of the row's
    connected component within this tile, and `n_links` is the number of adjacent documents.
    """
    other = left if right is None else right
    overlaps = count_overlaps(left, other)
    adjacency = np.empty(overlaps.shape, bool)
    for chunk in split_by_weight(np.full(len(left), len(other)), _CELLS_AT_ONCE):
        # Jaccard similarity t requires an overlap of t / (1 + t) times the sum of the set sizes.
        scaled_min_overlap = (
            left.sizes[chunk, None] + other.sizes
        ) * threshold.numerator
        adjacency[chunk] = (
            overlaps[chunk] * np.int64((1 + threshold).numerator) >= scaled_min_overlap
        )

    if right is None:
        np.fill_diagonal(adjacency, True)
        nodes, (roots, _) = left.nodes, _find_component_roots(
            adjacency, np.argsort(left.nodes)
        )
        degrees = np.einsum("ij,j->i", adjacency, left.copies) - left.copies
    else:
        nodes = np.concatenate([left.nodes, right.nodes])
        roots = np.concatenate(_find_component_roots(adjacency, np.argsort(left.nodes)))
        degrees = np.concatenate(
            [
                np.einsum("ij,j->i", adjacency, right.copies),
                np.einsum("ij,i->j", adjacency, left.copies),
            ]
        )
    has_edges = degrees > 0
    return {
        "node": nodes[has_edges],
        "root": left.nodes[roots[has_edges]],
        "n_links": degrees[has_edges],
    }


def clique(
    first: RowBlock, other: RowBlock | None, threshold: Fraction
) -> dict[str, np.ndarray]:
    """Find rows similar enough to the core of `first` that they are guaranteed to form a clique.

    Rows come from `other`, or from `first` if `other` is None. The core is the set of columns
    present in most rows of `first`. Two rows containing `p` and `q` of its `c` columns overlap by
    at least `p + q - c`. A row is a member if its part of that bound, `p - c / 2`, covers what its
    own size adds to the required overlap, so any two members are adjacent, even across blocks.

    `root` identifies the core, and `n_links` is the number of edges that a member contributes to
    each other member.
    """
    block = first if other is None else other
    core = first.columns[2 * first.heights > len(first)]
    core_idx = np.flatnonzero(np.isin(block.columns, core, assume_unique=True))
    doubled_contribution = 2 * np.bincount(
        block.rows_of(core_idx), minlength=len(block)
    ) - len(core)
    is_member = (
        doubled_contribution * (1 + threshold).numerator
        >= 2 * block.sizes * threshold.numerator
    )
    root = np.full(is_member.sum(), first.nodes.min())
    return {
        "node": block.nodes[is_member],
        "root": root,
        "n_links": block.copies[is_member],
    }


def _find_component_roots(
    adjacency: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with its component's first row in `order`, or -1 if isolated."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in order[adjacency.any(axis=1)[order]]:
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots
