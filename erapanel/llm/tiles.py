"""Compute one tile of a blocked sparse matrix product and the connected components of its edges."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erapanel.llm.arrays import lengths_to_offsets, concat_ranges
from erapanel.llm.chunks import slice_by_size

# Dense multiplication is cheaper for columns that contribute to over this fraction of a tile's cells.
DENSITY_THRESHOLD = 1 / 256
_PANEL_COLUMNS = 1024
_SCATTER_PAIRS = 2**20


@dataclass(frozen=True)
class IncidenceMatrix:
    """A sparse binary matrix in coordinate (COO) format. `weight` is a column's multiplicity."""

    n_rows: int
    row: np.ndarray
    column: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(
        cls, columns: pa.ChunkedArray, weights: pa.ChunkedArray | None = None
    ) -> Self:
        """Build a matrix from per-row lists of column ids and, optionally, of their weights."""
        column = pc.list_flatten(columns).to_numpy()
        weight = (
            np.ones(len(column))
            if weights is None
            else pc.list_flatten(weights).to_numpy()
        )
        return cls(
            len(columns), pc.list_parent_indices(columns).to_numpy(), column, weight
        )


def weighted_overlaps(left: IncidenceMatrix, right: IncidenceMatrix) -> np.ndarray:
    """Return `left` times the transpose of `right`: the weighted intersection size of each row pair."""
    unique_columns, inverse = np.unique(
        np.concatenate([left.column, right.column]), return_inverse=True
    )
    left_cols, right_cols = np.split(inverse, [len(left.column)])
    left_counts, right_counts = (
        np.bincount(cols, minlength=len(unique_columns))
        for cols in (left_cols, right_cols)
    )
    product = np.zeros((left.n_rows, right.n_rows))
    is_dense = left_counts * right_counts > DENSITY_THRESHOLD * product.size

    dense_positions = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    for panel_start in range(0, is_dense.sum(), _PANEL_COLUMNS):
        width = min(_PANEL_COLUMNS, is_dense.sum() - panel_start)
        left_panel = _dense_panel(left, dense_positions[left_cols] - panel_start, width)
        product += (
            left_panel
            @ np.sign(
                _dense_panel(right, dense_positions[right_cols] - panel_start, width)
            ).T
        )

    postings = right.row[np.argsort(right_cols)]
    posting_offsets = lengths_to_offsets(right_counts)
    sparse_entries = np.flatnonzero(~is_dense[left_cols])
    for batch in slice_by_size(
        pa.array(right_counts[left_cols[sparse_entries]]), _SCATTER_PAIRS
    ):
        entries = sparse_entries[batch]
        lengths = right_counts[left_cols[entries]]
        right_rows = postings[
            concat_ranges(posting_offsets[left_cols[entries]], lengths)
        ]
        entries = np.repeat(entries, lengths)
        flat_indices = left.row[entries] * right.n_rows + right_rows
        np.add.at(product.ravel(), flat_indices, left.weight[entries].astype(float))
    return product


def _dense_panel(
    matrix: IncidenceMatrix, positions: np.ndarray, width: int
) -> np.ndarray:
    in_panel = (positions >= 0) & (positions < width)
    panel = np.zeros((matrix.n_rows, width))
    panel[matrix.row[in_panel], positions[in_panel]] = matrix.weight[in_panel]
    return panel


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node, numbered from 0, with the smallest node id in its connected component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root
