"""Histograms and leaf statistics that a task computes over one batch of binned rows."""

import itertools
import math
from functools import cache

import numpy as np

from erapanel.models import bitmaps
from erapanel.models.splits import Saplings, Trees

_MAX_JOINT_BINS = 4096
_MIN_ROWS_PER_CELL = 2.5
_MAX_CACHED_GROUPS = 32


@cache
def _marginalization_matrix(width: int, n_columns: int) -> np.ndarray:
    """Return the 0/1 matrix that reduces a joint histogram to one marginal histogram per column.

    Each bin holds two adjacent values (residual sum and row count), which are summed separately.
    """
    bins = np.indices([width] * n_columns).reshape(n_columns, -1)
    return np.kron(np.hstack(np.eye(width)[bins]), np.eye(2))


def _marginalize_histograms(
    joint: np.ndarray, width: int, n_columns: int
) -> np.ndarray:
    """Reduce each node's joint histogram to per-column marginals, recursing above two columns."""
    if n_columns <= 2:
        return (
            joint
            if n_columns == 1
            else joint @ _marginalization_matrix(width, n_columns)
        )
    n_outer = n_columns // 2
    grid = joint.reshape(len(joint), width**n_outer, -1)
    outer = grid.view(complex).sum(axis=2).view(float)
    inner = np.ones(grid.shape[1]) @ grid
    marginals = _marginalize_histograms(outer, width, n_outer), _marginalize_histograms(
        inner, width, n_columns - n_outer
    )
    return np.concatenate(marginals, axis=1)


class BinnedRows:
    """A batch of rows encoded as bin indices, with shape (features, rows)."""

    def __init__(self, bins: np.ndarray, width: int):
        self._bins = bins
        self._width = width
        self._n_rows = bins.shape[1]
        split_bitmaps = [
            bitmaps.pack_bitmaps(bins >= threshold) for threshold in range(width)
        ]
        self._sends_right = np.stack(split_bitmaps, axis=1).reshape(
            len(bins) * width, -1
        )
        self._joint_bins: dict[tuple[int, ...], np.ndarray] = {}
        self._cells = np.empty(self._n_rows, np.intp)
        self._counted = np.full(self._n_rows, 1j)

    def route(self, cuts: np.ndarray) -> np.ndarray:
        """Return each row's node on the deepest level of each tree."""
        return bitmaps.route(self._sends_right, cuts, self._n_rows)

    def subtract(self, residuals: np.ndarray, trees: Trees) -> None:
        """Subtract the trees' predictions in place from `residuals` (one column per output)."""
        for leaves, values in zip(self.route(trees.cuts), trees.values):
            residuals -= values.take(leaves, axis=0, mode="wrap")

    def split_sums(
        self, trees: Saplings, nodes: np.ndarray, residuals: np.ndarray
    ) -> list:
        """Return row counts and residual sums by tree, node, column and bin.

        Each row adds `residual + 1j` to its cell, accumulating the sum and count in one operation.
        When nodes have many more rows than bins, several columns share a joint histogram, so they
        need only one pass over the rows.
        """
        width = self._width
        n_nodes = trees.values.shape[1]
        max_joint_bins = min(
            _MAX_JOINT_BINS, self._n_rows / n_nodes / _MIN_ROWS_PER_CELL
        )
        max_group_size = max(1, int(math.log(max_joint_bins + 1, max(width, 2))))
        n_columns = trees.columns.shape[1]
        group_size = math.ceil(n_columns / math.ceil(n_columns / max_group_size))
        stride = width**group_size
        totals = np.empty((len(nodes), n_nodes, n_columns * width), complex)
        for tree_index, columns in enumerate(trees.columns.tolist()):
            self._counted.real = residuals[trees.outputs[tree_index]]
            node_offsets = (
                nodes[tree_index].astype(np.min_scalar_type(n_nodes * stride)) * stride
            )
            histograms = []
            for group in itertools.batched(columns, group_size):
                self._cells[:] = node_offsets + self._joint(group)
                joint = np.zeros((n_nodes, stride), complex)
                np.add.at(joint.ravel(), self._cells, self._counted)
                trimmed = joint[:, : width ** len(group)].view(float)
                histograms.append(_marginalize_histograms(trimmed, width, len(group)))
            np.concatenate(histograms, axis=1, out=totals[tree_index].view(float))
        totals = totals.reshape(len(nodes), n_nodes, n_columns, width)
        return [totals.imag.astype(np.int64), totals.real.copy()]

    def _joint(self, columns: tuple[int, ...]) -> np.ndarray:
        """Return each row's joint bin index over `columns`, cached for reuse across trees."""
        if (joint := self._joint_bins.get(columns)) is None:
            joint = self._bins[columns[0]].astype(
                np.min_scalar_type(self._width ** len(columns))
            )
            for column in columns[1:]:
                joint *= self._width
                joint += self._bins[column]
            if len(self._joint_bins) < _MAX_CACHED_GROUPS:
                self._joint_bins[columns] = joint
        return joint


def leaf_sums(leaves: np.ndarray, n_leaves: int, residuals: np.ndarray) -> list:
    """Return leaf sizes, residual sums and leaf co-occurrence counts for each pair of trees."""
    leaves = leaves.astype(np.intp)
    sizes = [np.bincount(leaf, None, n_leaves) for leaf in leaves]
    sums = [
        [np.bincount(leaf, output, n_leaves) for output in residuals] for leaf in leaves
    ]
    pair_counts = [
        np.bincount(later * n_leaves + earlier, None, n_leaves**2).reshape(
            n_leaves, n_leaves
        )
        for earlier, later in itertools.combinations(leaves, 2)
    ]
    return [np.array(sizes), np.swapaxes(sums, 1, 2), np.array(pair_counts)]


def fit_leaves(cuts: np.ndarray, totals: list, learning_rate: float) -> Trees:
    """Fit each tree's leaves to the residuals of the earlier trees, from aggregated `leaf_sums`."""
    sizes, sums, pair_counts = totals
    step = learning_rate / np.maximum(sizes, 1)[..., None]
    values = step * sums
    for counts, (earlier, later) in zip(
        pair_counts, itertools.combinations(range(len(cuts)), 2)
    ):
        values[later] -= step[later] * (counts @ values[earlier])
    return Trees(cuts, sizes.astype(np.int64), values)
