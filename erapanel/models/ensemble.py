"""Boosted tree ensemble that scores a row as a base score plus one leaf value per tree."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from erapanel.models import bitmaps
from erapanel.models.params import BoostParams

LEAF = -1
NOT_LESS, LESS, MISSING = range(3)

# Trees are traversed in blocks of about this many (tree, row) pairs to fit in the CPU cache.
_BLOCK_CELLS = 16_000
# Bitmap routing is faster for large batches and shallow trees with few distinct split conditions.
_MIN_BITMAP_ROWS = 512
_MAX_BITMAP_DEPTH = 8
_MAX_BITMAP_TESTS = 2048
_ROUTED_CELLS = 2**20


@dataclass(frozen=True)
class TrainingSummary:
    """A fitted model's hyperparameters, training row count and training RMSE."""

    params: BoostParams
    n_rows: int
    rmse: float


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Boosted trees, with the nodes of all trees concatenated into flat arrays.

    A regressor has one output. A classifier has one per class and predicts the top-scoring class.

    Attributes:
        feature_names: the input feature names, in the order indexed by `feature`.
        base: the initial score of each output.
        roots: the root node index of each tree.
        feature: the index of the feature that each node splits on, or `LEAF`.
        threshold: the split threshold of each node.
        children: each node's child indices for the `NOT_LESS`, `LESS` and `MISSING` branches.
            A leaf points to itself.
        value: the leaf value added to the score, by node and output.
    """

    feature_names: tuple[str, ...]
    base: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    classes: tuple[float, ...] | None = None
    name: str = "model"
    training: TrainingSummary | None = None

    @property
    def n_trees(self) -> int:
        return len(self.roots)

    @property
    def n_nodes(self) -> int:
        return len(self.feature)

    def named(self, name: str) -> "TreeEnsemble":
        return replace(self, name=name)

    def without(self, feature_name: str) -> "TreeEnsemble":
        """Return a copy of the model that treats the given feature as always missing."""
        uses_feature = self.feature == self.feature_names.index(feature_name)
        children = np.where(
            uses_feature[:, None], self.children[:, [MISSING]], self.children
        )
        return replace(self, children=children)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Predict from a feature matrix in `feature_names` order, treating NaN as missing."""
        return self.decide(deque(self.staged_scores(rows), maxlen=1).pop())

    def decide(self, scores: np.ndarray) -> np.ndarray:
        """Convert raw scores (one column per output) to predictions."""
        return (
            scores[:, 0]
            if self.classes is None
            else np.take(self.classes, scores.argmax(1))
        )

    def staged_scores(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the base scores, then the cumulative scores after each tree."""
        rows = np.ascontiguousarray(rows, dtype=float)
        if rows.shape[1:] != (len(self.feature_names),):
            raise ValueError(
                f"The model {self.name} takes {len(self.feature_names)} features."
            )
        scores = np.tile(self.base, (len(rows), 1))
        yield scores
        for values in self._leaf_values(rows):
            scores = scores + values
            yield scores

    def branches(self, values: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        """Return the branch (`NOT_LESS`, `LESS` or `MISSING`) each value takes at its node."""
        is_less = values < self.threshold.take(nodes, mode="wrap")
        return np.isnan(values) * np.uint8(MISSING) + is_less

    def steps(self, rows: np.ndarray, roots: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse trees level by level, yielding the branches taken as flat `children` indices."""
        # Indices are valid by construction, so use "wrap" mode to skip bounds checking.
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        nodes = roots[:, None]
        for _ in range(self.n_nodes):
            feature = self.feature.take(nodes, mode="wrap")
            if feature.max(initial=LEAF) == LEAF:
                return
            branch_ids = 3 * nodes + self.branches(
                rows.take(row_offsets + feature, mode="wrap"), nodes
            )
            yield branch_ids
            nodes = self.children.take(branch_ids, mode="wrap")
        raise ValueError(f"A tree of the model {self.name} does not end in a leaf.")

    def _leaf_values(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's leaf values for the rows, in tree order.

        If every tree splits on a single feature, each is traversed only once per distinct value.
        """
        if self._only_features is None:
            if len(rows) >= _MIN_BITMAP_ROWS and self._complete_trees is not None:
                return self._route_as_bitmaps(rows)
            return self._walk_in_blocks(rows, self.roots)

        def iter_leaf_values(feature: int) -> Iterator[np.ndarray]:
            _, unique_indices, inverse = np.unique(rows[:, feature], True, True)
            roots = self.roots[self._only_features == feature]
            for values in self._walk_in_blocks(rows[unique_indices], roots):
                yield values.take(inverse, axis=0, mode="wrap")

        iterators = {
            feature: iter_leaf_values(feature)
            for feature in np.unique(self._only_features)
        }
        return (next(iterators[feature]) for feature in self._only_features)

    @cached_property
    def _only_features(self) -> np.ndarray | None:
        """The single split feature of each tree, or None if any tree uses several or none split."""
        tree_features = np.maximum.reduceat(self.feature, self.roots)
        expected = np.repeat(tree_features, np.diff(self.roots, append=self.n_nodes))
        if (
            tree_features.max() == LEAF
            or ((self.feature != expected) & (self.feature != LEAF)).any()
        ):
            return None
        return tree_features

    @cached_property
    def _complete_trees(self) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """The trees padded to a uniform depth, or None if they are unsuitable for bitmap routing.

        Holds a representative node for each distinct split condition, each tree's splits in heap
        order, and each tree's leaves. The `LESS` branch becomes the right child.
        """
        missing_is_less = self.children[:, MISSING] == self.children[:, LESS]
        if not (
            missing_is_less | (self.children[:, MISSING] == self.children[:, NOT_LESS])
        ).all():
            return None
        levels = [self.roots[:, None]]
        child_pairs = self.children[:, [NOT_LESS, LESS]].astype(np.int32)
        while (self.feature[levels[-1]] != LEAF).any():
            if len(levels) > _MAX_BITMAP_DEPTH:
                return None
            levels.append(child_pairs[levels[-1]].reshape(self.n_trees, -1))
        threshold_ids = np.unique(self.threshold, return_inverse=True)[1]
        keys = (
            2 * (threshold_ids * len(self.feature_names) + self.feature)
            + missing_is_less
        )
        _, split_nodes, split_ids = np.unique(
            np.where(self.feature == LEAF, -1, keys), True, True
        )
        if len(levels) == 1 or len(split_nodes) > _MAX_BITMAP_TESTS:
            return None
        return (
            split_nodes,
            split_ids.astype(np.int16)[np.hstack(levels[:-1])],
            levels[-1],
        )

    def _route_as_bitmaps(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield leaf values, evaluating each distinct split condition once instead of per node."""
        split_nodes, cuts, leaves = self._complete_trees
        columns = np.ascontiguousarray(rows.T)

        def build_split_bitmap(node: int) -> np.ndarray:
            values = columns[self.feature[node]]
            mask = values < self.threshold[node]
            if self.children[node, MISSING] == self.children[node, LESS]:
                mask |= np.isnan(values)
            return bitmaps.pack_bitmaps(mask)

        split_bitmaps = np.stack([build_split_bitmap(node) for node in split_nodes])
        block_size = max(1, _ROUTED_CELLS // len(rows))
        for start in range(0, self.n_trees, block_size):
            block_indices = bitmaps.route(
                split_bitmaps, cuts[start : start + block_size], len(rows)
            )
            for tree_leaves, leaf_indices in zip(leaves[start:], block_indices):
                yield self.value[tree_leaves].take(leaf_indices, axis=0, mode="wrap")

    def _walk_in_blocks(
        self, rows: np.ndarray, roots: np.ndarray
    ) -> Iterator[np.ndarray]:
        block_size = max(1, _BLOCK_CELLS // max(1, len(rows)))
        for start in range(0, len(roots), block_size):
            yield from self.value.take(
                self._walk(rows, roots[start : start + block_size]), axis=0
            )

    def _walk(self, rows: np.ndarray, roots: np.ndarray) -> np.ndarray:
        last_step = deque(self.steps(rows, roots), maxlen=1)
        leaves = (
            self.children.take(last_step.pop(), mode="wrap")
            if last_step
            else roots[:, None]
        )
        return np.broadcast_to(leaves, (len(roots), len(rows)))
