"""Histogram-based split finding and assembly of the resulting trees.

A partial tree is a list of splits in heap order: node `i` has the children `2i + 1` and `2i + 2`.
"""

from dataclasses import dataclass, replace

import numpy as np

from erapanel.models.binning import BinEncoder, TrainingSet
from erapanel.models.ensemble import LEAF, TrainingSummary, TreeEnsemble
from erapanel.models.params import BoostParams

# Gains within this relative tolerance of the best are ties, broken by the earlier feature and then
# the lower threshold, so splits never depend on the order in which task results were summed.
GAIN_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class Saplings:
    """A batch of partially grown trees at the same depth, one per array row.

    Attributes:
        outputs: the index of the output whose residuals each tree is fitted to.
        columns: the feature indices that each tree may use.
        cuts: each tree's splits so far.
        values: the leaf value that each node at the deepest level would add to that output.
    """

    outputs: np.ndarray
    columns: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    @classmethod
    def plant(
        cls, tree_ids: range, encoder: BinEncoder, params: BoostParams
    ) -> "Saplings":
        """Initialize the given trees. Feature sampling depends only on the tree ID and seed."""
        n_features = len(encoder.features)
        perms = [
            np.random.default_rng([params.seed, i]).permutation(n_features)
            for i in tree_ids
        ]
        return cls(
            outputs=np.array(tree_ids) % len(encoder.base),
            columns=np.sort(np.array(perms)[:, : params.columns_per_tree(n_features)]),
            cuts=np.zeros((len(tree_ids), 0), dtype=np.int32),
            values=np.zeros((len(tree_ids), 1)),
        )

    @property
    def depth(self) -> int:
        return self.cuts.shape[1].bit_length()

    def deepen(
        self, counts: np.ndarray, sums: np.ndarray, params: BoostParams
    ) -> "Saplings":
        """Grow one level from row counts and residual sums by tree, node, feature and bin."""
        n_trees, n_nodes, _, n_bins = counts.shape
        right_mask = np.tri(n_bins)

        def child_totals(hist: np.ndarray) -> list[np.ndarray]:
            totals = (
                hist.reshape(-1, n_bins) @ mask for mask in (1 - right_mask, right_mask)
            )
            return [total.reshape(n_trees, n_nodes, -1) for total in totals]

        n_left, n_right = child_totals(counts)
        left, right = (
            s / np.maximum(n, 1) for s, n in zip(child_totals(sums), (n_left, n_right))
        )
        gain = (left - right) ** 2 * n_left * n_right / np.maximum(n_right[..., :1], 1)
        is_nonempty_bin = counts.reshape(gain.shape) > 0
        is_valid = is_nonempty_bin & (
            np.minimum(n_left, n_right) >= params.min_leaf_rows
        )
        gain = np.where(is_valid, gain, -np.inf)

        best_gain = gain.max(axis=2)
        remaining_splits = (
            params.leaves - 1 - np.count_nonzero(self.cuts, axis=1, keepdims=True)
        )
        gain_rank = np.argsort(np.argsort(-best_gain.astype(np.float32), kind="stable"))
        is_split = (best_gain > params.min_gain) & (gain_rank < remaining_splits)
        best_idx = is_split * np.argmax(
            gain >= (1 - GAIN_TOLERANCE) * best_gain[..., None], axis=2
        )

        tree, node = np.indices(best_idx.shape, sparse=True)
        splits = is_split * (
            self.columns[tree, best_idx // n_bins] * n_bins + best_idx % n_bins
        )
        means = np.stack(
            [left[tree, node, best_idx], right[tree, node, best_idx]], axis=2
        )
        return replace(
            self,
            cuts=np.hstack([self.cuts, splits], dtype=np.int32),
            values=params.learning_rate * means.reshape(n_trees, -1),
        )


@dataclass(frozen=True, eq=False)
class Trees:
    """Fitted trees: `cuts` by internal node, `sizes` by leaf, and `values` by leaf and output."""

    cuts: np.ndarray
    sizes: np.ndarray
    values: np.ndarray

    @classmethod
    def join(cls, batches: list["Trees"]) -> "Trees":
        return cls(
            *map(np.concatenate, zip(*((b.cuts, b.sizes, b.values) for b in batches)))
        )

    def rmse_curve(self, data: TrainingSet, params: BoostParams) -> np.ndarray:
        """Compute the training RMSE after each tree from leaf statistics, without a data scan."""
        gains = (2 / params.learning_rate - 1) * np.einsum(
            "tl,tlo->t", self.sizes, self.values**2
        )
        return np.sqrt(
            np.maximum(data.squared_error - np.cumsum(gains), 0) / data.n_rows
        )

    def to_ensemble(self, data: TrainingSet, params: BoostParams) -> TreeEnsemble:
        """Build the ensemble, pruning empty leaves and internal nodes without a split."""
        encoder = data.coding
        n_internal = self.cuts.shape[1]
        splits = np.pad(self.cuts, [(0, 0), (0, n_internal + 1)])
        is_used = np.hstack([self.cuts > 0, self.sizes > 0])
        node_ids = np.cumsum(is_used).reshape(is_used.shape) - 1
        for pos in reversed(range(n_internal)):
            node_ids[:, pos] = np.where(
                is_used[:, pos], node_ids[:, pos], node_ids[:, 2 * pos + 2]
            )

        tree, pos = np.nonzero(is_used)
        is_leaf = pos >= n_internal
        left, right = (
            node_ids[tree, np.where(is_leaf, pos, 2 * pos + side)] for side in (1, 2)
        )
        return TreeEnsemble(
            feature_names=encoder.features,
            base=encoder.base,
            roots=node_ids[:, 0],
            feature=np.where(is_leaf, LEAF, splits[is_used] // encoder.width).astype(
                np.intp
            ),
            threshold=encoder.edges.take(splits[is_used]),
            children=np.stack([right, left, left], axis=1),
            value=self.values[tree, np.maximum(pos - n_internal, 0)] * is_leaf[:, None],
            classes=encoder.classes,
            training=TrainingSummary(
                params, data.n_rows, float(self.rmse_curve(data, params)[-1])
            ),
        )
