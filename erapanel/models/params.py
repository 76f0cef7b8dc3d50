"""Boosting hyperparameters, the presets used by the jobs, and hyperparameter search grids."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class BoostParams:
    """Hyperparameters for gradient-boosted trees with squared error loss.

    Attributes:
        n_trees: the number of trees.
        learning_rate: the shrinkage factor applied to a leaf's mean residual to get its value.
        max_depth: the maximum number of splits between the root and a leaf.
        max_leaves: the maximum number of leaves per tree. Trees grow level-wise, and the last level
            keeps its highest-gain splits.
        column_share: the fraction of features randomly sampled per tree (at least one feature).
        min_leaf_rows: the minimum number of rows on each side of a split.
        min_gain: the reduction in squared error that a split must exceed.
        overlap: whether to start each tree while earlier ones are still growing, which takes about
            one pass over the data per tree instead of one per level. See `erapanel.models.growth`.
            Single-feature trees never overlap.
        seed: the random seed for feature sampling.
    """

    n_trees: int = 100
    learning_rate: float = 0.1
    max_depth: int = 6
    max_leaves: int | None = None
    column_share: float = 1.0
    min_leaf_rows: int = 20
    min_gain: float = 1e-9
    overlap: bool = True
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.n_trees, self.max_depth, self.min_leaf_rows) < 1:
            raise ValueError("n_trees, max_depth and min_leaf_rows must be at least 1.")
        if not (0 < self.learning_rate <= 1 and 0 < self.column_share <= 1):
            raise ValueError(
                "learning_rate and column_share must be above 0 and at most 1."
            )
        if self.max_leaves is not None and self.max_leaves < 2:
            raise ValueError("max_leaves must be at least 2.")

    @property
    def leaves(self) -> int:
        """The maximum number of leaves allowed by both `max_depth` and `max_leaves`."""
        return min(2**self.max_depth, self.max_leaves or 2**self.max_depth)

    @property
    def depth(self) -> int:
        """The tree depth required to hold `leaves` leaves."""
        return (self.leaves - 1).bit_length()

    def columns_per_tree(self, n_features: int) -> int:
        return max(1, round(self.column_share * n_features))

    def is_additive(self, n_features: int) -> bool:
        """Return whether every tree splits on a single feature."""
        return self.depth == 1 or self.columns_per_tree(n_features) == 1


PARAMS_SCHEMA = (
    "n_trees int, learning_rate double, max_depth int, max_leaves int, column_share double, "
    "min_leaf_rows int, min_gain double, overlap boolean, seed bigint"
)

DEFAULT_PARAMS = BoostParams(
    n_trees=100, learning_rate=0.01, max_depth=5, max_leaves=31
)
TUNED_PARAMS = replace(DEFAULT_PARAMS, n_trees=2000, column_share=0.1)
QUICK_PARAMS = replace(TUNED_PARAMS, n_trees=10)
DEPTHWISE_PARAMS = BoostParams(n_trees=20, learning_rate=0.3, max_depth=6)
CLASSIFIER_PARAMS = BoostParams(n_trees=50, learning_rate=0.2, max_depth=6)

ParamGrid = Mapping[str, Sequence[float]]

REGRESSOR_GRID: ParamGrid = {"learning_rate": (0.01, 0.1, 0.2), "max_depth": (3, 5, 7)}
CLASSIFIER_GRID: ParamGrid = {
    "column_share": (0.6, 0.8, 1.0),
    "learning_rate": (0.01, 0.1, 0.2),
    "max_depth": (3, 5, 7),
    "n_trees": (100, 200, 500),
    "max_leaves": (31, 50, 70),
}


def expand_grid(grid: ParamGrid, base: BoostParams) -> list[BoostParams]:
    """Return every combination of the grid's values, sorted ascending in the grid's key order."""
    combinations = itertools.product(*(sorted(set(values)) for values in grid.values()))
    return [replace(base, **dict(zip(grid, values))) for values in combinations]
