"""Train boosted trees on a DataFrame with a `target` column.

Rows without a target are excluded; rows with missing features are included. All models minimize
squared error. Classifiers do so on one-hot encoded targets, which is equivalent to the Gini
criterion and makes their scores estimates of the class probabilities.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from erapanel.models import additive, growth
from erapanel.models.binning import TrainingSet
from erapanel.models.ensemble import TreeEnsemble
from erapanel.models.params import (
    CLASSIFIER_PARAMS,
    DEFAULT_PARAMS,
    DEPTHWISE_PARAMS,
    BoostParams,
)
from erapanel.models.splits import Trees
from erapanel.runtime.limits import create_local_df

_NODE_SCHEMA = "node int, depth int, n_rows bigint, mean_target double, feature string, threshold double"
_STUMP_SCHEMA = (
    "boost_round int, feature string, threshold double, "
    "left_value double, right_value double, rmse double"
)


def _fit_trees(data: TrainingSet, settings: Sequence[BoostParams]) -> list[Trees]:
    single_pass = [
        params
        for params in settings
        if additive.can_fit_from_pair_counts(data.coding, params)
    ]
    multi_pass = [params for params in settings if params not in single_pass]
    trees_by_params = {}
    for trainer, param_sets in ((additive, single_pass), (growth, multi_pass)):
        if param_sets:
            trees_by_params.update(zip(param_sets, trainer.grow(data, param_sets)))
    return [trees_by_params[params] for params in settings]


def train_models(
    df: DataFrame,
    features: Sequence[str],
    settings: Sequence[BoostParams],
    classify: bool = False,
) -> list[TreeEnsemble]:
    """Fit one model per parameter set in `settings`, sharing passes over the data."""
    data = TrainingSet.of(df, features, classify)
    return [
        trees.to_ensemble(data, p)
        for trees, p in zip(_fit_trees(data, settings), settings)
    ]


def train_regressor(
    df: DataFrame,
    features: Sequence[str],
    params: BoostParams = DEFAULT_PARAMS,
    **overrides
) -> TreeEnsemble:
    """Fit boosted regression trees. Keyword arguments override individual fields of `params`."""
    return train_models(df, features, [replace(params, **overrides)])[0]


def train_depthwise(
    df: DataFrame, features: Sequence[str], **overrides
) -> TreeEnsemble:
    """Fit a few regression trees with a high learning rate, limited only by depth."""
    return train_regressor(df, features, DEPTHWISE_PARAMS, **overrides)


def train_classifier(
    df: DataFrame,
    features: Sequence[str],
    params: BoostParams = CLASSIFIER_PARAMS,
    **overrides
) -> TreeEnsemble:
    """Fit boosted trees that predict the most probable class, with one class per target value."""
    return train_models(df, features, [replace(params, **overrides)], classify=True)[0]


def n_train(*models: TreeEnsemble) -> Column:
    """Return a literal column with the total number of training rows across the models."""
    return (
        lit(sum(model.training.n_rows for model in models))
        .cast("long")
        .alias("n_train")
    )


def _decode_split(data: TrainingSet, split: int) -> tuple[str | None, float | None]:
    if split == 0:
        return None, None
    return (
        data.coding.features[split // data.coding.width],
        data.coding.edges.flat[split],
    )


def regression_tree(
    df: DataFrame, features: Sequence[str], max_depth: int, min_leaf_rows: int
) -> DataFrame:
    """Fit one least-squares tree and return its nodes. Node `k` has children `2k` and `2k+1`."""
    data = TrainingSet.of(df, features)
    params = BoostParams(
        1, learning_rate=1.0, max_depth=max_depth, min_leaf_rows=min_leaf_rows
    )
    tree = _fit_trees(data, [params])[0]
    splits = np.pad(tree.cuts[0], (1, 2**max_depth))
    sizes = tree.sizes[0]
    totals = tree.sizes[0] * tree.values[0, :, 0]
    nodes = []
    for depth in range(max_depth + 1):
        level_stats = (
            np.reshape(stat, (2**depth, -1)).sum(axis=1) for stat in (sizes, totals)
        )
        for node, (size, total) in enumerate(zip(*level_stats), start=2**depth):
            if node == 1 or splits[node // 2] > 0:
                mean = data.coding.base[0] + total / size
                nodes.append(
                    (node, depth, int(size), mean, *_decode_split(data, splits[node]))
                )
    return create_local_df(df.sparkSession, nodes, _NODE_SCHEMA)


def boost_stumps(
    df: DataFrame, features: Sequence[str], n_stumps: int, learning_rate: float
) -> DataFrame:
    """Fit boosted decision stumps and return each with the training RMSE after its round."""
    data = TrainingSet.of(df, features)
    params = BoostParams(
        n_stumps, learning_rate, max_depth=1, min_leaf_rows=1, min_gain=-math.inf
    )
    trees = _fit_trees(data, [params])[0]
    rounds = zip(trees.cuts[:, 0], trees.values[..., 0], trees.rmse_curve(data, params))
    stumps = [
        (boost_round, *_decode_split(data, split), *leaf_values, rmse)
        for boost_round, (split, leaf_values, rmse) in enumerate(rounds, start=1)
        if split > 0
    ]
    return create_local_df(df.sparkSession, stumps, _STUMP_SCHEMA)
