"""Brute-force pandas and NumPy reference implementations of the library's computations."""

import itertools
import math
from collections import Counter
from statistics import NormalDist

import numpy as np
import pandas as pd


def normal_scores(values: pd.Series) -> pd.Series:
    return ((values.rank() - 0.5) / values.count()).map(
        NormalDist().inv_cdf, na_action="ignore"
    )


def corr(era_df: pd.DataFrame) -> float | None:
    valid_df = era_df.dropna(subset=["prediction", "target"])
    if min(valid_df["prediction"].nunique(), valid_df["target"].nunique()) < 2:
        return None
    columns = (
        normal_scores(valid_df["prediction"]),
        valid_df["target"] - era_df["target"].mean(),
    )
    return float(
        np.corrcoef([np.sign(col) * np.abs(col) ** 1.5 for col in columns])[0, 1]
    )


def mmc(era_df: pd.DataFrame) -> float | None:
    valid_df = era_df.dropna(subset=["prediction", "target", "meta_model"])
    if valid_df["meta_model"].nunique() < 2:
        return None
    pred = normal_scores(valid_df["prediction"])
    meta = normal_scores(valid_df["meta_model"])
    target = 4 * (valid_df["target"] - valid_df["target"].mean())
    return float((target * (pred - meta * (pred @ meta) / (meta @ meta))).mean())


def scorecard(scores: list[float | None]) -> tuple:
    """Return the count, mean, standard deviation, Sharpe ratio and max drawdown of non-null scores."""
    non_null = np.array([score for score in scores if score is not None])
    if not len(non_null):
        return 0, None, None, None, None
    mean = non_null.mean()
    std = non_null.std()
    cumsum = non_null.cumsum()
    max_drawdown = max(
        cumsum[a] - cumsum[b] for b in range(len(cumsum)) for a in range(b + 1)
    )
    return len(non_null), mean, std, mean / std if std >= 1e-9 else None, max_drawdown


def era_corrs(df: pd.DataFrame) -> list[float | None]:
    return [corr(era_df) for _, era_df in df.groupby("era")]


def prepare_validation(
    validation_df: pd.DataFrame, train_df: pd.DataFrame
) -> pd.DataFrame:
    df = validation_df[validation_df["data_type"] == "validation"]
    last_train_era = sorted(set(train_df["era"]))[::4][-1]
    eras = [
        era
        for era in sorted(set(df["era"]))[::4]
        if not 0 <= int(era) - int(last_train_era) < 4
    ]
    return df[df["era"].isin(eras)]


def _next_node(model: dict, node: dict, row: dict) -> int:
    value = row[model["feature_names"][node["feature_pos"]]]
    if pd.isna(value):
        return node["if_missing"]
    return node["if_less"] if value < node["threshold"] else node["if_not_less"]


def _decision_path(model: dict, nodes: list[dict], row: dict) -> list[int]:
    path = [0]
    while nodes[path[-1]]["leaf_value"] is None:
        path.append(_next_node(model, nodes[path[-1]], row))
    return path


def predictions(
    model: dict, df: pd.DataFrame, n_trees: int | None = None
) -> list[float]:
    """Predict each row with a stored model's first `n_trees` trees, summing leaves in tree order."""
    totals = [model["base_score"]] * len(df)
    for i, row in enumerate(df[model["feature_names"]].to_dict("records")):
        for nodes in model["trees"][:n_trees]:
            totals[i] += nodes[_decision_path(model, nodes, row)[-1]]["leaf_value"]
    return totals


def shapley_values(
    model: dict, rows: list[dict], background: list[dict]
) -> list[tuple]:
    """Return each row's baseline and Shapley values by enumerating each tree's feature subsets."""
    results = [[model["base_score"], Counter()] for _ in rows]
    for nodes in model["trees"]:
        paths = (_decision_path(model, nodes, row) for row in background)
        edge_counts = Counter(
            edge for path in paths for edge in itertools.pairwise(path)
        )

        def expected_value(row: dict, coalition: set, node_id: int = 0) -> float:
            node = nodes[node_id]
            if node["leaf_value"] is not None:
                return node["leaf_value"]
            if node["feature_pos"] in coalition:
                return expected_value(row, coalition, _next_node(model, node, row))
            children = list({node["if_less"], node["if_not_less"], node["if_missing"]})
            weights = [edge_counts[node_id, child] for child in children]
            values = [expected_value(row, coalition, child) for child in children]
            return np.average(values, weights=weights if any(weights) else None)

        split_features = {node["feature_pos"] for node in nodes} - {None}
        for row, result in zip(rows, results):
            result[0] += expected_value(row, set())
            for feature, size in itertools.product(
                split_features, range(len(split_features))
            ):
                for subset in map(
                    set, itertools.combinations(split_features - {feature}, size)
                ):
                    marginal = expected_value(row, subset | {feature}) - expected_value(
                        row, subset
                    )
                    result[1][feature] += (
                        marginal
                        / len(split_features)
                        / math.comb(len(split_features) - 1, size)
                    )
    return results


def find_best_split(
    features: pd.DataFrame, target: pd.Series, min_rows: int
) -> tuple | None:
    """Return the gain, feature, threshold and right-child row mask of the best split."""

    def sse(values: np.ndarray) -> float:
        return ((values - values.mean()) ** 2).sum()

    y, splits = target.to_numpy(), []
    for name, column in features.items():
        for threshold in sorted(column.dropna().unique()):
            is_right = column.to_numpy() >= threshold
            if min(is_right.sum(), (~is_right).sum()) >= min_rows:
                gain = sse(y) - sse(y[is_right]) - sse(y[~is_right])
                splits.append((gain, name, threshold, is_right))
    best_gain = max((split[0] for split in splits), default=0)
    return next(
        (split for split in splits if split[0] >= best_gain - 1e-9 * abs(best_gain)),
        None,
    )


def fit_tree(
    features, target, max_depth: int, min_rows: int, node_id: int = 1
) -> tuple[list, pd.Series]:
    """Fit a least-squares regression tree and return its nodes and per-row predictions."""
    depth = node_id.bit_length() - 1
    node_stats = (node_id, depth, len(target), target.mean())
    split = find_best_split(features, target, min_rows) if depth < max_depth else None
    if split is None or split[0] <= 1e-9:
        return [(*node_stats, None, None)], pd.Series(target.mean(), target.index)
    _, name, threshold, is_right = split
    nodes, fitted = zip(
        fit_tree(
            features[~is_right], target[~is_right], max_depth, min_rows, 2 * node_id
        ),
        fit_tree(
            features[is_right], target[is_right], max_depth, min_rows, 2 * node_id + 1
        ),
    )
    return [(*node_stats, name, threshold), *nodes[0], *nodes[1]], pd.concat(fitted)
