"""Exact Shapley values for the features of a tree ensemble.

When a feature is excluded, a row follows every branch, weighted by the fraction of background rows
that take it. A leaf's weight is then a product with one factor per feature on its path: 1 or 0 if
the feature is known, otherwise that fraction. The Shapley value of such a product is the integral
of a polynomial, which Gauss-Legendre quadrature evaluates exactly. The cost therefore scales with
the model's leaf count and depth, not with its number of features.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, get, isnotnull, lit, posexplode_outer

from erapanel.functions.lookup import name_at
from erapanel.models.ensemble import LEAF, TreeEnsemble
from erapanel.operators.columns import feature_array, require_columns
from erapanel.operators.inference import predict
from erapanel.runtime.batches import as_matrix, pack_columns
from erapanel.runtime.limits import collect_bounded
from erapanel.runtime.shipping import ship_package


def branch_counts(df: DataFrame, model: TreeEnsemble) -> np.ndarray:
    """Count the rows that take each branch of each node, in the shape of `model.children`."""
    require_columns(df, model.feature_names)
    ship_package(df.sparkSession)
    counts_df = (
        df.select(pack_columns(model.feature_names))
        .mapInArrow(partial(_count_branches, model), "branch long, n_rows long")
        .groupBy("branch")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    counts_table = collect_bounded(counts_df, model.children.size, "branches")
    counts = np.zeros(model.children.shape)
    counts.flat[counts_table["branch"].to_numpy()] = counts_table["n_rows"].to_numpy()
    return counts


def _count_branches(model: TreeEnsemble, batches: Iterator) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(model.children.size, np.int64)
    for batch in batches:
        rows = as_matrix(batch["cells"])
        for root in model.roots[:, None]:
            for branch_ids in model.steps(rows, root):
                np.add.at(counts, branch_ids.ravel(), 1)
    visited = np.flatnonzero(counts)
    yield pa.record_batch({"branch": visited, "n_rows": counts[visited]})


@cache
def _quadrature(degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights on [0, 1], exact for polynomials of this degree."""
    points, weights = np.polynomial.legendre.leggauss(degree // 2 + 1)
    return (points + 1) / 2, weights / 2


@dataclass(frozen=True, eq=False)
class Explainer:
    """Computes Shapley values for a regressor from the `branch_counts` of its background rows."""

    model: TreeEnsemble
    counts: np.ndarray

    @property
    def baseline(self) -> float:
        """The expected prediction when no feature is known."""
        paths = self._paths(np.empty((0, len(self.model.feature_names))))
        return float(
            self.model.base[0] + sum(v * np.prod([*z.values()]) for v, z, _ in paths)
        )

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's Shapley values, which sum to its prediction minus the baseline."""
        shap_values = np.zeros(rows.shape[::-1])
        for leaf_value, fractions, masks in self._paths(rows):
            if not fractions:
                continue
            points, weights = _quadrature(len(fractions) - 1)
            fraction = np.array([*fractions.values()])[:, None]
            on_path = np.array([*masks.values()])
            factors = (fraction * (1 - points))[..., None] + points[:, None] * on_path[
                :, None
            ]
            product = factors.prod(axis=0)
            on_path_weight = (
                weights * (1 - fraction) / (fraction + points * (1 - fraction))
            ) @ product
            off_path_weight = (weights / (1 - points)) @ product
            shap_values[list(fractions)] += leaf_value * np.where(
                on_path, on_path_weight, -off_path_weight
            )
        return shap_values.T

    def _paths(self, rows: np.ndarray) -> Iterator[tuple[float, dict, dict]]:
        """Yield each path's leaf value with its background fractions and row masks by feature."""
        model = self.model
        stack = [(root, (), {}, {}) for root in model.roots]
        while stack:
            node, ancestors, fractions, masks = stack.pop()
            feature = model.feature[node]
            children = model.children[node]
            counts = self.counts[node]
            if feature == LEAF:
                yield model.value[node, 0], fractions, masks
                continue
            if node in ancestors:
                raise ValueError(
                    f"A tree of the model {model.name} does not end in a leaf."
                )
            next_nodes = children[model.branches(rows[:, feature], node)]
            for child in (unique_children := np.unique(children)):
                child_count = counts[children == child].sum()
                fraction = (
                    child_count / counts.sum()
                    if counts.any()
                    else 1 / len(unique_children)
                )
                new_fraction = {feature: fractions.get(feature, 1.0) * fraction}
                new_mask = {feature: masks.get(feature, True) & (next_nodes == child)}
                stack.append(
                    (
                        child,
                        (*ancestors, node),
                        fractions | new_fraction,
                        masks | new_mask,
                    )
                )


def explain_predictions(
    df: DataFrame, model: TreeEnsemble, background: DataFrame
) -> DataFrame:
    """Unpivot the model's feature columns into one row per feature, with its Shapley value.

    Each output row has `feature`, `feature_value`, `contribution`, `baseline` and `prediction`.
    The contributions of an input row sum to `prediction - baseline`.
    """
    if model.classes is not None:
        raise ValueError("Only a regressor's predictions are sums that can be split.")
    features = model.feature_names
    explainer = Explainer(model, branch_counts(background, model))

    @arrow_udf("array<double>")
    def contributions(feature_vectors: pa.Array) -> pa.Array:
        values = explainer.contributions(as_matrix(feature_vectors))
        return pa.ListArray.from_arrays(
            np.arange(len(feature_vectors) + 1) * len(features), values.ravel()
        )

    exploded = posexplode_outer(contributions(pack_columns(features))).alias(
        "_place", "contribution"
    )
    return (
        predict(df, model)
        .select("*", feature_array(features).alias("_values"))
        .select("*", exploded)
        .filter(isnotnull("_place"))
        .select(
            *(name for name in df.columns if name not in features),
            name_at(features, "_place").alias("feature"),
            get("_values", "_place").alias("feature_value"),
            "contribution",
            lit(explainer.baseline).alias("baseline"),
            "prediction",
        )
    )
