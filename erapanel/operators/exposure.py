"""Measure and neutralize the feature exposure of predictions."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    when,
)

from erapanel.functions.stats import root_mean_square
from erapanel.operators.correlation import pairwise_correlations
from erapanel.operators.groups import BY_ERA, Grouping, Groups
from erapanel.runtime.batches import partial_summaries
from erapanel.runtime.workspace import materialize

MIDDLE_BIN = 2.0

_RANK_TOLERANCE = 1e-14
_REFINEMENTS = 3


def feature_exposure(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = BY_ERA
) -> DataFrame:
    """Summarize the absolute correlations between `prediction` and each feature, per group.

    Each correlation uses the rows in which both the feature and the prediction are present.
    """
    return (
        pairwise_correlations(df, ["prediction", *features], by, leading=1)
        .withColumn("exposure", when(col("b") > 0, F.abs("pearson")))
        .groupBy(*by)
        .agg(
            count("exposure").alias("n_features"),
            F.max("exposure").alias("max_exposure"),
            root_mean_square(col("exposure")).alias("rms_exposure"),
        )
    )


def _normal_equations(
    fill: float, pieces: Iterator[np.ndarray]
) -> Iterator[list[np.ndarray]]:
    """Yield the flattened matrix [X'X | X'y], where X holds an intercept and the features."""
    augmented = 0.0
    for batch in pieces:
        batch = batch[:, ~np.isnan(batch[-1])]
        terms = np.vstack([np.ones(batch.shape[1]), np.nan_to_num(batch, nan=fill)])
        augmented += terms[:-1] @ terms.T
    yield [np.arange(augmented.size), augmented.ravel()]


def _solve_normal_equations(systems: pa.Array) -> pa.Array:
    """Solve one system of normal equations per element, including singular systems."""
    n_coefs = math.isqrt(len(systems[0]))
    augmented = systems.flatten().to_numpy().reshape(-1, n_coefs, n_coefs + 1)
    pseudoinverse = np.linalg.pinv(
        augmented[..., :-1], rtol=_RANK_TOLERANCE, hermitian=True
    )
    gram, moments = np.split(augmented.astype(np.longdouble), [n_coefs], axis=2)
    # Normal equations square the condition number; iterative refinement in long doubles recovers
    # the lost precision.
    solution = np.zeros_like(moments)
    for _ in range(_REFINEMENTS):
        solution += pseudoinverse @ (moments - gram @ solution)
    return pa.array(list(solution[..., 0].astype(float)))


def neutralize(
    df: DataFrame,
    column: str,
    features: Sequence[str],
    by: Grouping = BY_ERA,
    fill: float = MIDDLE_BIN,
) -> DataFrame:
    """Add `residual`: `column` minus its per-group least-squares fit on the features.

    The fit includes an intercept, and missing features are imputed with `fill`. Tasks partially
    aggregate each group's normal equations, so only those small systems need to fit in one task.
    The input is materialized first, because the fit and the residuals would otherwise each
    recompute the upstream shuffles.
    """
    groups = Groups.of(df, by)
    # Ranking already leaves groups that fit in one task in this order, so Spark skips the sort.
    is_sorted = not groups.oversized
    input_df = materialize(df.sortWithinPartitions(*groups.keys) if is_sorted else df)
    build_equations = partial(_normal_equations, fill)
    schema = "cell int, total double"
    system = sort_array(collect_list(struct("cell", "total")))["total"]
    coefficients_df = (
        partial_summaries(
            input_df,
            groups.keys,
            [*features, column],
            build_equations,
            schema,
            is_sorted,
        )
        .groupBy(*groups.keys, "cell")
        .agg(F.sum("total").alias("total"))
        .groupBy(*groups.keys)
        .agg(system.alias("system"))
        .select(
            *groups.keys,
            arrow_udf(_solve_normal_equations, "array<double>")("system").alias(
                "_beta"
            ),
        )
    )
    terms = [
        f"_beta[{i}] * nanvl(coalesce(double(`{name}`), {fill}D), {fill}D)"
        for i, name in enumerate(features, start=1)
    ]
    fitted = expr(
        f"aggregate(array({', '.join(terms)}), _beta[0], (sum, term) -> sum + term)"
    )
    return (
        groups.join(input_df, coefficients_df, weight=len(features))
        .withColumn("residual", col(column) - fitted)
        .drop("_beta")
    )
