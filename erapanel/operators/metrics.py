"""Per-era prediction metrics: CORR and MMC.

With g(x) the normal quantile of x's unit rank in the era and s(x) = sign(x) |x|^1.5:

* CORR is the Pearson correlation of s(g(prediction)) and s(target - mean target). The power
  emphasizes the tails, where a prediction matters most.
* MMC, the meta model contribution, is the covariance of the target with the part of
  g(prediction) that g(meta_model) does not explain.

The metrics use different subsets of rows, so each has its own ranking. An undefined score is null.
"""

from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    expr,
    get,
    percentile_approx,
    when,
)

from erapanel.functions.missing import all_present, nan_to_null
from erapanel.functions.stats import (
    TAIL_POWER,
    correlation,
    signed_power,
    has_variation,
)
from erapanel.operators.groups import BY_ERA, Grouping, Groups
from erapanel.operators.ranking import with_bucket_index
from erapanel.operators.transforms import with_normal_scores
from erapanel.runtime.workspace import materialize

# Scales targets in [0, 1] to match the approximate [-2, 2] range of normal scores.
UNIT_TARGET_SCALE = 4.0

# Approximate CORR ranks this fraction of rows in each tail exactly, and buckets the rest.
EXACT_TAIL_SHARE = 0.01
NUM_BUCKET_BOUNDARIES = 511
SKETCH_ACCURACY = 5_000


def _null_if_incomplete(column: str, *required_cols: str) -> Column:
    return when(all_present([column, *required_cols]), col(column).cast("double"))


def _with_corr_terms(
    df: DataFrame, groups: Groups, weight: str, power: float
) -> DataFrame:
    """Add `_x` and `_y`, the inputs to CORR. `weight` is a SQL expression for the row weight."""
    df = groups.with_totals(
        df,
        _target_sum=expr(f"sum({weight} * target)"),
        _targets=expr(f"sum(if(target IS NULL, 0, {weight}))"),
    )
    centered_target = expr(
        "if(paired IS NULL, NULL, target - try_divide(_target_sum, _targets))"
    )
    terms = {"_x": col("paired_normal"), "_y": centered_target}
    return df.withColumns(
        {name: signed_power(term, power) for name, term in terms.items()}
    )


def _pair_count_sql(weight: str) -> str:
    return f"sum(if(paired IS NULL, 0, {weight}))"


def _corr(weight: str) -> Column:
    def comoment(a: str, b: str) -> Column:
        product_of_sums = f"sum({weight} * {a}) * sum({weight} * {b})"
        return expr(
            f"sum({weight} * {a} * {b}) - try_divide({product_of_sums}, {_pair_count_sql(weight)})"
        )

    corr = correlation(comoment("_x", "_y"), comoment("_x", "_x"), comoment("_y", "_y"))
    return when(has_variation("_x") & has_variation("_y"), corr)


def _mmc(unit_target_scale: float) -> Column:
    pred_col = "covered_normal"
    meta_col = "baseline_normal"
    beta = f"try_divide(sum({pred_col} * {meta_col}), sum({meta_col} * {meta_col}))"
    covariance = expr(
        f"covar_pop(target, {pred_col}) - covar_pop(target, {meta_col}) * {beta}"
    )
    targets_in_unit_range = expr(
        f"bool_and({pred_col} IS NULL OR target BETWEEN 0 AND 1)"
    )
    return when(targets_in_unit_range, unit_target_scale).otherwise(1.0) * covariance


def per_era_corr(
    df: DataFrame,
    by: Grouping = BY_ERA,
    *,
    prediction: str = "prediction",
    target: str = "target",
    weight: str | None = None,
    power: float = TAIL_POWER,
) -> DataFrame:
    """Compute CORR per group as `score`. `n_rows` counts rows with both prediction and target.

    The target is centered on the mean of all the group's targets, including rows without a
    prediction. `weight` names a frequency weight column, so the input may be pre-aggregated.
    """
    groups = Groups.of(df, by)
    weight_sql = f"`{weight}`" if weight else "1"
    input_df = df.select(
        *groups.keys,
        *([weight] if weight else []),
        nan_to_null(target).alias("target"),
        _null_if_incomplete(prediction, target).alias("paired"),
    )

    def compute_corr(subset_df: DataFrame, groups: Groups) -> DataFrame:
        subset_df = with_normal_scores(subset_df, groups, "paired", weight=weight)
        return (
            _with_corr_terms(subset_df, groups, weight_sql, power)
            .groupBy(*groups.keys)
            .agg(
                expr(_pair_count_sql(weight_sql)).alias("n_rows"),
                _corr(weight_sql).alias("score"),
            )
        )

    return groups.by_size(input_df, compute_corr)


def per_era_mmc(
    df: DataFrame,
    by: Grouping = BY_ERA,
    *,
    prediction: str = "prediction",
    meta: str = "meta_model",
    target: str = "target",
    unit_target_scale: float = UNIT_TARGET_SCALE,
) -> DataFrame:
    """Compute `n_rows` and MMC as `score` for each group that has rows with all three values."""
    groups = Groups.of(df, by)
    complete_df = df.filter(all_present([prediction, target])).filter(
        all_present([meta])
    )
    complete_df = complete_df.select(
        *groups.keys,
        col(target).alias("target"),
        col(prediction).alias("covered"),
        col(meta).alias("baseline"),
    )
    return (
        with_normal_scores(complete_df, groups, "covered", "baseline")
        .groupBy(*groups.keys)
        .agg(count("*").alias("n_rows"), _mmc(unit_target_scale).alias("score"))
    )


def per_era_scores(df: DataFrame, by: Grouping = BY_ERA) -> DataFrame:
    """Compute both `corr` and `mmc` per group, evaluating the input only once."""
    groups = Groups.of(df, by)
    input_df = df.select(
        *groups.keys,
        nan_to_null("target"),
        _null_if_incomplete("prediction", "target").alias("paired"),
        _null_if_incomplete("prediction", "target", "meta_model").alias("covered"),
        _null_if_incomplete("meta_model", "target", "prediction").alias("baseline"),
    )

    def compute_scores(subset_df: DataFrame, groups: Groups) -> DataFrame:
        subset_df = with_normal_scores(
            subset_df, groups, ("paired", "covered"), "baseline"
        )
        return (
            _with_corr_terms(subset_df, groups, "1", TAIL_POWER)
            .groupBy(*groups.keys)
            .agg(_corr("1").alias("corr"), _mmc(UNIT_TARGET_SCALE).alias("mmc"))
        )

    return groups.by_size(input_df, compute_scores)


def _compute_bucket_boundaries(df: DataFrame, groups: Groups) -> DataFrame:
    """Compute each group's `_cuts`, evenly spaced on the CORR scale between the exact tails."""
    normal = NormalDist()
    tail_threshold = normal.inv_cdf(1 - EXACT_TAIL_SHARE) ** TAIL_POWER
    grid = np.linspace(-tail_threshold, tail_threshold, NUM_BUCKET_BOUNDARIES)
    probabilities = [
        normal.cdf(z) for z in np.sign(grid) * np.abs(grid) ** (1 / TAIL_POWER)
    ]
    quantile_levels = expr(f"array({', '.join(f'{p!r}D' for p in probabilities)})")
    boundaries = array_distinct(
        percentile_approx("prediction", quantile_levels, SKETCH_ACCURACY)
    )
    return df.groupBy(*groups.keys).agg(boundaries.alias("_cuts"))


def estimate_era_corr(df: DataFrame, by: Grouping = BY_ERA) -> DataFrame:
    """Estimate `per_era_corr` to within 0.005 by ranking buckets of rows instead of rows.

    A quantile sketch of all rows gives each group about five hundred cuts. Predictions between two
    cuts are treated as tied, which lets each task count them before the shuffle, and moves a row by
    about 0.003 standard deviations. Predictions on a cut or in the tails keep their value. Every
    row is counted, and groups of all sizes are treated alike.
    """
    groups = Groups.of(df, by)
    paired_prediction = _null_if_incomplete("prediction", "target").alias("prediction")
    input_df = df.select(*groups.keys, nan_to_null("target"), paired_prediction)
    input_df = groups.join(
        input_df,
        _compute_bucket_boundaries(input_df, groups),
        weight=NUM_BUCKET_BOUNDARIES // 20,
    )
    lower = get("_cuts", col("_below") - 1)
    upper = get("_cuts", "_below")
    midpoint = when(col("prediction") < upper, lower / 2 + upper / 2)
    bucket_counts_df = materialize(
        with_bucket_index(input_df, "prediction", NUM_BUCKET_BOUNDARIES)
        .groupBy(
            *groups.keys, coalesce(midpoint, "prediction").alias("prediction"), "target"
        )
        .agg(count("*").alias("copies"))
    )
    return per_era_corr(bucket_counts_df, groups.keys, weight="copies")
