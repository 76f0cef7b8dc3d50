"""Jobs that transform and combine predictions per era: ranks, residuals, blends and ensembles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from erapanel.functions.stats import signed_power
from erapanel.operators import blending, exposure, transforms
from erapanel.operators.columns import (
    drop_missing,
    features_like,
    select_feature_set,
    with_packed_tinyints,
)
from erapanel.operators.groups import BY_EXPERIMENT_AND_ERA, Groups
from erapanel.operators.meta_model import attach_meta_model
from erapanel.operators.scorecards import scorecard
from erapanel.sources.tables import DEFAULT_FEATURE_SET, DEFAULT_VERSION, Tables

BLEND_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)
ENSEMBLE_STEPS = 5

_ROW = ["experiment", "id", "era"]


def _join_features(
    rows: DataFrame, panel_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    predictions_df = drop_missing(rows.drop("target"), ["prediction"])
    features_df = select_feature_set(panel_df, features, keep=["id"])
    return with_packed_tinyints(
        features_df, lambda packed_df: predictions_df.join(packed_df, "id")
    )


def era_rank(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Normalize predictions to ranks between 0 and 1 within each era, averaging ties."""
    df, groups = Tables(spark, data_dir, data_version).predictions_by_era()
    return transforms.era_rank(df.drop("target"), by=groups).select(*_ROW, "unit_rank")


def era_gaussianize(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Map predictions to standard normal scores per era, and apply a signed power transform."""
    df, groups = Tables(spark, data_dir, data_version).predictions_by_era()
    df = transforms.era_gaussianize(df.drop("target"), by=groups)
    return df.select(*_ROW, "gaussian", signed_power(col("gaussian")).alias("powered"))


def era_center_target(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Center the training target within each era, and apply the signed power that CORR uses."""
    df = transforms.era_center(Tables(spark, data_dir, data_version).train)
    return df.select(
        "id", "era", "centered", signed_power(col("centered")).alias("powered")
    )


def era_orthogonalize(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Orthogonalize each experiment's normal scores against the meta model within each era."""
    tables = Tables(spark, data_dir, data_version)
    value_cols = ["prediction", "meta_model"]
    df, groups = tables.predictions_by_era()
    df = drop_missing(attach_meta_model(df.drop("target"), tables.meta), value_cols)
    df = transforms.with_normal_scores(df, groups, *value_cols).drop(*value_cols)
    df = transforms.era_orthogonalize(
        df, "prediction_normal", "meta_model_normal", groups
    )
    return df.select(*_ROW, "residual")


def feature_exposure(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Measure how strongly each experiment correlates with individual features in each era."""
    tables = Tables(spark, data_dir, data_version)
    features = features_like(tables.validation)
    df = _join_features(
        tables.predictions.drop("target").distinct(), tables.validation, features
    )
    return exposure.feature_exposure(df, features, BY_EXPERIMENT_AND_ERA)


def neutralize_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    feature_set: str = DEFAULT_FEATURE_SET,
) -> DataFrame:
    """Regress each experiment's normal scores on a feature set and return the residuals."""
    tables = Tables(spark, data_dir, data_version)
    features, (df, groups) = tables.features(feature_set), tables.predictions_by_era()
    df = with_packed_tinyints(
        _join_features(df, tables.validation, features),
        lambda packed_df: transforms.era_gaussianize(packed_df, by=groups).drop(
            "prediction"
        ),
    )
    return exposure.neutralize(df, "gaussian", features, groups).select(
        *_ROW, "residual"
    )


def experiment_agreement(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Compute pairwise rank correlations on shared rows to detect near-duplicate experiments."""
    tables = Tables(spark, data_dir, data_version)
    df, groups = tables.predictions_by_era()
    return blending.rank_agreement(df, tables.experiments, groups)


def rank_ensemble(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Blend all experiments into one prediction per row by averaging their ranks in each era."""
    return blending.average_ranks(
        *Tables(spark, data_dir, data_version).predictions_by_era()
    )


def meta_blend_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    weights: Sequence[float] = BLEND_WEIGHTS,
) -> DataFrame:
    """Score the blend of each experiment with the meta model at each of the given weights."""
    tables = Tables(spark, data_dir, data_version)
    df, groups = tables.predictions_by_era()
    scores_df = blending.meta_blend_corr(
        attach_meta_model(df, tables.meta), weights, groups
    )
    return scorecard(scores_df, ["experiment", "weight"])


def greedy_ensemble(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    steps: int = ENSEMBLE_STEPS,
) -> DataFrame:
    """Build an ensemble by greedy forward selection, maximizing mean CORR at each step."""
    tables = Tables(spark, data_dir, data_version)
    groups = Groups.of(tables.predictions, BY_EXPERIMENT_AND_ERA)
    n_experiments = len(tables.experiments)
    df = blending.filter_common_observations(
        tables.predictions.distinct(), n_experiments, same_target=True
    )
    return blending.forward_selection(df, steps, groups)
