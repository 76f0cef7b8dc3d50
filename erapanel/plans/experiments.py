"""Jobs that evaluate predictions submitted by experiments. Duplicate rows are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from pyspark.sql.types import StructType

from erapanel.functions.stats import TOLERANCE
from erapanel.operators import errors, folds, metrics, per_era, scorecards
from erapanel.operators.blending import filter_common_observations
from erapanel.operators.columns import drop_missing
from erapanel.operators.eras import TARGET_HORIZON, distinct_eras
from erapanel.operators.meta_model import attach_meta_model
from erapanel.operators.profile import sketch_profile
from erapanel.runtime.limits import broadcast_if_collected
from erapanel.runtime.workspace import materialize
from erapanel.sources.tables import DEFAULT_VERSION, Tables

ROLLING_ERAS = 12

_BY_EXPERIMENT = ["experiment"]
_SCORED = ["prediction", "target"]


def per_era_corr(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Compute each experiment's per-era CORR: how its ranking correlates with the target."""
    return metrics.per_era_corr(
        *Tables(spark, data_dir, data_version).predictions_by_era()
    )


def approx_era_corr(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Estimate per-era CORR to within 0.005, for eras where exact ranking is too expensive."""
    return metrics.estimate_era_corr(
        *Tables(spark, data_dir, data_version).predictions_by_era()
    )


def per_era_mmc(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Compute each experiment's per-era MMC: its contribution beyond the meta model."""
    tables = Tables(spark, data_dir, data_version)
    predictions_df, groups = tables.predictions_by_era()
    return metrics.per_era_mmc(attach_meta_model(predictions_df, tables.meta), groups)


def experiment_scorecards(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Summarize each experiment's CORR and MMC by mean, std, Sharpe ratio and max drawdown."""
    tables = Tables(spark, data_dir, data_version)
    predictions_df, groups = tables.predictions_by_era()
    scores_df = metrics.per_era_scores(
        attach_meta_model(predictions_df, tables.meta), groups
    )
    return scorecards.scorecard(
        scorecards.unpivot_scores(scores_df), ["experiment", "metric"]
    )


def drawdown_series(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Compute each experiment's cumulative CORR, running peak and drawdown by era."""
    scores_df = drop_missing(
        per_era_corr(spark, data_dir, data_version=data_version).drop("n_rows")
    )
    return scorecards.drawdown_series(scores_df, _BY_EXPERIMENT)


def rolling_scorecards(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    window: int = ROLLING_ERAS,
) -> DataFrame:
    """Compute each experiment's rolling CORR statistics, flagging drops from the prior window."""
    scores_df = per_era_corr(spark, data_dir, data_version=data_version)
    return scorecards.rolling_scorecard(scores_df, _BY_EXPERIMENT, window)


def era_offset_scorecards(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    era_step: int = TARGET_HORIZON,
) -> DataFrame:
    """Score each experiment at every era downsampling offset, to measure sensitivity to it."""
    era_positions_df = distinct_eras(Tables(spark, data_dir, data_version).predictions)
    scores_df = per_era_corr(spark, data_dir, data_version=data_version)
    scores_df = scores_df.join(broadcast_if_collected(era_positions_df), "era")
    scores_df = scores_df.withColumn("era_offset", col("era_pos") % era_step)
    return scorecards.scorecard(scores_df, ["experiment", "era_offset"])


def experiment_rmse(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Compute each experiment's RMSE and the baseline RMSE of always predicting the mean."""
    return errors.rmse(
        Tables(spark, data_dir, data_version).predictions.distinct(), _BY_EXPERIMENT
    )


def experiment_accuracy(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Compute each experiment's exact-match accuracy, overall and per target level."""
    predictions_df = Tables(spark, data_dir, data_version).predictions
    return errors.accuracy(predictions_df.distinct(), _BY_EXPERIMENT)


def best_candidate(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    k: int = folds.DEFAULT_FOLDS,
) -> DataFrame:
    """Flag the experiment with the lowest mean fold RMSE on the rows scored by all experiments."""
    tables = Tables(spark, data_dir, data_version)
    common_df = materialize(
        filter_common_observations(
            tables.predictions.distinct(), len(tables.experiments)
        )
    )
    candidates_df = (
        errors.rmse(
            folds.assign_folds(common_df, k, _BY_EXPERIMENT), ["experiment", "fold"]
        )
        .groupBy("experiment")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            folds.in_fold_order("rmse").alias("fold_rmse"),
            avg("rmse").alias("mean_rmse"),
        )
        .where(col("n_rows") >= k)
    )
    return folds.best_candidate(
        candidates_df, col("mean_rmse"), "experiment", TOLERANCE
    )


def per_era_user_metric(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    metric: per_era.EraMetric | per_era.PandasMetric = per_era.tail_spread,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Apply a user-defined metric to each era's rows that have a prediction and a target.

    `metric` takes a Spark DataFrame and its groups, and runs unchanged at any scale. If an output
    `schema` is given, `metric` is instead a pandas function applied to one era at a time. The
    default computes the target spread between the top and bottom prediction deciles.
    """
    predictions_df, groups = Tables(spark, data_dir, data_version).predictions_by_era()
    labeled_df = drop_missing(predictions_df, _SCORED)
    if schema is None:
        return metric(labeled_df, groups)
    return per_era.apply_per_era(labeled_df, metric, schema, groups.keys)


def rank_decile_targets(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Compute the mean target per prediction decile, to show where an experiment is predictive."""
    predictions_df, groups = Tables(spark, data_dir, data_version).predictions_by_era()
    return per_era.mean_target_by_decile(
        drop_missing(predictions_df, _SCORED), groups, _BY_EXPERIMENT
    )


def approx_prediction_profile(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Estimate each experiment's quantiles and distinct count, to detect shifted or flat output."""
    tables = Tables(spark, data_dir, data_version)
    predictions_df = tables.predictions.select(
        "experiment", "id", "prediction"
    ).distinct()
    return sketch_profile(predictions_df, "prediction", _BY_EXPERIMENT)
