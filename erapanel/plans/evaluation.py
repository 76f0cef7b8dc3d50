"""Jobs that evaluate stored models on the downsampled, embargoed validation eras.

A model is selected by name and defaults to the deployed one. Models are loaded from the
`stored_models` table, or from the store at `model_store`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, lit

from erapanel.functions.stats import TOLERANCE
from erapanel.models.ensemble import TreeEnsemble
from erapanel.operators.columns import filter_split
from erapanel.operators.eras import filter_eras, list_eras
from erapanel.operators.evaluation import (
    ablate_features,
    evaluate_models,
    model_era_scores,
)
from erapanel.operators.inference import features_of, learning_curves
from erapanel.operators.preparation import prepare_validation
from erapanel.operators.scorecards import (
    METRICS,
    compare_scorecards,
    scorecard_history,
    with_leaderboard_rank,
)
from erapanel.runtime.limits import create_local_df
from erapanel.runtime.workspace import new_scratch_path
from erapanel.sources.folder_tables import AppendOnlyTable
from erapanel.sources.tables import DEFAULT_VERSION, Tables

_HISTORY = (
    "data_version string, model_name string, through_era string, metric string, stat string, "
    "n_eras bigint, stat_value double, earlier_value double, degraded boolean, retrain boolean, "
    "score double"
)


def _resolve_model(tables: Tables, name: str | None) -> TreeEnsemble:
    return tables.models.current() if name is None else tables.models.named(name)


def _compute_scorecards(tables: Tables, models: Sequence[TreeEnsemble]) -> DataFrame:
    validation_df = prepare_validation(
        tables.validation, tables.train, features_of(models)
    )
    return evaluate_models(validation_df, tables.meta, models)


def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    data_version: str = DEFAULT_VERSION,
    model_store: str | None = None,
) -> DataFrame:
    """Summarize a model's per-era CORR and MMC by mean, std, Sharpe ratio and max drawdown."""
    tables = Tables(spark, data_dir, data_version, model_store)
    return _compute_scorecards(tables, [_resolve_model(tables, model)]).drop(
        "model_name"
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    *,
    new: str | None = None,
    old: str | None = None,
    margin: float = TOLERANCE,
    data_version: str = DEFAULT_VERSION,
    model_store: str | None = None,
) -> DataFrame:
    """Compare a model with its predecessor, flagging degraded metrics and whether to retrain."""
    tables = Tables(spark, data_dir, data_version, model_store)
    new_model = _resolve_model(tables, new)
    old_model = tables.models.previous() if old is None else tables.models.named(old)
    return compare_scorecards(
        _compute_scorecards(tables, [new_model, old_model]),
        new_model.name,
        old_model.name,
        margin,
    )


def track_score_history(
    spark: SparkSession,
    data_dir: str,
    *,
    last_era: str | None = None,
    margin: float = TOLERANCE,
    data_version: str = DEFAULT_VERSION,
    model_store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append the deployed model's scorecard as of each new era to a history, flagging degradation.

    The append-only history table in `<output>/history/` also stores the per-era scores, so scoring
    is incremental: only missing eras, up to `last_era`, are scored. Returns the stored history for
    the data version.
    """
    tables = Tables(spark, data_dir, data_version, model_store)
    model = tables.models.current()
    root = output or new_scratch_path(spark, "history")
    history = AppendOnlyTable(spark, f"{root}/history", _HISTORY, "data_version")
    model_history_df = history.read([data_version]).filter(
        col("model_name") == model.name
    )
    by_era = model_history_df.groupBy(col("through_era").alias("era"))
    stored_scores_df = by_era.pivot("metric", list(METRICS)).agg(first("score"))

    validation_df = prepare_validation(
        tables.validation, tables.train, model.feature_names
    )
    missing_eras = set(list_eras(validation_df)) - set(list_eras(stored_scores_df))
    if new_eras := [
        era for era in missing_eras if last_era is None or int(era) <= int(last_era)
    ]:
        scores_df = model_era_scores(
            filter_eras(validation_df, new_eras), tables.meta, [model]
        )
        eras_df = create_local_df(spark, [(era,) for era in new_eras], "era string")
        scores_df = stored_scores_df.unionByName(
            eras_df.join(scores_df.drop("model_name"), "era", "left")
        )
        scorecards_df = scorecard_history(scores_df, margin).filter(
            col("through_era").isin(new_eras)
        )
        key_columns = {"data_version": lit(data_version), "model_name": lit(model.name)}
        history.append(scorecards_df.withColumns(key_columns))
    return history.read([data_version]).drop("data_version", "score")


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    model_store: str | None = None,
) -> DataFrame:
    """Evaluate every stored model on the same eras and rank them by each metric."""
    tables = Tables(spark, data_dir, data_version, model_store)
    return with_leaderboard_rank(_compute_scorecards(tables, tables.models.all()))


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    model: str | None = None,
    model_store: str | None = None,
) -> DataFrame:
    """Measure the drop in a model's CORR when each feature is ablated."""
    tables = Tables(spark, data_dir, data_version, model_store)
    ensemble = _resolve_model(tables, model)
    validation_df = prepare_validation(
        tables.validation, tables.train, ensemble.feature_names
    )
    return ablate_features(validation_df, ensemble)


def rmse_by_boosting_round(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    model: str | None = None,
    model_store: str | None = None,
) -> DataFrame:
    """Compute a model's RMSE on all eras after each boosting round, to show where it plateaus."""
    tables = Tables(spark, data_dir, data_version, model_store)
    ensemble = _resolve_model(tables, model)

    def compute_curve(split: str, df: DataFrame) -> DataFrame:
        curve_df = learning_curves(df, [ensemble], range(ensemble.n_trees + 1))
        return curve_df.select(lit(split).alias("split"), "n_trees", "n_rows", "rmse")

    return compute_curve("train", tables.train).union(
        compute_curve("validation", filter_split(tables.validation))
    )
