"""Summary statistics for score series.

A series has one `score` per `era` and is identified by the columns in `by`. Its length is bounded
by the number of eras, so window partitions stay small regardless of panel size. Null scores mark
eras where the metric is undefined and are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    lag,
    lit,
    size,
    stddev_pop,
    struct,
    when,
)

from erapanel.functions.eras import era_order
from erapanel.functions.stats import TOLERANCE, sharpe_ratio
from erapanel.runtime.limits import create_local_df

METRICS = ("corr", "mmc")
BY_METRIC = ("metric",)
HIGHER_IS_BETTER = {"mean": True, "std": False, "sharpe": True, "max_drawdown": False}


def unpivot_scores(era_scores_df: DataFrame) -> DataFrame:
    """Unpivot the `corr` and `mmc` columns into rows of `metric` and `score`."""
    id_cols = [name for name in era_scores_df.columns if name not in METRICS]
    return era_scores_df.unpivot(id_cols, list(METRICS), "metric", "score")


def _cumulative_window(by: Sequence[str]):
    era_window = Window.partitionBy(*by).orderBy(*era_order())
    return era_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def cumulative_score(scores_df: DataFrame, by: Sequence[str] = BY_METRIC) -> DataFrame:
    """Add `cumulative`, the running sum of the scores up to and including each era."""
    return scores_df.withColumn(
        "cumulative", F.sum("score").over(_cumulative_window(by))
    )


def running_peak(scores_df: DataFrame, by: Sequence[str] = BY_METRIC) -> DataFrame:
    """Add `cumulative` and its running maximum, `peak`. The peak is not initialized to zero."""
    return cumulative_score(scores_df, by).withColumn(
        "peak", F.max("cumulative").over(_cumulative_window(by))
    )


def drawdown_series(scores_df: DataFrame, by: Sequence[str] = BY_METRIC) -> DataFrame:
    """Add `cumulative`, `peak` and their difference, `drawdown`."""
    return running_peak(scores_df, by).withColumn(
        "drawdown", col("peak") - col("cumulative")
    )


def score_mean() -> Column:
    """Aggregate: the mean score, weighting all eras equally."""
    return avg("score")


def score_std() -> Column:
    """Aggregate: the population standard deviation of the scores."""
    return stddev_pop("score")


def score_sharpe() -> Column:
    """Aggregate: the Sharpe ratio, or mean score divided by its standard deviation."""
    return sharpe_ratio(score_mean(), score_std())


def max_drawdown() -> Column:
    """Aggregate over `drawdown_series`: the largest peak-to-trough decline."""
    return F.max("drawdown")


def scorecard(
    scores_df: DataFrame, by: Sequence[str] = BY_METRIC, expected: Sequence[tuple] = ()
) -> DataFrame:
    """Summarize each series as `n_eras`, `mean`, `std`, `sharpe` and `max_drawdown`.

    `expected` lists values of `by` to include in the result even if they have no eras.
    """
    if expected:
        expected_df = create_local_df(
            scores_df.sparkSession, expected, scores_df.select(*by).schema.toDDL()
        )
        scores_df = scores_df.unionByName(
            expected_df.coalesce(1), allowMissingColumns=True
        )
    return (
        drawdown_series(scores_df, by)
        .groupBy(*by)
        .agg(
            count("score").alias("n_eras"),
            score_mean().alias("mean"),
            score_std().alias("std"),
            score_sharpe().alias("sharpe"),
            max_drawdown().alias("max_drawdown"),
        )
    )


def rolling_scorecard(
    scores_df: DataFrame, by: Sequence[str], length: int
) -> DataFrame:
    """Summarize the last `length` scores at each era, flagging a drop from the previous window."""
    era_window = Window.partitionBy(*by).orderBy(*era_order())
    rolling_window = era_window.rowsBetween(1 - length, Window.currentRow)
    mean = when(
        count("*").over(rolling_window) == length, score_mean().over(rolling_window)
    )
    return (
        scores_df.filter(isnotnull("score"))
        .select(
            *by,
            "era",
            mean.alias("mean"),
            score_std().over(rolling_window).alias("std")
        )
        .withColumn("sharpe", sharpe_ratio(col("mean"), col("std")))
        .withColumn("earlier_mean", lag("mean", length).over(era_window))
        .withColumn("degraded", _exceeds(col("earlier_mean") - col("mean"), TOLERANCE))
        .filter(isnotnull("mean"))
    )


def with_leaderboard_rank(scorecards_df: DataFrame) -> DataFrame:
    """Add `place`, each model's rank by mean per metric. Means within `TOLERANCE` count as tied."""
    mean = col("mean")
    n_better = size(
        F.filter("_means", lambda other_mean: other_mean - mean > TOLERANCE)
    )
    return (
        scorecards_df.withColumn(
            "_means", collect_list(mean).over(Window.partitionBy("metric"))
        )
        .withColumn("place", when(mean.isNotNull(), n_better + 1))
        .drop("_means")
    )


def unpivot_statistics(scorecards_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot scorecard statistics into rows of `stat` and `value`."""
    return scorecards_df.unpivot(list(by), list(HIGHER_IS_BETTER), "stat", "value")


def compare_scorecards(
    scorecards_df: DataFrame, new_model: str, old_model: str, margin: float = TOLERANCE
) -> DataFrame:
    """Compare the scorecard statistics of two models.

    A statistic is `degraded` if it worsened by more than `margin`. `retrain` is true in all
    rows if any statistic is degraded.
    """

    def get_model_value(model_name: str) -> Column:
        return F.max(when(col("model_name") == model_name, col("value")))

    return (
        unpivot_statistics(scorecards_df, ["model_name", "metric"])
        .groupBy("metric", "stat")
        .agg(
            get_model_value(new_model).alias("new_value"),
            get_model_value(old_model).alias("old_value"),
        )
        .withColumn("delta", col("new_value") - col("old_value"))
        .withColumn("degraded", _is_degraded(col("delta"), margin))
        .agg(
            collect_list(struct("*")).alias("stats"),
            bool_or("degraded").alias("retrain"),
        )
        .select(inline("stats"), "retrain")
    )


def scorecard_history(era_scores_df: DataFrame, margin: float = TOLERANCE) -> DataFrame:
    """Compute a model's cumulative scorecard as of each era from its per-era `corr` and `mmc`.

    Each row has `through_era`, `metric`, that era's `score`, and the `stat_value` of one `stat`
    over the `n_eras` to date. A row is `degraded` if that value is worse than the previous era's
    `earlier_value` by more than `margin`. `retrain` is true in all rows of an era if any of them
    is degraded.
    """
    window = _cumulative_window(BY_METRIC)
    mean = score_mean().over(window)
    std = score_std().over(window)
    scorecards_df = drawdown_series(unpivot_scores(era_scores_df)).withColumns(
        {
            "n_eras": count("score").over(window),
            "mean": mean,
            "std": std,
            "sharpe": sharpe_ratio(mean, std),
            "max_drawdown": max_drawdown().over(window),
        }
    )
    previous_value = lag("value").over(
        Window.partitionBy("metric", "stat").orderBy(*era_order())
    )
    return (
        unpivot_statistics(scorecards_df, ["era", "metric", "score", "n_eras"])
        .withColumn("earlier_value", previous_value)
        .withColumn(
            "degraded", _is_degraded(col("value") - col("earlier_value"), margin)
        )
        .withColumn("retrain", bool_or("degraded").over(Window.partitionBy("era")))
        .withColumnsRenamed({"era": "through_era", "value": "stat_value"})
    )


def _is_degraded(delta: Column, margin: float) -> Column:
    higher_is_better = col("stat").isin(
        [stat for stat, maximize in HIGHER_IS_BETTER.items() if maximize]
    )
    return _exceeds(when(higher_is_better, -delta).otherwise(delta), margin)


def _exceeds(value: Column, margin: float) -> Column:
    return coalesce(value > margin, lit(False))
