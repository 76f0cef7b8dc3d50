"""Error metrics on raw predictions, without ranking or clipping. All rows have equal weight."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, stddev_pop, when

from erapanel.functions.missing import all_present, is_present, nan_to_null
from erapanel.functions.stats import root_mean_square


def _prediction_error() -> Column:
    return nan_to_null("prediction") - nan_to_null("target")


def rmse(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_rows`, `rmse` and `baseline_rmse`, the RMSE of always predicting the mean."""
    error = _prediction_error()
    return df.groupBy(*by).agg(
        count(error).alias("n_rows"),
        root_mean_square(error).alias("rmse"),
        stddev_pop(when(error.isNotNull(), col("target"))).alias("baseline_rmse"),
    )


def error_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute bias, RMSE and counts of rows, missing predictions and prediction/target pairs.

    Also supports streaming DataFrames.
    """
    error = _prediction_error()
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count_if(~is_present("prediction")).alias("n_unscored"),
        count(error).alias("n_pairs"),
        avg(error).alias("bias"),
        root_mean_square(error).alias("rmse"),
    )


def accuracy(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact-match accuracy for each target class and across all classes."""
    window = Window.partitionBy(*by)
    return (
        df.filter(all_present(["prediction", "target"]))
        .groupBy(*by, "target")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("prediction") == col("target")).alias("n_correct"),
        )
        .withColumns(
            {
                "level_accuracy": col("n_correct") / col("n_rows"),
                "accuracy": F.sum("n_correct").over(window)
                / F.sum("n_rows").over(window),
            }
        )
    )
