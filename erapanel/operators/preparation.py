"""Standard preprocessing for training and validation panels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from erapanel.operators.columns import filter_split, select_feature_set
from erapanel.operators.eras import (
    TARGET_HORIZON,
    downsample_eras,
    embargo_eras,
    last_era,
)
from erapanel.runtime.threads import run_concurrently


def prepare_train(
    df: DataFrame, features: Sequence[str], step: int = TARGET_HORIZON
) -> DataFrame:
    """Select a feature set and downsample to every `step`-th era to avoid overlapping targets."""
    return downsample_eras(select_feature_set(df, features), step)


def prepare_validation(
    df: DataFrame,
    train_df: DataFrame,
    features: Sequence[str],
    step: int = TARGET_HORIZON,
    embargo: int = TARGET_HORIZON,
    train_step: int | None = None,
) -> DataFrame:
    """Downsample the validation rows to every `step`-th era, then drop the embargoed eras.

    The embargo starts at the last era of `train_df` after downsampling by `train_step`, which
    defaults to `step`. Pass 1 if the model was trained on all of `train_df`, or if it is already
    downsampled.
    """
    downsampled_df, last_train_era = run_concurrently(
        df.sparkSession,
        lambda: downsample_eras(select_feature_set(filter_split(df), features), step),
        lambda: last_era(train_df, train_step or step),
    )
    return embargo_eras(downsampled_df, last_train_era, embargo)
