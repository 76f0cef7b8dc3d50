"""Live downloads. Each is a full snapshot of a round, keyed by `round_no` and `fetched_at`."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when

from erapanel.functions.lookup import name_at
from erapanel.models.ensemble import TreeEnsemble
from erapanel.operators.columns import feature_array
from erapanel.operators.inference import predict_routed
from erapanel.runtime.limits import broadcast_if_collected, collect_if_small

DOWNLOAD_KEYS = ["round_no", "fetched_at"]


def get_latest_round(live_df: DataFrame) -> int | None:
    """Return the highest round number regardless of fetch time, or None if there are no rows."""
    return live_df.agg(F.max("round_no")).first()[0]


def get_round_download(
    live_df: DataFrame, round_no: int | None = None
) -> tuple[int, DataFrame]:
    """Return the round number (by default the highest) and the rows of its latest download."""
    candidates_df = (
        live_df if round_no is None else live_df.filter(col("round_no") == round_no)
    )
    latest_key = candidates_df.agg(
        F.max(struct("round_no", unix_micros("fetched_at")))
    ).first()[0]
    if latest_key is None:
        round_label = "any round" if round_no is None else f"round {round_no}"
        raise LookupError(f"There are no live rows of {round_label}.")
    selected_round, fetched_at_micros = latest_key
    is_latest_fetch = col("fetched_at") == timestamp_micros(lit(fetched_at_micros))
    return selected_round, live_df.filter(
        (col("round_no") == selected_round) & is_latest_fetch
    )


def filter_latest_downloads(live_df: DataFrame) -> DataFrame:
    """Keep the rows of each round's latest download."""
    latest_df = live_df.groupBy("round_no").agg(F.max("fetched_at").alias("fetched_at"))
    return live_df.join(
        broadcast_if_collected(collect_if_small(latest_df)), DOWNLOAD_KEYS, "left_semi"
    )


def predict_as_deployed(
    live_df: DataFrame, deployments: Sequence[tuple[datetime, TreeEnsemble]]
) -> DataFrame:
    """Add `model_name` and `prediction` from the model deployed as of each row's `fetched_at`.

    `deployments` must be ordered oldest first. Both columns are null for rows fetched before the
    first deployment.
    """
    models = list({model.name: model for _, model in deployments}.values())
    model_idx = when(lit(False), lit(None).cast("int"))
    for deployed_at, model in reversed(deployments):
        model_idx = model_idx.when(
            col("fetched_at") >= deployed_at, models.index(model)
        )
    features = when(lit(False), lit(None).cast("array<double>"))
    for i, model in enumerate(models):
        features = features.when(col("_model") == i, feature_array(model.feature_names))
    scored_df = predict_routed(
        live_df.withColumn("_model", model_idx), models, col("_model"), features
    )
    model_name = name_at([model.name for model in models], "_model")
    return scored_df.withColumn("model_name", model_name).drop("_model")
