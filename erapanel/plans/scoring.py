"""Jobs that run inference with stored models on live rounds, full panels and logged requests.

Models are loaded from the `stored_models` table, or from the store at `model_store`.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from erapanel.models.explanation import explain_predictions
from erapanel.operators import columns, downloads, inference, profile, requests
from erapanel.runtime.workspace import materialize, new_scratch_path
from erapanel.sources import live
from erapanel.sources.csv_files import write_scored_csv
from erapanel.sources.tables import DEFAULT_VERSION, Tables, scan_panel

_log = logging.getLogger(__name__)


def land_live_rounds(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    output: str | None = None,
) -> DataFrame:
    """Write each round's latest download to `<output>/live/`, partitioned by round.

    Returns each stored round with its row count and whether it is the current round.
    """
    root = f"{output or new_scratch_path(spark, 'live')}/live"
    tables = Tables(spark, data_dir, data_version)
    latest_df = columns.deduplicate_panel(
        downloads.filter_latest_downloads(tables.live)
    )
    live.land_live_round(latest_df, root)
    landed_df = spark.read.schema(latest_df.schema).parquet(root)
    is_current = col("round_no") == downloads.get_latest_round(landed_df)
    return profile.row_count(landed_df, ["round_no"]).withColumn(
        "is_current", is_current
    )


def refresh_live_features(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the `output` directory with the current live round, and return its features."""
    _, download_df = downloads.get_round_download(
        Tables(spark, data_dir, data_version).live
    )
    output_dir = output or new_scratch_path(spark, "live")
    stored_df = live.overwrite_current_round(
        columns.deduplicate_panel(download_df), output_dir
    )
    features_df = columns.select_features_like(stored_df, keep=["round_no", "id"])
    return columns.feature_matrix(features_df)


def score_live_round(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    round_no: int | None = None,
    model_store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score a live round, by default the current one, with the deployed model.

    Overwrites the round's files in `<output>/predictions/`, and returns the rows read back from
    them.
    """
    tables = Tables(spark, data_dir, data_version, model_store)
    resolved_round_no, download_df = downloads.get_round_download(tables.live, round_no)
    root = f"{output or new_scratch_path(spark, 'live')}/predictions"
    live.write_round_predictions(
        inference.predict(download_df, tables.models.current()), root
    )
    return live.read_round_predictions(spark, root, resolved_round_no)


def explain_live_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    round_no: int | None = None,
    model: str | None = None,
    model_store: str | None = None,
) -> DataFrame:
    """Decompose each prediction of a live round into per-feature Shapley values.

    Defaults to the current round and the deployed model. The training panel is the background data:
    an excluded feature is averaged over the tree branches that the training rows take.
    """
    tables = Tables(spark, data_dir, data_version, model_store)
    ensemble = tables.models.current() if model is None else tables.models.named(model)
    _, download_df = downloads.get_round_download(tables.live, round_no)
    features_df = columns.select_feature_set(
        download_df, ensemble.feature_names, keep=["round_no", "id"]
    )
    return explain_predictions(
        columns.deduplicate_panel(features_df), ensemble, tables.train
    )


def backfill_round_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    model_store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Backfill every round's prediction files using the model deployed as of its download time.

    Rounds downloaded before the first deployment get null predictions.
    """
    tables = Tables(spark, data_dir, data_version, model_store)
    latest_df = downloads.filter_latest_downloads(tables.live)
    scored_df = downloads.predict_as_deployed(
        latest_df, tables.models.deployment_history()
    )
    scored_df = materialize(
        scored_df.select("round_no", "id", "model_name", "prediction").distinct()
    )
    live.write_round_predictions(
        scored_df, f"{output or new_scratch_path(spark, 'live')}/predictions"
    )
    return scored_df


def _validate_predictor_args(
    make_predictor: Callable | None, features: Sequence[str] | None
) -> None:
    if (make_predictor is None) != (features is None):
        raise ValueError("Pass a predictor together with its features, or neither.")


def bulk_score(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    table: str = "validation_panel",
    path: str | None = None,
    make_predictor: Callable[[], inference.Predictor] | None = None,
    features: Sequence[str] | None = None,
    batch_size: int = inference.DEFAULT_BATCH_SIZE,
    model_store: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score a full panel in one pass without a shuffle, and write it as CSV.

    Reads the Parquet table at `path` if given, otherwise `table` in the data directory. Scores it
    with the deployed model, or with a custom batch predictor over `features`. Writes all input
    columns and the prediction to `<output>/scored/`, and returns id, era, prediction and target
    read back from the CSV, with nulls for any of these columns missing from the panel.
    """
    _validate_predictor_args(make_predictor, features)
    tables = Tables(spark, data_dir, data_version, model_store)
    panel_df = tables.read(table) if path is None else scan_panel(spark, path)
    if make_predictor is None:
        scored_df = inference.predict(panel_df, tables.models.current())
    else:
        scored_df = inference.predict_batches(
            panel_df, make_predictor, features, batch_size
        )
    output_dir = f"{output or new_scratch_path(spark, 'bulk')}/scored"
    observation = Observation()
    observed_df = scored_df.observe(observation, count("*").alias("rows"))
    stored_df = write_scored_csv(observed_df, output_dir, mode="overwrite")
    _log.info("Scored %d rows into %s", observation.get["rows"], output_dir)
    return columns.select_scored_columns(stored_df)


def predict_in_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    make_predictor: Callable[[], inference.Predictor] | None = None,
    features: Sequence[str] | None = None,
    batch_size: int = inference.DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Score the training panel with a batch predictor, by default the latest trained model."""
    tables = Tables(spark, data_dir, data_version)
    _validate_predictor_args(make_predictor, features)
    if make_predictor is None:
        model = tables.models.newest()
        make_predictor = lambda: model.predict
        features = model.feature_names
    scored_df = inference.predict_batches(
        tables.train, make_predictor, features, batch_size
    )
    return scored_df.select("id", "era", "prediction")


def pair_batch_replies(
    spark: SparkSession, data_dir: str, *, data_version: str = DEFAULT_VERSION
) -> DataFrame:
    """Match an external model's batch replies to their input rows, padding short replies.

    A hot id skews only the left side of the join, which adaptive query execution splits.
    """
    tables = Tables(spark, data_dir, data_version)
    matched_df = requests.match_replies_to_rows(tables.read("batch_replies").distinct())
    joined_df = matched_df.join(
        columns.select_feature_set(tables.validation, []), "id", "left"
    )
    return joined_df.select("batch_id", "row_pos", "id", "era", "target", "prediction")


def score_json_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    model_store: str | None = None,
) -> DataFrame:
    """Score JSON feature matrices with the requested models, and reject all other requests."""
    tables = Tables(spark, data_dir, data_version, model_store)
    requests_df = tables.read("score_requests")
    scored_df = requests.score_json_requests(
        requests_df.distinct(), tables.models.named_in(requests_df)
    )
    return scored_df.select("request_id", "row_pos", "prediction", "error")


def score_csv_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    model_store: str | None = None,
) -> DataFrame:
    """Score the feature batches in CSV requests, with or without a header line."""
    tables = Tables(spark, data_dir, data_version, model_store)
    requests_df = tables.read("score_requests").filter(
        col("content_type") == requests.CSV_CONTENT_TYPE
    )
    scored_df = requests.score_csv_requests(
        requests_df.distinct(), tables.models.named_in(requests_df)
    )
    return scored_df.select("request_id", "row_pos", "prediction", "error")
