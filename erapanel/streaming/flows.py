"""Streaming queries that maintain result tables. Each returns a writer for `running.start`.

All of them deduplicate rows, however late a duplicate arrives, and produce the same result
regardless of arrival order, micro-batch boundaries or restarts. None uses the state store: each
batch is checked against only the stored partitions for its own rounds, eras or days. Models are
reloaded for every batch, so a running query picks up new deployments.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from erapanel.models.ensemble import TreeEnsemble
from erapanel.operators.downloads import DOWNLOAD_KEYS, filter_latest_downloads
from erapanel.operators.errors import error_counts
from erapanel.operators.groups import BY_EXPERIMENT_AND_ERA
from erapanel.operators.metrics import per_era_corr
from erapanel.operators.requests import score_json_requests
from erapanel.runtime.limits import broadcast_if_collected, collect_if_small
from erapanel.runtime.workspace import scratch_scope
from erapanel.sources.folder_tables import AppendOnlyTable, UpsertTable
from erapanel.sources.tables import SCHEMAS

# Adds `model_name` and `prediction` to a batch of downloads.
Scorer = Callable[[DataFrame], DataFrame]

_ROW_KEYS = [*DOWNLOAD_KEYS, "id"]
_PREDICTIONS_SCHEMA = "round_no int, fetched_at timestamp, id string, model_name string, prediction double"
_ERA_BASE_SCHEMA = "experiment string, era string, n_rows bigint"


def all_predictions_table(spark: SparkSession, root: str) -> AppendOnlyTable:
    """Return the output table of `append_predictions`."""
    return AppendOnlyTable(
        spark, f"{root}/predictions", _PREDICTIONS_SCHEMA, "round_no"
    )


def current_predictions_table(spark: SparkSession, root: str) -> UpsertTable:
    """Return the output table of `upsert_round_predictions`."""
    return UpsertTable(spark, f"{root}/predictions", _PREDICTIONS_SCHEMA, "round_no")


def era_corr(spark: SparkSession, root: str) -> UpsertTable:
    """Return the output table of `maintain_era_corr`."""
    return UpsertTable(
        spark, f"{root}/scores", f"{_ERA_BASE_SCHEMA}, score double", "era"
    )


def era_errors(spark: SparkSession, root: str) -> UpsertTable:
    """Return the output table of `maintain_era_errors`."""
    schema = f"{_ERA_BASE_SCHEMA}, n_unscored bigint, n_pairs bigint, bias double, rmse double"
    return UpsertTable(spark, f"{root}/errors", schema, "era")


def responses_table(spark: SparkSession, root: str) -> AppendOnlyTable:
    """Return the table of per-request predictions or errors written by `serve_requests`."""
    schema = (
        "day date, request_id bigint, received_at timestamp, model_name string, row_pos int, "
        "prediction double, error string"
    )
    return AppendOnlyTable(spark, f"{root}/answers", schema, "day")


def hourly_traffic_table(spark: SparkSession, root: str) -> UpsertTable:
    """Return the table of traffic metrics per UTC hour written by `serve_requests`."""
    schema = (
        "day date, hour_start timestamp, n_requests bigint, n_rejected bigint, "
        "n_predictions bigint, mean_prediction double"
    )
    return UpsertTable(spark, f"{root}/hourly", schema, "day")


def _score_batch(batch_df: DataFrame, scorer: Scorer) -> DataFrame:
    return scorer(batch_df).select(*_ROW_KEYS, "model_name", "prediction")


def append_predictions(
    downloads_df: DataFrame, scorer: Scorer, root: str
) -> DataStreamWriter:
    """Append one prediction per downloaded row, partitioned by round."""

    def append_batch(batch_df: DataFrame, _: int) -> None:
        table = all_predictions_table(batch_df.sparkSession, root)
        table.append(
            table.unseen(
                _score_batch(batch_df, scorer), _ROW_KEYS, table.keys_in(batch_df)
            )
        )

    return downloads_df.writeStream.foreachBatch(append_batch)


def upsert_round_predictions(
    downloads_df: DataFrame, scorer: Scorer, root: str
) -> DataStreamWriter:
    """Upsert each round's predictions from its latest download, dropping superseded rows."""

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table = current_predictions_table(batch_df.sparkSession, root)
        rounds = table.keys_in(batch_df)
        combined_df = table.read(rounds).unionByName(_score_batch(batch_df, scorer))
        table.replace(
            filter_latest_downloads(combined_df).dropDuplicates(_ROW_KEYS), rounds
        )

    return downloads_df.writeStream.foreachBatch(upsert_batch)


def _maintain_era_aggregates(
    scored_df: DataFrame,
    root: str,
    table_factory: Callable[[SparkSession, str], UpsertTable],
    aggregate: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataStreamWriter:
    """Append deduplicated rows to `<root>/received` and recompute each batch's affected groups."""
    group_cols = list(BY_EXPERIMENT_AND_ERA)

    @scratch_scope()
    def update_aggregates(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        received_table = AppendOnlyTable(
            spark, f"{root}/received", SCHEMAS["experiment_predictions"], "era"
        )
        affected_groups_df = collect_if_small(batch_df.select(*group_cols).distinct())
        eras = received_table.keys_in(affected_groups_df)
        output_table = table_factory(spark, root)
        received_table.append(
            received_table.unseen(batch_df, [*group_cols, "id"], eras)
        )
        affected_rows_df = received_table.read(eras).join(
            broadcast_if_collected(affected_groups_df), group_cols, "left_semi"
        )
        unchanged_df = output_table.read(eras).join(
            broadcast_if_collected(affected_groups_df), group_cols, "left_anti"
        )
        output_table.replace(
            aggregate(affected_rows_df, group_cols).unionByName(unchanged_df), eras
        )

    return scored_df.writeStream.foreachBatch(update_aggregates)


def maintain_era_corr(scored_df: DataFrame, root: str) -> DataStreamWriter:
    """Maintain CORR per experiment and era. One new row can shift every rank in its group."""
    return _maintain_era_aggregates(scored_df, root, era_corr, per_era_corr)


def maintain_era_errors(scored_df: DataFrame, root: str) -> DataStreamWriter:
    """Maintain error metrics and missing-prediction counts per experiment and era."""
    return _maintain_era_aggregates(scored_df, root, era_errors, error_counts)


def serve_requests(
    requests_df: DataFrame,
    load_models: Callable[[DataFrame], Sequence[TreeEnsemble]],
    root: str,
) -> DataStreamWriter:
    """Score each request once, using the models that `load_models` returns for its batch."""
    utc_day = date_from_unix_date(
        floor(unix_seconds("received_at") / 86_400).cast("int")
    )
    hour_start = window("received_at", "1 hour")["start"].alias("hour_start")

    def serve_batch(batch_df: DataFrame, _: int) -> None:
        batch_df, table = batch_df.withColumn("day", utc_day), responses_table(
            batch_df.sparkSession, root
        )
        days = table.keys_in(batch_df)
        new_requests_df = table.unseen(batch_df, ["request_id"], days)
        table.append(
            score_json_requests(new_requests_df, load_models(batch_df)).drop(
                "content_type"
            )
        )
        by_hour = table.read(days).groupBy("day", hour_start)
        metrics_df = by_hour.agg(
            count_if(col("row_pos") <= 0).alias("n_requests"),
            count("error").alias("n_rejected"),
            count("prediction").alias("n_predictions"),
            avg("prediction").alias("mean_prediction"),
        )
        hourly_traffic_table(batch_df.sparkSession, root).replace(metrics_df, days)

    return requests_df.writeStream.foreachBatch(serve_batch)
