"""Streaming jobs. Each processes all available files and returns its output table.

Progress is checkpointed in `<output>/checkpoint`, so rerunning a job with the same `output`
processes only new files. `files_per_batch` limits the micro-batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from erapanel.runtime.workspace import new_scratch_path
from erapanel.sources.tables import DEFAULT_VERSION, SCHEMAS, Tables
from erapanel.streaming import flows, live
from erapanel.streaming.running import FILES_PER_BATCH, read_parquet_stream, start


def _read_table_stream(tables: Tables, name: str, files_per_batch: int) -> DataFrame:
    return read_parquet_stream(
        tables.spark, tables.path(name), SCHEMAS[name], files_per_batch
    )


def _run_to_completion(spark: SparkSession, flow: DataStreamWriter, root: str) -> None:
    start(spark, flow, f"{root}/checkpoint").awaitTermination()


def stream_live_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    model_store: str | None = None,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each live download once as it arrives, and append its predictions."""
    tables = Tables(spark, data_dir, data_version, model_store)
    root = output or new_scratch_path(spark, "stream")
    downloads_df = live.read_downloads(tables, files_per_batch)
    _run_to_completion(
        spark,
        flows.append_predictions(
            downloads_df, live.make_current_model_scorer(tables), root
        ),
        root,
    )
    return flows.all_predictions_table(spark, root).read().drop("model_name")


def stream_across_deployments(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    model_store: str | None = None,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each incoming download with the model that was current when it was fetched.

    Late-arriving rows therefore use the same model as if they had arrived on time. Rows fetched
    before the first deployment are kept, with a null `model_name` and `prediction`.
    """
    tables = Tables(spark, data_dir, data_version, model_store)
    root = output or new_scratch_path(spark, "stream")
    downloads_df = live.read_downloads(tables, files_per_batch)
    scorer = live.make_point_in_time_scorer(tables)
    _run_to_completion(
        spark, flows.append_predictions(downloads_df, scorer, root), root
    )
    return flows.all_predictions_table(spark, root).read()


def stream_round_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    model_store: str | None = None,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert live predictions, replacing a whole round when a newer download arrives."""
    tables = Tables(spark, data_dir, data_version, model_store)
    root = output or new_scratch_path(spark, "stream")
    downloads_df = live.read_downloads(tables, files_per_batch)
    _run_to_completion(
        spark,
        flows.upsert_round_predictions(
            downloads_df, live.make_current_model_scorer(tables), root
        ),
        root,
    )
    predictions_df = flows.current_predictions_table(spark, root).read()
    return predictions_df.select("round_no", "id", "fetched_at", "prediction")


def stream_request_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    model_store: str | None = None,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score JSON requests as they arrive, and maintain hourly traffic and rejection metrics."""
    tables = Tables(spark, data_dir, data_version, model_store)
    root = output or new_scratch_path(spark, "stream")
    requests_df = _read_table_stream(tables, "score_requests", files_per_batch)
    flow = flows.serve_requests(
        requests_df, lambda batch_df: tables.read_models().named_in(batch_df), root
    )
    _run_to_completion(spark, flow, root)
    return flows.hourly_traffic_table(spark, root).read().drop("day")


def stream_era_corr(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a per-era CORR table from a stream of scored rows, including late data."""
    tables = Tables(spark, data_dir, data_version)
    root = output or new_scratch_path(spark, "stream")
    scored_df = _read_table_stream(tables, "experiment_predictions", files_per_batch)
    _run_to_completion(spark, flows.maintain_era_corr(scored_df, root), root)
    return flows.era_corr(spark, root).read()


def stream_era_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    data_version: str = DEFAULT_VERSION,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain error metrics and missing-prediction counts per experiment and era from a stream."""
    tables = Tables(spark, data_dir, data_version)
    root = output or new_scratch_path(spark, "stream")
    scored_df = _read_table_stream(tables, "experiment_predictions", files_per_batch)
    _run_to_completion(spark, flows.maintain_era_errors(scored_df, root), root)
    return flows.era_errors(spark, root).read()
