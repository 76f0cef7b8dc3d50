"""The streaming source for live downloads, and model selection strategies for scoring them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from erapanel.operators.downloads import predict_as_deployed
from erapanel.operators.inference import predict
from erapanel.sources.tables import Tables
from erapanel.streaming.flows import Scorer
from erapanel.streaming.running import FILES_PER_BATCH, read_parquet_stream


def read_downloads(tables: Tables, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the downloads with every known feature, since the next model may use any of them."""
    feature_fields = (f"`{name}` tinyint" for name in tables.known_features())
    schema = ", ".join(
        ["id string", "round_no int", "fetched_at timestamp", *feature_fields]
    )
    return read_parquet_stream(
        tables.spark, tables.path("live_downloads"), schema, files_per_batch
    )


def make_current_model_scorer(tables: Tables) -> Scorer:
    """Return a scorer that uses the model that is current when each batch is processed."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        model = tables.read_models().current()
        return predict(batch_df, model).withColumn("model_name", lit(model.name))

    return score_batch


def make_point_in_time_scorer(tables: Tables) -> Scorer:
    """Return a scorer that uses the model that was current when each row was fetched."""
    return lambda batch_df: predict_as_deployed(
        batch_df, tables.read_models().deployment_history()
    )
