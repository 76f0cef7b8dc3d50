"""Score logged requests to hosted models, and match an external model's replies to input rows.

Malformed requests and replies are reported in the result and never fail the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    size,
    split,
    transform,
    when,
)

from erapanel.functions.lookup import literal_array
from erapanel.functions.parsing import (
    parse_csv_numbers,
    parse_json_matrix,
    parse_json_vector,
)
from erapanel.models.ensemble import TreeEnsemble
from erapanel.operators.inference import predict_routed

JSON_CONTENT_TYPE = "application/json"
CSV_CONTENT_TYPE = "text/csv"
REJECTED_POSITION = -1


def _with_model_index(
    requests_df: DataFrame, models: Sequence[TreeEnsemble]
) -> DataFrame:
    """Add `_model`, the index of the requested model, or null if the model is unknown."""
    model_names = literal_array([model.name for model in models], "string")
    model_index = nullif(array_position(model_names, col("model_name")), lit(0)) - 1
    return requests_df.withColumn("_model", model_index.cast("int"))


def _lookup_by_model(values: list, element_type: str) -> Column:
    return get(literal_array(values, element_type), "_model")


def _score_parsed_requests(
    requests_df: DataFrame, models: Sequence[TreeEnsemble], content_type: str
) -> DataFrame:
    """Validate and score requests whose bodies have been parsed into `_matrix`."""
    n_features = _lookup_by_model([len(model.feature_names) for model in models], "int")
    has_valid_shape = (size("_matrix") > 0) & forall(
        "_matrix", lambda row: size(row) == n_features
    )
    error = (
        when(~col("content_type").eqNullSafe(content_type), "content_type")
        .when(isnull("_model"), "model")
        .when(~has_valid_shape.eqNullSafe(True), "body")
    )
    valid_matrix = when(isnull("error"), col("_matrix"))
    exploded_df = (
        requests_df.withColumn("error", error)
        .select("*", posexplode_outer(valid_matrix).alias("row_pos", "_row"))
        .drop("body", "_matrix")
    )
    scored_df = predict_routed(exploded_df, models, col("_model"), col("_row"))
    return scored_df.drop("_model", "_row").fillna({"row_pos": REJECTED_POSITION})


def score_json_requests(
    requests_df: DataFrame, models: Sequence[TreeEnsemble]
) -> DataFrame:
    """Score requests whose bodies are JSON matrices, using the model named in `model_name`.

    A valid request produces one row per feature row, with `row_pos` and `prediction`. An invalid
    one produces a single row at position -1, whose `error` names the first failed check:
    `content_type`, `model` or `body`. Other columns pass through. Supports streaming DataFrames.
    """
    body = when(
        (col("content_type") == JSON_CONTENT_TYPE) & isnotnull("_model"), col("body")
    )
    parsed_df = _with_model_index(requests_df, models).withColumn(
        "_matrix", parse_json_matrix(body)
    )
    return _score_parsed_requests(parsed_df, models, JSON_CONTENT_TYPE)


def score_csv_requests(
    requests_df: DataFrame, models: Sequence[TreeEnsemble]
) -> DataFrame:
    """Score requests like `score_json_requests`, but with CSV bodies and an optional header."""
    header = _lookup_by_model(
        [",".join(model.feature_names) for model in models], "string"
    )
    first_data_line = when(get("_lines", 0) == header, 2).otherwise(1)
    data_lines = F.slice("_lines", first_data_line, size("_lines"))
    parsed_df = (
        _with_model_index(requests_df, models)
        .withColumn("_lines", array_remove(split("body", r"\r?\n"), ""))
        .withColumn("_matrix", transform(data_lines, parse_csv_numbers))
        .drop("_lines")
    )
    return _score_parsed_requests(parsed_df, models, CSV_CONTENT_TYPE)


def match_replies_to_rows(batches_df: DataFrame) -> DataFrame:
    """Match `row_ids` to the predictions in the JSON `reply` by position, with null if missing."""
    return (
        batches_df.withColumn("numbers", parse_json_vector(col("reply")))
        .select("batch_id", "numbers", posexplode("row_ids").alias("row_pos", "id"))
        .select(
            "batch_id", "row_pos", "id", get("numbers", "row_pos").alias("prediction")
        )
    )
