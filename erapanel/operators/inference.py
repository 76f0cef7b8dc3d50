"""Batch inference. Models are shipped to the executors and applied to whole Arrow batches."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    posexplode_outer,
    sqrt,
    try_divide,
)

from erapanel.functions.missing import is_present
from erapanel.models.ensemble import TreeEnsemble
from erapanel.operators.columns import require_columns
from erapanel.runtime.batches import as_doubles, as_matrix, pack_columns
from erapanel.runtime.limits import MODEL_NODE_LIMIT, LimitExceeded, create_local_df
from erapanel.runtime.shipping import ship_package

DEFAULT_BATCH_SIZE = 100

Predictor = Callable[[np.ndarray], Sequence[float | None]]

_CURVE_SUMS_SCHEMA = (
    "model long, n_trees long, n_rows long, squared_error double, matches long"
)


def _batch_models(
    spark: SparkSession, models: Sequence[TreeEnsemble]
) -> list[dict[int, TreeEnsemble]]:
    """Split the models into batches, keyed by model index, small enough to send to every task."""
    ship_package(spark)
    limit = MODEL_NODE_LIMIT.of(spark)
    model_batches = []
    remaining_nodes = 0
    for model_index, model in enumerate(models):
        if model.n_nodes > limit:
            raise LimitExceeded(
                f"The model {model.name} is larger than {MODEL_NODE_LIMIT.setting}."
            )
        if model.n_nodes > remaining_nodes:
            model_batches.append({})
            remaining_nodes = limit
        model_batches[-1][model_index] = model
        remaining_nodes -= model.n_nodes
    return model_batches


def features_of(models: Sequence[TreeEnsemble]) -> list[str]:
    """Return the sorted union of the models' feature names."""
    return sorted({name for model in models for name in model.feature_names})


def _packed_features(df: DataFrame, features: Sequence[str]) -> Column:
    require_columns(df, features)
    return pack_columns(features)


def _select_model_features(
    model: TreeEnsemble, features: Sequence[str], matrix: np.ndarray
) -> np.ndarray:
    index_by_name = {name: index for index, name in enumerate(features)}
    return matrix.take([index_by_name[name] for name in model.feature_names], axis=1)


def _predict_all_models(df: DataFrame, models: Sequence[TreeEnsemble]) -> Column:
    features = features_of(models)

    @arrow_udf("array<double>")
    def predict_udf(feature_rows: pa.Array) -> pa.Array:
        matrix = as_matrix(feature_rows)
        predictions = np.column_stack(
            [m.predict(_select_model_features(m, features, matrix)) for m in models]
        )
        list_array = pa.FixedSizeListArray.from_arrays(predictions.ravel(), len(models))
        return list_array.cast(pa.list_(pa.float64()))

    return predict_udf(_packed_features(df, features))


def predict_per_model(
    df: DataFrame, models: Sequence[TreeEnsemble], output_col: str = "predictions"
) -> DataFrame:
    """Add an array column with one prediction per model. Features are selected by name."""
    prediction_cols = [
        _predict_all_models(df, list(batch.values()))
        for batch in _batch_models(df.sparkSession, models)
    ]
    return df.withColumn(
        output_col,
        concat(*prediction_cols) if prediction_cols else array().cast("array<double>"),
    )


def predict_stacked(df: DataFrame, models: Sequence[TreeEnsemble]) -> DataFrame:
    """Return one row per input row and model, with the `model` index and its `prediction`."""
    return stack_predictions(predict_per_model(df, models))


def stack_predictions(df: DataFrame) -> DataFrame:
    """Explode the array added by `predict_per_model` into rows of `model` and `prediction`."""
    # A plain explode would make Spark check for an empty array first, evaluating the UDF twice.
    exploded_df = df.select(
        "*", posexplode_outer("predictions").alias("model", "prediction")
    )
    return exploded_df.where(isnotnull("model")).drop("predictions")


def predict(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add the model's `prediction` to every row, including rows with missing features."""
    scored_df = predict_per_model(df, [model], "prediction")
    return scored_df.withColumn("prediction", col("prediction")[0])


def _predict_selected_model(
    load: dict[int, TreeEnsemble], model_index: Column, features: Column
) -> Column:
    @arrow_udf("double")
    def predict_udf(model_indices: pa.Array, feature_rows: pa.Array) -> pa.Array:
        selected_indices = pc.fill_null(
            pc.if_else(feature_rows.is_valid(), model_indices, None), -1
        ).to_numpy()
        predictions = np.full(len(selected_indices), np.nan)
        for index in load.keys() & set(np.unique(selected_indices).tolist()):
            mask = selected_indices == index
            predictions[mask] = load[index].predict(
                as_matrix(feature_rows.filter(mask))
            )
        return pa.array(predictions, from_pandas=True)

    return predict_udf(model_index, features)


def predict_routed(
    df: DataFrame, models: Sequence[TreeEnsemble], model_index: Column, features: Column
) -> DataFrame:
    """Add `prediction`, routing each row to the model selected by `model_index`.

    `model_index` is an index into `models`, and `features` is an array of the row's values in
    that model's feature order. The prediction is null if either is null.
    """
    prediction_cols = [
        _predict_selected_model(batch, model_index, features)
        for batch in _batch_models(df.sparkSession, models)
    ]
    return df.withColumn(
        "prediction", coalesce(*prediction_cols, lit(None).cast("double"))
    )


def predict_batches(
    df: DataFrame,
    predictor_factory: Callable[[], Predictor],
    features: Sequence[str],
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Add `prediction` from any predictor, such as a third-party model or a remote service.

    Each task calls `predictor_factory` once. The predictor receives matrices of at most
    `batch_size` rows, containing only `features` in the given order, with NaN for missing values.
    Results are matched to rows by position: a short result is padded with nulls, and extra values
    are ignored.
    """
    if batch_size < 1:
        raise ValueError("The batch size must be at least 1.")
    ship_package(df.sparkSession)

    @arrow_udf("double")
    def predict_udf(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictor = predictor_factory()
        for chunk in chunks:
            matrix = as_matrix(chunk).copy()
            predictions = np.full(len(chunk), np.nan)
            for start in range(0, len(matrix), batch_size):
                batch = matrix[start : start + batch_size]
                results = list(itertools.islice(predictor(batch), len(batch)))
                predictions[start : start + len(results)] = results
            yield pa.array(predictions, from_pandas=True)

    return df.withColumn("prediction", predict_udf(_packed_features(df, features)))


def _compute_curve_sums(
    load: dict, features: list[str], stages: set[int], batches: Iterator
) -> Iterator:
    for batch in batches:
        target, matrix, partial_sums = (
            as_doubles(batch["target"]),
            as_matrix(batch["cells"]),
            [],
        )
        for model_index, model in load.items():
            staged_scores = model.staged_scores(
                _select_model_features(model, features, matrix)
            )
            for n_trees, scores in enumerate(staged_scores):
                if n_trees in stages:
                    error = model.decide(scores) - target
                    partial_sums.append(
                        (
                            model_index,
                            n_trees,
                            len(error),
                            error @ error,
                            np.sum(error == 0),
                        )
                    )
        if partial_sums:
            column_names = ["model", "n_trees", "n_rows", "squared_error", "matches"]
            yield pa.record_batch(
                [np.array(column) for column in zip(*partial_sums)], column_names
            )


def learning_curves(
    df: DataFrame, models: Sequence[TreeEnsemble], stages: Sequence[int]
) -> DataFrame:
    """Evaluate each model truncated to each tree count in `stages`, in one pass over its trees.

    Returns the `model` index and `n_trees`, with `n_rows`, `rmse` and `accuracy` computed over the
    rows that have a target.
    """
    features = features_of(models)
    labeled_df = df.where(is_present("target")).select(
        "target", _packed_features(df, features)
    )
    zero_sums = [
        (model_index, n_trees, 0, 0.0, 0)
        for model_index, model in enumerate(models)
        for n_trees in stages
        if n_trees <= model.n_trees
    ]
    partial_dfs = [
        labeled_df.mapInArrow(
            partial(_compute_curve_sums, batch, features, set(stages)),
            _CURVE_SUMS_SCHEMA,
        )
        for batch in _batch_models(df.sparkSession, models)
    ]
    n_rows = F.sum("n_rows")
    return (
        reduce(
            DataFrame.unionByName,
            partial_dfs,
            create_local_df(df.sparkSession, zero_sums, _CURVE_SUMS_SCHEMA),
        )
        .groupBy(col("model").cast("int"), col("n_trees").cast("int"))
        .agg(
            n_rows.alias("n_rows"),
            sqrt(try_divide(F.sum("squared_error"), n_rows)).alias("rmse"),
            try_divide(F.sum("matches"), n_rows).alias("accuracy"),
        )
    )
