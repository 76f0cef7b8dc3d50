"""Tests for scoring with stored models and external predictors."""

import numpy as np
import pytest
from pyspark.errors import PythonException

from erapanel.operators.inference import predict, predict_batches, predict_per_model
from erapanel.plans import scoring
from erapanel.runtime.limits import MODEL_NODE_LIMIT, LimitExceeded, create_local_df
from erapanel.sources.model_store import MODEL_SCHEMA, ModelCatalog
from erapanel.sources.tables import Tables
from tests import made_up
from tests.support import assert_same_rows, table_to_rows, settings


@pytest.fixture
def numbered(spark):
    return spark.range(250, numPartitions=1).selectExpr(
        "id", "nullif(id % 2, 0) AS gaps", "7 AS x"
    )


def stored(spark, *nodes):
    row = ("m", made_up.START, ["x"], 0.5, [list(nodes)], None)
    return ModelCatalog(create_local_df(spark, [row], MODEL_SCHEMA)).named("m")


def make_leaf(value):
    return None, None, None, None, None, value


def test_node_routes_to_less_than_greater_or_equal_and_missing_branches(spark):
    model = stored(
        spark, (0, 2.0, 3, 1, 2, None), make_leaf(1.0), make_leaf(2.0), make_leaf(3.0)
    )
    df = create_local_df(spark, [(1.9,), (2.0,), (None,), (np.nan,)], "x double")
    assert table_to_rows(predict(df, model).select("prediction")) == [
        (3.5,),
        (1.5,),
        (2.5,),
        (2.5,),
    ]
    assert list(model.without("x").predict([[1.0], [9.0]])) == [2.5, 2.5]


@pytest.mark.parametrize("link", [0, 7, None])
def test_predict_raises_on_cyclic_or_invalid_child_index(spark, numbered, link):
    model = stored(spark, (0, 2.0, 1, link, 1, None), make_leaf(1.0))
    with pytest.raises(PythonException, match="does not end in a leaf"):
        predict(numbered, model).collect()


def test_predictor_receives_only_selected_features_in_bounded_batches(numbered):
    def encode_batch(batch):
        return (
            1000 * len(batch)
            + 100 * batch.shape[1]
            + 10 * batch[:, 0]
            + np.isnan(batch[:, 1])
        )

    scored_df = predict_batches(numbered, lambda: encode_batch, ["x", "gaps"]).select(
        "id", "prediction"
    )
    expected = [
        (i, 1000 * (100 if i < 200 else 50) + 270 + (i % 2 == 0)) for i in range(250)
    ]
    assert_same_rows(scored_df, expected)


def test_predictor_output_is_padded_or_truncated_to_batch_size(numbered):
    padded_df = predict_batches(numbered, lambda: lambda batch: batch[:-1, 0], ["id"])
    assert [row.id for row in padded_df.filter("NOT prediction <=> id").collect()] == [
        99,
        199,
        249,
    ]
    truncated_df = predict_batches(
        numbered, lambda: lambda batch: [None, *batch[1:, 0], 5], ["id"], 125
    )
    assert [
        row.id for row in truncated_df.filter("NOT prediction <=> id").collect()
    ] == [0, 125]


def test_predictions_are_independent_of_batch_size(spark, odd_dir):
    unbatched_df, batched_df = (
        scoring.predict_in_batches(spark, odd_dir, batch_size=size) for size in (1, 100)
    )
    assert sorted(table_to_rows(unbatched_df)) == sorted(table_to_rows(batched_df))


def test_models_are_scored_in_chunks_within_node_limit(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    models = tables.models.all()

    def collect_predictions():
        scored_df = predict_per_model(tables.train, models).select("id", "predictions")
        return table_to_rows(scored_df), table_to_rows(
            scoring.backfill_round_predictions(spark, odd_dir)
        )

    max_nodes = max(model.n_nodes for model in models)
    expected = collect_predictions()
    with settings(spark, {MODEL_NODE_LIMIT.setting: max_nodes}):
        for actual_rows, expected_rows in zip(collect_predictions(), expected):
            assert_same_rows(actual_rows, expected_rows)
    with settings(spark, {MODEL_NODE_LIMIT.setting: max_nodes - 1}), pytest.raises(
        LimitExceeded
    ):
        collect_predictions()


def test_accepts_valid_requests_and_rejects_malformed_ones(spark, odd_dir):
    def get_accepted_ids(job) -> set[int]:
        return {
            row.request_id
            for row in job(spark, odd_dir).filter("error IS NULL").collect()
        }

    first_csv_id = len(made_up.JSON_BODIES)
    assert get_accepted_ids(scoring.score_json_requests) & set(
        range(first_csv_id)
    ) == set(range(4))
    assert get_accepted_ids(scoring.score_csv_requests) == set(
        range(first_csv_id, first_csv_id + 5)
    )
