"""Tests for model training against brute-force and MLlib reference implementations."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import expr

from erapanel.models import additive, growth
from erapanel.models.binning import QUANTILE_BINS, NoTrainingRowsError, TrainingSet
from erapanel.models.ensemble import LEAF
from erapanel.models.params import CLASSIFIER_GRID, BoostParams, expand_grid
from erapanel.models.training import (
    boost_stumps,
    regression_tree,
    train_classifier,
    train_depthwise,
    train_models,
    train_regressor,
)
from erapanel.operators.inference import predict
from erapanel.plans.sql_parts import SMALL_FEATURE_SET
from erapanel.runtime import array_sums
from erapanel.runtime.limits import create_local_df
from tests import brute_force
from tests.support import assert_same_rows

SMALL_PARAMS = BoostParams(n_trees=4, learning_rate=0.3, max_depth=3, min_leaf_rows=5)


@pytest.fixture(scope="module")
def train(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/train_panel.parquet")


@pytest.fixture(scope="module")
def local(odd_tables) -> tuple[pd.DataFrame, pd.Series]:
    pdf = odd_tables["train_panel"].to_pandas().dropna(subset="target")
    return pdf[SMALL_FEATURE_SET].astype(float), pdf["target"]


def test_splits_are_exact_over_full_tinyint_range(spark):
    rng = np.random.default_rng(4)
    x = rng.choice([-128, -65, -1, 0, 63, 64, 127], size=200).astype(np.int8)
    pdf = pd.DataFrame({"x": x, "target": rng.integers(5, size=200) / 4})
    nodes, _ = brute_force.fit_tree(pdf[["x"]], pdf["target"], max_depth=4, min_rows=1)
    assert_same_rows(regression_tree(spark.createDataFrame(pdf), ["x"], 4, 1), nodes)


def test_single_tree_predictions_match_mllib(train):
    df = train.select("target", *SMALL_FEATURE_SET[:-1]).na.drop()
    model = train_regressor(
        df, SMALL_FEATURE_SET[:-1], SMALL_PARAMS, n_trees=1, learning_rate=1
    )
    vector_df = VectorAssembler(
        inputCols=SMALL_FEATURE_SET[:-1], outputCol="features"
    ).transform(df)
    mllib_model = DecisionTreeRegressor(
        labelCol="target", maxDepth=3, minInstancesPerNode=5
    ).fit(vector_df)
    assert_same_rows(
        predict(df, model), mllib_model.transform(vector_df).drop("features")
    )


def test_stump_boosting_stops_only_when_no_split_is_possible(spark):
    df = create_local_df(
        spark, [(1, 0, 0.5), (1, 3, 0.5)], "flat byte, x byte, target double"
    )
    assert boost_stumps(df, ["flat"], 2, 0.3).isEmpty()
    expected = [(iteration, "x", 3, 0, 0, 0) for iteration in (1, 2)]
    assert_same_rows(boost_stumps(df, ["flat", "x"], 2, 0.3), expected)


def test_boosting_without_overlap_matches_brute_force(train, local):
    features, target = local
    expected = pd.Series(target.mean(), target.index)
    for _ in range(4):
        expected += (
            0.3
            * brute_force.fit_tree(
                features, target - expected, max_depth=3, min_rows=20
            )[1]
        )
    model = train_depthwise(
        train, SMALL_FEATURE_SET, n_trees=4, max_depth=3, overlap=False
    )
    np.testing.assert_allclose(model.predict(features), expected, atol=1e-12)


@pytest.mark.parametrize("classify", [False, True])
def test_leaf_values_fit_exact_residuals_of_previous_trees(train, local, classify):
    features, target = local
    (model,) = train_models(
        train, SMALL_FEATURE_SET, [replace(SMALL_PARAMS, n_trees=12)], classify
    )
    labels = (
        np.equal.outer(target.to_numpy(), model.classes)
        if classify
        else target.to_frame()
    )
    stages = list(model.staged_scores(features))
    assert len(stages) == 13
    for before, after in zip(stages, stages[1:]):
        leaf_ids = np.unique((after - before).round(12), axis=0, return_inverse=True)[1]
        mean_residuals = (
            pd.DataFrame(labels - before).groupby(leaf_ids).transform("mean")
        )
        np.testing.assert_allclose(after - before, 0.3 * mean_residuals, atol=1e-10)
    expected_rmse = np.sqrt(
        np.sum(np.square(np.asarray(labels) - stages[-1])) / len(target)
    )
    assert model.training.rmse == pytest.approx(expected_rmse)


def test_overlapped_training_rmse_is_close_to_sequential(train):
    param_sets = [
        replace(SMALL_PARAMS, n_trees=10, overlap=overlap) for overlap in (True, False)
    ]
    overlapped, sequential = train_models(train, SMALL_FEATURE_SET, param_sets)
    assert overlapped.training.rmse == pytest.approx(sequential.training.rmse, rel=0.03)


@pytest.mark.parametrize("classify", [False, True])
def test_single_pass_training_matches_levelwise_training(train, monkeypatch, classify):
    param_sets = [
        BoostParams(n_trees=20 if classify else 6, max_depth=1),
        replace(SMALL_PARAMS, column_share=0.1),
    ]
    single_pass_models = train_models(train, SMALL_FEATURE_SET, param_sets, classify)
    monkeypatch.setattr(additive, "MAX_BINS", 0)
    for model, levelwise_model in zip(
        single_pass_models, train_models(train, SMALL_FEATURE_SET, param_sets, classify)
    ):
        np.testing.assert_array_equal(model.threshold, levelwise_model.threshold)
        np.testing.assert_allclose(model.value, levelwise_model.value, atol=1e-12)


def test_single_feature_trees_are_summed_in_tree_order(train, local):
    model = train_regressor(
        train, SMALL_FEATURE_SET, SMALL_PARAMS, n_trees=60, column_share=0.1
    )
    expected = np.full(len(local[0]), model.base[0])
    for root in model.roots[:, None]:
        *_, last_step = model.steps(np.ascontiguousarray(local[0]), root)
        expected += model.value[model.children.take(last_step[0]), 0]
    np.testing.assert_array_equal(model.predict(local[0]), expected)


@pytest.mark.parametrize("kind, partitions", [("tinyint", 4), ("double", 7)])
def test_splits_on_rare_value_regardless_of_column_type(spark, kind, partitions):
    feature_expr = f"{kind}(if(id % 200 = 0, 1, 2 * (id % 2))) AS x"
    df = spark.range(0, 20_000, 1, partitions).selectExpr(
        feature_expr, "double(x = 1) AS target"
    )
    model = train_regressor(df, ["x"], SMALL_PARAMS, n_trees=1, learning_rate=1)
    np.testing.assert_allclose(model.predict([[0], [1], [2]]), [0, 1, 0], atol=1e-12)


def test_continuous_feature_is_binned_at_exact_quantiles_regardless_of_partitioning(
    either,
):
    values = np.random.default_rng(0).lognormal(size=QUANTILE_BINS * 20)
    df = either.createDataFrame(pd.DataFrame({"x": [*values, np.nan], "target": 0.5}))
    edges = TrainingSet.of(df.repartition(7), ["x"]).coding.edges
    np.testing.assert_array_equal(edges[0, 1:], np.sort(values)[::20])


def test_large_grid_search_assigns_many_rows_and_few_models_per_task(train):
    data = replace(
        TrainingSet.of(train, SMALL_FEATURE_SET, classify=True), n_rows=7_000_000
    )
    model_groups, n_row_partitions = growth.plan_partitions(data, 36)
    assert sorted(
        model_index for group in model_groups for model_index in group
    ) == list(range(36))
    assert data.n_rows / n_row_partitions > 1_000_000


def test_model_is_independent_of_partitioning_and_caching(
    spark, train, local, monkeypatch
):
    param_sets = [SMALL_PARAMS, replace(SMALL_PARAMS, n_trees=2, column_share=0.5)]
    baselines = [
        train_models(train, SMALL_FEATURE_SET, [params])[0] for params in param_sets
    ]

    def clear_cache_and_sum(*args, **kwargs):
        spark.catalog.clearCache()
        return array_sums.sum_over_batches(*args, **kwargs)

    monkeypatch.setattr(growth, "sum_over_batches", clear_cache_and_sum)
    monkeypatch.setattr(growth, "MAX_PARTITION_BYTES", 3000)
    monkeypatch.setattr(growth, "REWRITE_AFTER_TREES", 1)
    monkeypatch.setattr(array_sums, "DIRECT_FETCH_BYTES", 0)
    monkeypatch.setattr(array_sums, "MERGE_FAN_IN", 2)
    for model, baseline in zip(
        train_models(train, SMALL_FEATURE_SET, param_sets), baselines
    ):
        np.testing.assert_allclose(
            model.predict(local[0]), baseline.predict(local[0]), atol=1e-12
        )


def test_large_table_limits_trees_replayed_per_pass(train, monkeypatch):
    data = TrainingSet.of(train, SMALL_FEATURE_SET)
    replay_counts = []
    param_sets = [BoostParams(n_trees=14, max_depth=2)]
    (expected,) = growth.grow(data, param_sets)

    def record_replay_counts(blocks, aggregate_fn, *args, **kwargs):
        replay_counts.extend(len(trees.cuts) for trees in aggregate_fn.args[1].values())
        return array_sums.sum_over_batches(blocks, aggregate_fn, *args, **kwargs)

    monkeypatch.setattr(growth, "sum_over_batches", record_replay_counts)
    (trees,) = growth.grow(replace(data, n_rows=3_000_000), param_sets)
    assert max(replay_counts) < 10
    np.testing.assert_array_equal(trees.cuts, expected.cuts)
    np.testing.assert_allclose(trees.values, expected.values, atol=1e-12)


def test_trees_respect_max_leaves_and_column_subsampling(train):
    model = train_regressor(
        train,
        SMALL_FEATURE_SET,
        SMALL_PARAMS,
        max_depth=9,
        max_leaves=6,
        column_share=0.25,
    )
    trees = np.split(model.feature, model.roots[1:])
    assert max(np.sum(tree == LEAF) for tree in trees) == 6
    assert (
        max(len(set(tree) - {LEAF}) for tree in trees)
        <= 3
        < len(set(model.feature) - {LEAF})
    )


def test_classifier_learns_synthetic_classes_from_continuous_features(spark):
    df = spark.range(3000).selectExpr("nullif(id % 7, 0) AS a", "rand(1) AS b")
    df = df.withColumn("target", expr("if(a IS NULL, 0.25D, if(b < 0.4, 1D, 0D))"))
    scored_df = predict(df, train_classifier(df, ["a", "b"], SMALL_PARAMS, n_trees=12))
    assert scored_df.where("prediction = target").count() > 0.98 * 3000


def test_training_raises_without_labeled_rows(train):
    with pytest.raises(NoTrainingRowsError):
        train_regressor(train.where("era = '0007'"), SMALL_FEATURE_SET)


@pytest.mark.parametrize(
    "wrong", [{"n_trees": 0}, {"learning_rate": 0}, {"max_leaves": 1}]
)
def test_rejects_invalid_hyperparameters(wrong):
    with pytest.raises(ValueError):
        BoostParams(**wrong)


def test_expand_grid_orders_candidates_lexicographically():
    candidates = expand_grid(CLASSIFIER_GRID, BoostParams())
    keys = [
        tuple(getattr(params, name) for name in CLASSIFIER_GRID)
        for params in candidates
    ]
    assert keys == sorted(set(keys)) and len(keys) == 243
