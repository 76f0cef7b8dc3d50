"""Tests for model persistence, deployment and rollback."""

import inspect
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import array, explode, lit

from erapanel.catalog import JOBS
from erapanel.models.params import BoostParams
from erapanel.models.training import train_models
from erapanel.operators.downloads import predict_as_deployed
from erapanel.plans import evaluation, scoring
from erapanel.plans.sql_parts import SMALL_FEATURE_SET
from erapanel.runtime.limits import MODEL_NODE_LIMIT, LimitExceeded
from erapanel.sources import live
from erapanel.sources.model_store import ModelStore
from erapanel.sources.tables import Tables
from tests import brute_force, made_up
from tests.support import assert_same_rows, list_data_files, settings

TINY_PARAMS = BoostParams(n_trees=3, learning_rate=0.3, max_depth=2, min_leaf_rows=5)


@pytest.fixture
def store(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path))


@pytest.fixture(scope="module")
def catalog(spark, odd_dir):
    return Tables(spark, odd_dir).models


def stop(*_):
    raise InterruptedError


def test_catalog_breaks_timestamp_ties_by_name(catalog):
    names = [
        get_model().name
        for get_model in (catalog.current, catalog.previous, catalog.newest)
    ]
    assert names == ["twin-b", "twin-a", "unused"]


@pytest.mark.parametrize("classify", [False, True])
def test_save_load_round_trip_preserves_predictions(
    spark, odd_dir, odd_tables, store, classify
):
    (fitted,) = train_models(
        Tables(spark, odd_dir).train, SMALL_FEATURE_SET, [TINY_PARAMS], classify
    )
    loaded = store.load(store.save(fitted, "m"))
    features = odd_tables["validation_panel"].select(SMALL_FEATURE_SET).to_pandas()
    np.testing.assert_array_equal(loaded.predict(features), fitted.predict(features))
    assert (loaded.feature_names, loaded.training) == (
        fitted.feature_names,
        fitted.training,
    )


def test_save_never_overwrites_and_deploy_requires_stored_model(store, catalog):
    assert [store.save(model, "m") for model in catalog.all()[:3]] == [
        "m",
        "m_1",
        "m_2",
    ]
    with pytest.raises(LookupError, match="no current model"):
        store.current()
    for name in ("m", "m_2", "m"):
        store.deploy(name)
    with pytest.raises(LookupError):
        store.deploy("absent")
    assert store.current().feature_names == catalog.named("old").feature_names
    assert (store.catalog().current().name, store.catalog().previous().name) == (
        "m",
        "m_2",
    )


def test_rollback_preserves_deployment_history(spark, odd_dir, store, catalog):
    for name in ("old", "twin-a"):
        store.save(catalog.named(name), name)
    expected = [(datetime.now(UTC), None)]
    for name in ("old", "twin-a", "old"):
        store.deploy(name)
        expected.append((datetime.now(UTC), name))
    timestamps = explode(array(*(lit(ts) for ts, _ in expected)))
    live_df = Tables(spark, odd_dir).live.withColumn("fetched_at", timestamps)
    scored_df = predict_as_deployed(live_df, store.catalog().deployment_history())
    served_df = scored_df.select("fetched_at", "model_name").distinct()
    assert_same_rows(
        served_df, [(ts.replace(tzinfo=None), name) for ts, name in expected]
    )


def test_fetching_models_over_node_limit_raises(spark, catalog):
    for fetch in (catalog.all, catalog.current):
        with settings(spark, {MODEL_NODE_LIMIT.setting: 1}), pytest.raises(
            LimitExceeded
        ):
            fetch()


def test_all_jobs_accept_data_version():
    assert all(
        "data_version" in inspect.signature(job).parameters for job in JOBS.values()
    )


@pytest.mark.parametrize(
    "name, options",
    [
        ("score_live_round", {}),
        ("bulk_score", {}),
        ("drawdown_series", {}),
        ("stream_live_predictions", {}),
    ],
)
def test_job_reads_tables_for_requested_data_version(
    spark, odd_dir, odd_tables, tmp_path, name, options
):
    def bump_data_version(table: pa.Table) -> pa.Table:
        for column in {"data_version", "file_path"} & set(table.column_names):
            values = pc.replace_substring(table[column], "v5.0", "v6.0")
            table = table.drop_columns(column).append_column(column, values)
        return table

    made_up.write(
        tmp_path / "v6.0",
        {key: bump_data_version(table) for key, table in odd_tables.items()},
    )
    result = JOBS[name](spark, str(tmp_path), data_version="v6.0", **options)
    assert_same_rows(result, JOBS[name](spark, odd_dir, **options))


def test_bulk_score_supports_custom_table_and_external_predictor(
    spark, odd_dir, odd_tables, tmp_path
):
    scored_df = scoring.bulk_score(
        spark,
        odd_dir,
        path=f"{odd_dir}/live_downloads.parquet",
        make_predictor=lambda: lambda batch: batch[:, 0] / 2,
        features=["round_no"],
        output=str(tmp_path),
    )
    rows = odd_tables["live_downloads"].select(["id", "era", "round_no"]).to_pylist()
    assert_same_rows(
        scored_df, [(row["id"], row["era"], row["round_no"] / 2, None) for row in rows]
    )
    assert list_data_files(tmp_path / "scored")


def test_score_history_appends_only_new_eras(spark, odd_dir, odd_tables, tmp_path):
    tables = {name: table.to_pandas() for name, table in odd_tables.items()}
    model = odd_tables["stored_models"].to_pylist()[2]
    pdf = brute_force.prepare_validation(
        tables["validation_panel"], tables["train_panel"]
    )
    pdf = pdf.merge(tables["meta_predictions"], how="left")
    era_groups = list(
        pdf.assign(prediction=brute_force.predictions(model, pdf)).groupby("era")
    )
    scores = {
        "corr": [brute_force.corr(group) for _, group in era_groups],
        "mmc": [
            brute_force.mmc(group.dropna(subset=model["feature_names"]))
            for _, group in era_groups
        ],
    }
    expected = []
    for index, (era, _) in enumerate(era_groups):
        stats = []
        for metric, series in scores.items():
            (_, *prev_stats), (n_eras, *current_stats) = (
                brute_force.scorecard(series[:n]) for n in (index, index + 1)
            )
            signs = {"mean": -1, "std": 1, "sharpe": -1, "max_drawdown": 1}
            for (stat, sign), value, prev_value in zip(
                signs.items(), current_stats, prev_stats
            ):
                degraded = (
                    None not in (value, prev_value)
                    and sign * (value - prev_value) > 1e-9
                )
                stats.append(
                    ("twin-b", era, metric, stat, n_eras, value, prev_value, degraded)
                )
        expected += [(*row, any(other[-1] for other in stats)) for row in stats]

    def update_history(**kwargs):
        return evaluation.track_score_history(
            spark, odd_dir, output=str(tmp_path), **kwargs
        )

    assert_same_rows(
        update_history(last_era="0040"), [row for row in expected if row[1] <= "0040"]
    )
    initial_files = list_data_files(tmp_path)
    assert_same_rows(update_history(), expected)
    all_files = list_data_files(tmp_path)
    assert_same_rows(update_history(), expected)
    assert initial_files < all_files == list_data_files(tmp_path)
