"""Tests for job output layout and overwrite behavior on reruns."""

import json

import pandas as pd
import pytest

from erapanel.plans import evaluation, preparation, scoring
from erapanel.plans.sql_parts import SMALL_FEATURE_SET
from erapanel.runtime.limits import create_local_df
from erapanel.sources import datasets, live
from erapanel.sources.csv_files import read_csv, write_panel_csv
from erapanel.sources.tables import scan_panel
from erapanel.sources.training_files import scan_training_csv, training_schema
from tests import made_up
from tests.support import assert_same_rows, list_data_files, table_to_rows, settings


def test_csv_round_trip_preserves_edge_case_ids_and_doubles(spark, tmp_path):
    rows = [
        (1 / 3 * 10.0**-n, None, key)
        for n, key in enumerate([*made_up.EDGE_CASE_IDS, None, '"'])
    ]
    df = create_local_df(spark, rows, "target double, x tinyint, id string")
    write_panel_csv(df, str(tmp_path / "out"))
    expected = df.select("id", "target", "x")
    actual = read_csv(spark, str(tmp_path / "out"), expected.schema)
    assert set(table_to_rows(actual)) == set(table_to_rows(expected))


def test_csv_round_trip_preserves_all_null_rows(spark, tmp_path):
    df = create_local_df(spark, [(None, None)] * 2, "target double, x double")
    write_panel_csv(df, str(tmp_path / "out"), keep_id=False)
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), df.schema), df)


def test_scan_panel_always_includes_id_column(spark, odd_dir):
    assert scan_panel(spark, f"{odd_dir}/train_panel.parquet", ["era"]).columns == [
        "id",
        "era",
    ]


def test_rerun_overwrites_only_the_prepared_table(spark, odd_dir, tmp_path):
    (tmp_path / "v5.0").mkdir()
    (tmp_path / "v5.0" / "notes.txt").write_text("mine")
    full_df = preparation.prepare_train_set(
        spark, odd_dir, era_step=1, output=str(tmp_path)
    )
    full_count = full_df.count()
    assert (
        preparation.prepare_train_set(spark, odd_dir, output=str(tmp_path)).count()
        < full_count
    )
    header = (
        next((tmp_path / "v5.0" / "train").glob("*.csv")).read_text().splitlines()[0]
    )
    assert header.split(",") == ["id", "era", "target", *SMALL_FEATURE_SET]
    assert (
        json.loads((tmp_path / "v5.0" / "features_small.json").read_text())
        == SMALL_FEATURE_SET
    )
    assert (tmp_path / "v5.0" / "notes.txt").exists()


@pytest.mark.parametrize(
    "job", [preparation.prepare_train_set, preparation.prepare_validation_set]
)
def test_rejects_unknown_feature_sets_versions_and_columns(spark, odd_dir, job):
    with pytest.raises(LookupError, match="Unknown feature set"):
        job(spark, odd_dir, feature_set="Small")
    with pytest.raises(LookupError, match="no manifest"):
        job(spark, odd_dir, data_version="v1")
    with pytest.raises(ValueError, match="feature_99"):
        job(spark, odd_dir, data_version="v9.9")


def test_version_manifest_file_takes_precedence_over_manifest_table(
    spark, odd_tables, tmp_path
):
    made_up.write(tmp_path / "v5.0", odd_tables)
    manifest = json.dumps(
        {"feature_sets": {"small": ["feature_09", "feature_03"]}}, indent=1
    )
    (tmp_path / "v5.0" / "features.json").write_text(manifest)
    df = preparation.prepare_train_set(spark, str(tmp_path))
    assert df.columns == ["id", "era", "target", "feature_09", "feature_03"]


def test_evaluation_rejects_panels_from_another_data_version(spark, odd_dir):
    with pytest.raises(ValueError, match="feature_99"):
        evaluation.evaluate_model(spark, odd_dir, data_version="v9.9")


def test_publish_overwrites_only_the_target_version(spark, odd_tables, tmp_path):
    data_dir = made_up.write(tmp_path / "in", odd_tables)
    store_dir = tmp_path / "store"
    renamed_tables = {
        name: odd_tables[name].rename_columns({"feature_01": "feature_99"})
        for name in ("train_panel", "validation_panel")
    }
    made_up.write(tmp_path / "in" / "v9.9", renamed_tables)
    preparation.publish_dataset_version(
        spark, data_dir, data_version="v9.9", output=str(store_dir)
    )
    other_version_files = list_data_files(store_dir)
    first_result = table_to_rows(
        preparation.publish_dataset_version(spark, data_dir, output=str(store_dir))
    )
    assert_same_rows(
        preparation.publish_dataset_version(spark, data_dir, output=str(store_dir)),
        first_result,
    )
    assert other_version_files < list_data_files(store_dir)
    meta_df = datasets.scan_meta_model(spark, str(store_dir), "v5.0")
    assert meta_df.count() == len(odd_tables["meta_predictions"])


@pytest.mark.parametrize("name", ["", "..", "a/b", "*", "_hidden"])
def test_rejects_unsafe_folder_names(name):
    with pytest.raises(ValueError):
        datasets.validate_folder_name(name)


def test_malformed_training_lines_are_quarantined(spark, odd_dir, tmp_path):
    lines_df = preparation.read_training_csv(spark, odd_dir, output=str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    malformed_df = lines_df.where("NOT well_formed").selectExpr(
        "file_path", "line_no", "'1,2'"
    )
    assert malformed_df.count() == 2
    assert_same_rows(quarantine_df, malformed_df)


def test_training_csv_prefix_and_schema_are_configurable(spark, odd_dir):
    options = {"prefix": "data/v5.0/train2/", "schema": "a double, b int"}
    lines_df = preparation.read_training_csv(spark, odd_dir, **options).where(
        "well_formed"
    )
    assert table_to_rows(lines_df.select("file_path", "a", "b")) == [
        ("data/v5.0/train2/d.csv", 1.0, 2)
    ]


def test_training_files_are_discovered_recursively(spark, tmp_path):
    # Synthetic files with deliberately malformed lines.
    (tmp_path / "deep er").mkdir()
    (tmp_path / "a+.csv").write_bytes(b"target,x\r\n0.5,1\r\n\r\n0.25\r7\r\ntarget,x\n")
    (tmp_path / "deep er" / "b.csv").write_text("0,0\n" + "1,word\n" * 300)
    (tmp_path / "c.csv.tmp").write_text("0,0\n0,0")
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 700,
        "spark.sql.files.openCostInBytes": 1,
    }
    with settings(
        spark, {**split_conf, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        rows = table_to_rows(
            scan_training_csv(spark, str(tmp_path), training_schema(["x"])).drop(
                "line_text"
            )
        )
    top_level_rows = [
        ("a+.csv", True, 0.5, 1.0),
        ("a+.csv", False, None, None),
        ("a+.csv", True, None, None),
    ]
    assert_same_rows(rows, top_level_rows + [("deep er/b.csv", True, 1.0, None)] * 300)


def test_csv_is_splittable_unless_a_field_is_multiline(spark, tmp_path):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        for folder, id_prefix in [("plain", "a,"), ("broken", "a\n")]:
            df = create_local_df(
                spark,
                [(f"{id_prefix}{n}", 0.5) for n in range(900)],
                "id string, x double",
            )
            actual = write_panel_csv(df.coalesce(1), str(tmp_path / folder))
            assert_same_rows(actual, df)
            assert (actual.rdd.getNumPartitions() > 1) == (folder == "plain")


def test_reingesting_a_round_overwrites_only_that_round(spark, tmp_path):
    for round_no, key in [(99, "a"), (100, "b"), (99, "c")]:
        live.land_live_round(
            create_local_df(spark, [(key,)], "id string"), str(tmp_path), round_no
        )
    assert table_to_rows(live.scan_live_round(spark, str(tmp_path))) == [("b", 100)]
    assert table_to_rows(live.scan_live_round(spark, str(tmp_path), 99)) == [("c", 99)]


def test_rescoring_a_round_preserves_other_rounds(spark, odd_dir, tmp_path):
    scoring.score_live_round(spark, odd_dir, round_no=98, output=str(tmp_path))
    earlier_round_files = list_data_files(tmp_path)
    first_result = table_to_rows(
        scoring.score_live_round(spark, odd_dir, output=str(tmp_path))
    )
    assert_same_rows(
        scoring.score_live_round(spark, odd_dir, output=str(tmp_path)), first_result
    )
    assert earlier_round_files < list_data_files(tmp_path)
    with pytest.raises(LookupError, match="round 5"):
        scoring.score_live_round(spark, odd_dir, round_no=5)


def test_backfill_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        scored_df = scoring.backfill_round_predictions(
            spark, odd_dir, output=str(tmp_path)
        )
    written_df = live.read_round_predictions(spark, str(tmp_path / "predictions"))
    assert_same_rows(written_df, scored_df.drop("model_name"))


def test_refresh_live_features_keeps_only_latest_round(
    spark, odd_dir, odd_tables, tmp_path
):
    earlier_tables = {"live_downloads": odd_tables["live_downloads"][:3]}
    for data_dir in (made_up.write(tmp_path / "in", earlier_tables), odd_dir):
        scoring.refresh_live_features(spark, data_dir, output=str(tmp_path / "work"))
    assert set(pd.read_parquet(tmp_path / "work")["round_no"]) == {100}
