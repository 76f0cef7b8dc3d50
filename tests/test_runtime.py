"""Tests for scratch storage, package distribution, row limits and the CLI."""

import sys
from pathlib import Path
from zipimport import zipimporter

import pandas as pd
import pytest
from pyspark.sql.functions import udf

from erapanel import cli
from erapanel.runtime import shipping, workspace
from erapanel.runtime.limits import (
    BROADCAST_ROW_LIMIT,
    LimitExceeded,
    collect_bounded,
    collect_if_small,
)
from erapanel.runtime.workspace import materialize, scratch_scope
from tests.support import list_data_files, settings


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.erapanel.sharedFolder")
    with settings(spark, {"spark.erapanel.sharedFolder": tmp_path}):
        before_df = materialize(spark.range(3))
        with scratch_scope():
            scratch_dir = Path(
                materialize(before_df).inputFiles()[0].removeprefix("file://")
            ).parent
            assert list_data_files(scratch_dir)
        after_df = materialize(before_df)
    assert scratch_dir.is_relative_to(tmp_path)
    assert not scratch_dir.exists() and before_df.count() == after_df.count() == 3


def test_materialize_does_not_change_checkpoint_dir(spark):
    original_dir = spark.sparkContext.getCheckpointDir()
    materialize(spark.range(1))
    assert spark.sparkContext.getCheckpointDir() == original_dir


def test_materialize_raises_on_cluster_without_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.erapanel.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        materialize(spark.range(1))


def test_package_is_shipped_to_executors_as_zip_archive(spark, monkeypatch):
    monkeypatch.setattr(shipping, "is_single_machine", lambda _: False)
    monkeypatch.setattr(shipping, "_supplied_applications", set())
    shipping.ship_package(spark)

    @udf("boolean")
    def worker_has_archive() -> bool:
        archives = [
            zipimporter(path)
            for path in sys.path
            if path.endswith("erapanel-sources.zip")
        ]
        return any(archive.is_package("erapanel") for archive in archives)

    assert spark.range(1).select(worker_has_archive()).first()[0]


def test_collect_helpers_enforce_row_limits(spark):
    with pytest.raises(LimitExceeded, match="at most 2 things"):
        collect_bounded(spark.range(3), 2, "things")
    with settings(spark, {BROADCAST_ROW_LIMIT.setting: 2}):
        assert collect_if_small(spark.range(2)).isLocal()
        assert not collect_if_small(spark.range(3)).isLocal()


def test_cli_runs_job_and_writes_result(spark, odd_dir, tmp_path):
    cli.main(["assign_folds", odd_dir, "--k", "2", "--result", str(tmp_path / "folds")])
    assert set(pd.read_parquet(tmp_path / "folds")["fold"]) == {0, 1}
