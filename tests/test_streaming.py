"""Tests that stream output is unaffected by arrival order, batching, restarts and replays."""

from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from erapanel.runtime.limits import create_local_df
from erapanel.runtime.workspace import new_scratch_path
from erapanel.sources.folder_tables import UpsertTable
from erapanel.sources.model_store import ModelStore
from erapanel.sources.tables import SCHEMAS, Tables
from erapanel.streaming import flows, jobs, jobs_sql, live, running
from tests import brute_force, made_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    settings,
)

SOURCES = {
    "stream_live_predictions": "live_downloads",
    "stream_across_deployments": "live_downloads",
    "stream_round_corrections": "live_downloads",
    "stream_request_scores": "score_requests",
    "stream_era_corr": "experiment_predictions",
    "stream_era_errors": "experiment_predictions",
}


class StreamingJobHarness:
    """Test harness that writes files to a streaming job's source directory and runs the job."""

    def __init__(self, spark, name, tables, base_dir):
        self.spark = spark
        self.job = getattr(jobs, name)
        self.output = base_dir / "out"
        self.data_dir = made_up.write(
            base_dir / "in", {"stored_models": tables["stored_models"]}
        )
        self.arrivals = base_dir / "in" / f"{SOURCES[name]}.parquet"
        self.arrivals.mkdir()

    def run(self, *batches):
        for batch in batches:
            pq.write_table(
                batch, self.arrivals / f"{len(list_data_files(self.arrivals))}.parquet"
            )
        with settings(self.spark, {"spark.sql.shuffle.partitions": 2}):
            return self.job(
                self.spark, self.data_dir, output=str(self.output), files_per_batch=1
            )

    def forget_last_commit(self):
        """Delete the last commit to simulate a crash between writing and committing a batch."""
        commits_dir = self.output / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", SOURCES)
def test_out_of_order_input_and_replay_do_not_change_result(
    spark, odd_tables, tmp_path, name
):
    rows = odd_tables[SOURCES[name]]
    permutation = np.random.default_rng(5).permutation(len(rows))
    first, second, third = (
        rows.take(indices) for indices in np.array_split(permutation, 3)
    )
    harness = StreamingJobHarness(spark, name, odd_tables, tmp_path)
    assert harness.run().isEmpty()
    harness.run(first, second)
    harness.forget_last_commit()
    assert_matches_sql(
        harness.run(third, first), harness.data_dir, getattr(jobs_sql, name.upper())
    )


def test_late_rows_affect_only_their_era_partition(spark, odd_tables, tmp_path):
    rows = odd_tables["experiment_predictions"]
    harness = StreamingJobHarness(spark, "stream_era_corr", odd_tables, tmp_path)
    other_era_rows, late_era_rows = (
        rows.filter(pc.equal(rows["era"], era)) for era in ("0020", "0025")
    )
    harness.run(other_era_rows, late_era_rows[:50])
    # Corrupt the other era's files so that any attempt to read them fails.
    for path in list_data_files(harness.output / "received" / "era=0020"):
        path.write_text("not Parquet")
    files_before = list_data_files(harness.output)
    assert_matches_sql(
        harness.run(late_era_rows[50:]), harness.data_dir, jobs_sql.STREAM_ERA_CORR
    )
    assert {
        path.parents[1].name for path in files_before ^ list_data_files(harness.output)
    } == {"era=0025"}


def test_upsert_keeps_previous_snapshot_readable_and_retains_at_most_two_versions(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), "era string, value int", "era")
    for value in range(4):
        snapshot_df = table.read()
        table.replace(create_local_df(spark, [("0007", value)], table.schema), ["0007"])
        assert_same_rows(table.read(), [("0007", value)])
        assert_same_rows(snapshot_df, [("0007", value - 1)] if value else [])
    assert len(list_data_files(tmp_path)) == 2


def test_running_stream_picks_up_deployed_models_with_different_features(
    spark, odd_tables, tmp_path
):
    data_dir = made_up.write(
        tmp_path, {n: odd_tables[n] for n in ("stored_models", "feature_manifests")}
    )
    (tmp_path / "live_downloads.parquet").mkdir()
    root = str(tmp_path / "out")
    rows = odd_tables["live_downloads"][:9].drop_columns("fetched_at")
    store = ModelStore(spark, root)
    tables = Tables(spark, data_dir, model_store=root)
    flow = flows.append_predictions(
        live.read_downloads(tables), live.make_point_in_time_scorer(tables), root
    )
    query = running.start(spark, flow, f"{root}/checkpoint", "100 milliseconds")
    expected = []
    try:
        for model in [None, *odd_tables["stored_models"].to_pylist()[1::2]]:
            name, predictions = None, [None] * len(rows)
            if model:
                name, predictions = model["model_name"], brute_force.predictions(
                    model, rows.to_pandas()
                )
                store.deploy(
                    store.save(Tables(spark, data_dir).models.named(name), name)
                )
            batch = rows.append_column(
                "fetched_at", pa.array([datetime.now(UTC)] * len(rows))
            )
            spark.createDataFrame(batch).coalesce(1).write.mode("append").parquet(
                tables.path("live_downloads")
            )
            query.processAllAvailable()
            expected += [
                (key, name, value)
                for key, value in zip(rows["id"].to_pylist(), predictions)
            ]
    finally:
        query.stop()
    stored_df = flows.all_predictions_table(spark, root).read()
    assert_same_rows(stored_df.select("id", "model_name", "prediction"), expected)


def test_older_download_does_not_overwrite_newer_download(spark, odd_tables, tmp_path):
    rows = odd_tables["live_downloads"]
    is_latest = pc.equal(rows["fetched_at"], pc.max(rows["fetched_at"]))
    harness = StreamingJobHarness(
        spark, "stream_round_corrections", odd_tables, tmp_path
    )
    harness.run(rows.filter(is_latest))
    result = harness.run(rows.filter(pc.invert(is_latest)))
    assert_matches_sql(result, harness.data_dir, jobs_sql.STREAM_ROUND_CORRECTIONS)


def test_running_stream_processes_new_files_and_cleans_up_scratch(
    cramped, odd_tables, tmp_path
):
    rows = odd_tables["experiment_predictions"]
    root = str(tmp_path / "out")
    harness = StreamingJobHarness(cramped, "stream_era_corr", odd_tables, tmp_path)
    scratch_dir = Path(new_scratch_path(cramped, "probe").removeprefix("file:")).parent
    files_before = list_data_files(scratch_dir)
    stream_df = running.read_parquet_stream(
        cramped, str(harness.arrivals), SCHEMAS["experiment_predictions"]
    )
    flow = flows.maintain_era_corr(stream_df, root)
    query = running.start(cramped, flow, f"{root}/checkpoint", every="100 milliseconds")
    try:
        large_era_df = cramped.createDataFrame(
            rows.filter(pc.equal(rows["era"], "0025"))
        )
        large_era_df.coalesce(1).write.mode("append").parquet(str(harness.arrivals))
        query.processAllAvailable()
    finally:
        query.stop()
    scores = flows.era_corr(cramped, root).read()
    assert_matches_sql(scores, harness.data_dir, jobs_sql.STREAM_ERA_CORR)
    assert list_data_files(scratch_dir) == files_before
