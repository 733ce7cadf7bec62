"""Tests that streaming jobs resume after a restart without losing or duplicating rows."""

from __future__ import annotations

import math
import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from modelyard.entry_points import get_entry_points
from modelyard.expected_sql import expected_sql
from modelyard.functions.times import MINUTE_MILLIS
from modelyard.session import create_sibling_session
from modelyard.sources.folders import TableFolder
from modelyard.streaming.experiments import stream_experiment_summary
from modelyard.streaming.job_runs import stream_job_failure_alerts
from modelyard.streaming.metrics import (
    stream_latest_metrics,
    stream_metric_ingest,
    stream_run_sessions,
)
from modelyard.streaming.moving_averages import stream_metric_moving_average
from modelyard.streaming.observations import stream_feature_lookup
from modelyard.streaming.projects import stream_project_changes
from modelyard.streaming.sinks import POLL_INTERVAL_SETTING, PUBLISH_SECONDS_SETTING
from modelyard.streaming.state import UPSERTS, snapshot_folder
from tests.support import (
    assert_same_rows,
    project_fields,
    request,
    run_duckdb,
    run_record,
    watching_writes,
)

STREAMING_JOBS = [
    job
    for job in get_entry_points().values()
    if job.__module__.startswith("modelyard.streaming")
]

pytestmark = pytest.mark.usefixtures("few_partitions")


@pytest.mark.parametrize(
    "job",
    [
        stream_metric_ingest,
        stream_feature_lookup,
        stream_job_failure_alerts,
        stream_project_changes,
    ],
)
def test_micro_batches_do_not_read_previous_output(spark, odd_dir, tmp_path, job):
    files_read = []
    with watching_writes(lambda df: files_read.extend(df.inputFiles())):
        job(spark, odd_dir, files_per_batch=1, output_dir=str(tmp_path))
    assert TableFolder(spark, str(next(tmp_path.iterdir()))).version > 1
    assert files_read and not [file for file in files_read if tmp_path.name in file]


def test_metric_ingest_deduplicates_late_and_null_timestamp_points(spark, workspace):
    def ingest_and_count(*points):
        workspace.add(
            "metric_points",
            [
                {"run_id": "r", "key": "k", "timestamp": ts, "value": value}
                for ts, value in points
            ],
        )
        return (
            stream_metric_ingest(spark, workspace.data, output_dir=workspace.output)
            .first()
            .stored
        )

    workspace.add("experiment_runs", [run_record("r")])
    assert ingest_and_count((None, math.nan), (1, 0.0), (10**12, 1.0)) == 3
    assert (
        ingest_and_count((None, -math.nan), (1, -0.0), (None, 1.0), (2, 1.0), (2, 1.0))
        == 5
    )


def test_metric_ingest_writes_only_history_and_routing_columns(spark, workspace):
    valid = {"run_id": "r", "key": "k", "value": -0.0}
    invalid = [
        {**valid, "key": None},
        {**valid, "key": ""},
        {**valid, "value": None},
        {**valid, "run_id": "unknown"},
    ]
    workspace.add("experiment_runs", [run_record("r")] * 2).add(
        "metric_points", [valid, *invalid] * 2
    )
    written_columns = set()
    with watching_writes(lambda df: written_columns.update(df.columns)):
        report_df = stream_metric_ingest(
            spark, workspace.data, output_dir=workspace.output
        )
    assert_same_rows(report_df, [("r", 2, 2, 1, None), ("unknown", 0, 1, 0, None)])
    history_df = TableFolder(spark, f"{workspace.output}/ingested_metrics").read(
        "history"
    )
    assert [str(row.value) for row in history_df.collect()] == ["-0.0", "-0.0"]
    assert written_columns == {*history_df.columns, "routed_to"}


def test_large_batch_upserts_only_affected_runs_using_rocksdb_state(spark, workspace):
    def apply_status_updates(run_numbers, status):
        updates = [
            request(len(status) * 1000 + n, "update_run", run_id=f"r{n}", status=status)
            for n in run_numbers
        ]
        workspace.add("write_requests", updates)
        return stream_experiment_summary(
            spark, workspace.data, output_dir=workspace.output
        )

    workspace.add(
        "experiments",
        [{"experiment_id": "1", "name": "e", "lifecycle_stage": "active"}],
    )
    workspace.add(
        "experiment_runs", [run_record(f"r{number}") for number in range(900)]
    )
    assert_same_rows(
        apply_status_updates(range(600), "FAILED"), [("1", 900, 300, 600, 0, 600)]
    )
    files_read = []
    with watching_writes(lambda df: files_read.extend(df.inputFiles())):
        assert_same_rows(
            apply_status_updates(range(500, 700), "RUNNING"),
            [("1", 900, 200, 500, 200, 700)],
        )
    assert not [file for file in files_read if workspace.output in file]
    folder = TableFolder(spark, f"{workspace.output}/experiment_counts")
    assert_same_rows(
        folder.read(UPSERTS).groupBy("version").count(), [(1, 600), (2, 200)]
    )
    assert (
        "RocksDBStateStoreProvider"
        in Path(folder.path, "checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_point_merges_two_sessions(spark, workspace):
    def ingest_and_sessionize(*timestamps_ms):
        workspace.add(
            "metric_points",
            [{"run_id": "r", "key": "loss", "timestamp": ts} for ts in timestamps_ms],
        )
        return stream_run_sessions(
            spark, workspace.data, output_dir=workspace.output
        ).select("first_at", "points")

    start = datetime(1970, 1, 1)
    hour = datetime(1970, 1, 1, 1)
    after_gap = datetime(1970, 1, 1, 1, 30, 0, 1000)
    assert_same_rows(
        ingest_and_sessionize(0, 60 * MINUTE_MILLIS, 90 * MINUTE_MILLIS + 1),
        [(start, 1), (hour, 1), (after_gap, 1)],
    )
    assert_same_rows(
        ingest_and_sessionize(30 * MINUTE_MILLIS), [(start, 3), (after_gap, 1)]
    )


def test_small_batches_write_incremental_upserts_and_one_snapshot(spark, workspace):
    def ingest_and_sessionize(*batches):
        for points in batches:
            workspace.add(
                "metric_points",
                [{"run_id": run, "key": "loss", "timestamp": ts} for run, ts in points],
            )
        return stream_run_sessions(
            spark, workspace.data, files_per_batch=1, output_dir=workspace.output
        )

    ingest_and_sessionize([(f"r{number}", number**3) for number in range(10_000)])
    ingest_and_sessionize(
        *([("r0", number**2 * MINUTE_MILLIS)] for number in range(1, 19))
    )
    assert_same_rows(
        ingest_and_sessionize(),
        run_duckdb(workspace.data, expected_sql(stream_run_sessions)),
    )
    folder = TableFolder(spark, f"{workspace.output}/run_sessions_30_minutes")
    assert (folder.read(UPSERTS).count(), snapshot_folder(folder).version) == (
        10_018,
        2,
    )


def test_stream_with_poll_interval_runs_until_stopped(spark, workspace):
    def wait_for_version(version):
        deadline = time.monotonic() + 60
        while (
            snapshot_folder(
                TableFolder(spark, f"{workspace.output}/latest_metrics")
            ).version
            < version
        ):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    session = create_sibling_session(
        spark,
        {POLL_INTERVAL_SETTING: "200 milliseconds", PUBLISH_SECONDS_SETTING: "0.2"},
    )
    workspace.add(
        "metric_points", [{"run_id": "r", "key": "loss", "value": 1.0, "step": 1}]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_latest_metrics, session, workspace.data, output_dir=workspace.output
        )
        try:
            wait_for_version(1)
            workspace.add(
                "metric_points",
                [{"run_id": "r", "key": "loss", "value": 0.5, "step": 2}],
            )
            wait_for_version(2)
        finally:
            for query in session.streams.active:
                query.stop()
    assert_same_rows(future.result().select("value"), [(0.5,)])


def test_reads_backfilled_file_with_old_modification_time(spark, workspace):
    for key in ("new", "backfilled"):
        workspace.add("metric_points", [{"run_id": "r", "key": key, "value": 1.0}])
        if key == "backfilled":
            os.utime(
                max(Path(workspace.data, "metric_points.parquet").iterdir()), (1e9, 1e9)
            )
        latest_df = stream_latest_metrics(
            spark, workspace.data, output_dir=workspace.output
        )
    assert_same_rows(latest_df.select("key"), [("new",), ("backfilled",)])


def test_project_ids_are_stable_and_deletes_are_permanent(spark, workspace):
    def apply_requests(*requests):
        workspace.add("write_requests", requests)
        return stream_project_changes(
            spark, workspace.data, output_dir=workspace.output
        ).select("id", "name")

    def update(request_id, project_id, name):
        return request(
            request_id, "update_project", project_id=project_id, **project_fields(name)
        )

    workspace.add(
        "projects",
        [{"id": 1, **project_fields("one")}, {"id": 2, **project_fields("two")}],
    )
    create_request = request(50, "create_project", **project_fields("first"))
    assert_same_rows(
        apply_requests(
            create_request,
            update(40, 1, "newest"),
            request(30, "delete_project", project_id=2),
        ),
        [(1, "newest"), (3, "first")],
    )
    late_request = request(10, "create_project", **project_fields("second"))
    assert_same_rows(
        apply_requests(
            create_request,
            late_request,
            update(20, 1, "stale"),
            update(60, 2, "revived"),
            update(70, 3, "guessed"),
        ),
        [(1, "newest"), (3, "first"), (4, "second")],
    )


def test_resuming_existing_tables_without_checkpoint_fails(spark, workspace, tmp_path):
    workspace.add("metric_points", [{"run_id": "r", "key": "loss", "value": 1.0}])
    stream_latest_metrics(spark, workspace.data, output_dir=workspace.output)
    copy_dir = shutil.copytree(
        Path(workspace.output),
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(StreamingQueryException, match="not the one"):
        stream_latest_metrics(spark, workspace.data, output_dir=str(copy_dir))
