"""Window finalization, timeouts and stream-stream joins across streaming query restarts."""

from __future__ import annotations

import math
import time
from contextlib import nullcontext
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import GroupedData
from pyspark.sql.streaming import StreamingQuery

from modelyard.expected_sql import expected_sql
from modelyard.functions.times import HOUR_MILLIS, parse_millis
from modelyard.sources.folders import TableFolder
from modelyard.sources.tables import literal_table, read_stream
from modelyard.streaming.moving_averages import (
    CLOSED_WINDOWS,
    LATE_POINTS,
    SlidingWindows,
    run_moving_averages,
    stream_metric_moving_average,
    with_late_points,
)
from modelyard.streaming.silence import (
    ALERT_EVENTS,
    alert_events,
    stream_silent_run_alerts,
)
from modelyard.streaming.update_context import stream_run_update_context
from tests.support import (
    assert_same_rows,
    physical_plan,
    request,
    collect_sorted_rows,
    run_duckdb,
    run_record,
    stopping_at_commit,
    watching_writes,
)

START_TIME = datetime(2025, 7, 1)


def point(hours, run_id="r", millis=0, value=1.0, step=None):
    timestamp = (
        parse_millis(START_TIME.isoformat()) + round(hours * HOUR_MILLIS) + millis
    )
    return {
        "run_id": run_id,
        "key": "loss",
        "value": value,
        "step": step,
        "timestamp": timestamp,
    }


def at(hours):
    return START_TIME + timedelta(hours=hours)


def test_windows_close_once_with_bounded_state_and_late_points_retained(
    spark, workspace, few_partitions
):
    def process_batches(*batches):
        for points in batches:
            workspace.add("metric_points", points)
        windows = SlidingWindows(HOUR_MILLIS, HOUR_MILLIS // 4, 2 * HOUR_MILLIS)
        stream = read_stream(spark, workspace.data, "metric_points", files_per_batch=1)
        return run_moving_averages(
            stream, TableFolder(spark, workspace.output), windows
        )

    def make_quarter_hour_points(first_hour):
        return [
            point(first_hour + quarter / 4, value=float(quarter))
            for quarter in range(1, 41)
        ]

    assert process_batches(make_quarter_hour_points(0)).count() == 12
    initially_closed = collect_sorted_rows(
        TableFolder(spark, workspace.output).read(CLOSED_WINDOWS)
    )
    assert max(window[2] for window in initially_closed) == at(7)

    # Windows ending by 8:00 are closed. Those ending by 18:00 close with the second batch but still include its points.
    open_windows = process_batches(
        [point(7.3), point(8), point(1, "new"), *make_quarter_hour_points(10)],
        [point(12.1, "new")],
    )
    folder = TableFolder(spark, workspace.output)
    closed_windows = folder.read(CLOSED_WINDOWS)
    late_points = folder.read(LATE_POINTS)
    assert open_windows.count() == 12
    assert (
        set(initially_closed) <= set(collect_sorted_rows(closed_windows))
        and closed_windows.count() == len(initially_closed) + 40 + 4
    )
    expected_missed = [
        ("r", [at(6.5), at(6.75), at(7)]),
        ("new", [at(0.25), at(0.5), at(0.75), at(1)]),
    ]
    assert_same_rows(late_points.select("run_id", "missed_windows"), expected_missed)
    reconciled = with_late_points(closed_windows.unionByName(open_windows), late_points)
    expected = run_duckdb(workspace.data, expected_sql(stream_metric_moving_average))
    assert_same_rows(
        reconciled.drop("late_points"), expected.drop_columns("late_points")
    )
    assert reconciled.where("late_points = 1").count() == 7


def test_on_time_points_are_read_once(spark, workspace, few_partitions):
    def run_and_count_input_rows(*points):
        workspace.add("metric_points", points)
        with mock.patch.object(
            StreamingQuery, "stop", autospec=True, side_effect=StreamingQuery.stop
        ) as mock_stop:
            stream_metric_moving_average(
                spark, workspace.data, output_dir=workspace.output
            )
        return sum(
            batch.numInputRows for batch in mock_stop.call_args.args[0].recentProgress
        )

    assert run_and_count_input_rows(*map(point, range(10))) == 10
    assert run_and_count_input_rows(*map(point, range(10, 30))) == 20


def test_windows_that_close_after_the_last_file_are_written_once(
    spark, workspace, few_partitions
):
    workspace.add("metric_points", map(point, range(10)))
    reread_counts = []
    with watching_writes(
        lambda df: reread_counts.append(df.count() if df.inputFiles() else 0)
    ):
        stream_metric_moving_average(spark, workspace.data, output_dir=workspace.output)
    folder = TableFolder(spark, f"{workspace.output}/moving_averages_60_15_120_minutes")
    assert folder.read(CLOSED_WINDOWS).count() == 28
    assert reread_counts and not any(reread_counts)


def test_windows_are_not_shuffled_without_late_points(spark, workspace, few_partitions):
    edge_cases = [
        point(1, None),
        {**point(1), "key": None},
        point(1, value=-0.0),
        point(1, value=None),
        point(9),
        point(9),
    ]
    result = stream_metric_moving_average(
        spark, workspace.add("metric_points", edge_cases).data
    )
    assert "Exchange" not in physical_plan(result)
    assert_same_rows(
        result, run_duckdb(workspace.data, expected_sql(stream_metric_moving_average))
    )


@pytest.mark.parametrize(
    "stop_at", [None, 1, 2], ids=["whole", "stopped_reading", "stopped_closing"]
)
def test_late_points_are_detected_after_complete_or_interrupted_run(
    spark, workspace, few_partitions, stop_at
):
    def process_points(*points):
        workspace.add("metric_points", points)
        return stream_metric_moving_average(
            spark, workspace.data, output_dir=workspace.output
        )

    edge_cases = [
        point(1, None),
        {**point(1), "key": None},
        {**point(1), "key": ""},
        point(1),
        point(1),
    ]
    invalid_points = [
        point(1, value=None),
        point(99, value=math.nan),
        {**point(1), "timestamp": None},
    ]
    process_points(*edge_cases, *invalid_points, point(5))
    with stopping_at_commit(stop_at) if stop_at else nullcontext():
        process_points(point(1), point(6), point(10))
    result = process_points(
        *edge_cases,
        *invalid_points,
        point(2, "new"),
        point(6),
        point(8, millis=-1),
        point(8),
    )
    expected = run_duckdb(workspace.data, expected_sql(stream_metric_moving_average))
    assert_same_rows(result.drop("late_points"), expected.drop_columns("late_points"))
    # If the run was interrupted while reading, windows ending from 3:00 to 8:00 are still open for the last file.
    assert sum(row.late_points for row in result.collect()) == (
        28 if stop_at == 1 else 33
    )


def test_silent_run_alert_is_raised_once_then_corrected_and_cleared(
    spark, workspace, few_partitions
):
    def process_points(*points):
        workspace.add("metric_points", points)
        alerts = stream_silent_run_alerts(
            spark, workspace.data, output_dir=workspace.output
        )
        return alerts.select("run_id", "due_at", "last_step")

    active_runs = [
        run_record(run_id, status="RUNNING")
        for run_id in ("r", "r", "backfilled", "mute")
    ]
    workspace.add("experiment_runs", [*active_runs, run_record("done")])
    assert_same_rows(
        process_points(point(0), point(0, "done"), point(24, "unknown")), []
    )
    assert_same_rows(
        process_points(point(24, "unknown", millis=1)), [("r", at(24), None)]
    )
    late_points = (
        point(0),
        point(-5, step=2**63 - 1),
        point(-9, "backfilled"),
        point(-9, "backfilled", step=-1),
    )
    assert_same_rows(
        process_points(*late_points),
        [("r", at(24), 2**63 - 1), ("backfilled", at(15), -1)],
    )
    assert_same_rows(
        process_points(point(20), *late_points), [("backfilled", at(15), -1)]
    )
    events = TableFolder(spark, f"{workspace.output}/silent_runs_24_hours").read(
        ALERT_EVENTS
    )
    expected = [
        ("r", 1, "raised"),
        ("r", 2, "corrected"),
        ("r", 3, "cleared"),
        ("backfilled", 1, "raised"),
    ]
    assert_same_rows(events.select("run_id", "revision", "event"), expected)


def test_stateful_alert_input_is_pruned_and_has_no_timestamp_columns(spark, workspace):
    points = read_stream(
        spark, workspace.add("metric_points", []).data, "metric_points"
    )
    original_apply = GroupedData.applyInPandasWithState
    with mock.patch.object(
        GroupedData, "applyInPandasWithState", autospec=True, side_effect=original_apply
    ) as mock_apply:
        alert_events(
            points,
            literal_table(spark, [], "run_id STRING, experiment_id STRING"),
            HOUR_MILLIS,
        )
    input_types = [dtype for _, dtype in mock_apply.call_args.args[0]._df.dtypes]
    assert len(input_types) == 5 and "timestamp" not in input_types


def test_alerts_preserve_step_precision_with_nulls_and_duplicates(
    spark, workspace, few_partitions
):
    steps_by_run = {
        "none": [None, None],
        "lowest": [None, -(2**63)],
        "huge": [2**63 - 2, None],
        "zero": [0, 0],
        None: [1, 2],
    }
    runs = [run_record(run_id, status="RUNNING") for run_id in steps_by_run]
    workspace.add(
        "experiment_runs", [*runs, *runs, run_record("loose", None, "RUNNING")]
    )
    for batch in range(2):
        workspace.add(
            "metric_points",
            [
                point(0, run_id, step=steps[batch])
                for run_id, steps in steps_by_run.items()
            ],
        )
    zero_timestamp_point = {**point(0, "none", step=7), "timestamp": 0}
    workspace.add(
        "metric_points", [point(0, "loose"), point(25, "unknown"), zero_timestamp_point]
    )
    alerts = stream_silent_run_alerts(spark, workspace.data).select(
        "run_id", "experiment_id", "last_step"
    )
    expected_with_experiment = [
        ("none", "1", None),
        ("lowest", "1", -(2**63)),
        ("huge", "1", 2**63 - 2),
        ("zero", "1", 0),
    ]
    assert_same_rows(alerts, [*expected_with_experiment, ("loose", None, None)])


def test_updates_join_points_regardless_of_arrival_order(
    spark, workspace, few_partitions
):
    def process_batch(requests, points):
        workspace.add("write_requests", requests).add("metric_points", points)
        context = stream_run_update_context(
            spark, workspace.data, output_dir=workspace.output
        )
        return context.select(
            "request_id", "points", "broken_points", "last_step", "last_logged_at"
        )

    first_update = request(1, "update_run", run_id="r")
    null_run_update = request(2, "update_run")
    unmatched_points = [
        point(-72, millis=-1),
        point(1, millis=1),
        point(0, "other"),
        {**point(0), "timestamp": 2**63 - 1},
    ]
    assert_same_rows(
        process_batch([first_update, null_run_update], unmatched_points),
        [(1, 0, 0, None, None), (2, 0, 0, None, None)],
    )
    later_update = {
        **request(3, "update_run", run_id="r"),
        "requested_at": START_TIME + timedelta(microseconds=1),
    }
    requests = [first_update, later_update, request(4, "update_run", run_id="other")]
    result = process_batch(
        requests, [point(-72, step=9), *[point(1, value=math.nan, step=2)] * 2]
    )
    assert_same_rows(
        result,
        [
            (1, 3, 2, 9, at(1)),
            (2, 0, 0, None, None),
            (3, 2, 2, 2, at(1)),
            (4, 1, 0, None, at(0)),
        ],
    )


def test_hot_run_matches_are_counted_without_materializing_pairs(
    spark, workspace, few_partitions
):
    num_rows, started_at = 60_000, time.monotonic()
    updates = (
        {
            **request(request_id, "update_run", run_id="r"),
            "requested_at": at(72) + timedelta(milliseconds=request_id),
        }
        for request_id in range(num_rows)
    )
    workspace.add("write_requests", updates).add(
        "metric_points", (point(0, millis=n, step=-n) for n in range(num_rows))
    )
    context = stream_run_update_context(spark, workspace.data)
    assert_same_rows(
        context.select("request_id", "points", "last_step"),
        [(n, num_rows - n, -n) for n in range(num_rows)],
    )
    assert time.monotonic() - started_at < 240
