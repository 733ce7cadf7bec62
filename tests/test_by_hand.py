"""Check reports on small inputs against manually computed results."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from modelyard.plans.jobs.health import (
    approx_job_duration_quantiles,
    job_concurrency_peaks,
    job_failure_streaks,
    job_reliability,
    job_runtime_by_tag,
)
from modelyard.plans.registry.dependencies import (
    eol_change_impact,
    eol_view_publish_order,
)
from modelyard.plans.registry.lookups import lookup_table_check
from modelyard.plans.tracking.experiments import experiment_summary
from modelyard.plans.tracking.metric_curves import (
    approx_active_runs,
    best_step_per_run,
    stalled_runs,
)
from modelyard.plans.tracking.run_analysis import experiment_best_run
from tests.support import assert_same_rows, project_fields, run_record

NANOSECONDS = 1_750_000_000 * 10**9
EXPERIMENTS = [
    {"experiment_id": experiment_id, "name": name, "lifecycle_stage": stage}
    for experiment_id, name, stage in (
        ("1", "busy", "active"),
        ("2", "idle", "active"),
        ("3", "gone", "deleted"),
    )
]


def at(epoch_millis):
    return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_millis)


def run(run_id, experiment_id, status, start_time):
    return {
        "run_id": run_id,
        "experiment_id": experiment_id,
        "info": {"status": status, "start_time": start_time},
    }


def poll(run_id, result_state, start_time, end_time=None, job_id=1, fetched=0):
    timestamps = {
        "start_time": start_time,
        "end_time": end_time,
        "fetched_at": at(fetched),
    }
    return {
        "run_id": run_id,
        "job_id": job_id,
        "state": {"result_state": result_state},
        **timestamps,
    }


def points(*rows):
    return [
        dict(zip(("run_id", "key", "value", "step", "timestamp"), row)) for row in rows
    ]


def test_experiment_summary(spark, workspace):
    runs = [
        run("a", "1", "FINISHED", 9),
        run("b", "1", "failed", 0),
        run("c", "1", "RUNNING", None),
        run("d", "3", "FAILED", 1),
    ]
    workspace.add("experiments", EXPERIMENTS).add("experiment_runs", [*runs, runs[0]])
    assert_same_rows(
        experiment_summary(spark, workspace.data),
        [
            ("1", "busy", 3, 1, 0, 1, at(0), at(9)),
            ("2", "idle", 0, 0, 0, 0, None, None),
        ],
    )


def test_experiment_best_run(spark, workspace):
    runs = [
        run_record(
            "a",
            metrics=[("val_loss", 0.125), ("val_loss", 0.5)],
            params=[("z", "1"), ("b", "2"), ("z", "3")],
        ),
        run_record("b", metrics=[("val_loss", 0.75)]),
        run_record("c", metrics=[("val_loss", -math.inf)]),
        run_record("d", status="RUNNING", metrics=[("val_loss", 0.0)]),
    ]
    workspace.add("experiments", EXPERIMENTS).add("experiment_runs", [*runs, runs[0]])
    assert_same_rows(
        experiment_best_run(spark, workspace.data),
        [("busy", 2, "a", None, 0.5, 0.25, [("b", "2"), ("z", "3")])],
    )


def test_best_step_per_run(spark, workspace):
    val_loss = [
        (0.9, 1),
        (0.4, 3),
        (0.4, 5),
        (0.6, 5),
        (0.7, 8),
        (math.nan, 9),
        (0.1, None),
    ]
    train_loss = [(0.8, 1, 9), (0.5, 2, 7), (0.6, 2, None), (0.2, 4, 9)]
    rows = [
        *(("r", "val_loss", *point) for point in val_loss),
        *(("r", "train_loss", *point) for point in train_loss),
    ]
    workspace.add(
        "metric_points",
        points(*rows, ("s", "val_loss", 1.0, 0), ("t", "train_loss", 1.0, 0)),
    )
    assert_same_rows(
        best_step_per_run(spark, workspace.data),
        [("r", 3, 0.4, 8, 2, 0.5), ("s", 0, 1.0, 0, 0, None)],
    )


def test_stalled_runs(spark, workspace):
    cutoff_millis = 1_751_241_600_000
    start_times = {"edge": 5, "over": cutoff_millis - 1, "never": 0}
    workspace.add(
        "experiment_runs",
        [
            run("done", "1", "FINISHED", 5),
            *(
                run(run_id, "1", "RUNNING", start)
                for run_id, start in start_times.items()
            ),
        ],
    )
    workspace.add(
        "metric_points",
        points(("edge", "", None, None, cutoff_millis), ("never", "k", 1.0, 1, 0)),
    )
    assert_same_rows(
        stalled_runs(spark, workspace.data).drop("experiment_id"),
        [
            ("edge", at(cutoff_millis), 86_400.0, False),
            ("over", at(cutoff_millis - 1), 86_400.001, True),
            ("never", None, None, True),
        ],
    )


def test_active_runs_total_includes_nanosecond_timestamps(spark, workspace):
    workspace.add(
        "metric_points",
        points(
            ("r", "k", 1.0, 0, 5),
            ("s", "k", 1.0, 0, NANOSECONDS),
            ("t", "k", 1.0, 0, None),
        ),
    )
    assert_same_rows(
        approx_active_runs(spark, workspace.data),
        [("all", "all", 2, 2), ("day", "1970-01-01", 1, 1), ("month", "1970-01", 1, 1)],
    )


def test_job_failure_streaks(spark, workspace):
    result_states = [
        "FAILED",
        "CANCELED",
        "TIMEDOUT",
        "SUCCESS",
        "FAILED",
        "SUCCESS",
        "FAILED",
        "FAILED",
    ]
    polls = [
        poll(run_id, state, 10 * run_id, fetched=1)
        for run_id, state in enumerate(result_states, 1)
    ]
    workspace.add(
        "job_runs",
        [
            *polls,
            poll(6, "FAILED", 60),
            poll(9, "SUCCESS", 0),
            poll(10, "FAILED", 90, job_id=2),
        ],
    )
    assert_same_rows(
        job_failure_streaks(spark, workspace.data),
        [(1, 1, 2, at(10), at(30), at(40)), (1, 7, 2, at(70), at(80), None)],
    )


def test_job_concurrency_and_reliability(spark, workspace):
    runs = [
        ("SUCCESS", 1, 3),
        ("FAILED", 3, 9),
        ("SUCCESS", 4, 5),
        ("SUCCESS", 5, 6),
        (None, 4, 4),
        ("CANCELED", 4, 0),
    ]
    workspace.add(
        "job_runs",
        [
            poll(run_id, state, 1000 * start, 1000 * end)
            for run_id, (state, start, end) in enumerate(runs)
        ]
        * 2,
    )
    workspace.add(
        "jobs",
        [
            {"job_id": 1, "settings": {"max_concurrent_runs": 1, "timeout_seconds": 2}},
            {"job_id": 2},
        ],
    )
    assert_same_rows(
        job_concurrency_peaks(spark, workspace.data), [(1, 4, 2, at(4000), 1, True)]
    )
    assert_same_rows(
        job_reliability(spark, workspace.data),
        [(1, 6, 3, 1, 0.75, 2.0, 6.0, 1), (2, 0, 0, 0, None, None, None, 0)],
    )


def test_job_reports_include_runs_with_nanosecond_timestamps(spark, workspace):
    workspace.add(
        "job_runs",
        [
            poll(1, "SUCCESS", 1000, 3000),
            poll(2, "SUCCESS", NANOSECONDS, NANOSECONDS + 5000),
        ],
    )
    workspace.add("jobs", [{"job_id": 1}])
    assert_same_rows(
        job_runtime_by_tag(spark, workspace.data),
        [("", "", "1970-01", 1, 1, 2.0), ("", "", None, 1, 1, 5.0)],
    )
    assert [
        job(spark, workspace.data).first().runs
        for job in (job_concurrency_peaks, approx_job_duration_quantiles)
    ] == [2, 2]


def add_views(workspace, *views):
    workspace.add(
        "projects",
        [
            {"id": project_id, **project_fields("p", "s"), "catalog": "c"}
            for project_id in (1, 2)
        ],
    )
    columns = ("id", "project_id", "name", "sql_definition")
    return workspace.add(
        "eol_definitions",
        [dict(zip(columns, (eol_id, *view))) for eol_id, view in enumerate(views, 1)],
    )


def test_lookup_table_check(spark, workspace):
    statuses = {
        None: "blank",
        " ": "blank",
        "c..v": "malformed",
        "\tC.S.V ": "view",
        "c.s.orphan": "missing",
    }
    statuses["spark_catalog.shop.Observations"] = "table"
    add_views(workspace, (1, "v", "broken"), (9, "orphan", "SELECT 1")).add(
        "observations", []
    ).add("customer_features", [])
    workspace.add("feature_lookups", [{"id": 1, "features": list(statuses)}, {"id": 2}])
    assert_same_rows(
        lookup_table_check(spark, workspace.data),
        [(1, index, *entry) for index, entry in enumerate(statuses.items())],
    )


def test_view_publish_order_and_change_impact(spark, workspace):
    add_views(
        workspace,
        (1, "a", "FROM t"),
        (1, "b", "from c.s.A"),
        (2, "c", "FROM c.s.b JOIN c.s.a"),
        (2, "d", "FROM c.s.d join c.s.c"),
    )
    assert_same_rows(
        eol_view_publish_order(spark, workspace.data).drop("view_name"),
        [(1, 0, 0), (2, 1, 1), (3, 2, 2), (4, 2, None)],
    )
    assert_same_rows(
        eol_change_impact(spark, workspace.data).drop("view_name"),
        [(1, 2, 3, 2, 2), (2, 1, 2, 1, 2), (3, 1, 1, 1, 1), (4, 0, 0, 0, 0)],
    )
