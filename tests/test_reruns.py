"""Tests that write jobs neither lose nor reapply changes after an interruption, a rerun or a new batch."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from modelyard.errors import InvalidInput
from modelyard.expected_sql import expected_sql
from modelyard.plans.registry.lookup_changes import (
    lookup_changes_merge,
    lookup_requests_replay,
    lookup_tables_edit,
)
from modelyard.plans.registry.projects import project_changes_merge, projects_list
from modelyard.plans.registry.sync import registry_sync
from modelyard.plans.registry.tables import registry_init
from modelyard.plans.requests import registry_request_validation
from modelyard.plans.tracking.experiments import experiment_changes_merge
from modelyard.plans.tracking.metric_log import metric_log_append, run_metrics_upsert
from modelyard.plans.tracking.run_changes import param_log_merge, run_changes_merge
from modelyard.plans.tracking.sync import tracking_sync
from modelyard.plans.workspace import workspace_refresh
from modelyard.sources.folders import TableFolder
from tests.support import (
    Workspace,
    assert_same_rows,
    project_fields,
    request,
    run_duckdb,
    run_record,
)


@pytest.mark.parametrize(
    "job, table",
    [
        (project_changes_merge, "projects"),
        (lookup_changes_merge, "feature_lookups"),
        (lookup_tables_edit, "feature_lookups"),
        (lookup_requests_replay, "feature_lookups"),
        (experiment_changes_merge, "experiments"),
        (run_changes_merge, "experiment_runs"),
    ],
)
def test_incremental_merges_match_single_full_merge(spark, workspace, job, table):
    def make_source_record(n):
        experiment = {"experiment_id": str(n), "lifecycle_stage": "active"}
        registry_fields = {
            "id": n,
            "project_id": 1,
            "sql_definition": "stored",
            "features": ["x.y.z"],
        }
        return {
            **run_record(f"n{n}"),
            **project_fields(f"n{n}"),
            **experiment,
            **registry_fields,
        }

    def make_requests(first_id, n, *actions):
        fields = {
            "project_id": n,
            "lookup_id": n,
            "run_id": f"n{n}",
            "experiment_name": f"n{n}",
            "status": "KILLED",
        }
        fields |= {
            **project_fields(f"n{n}", "changed"),
            "table_name": "t",
            "sql_definition": "changed",
        }
        overrides = {
            "save_eol": {"project_id": 1, "old_name": f"n{n}"},
            "delete_eol": {"project_id": 1},
        }
        return [
            request(i, action, **fields | overrides.get(action, {}))
            for i, action in enumerate(actions, first_id)
        ]

    updates = "update_project", "save_eol", "update_lookup", "add_table", "update_run"
    deletes = "delete_project", "delete_eol", "delete_lookup", "delete_experiment"
    create_requests = make_requests(
        80, 9, "create_project", "create_lookup", "create_experiment"
    )
    workspace.add("experiments", []).add(table, map(make_source_record, (1, 2)))
    workspace.add(
        "write_requests",
        [
            *make_requests(10, 1, *deletes),
            *make_requests(20, 3, *updates),
            *make_requests(30, 5, *deletes),
        ],
    )
    job(spark, workspace.data, output_dir=workspace.output)
    workspace.add(table, map(make_source_record, (3, 4, 5))).add(
        "write_requests", [*make_requests(40, 4, *updates), *create_requests]
    )
    merged_df = job(spark, workspace.data, output_dir=workspace.output)
    assert_same_rows(merged_df, run_duckdb(workspace.data, expected_sql(job)))


def test_generated_id_is_reassigned_on_collision_with_source_id(spark, workspace):
    def add_experiment_and_merge(experiment_id, name):
        workspace.add(
            "experiments",
            [
                {
                    "experiment_id": experiment_id,
                    "name": name,
                    "lifecycle_stage": "active",
                }
            ],
        )
        merged_df = experiment_changes_merge(
            spark, workspace.data, output_dir=workspace.output
        )
        return merged_df.select("name", "experiment_id")

    workspace.add(
        "write_requests", [request(1, "create_experiment", experiment_name="created")]
    )
    assert_same_rows(
        add_experiment_and_merge("1", "first"), [("first", "1"), ("created", "2")]
    )
    assert_same_rows(
        add_experiment_and_merge("2", "second"),
        [("first", "1"), ("second", "2"), ("created", "3")],
    )


def test_deleted_project_ids_are_not_reused(spark, workspace):
    workspace.add(
        "projects",
        [{"id": 1, **project_fields("kept")}, {"id": 5, **project_fields("doomed")}],
    )

    def apply(*requests):
        workspace.add("write_requests", requests)
        project_changes_merge(spark, workspace.data, output_dir=workspace.data)
        return projects_list(spark, workspace.data).select("id", "name")

    assert_same_rows(apply(request(10, "delete_project", project_id=5)), [(1, "kept")])
    assert_same_rows(
        apply(request(20, "create_project", **project_fields("O'Brien"))),
        [(1, "kept"), (6, "O'Brien")],
    )
    apply(request(30, "delete_project", project_id=6))
    assert_same_rows(
        apply(request(15, "create_project", **project_fields("late"))),
        [(1, "kept"), (7, "late")],
    )


def test_conflict_counts_accumulate_across_batches(spark, workspace):
    workspace.add("experiment_runs", [run_record("r", params=[("stored", None)])])
    batches = [
        [(1, "stored", None), (2, "stored", "x"), (3, "new", "1")],
        [(2, "stored", "x"), (4, "new", "2"), (5, "stored", "y")],
    ]
    for batch in batches:
        requests = [
            request(n, "log_param", run_id="r", param_key=key, param_value=value)
            for n, key, value in batch
        ]
        merged_df = param_log_merge(
            spark,
            workspace.add("write_requests", requests).data,
            output_dir=workspace.output,
        )
    assert_same_rows(
        merged_df, [("r", "stored", None, None, 2), ("r", "new", "1", 3, 1)]
    )


def test_late_arriving_point_does_not_overwrite_latest_metric(
    spark, workspace, tmp_path
):
    for step in (9, 3):
        batch = Workspace(tmp_path / f"batch{step}")
        batch.add("experiment_runs", [run_record("r", metrics=[("loss", 1.0)])])
        batch.add(
            "metric_points",
            [{"run_id": "r", "key": "loss", "value": step / 10, "step": step}],
        )
        merged_df = run_metrics_upsert(spark, batch.data, output_dir=workspace.output)
        history_df = metric_log_append(spark, batch.data, output_dir=workspace.output)
    assert_same_rows(merged_df, [("r", "loss", 0.9, 9, "updated")])
    assert_same_rows(
        history_df.select("stored", "first_step", "last_step"), [(2, 3, 9)]
    )


def test_only_new_files_are_appended_to_the_history(spark, workspace):
    workspace.add("experiment_runs", [run_record("r")])
    for file_count in (1, 2):
        workspace.add("metric_points", [{"run_id": "r", "key": "loss", "value": 1.0}])
        assert (
            metric_log_append(spark, workspace.data, output_dir=workspace.output)
            .first()
            .stored
            == file_count
        )


def test_append_skips_touched_file_and_rejects_modified_file(spark, workspace):
    def append_and_count():
        return (
            metric_log_append(spark, workspace.data, output_dir=workspace.output)
            .first()
            .stored
        )

    workspace.add("experiment_runs", [run_record("r")]).add(
        "metric_points", [{"run_id": "r", "key": "k", "value": 1.0}]
    )
    (file,) = Path(workspace.data, "metric_points.parquet").iterdir()
    assert append_and_count() == 1
    file.write_bytes(file.read_bytes())
    assert append_and_count() == 1
    file.write_bytes(file.read_bytes() * 2)
    with pytest.raises(InvalidInput, match="has changed"):
        append_and_count()


def test_append_rejects_modified_file_of_same_size(spark, workspace):
    workspace.add("experiment_runs", [run_record("r")])
    file = Path(workspace.data, "metric_points.json", "first upload.json")
    file.parent.mkdir()

    def append_with_field(field):
        file.write_text(
            json.dumps({"run_id": "r", "key": "k", "value": 1.0, field: 5}).ljust(80)
        )
        return (
            metric_log_append(spark, workspace.data, output_dir=workspace.output)
            .first()
            .stored
        )

    assert append_with_field("step") == 1
    with pytest.raises(InvalidInput, match="has changed"):
        append_with_field("timestamp")
    assert append_with_field("step") == 1


def test_incremental_merges_with_late_arriving_runs_match_full_merge(spark, workspace):
    def log_param_and_metric(request_id, run_id, key):
        workspace.add(
            "write_requests",
            [
                request(
                    request_id,
                    "log_param",
                    run_id=run_id,
                    param_key=key,
                    param_value="logged",
                )
            ],
        )
        workspace.add("metric_points", [{"run_id": run_id, "key": key, "value": 2.0}])

    def add_run_and_merge(run_id):
        run_data = {
            "params": [("p", "stored"), ("o", "x")],
            "metrics": [("p", 1.0), ("o", 1.0)],
        }
        workspace.add("experiment_runs", [run_record(run_id, **run_data)])
        return [
            job(spark, workspace.data, output_dir=workspace.output)
            for job in (param_log_merge, run_metrics_upsert)
        ]

    log_param_and_metric(1, "first", "new")
    log_param_and_metric(2, "second", "o")
    add_run_and_merge("first")
    log_param_and_metric(3, "second", "p")
    add_run_and_merge("second")
    for job, result_df in zip(
        (param_log_merge, run_metrics_upsert), add_run_and_merge("without requests")
    ):
        assert_same_rows(result_df, run_duckdb(workspace.data, expected_sql(job)))


def test_tracking_requests_apply_in_order_within_and_across_batches(spark, workspace):
    def sync_requests(*requests):
        synced_df = tracking_sync(
            spark,
            workspace.add("write_requests", requests).data,
            output_dir=workspace.output,
        )
        return [row.outcome for row in synced_df.orderBy("request_id").collect()]

    workspace.add(
        "experiments",
        [{"experiment_id": "7", "name": "old", "lifecycle_stage": "active"}],
    )
    workspace.add(
        "experiment_runs", [run_record("stored", "7", params=[("p", "1")])] * 2
    )
    first_outcomes = sync_requests(
        request(1, "log_param", run_id="r", param_key="p", param_value="early"),
        request(2, "create_experiment", experiment_name="new"),
        request(3, "create_run", experiment_name="new", run_id="r", tags=[("t", "v")]),
        request(4, "delete_experiment", experiment_name="new"),
        request(5, "log_param", run_id="r", param_key="p", param_value="2"),
    )
    assert first_outcomes == ["not_found", "applied", "applied", "applied", "applied"]
    assert sync_requests(
        request(6, "create_run", experiment_name="new", run_id="s"),
        request(7, "log_param", run_id="r", param_key="p", param_value="3"),
        request(8, "update_run", run_id="r", status="FAILED"),
        request(9, "create_experiment", experiment_name=""),
    ) == [*first_outcomes, "not_found", "exists", "applied", "incomplete"]

    folder = TableFolder(spark, f"{workspace.output}/tracking")
    assert_same_rows(
        folder.read("experiments").drop("artifact_location"),
        [("old", "7", "active"), ("new", "8", "deleted")],
    )
    runs_df = folder.read("experiment_runs").select(
        "run_id", "experiment_id", "info.status", "data.tags"
    )
    assert_same_rows(
        runs_df, [("stored", "7", "FINISHED", None), ("r", "8", "FAILED", [("t", "v")])]
    )
    assert_same_rows(
        folder.read("run_params"), [("stored", "p", "1", None), ("r", "p", "2", 5)]
    )
    assert_same_rows(folder.read("quarantine").select("request_id"), zip([1, 6, 7, 9]))


def test_quarantined_rows_keep_their_content_and_reason(spark, workspace):
    points = [
        ("r", "loss", 0.0),
        ("gone", "loss", 1.0),
        ("r", "", 2.0),
        ("r", "loss", None),
    ]
    workspace.add("experiment_runs", [run_record("r")] * 2)
    workspace.add(
        "metric_points",
        [dict(zip(("run_id", "key", "value"), point)) for point in points],
    )
    workspace.add(
        "write_requests",
        [
            request(1, "delete_eol", project_id=1, name=""),
            request(2, "delete_project", project_id=4),
        ],
    )
    metric_log_append(spark, workspace.data, output_dir=workspace.output)
    registry_request_validation(spark, workspace.data, output_dir=workspace.output)

    metrics_folder, requests_folder = (
        TableFolder(spark, f"{workspace.output}/{name}")
        for name in ("metric_history", "checked_requests")
    )
    assert_same_rows(
        metrics_folder.read("history").select("run_id", "key", "value"), points[:1]
    )
    assert_same_rows(
        metrics_folder.read("quarantine").select("value", "reason"),
        [(1.0, "unknown_run"), (2.0, "empty_key"), (None, "null_value")],
    )
    assert_same_rows(
        requests_folder.read("accepted").select("request_id", "project_id"), [(2, 4)]
    )
    assert_same_rows(
        requests_folder.read("quarantine").select(
            "request_id", "project_id", "lacking"
        ),
        [(1, 1, "name")],
    )


def test_failing_source_does_not_block_other_refreshes(spark, workspace):
    workspace.add(
        "experiments",
        [{"experiment_id": "1", "name": "e", "lifecycle_stage": "active"}],
    )
    workspace.add(
        "experiment_runs", [run_record("r"), run_record("r"), run_record("s", "2")]
    )
    workspace.add("jobs", [{"job_id": 1}])
    assert_same_rows(
        workspace_refresh(spark, workspace.data),
        [("runs", 1, 1, 1), ("models", None, None, None), ("jobs", 1, 0, 0)],
    )
    assert_same_rows(
        workspace_refresh(spark, workspace.data, entities=["jobs"]), [("jobs", 1, 0, 0)]
    )


@pytest.fixture
def registry_config(tmp_path):
    def write_config(catalog, schema):
        config_path = tmp_path / "registry.json"
        config_path.write_text(
            json.dumps(
                {
                    "database": {
                        "catalog": catalog,
                        "schema": schema,
                        "location": str(tmp_path / schema),
                    }
                }
            )
        )
        return str(config_path)

    return write_config


def test_registry_rejects_nulls_and_loads_idempotently(
    spark, workspace, registry_config, tmp_path
):
    config_path = registry_config("spark_catalog", "lifecycle")
    workspace.add(
        "projects",
        [{"id": 1, **project_fields("a")}, {"id": 2, **project_fields(None)}],
    )
    workspace.add("eol_definitions", []).add(
        "feature_lookups", [{"id": 1, "project_id": 1, "name": ""}]
    )
    registry_init(spark, workspace.data, config_file=config_path)
    registry_init(
        spark,
        workspace.add("projects", [{"id": 3, **project_fields("c")}]).data,
        config_file=config_path,
    )
    assert_same_rows(
        spark.table("lifecycle.project").select("id", "name"), [(1, "a"), (3, "c")]
    )
    assert_same_rows(spark.table("lifecycle.feature_lookups"), [(1, 1, None, "", None)])
    assert_same_rows(
        TableFolder(spark, str(tmp_path / "lifecycle/projects"))
        .read("refused")
        .select("id"),
        [(2,)],
    )

    changes = [
        request(1, "delete_project", project_id=3),
        request(2, "create_project", **project_fields("d")),
    ]
    totals_df = registry_sync(
        spark, workspace.add("write_requests", changes).data, config_file=config_path
    )
    assert_same_rows(
        totals_df,
        [
            ("project", 2, 1, 2),
            ("eol_definition", 0, 0, 0),
            ("feature_lookups", 1, 0, 0),
        ],
    )
    registry_init(spark, workspace.data, config_file=config_path)
    assert_same_rows(
        spark.table("lifecycle.project").select("id", "name"), [(1, "a"), (4, "d")]
    )
    assert_same_rows(spark.table("lifecycle.feature_lookups"), [(1, 1, None, "", None)])


def test_registry_init_stops_at_first_failing_statement(
    spark, sample_dir, registry_config, tmp_path
):
    with pytest.raises(AnalysisException):
        registry_init(
            spark, sample_dir, config_file=registry_config("no_such_catalog", "never")
        )
    assert not (tmp_path / "never").exists()
