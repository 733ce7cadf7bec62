"""Tests for the output tables and non-default options of tracking jobs."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.expected_sql import expected_sql
from modelyard.functions.model_columns import STANDARD_COLUMNS
from modelyard.operators.wide import columns_with_prefix, unpivot_by_prefix
from modelyard.plans.defaults import EXPERIMENT
from modelyard.plans.jobs.settings import job_details, jobs_filter
from modelyard.plans.registry.repositories import project_notebooks
from modelyard.plans.tracking.experiment_tables import (
    experiment_tables_refresh,
    open_experiment_table,
)
from modelyard.plans.tracking.flat_tables import models_flatten, runs_flatten
from modelyard.plans.tracking.run_analysis import metrics_plot_data
from modelyard.plans.tracking.searches import models_filter, runs_filter, runs_top_k
from modelyard.plans.tracking.wide_models import models_refresh
from modelyard.plans.tracking.wide_runs import (
    RUN_COLUMNS,
    unpivot_run_metrics,
    runs_refresh,
    runs_wide,
    get_stored_wide_table,
)
from modelyard.sources.folders import TableFolder
from tests.support import (
    assert_same_rows,
    project_fields,
    run_duckdb,
    run_record,
    stopping_at_commit,
)


def test_stored_wide_run_table_matches_returned_cells(spark, odd_dir, tmp_path):
    cells = runs_refresh(spark, odd_dir, output_dir=str(tmp_path))
    wide = get_stored_wide_table(spark, str(tmp_path), "runs", EXPERIMENT).read()
    assert wide.columns == [
        *RUN_COLUMNS,
        *columns_with_prefix(wide, "metric_"),
        *columns_with_prefix(wide, "param_"),
    ]
    assert {
        "metric_rmse",
        "metric_RMSE",
        "metric_a.b `c`",
        "metric_",
        "param_Max_Depth",
    } <= set(wide.columns)
    assert_same_rows(wide.select(*RUN_COLUMNS), cells.select(*RUN_COLUMNS).distinct())
    for prefix, data_type in (("metric", "double"), ("param", "string")):
        unpivoted_df = unpivot_by_prefix(wide, ["run_id"], f"{prefix}_", data_type)
        assert_same_rows(
            unpivoted_df.select(
                "run_id", F.concat(F.lit(f"{prefix}_"), "key"), "value"
            ),
            cells.select("run_id", "column_name", f"{prefix}_value").filter(
                f"{prefix}_value IS NOT NULL"
            ),
        )
    metrics_df = unpivot_run_metrics(wide)
    assert_same_rows(
        metrics_df,
        metrics_plot_data(spark, odd_dir)
        .filter("experiment_id = '0'")
        .select(*metrics_df.columns),
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


@pytest.mark.parametrize("experiment", ["/gone", "/teams/basket/ranker"])
def test_deleted_or_unknown_experiment_has_empty_wide_tables(
    spark, odd_dir, tmp_path, experiment
):
    assert runs_refresh(
        spark, odd_dir, experiment=experiment, output_dir=str(tmp_path)
    ).isEmpty()
    assert models_refresh(spark, odd_dir, experiment=experiment).isEmpty()
    assert unpivot_run_metrics(
        get_stored_wide_table(spark, str(tmp_path), "runs", experiment).read()
    ).isEmpty()


def test_models_refresh_orders_columns_and_reports_name_collisions(spark, workspace):
    pairs = [
        (None, "train_rmse"),
        ("train", "rmse"),
        ("", "description"),
        (None, "param_depth"),
        ("", "auc"),
        ("Val", "x"),
    ]
    metrics = [
        {"dataset_name": dataset, "key": key, "value": float(n)}
        for n, (dataset, key) in enumerate(pairs)
    ]
    info = {"description": "text", "metrics": metrics, "parameters": [("depth", "3")]}
    workspace.add(
        "logged_models", [{"model_id": "m", "experiment_id": "1", "info": info}]
    )
    workspace.add(
        "experiments",
        [{"experiment_id": "1", "name": "e", "lifecycle_stage": "active"}],
    )
    models_refresh(spark, workspace.data, experiment="e", output_dir=workspace.output)

    table = get_stored_wide_table(spark, workspace.output, "models", "e")
    wide = table.read()
    assert wide.columns == [
        *STANDARD_COLUMNS,
        "Val_x",
        "train_rmse",
        "auc",
        "param_depth",
    ]
    assert tuple(wide.first())[-5:] == ("text", 5.0, 1.0, 4.0, "3")
    assert_same_rows(
        table.folder.read("clashes").select("key"),
        [("train_rmse",), ("description",), ("param_depth",)],
    )


@pytest.mark.parametrize(
    "job, folder, source, lists",
    [
        (
            runs_flatten,
            "run_tables",
            "experiment_runs",
            {name: f"data.{name}" for name in ("metrics", "params", "tags")},
        ),
        (
            models_flatten,
            "model_tables",
            "logged_models",
            {"metrics": "info.metrics", "params": "info.parameters"},
        ),
    ],
)
def test_flattened_tables_contain_every_array_element_with_position(
    spark, odd_dir, tmp_path, job, folder, source, lists
):
    id_column = job(spark, odd_dir, output_dir=str(tmp_path)).columns[0]
    for table, array_column in lists.items():
        fields = "e.key, e.value" + (
            ", nullif(e.dataset_name, '')" if array_column == "info.metrics" else ""
        )
        query = f"""
            SELECT DISTINCT {id_column}, place - 1, {fields}
            FROM (SELECT *, generate_subscripts({array_column}, 1) AS place, unnest({array_column}) AS e FROM {source})"""
        assert_same_rows(
            TableFolder(spark, f"{tmp_path}/{folder}").read(table),
            run_duckdb(odd_dir, query),
        )


@pytest.fixture
def four_runs(spark, workspace):
    runs = [
        run_record(
            "a",
            metrics=[("top.1", 0.9)],
            params=[("top.1", "x")],
            tags=[("user", "Ann")],
        ),
        run_record(
            "b", metrics=[("top.1", 0.9), ("top.1", math.nan)], tags=[("user", "bob")]
        ),
        run_record("c", status="FAILED", metrics=[("top.1", math.inf), ("TOP.1", 0.1)]),
        run_record("d"),
    ]
    workspace.add(
        "experiments",
        [{"experiment_id": "1", "name": "e", "lifecycle_stage": "active"}],
    )
    return workspace.add("experiment_runs", runs * 2).data


@pytest.mark.parametrize(
    "filters, run_ids",
    [
        ([], "abcd"),
        ([("metrics.top.1", ">", 0.5)], "ac"),
        ([("metrics.top.1", "is missing", True)], "bd"),
        ([("metrics.top.1", ">=", 0.9), ("params.top.1", "=", "x")], "a"),
        ([("tags.user", "contains", "AN")], "a"),
        ([("tags.user", "not contains", "an"), ("status", "!=", "FAILED")], "bd"),
        ([("run_id", "in", ["d", "z"])], "d"),
    ],
)
def test_run_filters(spark, four_runs, filters, run_ids):
    assert_same_rows(
        runs_filter(spark, four_runs, filters=filters).select("run_id"), zip(run_ids)
    )


@pytest.mark.parametrize(
    "unsound", [("colour", "=", 1), ("status", "like", "F%"), ("status", "=")]
)
def test_rejects_invalid_filters(spark, four_runs, unsound):
    with pytest.raises(InvalidInput):
        runs_filter(spark, four_runs, filters=[unsound])


def test_runs_sort_by_any_attribute_in_either_direction(spark, four_runs):
    top_runs_df = runs_top_k(spark, four_runs, by="metrics.top.1", descending=True)
    assert_same_rows(top_runs_df.select("place", "run_id"), [(1, "c"), (2, "a")])
    assert_same_rows(
        runs_top_k(spark, four_runs, by="status", count=2).select("place", "run_id"),
        [(1, "c"), (2, "a")],
    )
    assert (
        runs_top_k(spark, four_runs, by="run_id", descending=True, count=1)
        .select("run_id")
        .first()
        .run_id
        == "d"
    )


def test_models_and_jobs_are_filtered_before_ranking(spark, workspace):
    scores = {"a": (0.2, "1"), "b": (0.9, "2"), "c": (0.5, "1"), "d": (math.nan, "1")}
    models = [
        {
            "model_id": model_id,
            "info": {
                "metrics": [("auc", auc, "test")],
                "parameters": [("alpha", alpha)],
            },
        }
        for model_id, (auc, alpha) in scores.items()
    ]
    jobs = [
        {"job_id": n, "settings": {"timeout_seconds": -n, "tags": [("env", env)]}}
        for n, env in enumerate("ppd")
    ]
    data = workspace.add("logged_models", models).add("jobs", jobs).data

    models_df = models_filter(
        spark,
        data,
        filters=[("params.alpha", "=", "1")],
        by="metrics.test_auc",
        descending=True,
    )
    assert_same_rows(
        models_df.select("place", "model_id", "test_auc"),
        [(1, "c", 0.5), (2, "a", 0.2)],
    )
    jobs_df = jobs_filter(
        spark, data, filters=[("tags.env", "=", "p")], by="timeout_seconds", count=1
    )
    assert_same_rows(jobs_df.select("job_id", "env"), [(1, "p")])


def test_pivot_keys_allow_dots_and_are_case_sensitive(spark, four_runs):
    wide = runs_wide(spark, four_runs, metrics=["top.1", "TOP.1"], params=[])
    assert wide.columns[3:] == ["metric_top.1", "metric_TOP.1"]
    assert ("c", "e", None, math.inf, 0.1) in wide.collect()


@pytest.mark.parametrize(
    "folder, files",
    [("", ["a.py"]), (" / ", ["a.py"]), ("/src/jobs/", ["b.py"]), ("src", [])],
)
def test_notebooks_are_filtered_by_host_and_folder(spark, workspace, folder, files):
    paths = ["notebooks/a.py", "src/jobs/b.py"]
    workspace.add(
        "projects",
        [{"id": 1, **project_fields("p"), "git_url": "https://code.example.org/o/r/"}],
    )
    workspace.add(
        "experiment_runs",
        [
            run_record(path, tags=[("repository", "o/r"), ("source_path", path)])
            for path in paths
        ],
    )
    notebooks_df = project_notebooks(
        spark, workspace.data, host="code.example.org", folder=folder
    )
    assert_same_rows(notebooks_df.select("file_name"), zip(files))


def test_job_settings_json_round_trip(spark, odd_dir):
    def drop_nulls(value):
        if isinstance(value, dict):
            return {
                key: drop_nulls(inner)
                for key, inner in value.items()
                if inner is not None
            }
        return value

    def normalize_rows(table):
        parsed = [
            {**row, "settings": drop_nulls(json.loads(row["settings"] or "null"))}
            for row in table.to_pylist()
        ]
        return sorted(parsed, key=lambda row: row["job_id"])

    expected = run_duckdb(odd_dir, expected_sql(job_details, "settings_of_failed_jobs"))
    assert (
        normalize_rows(job_details(spark, odd_dir).toArrow())
        == normalize_rows(expected)
        != []
    )


@pytest.fixture
def two_experiments(workspace):
    return workspace.add(
        "experiments",
        [
            {"experiment_id": n, "name": f"/e/{n}", "lifecycle_stage": "active"}
            for n in "12"
        ],
    )


def test_writes_all_high_cardinality_keys_to_per_experiment_tables(
    spark, two_experiments
):
    metrics = [(f"k{number}", float(number)) for number in range(10_001)]
    workspace = two_experiments.add(
        "experiment_runs",
        [run_record("wide", metrics=metrics), run_record("other", "2")],
    )
    cells = runs_refresh(
        spark, workspace.data, experiment="/e/1", output_dir=workspace.output
    )
    runs_refresh(spark, workspace.data, experiment="/e/2", output_dir=workspace.output)
    assert_same_rows(
        cells.select("column_name", "metric_value"),
        [(f"metric_{key}", value) for key, value in metrics],
    )
    first, second = (
        get_stored_wide_table(spark, workspace.output, "runs", name)
        for name in ("/e/1", "/e/2")
    )
    assert len(
        first.folder.notes["spread"]
    ) == 10_001 and second.read().columns == list(RUN_COLUMNS)


def test_empty_column_name_and_case_variants_of_id_round_trip(spark, two_experiments):
    info = {
        "metrics": [("MODEL_ID", 1.0, None), ("Model_Id", 2.0, None), ("", 3.0, None)]
    }
    workspace = two_experiments.add(
        "logged_models", [{"model_id": "m", "experiment_id": "1", "info": info}]
    )
    models_refresh(
        spark, workspace.data, experiment="/e/1", output_dir=workspace.output
    )
    row = (
        get_stored_wide_table(spark, workspace.output, "models", "/e/1").read().first()
    )
    assert [row[name] for name in ("model_id", "MODEL_ID", "Model_Id", "")] == [
        "m",
        1.0,
        2.0,
        3.0,
    ]


def test_filter_and_wide_table_resolve_name_collisions_consistently(
    spark, two_experiments
):
    qualified = ("rmse", 1.0, "test")
    unqualified = ("test_rmse", 99.0, None)
    metrics = {
        "1a": [qualified, unqualified],
        "1b": [unqualified, qualified],
        "1c": [unqualified],
        "2d": [unqualified],
    }
    models = [
        {"model_id": name, "experiment_id": name[0], "info": {"metrics": rows}}
        for name, rows in metrics.items()
    ]
    data = two_experiments.add("logged_models", models).data
    filtered_df = models_filter(
        spark, data, filters=[("metrics.test_rmse", ">", 0)]
    ).select("model_id", "test_rmse")
    assert_same_rows(filtered_df, [("1a", 1.0), ("1b", 1.0), ("2d", 99.0)])
    cells = models_refresh(spark, data, experiment="/e/1").select(
        "model_id", "metric_value"
    )
    assert_same_rows(cells, [("1a", 1.0), ("1b", 1.0), ("1c", None)])


def test_refresh_is_atomic_and_updates_only_selected_experiments(
    spark, two_experiments
):
    def refresh(**options):
        summary_df = experiment_tables_refresh(
            spark, workspace.data, output_dir=workspace.output, **options
        )
        return summary_df.filter("entity = 'runs'").drop("entity")

    def read_runs(experiment):
        return open_experiment_table(spark, workspace.output, "runs", experiment).drop(
            *set(RUN_COLUMNS) - {"run_id"}
        )

    workspace = two_experiments.add("logged_models", [])
    workspace.add(
        "experiment_runs",
        [
            run_record("a", metrics=[("x", 1.0), ("X", 2.0)]),
            run_record("b", "2", params=[("p", "v")]),
        ],
    )
    refresh()
    workspace.add(
        "experiment_runs",
        [run_record("c", metrics=[("y", None)]), run_record("d", "2")],
    )
    with stopping_at_commit():
        refresh()
    assert_same_rows(
        refresh(experiments=["/e/1"]),
        [("1", 2, ["metric_X", "metric_x", "metric_y"], 2), ("2", 1, ["param_p"], 1)],
    )
    assert_same_rows(
        read_runs("/e/1"), [("a", 2.0, 1.0, None), ("c", None, None, None)]
    )
    assert_same_rows(read_runs("/e/2"), [("b", "v")])
