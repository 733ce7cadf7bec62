"""Tests comparing reports on a small example workspace with hand-computed results."""

from __future__ import annotations

from datetime import datetime
from math import inf, nan

import pytest

from modelyard.entry_points import get_entry_points
from modelyard.functions.times import DAY_MILLIS
from tests.support import Workspace, assert_same_rows, project_fields, request

FEATURE_TABLE = "spark_catalog.shop.customer_features"
GIT_URL = "https://git.example.com/acme/shop.git/tree//"
STANDARD_MODEL_COLUMNS = "model_id model_name creation_timestamp last_updated_timestamp user_id description".split()


def rows_to_dicts(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def run(run_id, status, start_time, end_time, metrics=None, params=None, **tags):
    info = {"status": status, "start_time": start_time, "end_time": end_time}
    run_data = {"metrics": metrics, "params": params, "tags": list(tags.items())}
    return {"run_id": run_id, "experiment_id": "1", "info": info, "data": run_data}


def model(model_id, experiment_id, *scores, metrics=(), parameters=None):
    test_metrics = [
        (key, value, "test") for key, value in zip(("rmse", "mae", "r2_score"), scores)
    ]
    info = {"metrics": [*metrics, *test_metrics], "parameters": parameters}
    return {"model_id": model_id, "experiment_id": experiment_id, "info": info}


ROOT_RUN = run(
    "a",
    "FINISHED",
    1999,
    9000,
    [("val_loss", 9.0), ("val_loss", 0.5)],
    [("lr", "1e-3")],
    user="kim",
)
EDGE_CASE_METRICS = [
    ("test_rmse", 1.0, ""),
    ("f1score", None, None),
    ("rmse", 0.1, "test"),
    (None, 1.0, "val"),
]
TABLES = {
    "projects": [
        {"id": n, **project_fields("p"), "git_url": url}
        for n, url in ((1, GIT_URL), (2, GIT_URL), (3, "acme/shop"))
    ],
    "eol_definitions": rows_to_dicts(
        "id project_id name sql_definition",
        (1, 1, "s", "q1"),
        (2, 1, "s", "q2"),
        (3, 2, "S", "q3"),
        (4, 9, "x", "q4"),
    ),
    "feature_lookups": rows_to_dicts(
        "id project_id eol_id name features",
        (1, 1, 1, "ready", [FEATURE_TABLE, f"\t{FEATURE_TABLE.upper()}", None]),
        (2, 1, 3, "foreign", [FEATURE_TABLE]),
        (3, 8, 7, "lost", None),
    ),
    "experiments": rows_to_dicts(
        "experiment_id name lifecycle_stage",
        ("1", "live", "active"),
        ("2", "gone", "deleted"),
    ),
    "experiment_runs": [
        *(ROOT_RUN, ROOT_RUN),
        run(
            "b",
            "FINISHED",
            DAY_MILLIS,
            0,
            [("val_loss", 1.5)],
            [("lr", "0.001"), ("n", None)],
            parent_run_id="a",
        ),
        run("c", "FAILED", None, None, [("val_loss", nan)], parent_run_id="c"),
    ],
    "metric_points": rows_to_dicts(
        "run_id key value step timestamp",
        *[("a", "loss", 4.0, 0, 10)] * 2,
        ("a", "loss", 2.0, 1, 20),
        ("a", "loss", 3.0, 39, 30),
        ("a", "loss", inf, 39, 30),
        ("a", "loss", None, None, None),
    ),
    "logged_models": [
        model(
            "m1",
            "1",
            1.0,
            2.0,
            0.5,
            metrics=EDGE_CASE_METRICS,
            parameters=[("max_depth", "3")],
        ),
        model("m2", "1", 1.0, 2.0, 0.4),
        model("m3", "1", 0.0, 0.0, inf),
        model("m4", "2", 1.0, 3.0, 0.5),
    ],
    "jobs": rows_to_dicts("job_id creator_user_name", (1, "kim"), (2, "ali")),
    "job_runs": rows_to_dicts(
        "run_id job_id state start_time end_time fetched_at",
        (7, 1, ("TERMINATED", "FAILED"), 8500, 10_000, datetime(2025, 1, 2)),
        (7, 1, ("RUNNING", None), 8500, 0, datetime(2025, 1, 1)),
        (8, 2, None, 2000, 3000, datetime(2025, 1, 1)),
    ),
    "customer_features": rows_to_dicts(
        "customer_id membership_tier age", (1, "", None)
    ),
    "observations": rows_to_dicts(
        "observation_id customer_id observed_at basket_value",
        *[(1, 1, datetime(2025, 3, 31, 23, 59), nan)] * 2,
        (2, 5, datetime(2025, 3, 1), None),
        (3, None, None, 1.0),
    ),
    "write_requests": [
        *[request(1, "save_eol", project_id=1, old_name="s")] * 2,
        request(2, "save_eol", project_id=7, old_name="S"),
        request(3, "delete_lookup", lookup_id=3),
        request(4, "delete_experiment", experiment_name="gone"),
        request(5, "update_run", run_id="a"),
        request(6, "update_run", run_id="A"),
    ],
    "taxi_trips": rows_to_dicts(
        "trip_id distance_km fare",
        *[(2, 1.4, 5.9)] * 2,
        (3, 1, 5),
        (4, 0, -0.1),
        (5, 1, nan),
    ),
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    workspace = Workspace(tmp_path_factory.mktemp("example"))
    for table, rows in TABLES.items():
        workspace.add(table, rows)
    return lambda job_name: get_entry_points()[job_name](spark, workspace.data)


def test_table_compare(report):
    shared_columns_df = (
        report("table_compare")
        .filter("shared")
        .drop("left_table", "right_table", "shared")
    )
    expected = [("customer_id", "bigint", "bigint", True, 4, 1, 7, 7, 1)]
    assert_same_rows(
        shared_columns_df,
        [*expected, ("run_id", "string", "bigint", False, 4, 3, 4, 7, 1)],
    )


def test_feature_table_validate(report):
    validation_df = (
        report("feature_table_validate")
        .filter("column_name IN ('age', 'basket_value')")
        .drop("role")
    )
    expected = [
        ("customer_features", "age", True, "int", 1, 1, 0, True),
        ("customer_features", "basket_value", False, None, None, 1, 0, False),
        ("observations", "age", False, None, None, 4, 1, False),
        ("observations", "basket_value", True, "double", 1, 4, 1, False),
    ]
    assert_same_rows(validation_df, expected)
