"""A small synthetic test workspace dominated by edge-case values.

Values are drawn from short lists, so ties, duplicates, collisions and dangling references are frequent. Every
table is split across several files in random order, so streams deliver late and duplicate rows.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from typing import Any

from tests.support import Workspace

FILES_PER_TABLE = 3

# 02:30 on this day falls in the DST gap in New York, the time zone of the test session.
SPRING_FORWARD = datetime(2025, 3, 9, 2, 30)
SPRING_FORWARD_MILLIS = 1_741_487_400_000

NUMBERS = [
    0.1,
    0.25,
    0.25,
    0.5,
    0.6,
    3.0,
    -2.0,
    0.0,
    None,
    math.nan,
    math.inf,
    -math.inf,
]
METRIC_KEYS = [
    "val_loss",
    "val_loss",
    "val_loss",
    "rmse",
    "RMSE",
    "a.b `c`",
    "my_metric_gain",
    "",
    None,
]
PARAM_KEYS = [
    "learning_rate",
    "learning_rate",
    "max_depth",
    "Max_Depth",
    "alpha",
    "count",
    "use_param_x",
    "",
    None,
]
PARAM_VALUES = ["0.01", "0.01", "1e-2", "0.03", "", None]
MODEL_METRIC_KEYS = [
    "rmse",
    "rmse",
    "rmse",
    "r2_score",
    "train_rmse",
    "x_rmse",
    "description",
    "param_count",
    "test",
]
EDGE_CASE_MODEL_METRIC_KEYS = ["f1score", "précision_MOYENNE", "val_", "", None]
DATASETS = [
    "train",
    "test",
    "test",
    "val",
    "Train",
    "train_x",
    "holdout",
    "param",
    "",
    None,
]
STATUSES = [
    "FINISHED",
    "FINISHED",
    "FINISHED",
    "FAILED",
    "RUNNING",
    "RUNNING",
    "finished",
    "KILLED",
    "",
    None,
]
NAMES = ["a", "b", "c", "d", "e", "A", " a", "é", "É", "😀", "ｚ", "o'brien", ""]
SCHEMA_NAMES = ["north", "North", "south"]
EXPERIMENT_NAMES = [
    "/Teams/basket/ranker",
    "/Teams/basket/Ranker",
    "/gone",
    "/idle",
    "/new",
    "/newer",
    "",
]
URL_STARTS = ["https://git.example.com/"] * 5 + ["https://GIT.example.com/"]
URL_PATHS = [
    "acme/shop",
    "acme/shop//",
    "acme/shop/tree/main",
    "acme/shop.git",
    "acme",
    "acme/",
    "/shop",
    "acme//x",
    "",
]
FILE_PATHS = [
    "notebooks/a",
    "notebooks/b",
    "notebooks/old/a",
    "notebooks/",
    "Notebooks/a",
    "src/a",
    None,
]
LISTED_TABLES = [
    "spark_catalog.shop.customer_features",
    " SPARK_CATALOG.shop.observations\t",
    "lake.north.a",
    "lake.north.A",
    "lake.north.É",
    "lake.south.b",
    "lake..a",
    "lake.north.a.b",
    " ",
    "",
    None,
]
ID_TEXTS = [
    "3",
    " +4 ",
    "-5",
    "007",
    "3.0",
    "1e2",
    "٣",
    "9223372036854775807",
    "9223372036854775808",
    "",
    None,
]
ACTIONS = [
    *(
        "create_project",
        "update_project",
        "update_project",
        "delete_project",
        "create_lookup",
        "update_lookup",
    ),
    *(
        "delete_lookup",
        "create_experiment",
        "delete_experiment",
        "create_run",
        "delete_eol",
        "Save_Eol",
    ),
    *(
        ["save_eol", "save_eol", "add_table", "remove_table", "update_run", "log_param"]
        * 3
    ),
]


class _WorkspaceDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, value: Any, null_probability: float = 0.1) -> Any:
        return None if self.random.random() < null_probability else value

    def some(self, factory: Callable[[], Any], max_size: int = 5) -> list | None:
        return self.maybe(
            [
                self.maybe(factory(), 0.05)
                for _ in range(self.random.randint(0, max_size))
            ]
        )

    def millis(self) -> int | None:
        timestamp = (
            SPRING_FORWARD_MILLIS
            + self.random.randint(0, 12) * 1_800_000
            + self.pick([0, 0, 0, 1, 86_400_999])
        )
        return self.pick([timestamp] * 10 + [0, None])

    def run_id(self, max_id: int = 70) -> str:
        return f"run{self.pick([0, self.random.randint(0, 9), self.random.randint(0, max_id)])}"

    def entry(self, keys: list, values: list) -> Callable[[], dict]:
        return lambda: {"key": self.pick(keys), "value": self.pick(values)}

    def project_fields(self) -> dict:
        return {
            "name": self.pick(NAMES),
            "description": self.pick(["", 'says "hi"']),
            "catalog": "lake",
            "schema": self.pick(SCHEMA_NAMES),
            "git_url": self.pick(URL_STARTS) + self.pick(URL_PATHS),
            "training_notebook": self.pick(["a", "B"]),
        }

    def sql(self) -> str:
        def make_table_reference() -> str:
            prefix = self.pick(
                ["FROM ", "from\n\t", "JOIN ", "-- join ", "valid_from ", "FROM("]
            )
            return f"{prefix}lake.{self.pick(SCHEMA_NAMES)}.{self.pick(NAMES[:6])}{self.pick(['', '', '', '.x'])}"

        return "SELECT * " + " ".join(
            make_table_reference() for _ in range(self.random.randint(0, 4))
        )

    def run(self, number: int) -> dict:
        def make_tag() -> dict:
            values_by_key = {
                "parent_run_id": [
                    self.run_id(),
                    f"run{number - 1}",
                    f"run{number - 1}",
                    None,
                ],
                "repository": [
                    "acme/shop",
                    "acme/shop",
                    "acme/shop.git",
                    "/shop",
                    "acme/",
                ],
                "source_path": FILE_PATHS,
            }
            key = self.pick(list(values_by_key))
            return {"key": key, "value": self.pick(values_by_key[key])}

        data = {
            "metrics": self.some(self.entry(METRIC_KEYS, NUMBERS), 8),
            "params": self.some(self.entry(PARAM_KEYS, PARAM_VALUES), 8),
            "tags": self.some(make_tag, 8),
        }
        if data["tags"]:
            data["tags"].append({"key": "user", "value": f"user{number % 2}"})
        info = {
            "run_name": self.pick(["try", "try", "my BaseLine", "", None]),
            "status": self.pick(STATUSES),
            "start_time": self.millis(),
            "end_time": self.millis(),
        }
        return {
            "run_id": f"run{number}",
            "experiment_id": self.pick("000129"),
            "info": info,
            "data": self.maybe(data),
        }

    def model(self, number: int) -> dict:
        def make_metric() -> dict:
            keys = self.pick([MODEL_METRIC_KEYS] * 4 + [EDGE_CASE_MODEL_METRIC_KEYS])
            return {**self.entry(keys, NUMBERS)(), "dataset_name": self.pick(DATASETS)}

        info = {
            "name": self.maybe(self.pick(NAMES)),
            "creation_timestamp": self.millis(),
            "last_updated_timestamp": self.millis(),
            "user_id": self.maybe("user"),
            "description": self.pick(["text", "", None]),
            "metrics": self.some(make_metric, 20),
            "parameters": self.some(self.entry(PARAM_KEYS, PARAM_VALUES)),
        }
        if info["metrics"] and number % 2:
            scores = zip(
                ("rmse", "mae", "r2_score"), random.Random(number).choices(NUMBERS, k=3)
            )
            info["metrics"] += [
                {"key": key, "value": value, "dataset_name": "test"}
                for key, value in scores
            ]
        return {
            "model_id": f"model{number}",
            "experiment_id": self.pick("000129"),
            "info": info,
        }

    def job(self, number: int) -> dict:
        tags = [
            (key, self.pick(["x", 'a"\\\n', "é😀", "", None]))
            for key in self.random.sample(NAMES, self.pick([0, 1, 4]))
        ]
        settings = {
            "name": self.pick(["nightly", " ", "", None]),
            "run_as": self.maybe({"user_name": self.maybe("robot")}),
            "max_concurrent_runs": self.pick([1, 3, None]),
            "timeout_seconds": self.pick([0, -1, 1800, 3600, None]),
            "schedule": self.maybe(
                {"quartz_cron_expression": self.pick(["0 0 6 * * ?", "", None])}
            ),
            "email_notifications": self.pick(["{}", "", None]),
            "webhook_notifications": self.pick(["{}", None]),
            "continuous": self.maybe({"enabled": self.pick([True, False, None])}),
            "tags": self.maybe(tags),
        }
        creator = {"creator_user_name": [None, "user0", "user1"][number % 3]}
        return {
            "job_id": number,
            "created_time": self.millis(),
            **creator,
            "settings": self.maybe(settings),
        }

    def poll(self, run_id: int, minute: int) -> dict:
        result_state = self.pick(
            [
                "SUCCESS",
                "SUCCESS",
                "FAILED",
                "FAILED",
                "TIMEDOUT",
                "CANCELED",
                "failed",
                None,
            ]
        )
        return {
            "run_id": run_id,
            "job_id": self.pick([1, self.random.randint(0, 14)]),
            "run_name": self.maybe("poll"),
            "state": self.maybe(
                {
                    "life_cycle_state": self.maybe("TERMINATED"),
                    "result_state": result_state,
                }
            ),
            "start_time": self.millis(),
            "end_time": self.millis(),
            "fetched_at": SPRING_FORWARD + timedelta(minutes=minute),
        }

    def point(self) -> dict:
        return {
            "run_id": self.run_id(130),
            "key": self.pick(
                ["val_loss", "val_loss", "train_loss", "train_loss", "Val_Loss", ""]
            ),
            "value": self.pick(NUMBERS),
            "step": self.pick(
                [
                    None,
                    0,
                    1,
                    self.random.randint(-3, 60),
                    self.pick([7] * 20 + [2**63 - 1, -(2**63)]),
                ]
            ),
            "timestamp": self.millis(),
        }

    def request(self, request_id: int) -> dict:
        """Generate a request with every argument, including those its action must ignore."""
        return {
            **{
                name: self.maybe(value, 0.04)
                for name, value in self.project_fields().items()
            },
            "request_id": request_id,
            "requested_at": SPRING_FORWARD + timedelta(microseconds=request_id * 777),
            "action": self.pick(ACTIONS),
            "project_id": self.maybe(self.pick([1, self.random.randint(0, 80)])),
            "lookup_id": self.maybe(self.pick([1, self.random.randint(0, 80)])),
            "run_id": self.maybe(
                self.pick([self.run_id(), f"new{self.random.randint(0, 9)}"])
            ),
            "old_name": self.maybe(self.pick(NAMES), 0.25),
            "sql_definition": self.pick([f"SELECT {request_id}"] * 8 + ["", None]),
            "eol_id_text": self.pick(ID_TEXTS),
            "features": self.some(lambda: self.pick(LISTED_TABLES)),
            "table_name": self.maybe(self.pick(NAMES)),
            "list_index": self.pick([0, 0, 1, 2, 3, -1, 2**31 - 1, None]),
            "experiment_name": self.maybe(
                self.pick([*EXPERIMENT_NAMES, f"/rare{self.random.randint(0, 3)}"])
            ),
            "artifact_location": self.maybe(f"/artifacts/{request_id}", 0.4),
            "tags": self.some(self.entry(PARAM_KEYS, PARAM_VALUES)),
            "status": self.pick(STATUSES),
            "end_time": self.maybe(
                SPRING_FORWARD + timedelta(microseconds=request_id * 999), 0.5
            ),
            "param_key": self.pick(PARAM_KEYS),
            "param_value": self.pick(PARAM_VALUES),
        }

    def customer(self, number: int) -> dict:
        return {
            "customer_id": number,
            "membership_tier": self.pick(["gold", "Gold", "bronze", "", None]),
            "age": self.pick([18, 40, 65, None]),
            "page_views_count_30days": self.pick([0, 7, None]),
        }

    def observation(self, number: int) -> dict:
        return {
            "observation_id": number,
            "customer_id": self.maybe(self.pick([1, self.random.randint(0, 25)])),
            "observed_at": self.maybe(
                self.pick([SPRING_FORWARD, datetime(2025, 4, 1), datetime(2025, 6, 1)])
            ),
            "channel": self.pick(["web", "web", "Web", "null", None]),
            "basket_value": self.pick(NUMBERS),
            "repurchased": self.pick([0, 1, 0, 1, 2, None]),
            "next_spend": self.pick(NUMBERS),
        }

    def trip(self, number: int) -> dict:
        zones = {
            name: self.pick(["A", "B", "", None])
            for name in ("pickup_zone", "dropoff_zone")
        }
        measures = {
            name: self.pick([*NUMBERS, -0.0, -0.1, 1e9, -999_999_999.5])
            for name in ("distance_km", "fare")
        }
        return {"trip_id": number, **zones, **measures}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 4)

    def tables(self) -> dict[str, list[dict]]:
        def make_project_entity(number: int) -> dict:
            return {
                "id": number,
                "project_id": self.pick([1, self.random.randint(0, 45)]),
                "name": self.pick(NAMES),
            }

        def make_lookup(number: int) -> dict:
            tables = self.some(lambda: self.pick(LISTED_TABLES))
            return {
                **make_project_entity(number),
                "eol_id": self.maybe(self.random.randint(0, 70)),
                "features": tables,
            }

        stages = ["active", "active", "deleted", "Deleted"]
        polls = [
            self.poll(run_id, minute)
            for run_id in range(150)
            for minute in range(self.random.randint(1, 3))
        ]
        return {
            "projects": [
                {"id": number, **self.project_fields()} for number in range(1, 41)
            ],
            "eol_definitions": [
                {**make_project_entity(number), "sql_definition": self.sql()}
                for number in range(1, 61)
            ],
            "feature_lookups": [make_lookup(number) for number in range(1, 61)],
            "experiments": [
                {
                    "experiment_id": str(number),
                    "name": EXPERIMENT_NAMES[number],
                    "lifecycle_stage": stage,
                }
                for number, stage in enumerate(stages)
            ],
            "experiment_runs": self.with_copies(
                [self.run(number) for number in range(120)]
            ),
            "metric_points": self.with_copies([self.point() for _ in range(600)]),
            "logged_models": [self.model(number) for number in range(80)],
            "jobs": [self.job(number) for number in range(1, 90) if number != 13],
            "job_runs": self.with_copies(polls),
            "customer_features": [self.customer(number) for number in range(1, 21)],
            "observations": self.with_copies(
                [self.observation(number) for number in range(300)]
            ),
            "write_requests": self.with_copies(
                [self.request(number) for number in range(900)]
            ),
            "taxi_trips": self.with_copies(
                [self.trip(number) for number in range(200)]
            ),
        }


def fill_with_edge_case_rows(workspace: Workspace, seed: int) -> Workspace:
    """Populate all thirteen workspace tables with edge-case rows."""
    generator = _WorkspaceDataGenerator(seed)
    for table_name, rows in generator.tables().items():
        generator.random.shuffle(rows)
        for file_index in range(FILES_PER_TABLE):
            workspace.add(table_name, rows[file_index::FILES_PER_TABLE])
    return workspace
