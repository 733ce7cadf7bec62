"""Apply all pending experiment, run and parameter calls in request order.

The calls are not replayed sequentially. Experiment names, run ids and parameter keys are created once and
never reused, so the first valid call that creates a key determines the outcome of all other calls for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.text import is_filled
from modelyard.operators.changes import get_max_id
from modelyard.operators.joins import join_many_to_one
from modelyard.operators.sets import union_all, append_missing_keys, anti_join_keys
from modelyard.plans.requests import is_action, deduplicate_requests
from modelyard.plans.tracking.experiments import merge_experiments
from modelyard.plans.tracking.records import deduplicate_runs
from modelyard.plans.tracking.run_changes import (
    PARAM_KEY_COLUMNS,
    merge_runs,
    extract_stored_params,
)
from modelyard.sources.folders import (
    TableFolder,
    route_by_condition,
    output_folder,
    replace,
)
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import read_tables

_EXPERIMENT_NAME_ACTIONS = ("create_experiment", "delete_experiment", "create_run")
_RUN_ID_ACTIONS = ("create_run", "update_run", "log_param")
_ARGUMENTS = (
    "experiment_name",
    "artifact_location",
    "run_id",
    "name",
    "tags",
    "status",
    "end_time",
    "param_key",
    "param_value",
)


def _resolve_key_creators(
    existing: DataFrame, create_calls: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key in use, flagged ``taken``, with its first create request as ``created_by`` (null if stored)."""
    created_by = F.min(F.struct("request_id"))["request_id"].alias("created_by")
    candidates = union_all(
        [existing.select(*keys), create_calls.select(*keys, "request_id")]
    )
    return materialize(
        candidates.groupBy(*keys).agg(created_by, F.lit(True).alias("taken"))
    )


def _exists_before_request() -> Column:
    return F.isnotnull("taken") & (
        F.isnull("created_by") | (F.col("created_by") < F.col("request_id"))
    )


def _outcome(is_applied: Column, rejection_reason: str) -> Column:
    return F.when(is_applied, "applied").otherwise(rejection_reason).alias("outcome")


def _creation_outcomes(
    create_calls: DataFrame, key_creators: DataFrame, keys: Sequence[str]
) -> DataFrame:
    joined = join_many_to_one(
        create_calls.select("request_id", *keys), key_creators, keys
    )
    return joined.select(
        "request_id", _outcome(F.col("request_id") == F.col("created_by"), "exists")
    )


def resolve_call_outcomes(
    calls: DataFrame, experiments: DataFrame, runs: DataFrame, params: DataFrame
) -> DataFrame:
    """Return the ``outcome`` of each distinct call: ``incomplete``, ``not_found``, ``exists`` or ``applied``."""
    is_incomplete = (
        (is_action(*_EXPERIMENT_NAME_ACTIONS) & ~is_filled(F.col("experiment_name")))
        | (is_action(*_RUN_ID_ACTIONS) & F.isnull("run_id"))
        | (is_action("log_param") & ~is_filled(F.col("param_key")))
    )
    request_id = F.col("request_id")
    name_key = ["experiment_name"]

    def get_valid_calls(*actions: str) -> DataFrame:
        return calls.filter(is_action(*actions) & ~is_incomplete).select(
            "request_id", "action", *name_key, *PARAM_KEY_COLUMNS
        )

    def mark_rejected(df: DataFrame, outcome: str) -> DataFrame:
        return df.select("request_id", F.lit(outcome).alias("outcome"))

    existing = experiments.select(
        F.col("name").alias("experiment_name"), "lifecycle_stage"
    )
    experiment_creators = _resolve_key_creators(
        existing, get_valid_calls("create_experiment"), name_key
    )
    active_names = experiment_creators.join(
        existing.filter(F.col("lifecycle_stage") == "deleted"), name_key, "left_anti"
    )
    deletions = join_many_to_one(
        get_valid_calls("delete_experiment"), active_names, name_key
    ).filter(_exists_before_request())
    lifetimes = active_names.join(
        deletions.groupBy(*name_key).agg(F.min(request_id).alias("deleted_by")),
        name_key,
        "left",
    )
    is_active = _exists_before_request() & (
        F.isnull("deleted_by") | (request_id <= F.col("deleted_by"))
    )
    experiment_calls = join_many_to_one(
        get_valid_calls("delete_experiment", "create_run"), lifetimes, name_key
    )
    experiment_calls = materialize(
        experiment_calls.select(
            "request_id", "action", "run_id", is_active.alias("found")
        )
    )

    new_runs = experiment_calls.filter(is_action("create_run") & F.col("found"))
    run_creators = _resolve_key_creators(runs, new_runs, ["run_id"])
    run_calls = join_many_to_one(
        get_valid_calls("update_run", "log_param"), run_creators, ["run_id"]
    )
    run_calls = materialize(
        run_calls.select(
            "request_id",
            "action",
            *PARAM_KEY_COLUMNS,
            _exists_before_request().alias("found"),
        )
    )

    new_params = run_calls.filter(is_action("log_param") & F.col("found"))
    checked_calls = union_all([experiment_calls, run_calls])
    return union_all(
        [
            mark_rejected(calls.filter(is_incomplete), "incomplete"),
            checked_calls.filter(
                ~F.col("found") | is_action("delete_experiment", "update_run")
            ).select("request_id", _outcome(F.col("found"), "not_found")),
            _creation_outcomes(
                get_valid_calls("create_experiment"), experiment_creators, name_key
            ),
            _creation_outcomes(new_runs, run_creators, ["run_id"]),
            _creation_outcomes(
                new_params,
                _resolve_key_creators(params, new_params, PARAM_KEY_COLUMNS),
                PARAM_KEY_COLUMNS,
            ),
        ]
    )


def _read_processed_calls(folder: TableFolder) -> DataFrame:
    return folder.read("applied").unionByName(folder.read("quarantine"))


@entry_point
def tracking_sync(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the pending experiment, run and parameter calls in one batch, and return the outcome of each.

    The tables ``experiments``, ``experiment_runs`` and ``run_params`` are committed atomically with the
    ``applied`` calls and the rejected calls in ``quarantine``, so no call is processed twice.
    """
    experiments, runs, requests = read_tables(
        spark, data_dir, "experiments", "experiment_runs", "write_requests"
    )
    tracking_requests = requests.filter(
        is_action(*_EXPERIMENT_NAME_ACTIONS, *_RUN_ID_ACTIONS)
    )
    calls = deduplicate_requests(
        tracking_requests.select("request_id", "requested_at", "action", *_ARGUMENTS)
    )
    folder = output_folder(spark, output_dir, "tracking")
    params = extract_stored_params(runs).drop("conflicts")
    if folder.version:
        calls = anti_join_keys(
            calls, _read_processed_calls(folder).select("request_id")
        )
        experiments = append_missing_keys(
            folder.read("experiments"), experiments, ["name"]
        )
        runs = append_missing_keys(
            folder.read("experiment_runs"), deduplicate_runs(runs), ["run_id"]
        )
        params = append_missing_keys(
            folder.read("run_params"), params, PARAM_KEY_COLUMNS
        )

    calls = materialize(calls)
    resolved_calls = materialize(
        calls.join(
            resolve_call_outcomes(calls, experiments, runs, params), "request_id"
        )
    )
    is_applied = F.col("outcome") == "applied"

    def get_applied_calls(*actions: str) -> DataFrame:
        return resolved_calls.filter(is_applied & is_action(*actions))

    max_id = get_max_id(experiments, "experiment_id")
    experiments = merge_experiments(
        experiments, get_applied_calls("create_experiment", "delete_experiment"), max_id
    )
    # A run created while its experiment was active still belongs to it, even if the experiment was deleted later.
    runs = merge_runs(
        runs,
        get_applied_calls("create_run", "update_run"),
        experiments.withColumn("lifecycle_stage", F.lit("active")),
    )
    new_params = get_applied_calls("log_param").select(
        *PARAM_KEY_COLUMNS, "param_value", F.col("request_id").alias("set_by")
    )
    folder.commit(
        replace("experiments", experiments.drop("created_by")),
        replace("experiment_runs", runs),
        replace("run_params", params.unionByName(new_params)),
        route_by_condition(
            resolved_calls,
            is_applied,
            matching="applied",
            others="quarantine",
            keep_existing=True,
        ),
    )
    return _read_processed_calls(folder).select("request_id", "action", "outcome")
