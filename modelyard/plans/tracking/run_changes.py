"""Create and update runs, and log their parameters."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.entries import entry_count, last_entries
from modelyard.functions.text import default_if_empty, is_filled
from modelyard.functions.times import to_millis
from modelyard.operators.changes import (
    APPLIED_REQUESTS,
    apply_once,
    filter_pending_requests,
)
from modelyard.operators.joins import join_many_to_one
from modelyard.operators.sets import union_all, append_missing_keys, anti_join_keys
from modelyard.plans.requests import is_action, deduplicate_requests
from modelyard.plans.tracking.records import (
    live_experiment_names,
    deduplicate_runs,
    run_ids,
)
from modelyard.sources.folders import append, output_folder, replace
from modelyard.sources.tables import read_tables

PARAM_KEY_COLUMNS = ["run_id", "param_key"]


def _created_runs(requests: DataFrame, experiments: DataFrame) -> DataFrame:
    """Build a run from the first valid create request per run ID, recording the request ID as ``created_by``."""
    create_requests = requests.filter(is_action("create_run"))
    info = F.struct(
        F.col("name").alias("run_name"),
        F.lit("RUNNING").alias("status"),
        to_millis(F.col("requested_at")).alias("start_time"),
        F.lit(None).cast("bigint").alias("end_time"),
    )
    data = F.struct(
        F.array().alias("metrics"),
        F.array().alias("params"),
        F.coalesce("tags", F.array()).alias("tags"),
    )
    record = F.struct("experiment_id", info.alias("info"), data.alias("data"))
    return (
        join_many_to_one(
            create_requests,
            live_experiment_names(experiments),
            ["experiment_name"],
            "inner",
        )
        .groupBy("run_id")
        .agg(
            F.min_by(record, "request_id").alias("record"),
            F.min("request_id").alias("created_by"),
        )
        .select("run_id", "record.*", "created_by")
    )


def merge_runs(
    runs: DataFrame, requests: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Apply create requests and partial updates to the nested run records.

    Each field takes its latest non-null update. Updates that precede the run's creation are ignored.
    """
    update_fields = {
        "status": default_if_empty(F.col("status"), None),
        "end_time": to_millis(F.col("end_time")),
    }

    def latest_non_null(value: Column) -> Column:
        return F.max(
            F.when(value.isNotNull(), F.struct("request_id", value.alias("value")))
        )

    updates = (
        requests.filter(is_action("update_run"))
        .groupBy("run_id")
        .agg(
            *(
                latest_non_null(value).alias(name)
                for name, value in update_fields.items()
            )
        )
    )
    new_runs = anti_join_keys(_created_runs(requests, experiments), run_ids(runs))
    info = F.col("info")
    for name in update_fields:
        is_after_creation = F.isnull("created_by") | (
            F.col(name)["request_id"] > F.col("created_by")
        )
        info = info.withField(
            name,
            F.coalesce(F.when(is_after_creation, F.col(name)["value"]), f"info.{name}"),
        )
    runs_with_updates = union_all([deduplicate_runs(runs), new_runs]).join(
        updates, "run_id", "left"
    )
    return runs_with_updates.select(
        "run_id", "experiment_id", info.alias("info"), "data"
    )


def extract_stored_params(runs: DataFrame) -> DataFrame:
    """Extract the parameters from run records into the schema used by ``merge_params``."""
    return deduplicate_runs(runs.select("run_id", "data.params")).select(
        "run_id",
        F.inline(last_entries(F.col("params"))).alias("param_key", "param_value"),
        F.lit(None).cast("bigint").alias("set_by"),
        F.lit(0).cast("bigint").alias("conflicts"),
    )


def merge_params(params: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply parameter log requests. The first write wins, and each request with a different value is a conflict."""
    requests_by_value = (
        deduplicate_requests(requests)
        .groupBy(*PARAM_KEY_COLUMNS, F.array("param_value").alias("boxed_value"))
        .agg(F.count("*").alias("agreeing"), F.min("request_id").alias("request_id"))
    )
    requests_by_key = requests_by_value.groupBy(*PARAM_KEY_COLUMNS).agg(
        F.sum("agreeing").alias("logged"),
        F.min(F.struct("request_id", "boxed_value", "agreeing")).alias("first"),
    )
    # Wrap the value in an array to make the equi-join null-safe.
    merged = (
        params.withColumn("boxed_value", F.array("param_value"))
        .join(requests_by_value, [*PARAM_KEY_COLUMNS, "boxed_value"], "left")
        .join(requests_by_key, PARAM_KEY_COLUMNS, "full")
        .fillna(0, ["agreeing", "logged"])
    )

    def when_new_param(new_value: Column, stored_value: Column) -> Column:
        return F.when(F.isnull("conflicts"), new_value).otherwise(stored_value)

    new_conflicts = F.col("logged") - when_new_param(
        F.col("first.agreeing"), F.col("agreeing")
    )
    return merged.select(
        *PARAM_KEY_COLUMNS,
        when_new_param(F.col("first.boxed_value")[0], F.col("param_value")).alias(
            "param_value"
        ),
        when_new_param(F.col("first.request_id"), F.col("set_by")).alias("set_by"),
        (F.coalesce("conflicts", F.lit(0)) + new_conflicts).alias("conflicts"),
    )


@entry_point
def run_changes_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Create runs in live experiments, update statuses and end times, and return the resulting runs."""
    runs, experiments, requests = read_tables(
        spark, data_dir, "experiment_runs", "experiments", "write_requests"
    )
    pending = requests.filter(
        is_action("create_run", "update_run") & F.isnotnull("run_id")
    )
    folder = output_folder(spark, output_dir, "experiment_runs")
    merge_fn = partial(merge_runs, experiments=experiments)
    merged = apply_once(
        folder, "experiment_runs", runs, pending, merge_fn, key="run_id", id_column=None
    )
    return merged.select(
        "run_id",
        "experiment_id",
        "info.*",
        entry_count(F.col("data.tags")).alias("tag_count"),
    )


@entry_point
def param_log_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge logged parameters into the stored ones, keeping the first value of each and counting conflicts.

    Applied requests are persisted with the table and replayed, so incremental merges give the same
    result as a single full merge, regardless of how run records and requests are batched.
    """
    runs, requests = read_tables(spark, data_dir, "experiment_runs", "write_requests")
    valid_requests = requests.filter(
        is_action("log_param") & F.isnotnull("run_id") & is_filled(F.col("param_key"))
    )
    folder = output_folder(spark, output_dir, "run_params")
    pending = filter_pending_requests(
        folder, valid_requests.select("request_id", *PARAM_KEY_COLUMNS, "param_value")
    )
    stored_params = extract_stored_params(runs)
    all_requests = pending
    if folder.version:
        previous_params = (
            folder.read("run_params")
            .filter(F.isnull("set_by"))
            .withColumn("conflicts", F.lit(0))
        )
        stored_params = append_missing_keys(
            previous_params, stored_params, PARAM_KEY_COLUMNS
        )
        all_requests = folder.read(APPLIED_REQUESTS).unionByName(pending)
    folder.commit(
        replace("run_params", merge_params(stored_params, all_requests)),
        append(APPLIED_REQUESTS, pending),
    )
    return folder.read("run_params")
