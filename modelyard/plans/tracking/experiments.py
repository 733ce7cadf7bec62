"""List, summarize, create and delete experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.text import is_filled
from modelyard.functions.times import from_millis
from modelyard.operators.changes import apply_once, with_created_by, assign_new_ids
from modelyard.plans.requests import is_action, count_requests_by_value
from modelyard.plans.tracking.records import (
    STATUS_COUNTS,
    live,
    live_experiment_names,
    deduplicate_runs,
)
from modelyard.sources.folders import output_folder
from modelyard.sources.tables import read_tables


def summarize_experiments(experiments: DataFrame, runs: DataFrame) -> DataFrame:
    """Return run counts by status and the earliest and latest run start time for each live experiment."""
    run_stats = (
        deduplicate_runs(
            runs.select("run_id", "experiment_id", "info.status", "info.start_time")
        )
        .groupBy("experiment_id")
        .agg(
            F.count("*").alias("total_runs"),
            *(
                F.count_if(F.col("status") == status).alias(name)
                for status, name in STATUS_COUNTS.items()
            ),
            from_millis(F.min("start_time")).alias("first_start"),
            from_millis(F.max("start_time")).alias("last_start"),
        )
    )
    summary = live_experiment_names(experiments).join(
        run_stats, "experiment_id", "left"
    )
    return summary.fillna(0, ["total_runs", *STATUS_COUNTS.values()])


def resolve_names(experiments: DataFrame, requests: DataFrame) -> DataFrame:
    """Return every live or requested experiment name, with its request count and matching live experiment, if any."""
    request_counts = count_requests_by_value(requests, "experiment_name", "name")
    return (
        live(experiments)
        .join(request_counts, "name", "full")
        .select(
            "name",
            F.isnotnull("experiment_id").alias("found"),
            "experiment_id",
            "artifact_location",
            "requests",
        )
        .fillna({"requests": 0})
    )


def merge_experiments(
    experiments: DataFrame, requests: DataFrame, last_id: int
) -> DataFrame:
    """Apply create and delete requests to the experiments, matching on name.

    Names are never reused, so only the first create and the last delete request for a name affect the result.
    """
    request_id = F.col("request_id")
    create_request_id = F.when(is_action("create_experiment"), request_id)
    changes_by_name = requests.groupBy(F.col("experiment_name").alias("name")).agg(
        F.min(create_request_id).alias("created_by"),
        F.min_by("artifact_location", create_request_id).alias("artifact_location"),
        F.max(F.when(is_action("delete_experiment"), request_id)).alias("deleted_by"),
    )
    existing = with_created_by(experiments).join(
        changes_by_name.select("name", "deleted_by"), "name", "left"
    )
    new_names = changes_by_name.filter(F.isnotnull("created_by")).join(
        experiments, "name", "left_anti"
    )
    created = assign_new_ids(new_names, last_id).select(
        *new_names.columns,
        F.col("id").cast("string").alias("experiment_id"),
        F.lit("active").alias("lifecycle_stage"),
    )
    is_deleted = F.isnotnull("deleted_by") & (
        F.isnull("created_by") | (F.col("deleted_by") > F.col("created_by"))
    )
    stage = F.when(is_deleted, "deleted").otherwise(F.col("lifecycle_stage"))
    return existing.unionByName(created).select(
        "name",
        "experiment_id",
        "artifact_location",
        stage.alias("lifecycle_stage"),
        "created_by",
    )


@entry_point
def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each live experiment's total, completed, failed and running runs."""
    return summarize_experiments(
        *read_tables(spark, data_dir, "experiments", "experiment_runs")
    )


@entry_point
def experiments_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the live experiments, and resolve every experiment name in the pending requests to its ID."""
    return resolve_names(*read_tables(spark, data_dir, "experiments", "write_requests"))


@entry_point
def experiment_changes_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply experiment create and delete requests, and return the updated experiment table."""
    experiments, requests = read_tables(
        spark, data_dir, "experiments", "write_requests"
    )
    pending = requests.filter(
        is_action("create_experiment", "delete_experiment")
        & is_filled(F.col("experiment_name"))
    )
    folder = output_folder(spark, output_dir, "experiments")
    return apply_once(
        folder,
        "experiments",
        experiments,
        pending,
        merge_experiments,
        "name",
        "experiment_id",
    )
