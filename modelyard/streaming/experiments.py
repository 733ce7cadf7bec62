"""Streaming run counts per experiment, computed from status updates that may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.text import is_filled
from modelyard.plans.requests import is_action
from modelyard.plans.tracking.records import STATUS_COUNTS, live, deduplicate_runs
from modelyard.sources.folders import output_folder
from modelyard.sources.tables import read_stream, read_tables
from modelyard.streaming.state import run_and_publish_aggregation


def run_counts(
    runs: DataFrame, experiments: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count runs by status for each active experiment. A run's latest update overrides its stored status."""
    stored_runs = deduplicate_runs(
        runs.select("run_id", "experiment_id", "info.status")
    )
    current_status = F.coalesce("newest.status", "status")
    counts = (
        stored_runs.join(updates, "run_id", "left")
        .groupBy("experiment_id")
        .agg(
            F.count("*").alias("total_runs"),
            *(
                F.count_if(current_status == status).alias(name)
                for status, name in STATUS_COUNTS.items()
            ),
            F.count("newest").alias("updated_runs"),
        )
    )
    return (
        live(experiments)
        .select("experiment_id")
        .join(counts, "experiment_id", "left")
        .fillna(0)
    )


@entry_point
def stream_experiment_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain run counts by status for each active experiment as run updates arrive."""
    requests = read_stream(spark, data_dir, "write_requests", files_per_batch)
    updates = requests.filter(
        is_action("update_run") & F.isnotnull("run_id") & is_filled(F.col("status"))
    )
    latest_updates = updates.groupBy("run_id").agg(
        F.max(F.struct("request_id", "status")).alias("newest")
    )
    count_runs = partial(
        run_counts, *read_tables(spark, data_dir, "experiment_runs", "experiments")
    )
    return run_and_publish_aggregation(
        latest_updates,
        output_folder(spark, output_dir, "experiment_counts"),
        "run_counts",
        count_runs,
    )
