"""Streaming tables built from job run polls."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.operators.joins import join_many_to_one
from modelyard.plans.jobs.runs import FAILURE_STATES, flat_run_fields
from modelyard.plans.jobs.settings import flat_jobs
from modelyard.sources.folders import output_folder
from modelyard.sources.tables import read_stream, read_table
from modelyard.streaming.sinks import append_deduplicated
from modelyard.streaming.state import run_and_publish_aggregation

CHANNELS = ("email", "webhook")

_FAILURE_COLUMNS = ("run_id", "job_id", "result_state")


def alerts(failures: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return one row per failure and notification channel configured for its job."""
    channels = F.array_compact(
        F.array(
            *(
                F.when(F.col(f"{channel}_notifications"), channel)
                for channel in CHANNELS
            )
        )
    )
    job_channels = flat_jobs(jobs).select(
        "job_id", "job_name", channels.alias("channels")
    )
    failures_with_channels = join_many_to_one(
        failures, job_channels, ["job_id"], "inner"
    )
    return failures_with_channels.select(
        *_FAILURE_COLUMNS, F.explode("channels").alias("channel"), "job_name"
    )


@entry_point
def stream_job_run_states(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a flat table of each job run's latest state; a late poll never overwrites a newer one."""

    def flatten(runs: DataFrame) -> DataFrame:
        return runs.select("run_id", "poll.*").select(
            "run_id", "job_id", *flat_run_fields(), "fetched_at"
        )

    polls = read_stream(spark, data_dir, "job_runs", files_per_batch)
    poll = F.struct("fetched_at", *polls.drop("run_id", "fetched_at").columns)
    latest_polls = polls.groupBy("run_id").agg(F.max(poll).alias("poll"))
    return run_and_publish_aggregation(
        latest_polls,
        output_folder(spark, output_dir, "job_run_states"),
        "job_run_states",
        flatten,
    )


@entry_point
def stream_job_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Record one alert per failed job run and channel, deduplicated across polls. No notifications are sent."""
    polls = read_stream(spark, data_dir, "job_runs", files_per_batch).select(
        "run_id", "job_id", "state.result_state"
    )
    failures = polls.filter(F.col("result_state").isin(*FAILURE_STATES))
    build_alerts = partial(alerts, jobs=read_table(spark, data_dir, "jobs"))
    return append_deduplicated(
        failures,
        output_folder(spark, output_dir, "job_alerts"),
        "alerts",
        _FAILURE_COLUMNS,
        build_alerts,
    )
