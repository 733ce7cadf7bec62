"""Flatten, summarize and search scheduled jobs and their nested settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.text import default_if_empty, sorted_json, format_yes_no
from modelyard.functions.times import from_known_millis
from modelyard.operators.search import Filters, Search
from modelyard.sources.folders import output_folder, replace
from modelyard.sources.tables import read_table, read_tables

UNMONITORED_JOB_FILTERS = (
    ("schedule", "!=", ""),
    ("email_notifications", "=", False),
    ("webhook_notifications", "=", False),
)


def flat_jobs(jobs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Flatten each job to one row and append ``extra_columns``. Notification flags only mean the setting exists."""
    return jobs.select(
        "job_id",
        default_if_empty(F.col("settings.name"), "Unnamed Job").alias("job_name"),
        from_known_millis(F.col("created_time")).alias("created_time"),
        "creator_user_name",
        F.col("settings.run_as.user_name").alias("run_as_user_name"),
        "settings.max_concurrent_runs",
        "settings.timeout_seconds",
        F.col("settings.schedule.quartz_cron_expression").alias("schedule"),
        F.isnotnull("settings.email_notifications").alias("email_notifications"),
        F.isnotnull("settings.webhook_notifications").alias("webhook_notifications"),
        F.col("settings.continuous.enabled").eqNullSafe(True).alias("continuous"),
        sorted_json(F.col("settings.tags")).alias("tags"),
        *extra_columns,
    )


def format_jobs_for_report(jobs: DataFrame) -> DataFrame:
    """Format each job's name, schedule and flags as display strings."""
    return flat_jobs(jobs).select(
        "job_id",
        "job_name",
        default_if_empty(F.col("schedule"), "Manual").alias("schedule"),
        format_yes_no(F.col("continuous")).alias("continuous"),
        format_yes_no(F.col("email_notifications")).alias("email"),
        format_yes_no(F.col("webhook_notifications")).alias("webhook"),
    )


def count_jobs(jobs: DataFrame) -> DataFrame:
    """Return one row of job counts: total, scheduled, continuous and per notification type."""
    return flat_jobs(jobs).agg(
        F.count("*").alias("total_jobs"),
        F.count("schedule").alias("scheduled_jobs"),
        F.count_if("continuous").alias("continuous_jobs"),
        F.count_if("email_notifications").alias("email_jobs"),
        F.count_if("webhook_notifications").alias("webhook_jobs"),
    )


def fetch_jobs(jobs: DataFrame, job_ids: DataFrame) -> DataFrame:
    """Return the jobs whose ``job_id`` appears in ``job_ids``, with the raw name and the settings as JSON."""
    return jobs.join(job_ids.select("job_id").distinct(), "job_id").select(
        "job_id",
        F.col("settings.name").alias("job_name"),
        from_known_millis(F.col("created_time")).alias("created_time"),
        "creator_user_name",
        F.to_json("settings").alias("settings"),
    )


def build_job_search(jobs: DataFrame) -> Search:
    """Build a search over nested job records that supports the ``flat_jobs`` columns and ``tags.<key>``."""
    records = flat_jobs(jobs, F.col("settings.tags").alias("tag_map"))
    key_accessors = {"tags": lambda key: F.try_element_at("tag_map", F.lit(key))}
    output_columns = ["job_id", "job_name", "creator_user_name", "schedule"]
    return Search(
        records, records.drop("tag_map").columns, key_accessors, output_columns
    )


@entry_point
def jobs_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all jobs and their settings as one flat table, and return it."""
    flattened = flat_jobs(read_table(spark, data_dir, "jobs"))
    return (
        output_folder(spark, output_dir, "flat_jobs")
        .commit(replace("jobs", flattened))
        .read("jobs")
    )


@entry_point
def job_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job counts: total, scheduled, continuous, with email notifications and with webhook notifications."""
    return count_jobs(read_table(spark, data_dir, "jobs"))


@entry_point
def job_details(
    spark: SparkSession, data_dir: str, *, result_state: str = "FAILED"
) -> DataFrame:
    """Fetch the name, creator and settings of jobs for which any poll reported the given result state."""
    jobs, polls = read_tables(spark, data_dir, "jobs", "job_runs")
    return fetch_jobs(jobs, polls.filter(F.col("state.result_state") == result_state))


@entry_point
def jobs_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    filters: Filters = UNMONITORED_JOB_FILTERS,
    by: str | None = None,
    descending: bool = False,
    count: int = 1000,
) -> DataFrame:
    """Filter jobs by settings and tags, defaulting to scheduled jobs without notifications.

    If ``by`` is set, sort the matches by that attribute and return the first ``count``.
    """
    search = build_job_search(read_table(spark, data_dir, "jobs"))
    return (
        search.first(by, count, descending, filters) if by else search.matching(filters)
    )
