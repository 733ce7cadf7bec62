"""Job reliability, duration and concurrency metrics. Runs may be heavily skewed towards a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.sketches import approx_quantiles
from modelyard.functions.times import (
    SECOND_MILLIS,
    from_millis,
    format_year_month,
    utc_day,
)
from modelyard.operators.joins import join_many_to_one
from modelyard.operators.ordered import with_running_min, with_running_sum
from modelyard.plans.jobs.runs import current_runs, duration, has_sound_times
from modelyard.sources.tables import read_table, read_tables


def reliability(jobs: DataFrame, polls: DataFrame) -> DataFrame:
    """Compute success and failure counts, duration statistics and timeout overruns for each job."""
    timeouts = jobs.select("job_id", "settings.timeout_seconds").filter(
        F.col("timeout_seconds") > 0
    )
    runs = current_runs(polls).select(
        "job_id", "run_id", "succeeded", "failed", duration().alias("duration")
    )
    success_count = F.count_if("succeeded")
    failure_count = F.count_if("failed")
    job_metrics = (
        join_many_to_one(
            runs, timeouts, ["job_id"], key_counts=polls.groupBy("job_id").count()
        )
        .groupBy("job_id")
        .agg(
            F.count("*").alias("runs"),
            success_count.alias("succeeded"),
            failure_count.alias("failed"),
            F.try_divide(success_count, success_count + failure_count).alias(
                "success_rate"
            ),
            F.avg("duration").alias("mean_duration"),
            F.max("duration").alias("max_duration"),
            F.count_if(F.col("duration") > F.col("timeout_seconds")).alias(
                "over_timeout"
            ),
        )
    )
    all_jobs = jobs.select("job_id").join(job_metrics, "job_id", "left")
    return all_jobs.fillna(0, ["runs", "succeeded", "failed", "over_timeout"])


def find_failure_streaks(polls: DataFrame, shortest: int) -> DataFrame:
    """Find each job's streaks of at least ``shortest`` consecutive failures.

    Streaks are identified by grouping failures on the next successful run. Runs that neither
    succeeded nor failed are ignored.
    """
    runs = current_runs(polls).filter(
        (F.col("start_time") > 0) & (F.col("succeeded") | F.col("failed"))
    )
    sort_key = F.struct("start_time", "run_id")
    with_next_success = with_running_min(
        runs.select("job_id", "start_time", "run_id", "failed"),
        ["job_id"],
        [F.desc("start_time"), F.desc("run_id")],
        F.when(~F.col("failed"), sort_key),
        "next_success",
    )
    return (
        with_next_success.filter("failed")
        .groupBy("job_id", "next_success")
        .agg(
            F.count("*").alias("failures"),
            F.min(sort_key).alias("first"),
            F.max("start_time").alias("last_start"),
        )
        .filter(F.col("failures") >= shortest)
        .select(
            "job_id",
            F.col("first.run_id").alias("first_run_id"),
            "failures",
            from_millis(F.col("first.start_time")).alias("first_start"),
            from_millis(F.col("last_start")).alias("last_start"),
            from_millis(F.col("next_success.start_time")).alias("recovered_at"),
        )
    )


def find_concurrency_peaks(jobs: DataFrame, polls: DataFrame) -> DataFrame:
    """Find each job's peak concurrency, when it was first reached, and whether it exceeded the job's limit.

    End events sort before start events with the same timestamp, so back-to-back runs don't overlap.
    """
    runs = current_runs(polls).filter(
        has_sound_times() & (F.col("end_time") > F.col("start_time"))
    )
    event_columns = F.stack(
        F.lit(2), "start_time", F.lit(1), "end_time", F.lit(-1)
    ).alias("at", "change")
    events = runs.select("job_id", "run_id", event_columns)
    peaks = (
        with_running_sum(
            events, ["job_id"], ["at", "change", "run_id"], F.col("change"), "active"
        )
        .filter(F.col("change") > 0)
        .groupBy("job_id")
        .agg(
            F.count("*").alias("runs"),
            F.max("active").alias("peak"),
            from_millis(F.min_by("at", F.struct(-F.col("active"), "at"))).alias(
                "first_peak_at"
            ),
        )
    )
    with_limits = peaks.join(
        jobs.select("job_id", "settings.max_concurrent_runs"), "job_id"
    )
    return with_limits.withColumn(
        "over_limit", (F.col("peak") > F.col("max_concurrent_runs")).eqNullSafe(True)
    )


def runtime_by_tag(jobs: DataFrame, polls: DataFrame) -> DataFrame:
    """Aggregate monthly run time by job tag. Untagged jobs are grouped under an empty key and value.

    Runs whose start time is outside the timestamp range are grouped under a null month.
    """
    monthly_runtime = (
        current_runs(polls)
        .filter(has_sound_times())
        .groupBy(
            "job_id", F.trunc(utc_day(F.col("start_time")), "month").alias("month")
        )
        .agg(
            F.count("*").alias("runs"),
            F.sum((F.col("end_time") - F.col("start_time")).cast("double")).alias(
                "millis"
            ),
        )
    )
    return (
        monthly_runtime.join(jobs.select("job_id", "settings.tags"), "job_id")
        .select(
            "month",
            "runs",
            "millis",
            F.explode_outer("tags").alias("tag_key", "tag_value"),
        )
        .fillna("")
        .groupBy("tag_key", "tag_value", "month")
        .agg(
            F.count("*").alias("jobs"),
            F.sum("runs").alias("runs"),
            (F.sum("millis") / SECOND_MILLIS).alias("total_seconds"),
        )
        .withColumn("month", format_year_month(F.col("month")))
    )


def duration_quantiles(polls: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 durations of each job's successful runs, with a rank error of at most 0.02%."""
    return (
        current_runs(polls)
        .filter(F.col("succeeded") & has_sound_times())
        .groupBy("job_id")
        .agg(
            F.count("*").alias("runs"),
            *approx_quantiles(duration(), 0.0002, p50=0.5, p90=0.9, p99=0.99),
        )
    )


@entry_point
def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's success rate, run durations and timeout overruns."""
    return reliability(*read_tables(spark, data_dir, "jobs", "job_runs"))


@entry_point
def job_failure_streaks(
    spark: SparkSession, data_dir: str, *, shortest: int = 2
) -> DataFrame:
    """Find each job's streaks of consecutive failed runs, and when it recovered."""
    return find_failure_streaks(read_table(spark, data_dir, "job_runs"), shortest)


@entry_point
def job_concurrency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job's peak number of concurrent runs with its configured limit."""
    return find_concurrency_peaks(*read_tables(spark, data_dir, "jobs", "job_runs"))


@entry_point
def job_runtime_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly run time for each job tag, such as team or environment."""
    return runtime_by_tag(*read_tables(spark, data_dir, "jobs", "job_runs"))


@entry_point
def approx_job_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's median and tail run durations for timeout tuning."""
    return duration_quantiles(read_table(spark, data_dir, "job_runs"))
