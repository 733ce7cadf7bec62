"""Streaming tables built from logged metric points."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.errors import InvalidInput
from modelyard.functions.numbers import finite_or_null, floor_to_multiple
from modelyard.functions.times import HOUR_MILLIS, MINUTE_MILLIS, from_millis
from modelyard.plans.tracking.metric_log import (
    CURVE_KEY,
    latest_points,
    read_received_points,
    store_points,
    find_unknown_runs,
)
from modelyard.plans.tracking.records import map_runs_to_experiments
from modelyard.sources.folders import TableWrite, output_folder
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import read_stream, read_table
from modelyard.streaming.sinks import drain_stream
from modelyard.streaming.state import run_and_publish_aggregation


def hourly_statistics(runs: DataFrame, per_run: DataFrame) -> DataFrame:
    """Roll up hourly metric aggregates from runs to experiments. Pre-aggregating per run limits skew in the join."""
    points = F.sum("points")
    finite_points = F.sum("finite_points")
    return (
        per_run.join(map_runs_to_experiments(runs), "run_id")
        .groupBy("experiment_id", "key", from_millis(F.col("hour")).alias("hour_start"))
        .agg(
            points.alias("points"),
            (points - finite_points).alias("broken_points"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.try_divide(F.sum("value_sum"), finite_points).alias("mean_value"),
        )
    )


def _merge_periods(periods: DataFrame, group_column: str) -> DataFrame:
    return periods.groupBy("run_id", group_column).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("points").alias("points"),
        F.max("last_step").alias("last_step"),
    )


def aggregate_by_time_slot(points: DataFrame, gap_millis: int) -> DataFrame:
    """Aggregate each run's points into time slots of ``gap_millis``, which are too short to span two sessions."""
    point_periods = points.select(
        "run_id",
        floor_to_multiple(F.col("timestamp"), gap_millis).alias("slot"),
        F.col("timestamp").alias("first_at"),
        F.col("timestamp").alias("last_at"),
        F.lit(1).alias("points"),
        F.col("step").alias("last_step"),
    )
    return _merge_periods(point_periods, "slot")


def sessions(periods: DataFrame, gap_millis: int) -> DataFrame:
    """Sessionize the output of ``aggregate_by_time_slot``, merging a run's periods at most ``gap_millis`` apart.

    Each window partition has one row per slot, so its size depends on the run's duration, not its point count.
    """
    run_window = Window.partitionBy("run_id").orderBy("first_at")
    with_gap_flag = periods.withColumn(
        "after_pause",
        F.col("first_at") - F.lag("last_at").over(run_window) > gap_millis,
    )
    merged = _merge_periods(
        with_gap_flag.withColumn("session", F.count_if("after_pause").over(run_window)),
        "session",
    )
    return merged.drop("session").withColumns(
        {name: from_millis(F.col(name)) for name in ("first_at", "last_at")}
    )


@entry_point
def stream_metric_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate incoming points, write them to the metric history or quarantine, and return a summary per run."""
    folder = output_folder(spark, output_dir, "ingested_metrics")
    runs = read_table(spark, data_dir, "experiment_runs")
    points = read_stream(spark, data_dir, "metric_points", files_per_batch)

    def store_new_points(batch: DataFrame) -> list[TableWrite]:
        # Materialize: the batch may be evaluated only once, and unknown runs must be found before points are written.
        new_points = materialize(batch.select(*points.columns))
        return [store_points(new_points, find_unknown_runs(new_points, runs))]

    # Normalize signed zeros and NaNs before deduplicating, because the state store compares keys bitwise.
    normalized = points.withColumn(
        "plain_value", F.nanvl(F.col("value") + 0.0, F.lit(math.nan))
    )
    drain_stream(
        normalized.dropDuplicates(normalized.drop("value").columns),
        folder,
        store_new_points,
    )
    is_stored = F.isnull("reason")
    return (
        read_received_points(folder)
        .groupBy("run_id")
        .agg(
            F.count_if(is_stored).alias("stored"),
            F.count("reason").alias("quarantined"),
            F.count_distinct(F.when(is_stored, F.col("key"))).alias("metrics"),
            from_millis(F.max(F.when(is_stored, F.col("timestamp")))).alias(
                "last_logged_at"
            ),
        )
    )


@entry_point
def stream_latest_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest value for each run and metric as points arrive."""

    def flatten(curves: DataFrame) -> DataFrame:
        logged_at = from_millis(F.col("latest.timestamp")).alias("logged_at")
        return curves.select(*CURVE_KEY, "latest.value", "latest.step", logged_at)

    latest = latest_points(
        read_stream(spark, data_dir, "metric_points", files_per_batch)
    )
    return run_and_publish_aggregation(
        latest,
        output_folder(spark, output_dir, "latest_metrics"),
        "latest_metrics",
        flatten,
    )


@entry_point
def stream_metric_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain hourly statistics per experiment and metric, updating them when late points arrive."""
    points = read_stream(spark, data_dir, "metric_points", files_per_batch).dropna(
        subset="timestamp"
    )
    value = finite_or_null(F.col("value"))
    per_run = points.groupBy(
        *CURVE_KEY, floor_to_multiple(F.col("timestamp"), HOUR_MILLIS).alias("hour")
    ).agg(
        F.count("*").alias("points"),
        F.count(value).alias("finite_points"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sum(value).alias("value_sum"),
    )
    roll_up = partial(hourly_statistics, read_table(spark, data_dir, "experiment_runs"))
    return run_and_publish_aggregation(
        per_run,
        output_folder(spark, output_dir, "hourly_metrics"),
        "hourly_metrics",
        roll_up,
    )


@entry_point
def stream_run_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = 30,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of each run's logging sessions; a late point can merge two sessions."""
    if gap_minutes < 1:
        raise InvalidInput(f"the gap must be at least one minute, not {gap_minutes}")
    gap_millis = gap_minutes * MINUTE_MILLIS
    points = read_stream(spark, data_dir, "metric_points", files_per_batch).dropna(
        subset="timestamp"
    )
    folder = output_folder(spark, output_dir, f"run_sessions_{gap_minutes}_minutes")
    return run_and_publish_aggregation(
        aggregate_by_time_slot(points, gap_millis),
        folder,
        "sessions",
        partial(sessions, gap_millis=gap_millis),
    )
