"""Analyze logged metric history. A curve is the series of points for one run and metric key, and may be very long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.errors import InvalidInput
from modelyard.functions.numbers import (
    equal_width_bucket,
    finite_or_null,
    is_finite,
    min_max_mean_aggs,
)
from modelyard.functions.sketches import hll_sketch, approx_quantiles
from modelyard.functions.times import (
    SECOND_MILLIS,
    from_millis,
    nullify_unset_millis,
    format_year_month,
    parse_millis,
    utc_day,
)
from modelyard.operators.groups import summarize_distinct
from modelyard.operators.joins import join_group_totals, join_many_to_one
from modelyard.plans.tracking.metric_log import CURVE_KEY, point_order
from modelyard.plans.tracking.records import map_runs_to_experiments, deduplicate_runs
from modelyard.sources.tables import read_table, read_tables


def _filter_plottable_points(points: DataFrame) -> DataFrame:
    return points.filter(F.isnotnull("step") & is_finite(F.col("value")))


def summarize_curves(points: DataFrame) -> DataFrame:
    """Return each curve's point counts and its min, max, mean, first and latest value, ignoring duplicate points."""
    finite_value = finite_or_null(F.col("value"))

    def aggregate_curves(distinct_points: DataFrame) -> DataFrame:
        return distinct_points.groupBy(*CURVE_KEY).agg(
            F.count("*").alias("points"),
            F.count(finite_value).alias("finite_points"),
            *min_max_mean_aggs(finite_value, "value"),
            F.min(point_order())["value"].alias("first_value"),
            F.max(point_order())["value"].alias("latest_value"),
        )

    return summarize_distinct(points, CURVE_KEY, aggregate_curves)


def downsample_curves(points: DataFrame, buckets: int) -> DataFrame:
    """Split each curve into equal-width step buckets, and return the min, max and mean value per bucket."""
    if buckets < 1:
        raise InvalidInput(f"the number of buckets must be positive, not {buckets}")
    bucket = equal_width_bucket(
        F.col("step"), F.col("lowest"), F.col("highest"), buckets
    )

    def aggregate_buckets(distinct_points: DataFrame) -> DataFrame:
        return distinct_points.groupBy(*CURVE_KEY, bucket.alias("bucket")).agg(
            F.count("*").alias("points"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
            *min_max_mean_aggs(F.col("value"), "value"),
        )

    return summarize_distinct(
        _filter_plottable_points(points),
        CURVE_KEY,
        aggregate_buckets,
        lowest=F.min("step"),
        highest=F.max("step"),
    )


def find_best_steps(
    points: DataFrame, validation_key: str, training_key: str
) -> DataFrame:
    """Return each run's earliest step with minimum validation loss, and the latest training loss as of that step."""
    losses = _filter_plottable_points(points).filter(
        F.col("key").isin(validation_key, training_key)
    )
    is_validation = F.col("key") == validation_key
    best_steps = (
        losses.groupBy("run_id")
        .agg(
            F.count("*").alias("count"),
            F.min(F.when(is_validation, F.struct("value", "step"))).alias("best"),
        )
        .select(
            "run_id",
            "count",
            F.col("best.step").alias("best_step"),
            F.col("best.value").alias("best_val_loss"),
        )
    )
    is_after_best = F.col("step") > F.col("best_step")
    return (
        join_group_totals(losses, best_steps, ["run_id"])
        .filter(
            F.when(is_validation, F.col("step") >= F.col("best_step")).otherwise(
                ~is_after_best
            )
        )
        .groupBy("run_id", "best_step", "best_val_loss")
        .agg(
            F.max("step").alias("last_step"),
            F.count_distinct(F.when(is_after_best, F.col("step"))).alias("later_steps"),
            F.max(F.when(~is_validation, point_order()))["value"].alias("train_loss"),
        )
    )


def detect_stale_runs(
    runs: DataFrame, points: DataFrame, as_of_millis: int, patience_seconds: float
) -> DataFrame:
    """Return each running run's last activity time, flagging runs with no activity within ``patience_seconds``."""
    running = runs.filter(F.col("info.status") == "RUNNING").select(
        "run_id", "experiment_id", "info.start_time"
    )
    last_logged = points.groupBy("run_id").agg(
        F.max(nullify_unset_millis(F.col("timestamp"))).alias("last_logged")
    )
    last_seen = F.greatest(nullify_unset_millis(F.col("start_time")), "last_logged")
    idle_seconds = (F.lit(as_of_millis) - last_seen) / SECOND_MILLIS
    return (
        deduplicate_runs(running)
        .join(last_logged, "run_id", "left")
        .select(
            "run_id",
            "experiment_id",
            from_millis(last_seen).alias("last_seen"),
            idle_seconds.alias("silent_seconds"),
            (idle_seconds.isNull() | (idle_seconds > patience_seconds)).alias(
                "stalled"
            ),
        )
    )


def metric_quantiles(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Estimate p5, p50 and p95 of the finite values per experiment and metric, with at most 0.1% rank error."""
    finite_points = points.filter(is_finite(F.col("value"))).select(*CURVE_KEY, "value")
    return (
        join_many_to_one(
            finite_points, map_runs_to_experiments(runs), ["run_id"], "inner"
        )
        .groupBy("experiment_id", "key")
        .agg(
            F.count("*").alias("points"),
            *approx_quantiles(F.col("value"), 0.001, p05=0.05, p50=0.5, p95=0.95),
        )
    )


def active_runs(points: DataFrame) -> DataFrame:
    """Return point counts and approximate distinct run counts per day, per month and overall.

    A single scan builds daily HyperLogLog sketches, which are merged for the coarser grains. A point
    with an out-of-range timestamp has no day or month, and counts only toward the overall total.
    """
    daily_sketches = (
        points.filter(F.isnotnull("timestamp"))
        .groupBy(utc_day(F.col("timestamp")).alias("day"))
        .agg(F.count("*").alias("points"), hll_sketch(F.col("run_id")).alias("runs"))
    )
    periods = {
        "day": F.col("day").cast("string"),
        "month": format_year_month(F.col("day")),
        "all": F.lit("all"),
    }
    grains = F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), label.alias("period"))
            for grain, label in periods.items()
        )
    )
    return (
        daily_sketches.select(F.inline(grains), "points", "runs")
        .filter(F.isnotnull("period"))
        .groupBy("grain", "period")
        .agg(
            F.sum("points").alias("points"),
            F.hll_sketch_estimate(F.hll_union_agg("runs")).alias("active_runs"),
        )
    )


@entry_point
def metric_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the logged history of every run and metric."""
    return summarize_curves(read_table(spark, data_dir, "metric_points"))


@entry_point
def metric_curve_downsample(
    spark: SparkSession, data_dir: str, *, buckets: int = 20
) -> DataFrame:
    """Downsample every logged curve into buckets for plotting, preserving its min and max values."""
    return downsample_curves(read_table(spark, data_dir, "metric_points"), buckets)


@entry_point
def best_step_per_run(
    spark: SparkSession,
    data_dir: str,
    *,
    validation_key: str = "val_loss",
    training_key: str = "train_loss",
) -> DataFrame:
    """Find the step at which each run's validation loss was lowest, and the training loss at that point."""
    return find_best_steps(
        read_table(spark, data_dir, "metric_points"), validation_key, training_key
    )


@entry_point
def stalled_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = "2025-07-01",
    patience_seconds: float = 86_400.0,
) -> DataFrame:
    """Flag runs that are still marked as running but have been inactive for more than ``patience_seconds``."""
    runs, points = read_tables(spark, data_dir, "experiment_runs", "metric_points")
    return detect_stale_runs(runs, points, parse_millis(as_of), patience_seconds)


@entry_point
def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of every metric in each experiment, for chart scales and outlier checks."""
    return metric_quantiles(
        *read_tables(spark, data_dir, "metric_points", "experiment_runs")
    )


@entry_point
def approx_active_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct runs log metrics per day, per month and overall."""
    return active_runs(read_table(spark, data_dir, "metric_points"))
