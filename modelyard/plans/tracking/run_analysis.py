"""Analyze the final metrics in run records: trends, best runs and parameter effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.entries import last_entries
from modelyard.functions.numbers import is_finite, is_number, min_max_mean_aggs
from modelyard.operators.joins import with_group_totals
from modelyard.operators.ordered import top_rows_per_group
from modelyard.plans.tracking.records import (
    live_experiment_names,
    metric,
    deduplicate_runs,
    start_time,
)
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import read_table, read_tables


def to_plot_rows(runs: DataFrame) -> DataFrame:
    """Return one row per run and metric, excluding null and NaN values."""
    distinct_runs = deduplicate_runs(
        runs.select(
            "run_id", "experiment_id", "info.run_name", start_time(), "data.metrics"
        )
    )
    return (
        distinct_runs.select(
            "*",
            F.inline(last_entries(F.col("metrics"))).alias(
                "metric_name", "metric_value"
            ),
        )
        .filter(is_number(F.col("metric_value")))
        .select(
            "run_id",
            "metric_name",
            "experiment_id",
            "run_name",
            "start_time",
            "metric_value",
        )
    )


def daily_timeline(runs: DataFrame) -> DataFrame:
    """Aggregate finite values by experiment, metric and run start date, and add the running min and max."""
    daily_stats = (
        to_plot_rows(runs.filter(F.isnotnull("info.start_time")))
        .filter(is_finite(F.col("metric_value")))
        .groupBy(
            "experiment_id",
            "metric_name",
            F.col("start_time").cast("date").alias("day"),
        )
        .agg(
            F.count("*").alias("runs"),
            *min_max_mean_aggs(F.col("metric_value"), "value"),
        )
    )
    # After aggregation, each window partition has at most one row per day, regardless of experiment size.
    window = Window.partitionBy("experiment_id", "metric_name").orderBy("day")
    return daily_stats.withColumns(
        {
            "lowest_so_far": F.min("min_value").over(window),
            "highest_so_far": F.max("max_value").over(window),
        }
    )


def _scored_runs(runs: DataFrame, metric_key: str) -> DataFrame:
    """Return the deduplicated finished runs that have a finite ``score`` for the metric."""
    finished = runs.filter(F.col("info.status") == "FINISHED")
    scored = finished.select(
        "run_id",
        "experiment_id",
        "info.run_name",
        "data.params",
        metric(metric_key).alias("score"),
    )
    return deduplicate_runs(scored.filter(is_finite(F.col("score"))))


def best_runs(runs: DataFrame, experiments: DataFrame, metric_key: str) -> DataFrame:
    """Return each live experiment's finished run with the lowest metric value, and its margin over the second best."""
    candidates = _scored_runs(runs, metric_key)

    def value_at_rank(rank: int, value: Column) -> Column:
        return F.any_value(F.when(F.col("place") == rank, value), ignoreNulls=True)

    top_runs = (
        top_rows_per_group(
            candidates, ["experiment_id"], ["score", "run_id"], 2, "place"
        )
        .groupBy("experiment_id")
        .agg(
            value_at_rank(1, F.struct("run_id", "run_name", "score", "params")).alias(
                "best"
            ),
            value_at_rank(2, F.col("score")).alias("runner_up"),
        )
    )
    candidate_counts = candidates.groupBy("experiment_id").agg(
        F.count("*").alias("candidates")
    )
    return (
        top_runs.join(candidate_counts, "experiment_id")
        .join(live_experiment_names(experiments), "experiment_id")
        .select(
            "experiment_name",
            "candidates",
            "best.run_id",
            "best.run_name",
            F.col("best.score").alias(metric_key),
            (F.col("runner_up") - F.col("best.score")).alias("margin"),
            F.sort_array(last_entries(F.col("best.params"))).alias("params"),
        )
    )


def parameter_effects(runs: DataFrame, metric_key: str) -> DataFrame:
    """Return a metric's min, max and mean over finished runs, grouped by experiment, parameter key and value."""
    param_entries = F.inline(last_entries(F.col("params"))).alias(
        "param_key", "param_value"
    )
    stats_by_value = (
        _scored_runs(runs, metric_key)
        .select("experiment_id", "score", param_entries)
        .filter(F.isnotnull("param_value"))
        .groupBy("experiment_id", "param_key", "param_value")
        .agg(F.count("*").alias("runs"), *min_max_mean_aggs(F.col("score"), metric_key))
    )
    value_count = F.count("*").alias("values_tried")
    return with_group_totals(
        materialize(stats_by_value), ["experiment_id", "param_key"], value_count
    )


@entry_point
def metrics_plot_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the metrics of all runs to long format for a timeline chart."""
    return to_plot_rows(read_table(spark, data_dir, "experiment_runs"))


@entry_point
def metric_timeline_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each experiment's metrics by day, with the running min and max."""
    return daily_timeline(read_table(spark, data_dir, "experiment_runs"))


@entry_point
def experiment_best_run(
    spark: SparkSession, data_dir: str, *, loss: str = "val_loss"
) -> DataFrame:
    """Find each live experiment's best finished run, with its parameters and its margin over the second best."""
    return best_runs(
        *read_tables(spark, data_dir, "experiment_runs", "experiments"), loss
    )


@entry_point
def param_effect_summary(
    spark: SparkSession, data_dir: str, *, loss: str = "val_loss"
) -> DataFrame:
    """Summarize a loss metric by parameter value within each experiment."""
    return parameter_effects(read_table(spark, data_dir, "experiment_runs"), loss)
