"""Filters and column accessors for stored experiments, runs and models, shared by all tracking jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.entries import last_value
from modelyard.functions.text import default_if_empty
from modelyard.functions.times import from_known_millis, from_millis
from modelyard.operators.joins import join_many_to_one

# Maps each run status to its count column. Other statuses count only toward the total.
STATUS_COUNTS = {
    "FINISHED": "completed_runs",
    "FAILED": "failed_runs",
    "RUNNING": "running_runs",
}


def live(experiments: DataFrame) -> DataFrame:
    """Return the live experiments, filtering out soft-deleted ones."""
    return experiments.filter(F.col("lifecycle_stage") != "deleted")


def live_experiment_names(experiments: DataFrame) -> DataFrame:
    """Return the ``experiment_id`` and ``experiment_name`` of each live experiment."""
    return live(experiments).select(
        "experiment_id", F.col("name").alias("experiment_name")
    )


def filter_by_live_experiments(records: DataFrame, experiments: DataFrame) -> DataFrame:
    """Filter runs or models to those in live experiments, and add ``experiment_name``."""
    return join_many_to_one(
        records, live_experiment_names(experiments), ["experiment_id"], "inner"
    )


def filter_by_experiment(
    records: DataFrame, experiments: DataFrame, experiment_name: str
) -> DataFrame:
    """Filter runs or models to the named live experiment. The result is empty if there is no such experiment.

    The name is resolved to an ID first so that the filter can be pushed down to the scan.
    """
    experiment_id = (
        live(experiments)
        .filter(F.col("name") == experiment_name)
        .agg(F.min("experiment_id"))
        .first()[0]
    )
    return records.filter(F.col("experiment_id") == experiment_id)


def deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Deduplicate runs by ``run_id``.

    This triggers a shuffle, so filter first. That is safe because a run's duplicates all match the same filters.
    """
    return runs.dropDuplicates(["run_id"])


def run_ids(runs: DataFrame) -> DataFrame:
    """Return the distinct ``run_id`` values."""
    return runs.select("run_id").distinct()


def map_runs_to_experiments(runs: DataFrame) -> DataFrame:
    """Return one row per ``run_id``, with its ``experiment_id``."""
    return runs.select("run_id", "experiment_id").distinct()


def metric(key: str) -> Column:
    """Return a run's value for the given metric."""
    return last_value(F.col("data.metrics"), key)


def param(key: str) -> Column:
    """Return a run's value for the given parameter."""
    return last_value(F.col("data.params"), key)


def tag(key: str) -> Column:
    """Return a run's value for the given tag."""
    return last_value(F.col("data.tags"), key)


def start_time() -> Column:
    """Return a run's start timestamp. Unlike in other time fields, 0 means the Unix epoch rather than unset."""
    return from_millis(F.col("info.start_time")).alias("start_time")


def end_time() -> Column:
    """Return a run's end timestamp, or null if it has not ended."""
    return from_known_millis(F.col("info.end_time")).alias("end_time")


def run_fields() -> list[Column]:
    """Return a run's flattened ``run_name``, ``status``, ``start_time`` and ``end_time`` columns."""
    return [
        F.col("info.run_name"),
        default_if_empty(F.col("info.status"), None).alias("status"),
        start_time(),
        end_time(),
    ]


def model_metric(dataset: str, key: str) -> Column:
    """Return a model's value for a metric on a dataset. Pass ``""`` for metrics without a dataset."""
    dataset_metrics = F.filter(
        "info.metrics",
        lambda entry: default_if_empty(entry["dataset_name"], "") == dataset,
    )
    return last_value(dataset_metrics, key)


def model_fields() -> list[Column]:
    """Return a model's flattened ``model_name``, creation and update timestamps, ``user_id`` and ``description``."""
    return [
        F.col("info.name").alias("model_name"),
        from_known_millis(F.col("info.creation_timestamp")).alias("creation_timestamp"),
        from_known_millis(F.col("info.last_updated_timestamp")).alias(
            "last_updated_timestamp"
        ),
        F.col("info.user_id"),
        default_if_empty(F.col("info.description"), "").alias("description"),
    ]
