"""Search runs and models by id, filters or rank. Searches treat NaN metric values as null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.entries import last_value
from modelyard.functions.model_columns import STANDARD_COLUMNS
from modelyard.functions.times import display_time
from modelyard.operators.joins import join_many_to_one
from modelyard.operators.search import Filters, Search
from modelyard.plans.requests import is_action
from modelyard.plans.tracking.records import (
    end_time,
    metric,
    model_fields,
    deduplicate_runs,
    param,
    start_time,
    tag,
)
from modelyard.plans.tracking.wide_models import (
    resolve_column_collisions,
    metrics_by_column,
    with_shadowed_metrics,
)
from modelyard.sources.tables import read_table, read_tables

PROMISING_RUN_FILTERS = (
    ("status", "=", "FINISHED"),
    ("start_time", ">=", "2025-02-01"),
    ("start_time", "<", "2025-06-01"),
    ("run_name", "not contains", "baseline"),
    ("metrics.val_loss", "<", 0.6),
    ("params.learning_rate", "in", ("0.003", "0.01", "0.03")),
)

RECENT_GOOD_MODEL_FILTERS = (
    ("creation_timestamp", ">=", "2025-03-01"),
    ("metrics.test_r2_score", ">=", 0.5),
)


def _nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None))


def build_run_search(runs: DataFrame) -> Search:
    """Build a search over nested runs by field, ``metrics.<key>``, ``params.<key>`` and ``tags.<key>``."""
    records = runs.select(
        "run_id",
        "experiment_id",
        "info.run_name",
        "info.status",
        start_time(),
        end_time(),
        "data",
    )
    accessors = {
        "metrics": lambda key: _nan_to_null(metric(key)),
        "params": param,
        "tags": tag,
    }
    output_columns = ["run_id", "experiment_id", "run_name"]
    return Search(
        records,
        records.drop("data").columns,
        accessors,
        output_columns,
        has_copies=True,
    )


def build_model_search(models: DataFrame) -> Search:
    """Build a search over nested models by field, ``params.<key>`` and ``metrics.<column name>``.

    Each metric resolves to the value of its column in the wide table of the model's experiment.
    """

    def get_metric_value(column_name: str) -> Column:
        matches = F.filter(
            metrics_by_column(), lambda entry: entry["key"] == column_name
        )
        return _nan_to_null(F.try_element_at(matches, F.lit(-1))["value"])

    records = with_shadowed_metrics(models, resolve_column_collisions(models)).select(
        "*", *model_fields()
    )
    accessors = {
        "metrics": get_metric_value,
        "params": lambda key: last_value(F.col("info.parameters"), key),
    }
    output_columns = ["model_id", "experiment_id", "model_name", "creation_timestamp"]
    return Search(
        records, ["experiment_id", *STANDARD_COLUMNS], accessors, output_columns
    )


def fetch_runs(runs: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return the deduplicated stored records of the runs whose ``run_id`` is in ``requested_ids``."""
    matched_runs = join_many_to_one(
        runs, requested_ids.select("run_id").distinct(), ["run_id"], "left_semi"
    )
    return deduplicate_runs(matched_runs).select(
        "run_id", "experiment_id", "info.*", "data.*"
    )


@entry_point
def runs_filter(
    spark: SparkSession, data_dir: str, *, filters: Filters = PROMISING_RUN_FILTERS
) -> DataFrame:
    """Search all runs with filters on fields, metrics, parameters and tags."""
    return build_run_search(read_table(spark, data_dir, "experiment_runs")).matching(
        filters, ["start_time"]
    )


@entry_point
def runs_top_k(
    spark: SparkSession,
    data_dir: str,
    *,
    by: str = "metrics.val_loss",
    descending: bool = False,
    count: int = 1000,
    filters: Filters = (),
) -> DataFrame:
    """Sort the matching runs by a field, metric, parameter or tag, and return the first ``count``."""
    return build_run_search(read_table(spark, data_dir, "experiment_runs")).first(
        by, count, descending, filters
    )


@entry_point
def models_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    filters: Filters = RECENT_GOOD_MODEL_FILTERS,
    by: str | None = None,
    descending: bool = False,
    count: int = 1000,
) -> DataFrame:
    """Search all logged models with filters on fields, metrics and parameters.

    If ``by`` is set, the matches are sorted by that attribute and the first ``count`` are returned.
    """
    search = build_model_search(read_table(spark, data_dir, "logged_models"))
    return (
        search.first(by, count, descending, filters) if by else search.matching(filters)
    )


@entry_point
def runs_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the stored records of the runs referenced by pending write requests."""
    runs, requests = read_tables(spark, data_dir, "experiment_runs", "write_requests")
    return fetch_runs(runs, requests.filter(is_action("update_run", "log_param")))


@entry_point
def timestamp_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the start and end time of every run for display."""
    runs = read_table(spark, data_dir, "experiment_runs")
    return deduplicate_runs(
        runs.select("run_id", "info.start_time", "info.end_time")
    ).select(
        "run_id",
        display_time(F.col("start_time")).alias("started"),
        display_time(F.col("end_time")).alias("ended"),
    )
