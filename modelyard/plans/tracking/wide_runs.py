"""Pivot runs into wide tables, with one ``metric_<key>`` or ``param_<key>`` column per key."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.entries import last_entries, last_values_map
from modelyard.functions.numbers import is_number
from modelyard.operators.wide import unpivot_by_prefix
from modelyard.plans import defaults
from modelyard.plans.tracking.records import (
    filter_by_experiment,
    filter_by_live_experiments,
    metric,
    deduplicate_runs,
    param,
    run_fields,
)
from modelyard.sources.folders import output_folder
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import read_table, read_tables
from modelyard.sources.wide_tables import WideTable

METRIC_PREFIX = "metric_"
PARAM_PREFIX = "param_"
RUN_COLUMNS = ("run_name", "run_id", "status", "start_time", "end_time")


def get_stored_wide_table(
    spark: SparkSession, output_dir: str | None, entity: str, experiment: str
) -> WideTable:
    """Return an experiment's wide table of ``runs`` (from ``runs_refresh``) or ``models`` (from ``models_refresh``).

    Experiment names can contain any character, so the folder is named with a hash of the name.
    """
    return WideTable(
        output_folder(
            spark,
            output_dir,
            f"wide_{entity}/{hashlib.sha256(experiment.encode()).hexdigest()[:32]}",
        )
    )


def run_cells(runs: DataFrame) -> DataFrame:
    """Return one row per run: experiment, ``RUN_COLUMNS``, and ``metrics`` and ``params`` maps keyed by column name."""
    deduplicated = deduplicate_runs(
        runs.select("run_id", "experiment_id", "info", "data.metrics", "data.params")
    )
    return deduplicated.select(
        "experiment_id",
        "run_id",
        *run_fields(),
        last_values_map(F.col("metrics"), METRIC_PREFIX).alias("metrics"),
        last_values_map(F.col("params"), PARAM_PREFIX).alias("params"),
    )


def run_columns(cells: DataFrame) -> DataFrame:
    """List each distinct ``column_name`` per experiment in ``run_cells``, with its ``kind`` (metric or param)."""
    name = F.explode(F.concat(F.map_keys("metrics"), F.map_keys("params"))).alias(
        "column_name"
    )
    return (
        cells.select("experiment_id", name)
        .distinct()
        .withColumn("kind", F.substring_index("column_name", "_", 1))
    )


def unpivot_run_metrics(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide run table to one row per run and metric, dropping null and NaN values."""
    long_df = unpivot_by_prefix(
        wide_df, ["run_id", "run_name", "start_time"], METRIC_PREFIX, "double"
    )
    return long_df.filter(is_number(F.col("value"))).withColumnsRenamed(
        {"key": "metric_name", "value": "metric_value"}
    )


def compare_runs(
    runs: DataFrame,
    experiments: DataFrame,
    metrics: Sequence[str],
    params: Sequence[str],
) -> DataFrame:
    """Return the runs of all active experiments, with a column for each selected metric and parameter."""
    selected_columns = {METRIC_PREFIX + key: metric(key) for key in metrics} | {
        PARAM_PREFIX + key: param(key) for key in params
    }
    # Keys can contain any character, so use temporary column names until the final rename.
    temp_columns = {
        f"value_{index}": value for index, value in enumerate(selected_columns.values())
    }
    projected = deduplicate_runs(
        runs.withColumns(temp_columns).select(
            "run_id", "experiment_id", "info.run_name", *temp_columns
        )
    )
    id_columns = ("run_id", "experiment_name", "run_name")
    return (
        filter_by_live_experiments(projected, experiments)
        .select(*id_columns, *temp_columns)
        .toDF(*id_columns, *selected_columns)
    )


def column_completeness(runs: DataFrame) -> DataFrame:
    """Count the runs that have the key, and those with a value for it, per experiment and wide table column."""

    def build_cell(kind: str, entry: Column, has_value: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            entry["key"].alias("key"),
            has_value.alias("has_value"),
        )

    cells = F.concat(
        F.transform(
            last_entries(F.col("metrics")),
            lambda entry: build_cell("metric", entry, is_number(entry["value"])),
        ),
        F.transform(
            last_entries(F.col("params")),
            lambda entry: build_cell("param", entry, entry["value"].isNotNull()),
        ),
    )
    counts = (
        deduplicate_runs(
            runs.select("run_id", "experiment_id", "data.metrics", "data.params")
        )
        .select("experiment_id", F.inline(cells))
        .groupBy("experiment_id", "kind", "key")
        .agg(
            F.count("*").alias("runs_with_key"),
            F.count_if("has_value").alias("runs_with_value"),
        )
    )
    column_name = F.concat_ws("_", "kind", "key").alias("column_name")
    return counts.select(
        "experiment_id", column_name, "kind", "runs_with_key", "runs_with_value"
    )


@entry_point
def runs_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = defaults.EXPERIMENT,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one experiment's runs as a wide table, then read back and return its populated cells."""
    runs, experiments = read_tables(spark, data_dir, "experiment_runs", "experiments")
    cells = materialize(run_cells(filter_by_experiment(runs, experiments, experiment)))
    pivot_columns = {
        name: f"{kind}s" for _, name, kind in sorted(run_columns(cells).collect())
    }
    table = get_stored_wide_table(spark, output_dir, "runs", experiment)
    table.write(cells, "run_id", RUN_COLUMNS, pivot_columns, experiment=experiment)
    return table.filled_cells().select(
        "run_id",
        "column_name",
        "run_name",
        "status",
        "start_time",
        "end_time",
        "metric_value",
        "param_value",
    )


@entry_point
def runs_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Sequence[str] = ("rmse", "r2_score", "val_loss", "accuracy"),
    params: Sequence[str] = ("learning_rate", "max_depth", "optimizer"),
) -> DataFrame:
    """Compare the runs of all active experiments on selected metrics and parameters."""
    return compare_runs(
        *read_tables(spark, data_dir, "experiment_runs", "experiments"), metrics, params
    )


@entry_point
def run_columns_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the metric and parameter columns of each experiment's wide run table, with completeness counts."""
    return column_completeness(read_table(spark, data_dir, "experiment_runs"))
