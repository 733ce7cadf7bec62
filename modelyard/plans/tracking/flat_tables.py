"""Normalize nested run and model records into flat tables that can be queried with plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.entries import entry_count
from modelyard.functions.text import default_if_empty, is_filled
from modelyard.plans.tracking.records import model_fields, deduplicate_runs, run_fields
from modelyard.sources.folders import output_folder, replace
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import read_table


def _explode_entries(df: DataFrame, id_column: str, array_column: str) -> DataFrame:
    """Explode an array into rows with the parent ID and zero-based position, keeping duplicates and null entries."""
    exploded = df.select(
        id_column, F.posexplode(array_column).alias("position", "entry")
    )
    return exploded.select(id_column, "position", "entry.*")


def run_tables(distinct_runs: DataFrame) -> dict[str, DataFrame]:
    """Build a run table with entry counts, plus long-format metric, parameter and tag tables."""
    array_columns = {kind: f"data.{kind}s" for kind in ("metric", "param", "tag")}
    counts = (
        entry_count(F.col(column)).cast("bigint").alias(f"{kind}_rows")
        for kind, column in array_columns.items()
    )
    return {
        "runs": distinct_runs.select("run_id", "experiment_id", *run_fields(), *counts),
        **{
            f"{kind}s": _explode_entries(distinct_runs, "run_id", column)
            for kind, column in array_columns.items()
        },
    }


def model_tables(models: DataFrame) -> dict[str, DataFrame]:
    """Build a model table with entry counts, plus long-format metric and parameter tables."""
    array_columns = {
        "metric_rows": F.col("info.metrics"),
        "param_rows": F.col("info.parameters"),
        "datasets": F.array_distinct(F.filter("info.metrics.dataset_name", is_filled)),
    }
    counts = (
        entry_count(column).cast("bigint").alias(name)
        for name, column in array_columns.items()
    )
    metrics = _explode_entries(models, "model_id", "info.metrics")
    return {
        "models": models.select("model_id", "experiment_id", *model_fields(), *counts),
        "metrics": metrics.withColumn(
            "dataset_name", default_if_empty(F.col("dataset_name"), None)
        ),
        "params": _explode_entries(models, "model_id", "info.parameters"),
    }


@entry_point
def runs_flatten(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all runs as flat run, metric, parameter and tag tables, and return the run table."""
    # All four tables derive from the deduplicated runs, so materialize them to shuffle only once.
    tables = run_tables(
        materialize(deduplicate_runs(read_table(spark, data_dir, "experiment_runs")))
    )
    folder = output_folder(spark, output_dir, "run_tables")
    return folder.commit(*(replace(name, df) for name, df in tables.items())).read(
        "runs"
    )


@entry_point
def models_flatten(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all logged models as flat model, metric and parameter tables, and return the model table."""
    tables = model_tables(read_table(spark, data_dir, "logged_models"))
    folder = output_folder(spark, output_dir, "model_tables")
    return folder.commit(*(replace(name, df) for name, df in tables.items())).read(
        "models"
    )
