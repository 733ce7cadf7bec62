"""Derive columns from logged models, detect name collisions, and order and label the columns for display."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.model_columns import (
    PARAM_PREFIX,
    STANDARD_COLUMNS,
    column_group,
    extract_dataset_prefix,
    display_sort_keys,
    header_label,
    build_metric_column_name,
    strip_dataset_prefix,
)
from modelyard.functions.text import default_if_empty
from modelyard.operators.joins import with_group_totals
from modelyard.operators.ordered import with_group_ordinal
from modelyard.sources.tables import read_table

CANDIDATE_FIELDS = ("kind", "dataset_name", "key", "column_name")


def metric_column_candidates(models: DataFrame) -> DataFrame:
    """Return ``experiment_id`` and ``CANDIDATE_FIELDS`` for each model's distinct (dataset, metric key) pairs."""

    def to_dataset_key_pair(entry: Column) -> Column:
        return F.struct(
            default_if_empty(entry["dataset_name"], "").alias("dataset_name"),
            entry["key"].alias("key"),
        )

    pairs = models.select(
        "experiment_id",
        F.inline(F.array_distinct(F.transform("info.metrics", to_dataset_key_pair))),
    )
    return _build_column_candidates(
        pairs, "metric", build_metric_column_name(F.col("dataset_name"), F.col("key"))
    )


def column_candidates(models: DataFrame) -> DataFrame:
    """Union ``metric_column_candidates`` with the candidates for each model's distinct parameter keys."""
    key = F.explode(F.array_distinct("info.parameters.key")).alias("key")
    param_keys = models.select("experiment_id", F.lit("").alias("dataset_name"), key)
    return metric_column_candidates(models).unionByName(
        _build_column_candidates(
            param_keys, "param", F.concat(F.lit(PARAM_PREFIX), "key")
        )
    )


def _build_column_candidates(
    entries: DataFrame, kind: str, column_name: Column
) -> DataFrame:
    candidates = entries.filter(F.isnotnull("key")).withColumns(
        {"kind": F.lit(kind), "column_name": column_name}
    )
    return candidates.select("experiment_id", *CANDIDATE_FIELDS)


def summarize_keys(models: DataFrame) -> DataFrame:
    """Count models per (dataset, metric key) pair and per parameter, and flag column name collisions."""
    candidates = (
        column_candidates(models)
        .groupBy(*CANDIDATE_FIELDS)
        .agg(F.count("*").alias("models"))
    )
    # A name can be split into dataset and key only at its underscores, so window partitions stay small.
    is_duplicate_name = F.count("*").over(Window.partitionBy("column_name")) > 1
    return candidates.withColumn(
        "clashes", is_duplicate_name | F.col("column_name").isin(*STANDARD_COLUMNS)
    )


def ordered_columns(models: DataFrame) -> DataFrame:
    """Return the group and ordinal position of every column in each experiment's wide model table."""
    experiments = models.select("experiment_id").distinct()
    standard_columns = experiments.withColumn(
        "column_name", F.explode(F.lit(list(STANDARD_COLUMNS)))
    )
    all_columns = (
        column_candidates(models)
        .select(*standard_columns.columns)
        .unionByName(standard_columns)
        .distinct()
    )
    name = F.col("column_name")
    numbered = with_group_ordinal(
        all_columns, ["experiment_id"], display_sort_keys(name), "ordinal"
    )
    return numbered.select(
        *all_columns.columns,
        column_group(name).alias("column_group"),
        F.col("ordinal").cast("int"),
    )


def metrics_by_dataset(models: DataFrame) -> DataFrame:
    """Group each experiment's metric columns by dataset prefix, defaulting to ``general``."""
    name = F.col("full_name")
    metrics = (
        metric_column_candidates(models)
        .select("experiment_id", F.col("column_name").alias("full_name"))
        .distinct()
        .filter(column_group(name).isin("dataset", "general"))
        .withColumn(
            "dataset", F.coalesce(extract_dataset_prefix(name), F.lit("general"))
        )
        .withColumn("metric_name", strip_dataset_prefix(name))
    )
    metrics_with_counts = with_group_totals(
        metrics, ["experiment_id", "dataset"], F.count("*").alias("dataset_size")
    )
    return metrics_with_counts.select(*metrics.columns, "dataset_size")


@entry_point
def model_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct (dataset, metric key) pairs and parameters, and flag column name collisions."""
    return summarize_keys(read_table(spark, data_dir, "logged_models"))


@entry_point
def model_column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order each experiment's model columns: standard, dataset metrics, general metrics, parameters."""
    return ordered_columns(read_table(spark, data_dir, "logged_models"))


@entry_point
def metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a display label for every model metric and parameter column."""
    column_names = (
        column_candidates(read_table(spark, data_dir, "logged_models"))
        .select("column_name")
        .distinct()
    )
    return column_names.withColumn("label", header_label(F.col("column_name")))


@entry_point
def dataset_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each experiment's model metrics by the dataset prefix in their names."""
    return metrics_by_dataset(read_table(spark, data_dir, "logged_models"))
