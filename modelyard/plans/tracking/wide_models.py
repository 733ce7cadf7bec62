"""Pivot logged models into wide tables, with one column per dataset metric and parameter."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.entries import last_value, last_values_map
from modelyard.functions.model_columns import (
    PARAM_PREFIX,
    STANDARD_COLUMNS,
    display_sort_keys,
    build_metric_column_name,
)
from modelyard.functions.numbers import finite_or_null, is_finite
from modelyard.functions.text import default_if_empty
from modelyard.operators.joins import join_many_to_one
from modelyard.operators.ordered import top_rows_per_group
from modelyard.plans import defaults
from modelyard.plans.tracking.model_columns import CANDIDATE_FIELDS, column_candidates
from modelyard.plans.tracking.records import (
    filter_by_experiment,
    live_experiment_names,
    model_fields,
    model_metric,
)
from modelyard.plans.tracking.wide_runs import get_stored_wide_table
from modelyard.sources.folders import replace
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

# (dataset, metric) pairs; an empty dataset name means the metric has no dataset.
COMPARED_METRICS = (
    ("test", "r2_score"),
    ("test", "rmse"),
    ("train", "rmse"),
    ("val", "rmse"),
    ("", "rmse"),
)


def _metric_column_name(dataset: str, key: str) -> str:
    return f"{dataset}_{key}" if dataset else key


def resolve_column_collisions(models: DataFrame) -> DataFrame:
    """Return each experiment's distinct column candidates, with ``wins`` flagging those that keep their name.

    On a name collision, standard columns take precedence, then parameters, then the longest dataset name.
    """
    precedence = [F.col("kind") != "param", F.length("dataset_name").desc()]
    # Window partitions stay small: a name has at most one candidate per underscore, plus two.
    rank = F.row_number().over(
        Window.partitionBy("experiment_id", "column_name").orderBy(*precedence)
    )
    return (
        column_candidates(models)
        .distinct()
        .withColumn("wins", (rank == 1) & ~F.col("column_name").isin(*STANDARD_COLUMNS))
    )


def with_shadowed_metrics(models: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``lost_pairs``: the experiment's (dataset, key) pairs given no column by ``resolve_column_collisions``."""
    pairs = F.collect_list(F.array("dataset_name", "key")).alias("lost_pairs")
    shadowed = materialize(
        candidates.filter(~F.col("wins")).groupBy("experiment_id").agg(pairs)
    )
    return join_many_to_one(models, shadowed, ["experiment_id"])


def metrics_by_column() -> Column:
    """Return a model's metric entries keyed by column name (null if shadowed). Requires ``with_shadowed_metrics``."""

    def rekey_entry(entry: Column) -> Column:
        dataset = default_if_empty(entry["dataset_name"], "")
        key = entry["key"]
        is_shadowed = F.array_contains("lost_pairs", F.array(dataset, key)).eqNullSafe(
            True
        )
        return F.struct(
            F.when(~is_shadowed, build_metric_column_name(dataset, key)).alias("key"),
            entry["value"].alias("value"),
        )

    return F.transform("info.metrics", rekey_entry)


def model_cells(models: DataFrame) -> DataFrame:
    """Select each model's experiment, standard columns, and ``metrics`` and ``params`` maps keyed by column name.

    Requires the ``lost_pairs`` column, as added by ``with_shadowed_metrics``.
    """
    return models.select(
        "experiment_id",
        "model_id",
        *model_fields(),
        last_values_map(metrics_by_column()).alias("metrics"),
        last_values_map(F.col("info.parameters"), PARAM_PREFIX).alias("params"),
    )


def compare_models(
    models: DataFrame,
    metrics: Sequence[Sequence[str]],
    params: Sequence[str],
    error: str,
) -> DataFrame:
    """Return each model's selected metrics and parameters, and its generalization gap (test minus training error)."""
    gap = finite_or_null(model_metric("test", error)) - finite_or_null(
        model_metric("train", error)
    )
    return models.select(
        "model_id",
        "experiment_id",
        F.col("info.name").alias("model_name"),
        *(
            model_metric(dataset, key).alias(_metric_column_name(dataset, key))
            for dataset, key in metrics
        ),
        *(
            last_value(F.col("info.parameters"), key).alias(PARAM_PREFIX + key)
            for key in params
        ),
        gap.alias(f"{error}_gap"),
    )


def best_models(
    models: DataFrame, experiments: DataFrame, dataset: str, key: str, count: int
) -> DataFrame:
    """Return the ``count`` models with the lowest finite value of a metric in each active experiment."""
    scored = models.select(
        "experiment_id",
        "model_id",
        *model_fields(),
        model_metric(dataset, key).alias("score"),
    )
    eligible_models = scored.filter(is_finite(F.col("score")))
    top_models = top_rows_per_group(
        eligible_models, ["experiment_id"], ["score", "model_id"], count, "place"
    )
    score = F.col("score").alias(_metric_column_name(dataset, key))
    return top_models.join(live_experiment_names(experiments), "experiment_id").select(
        "experiment_name",
        "place",
        "model_id",
        "model_name",
        "user_id",
        "creation_timestamp",
        score,
    )


@entry_point
def models_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: str = defaults.EXPERIMENT,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one experiment's models as a wide table, then read back and return its populated cells.

    Metrics shadowed by a column name collision are logged and written to the ``clashes`` table.
    """
    models = filter_by_experiment(
        *read_tables(spark, data_dir, "logged_models", "experiments"), experiment
    )
    # Small enough to collect: only the table's schema and the few shadowed names.
    candidates = (
        resolve_column_collisions(models)
        .orderBy(*display_sort_keys(F.col("column_name")))
        .toArrow()
    )
    pivot_columns = {
        row["column_name"]: f"{row['kind']}s"
        for row in candidates.to_pylist()
        if row["wins"]
    }
    if shadowed := [
        (row["dataset_name"], row["key"])
        for row in candidates.to_pylist()
        if not row["wins"]
    ]:
        log.warning("these metrics lost their column name: %s", shadowed)
    shadowed_pairs = F.from_json(F.lit(json.dumps(shadowed)), "array<array<string>>")
    cells = materialize(model_cells(models.withColumn("lost_pairs", shadowed_pairs)))
    collisions_write = replace(
        "clashes",
        spark.createDataFrame(candidates)
        .filter(~F.col("wins"))
        .select(*CANDIDATE_FIELDS),
    )
    table = get_stored_wide_table(spark, output_dir, "models", experiment)
    table.write(
        cells,
        "model_id",
        STANDARD_COLUMNS,
        pivot_columns,
        collisions_write,
        experiment=experiment,
    )
    return table.filled_cells().select(
        "model_id", "column_name", "model_name", "metric_value", "param_value"
    )


@entry_point
def model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    metrics: Sequence[Sequence[str]] = COMPARED_METRICS,
    params: Sequence[str] = ("alpha", "max_depth"),
    error: str = "rmse",
) -> DataFrame:
    """Compare all logged models on selected metrics across datasets, and on selected parameters."""
    return compare_models(
        read_table(spark, data_dir, "logged_models"), metrics, params, error
    )


@entry_point
def models_top_k(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = "test",
    error: str = "rmse",
    count: int = 10,
) -> DataFrame:
    """Return the logged models with the lowest error on a dataset in each active experiment."""
    return best_models(
        *read_tables(spark, data_dir, "logged_models", "experiments"),
        dataset,
        error,
        count,
    )
