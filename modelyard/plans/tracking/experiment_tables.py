"""Refresh the wide run and model tables of multiple experiments in a single job.

Each experiment has its own columns, so no single schema fits them all. Values are stored in maps
keyed by column name, with rows sorted by experiment, alongside a table listing each experiment's
columns. Opening a table reads only that experiment's rows and expands the maps into columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.errors import InvalidInput
from modelyard.functions.model_columns import STANDARD_COLUMNS, display_sort_keys
from modelyard.operators.joins import join_many_to_one
from modelyard.operators.sets import union_all
from modelyard.operators.wide import expand_map_columns
from modelyard.plans.tracking.records import live_experiment_names
from modelyard.plans.tracking.wide_models import (
    resolve_column_collisions,
    model_cells,
    with_shadowed_metrics,
)
from modelyard.plans.tracking.wide_runs import RUN_COLUMNS, run_cells, run_columns
from modelyard.sources.folders import TableFolder, append, output_folder, replace
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import read_tables

_FOLDER = "experiment_tables"
_FIXED_COLUMNS = {"runs": RUN_COLUMNS, "models": STANDARD_COLUMNS}

# An experiment's current rows are those matching its refresh version in the "experiments" table.
_VERSION_COLUMNS = ["experiment_id", "refresh"]


def refresh_tables(
    folder: TableFolder,
    experiments: DataFrame,
    runs: DataFrame,
    models: DataFrame,
    names: Sequence[str] | None,
) -> None:
    """Replace the tables of the named experiments (all if ``names`` is None), dropping those no longer active."""
    is_selected = (
        F.lit(True) if names is None else F.col("experiment_name").isin(list(names))
    )
    selected = live_experiment_names(experiments).filter(is_selected)
    version = F.lit(folder.version + 1)
    runs, models = (
        join_many_to_one(df, selected, ["experiment_id"], "left_semi")
        for df in (runs, models)
    )
    run_rows = materialize(run_cells(runs))
    column_candidates = materialize(resolve_column_collisions(models))
    columns = {
        "runs": run_columns(run_rows),
        "models": column_candidates.filter("wins").select(
            "experiment_id", "column_name", "kind"
        ),
    }
    tables = {
        "runs": run_rows,
        "models": model_cells(with_shadowed_metrics(models, column_candidates)),
        "columns": union_all(
            df.withColumn("entity", F.lit(entity)) for entity, df in columns.items()
        ),
    }

    def partition_by_experiment(df: DataFrame) -> DataFrame:
        # Partitioning on the second column too (an id or a column name) splits a large experiment across files.
        sort_keys = df.columns[:2]
        return (
            df.withColumn("refresh", version)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )

    current = selected.withColumn("refresh", version)
    write = replace if names is None else append
    if folder.version:
        current = current.unionByName(folder.read("experiments").filter(~is_selected))
    folder.commit(
        replace("experiments", current),
        *(write(name, partition_by_experiment(df)) for name, df in tables.items()),
    )


def describe_tables(folder: TableFolder) -> DataFrame:
    """Return each stored table's row count, its non-standard columns, and the number of non-null values in them."""
    non_null_count = F.size(F.array_compact(F.map_values("metrics"))) + F.size(
        F.array_compact(F.map_values("params"))
    )
    df = union_all(
        folder.read(entity).withColumn("entity", F.lit(entity))
        for entity in _FIXED_COLUMNS
    )
    join_keys = [*_VERSION_COLUMNS, "entity"]
    counts = df.groupBy(*join_keys).agg(
        F.count("*").alias("row_count"), F.sum(non_null_count).alias("filled_cells")
    )
    columns = (
        folder.read("columns")
        .groupBy(*join_keys)
        .agg(F.sort_array(F.collect_list("column_name")).alias("names"))
    )
    all_tables = folder.read("experiments").withColumn(
        "entity", F.explode(F.lit(list(_FIXED_COLUMNS)))
    )
    return (
        all_tables.join(counts, join_keys, "left")
        .join(columns, join_keys, "left")
        .select(
            "experiment_id",
            "entity",
            "row_count",
            F.coalesce("names", F.array()).alias("column_names"),
            "filled_cells",
        )
        .fillna(0)
    )


def open_experiment_table(
    spark: SparkSession, output_dir: str, entity: str, experiment_name: str
) -> DataFrame:
    """Read an experiment's wide ``runs`` or ``models`` table, as written by ``experiment_tables_refresh``."""
    folder = output_folder(spark, output_dir, _FOLDER)
    experiment = (
        folder.read("experiments")
        .filter(F.col("experiment_name") == experiment_name)
        .first()
    )
    if experiment is None or entity not in _FIXED_COLUMNS:
        raise InvalidInput(
            f"{folder.path} has no table {entity!r} of the experiment {experiment_name!r}"
        )
    in_scope = (F.col("experiment_id") == experiment.experiment_id) & (
        F.col("refresh") == experiment.refresh
    )
    columns = (
        folder.read("columns")
        .filter(in_scope & (F.col("entity") == entity))
        .orderBy(*display_sort_keys(F.col("column_name")))
    )
    return expand_map_columns(
        folder.read(entity).filter(in_scope),
        _FIXED_COLUMNS[entity],
        {row.column_name: f"{row.kind}s" for row in columns.collect()},
    )


@entry_point
def experiment_tables_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    experiments: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the wide run and model tables of all active experiments, or the named ones; list all stored tables."""
    folder = output_folder(spark, output_dir, _FOLDER)
    refresh_tables(
        folder,
        *read_tables(
            spark, data_dir, "experiments", "experiment_runs", "logged_models"
        ),
        experiments,
    )
    return describe_tables(folder)
