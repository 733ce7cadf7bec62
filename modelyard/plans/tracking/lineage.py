"""Resolve the lineage of nested and resumed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.operators.graphs import trace_roots
from modelyard.operators.joins import join_many_to_one, with_group_totals
from modelyard.plans.tracking.records import deduplicate_runs, tag
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import read_table


def resolve_run_lineage(runs: DataFrame, parent_tag: str) -> DataFrame:
    """Return each run's root run, its depth and the size of its lineage tree.

    A run whose parent is unknown is a root. All three values are null if the run's ancestor chain contains a cycle.
    """
    parent_refs = materialize(
        deduplicate_runs(runs.select("run_id", tag(parent_tag).alias("named_parent")))
    )
    parent_lookup = parent_refs.select(
        F.col("run_id").alias("named_parent"), F.col("run_id").alias("parent")
    )
    edges = join_many_to_one(parent_refs, parent_lookup, ["named_parent"]).select(
        F.col("run_id").alias("node"), "parent"
    )
    lineage = with_group_totals(
        trace_roots(edges), ["root"], F.count("*").alias("family_size")
    )
    return lineage.select(
        F.col("node").alias("run_id"),
        F.col("root").alias("root_run_id"),
        F.col("depth").cast("int"),
        "family_size",
    )


@entry_point
def run_lineage(
    spark: SparkSession, data_dir: str, *, parent_tag: str = "parent_run_id"
) -> DataFrame:
    """Trace every run back to its root run, so that the runs in a sweep can be grouped together."""
    return resolve_run_lineage(
        read_table(spark, data_dir, "experiment_runs"), parent_tag
    )
