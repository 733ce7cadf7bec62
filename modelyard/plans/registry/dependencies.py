"""Dependencies between EOL views: publish order and change impact analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.text import ascii_lower
from modelyard.operators.dependents import count_dependents
from modelyard.operators.graphs import longest_path_levels
from modelyard.operators.joins import join_many_to_one
from modelyard.operators.sets import latest_per_key
from modelyard.plans.registry.definitions import with_view_names
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import read_tables

# Matches the table name after FROM or JOIN. Unlike query analysis, a regex also handles invalid SQL
# and catalogs that this session cannot access.
_TABLE_REFERENCE_PATTERN = r"(?i)\b(?:from|join)(?=\p{IsWhite_Space}+([a-z0-9_.]+))"


def build_view_graph(
    definitions: DataFrame, projects: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the views (latest definition only) and the distinct edges from each ``node`` to a ``target`` it reads."""
    table_refs = F.array_distinct(
        F.transform(
            F.regexp_extract_all("sql_definition", F.lit(_TABLE_REFERENCE_PATTERN)),
            ascii_lower,
        )
    )
    view_definitions = with_view_names(definitions, projects).select(
        F.col("view_key").alias("node"),
        "eol_id",
        "project_id",
        table_refs.alias("names_read"),
    )
    views = materialize(latest_per_key(view_definitions, ["node"], "eol_id"))
    references = views.select("node", F.explode("names_read").alias("target"))
    edges = join_many_to_one(
        references, views.select(F.col("node").alias("target")), ["target"], "left_semi"
    )
    return views.drop("names_read"), edges


def compute_publish_order(definitions: DataFrame, projects: DataFrame) -> DataFrame:
    """Assign each view a topological level (``wave``), published in ascending order. Null if blocked by a cycle."""
    views, edges = build_view_graph(definitions, projects)
    # The collected list is bounded because a view's sources all come from a single SQL definition.
    sources = edges.groupBy("node").agg(F.collect_list("target").alias("sources"))
    nodes = views.join(sources, "node", "left").withColumn(
        "sources", F.coalesce("sources", F.array())
    )
    return nodes.join(longest_path_levels(nodes), "node", "left").select(
        F.col("node").alias("view_name"),
        "eol_id",
        F.size("sources").alias("sources"),
        F.col("level").cast("int").alias("wave"),
    )


def analyze_change_impact(definitions: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute each view's direct and transitive dependent counts, affected project count and downstream depth."""
    views, edges = build_view_graph(definitions, projects)
    edges = materialize(edges.filter(F.col("node") != F.col("target")))
    direct_counts = edges.groupBy(F.col("target").alias("node")).count()
    transitive_counts = count_dependents(
        views.select("node", F.col("project_id").alias("group")), edges
    )
    return (
        views.join(transitive_counts, "node")
        .join(direct_counts, "node", "left")
        .select(
            F.col("node").alias("view_name"),
            "eol_id",
            F.zeroifnull("count").alias("direct_dependents"),
            F.col("dependents").alias("all_dependents"),
            F.col("groups").alias("affected_projects"),
            F.col("farthest").cast("int"),
        )
    )


@entry_point
def eol_view_publish_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order all views so that each is published after its dependencies, and find those blocked by cycles."""
    return compute_publish_order(
        *read_tables(spark, data_dir, "eol_definitions", "projects")
    )


@entry_point
def eol_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views and projects that would be affected by changing or deleting each view."""
    return analyze_change_impact(
        *read_tables(spark, data_dir, "eol_definitions", "projects")
    )
