"""Resolve the spine definitions and feature tables referenced by stored feature lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.names import comparable_name, qualified_name
from modelyard.functions.text import ascii_lower, is_filled
from modelyard.operators.joins import join_many_to_one
from modelyard.plans import defaults
from modelyard.plans.registry.definitions import with_view_names
from modelyard.sources.catalog import Namespace, inventory, register_tables
from modelyard.sources.tables import read_table, read_tables

_THREE_LEVEL_NAME_PATTERN = r"\A[^.]+\.[^.]+\.[^.]+\z"


def resolve_lookups(lookups: DataFrame, definitions: DataFrame) -> DataFrame:
    """Explode lookups to one row per listed table, adding the definition name if it is in the same project.

    A lookup with no tables produces a single row with ``entry_index`` -1.
    """
    spines = definitions.select(
        F.col("id").alias("eol_id"), "project_id", F.col("name").alias("eol_name")
    )
    entries = join_many_to_one(lookups, spines, ["eol_id", "project_id"]).select(
        "*", F.posexplode_outer("features").alias("entry_index", "table_name")
    )
    return entries.select(
        F.col("id").alias("lookup_id"),
        F.coalesce("entry_index", F.lit(-1)).alias("entry_index"),
        F.col("name").alias("lookup_name"),
        "project_id",
        "eol_id",
        "eol_name",
        "table_name",
    )


def check_listed_tables(
    lookups: DataFrame, catalog_inventory: DataFrame, views: DataFrame
) -> DataFrame:
    """Classify each listed table name as ``blank``, ``malformed``, ``table``, ``view`` or ``missing``.

    ``views`` holds the definitions with their view names. A view matches whether or not it is published.
    """
    table_keys = catalog_inventory.filter(~F.col("is_view")).select(
        ascii_lower(qualified_name("catalog", "schema", "name")).alias("key"),
        F.lit(True).alias("is_table"),
    )
    view_keys = views.select(
        F.col("view_key").alias("key"), F.lit(False).alias("is_table")
    )
    known_keys = (
        table_keys.unionByName(view_keys)
        .groupBy("key")
        .agg(F.bool_or("is_table").alias("is_table"))
    )
    entries = lookups.select(
        F.col("id").alias("lookup_id"),
        F.posexplode("features").alias("entry_index", "table_name"),
    )
    status = (
        F.when(~is_filled(F.col("key")), "blank")
        .when(~F.col("key").rlike(_THREE_LEVEL_NAME_PATTERN), "malformed")
        .when(F.col("is_table"), "table")
        .when(~F.col("is_table"), "view")
        .otherwise("missing")
    )
    joined = join_many_to_one(
        entries.withColumn("key", comparable_name(F.col("table_name"))),
        known_keys,
        ["key"],
    )
    return joined.select(*entries.columns, status.alias("status"))


def table_usage(lookups: DataFrame) -> DataFrame:
    """Count the references to each feature table, and the distinct lookups, projects and spines that use it."""
    table_names = F.filter(F.transform("features", comparable_name), is_filled)
    entries = lookups.select(
        "id", "project_id", "eol_id", F.explode(table_names).alias("table_name")
    )
    return entries.groupBy("table_name").agg(
        F.count("*").alias("entries"),
        F.count_distinct("id").alias("lookups"),
        F.count_distinct("project_id").alias("projects"),
        F.count_distinct("eol_id").alias("spines"),
    )


@entry_point
def lookup_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every lookup into its spine definition and its ordered feature tables."""
    return resolve_lookups(
        *read_tables(spark, data_dir, "feature_lookups", "eol_definitions")
    )


@entry_point
def lookup_table_check(
    spark: SparkSession,
    data_dir: str,
    *,
    source_schema: str = defaults.SOURCE_SCHEMA,
    source_tables: Sequence[str] = defaults.SOURCE_TABLES,
) -> DataFrame:
    """Validate every table name in the lookups against the catalog tables and the defined views."""
    register_tables(spark, data_dir, Namespace.parse(source_schema), source_tables)
    lookups, definitions, projects = read_tables(
        spark, data_dir, "feature_lookups", "eol_definitions", "projects"
    )
    return check_listed_tables(
        lookups, inventory(spark), with_view_names(definitions, projects)
    )


@entry_point
def feature_table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lookups, projects and spines that depend on each feature table."""
    return table_usage(read_table(spark, data_dir, "feature_lookups"))
