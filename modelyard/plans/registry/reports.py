"""Reports that span the registry's three tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.text import is_filled, strip_space
from modelyard.operators.joins import join_many_to_one
from modelyard.operators.ordered import with_group_ordinal
from modelyard.operators.sets import union_all
from modelyard.plans.requests import count_requests_by_value
from modelyard.sources.tables import read_tables


def _union_project_entities(definitions: DataFrame, lookups: DataFrame) -> DataFrame:
    return union_all(
        df.select(F.lit(entity).alias("entity"), "id", "project_id", "name")
        for entity, df in (("eol", definitions), ("lookup", lookups))
    )


def rank_by_name(definitions: DataFrame, lookups: DataFrame) -> DataFrame:
    """Rank the rows of each table by name, then id, both overall and within each project."""
    sort_keys = ["name", "id"]
    ranked = with_group_ordinal(
        _union_project_entities(definitions, lookups), ["entity"], sort_keys, "ordinal"
    )
    return with_group_ordinal(
        ranked, ["entity", "project_id"], sort_keys, "project_ordinal"
    )


def find_orphaned_references(
    projects: DataFrame, definitions: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return one row per reference to a missing project, a missing definition, or another project's definition."""

    def format_violations(
        df: DataFrame, problem: Column, foreign_key: str
    ) -> DataFrame:
        return df.select(
            "entity",
            "id",
            problem.alias("problem"),
            "name",
            F.col(foreign_key).alias("referenced_id"),
        )

    project_ids = projects.select(F.col("id").alias("project_id"))
    orphans = join_many_to_one(
        _union_project_entities(definitions, lookups),
        project_ids,
        ["project_id"],
        "left_anti",
    )

    spines = definitions.select(
        F.col("id").alias("eol_id"), F.col("project_id").alias("spine_owner")
    )
    invalid_spine_refs = (
        join_many_to_one(lookups.filter(F.isnotnull("eol_id")), spines, ["eol_id"])
        .filter(~F.col("spine_owner").eqNullSafe(F.col("project_id")))
        .withColumn("entity", F.lit("lookup"))
    )
    spine_problem = F.when(F.isnull("spine_owner"), "eol_missing").otherwise(
        "eol_of_other_project"
    )
    return format_violations(
        orphans, F.lit("project_missing"), "project_id"
    ).unionByName(format_violations(invalid_spine_refs, spine_problem, "eol_id"))


def summarize_projects(
    projects: DataFrame, definitions: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Count each project's definitions, unused definitions, lookups and ready lookups.

    A lookup is ready if its spine is a definition in the same project and it lists at least one table.
    """
    has_tables = F.exists("features", lambda name: is_filled(strip_space(name)))
    lookup_counts = lookups.groupBy("eol_id", "project_id").agg(
        F.count("*").alias("lookups"), F.count_if(has_tables).alias("with_tables")
    )
    spines = definitions.select(
        F.col("id").alias("eol_id"), "project_id", F.lit(1).alias("definitions")
    )
    referenced_spines = lookups.select("eol_id", F.lit(True).alias("used")).distinct()
    project_counts = (
        spines.join(referenced_spines, "eol_id", "left")
        .join(lookup_counts, ["eol_id", "project_id"], "full")
        .groupBy("project_id")
        .agg(
            F.count("definitions").alias("definitions"),
            F.count_if(F.isnotnull("definitions") & F.isnull("used")).alias(
                "unused_definitions"
            ),
            F.sum("lookups").alias("lookups"),
            F.sum(F.when(F.isnotnull("definitions"), F.col("with_tables"))).alias(
                "ready_lookups"
            ),
        )
    )
    project_names = projects.select(
        F.col("id").alias("project_id"), F.col("name").alias("project_name")
    )
    return project_names.join(project_counts, "project_id", "left").fillna(0)


def requested_rows(
    requests: DataFrame, projects: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return every project id and lookup id referenced by requests, joined to its stored row if one exists."""

    def join_requested_ids(entity: str, df: DataFrame, *fields: str) -> DataFrame:
        joined = count_requests_by_value(requests, f"{entity}_id", "id").join(
            df, "id", "left"
        )
        found = F.isnotnull("name").alias("found")
        return joined.select(
            F.lit(entity).alias("entity"), "id", "requests", found, "name", *fields
        )

    return union_all(
        [
            join_requested_ids("project", projects, "catalog", "schema"),
            join_requested_ids("lookup", lookups, "eol_id", "features"),
        ]
    )


@entry_point
def definitions_and_lookups_list(
    spark: SparkSession, data_dir: str, *, project_id: int | None = None
) -> DataFrame:
    """List definitions and lookups ranked by name, overall and per project, optionally filtered to one project."""
    in_scope = F.lit(True) if project_id is None else F.col("project_id") == project_id
    definitions, lookups = read_tables(
        spark, data_dir, "eol_definitions", "feature_lookups"
    )
    return rank_by_name(definitions.filter(in_scope), lookups.filter(in_scope))


@entry_point
def registry_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned references left by deletes, which don't cascade."""
    return find_orphaned_references(
        *read_tables(spark, data_dir, "projects", "eol_definitions", "feature_lookups")
    )


@entry_point
def project_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each project's definitions and lookups, and how many are ready to build a training set."""
    return summarize_projects(
        *read_tables(spark, data_dir, "projects", "eol_definitions", "feature_lookups")
    )


@entry_point
def registry_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the stored projects and lookups referenced by pending write requests."""
    return requested_rows(
        *read_tables(spark, data_dir, "write_requests", "projects", "feature_lookups")
    )
