"""List projects and apply project write requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.operators.changes import (
    apply_once,
    update_and_delete,
    with_created_by,
    assign_new_ids,
    with_origin,
)
from modelyard.operators.ordered import with_ordinal
from modelyard.plans.requests import (
    PROJECT_FIELDS,
    accepted,
    is_action,
    deduplicate_requests,
)
from modelyard.sources.folders import TableFolder, output_folder
from modelyard.sources.tables import read_table, read_tables

PROJECT_ACTIONS = ("create_project", "update_project", "delete_project")


def requested_projects(requests: DataFrame) -> DataFrame:
    """Return one project row per distinct accepted create request, with no id assigned yet."""
    create_requests = deduplicate_requests(requests.filter(is_action("create_project")))
    return create_requests.select(
        F.col("request_id").alias("created_by"), *PROJECT_FIELDS
    )


def merge_projects(projects: DataFrame, requests: DataFrame, last_id: int) -> DataFrame:
    """Merge accepted requests into the projects. Updates and deletes only affect pre-existing rows."""
    changes = requests.filter(~is_action("create_project")).withColumnRenamed(
        "project_id", "id"
    )
    merged = update_and_delete(
        with_created_by(projects), changes, is_action("delete_project"), PROJECT_FIELDS
    )
    return merged.unionByName(assign_new_ids(requested_projects(requests), last_id))


def apply_project_requests(
    folder: TableFolder, projects: DataFrame, requests: DataFrame
) -> DataFrame:
    """Apply the project requests that have not yet been applied to ``folder``. Deletes don't cascade."""
    return apply_once(
        folder,
        "projects",
        projects,
        accepted(requests, *PROJECT_ACTIONS),
        merge_projects,
    )


def latest_ids(projects: DataFrame) -> DataFrame:
    """Return the highest id and the row count for each combination of the six project fields."""
    groups = projects.groupBy(*PROJECT_FIELDS).agg(
        F.max("id").alias("latest_id"), F.count("*").alias("copies")
    )
    return groups.select("latest_id", *PROJECT_FIELDS, "copies")


@entry_point
def project_changes_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply project create, update and delete requests, and return the updated project table."""
    folder = output_folder(spark, output_dir, "projects")
    return with_origin(
        apply_project_requests(
            folder, *read_tables(spark, data_dir, "projects", "write_requests")
        )
    )


@entry_point
def projects_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all projects with their ordinal when ordered by name, then id."""
    numbered = with_ordinal(
        read_table(spark, data_dir, "projects"), ["name", "id"], "ordinal"
    )
    return numbered.select("id", "ordinal", *PROJECT_FIELDS)


@entry_point
def latest_project_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest id among projects with identical fields, so a caller can find the one it created."""
    return latest_ids(read_table(spark, data_dir, "projects"))
