"""The project table, maintained from write requests that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.operators.changes import (
    get_max_id,
    update_and_delete,
    with_created_by,
    assign_new_ids,
    with_origin,
)
from modelyard.operators.sets import union_all
from modelyard.plans.registry.projects import PROJECT_ACTIONS
from modelyard.plans.requests import PROJECT_FIELDS, accepted, is_action
from modelyard.sources.folders import output_folder
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import read_stream, read_table
from modelyard.streaming.state import run_and_publish_aggregation, snapshot_folder


def _collapse_requests(requests: DataFrame) -> DataFrame:
    """Return the latest fields (``newest``) and a ``deleted`` flag per create request or changed project ``id``."""
    is_create = is_action("create_project")
    return requests.groupBy(
        F.when(is_create, F.col("request_id")).alias("created_by"),
        F.when(~is_create, F.col("project_id")).alias("id"),
    ).agg(
        F.max(is_action("delete_project")).alias("deleted"),
        F.max(F.struct("request_id", *PROJECT_FIELDS)).alias("newest"),
    )


def _apply_changes(table: DataFrame, changes: DataFrame, max_id: int) -> DataFrame:
    """Apply the changes idempotently. Updates and deletes never affect projects inserted by a create request."""
    changes = materialize(changes.select("created_by", "id", "deleted", "newest.*"))
    is_created = F.isnotnull("created_by")
    updated = update_and_delete(
        table.filter(~is_created),
        changes.filter(~is_created),
        F.col("deleted"),
        PROJECT_FIELDS,
    )
    already_inserted = table.filter(is_created)
    inserts = (
        changes.filter(is_created)
        .select("created_by", *PROJECT_FIELDS)
        .join(already_inserted, "created_by", "left_anti")
    )
    return union_all([updated, already_inserted, assign_new_ids(inserts, max_id)])


@entry_point
def stream_project_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the project table from create, update and delete requests that may arrive out of order."""
    folder = output_folder(spark, output_dir, "project_states")
    projects = with_created_by(read_table(spark, data_dir, "projects"))

    def build_snapshot(changes: DataFrame) -> DataFrame:
        snapshots = snapshot_folder(folder)
        table = snapshots.read("projects") if snapshots.version else projects
        return _apply_changes(
            table, changes, get_max_id(projects.unionByName(table), "id")
        )

    requests = accepted(
        read_stream(spark, data_dir, "write_requests", files_per_batch),
        *PROJECT_ACTIONS,
    )
    return with_origin(
        run_and_publish_aggregation(
            _collapse_requests(requests), folder, "projects", build_snapshot
        )
    )
