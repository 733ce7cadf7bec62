"""Apply row-level changes and table list edits to stored feature lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.names import clean_table_list, qualified_name
from modelyard.functions.text import parse_id
from modelyard.operators.changes import (
    apply_once,
    update_and_delete,
    with_created_by,
    assign_new_ids,
    with_origin,
)
from modelyard.operators.joins import join_many_to_one
from modelyard.operators.list_edits import edit_lists
from modelyard.operators.sets import union_all
from modelyard.plans.requests import accepted, is_action, deduplicate_requests
from modelyard.sources.folders import TableFolder, output_folder
from modelyard.sources.tables import read_tables

ROW_ACTIONS = ("create_lookup", "update_lookup", "delete_lookup")
LIST_ACTIONS = ("add_table", "remove_table")

_FIELDS = ("eol_id", "name", "features")


def merge_lookups(lookups: DataFrame, requests: DataFrame, last_id: int) -> DataFrame:
    """Merge accepted create, update and delete requests into the lookups. Updates never change ``project_id``."""
    cleaned = requests.withColumns(
        {
            "eol_id": parse_id(F.col("eol_id_text")),
            "name": F.coalesce("name", F.lit("")),
            "features": clean_table_list(F.col("features")),
        }
    )
    changes = cleaned.filter(
        is_action("update_lookup", "delete_lookup")
    ).withColumnRenamed("lookup_id", "id")
    existing = with_created_by(lookups).drop("edits_applied")
    merged = update_and_delete(existing, changes, is_action("delete_lookup"), _FIELDS)
    create_requests = deduplicate_requests(cleaned.filter(is_action("create_lookup")))
    inserts = create_requests.select(
        F.col("request_id").alias("created_by"), "project_id", *_FIELDS
    )
    return union_all([merged, assign_new_ids(inserts, last_id)])


def edit_table_lists(lookups: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply accepted table additions and removals, recording the count per lookup in ``edits_applied``."""
    edits = deduplicate_requests(requests.filter(is_action(*LIST_ACTIONS))).select(
        F.col("lookup_id").alias("id"),
        F.col("request_id").alias("order"),
        F.when(
            is_action("add_table"), qualified_name("catalog", "schema", "table_name")
        ).alias("entry"),
        F.when(is_action("remove_table"), F.col("list_index")).alias("index"),
    )
    return edit_lists(lookups, "features", edits)


def _apply_incremental_edits(
    lookups: DataFrame, requests: DataFrame, last_id: int
) -> DataFrame:
    """Run ``edit_table_lists``, accumulating ``edits_applied`` across batches. No new ids are assigned."""
    if "edits_applied" not in lookups.columns:
        return edit_table_lists(lookups, requests)
    edited = edit_table_lists(
        lookups.withColumnRenamed("edits_applied", "earlier"), requests
    )
    return edited.withColumn(
        "edits_applied", F.col("edits_applied") + F.zeroifnull("earlier")
    ).drop("earlier")


def replay_lookup_requests(
    lookups: DataFrame, requests: DataFrame, last_id: int
) -> DataFrame:
    """Apply accepted requests of all five lookup actions, with the same result as applying them sequentially.

    An update replaces the whole table list, so only the list edits after a lookup's last update matter.
    """
    updates = (
        requests.filter(is_action("update_lookup"))
        .groupBy("lookup_id")
        .agg(F.max("request_id").alias("updated"))
    )
    list_edits = requests.filter(
        is_action(*LIST_ACTIONS) & (F.col("lookup_id") <= last_id)
    )
    effective_edits = join_many_to_one(list_edits, updates, ["lookup_id"]).filter(
        F.isnull("updated") | (F.col("request_id") > F.col("updated"))
    )
    return edit_table_lists(
        merge_lookups(lookups, requests, last_id), effective_edits
    ).drop("edits_applied")


def apply_lookup_requests(
    folder: TableFolder, lookups: DataFrame, requests: DataFrame
) -> DataFrame:
    """Apply all lookup requests that have not yet been applied to ``folder``."""
    pending = accepted(requests, *ROW_ACTIONS, *LIST_ACTIONS)
    return apply_once(
        folder, "feature_lookups", lookups, pending, replay_lookup_requests
    )


@entry_point
def lookup_changes_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply lookup create, update and delete requests, and return the updated lookup table."""
    folder = output_folder(spark, output_dir, "feature_lookups")
    lookups, requests = read_tables(
        spark, data_dir, "feature_lookups", "write_requests"
    )
    merged = apply_once(
        folder,
        "feature_lookups",
        lookups,
        accepted(requests, *ROW_ACTIONS),
        merge_lookups,
    )
    return with_origin(with_created_by(merged).select(*lookups.columns, "created_by"))


@entry_point
def lookup_tables_edit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply table additions and removals, and return the resulting table list of every lookup."""
    folder = output_folder(spark, output_dir, "feature_lookups")
    lookups, requests = read_tables(
        spark, data_dir, "feature_lookups", "write_requests"
    )
    edited = apply_once(
        folder,
        "feature_lookups",
        lookups,
        accepted(requests, *LIST_ACTIONS),
        _apply_incremental_edits,
    )
    # The edits_applied column is missing if another job has rewritten the table since the last edits.
    edit_count = (
        F.col("edits_applied")
        if "edits_applied" in edited.columns
        else F.lit(0).cast("bigint")
    )
    return edited.select(
        "id",
        F.coalesce("features", F.array()).alias("features"),
        edit_count.alias("edits_applied"),
    )


@entry_point
def lookup_requests_replay(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply all five lookup actions in request order, and return the updated lookup table.

    An update overwrites earlier list edits; later edits apply on top of it.
    """
    folder = output_folder(spark, output_dir, "feature_lookups")
    lookups, requests = read_tables(
        spark, data_dir, "feature_lookups", "write_requests"
    )
    replayed = apply_lookup_requests(folder, lookups, requests)
    return with_origin(with_created_by(replayed).select(*lookups.columns, "created_by"))
