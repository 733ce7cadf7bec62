"""Apply write requests to a table exactly once, in a single set-based step."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.ordered import with_ordinal
from modelyard.operators.sets import union_all, append_missing_keys
from modelyard.sources.folders import TableFolder, append, replace
from modelyard.sources.scratch import materialize

log = logging.getLogger(__name__)

APPLIED_REQUESTS = "applied_requests"
SOURCE_KEYS = "source_keys"
LAST_ID = "last_id"


def update_and_delete(
    table: DataFrame, changes_df: DataFrame, is_delete: Column, fields: Sequence[str]
) -> DataFrame:
    """Drop rows whose ``id`` has a delete request, and set ``fields`` on the rest from their latest update.

    Changes are first aggregated to one row per id, so a frequently updated row does not skew the join.
    """
    net_changes_df = changes_df.groupBy("id").agg(
        F.bool_or(is_delete).alias("deleted"),
        F.max_by(F.struct(*fields), "request_id").alias("update"),
    )
    updates = {
        name: F.when(F.isnull("update"), F.col(name)).otherwise(F.col("update")[name])
        for name in fields
    }
    return (
        table.join(net_changes_df, "id", "left")
        .filter(~F.col("deleted").eqNullSafe(True))
        .withColumns(updates)
        .select(*table.columns)
    )


def assign_new_ids(created_df: DataFrame, last_id: int) -> DataFrame:
    """Assign sequential ids after ``last_id``, ordered by the ``created_by`` request id."""
    return with_ordinal(created_df, ["created_by"], "id", start=last_id + 1)


def with_created_by(table: DataFrame) -> DataFrame:
    """Add the ``created_by`` request id column if it is missing. It is null for rows loaded from the source."""
    return (
        table
        if "created_by" in table.columns
        else table.withColumn("created_by", F.lit(None).cast("bigint"))
    )


def with_origin(table: DataFrame) -> DataFrame:
    """Replace ``created_by`` with the row's origin: ``stored`` with its id, or ``created`` with its request id."""
    return table.select(
        F.when(F.isnull("created_by"), "stored").otherwise("created").alias("origin"),
        F.coalesce("created_by", "id").alias("origin_id"),
        *(name for name in table.columns if name != "created_by"),
    )


def get_max_id(table: DataFrame, id_column: str) -> int:
    """Return the table's highest integer id, or 0 if none is positive."""
    return table.agg(
        F.greatest(F.max(F.col(id_column).try_cast("bigint")), F.lit(0))
    ).first()[0]


def filter_pending_requests(folder: TableFolder, requests_df: DataFrame) -> DataFrame:
    """Return the requests whose ids are not in the folder's ``APPLIED_REQUESTS`` table."""
    if not folder.has(APPLIED_REQUESTS):
        return requests_df
    return requests_df.dropDuplicates(["request_id"]).join(
        folder.read(APPLIED_REQUESTS), "request_id", "left_anti"
    )


def _reassign_conflicting_ids(
    table: DataFrame, incoming_df: DataFrame, id_column: str, last_id: int
) -> DataFrame:
    """Assign new ids to created rows whose id the source has since used for a row with different values."""
    if "created_by" not in table.columns:
        return table
    source_values_df = incoming_df.select(
        id_column, F.struct(*incoming_df.columns).alias("theirs")
    )
    created_df = table.filter(F.isnotnull("created_by")).join(
        source_values_df, id_column
    )
    conflicts_df = materialize(
        created_df.filter(F.struct(*incoming_df.columns) != F.col("theirs")).drop(
            "theirs"
        )
    )
    if not (num_conflicts := conflicts_df.count()):
        return table
    log.warning(
        "%d created rows get new ids, since the source has given theirs to other rows",
        num_conflicts,
    )
    reassigned_df = assign_new_ids(conflicts_df.drop(id_column), last_id)
    reassigned_df = reassigned_df.withColumn(
        id_column, F.col("id").cast(table.schema[id_column].dataType)
    )
    return union_all(
        [table.join(conflicts_df, id_column, "left_anti"), reassigned_df]
    ).select(*table.columns)


def apply_once(
    folder: TableFolder,
    table: str,
    source_df: DataFrame,
    requests_df: DataFrame,
    merge: Callable[..., DataFrame],
    key: str = "id",
    id_column: str | None = "id",
) -> DataFrame:
    """Commit ``merge(current rows, pending requests)`` as the table's next version, and return it.

    Request ids are recorded in the same commit, so reruns and overlapping batches skip requests that
    were already applied. With ``id_column``, ``merge`` also receives the table's id high-water mark,
    so the ids of deleted rows are never reused.

    Each ``key`` in ``source_df`` is ingested only once, so deleted rows stay deleted. Previously applied
    requests are first replayed on late-arriving source rows, as if those rows had always been present.
    """

    def get_id_metadata(*dfs: DataFrame) -> dict[str, int]:
        ids_df = id_column and union_all(df.select(id_column) for df in dfs)
        return (
            {LAST_ID: max(folder.notes.get(LAST_ID, 0), get_max_id(ids_df, id_column))}
            if id_column
            else {}
        )

    current_df = source_df
    incoming_df = source_df
    pending_df = filter_pending_requests(folder, requests_df)
    if folder.has(table):
        current_df = folder.read(table)
        seen_df = folder.read(SOURCE_KEYS) if folder.has(SOURCE_KEYS) else current_df
        incoming_df = materialize(
            source_df.join(seen_df, key, "left_anti")
            .dropDuplicates([key])
            .select(*source_df.columns)
        )
        if not incoming_df.isEmpty():
            metadata = get_id_metadata(current_df, incoming_df)
            late_df = incoming_df
            if folder.has(APPLIED_REQUESTS):
                applied_df = requests_df.join(
                    folder.read(APPLIED_REQUESTS), "request_id", "left_semi"
                )
                late_df = merge(incoming_df, applied_df, **metadata).join(
                    incoming_df, key, "left_semi"
                )
            current_df = (
                _reassign_conflicting_ids(
                    current_df, incoming_df, id_column, **metadata
                )
                if id_column
                else current_df
            )
            current_df = materialize(append_missing_keys(current_df, late_df, [key]))
        elif folder.has(APPLIED_REQUESTS) and pending_df.isEmpty():
            return current_df
    metadata = (
        get_id_metadata(current_df)
        if incoming_df is source_df
        else get_id_metadata(current_df, incoming_df)
    )
    folder.commit(
        replace(table, merge(current_df, pending_df, **metadata)),
        append(APPLIED_REQUESTS, pending_df.select("request_id").distinct()),
        append(
            SOURCE_KEYS,
            (incoming_df if folder.has(SOURCE_KEYS) else source_df).select(key),
        ),
        **metadata,
    )
    return folder.read(table)
