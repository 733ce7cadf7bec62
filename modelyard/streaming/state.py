"""Tables with one row per key, maintained by Spark streaming aggregations.

Spark's state store holds the current value of each key. A batch updates only its own keys, and
appends their new values to the ``upserts`` table as a change feed for downstream consumers. The state
is published as a plain Parquet snapshot periodically while the stream runs, and again when it ends.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.sources import files
from modelyard.sources.folders import TableFolder, TableWrite, append, replace
from modelyard.sources.scratch import passing_tables
from modelyard.sources.tables import literal_table
from modelyard.streaming.sinks import checkpoint_path, drain_stream

UPSERTS = "upserts"


class BatchPlan(NamedTuple):
    """The offset log entry Spark writes before a batch runs: its watermark in epoch milliseconds and end offsets."""

    watermark: int = 0
    offsets: tuple[str, ...] = ()


def _read_batch_plan(folder: TableFolder, batch_id: int) -> BatchPlan:
    if not files.exists(
        folder.spark, path := f"{checkpoint_path(folder)}/offsets/{batch_id}"
    ):
        return BatchPlan()
    _version, metadata, *offsets = files.read_text(folder.spark, path).splitlines()
    return BatchPlan(json.loads(metadata)["batchWatermarkMs"], tuple(offsets))


def read_batch_plans(folder: TableFolder) -> tuple[BatchPlan, BatchPlan]:
    """Return the plans of the folder's last committed batch and the next one. A missing batch has an empty plan."""
    last_batch_id = folder.notes.get("batch_id", -1)
    return _read_batch_plan(folder, last_batch_id), _read_batch_plan(
        folder, last_batch_id + 1
    )


def _last_finished_batch(folder: TableFolder) -> int | None:
    names = files.list_names(folder.spark, f"{checkpoint_path(folder)}/commits")
    return max((int(name) for name in names if name.isdigit()), default=None)


def read_aggregation_state(folder: TableFolder, schema: StructType) -> DataFrame:
    """Read the state store of the folder's stream as of its last completed batch.

    The stream's only stateful operator must be an aggregation with this schema. Each aggregation buffer
    must hold only its result, as is the case for count, min, max and integer or floating-point sums.
    """
    if (batch_id := _last_finished_batch(folder)) is None:
        return literal_table(folder.spark, [], schema.toDDL())
    state = folder.spark.read.load(
        checkpoint_path(folder), "statestore", batchId=batch_id
    )
    # State fields are named after their aggregate functions and names may repeat, so rename them by position.
    num_keys = len(state.schema["key"].dataType)
    struct_types = {
        "key": schema.toNullable()[:num_keys],
        "value": schema.toNullable()[num_keys:],
    }
    return state.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in struct_types.items()}
    ).select("key.*", "value.*")


def snapshot_folder(folder: TableFolder) -> TableFolder:
    """Return the subfolder where the folder's stream publishes its snapshots."""
    return TableFolder(folder.spark, f"{folder.path}/current")


def publish_snapshot(
    folder: TableFolder, table: str, build_snapshot: Callable[[], DataFrame]
) -> None:
    """Overwrite the table in ``snapshot_folder(folder)``, unless no batch has completed since the last snapshot."""
    snapshots = snapshot_folder(folder)
    batch_id = _last_finished_batch(folder)
    is_first_batch_pending = batch_id is None and (
        not folder.version or "batch_id" in folder.notes
    )
    if snapshots.notes.get("batch_id", -1) != batch_id and not is_first_batch_pending:
        with passing_tables():
            snapshots.commit(replace(table, build_snapshot()), batch_id=batch_id)


def run_and_publish_aggregation(
    aggregates: DataFrame,
    folder: TableFolder,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run a streaming aggregation, apply ``transform`` to its full state, then publish and return the table."""

    def append_upserts(updated_rows: DataFrame) -> list[TableWrite]:
        return [
            append(
                UPSERTS, updated_rows.withColumn("version", F.lit(folder.version + 1))
            )
        ]

    def publish() -> None:
        publish_snapshot(
            folder,
            table,
            lambda: transform(read_aggregation_state(folder, aggregates.schema)),
        )

    drain_stream(
        aggregates, folder, append_upserts, output_mode="update", publish=publish
    )
    return snapshot_folder(folder).read(table)
