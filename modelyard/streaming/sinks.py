"""Exactly-once streaming sinks that write to a table folder."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from modelyard.errors import InvalidInput
from modelyard.sources.folders import TableFolder, TableWrite, append
from modelyard.sources.scratch import materialize, passing_tables
from modelyard.sources.tables import literal_table

BatchHandler = Callable[[DataFrame], Sequence[TableWrite]]

# Set to an interval such as "1 minute" to keep streams running and polling for new files.
POLL_INTERVAL_SETTING = "spark.modelyard.pollInterval"

# How often a long-running stream publishes a snapshot of its table, if anything has changed.
PUBLISH_SECONDS_SETTING = "spark.modelyard.publishSeconds"
DEFAULT_PUBLISH_SECONDS = 600

# Unless the session overrides these, store state on disk instead of the heap and checkpoint only each batch's changes.
_PREFERRED_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Spark defaults, enforced because they determine when windows close and timeouts fire.
_REQUIRED_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    "spark.sql.streaming.statefulOperator.allowMultiple": "true",
}
_query_start_lock = threading.Lock()


def checkpoint_path(folder: TableFolder) -> str:
    """Return the checkpoint location of the stream that writes to the folder."""
    return f"{folder.path}/checkpoint"


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with temporary session settings. It copies them at startup, so the originals can be restored."""
    with _query_start_lock:
        original_settings = {
            key: spark.conf.get(key, None)
            for key in (*_PREFERRED_SETTINGS, *_REQUIRED_SETTINGS)
        }
        try:
            for key, value in original_settings.items():
                spark.conf.set(
                    key,
                    _REQUIRED_SETTINGS.get(key) or value or _PREFERRED_SETTINGS[key],
                )
            return writer.start()
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def drain_stream(
    stream: DataFrame,
    folder: TableFolder,
    batch_handler: BatchHandler,
    once_per: Sequence[str] = (),
    may_poll: bool = True,
    *,
    output_mode: str = "append",
    notes: Callable[[], Mapping[str, Any]] = dict,
    publish: Callable[[], None] = lambda: None,
) -> None:
    """Commit the writes from ``batch_handler`` for each micro-batch until no input remains or the query is stopped.

    Spark replays a batch if the query stopped before checkpointing its completion. The batch ID and
    any ``notes`` metadata are committed with the rows, so a replay is not written twice. Evaluating a
    batch updates the state, so ``batch_handler`` must evaluate a stateful stream's batch exactly once.

    If ``once_per`` is given, rows are deduplicated on those columns across all batches, treating nulls
    as equal. Spark's state store tracks the keys, so a batch never reads earlier output.
    ``publish`` is called periodically while the query runs, and once at the end.
    """

    @passing_tables()
    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if folder.notes.get("stream_id", stream_id) != stream_id:
            raise InvalidInput(
                f"the checkpoint in {folder.path} is not the one that its tables were written with"
            )
        if batch_id <= folder.notes.get("batch_id", -1):
            batch.write.save(format="noop", mode="append")
        else:
            writes = batch_handler(materialize(batch) if once_per else batch)
            folder.commit(*writes, **notes(), stream_id=stream_id, batch_id=batch_id)

    spark = stream.sparkSession
    source = stream.dropDuplicates(list(once_per)) if once_per else stream
    writer = source.writeStream.foreachBatch(commit_batch).outputMode(output_mode)
    writer = writer.option("checkpointLocation", checkpoint_path(folder))
    interval = may_poll and spark.conf.get(POLL_INTERVAL_SETTING, None)
    query = _start_query(
        spark,
        (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ),
    )
    try:
        while not query.awaitTermination(
            float(spark.conf.get(PUBLISH_SECONDS_SETTING, str(DEFAULT_PUBLISH_SECONDS)))
        ):
            publish()
    finally:
        query.stop()
    if not folder.version:
        folder.commit(*batch_handler(literal_table(spark, [], stream.schema.toDDL())))
    publish()


def append_deduplicated(
    stream: DataFrame,
    folder: TableFolder,
    table: str,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate the stream on ``keys``, append ``transform(batch)`` for each batch, and return the table."""
    drain_stream(
        stream, folder, lambda batch: [append(table, transform(batch))], once_per=keys
    )
    return folder.read(table)
