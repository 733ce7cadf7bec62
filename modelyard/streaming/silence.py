"""Alerts for running runs that have stopped logging, triggered by event-time timeouts.

Time is measured by the watermark, which is the maximum timestamp across all points. Each monitored
run has one small state entry and one timeout. The cost of a batch therefore scales with its size,
and a run without new points is processed only when it times out.

Spark builds new pandas DataFrames for each run it processes, which costs far more than the alert
logic. The DataFrames are therefore limited to a few columns, with types that are cheap to convert.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from modelyard.entry_points import entry_point
from modelyard.errors import InvalidInput
from modelyard.functions.times import HOUR_MILLIS, from_millis, is_valid_event_time
from modelyard.operators.sets import latest_per_key
from modelyard.plans.tracking.records import map_runs_to_experiments
from modelyard.sources.folders import append, output_folder
from modelyard.sources.tables import read_stream, read_table
from modelyard.streaming.sinks import drain_stream

ALERT_EVENTS = "alert_events"

# A run's heartbeat fields never decrease. Until the run logs a step, ``step`` holds the minimum BIGINT.
_HEARTBEAT_SCHEMA = "latest BIGINT, has_step BOOLEAN, step BIGINT"


def _aggregate_heartbeats(points: DataFrame) -> DataFrame:
    """Pre-aggregate the maximum timestamp and step per run within each Arrow batch to limit shuffle size and skew."""
    heartbeats = points.select("run_id", F.col("timestamp").alias("latest"), "step")
    columns = heartbeats.columns

    def reduce_per_run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pa.table(batch).group_by("run_id", use_threads=False)
            yield from runs.aggregate(
                [(name, "max") for name in columns[1:]]
            ).rename_columns(columns).to_batches()

    return heartbeats.mapInArrow(
        reduce_per_run, "run_id STRING, latest BIGINT, step BIGINT"
    )


def _with_watermark(heartbeats: DataFrame) -> DataFrame:
    """Add a watermark, then set the event time to null so that no row is dropped as late."""
    watermarked = heartbeats.withColumn(
        "event_time", F.timestamp_millis("latest")
    ).withWatermark("event_time", "0 seconds")
    # Spark identifies the event-time column by metadata alone. A bigint avoids a time zone conversion for each run.
    null_event_time = F.lit(None).cast("bigint")
    return watermarked.select(
        *heartbeats.columns,
        null_event_time.alias(
            "event_time", metadata=watermarked.schema["event_time"].metadata
        ),
    )


def _update_heartbeat(heartbeat: list, pdf: pd.DataFrame) -> list:
    """Return a run's heartbeat (see ``_HEARTBEAT_SCHEMA``) updated with new rows."""
    latest, has_step, step = heartbeat
    steps = [int(value) for value in pdf["step"].tolist() if value is not None]
    return [
        max([latest, *pdf["latest"].tolist()]),
        has_step or bool(steps),
        max([step, *steps]),
    ]


def alert_events(
    points: DataFrame, monitored_runs: DataFrame, silence_millis: int
) -> DataFrame:
    """Stream ``raised``, ``corrected`` and ``cleared`` alert events per monitored run, numbered by ``revision``.

    A late point corrects the alert if the run is still silent, and is ignored if it leaves the heartbeat unchanged.
    """
    schema = StructType.fromDDL(
        f"run_id STRING, experiment_id STRING, {_HEARTBEAT_SCHEMA}, event STRING, revision BIGINT"
    )
    columns = pd.Index(schema.names)

    def update_alert_state(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        *previous_heartbeat, was_silent, revision = (
            state.get if state.exists else (0, False, -(2**63), False, 0)
        )
        heartbeat = previous_heartbeat
        for pdf in () if state.hasTimedOut else pdfs:
            heartbeat = _update_heartbeat(heartbeat, pdf)
        deadline = heartbeat[0] + silence_millis
        is_silent = state.getCurrentWatermarkMs() > deadline
        alert_changed = (
            is_silent != was_silent or is_silent and heartbeat != previous_heartbeat
        )
        state.update((*heartbeat, is_silent, revision + alert_changed))
        if not is_silent:
            state.setTimeoutTimestamp(deadline)
        if alert_changed:
            event = (
                "cleared" if not is_silent else "corrected" if was_silent else "raised"
            )
            yield pd.DataFrame(
                [(*key, *heartbeat, event, revision + 1)], columns=columns, dtype=object
            )

    events = (
        _with_watermark(_aggregate_heartbeats(points))
        .join(monitored_runs, "run_id")
        # Cast to decimal because pandas converts integer columns with nulls to float, losing precision.
        .withColumn("step", F.col("step").cast("decimal(19, 0)"))
        .groupBy("run_id", "experiment_id")
        .applyInPandasWithState(
            update_alert_state,
            schema,
            f"{_HEARTBEAT_SCHEMA}, is_silent BOOLEAN, revision BIGINT",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return events.select(
        "run_id",
        "experiment_id",
        from_millis(F.col("latest")).alias("last_logged_at"),
        from_millis(F.col("latest") + silence_millis).alias("due_at"),
        F.when(F.col("has_step"), F.col("step")).alias("last_step"),
        "event",
        "revision",
    )


def get_open_alerts(events: DataFrame) -> DataFrame:
    """Return the alerts whose latest event is not ``cleared``."""
    return (
        latest_per_key(events, ["run_id"], "revision")
        .where(F.col("event") != "cleared")
        .drop("event", "revision")
    )


@entry_point
def stream_silent_run_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    silence_hours: float = 24,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Raise one alert when a running run stops logging, clear it if logging resumes, and return the open alerts."""
    if (silence_millis := round(silence_hours * HOUR_MILLIS)) < 1:
        raise InvalidInput(
            f"the allowed silence must be positive, not {silence_hours} hours"
        )
    folder = output_folder(spark, output_dir, f"silent_runs_{silence_hours:g}_hours")
    points = read_stream(spark, data_dir, "metric_points", files_per_batch).where(
        is_valid_event_time(F.col("timestamp"))
    )
    running = read_table(spark, data_dir, "experiment_runs").where(
        F.col("info.status") == "RUNNING"
    )
    events = alert_events(points, map_runs_to_experiments(running), silence_millis)
    drain_stream(events, folder, lambda batch: [append(ALERT_EVENTS, batch)])
    return get_open_alerts(folder.read(ALERT_EVENTS))
