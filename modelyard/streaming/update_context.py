"""Statistics of the metric points logged around each run update, from an interval join of the two streams.

Either side may arrive arbitrarily late, so both are persisted in tables committed with each batch. A
batch joins its updates to all points so far, and its points to earlier updates, so each match is counted
once, when its second row arrives. Matches are aggregated without materializing the joined pairs, which
for a high-volume run can number its updates times its points.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.errors import InvalidInput
from modelyard.functions.numbers import is_finite
from modelyard.functions.times import HOUR_MILLIS, MICROSECOND, from_millis
from modelyard.operators.frames import WindowAggregate, with_trailing_aggregates
from modelyard.operators.joins import join_many_to_one
from modelyard.operators.sets import union_all
from modelyard.operators.sweeps import Timeline
from modelyard.plans.requests import is_action
from modelyard.session import rebind_to_session
from modelyard.sources.folders import TableWrite, append, output_folder
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import read_stream
from modelyard.streaming.sinks import drain_stream
from modelyard.streaming.state import publish_snapshot, snapshot_folder

MATCHES = "matches"
POINTS = "points"
REQUESTS = "requests"
UPDATES = "updates"

_REQUEST_COLUMNS = ("request_id", "run_id", "requested_at", "status")
_POINT_COLUMNS = ("run_id", "timestamp", "step", "is_broken")


def join_interval_stats(
    anchors: Timeline,
    events: Timeline,
    before_micros: int,
    after_micros: int,
    statistics: Mapping[str, tuple[str, Column]],
) -> DataFrame:
    """Add statistics of same-key events from ``before_micros`` before each anchor to ``after_micros`` after, inclusive.

    ``statistics`` maps each new column to its statistic and input value, as in a ``WindowAggregate``. The cost
    scales with the row counts of both inputs, regardless of how many events match each anchor.
    """
    window_length = (before_micros + after_micros + 1) * MICROSECOND
    with_window_end = anchors.rows.withColumn(
        "_end", F.timestamp_micros(F.try_add(anchors.micros(), F.lit(after_micros + 1)))
    )
    aggregates = {
        name: WindowAggregate(*statistic, window_length)
        for name, statistic in statistics.items()
    }
    return with_trailing_aggregates(
        Timeline(with_window_end, anchors.keys, "_end"), events, aggregates
    ).drop("_end")


def _filter_to_matching_runs(df: DataFrame, other_df: DataFrame) -> DataFrame:
    return join_many_to_one(
        df, materialize(other_df.select("run_id").distinct()), ["run_id"], "left_semi"
    )


def _with_point_totals(
    updates: DataFrame, points: DataFrame, before_micros: int, after_micros: int
) -> DataFrame:
    """Add point statistics to each update. Filtering on the overall time range enables file-level data skipping."""
    anchors = Timeline(updates, ["run_id"], "requested_at")
    min_micros, max_micros = updates.agg(
        F.min(anchors.micros()), F.max(anchors.micros())
    ).first()
    in_range = F.lit(False)
    if min_micros is not None:
        in_range = F.col("timestamp").between(
            (min_micros - before_micros) // 1000, (max_micros + after_micros) // 1000
        )
    statistics = {
        "points": ("count", F.lit(1)),
        "broken_points": ("count", F.when(F.col("is_broken"), 1)),
        "last_step": ("max", F.col("step")),
        "last_logged_at": ("max", from_millis(F.col("timestamp"))),
    }
    events = Timeline(
        _filter_to_matching_runs(points.filter(in_range), updates),
        ["run_id"],
        "timestamp",
    )
    return join_interval_stats(anchors, events, before_micros, after_micros, statistics)


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_REQUEST_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("points", "broken_points")),
        *(F.max(name).alias(name) for name in ("last_step", "last_logged_at")),
    )


@entry_point
def stream_run_update_context(
    spark: SparkSession,
    data_dir: str,
    *,
    hours_before: float = 72,
    hours_after: float = 1,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of run updates with statistics of the points logged around each, in any arrival order."""
    if min(hours_before, hours_after) < 0:
        raise InvalidInput("the hours before and after an update must be 0 or more")
    bounds_micros = [
        round(hours * HOUR_MILLIS * 1000) for hours in (hours_before, hours_after)
    ]
    folder = output_folder(
        spark, output_dir, f"update_context_{hours_before:g}_{hours_after:g}_hours"
    )
    requests = read_stream(spark, data_dir, "write_requests", files_per_batch)
    metric_points = read_stream(spark, data_dir, "metric_points", files_per_batch)
    streams = {
        True: requests.filter(is_action("update_run"))
        .select(*_REQUEST_COLUMNS)
        .dropDuplicates(["request_id"]),
        False: metric_points.withColumn("is_broken", ~is_finite(F.col("value"))).select(
            *_POINT_COLUMNS
        ),
    }

    def join_batch(batch: DataFrame) -> list[TableWrite]:
        # Use the caller's session because adaptive query execution is disabled in the stream's session.
        new_rows = rebind_to_session(spark, materialize(batch))
        updates = new_rows.filter("is_update").select(*_REQUEST_COLUMNS)
        points = new_rows.filter("NOT is_update").select(*_POINT_COLUMNS)
        all_points = (
            union_all([points, folder.read(POINTS)]) if folder.has(POINTS) else points
        )
        matches = [_with_point_totals(updates, all_points, *bounds_micros)]
        if folder.has(REQUESTS) and not points.isEmpty():
            earlier_updates = materialize(
                _filter_to_matching_runs(folder.read(REQUESTS), points)
            )
            matches.append(
                _with_point_totals(earlier_updates, points, *bounds_micros).filter(
                    F.col("points") > 0
                )
            )
        return [
            append(REQUESTS, updates),
            append(POINTS, points),
            append(MATCHES, union_all(matches)),
        ]

    def publish() -> None:
        publish_snapshot(
            folder, UPDATES, lambda: _aggregate_matches(folder.read(MATCHES))
        )

    combined_stream = union_all(
        stream.withColumn("is_update", F.lit(is_update))
        for is_update, stream in streams.items()
    )
    drain_stream(combined_stream, folder, join_batch, publish=publish)
    return snapshot_folder(folder).read(UPDATES)
