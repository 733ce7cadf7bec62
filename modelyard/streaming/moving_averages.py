"""Moving averages of metric curves over watermarked sliding windows, with a side table for late points.

The watermark lets Spark emit each window once and evict it, so the state holds only open windows.
Spark drops late points from closed windows and has no side output for them. To capture them, the raw
points are unioned with the aggregation output, and each batch selects those that missed a window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.errors import InvalidInput
from modelyard.functions.numbers import floor_to_multiple, is_finite
from modelyard.functions.times import MINUTE_MILLIS, from_millis, is_valid_event_time
from modelyard.operators.sets import union_all
from modelyard.plans.tracking.metric_log import CURVE_KEY
from modelyard.sources.folders import TableFolder, TableWrite, append, output_folder
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import read_stream
from modelyard.streaming.sinks import POLL_INTERVAL_SETTING, drain_stream
from modelyard.streaming.state import read_aggregation_state, read_batch_plans

CLOSED_WINDOWS = "closed_windows"
LATE_POINTS = "late_points"

_VALUE_AGGREGATES = {"value_sum": F.sum, "min_value": F.min, "max_value": F.max}


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned sliding windows with a ``length``, ``slide`` and allowed ``lateness``, all in milliseconds."""

    length: int
    slide: int
    lateness: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length or self.lateness < 0:
            raise InvalidInput(
                "windows need a positive slide up to their length, and a lateness of 0 or more"
            )

    def totals(self, points: DataFrame) -> DataFrame:
        """Aggregate the stream of points per curve and ``window``."""
        length, slide, lateness = (
            f"{millis} milliseconds"
            for millis in (self.length, self.slide, self.lateness)
        )
        watermarked = points.withColumn(
            "logged_at", F.timestamp_millis("timestamp")
        ).withWatermark("logged_at", lateness)
        return watermarked.groupBy(
            *CURVE_KEY, F.window("logged_at", length, slide)
        ).agg(
            F.count("*").alias("points"),
            *(
                agg_fn("value").alias(name)
                for name, agg_fn in _VALUE_AGGREGATES.items()
            ),
        )

    def missed(self, watermark: int) -> Column:
        """Return the start times of a point's windows that end at or before the watermark, or null if none do."""
        first_start = (
            floor_to_multiple(F.col("timestamp") - self.length, self.slide) + self.slide
        )
        max_start = F.least("timestamp", F.lit(watermark - self.length))
        return F.when(
            first_start <= max_start,
            F.sequence(first_start, max_start, F.lit(self.slide).cast("bigint")),
        )


def _flatten_windows(windows: DataFrame) -> DataFrame:
    start = from_millis(F.unix_millis("window.start")).alias("window_start")
    return windows.select(*CURVE_KEY, start, "points", *_VALUE_AGGREGATES)


def run_moving_averages(
    points: DataFrame,
    folder: TableFolder,
    windows: SlidingWindows,
    *,
    in_one_batch: bool = False,
) -> DataFrame:
    """Write the stream to the folder's ``CLOSED_WINDOWS`` and ``LATE_POINTS`` tables, and return the open windows.

    Each batch closes windows up to the watermark computed from all earlier batches. A point is late
    only for windows that earlier batches closed. That cutoff is committed with each batch's rows.

    Set ``in_one_batch`` if the stream reads all pending files in one batch and then stops. Only points
    before the initial watermark can then be late, so the late-point scan filters out the rest.
    """
    commit_metadata = {"closed_until": folder.notes.get("closed_until", 0)}
    # An interrupted batch is replayed first, and closes windows before the pending files are read.
    watermark = max(plan.watermark for plan in read_batch_plans(folder))
    late_candidates = (
        points.filter(F.col("timestamp") < watermark) if in_one_batch else points
    )

    def split_batch(batch: DataFrame) -> list[TableWrite]:
        previous_plan, plan = read_batch_plans(folder)
        with_missed_windows = batch.withColumn(
            "missed", windows.missed(commit_metadata["closed_until"])
        )
        commit_metadata.update(closed_until=plan.watermark)
        if plan.offsets == previous_plan.offsets and folder.has(LATE_POINTS):
            # A no-data batch only closes windows, so there are no late points to write.
            return [append(CLOSED_WINDOWS, _flatten_windows(batch))]
        output_rows = materialize(
            with_missed_windows.filter(F.isnotnull("window") | F.isnotnull("missed"))
        )
        missed_windows = F.transform("missed", from_millis).alias("missed_windows")
        return [
            append(
                CLOSED_WINDOWS,
                _flatten_windows(output_rows.filter(F.isnotnull("window"))),
            ),
            append(
                LATE_POINTS,
                output_rows.filter(F.isnotnull("missed")).select(
                    *points.columns, missed_windows
                ),
            ),
        ]

    aggregates = windows.totals(points)
    drain_stream(
        union_all([aggregates, late_candidates]),
        folder,
        split_batch,
        notes=commit_metadata.copy,
    )
    return _flatten_windows(read_aggregation_state(folder, aggregates.schema))


def with_late_points(windows: DataFrame, late_points: DataFrame) -> DataFrame:
    """Merge late points into the window aggregates, and count the late points in each window.

    ``windows`` has one row per curve and window, so re-aggregation is skipped when there are no late points.
    """
    if late_points.isEmpty():
        mean = (F.col("value_sum") / F.col("points")).alias("mean_value")
        late_count = F.lit(0).cast("bigint").alias("late_points")
        return windows.select(
            *CURVE_KEY,
            "window_start",
            "points",
            mean,
            "min_value",
            "max_value",
            late_count,
        )
    exploded_late_points = late_points.select(
        *CURVE_KEY,
        F.explode("missed_windows").alias("window_start"),
        *(F.lit(1).alias(name) for name in ("points", "late_points")),
        *(F.col("value").alias(name) for name in _VALUE_AGGREGATES),
    )
    return (
        union_all([windows, exploded_late_points])
        .groupBy(*CURVE_KEY, "window_start")
        .agg(
            F.sum("points").alias("points"),
            (F.sum("value_sum") / F.sum("points")).alias("mean_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.count("late_points").alias("late_points"),
        )
    )


@entry_point
def stream_metric_moving_average(
    spark: SparkSession,
    data_dir: str,
    *,
    window_minutes: int = 60,
    slide_minutes: int = 15,
    lateness_minutes: int = 120,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute moving averages per metric curve over watermarked sliding windows; late points go to a side table."""
    durations_minutes = window_minutes, slide_minutes, lateness_minutes
    windows = SlidingWindows(
        *(minutes * MINUTE_MILLIS for minutes in durations_minutes)
    )
    folder = output_folder(
        spark, output_dir, "moving_averages_{}_{}_{}_minutes".format(*durations_minutes)
    )
    points = read_stream(spark, data_dir, "metric_points", files_per_batch)
    valid_points = points.filter(
        is_finite(F.col("value")) & is_valid_event_time(F.col("timestamp"))
    )
    in_one_batch = not files_per_batch and not spark.conf.get(
        POLL_INTERVAL_SETTING, None
    )
    open_windows = run_moving_averages(
        valid_points, folder, windows, in_one_batch=in_one_batch
    )
    return with_late_points(
        folder.read(CLOSED_WINDOWS).unionByName(open_windows), folder.read(LATE_POINTS)
    )
