"""Ingest logged metric points, maintaining the full history and each run's current values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.errors import InvalidInput
from modelyard.functions.entries import last_entries
from modelyard.functions.times import from_millis
from modelyard.operators.joins import join_many_to_one
from modelyard.operators.sets import anti_join_keys
from modelyard.plans.tracking.records import deduplicate_runs, run_ids
from modelyard.sources.folders import (
    TableFolder,
    TableWrite,
    append,
    route_by_condition,
    output_folder,
    replace,
)
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import (
    file_modification_time,
    file_path,
    read_stream,
    read_table,
    read_tables,
    table_files,
)
from modelyard.streaming.sinks import drain_stream

CURVE_KEY = ("run_id", "key")

_APPENDED_FILES_TABLE = "appended_files"
_BATCH_TOTALS_TABLE = "batch_totals"


def point_order() -> Column:
    """Return the sort key for a curve's points: step, timestamp, then value. Nulls sort first and NaN last."""
    return F.struct("step", "timestamp", "value")


def latest_points(points: DataFrame) -> DataFrame:
    """Return the ``latest`` point for each run and metric, ignoring points without a key or a value."""
    valid_points = points.filter((F.col("key") != "") & F.isnotnull("value"))
    return valid_points.groupBy(*CURVE_KEY).agg(F.max(point_order()).alias("latest"))


def find_unknown_runs(points: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the run IDs that appear in ``points`` but not in ``runs``.

    The result is usually small, even with many runs. Materializing it allows a broadcast join, so
    the points can be written without a shuffle.
    """
    return materialize(anti_join_keys(run_ids(points), run_ids(runs)))


def store_points(points: DataFrame, unknown_runs: DataFrame) -> TableWrite:
    """Build a write that appends valid points to ``history`` and invalid ones to ``quarantine`` with a ``reason``."""
    flagged_runs = unknown_runs.withColumn("run_is_unknown", F.lit(True))
    reason = (
        F.when(F.col("run_is_unknown"), "unknown_run")
        .when(F.col("key") == "", "empty_key")
        .when(F.isnull("value"), "null_value")
    )
    validated = join_many_to_one(points, flagged_runs, ["run_id"]).select(
        *points.columns, reason.alias("reason")
    )
    return route_by_condition(
        validated,
        F.isnull("reason"),
        matching="history",
        others="quarantine",
        keep_existing=True,
    )


def read_received_points(folder: TableFolder) -> DataFrame:
    """Read all points written by ``store_points``. ``reason`` is null for points in the history table."""
    return folder.read("history").unionByName(folder.read("quarantine"))


def _with_file_id(points: DataFrame) -> DataFrame:
    return points.withColumn("file_id", F.xxhash64(file_path()))


def _checksum() -> Column:
    """Return an order-independent checksum of the points. ``F.hash`` skips nulls, so null flags are hashed too."""
    return F.sum(
        F.hash(*CURVE_KEY, point_order(), F.isnull("step"), F.isnull("timestamp"))
    ).alias("checksum")


def _curve_totals(points: DataFrame) -> DataFrame:
    """Count and checksum all points per file, run and key, and summarize the valid ones, assuming the run exists."""
    is_valid = (F.col("key") != "") & F.isnotnull("value")
    return points.groupBy("file_id", *CURVE_KEY).agg(
        _checksum(),
        F.count("*").alias("points"),
        F.count_if(is_valid).alias("stored"),
        F.count_if(is_valid & F.isnull("step")).alias("without_step"),
        F.count_if(is_valid & F.isnull("timestamp")).alias("without_timestamp"),
        F.min(F.when(is_valid, F.col("step"))).alias("first_step"),
        F.max(F.when(is_valid, F.col("step"))).alias("last_step"),
        F.max(F.when(is_valid, F.col("timestamp"))).alias("last_logged_at"),
    )


def _check_rewritten_files(
    folder: TableFolder, data_dir: str, input_files: DataFrame
) -> None:
    """Raise if an already appended file's size or checksum has changed. A rewritten file is re-read only once."""
    appended_files = folder.read(_APPENDED_FILES_TABLE)
    appended_lengths = appended_files.groupBy("path").agg(
        F.max("length").alias("appended_length")
    )
    rewritten = materialize(
        input_files.join(appended_files, input_files.columns, "left_anti").join(
            appended_lengths, "path"
        )
    )
    if (min_modified := rewritten.agg(F.min("modified")).first()[0]) is None:
        return
    recent_points = read_table(folder.spark, data_dir, "metric_points").filter(
        file_modification_time() >= min_modified
    )
    current_checksums = _with_file_id(recent_points).groupBy("file_id").agg(_checksum())
    stored_checksums = (
        folder.read(_BATCH_TOTALS_TABLE)
        .groupBy("file_id")
        .agg(F.sum("checksum").alias("appended_checksum"))
    )
    checksum_mismatches = (
        rewritten.withColumn("file_id", F.xxhash64("path"))
        .join(current_checksums, "file_id", "left")
        .join(stored_checksums, "file_id", "left")
        .filter(~F.col("checksum").eqNullSafe(F.col("appended_checksum")))
    )
    if (
        changed := rewritten.filter(F.col("length") != F.col("appended_length")).first()
        or checksum_mismatches.first()
    ):
        raise InvalidInput(f"{changed.path} has changed since its points were appended")
    folder.commit(append(_APPENDED_FILES_TABLE, rewritten.select(*input_files.columns)))


def append_new_files(folder: TableFolder, data_dir: str, runs: DataFrame) -> None:
    """Append the points from unprocessed input files, including duplicates, and record their totals.

    Files are identified by path, so re-uploading one adds no points. Raises ``InvalidInput``
    if a file's size or points have changed since it was appended.
    """
    input_files = table_files(folder.spark, data_dir, "metric_points")
    if folder.has(_APPENDED_FILES_TABLE):
        _check_rewritten_files(folder, data_dir, input_files)
        input_files = input_files.join(
            folder.read(_APPENDED_FILES_TABLE), "path", "left_anti"
        )

    def build_batch_writes(points: DataFrame) -> list[TableWrite]:
        known_runs = run_ids(runs).withColumn("run_is_known", F.lit(True))
        totals = materialize(_curve_totals(points).join(known_runs, "run_id", "left"))
        unknown_runs = materialize(run_ids(totals.filter(F.isnull("run_is_known"))))
        points_write = store_points(points.drop("file_id"), unknown_runs)
        return [
            points_write,
            append(_BATCH_TOTALS_TABLE, totals),
            append(_APPENDED_FILES_TABLE, input_files),
        ]

    drain_stream(
        _with_file_id(read_stream(folder.spark, data_dir, "metric_points")),
        folder,
        build_batch_writes,
        may_poll=False,
    )


def extract_stored_metrics(runs: DataFrame) -> DataFrame:
    """Extract the metrics from run records into the schema used by ``upsert_metrics``."""
    return deduplicate_runs(runs.select("run_id", "data.metrics")).select(
        "run_id",
        F.inline(last_entries(F.col("metrics"))),
        F.lit(None).cast("bigint").alias("step"),
        F.lit(None).cast("bigint").alias("timestamp"),
        F.lit("kept").alias("outcome"),
    )


def merge_stored_metrics(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge metrics from new or changed run records into the current metrics. Logged values take precedence."""
    fields = ("value", "step", "timestamp", "outcome")
    outcome = F.col("outcome")
    record = F.col("record")
    logged = F.struct(*fields).withField(
        "outcome", F.when(record.isNotNull(), "updated").otherwise(outcome)
    )
    merged = F.when(record.isNull() | (outcome != "kept"), logged).otherwise(record)
    joined = current.join(
        stored.select(*CURVE_KEY, F.struct(*fields).alias("record")),
        list(CURVE_KEY),
        "full",
    )
    return joined.select(*CURVE_KEY, merged.alias("merged")).select(
        *CURVE_KEY, "merged.*"
    )


def upsert_metrics(current: DataFrame, points: DataFrame, runs: DataFrame) -> DataFrame:
    """Upsert the latest points of known runs into the current metrics.

    A point always overwrites a value from the run record, but overwrites another point only if it is later, so
    batches can be replayed or arrive out of order. ``outcome`` is relative to the run record.
    """
    latest = latest_points(points).withColumnRenamed("latest", "logged")
    updates = latest.join(run_ids(runs), "run_id")
    prev_outcome = F.col("outcome")
    merged_point = F.coalesce(
        F.greatest("logged", F.when(prev_outcome != "kept", point_order())),
        point_order(),
    )
    outcome = F.when(prev_outcome.isNull(), "inserted").when(
        F.isnotnull("logged") & (prev_outcome == "kept"), "updated"
    )
    return (
        current.join(updates, list(CURVE_KEY), "full")
        .select(
            *CURVE_KEY,
            merged_point.alias("point"),
            outcome.otherwise(prev_outcome).alias("outcome"),
        )
        .select(*CURVE_KEY, "point.value", "point.step", "point.timestamp", "outcome")
    )


@entry_point
def metric_log_append(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append each file's points to the metric history exactly once, and return ingestion stats per run and metric."""
    folder = output_folder(spark, output_dir, "metric_history")
    append_new_files(folder, data_dir, read_table(spark, data_dir, "experiment_runs"))

    def when_run_known(name: str, default: int | None = None) -> Column:
        return F.when(F.col("run_is_known"), F.col(name)).otherwise(default)

    return (
        folder.read(_BATCH_TOTALS_TABLE)
        .groupBy(*CURVE_KEY)
        .agg(
            F.sum(when_run_known("stored", 0)).alias("stored"),
            F.sum(F.col("points") - when_run_known("stored", 0)).alias("quarantined"),
            *(
                F.sum(when_run_known(name, 0)).alias(name)
                for name in ("without_step", "without_timestamp")
            ),
            F.min(when_run_known("first_step")).alias("first_step"),
            F.max(when_run_known("last_step")).alias("last_step"),
            from_millis(F.max(when_run_known("last_logged_at"))).alias(
                "last_logged_at"
            ),
        )
    )


@entry_point
def run_metrics_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest logged point for each run and metric, and return the updated metrics."""
    points, runs = read_tables(spark, data_dir, "metric_points", "experiment_runs")
    folder = output_folder(spark, output_dir, "run_metrics")
    current = extract_stored_metrics(runs)
    if folder.has("run_metrics"):
        current = merge_stored_metrics(folder.read("run_metrics"), current)
    folder.commit(replace("run_metrics", upsert_metrics(current, points, runs)))
    return folder.read("run_metrics").drop("timestamp")
