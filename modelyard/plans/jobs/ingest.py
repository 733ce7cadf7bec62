"""Ingestion of the job service's JSON export, whose settings schema drifts between releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.entry_points import entry_point
from modelyard.errors import InvalidInput
from modelyard.functions.text import strip_prefix
from modelyard.operators.sets import union_all
from modelyard.sources.folders import TableFolder, output_folder, replace
from modelyard.sources.json_records import (
    LOADED,
    parse_records,
    read_lines,
    flatten_scalars,
)
from modelyard.sources.schemas import SCHEMAS
from modelyard.sources.scratch import materialize

_SETTINGS_PREFIX = "settings."


def load_jobs(lines: DataFrame, folder: TableFolder) -> None:
    """Overwrite the folder's ``jobs`` and ``quarantine`` tables after reconciling row counts with the input.

    Unknown fields are preserved in ``extra_settings`` and ``extra_fields``, which map paths to VARIANT
    values and support queries such as ``variant_get(extra_settings['queue'], '$.enabled', 'boolean')``.
    """
    is_loaded = F.col("status") == LOADED
    parsed = parse_records(lines, StructType.fromDDL(SCHEMAS["jobs"]))
    parsed = materialize(parsed.withColumn("line", F.when(~is_loaded, F.col("line"))))
    extra_settings = F.map_filter(
        "unknown", lambda path, _: path.startswith(_SETTINGS_PREFIX)
    )
    jobs = parsed.filter(is_loaded).select(
        "record.*",
        F.transform_keys(
            extra_settings, lambda path, _: strip_prefix(path, _SETTINGS_PREFIX)
        ).alias("extra_settings"),
        F.map_filter(
            "unknown", lambda path, _: ~path.startswith(_SETTINGS_PREFIX)
        ).alias("extra_fields"),
    )
    quarantine = parsed.filter(~is_loaded).select(
        "status", "record.job_id", "reason", *lines.columns
    )
    counts = {
        "lines": lines.count(),
        "loaded": jobs.count(),
        "quarantined": quarantine.count(),
    }
    if counts["loaded"] + counts["quarantined"] != counts["lines"]:
        raise InvalidInput(f"the export changed while it was read: {counts}")
    folder.commit(replace("jobs", jobs), replace("quarantine", quarantine), **counts)


def build_load_report(folder: TableFolder) -> DataFrame:
    """Return one row per loaded or quarantined line, including the main and unknown settings of loaded jobs."""
    loaded = folder.read("jobs").select(
        F.lit(LOADED).alias("status"),
        "job_id",
        "settings.name",
        "settings.timeout_seconds",
        F.col("settings.schedule.quartz_cron_expression").alias("schedule"),
        flatten_scalars(F.col("extra_settings")).alias("extra_settings"),
    )
    return union_all([loaded, folder.read("quarantine").select("status", "job_id")])


@entry_point
def jobs_json_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    export: str = "jobs.json",
    output_dir: str | None = None,
) -> DataFrame:
    """Load JSON job records from a file or folder, preserving unknown settings and quarantining malformed lines."""
    folder = output_folder(spark, output_dir, "ingested_jobs")
    load_jobs(read_lines(spark, f"{data_dir}/{export}"), folder)
    return build_load_report(folder)
