"""Aggregate run totals over multiple grouping sets into one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.times import (
    DAY_MILLIS,
    SECOND_MILLIS,
    format_year_month,
    parse_millis,
    utc_day,
)
from modelyard.operators.subtotals import compute_subtotals
from modelyard.sources.tables import read_table

DIMENSIONS = {
    "experiment_id": "by_experiment",
    "status": "by_status",
    "month": "by_month",
}

_YEAR_10000_MILLIS = parse_millis("9999-12-31") + DAY_MILLIS


@entry_point
def run_subtotals(
    spark: SparkSession, data_dir: str, *, levels: Sequence[Sequence[str]] | None = None
) -> DataFrame:
    """Total the runs and their run time by experiment_id, status and month, for all subsets of these or given ones."""
    start = F.col("info.start_time")
    end = F.col("info.end_time")
    runs = read_table(spark, data_dir, "experiment_runs").select(
        "run_id",
        "experiment_id",
        "info.status",
        F.when(
            (start > 0) & (start < _YEAR_10000_MILLIS),
            format_year_month(utc_day(start)),
        ).alias("month"),
        F.when((start > 0) & (end >= start), end - start).alias("millis"),
    )
    millis = F.col("millis")
    measures = {
        "runs": F.lit(1),
        "timed_runs": millis.isNotNull().cast("int"),
        "millis": millis.cast("decimal(19, 0)"),
    }
    totals = compute_subtotals(runs.distinct(), DIMENSIONS, measures, levels)
    return totals.withColumn(
        "total_seconds", millis.cast("double") / SECOND_MILLIS
    ).drop("millis")
