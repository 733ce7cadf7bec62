"""Size shuffle partitions so that the row count per task stays constant as a table grows.

Adaptive query execution coalesces small partitions, but never splits those of a sort, window or aggregate.
With a fixed partition count, per-task memory grows with the table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from modelyard.operators.joins import get_shuffle_partitions

# Approximate maximum number of rows per task.
ROWS_PER_TASK_SETTING = "spark.modelyard.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


def estimate_partitions(df: DataFrame) -> int | None:
    """Count the rows and return a partition count no lower than the session's, or None if they fit in one task."""
    rows_per_task = int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    num_partitions = math.ceil(df.count() / rows_per_task)
    return (
        max(num_partitions, get_shuffle_partitions(df)) if num_partitions > 1 else None
    )


def partition_by(df: DataFrame, num_partitions: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys``. If ``num_partitions`` is None, Spark chooses the partition count."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
