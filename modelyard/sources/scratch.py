"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from modelyard.errors import InvalidInput
from modelyard.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope = threading.local()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    # The warehouse directory defaults to a local path, so it is only a safe fallback in local mode.
    if sc.master.partition("[")[0] != "local":
        raise InvalidInput(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/modelyard-scratch"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's folder on shared storage."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_folder(spark).rstrip('/')}/modelyard-{app_id}/{label}-{uuid.uuid4().hex}"


@contextmanager
def passing_tables() -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the block. Long-running streams require this."""
    outer_tables = getattr(_scope, "tables", None)
    tables = []
    _scope.tables = tables
    try:
        yield
    finally:
        _scope.tables = outer_tables
        for file_system, hadoop_path in tables:
            file_system.delete(hadoop_path, True)


def _register_cleanup(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    if getattr(_scope, "tables", None) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        _scope.tables.append((file_system, hadoop_path))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage. The table is deleted on application exit.

    Unlike a checkpoint, the written table gives the optimizer accurate size statistics and supports
    column pruning and row group skipping downstream.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    materialized_df = _write_and_reload(df, path)
    _register_cleanup(df.sparkSession, path)
    return materialized_df


def materialize_bucketed(
    df: DataFrame, bucket_col: str, num_buckets: int, sort_col: str
) -> DataFrame:
    """Like ``materialize``, but bucketed so that a join on ``bucket_col`` shuffles only the other side.

    Each task writes one file per non-empty bucket, sorted by ``sort_col``. Bucketing requires a catalog
    table, so one is registered until the plan is resolved; dropping it leaves the files in place.
    """
    spark = df.sparkSession
    table_name = f"modelyard_stage_{uuid.uuid4().hex}"
    path = files.qualify_path(spark, new_scratch_path(spark, "stage"))
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    df.write.bucketBy(num_buckets, bucket_col).sortBy(sort_col).saveAsTable(
        table_name, "parquet", path=path, maxRecordsPerFile=0
    )
    try:
        _register_cleanup(spark, path)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in sequence, materializing each result, and return the final one.

    Once a result is written, the previous result and any tables materialized within the stage are deleted.
    At most two results are stored at a time, regardless of the number of stages. The input is not deleted.
    """
    spark, previous_path = df.sparkSession, None
    for stage in stages:
        path = new_scratch_path(spark, "stage")
        with passing_tables():
            df = _write_and_reload(stage(df), path)
            if previous_path is not None:
                _register_cleanup(spark, previous_path)
        _register_cleanup(spark, path)
        previous_path = path
    return df
