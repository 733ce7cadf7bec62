"""Create Spark sessions, isolate work in sibling sessions and run actions concurrently."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLEL_ACTIONS = 4

# These settings only affect performance and display; job results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("modelyard").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_sibling_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext and catalog, with the caller's SQL config plus ``overrides``.

    Its temporary views, current schema and config are isolated from the caller's session.
    """
    sibling = spark.newSession()
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if key.startswith("spark.sql.") and sibling.conf.get(key, None) != value
    }
    for key, value in {**inherited_conf, **overrides}.items():
        sibling.conf.set(key, value)
    return sibling


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a DataFrame's logical plan to a sibling session without reading or copying data."""
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def run_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_parallel_unordered(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = PARALLEL_ACTIONS,
) -> Iterator[Result]:
    """Like ``run_parallel``, but consume items lazily as threads become free and yield results in arbitrary order."""
    with ThreadPoolExecutor(max_workers) as pool:
        pending = set()
        for item in items:
            pending.add(pool.submit(inheritable_thread_target(spark)(action), item))
            if len(pending) > max_workers:
                done, pending = wait(pending, return_when=FIRST_COMPLETED)
                yield from (future.result() for future in done)
        yield from (future.result() for future in pending)
