"""Combining DataFrames, and reducing them to one row per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of one or more DataFrames, matched by column name; absent columns are null."""
    return reduce(
        lambda rows, more: rows.unionByName(more, allowMissingColumns=True), frames
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The row with the highest ``version`` for each key. Rows that tie must be copies.

    Each column is aggregated on its own, so those that the caller doesn't use are never read.
    """
    others = [name for name in rows.columns if name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(*(F.max_by(name, version).alias(name) for name in others))
        .select(*rows.columns)
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that match none of the distinct ``keys``, joined on all columns of those.

    This is for rows that were just aggregated. The optimizer may move an anti join in front of the
    aggregation, where it shuffles the raw, skewed rows; it leaves an outer join in place.
    """
    marked = keys.withColumn("_matched", F.lit(True))
    return (
        rows.join(marked, keys.columns, "left")
        .filter(F.isnull("_matched"))
        .select(*rows.columns)
    )


def append_missing_keys(
    rows: DataFrame, more: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The ``rows``, which have one row per key, and those of ``more`` whose key they lack."""
    return union_all([rows, anti_join_keys(more, rows.select(*keys))])
