"""Skew-resistant equi-joins.

A side within ``spark.sql.autoBroadcastJoinThreshold`` gets a broadcast hint, so that adaptive query
execution (AQE) cannot fall back to an unsalted shuffle. Otherwise, keys are counted, the rows of each
hot key are split into salt buckets, and matching rows on the other side are replicated per bucket.
AQE skew handling alone is not enough: it does not apply when a side is itself an aggregate, or when
the next step reuses the join's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from modelyard.functions.names import column
from modelyard.sources.scratch import materialize

# Keys with at most this many rows are never salted.
ROWS_PER_SALT_BUCKET_SETTING = "spark.modelyard.rowsPerSlice"
DEFAULT_ROWS_PER_SALT_BUCKET = 5_000

# Caps the number of hot keys. Any key beyond the cap has less than 1/10,000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000

# Limits replication of the other side. Buckets are hashed to partitions, so a few per partition balance the load.
SALT_BUCKETS_PER_PARTITION = 8

SALT_BUCKETS_COLUMN = "_slices"

_EXACT_TYPES = (
    IntegerType,
    LongType,
    StringType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def _get_sql_conf(rows: DataFrame) -> JavaObject:
    return rows.sparkSession._jsparkSession.sessionState().conf()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return _get_sql_conf(rows).numShufflePartitions()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    threshold = _get_sql_conf(rows).autoBroadcastJoinThreshold()
    return (
        threshold >= 0
        and rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold
    )


def find_hot_keys(
    key_counts: DataFrame, num_partitions: int | None = None
) -> DataFrame | None:
    """Return the keys too large for one salt bucket with their bucket counts, or None if there are none.

    ``key_counts`` has a ``count`` per key. The result has at most ``MAX_HOT_KEYS`` rows, so it is safe to broadcast.
    Buckets are sized for a shuffle into ``num_partitions``, which defaults to the session setting.
    """
    spark = key_counts.sparkSession
    min_bucket_rows = int(
        spark.conf.get(ROWS_PER_SALT_BUCKET_SETTING, str(DEFAULT_ROWS_PER_SALT_BUCKET))
    )
    hot_keys = materialize(
        key_counts.filter(F.col("count") > min_bucket_rows)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    if not (
        num_hot_rows := sum(count for (count,) in hot_keys.select("count").collect())
    ):
        return None
    target_buckets = SALT_BUCKETS_PER_PARTITION * (
        num_partitions or get_shuffle_partitions(key_counts)
    )
    num_buckets = F.ceil(
        F.col("count") / max(min_bucket_rows, num_hot_rows / target_buckets)
    )
    return hot_keys.withColumn(SALT_BUCKETS_COLUMN, num_buckets).drop("count")


def is_deterministic(rows: DataFrame) -> bool:
    """Return whether the plan is free of functions such as ``rand()``, so recomputing it gives the same rows."""
    return rows._jdf.queryExecution().analyzed().deterministic()


def _deterministic_columns(rows: DataFrame) -> list[str]:
    """Return the columns that are stable across task retries; ``uuid()`` or a sum of doubles may not be."""
    if not is_deterministic(rows):
        return []
    return [
        field.name for field in rows.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]


def _salt_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    non_key_cols = [name for name in _deterministic_columns(rows) if name not in on]
    return F.spark_partition_id().cast("bigint") + F.hash(
        *map(column, [*on, *non_key_cols[:2]])
    )


def _has_null(on: Sequence[str]) -> Column:
    return F.array_contains(F.array(*map(F.isnull, on)), True)


def _salt_rows(
    rows: DataFrame, hot_keys: DataFrame, on: Sequence[str], salt_col: str
) -> DataFrame:
    """Assign each row of a hot key to a salt bucket.

    The salt is derived deterministically from the row's input partition and its first non-key columns,
    so a retried task assigns the same buckets. The partition id spreads exact duplicates, and the
    columns spread rows within a partition. Null keys never match, so they are salted without replication.
    """
    row_hash = _salt_hash(rows, on)
    salt = F.when(_has_null(on), row_hash).otherwise(
        F.pmod(row_hash, F.coalesce(SALT_BUCKETS_COLUMN, F.lit(1)))
    )
    return (
        rows.join(F.broadcast(hot_keys), list(on), "left")
        .withColumn(salt_col, salt)
        .drop(SALT_BUCKETS_COLUMN)
    )


def _replicate_per_salt(
    rows: DataFrame, hot_keys: DataFrame, on: Sequence[str], salt_col: str
) -> DataFrame:
    salts = F.sequence(F.lit(0), F.coalesce(SALT_BUCKETS_COLUMN, F.lit(1)) - 1)
    return (
        rows.join(F.broadcast(hot_keys), list(on), "left")
        .withColumn(salt_col, F.explode(salts))
        .drop(SALT_BUCKETS_COLUMN)
    )


def _validate_join_type(how: str) -> None:
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated partners of hot keys")


def _salt_join_sides(
    rows: DataFrame, other: DataFrame, on: Sequence[str], key_counts: DataFrame | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides salted for the hot keys of ``rows``, and the salt columns to add to the join key."""
    hot_keys = find_hot_keys(
        rows.groupBy(*on).count() if key_counts is None else key_counts
    )
    if hot_keys is None:
        return rows, other, []
    return (
        _salt_rows(rows, hot_keys, on, "_salt"),
        _replicate_per_salt(other, hot_keys, on, "_salt"),
        ["_salt"],
    )


def join_many_to_one(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``other``, which has at most one row per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. If ``rows`` is expensive to compute
    twice, pass a cheaper estimate of its ``count`` per key as ``key_counts``; this only affects performance.
    """
    _validate_join_type(how)
    if how == "inner" and fits_broadcast(rows):
        return rows.join(other, list(on))
    if fits_broadcast(other):
        return rows.join(F.broadcast(other), list(on), how)
    salted_df, replicated_df, salt_cols = _salt_join_sides(rows, other, on, key_counts)
    return salted_df.join(replicated_df, [*on, *salt_cols], how).drop(*salt_cols)


def join_large_to_small(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join like ``join_many_to_one`` when ``other`` grows with ``rows`` but is always much smaller.

    ``other`` is never broadcast. A shuffle hash join is used to avoid sorting the wide rows.
    """
    _validate_join_type(how)
    salted_df, replicated_df, salt_cols = _salt_join_sides(rows, other, on, key_counts)
    return salted_df.join(
        replicated_df.hint("shuffle_hash"), [*on, *salt_cols], how
    ).drop(*salt_cols)


def is_partitioned_by(rows: DataFrame, on: Sequence[str]) -> bool:
    """Return whether the keys are integers or strings and are co-located without a shuffle, as in a bucketed table."""
    if not all(
        isinstance(rows.schema[key].dataType, (IntegerType, LongType, StringType))
        for key in on
    ):
        return False
    return (
        "Exchange"
        not in rows.groupBy(*on).count()._jdf.queryExecution().executedPlan().toString()
    )


def join_in_place(
    rows: DataFrame, other: DataFrame, on: Sequence[str], key_counts: DataFrame
) -> DataFrame:
    """Left-join like ``join_many_to_one`` without shuffling ``other``, which ``is_partitioned_by`` the join keys.

    Salting would force a shuffle of ``other``, so its rows for hot keys (at most ``MAX_HOT_KEYS``) are
    broadcast instead. Left rows with a hot or null key pass through the main join under synthetic keys
    that spread them across partitions, and any matches on those keys are ignored.
    """
    lookup_df = other.select(
        *on, F.struct(*map(column, other.drop(*on).columns)).alias("_partner")
    )
    is_resolved, broadcast_match = _has_null(on), F.lit(None)
    columns = list(map(column, rows.columns))
    synthetic_key = F.hash(_salt_hash(rows, on))
    if (hot_keys := find_hot_keys(key_counts)) is not None:
        hot_lookup_df = materialize(
            lookup_df.join(F.broadcast(hot_keys), list(on), "left_semi")
        ).toDF(*on, "_early")
        rows = rows.join(
            F.broadcast(hot_keys.join(hot_lookup_df, list(on), "left")),
            list(on),
            "left",
        )
        is_resolved, broadcast_match = is_resolved | F.isnotnull(
            SALT_BUCKETS_COLUMN
        ), F.col("_early")
    join_keys = {
        key: F.when(
            is_resolved, synthetic_key.cast(other.schema[key].dataType)
        ).otherwise(F.col(key))
        for key in on
    }
    rekeyed_df = rows.select(
        F.struct(*columns).alias("_row"),
        is_resolved.alias("_settled"),
        broadcast_match.alias("_early"),
        *(key_expr.alias(key) for key, key_expr in join_keys.items()),
    )
    matched_row = F.when(F.col("_settled"), F.col("_early")).otherwise(
        F.col("_partner")
    )
    return (
        rekeyed_df.join(lookup_df, list(on), "left")
        .withColumn("_partner", matched_row)
        .select("_row.*", "_partner.*")
    )


def cross_salt_join_sides(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides salted for the hot keys of either side, and the salt columns to add to the join key."""
    left_hot_keys, right_hot_keys = (
        find_hot_keys(df.groupBy(*on).count(), num_partitions) for df in (left, right)
    )
    salt_cols = []
    if left_hot_keys is not None:
        salt_cols.append("_left_salt")
        left, right = _salt_rows(
            left, left_hot_keys, on, salt_cols[-1]
        ), _replicate_per_salt(right, left_hot_keys, on, salt_cols[-1])
    if right_hot_keys is not None:
        salt_cols.append("_right_salt")
        right, left = _salt_rows(
            right, right_hot_keys, on, salt_cols[-1]
        ), _replicate_per_salt(left, right_hot_keys, on, salt_cols[-1])
    return left, right, salt_cols


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join two possibly skewed sides, by broadcast or by pairing every left and right salt bucket of a key."""
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(on))
    if fits_broadcast(left):
        return F.broadcast(left).join(right, list(on))
    left, right, salt_cols = cross_salt_join_sides(left, right, on)
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


def join_group_totals(
    rows: DataFrame, totals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join per-group aggregates back to their rows.

    ``totals_df`` must include each group's ``count``, which is used to find hot keys and then dropped.
    Potentially large totals are materialized first, as the optimizer's size estimates for aggregates are unreliable.
    """
    if not fits_broadcast(totals_df):
        totals_df = materialize(totals_df)
    return join_many_to_one(
        rows, totals_df.drop("count"), keys, key_counts=totals_df.select(*keys, "count")
    )


def with_group_totals(rows: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys`` but without moving each group into one task.

    Rows with a null key get null totals. ``rows`` is read twice.
    """
    return join_group_totals(
        rows, rows.groupBy(*keys).agg(F.count("*").alias("count"), *aggs), keys
    )
