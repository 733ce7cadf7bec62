"""Aggregate distinct rows by high-cardinality keys that may be heavily skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.operators.joins import find_hot_keys
from modelyard.operators.partitions import partition_by, estimate_partitions


def summarize_distinct(
    df: DataFrame,
    keys: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    **group_aggs: Column,
) -> DataFrame:
    """Deduplicate ``df`` and apply ``summarize``, which must process each group independently.

    ``group_aggs`` are first added to each row. They must be aggregates that duplicates don't affect,
    such as a minimum. Keys must not be null.

    A plain ``distinct`` spreads every group across all tasks, so regrouping needs a second full shuffle.
    To avoid this, group sizes are counted first. Regular groups are shuffled once by key, then sorted and
    deduplicated. Only hot keys are spread across tasks; there are few, so their partial aggregates are
    small. Both shuffles scale their partition count with the input to keep task size stable.
    """
    agg_cols = [agg.alias(name) for name, agg in group_aggs.items()]
    hot_keys = find_hot_keys(
        df.groupBy(*keys).agg(F.count("*").alias("count"), *agg_cols)
    )
    num_partitions = estimate_partitions(df)
    if hot_keys is None:
        return summarize(
            _deduplicate_with_window(
                partition_by(df, num_partitions, *keys), keys, group_aggs
            )
        )
    hot_keys = F.broadcast(hot_keys.select(*keys, *group_aggs))
    regular_df = _deduplicate_with_window(
        partition_by(df.join(hot_keys, list(keys), "left_anti"), num_partitions, *keys),
        keys,
        group_aggs,
    )
    # Spark normalizes floating-point grouping keys, so partitioning by the raw columns would cause a second shuffle.
    hashed_df = df.withColumn("_hash", F.hash("*")).join(hot_keys, list(keys))
    skewed_df = (
        partition_by(hashed_df, num_partitions, "_hash").distinct().drop("_hash")
    )
    return summarize(regular_df).unionByName(summarize(skewed_df))


def _deduplicate_with_window(
    df: DataFrame, keys: Sequence[str], group_aggs: dict[str, Column]
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(
        *(name for name in df.columns if name not in keys)
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_occurrence = F.rank().over(ordered_window) == F.row_number().over(
        ordered_window
    )
    agg_cols = {name: agg.over(group_window) for name, agg in group_aggs.items()}
    return (
        df.withColumns({**agg_cols, "_keep": is_first_occurrence})
        .filter("_keep")
        .drop("_keep")
    )
