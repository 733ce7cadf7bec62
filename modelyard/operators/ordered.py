"""Ranks and running totals that never process a whole table or a hot key in a single task.

Regular groups are shuffled once and use a standard window. Hot keys and whole tables are range
partitioned into similarly sized slices. Each slice is processed independently, then offset by
the cumulative total of the preceding slices.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.operators.joins import find_hot_keys
from modelyard.sources.scratch import materialize

Order = Sequence[Column | str]

# Output column name -> (input expression, aggregate function, function to merge two partial results).
_Totals = Mapping[
    str,
    tuple[Column, Callable[[Column | str], Column], Callable[[Column, Column], Column]],
]

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_position"
_CARRY = "_carry"


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried)


def _running_totals_by_window(
    df: DataFrame, keys: Sequence[str], order_by: Order, totals: _Totals
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {
            name: aggregate(value).over(running_window)
            for name, (value, aggregate, _) in totals.items()
        }
    )


def _running_totals_by_slice(
    df: DataFrame, keys: Sequence[str], order_by: Order, totals: _Totals
) -> DataFrame:
    # Every action resamples the range boundaries, so materialize to keep the slices stable.
    sliced = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_columns = {
        _CARRY + name: aggregate(name).over(preceding_slices)
        for name, (_, aggregate, _) in totals.items()
    }
    # Only a slice's first group can start in an earlier slice, so this has at most one row per slice.
    carryover = (
        sliced.groupBy(*keys, _SLICE_COLUMN)
        .agg(
            *(
                aggregate(value).alias(name)
                for name, (value, aggregate, _) in totals.items()
            )
        )
        .withColumns(carryover_columns)
        .select(*keys, _SLICE_COLUMN, *carryover_columns)
        .filter(reduce(operator.or_, map(F.isnotnull, carryover_columns)))
    )
    partial_totals = _running_totals_by_window(
        sliced, [*keys, _SLICE_COLUMN], order_by, totals
    )
    final_totals = (
        combine(F.col(name), F.col(_CARRY + name)).alias(name)
        for name, (_, _, combine) in totals.items()
    )
    return partial_totals.join(
        F.broadcast(carryover), [*keys, _SLICE_COLUMN], "left"
    ).select(*df.columns, *final_totals)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    sums: Mapping[str, Column],
    minima: Mapping[str, Column],
) -> DataFrame:
    """Add the named running sums and minimums per group, including the current row and ignoring nulls.

    ``df`` is evaluated once. Here and in the functions below, ``keys`` must not be null and ``order_by``
    must be unique within each group.
    """
    totals = {name: (value, F.sum, _null_safe_add) for name, value in sums.items()}
    totals |= {name: (value, F.min, F.least) for name, value in minima.items()}
    df = materialize(df)
    if (hot_keys := find_hot_keys(df.groupBy(*keys).count())) is None:
        return _running_totals_by_window(df, keys, order_by, totals)
    regular_df, hot_df = (
        df.join(F.broadcast(hot_keys), list(keys), how)
        for how in ("left_anti", "left_semi")
    )
    combined = _running_totals_by_window(
        regular_df, keys, order_by, totals
    ).unionByName(_running_totals_by_slice(hot_df, keys, order_by, totals))
    return combined.select(*df.columns, *totals)


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the running sum of ``value`` per group, including the current row."""
    return with_running_totals(df, keys, order_by, {output_column: value}, {})


def with_running_min(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the running minimum of ``value`` per group, including the current row and ignoring nulls."""
    return with_running_totals(df, keys, order_by, {}, {output_column: value})


def with_group_ordinal(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_column: str
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return with_running_sum(df, keys, order_by, F.lit(1), output_column)


def with_ordinal(
    df: DataFrame, order_by: Order, output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers from ``start``. The driver collects only one summary row per slice."""
    sliced = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                _POSITION_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )
    slice_stats = (
        sliced.groupBy(_SLICE_COLUMN)
        .agg(F.min(_POSITION_COLUMN), F.count("*"))
        .collect()
    )
    stats_by_slice = {
        slice_id: (min_id, size) for slice_id, min_id, size in slice_stats
    }
    min_ids, sizes = zip(
        *(
            stats_by_slice.get(slice_id, (0, 0))
            for slice_id in range(max(stats_by_slice, default=0) + 1)
        )
    )
    offsets = ", ".join(
        f"{ordinal - min_id}L"
        for min_id, ordinal in zip(min_ids, accumulate(sizes, initial=start))
    )
    return sliced.select(
        *df.columns,
        F.expr(f"{_POSITION_COLUMN} + array({offsets})[{_SLICE_COLUMN}]").alias(
            output_column
        ),
    )


def _fits_window_group_limit(df: DataFrame, limit: int) -> bool:
    """Return whether ``limit`` is small enough for Spark to apply it in each task before the window shuffle."""
    if limit < 1:
        raise InvalidInput(f"the number of rows to keep must be positive, not {limit}")
    return limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def _filter_by_rank(ranked: DataFrame, limit: int, rank_column: str) -> DataFrame:
    return ranked.filter(F.col(rank_column) <= limit).withColumn(
        rank_column, F.col(rank_column).cast("int")
    )


def top_rows(df: DataFrame, order_by: Order, limit: int, rank_column: str) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Small limits are ranked in one task, larger ones in slices."""
    if _fits_window_group_limit(df, limit):
        return (
            df.orderBy(*order_by)
            .limit(limit)
            .withColumn(rank_column, F.row_number().over(Window.orderBy(*order_by)))
        )
    return _filter_by_rank(with_ordinal(df, order_by, rank_column), limit, rank_column)


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_column: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark applies small limits to each group before the shuffle, which makes a standard window safe
    for hot keys. With larger limits, hot keys are ranked in slices.
    """
    if _fits_window_group_limit(df, limit):
        ranked = df.withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        ranked = with_group_ordinal(df, keys, order_by, rank_column)
    return _filter_by_rank(ranked, limit, rank_column)
