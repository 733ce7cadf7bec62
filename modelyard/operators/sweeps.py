"""Sweep-line aggregation: for each probe (query row), aggregate the earlier or later marks (data rows) of its key.

Probes and marks are unioned and sorted with a single shuffle, never joined pairwise. The timeline of
a hot key is split into similarly sized slices. Each slice is swept independently, then combined with
one carryover row from the other slices. A hot timestamp gets dedicated slices, one for its marks and
one for its probes. Order is irrelevant within those, so they are salted to spread them further.
Partition and slice counts scale with the input, so each task sorts a bounded number of rows.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.names import column
from modelyard.functions.numbers import floor_to_multiple
from modelyard.functions.times import to_micros
from modelyard.operators.joins import (
    SALT_BUCKETS_COLUMN,
    find_hot_keys,
    is_deterministic,
)
from modelyard.operators.partitions import partition_by, estimate_partitions
from modelyard.operators.sets import union_all
from modelyard.sources.scratch import materialize

# Timestamps sampled per slice to choose the boundaries. Affects only load balance, never the result.
_SAMPLES_PER_SLICE = 16


class Timeline(NamedTuple):
    """A DataFrame with its key columns and time column (a timestamp, a date or epoch milliseconds)."""

    rows: DataFrame
    keys: Sequence[str]
    time: str

    def key(self) -> Column:
        """Combine the key columns into a ``key`` struct, which is null if any of them is null."""
        parts = [
            column(name).alias(f"part_{index}") for index, name in enumerate(self.keys)
        ]
        all_non_null = reduce(
            operator.and_, (column(name).isNotNull() for name in self.keys), F.lit(True)
        )
        return F.when(all_non_null, F.struct(*parts or [F.lit(0).alias("all")])).alias(
            "key"
        )

    def micros(self) -> Column:
        """Return the time column in microseconds."""
        return to_micros(
            column(self.time), self.rows.select(column(self.time)).schema[0].dataType
        )


class Aggregator(NamedTuple):
    """A null-skipping aggregate that can be reapplied to its partial results, and a function to merge two of them."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(
    F.sum,
    lambda partial, carryover: F.coalesce(partial + carryover, partial, carryover),
)
MIN = Aggregator(F.min, F.least)
MAX = Aggregator(F.max, F.greatest)


class SweepAggregate(NamedTuple):
    """An aggregate of ``value`` over the marks at or before a probe, or strictly after it if ``ahead`` is set.

    If ``period`` is set, only marks in the probe's tumbling window of that length are included.
    """

    value: Column
    fold: Aggregator
    period: int | None = None
    ahead: bool = False


def _has_key_and_position() -> Column:
    return F.isnotnull("key") & F.isnotnull("position")


def _compute_slice_boundaries(
    events: DataFrame, num_partitions: int | None
) -> DataFrame | None:
    """Return each hot key's sorted boundaries as ``cuts``. Safe to broadcast: ``find_hot_keys`` bounds their number."""
    hot_keys = find_hot_keys(
        events.groupBy("key").count().withColumn("events", F.col("count")),
        num_partitions,
    )
    if hot_keys is None:
        return None
    sampled = events.join(F.broadcast(hot_keys), "key").filter(
        F.rand(0) * F.col("events") < _SAMPLES_PER_SLICE * F.col(SALT_BUCKETS_COLUMN)
    )
    sorted_samples = sampled.groupBy("key", SALT_BUCKETS_COLUMN).agg(
        F.sort_array(F.collect_list("position")).alias("drawn")
    )
    stride = F.ceil(F.size("drawn") / F.col(SALT_BUCKETS_COLUMN))
    boundaries = F.array_distinct(
        F.filter("drawn", lambda _, index: index % stride == 0)
    )
    return materialize(sorted_samples.select("key", boundaries.alias("cuts")))


def _assign_slices(events: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Assign each event a ``slice`` by binary search of the boundaries, and add ``is_instant`` and ``is_hot`` flags."""
    joined = events.join(F.broadcast(boundaries), "key", "left").withColumn(
        "below", F.lit(0)
    )
    max_boundaries = boundaries.agg(F.max(F.size("cuts"))).first()[0] or 0
    for bit in reversed(range(max_boundaries.bit_length())):
        next_index = F.col("below") + 2**bit
        is_after_boundary = F.get("cuts", next_index - 1) < F.col("position")
        joined = joined.withColumn(
            "below", F.when(is_after_boundary, next_index).otherwise(F.col("below"))
        )
    is_on_boundary = F.get("cuts", F.col("below")) == F.col("position")
    slice_id = 3 * F.col("below") + F.when(
        is_on_boundary, 1 + F.col("is_probe").cast("int")
    ).otherwise(0)
    return joined.select(
        *events.columns,
        slice_id.alias("slice"),
        is_on_boundary.alias("is_instant"),
        F.isnotnull("cuts").alias("is_hot"),
    )


def _compute_carryover(
    slice_totals: DataFrame,
    period_column: str,
    ahead: bool,
    aggregates: Mapping[str, SweepAggregate],
) -> DataFrame:
    """Return the carryover from other slices: at most one row per slice, as only one of its periods overlaps them."""
    period_totals = (
        slice_totals.repartition("key")
        .groupBy("key", period_column, "slice")
        .agg(
            *(
                spec.fold.aggregate(F.col(name)).alias(name)
                for name, spec in aggregates.items()
            )
        )
    )
    window = Window.partitionBy("key", period_column).orderBy(
        F.desc("slice") if ahead else "slice"
    )
    preceding_slices = window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_columns = {
        f"carried_{name}": spec.fold.aggregate(F.col(name)).over(preceding_slices)
        for name, spec in aggregates.items()
    }
    carryover = period_totals.withColumns(carryover_columns).select(
        "key", period_column, "slice", *carryover_columns
    )
    return carryover.filter(reduce(operator.or_, map(F.isnotnull, carryover_columns)))


def sweep(
    probes: DataFrame, marks: DataFrame, aggregates: Mapping[str, SweepAggregate]
) -> DataFrame:
    """Add to each probe the aggregates over marks with the same key. An aggregate over no marks is null.

    Both inputs need a ``key`` and an integer ``position``; a null in either matches nothing. The inputs
    are scanned up to five times, but only the last scan reads the probes' other columns.
    """
    inputs = {True: probes, False: marks.filter(_has_key_and_position())}
    events = union_all(
        df.withColumn("is_probe", F.lit(is_probe)) for is_probe, df in inputs.items()
    )
    events = events if is_deterministic(events) else materialize(events)
    specs_by_window = defaultdict(dict)
    period_columns = {}
    for name, spec in aggregates.items():
        period_column = f"period_{spec.period or 0}"
        period_columns[period_column] = (
            floor_to_multiple(F.col("position"), spec.period)
            if spec.period
            else F.lit(0)
        )
        specs_by_window[period_column, spec.ahead][name] = spec

    num_partitions = estimate_partitions(events)
    if (
        boundaries := _compute_slice_boundaries(
            events.filter(_has_key_and_position()).select("key", "position"),
            num_partitions,
        )
    ) is None:
        sliced = events.withColumns(
            {"slice": F.lit(0), "is_instant": F.lit(False), **period_columns}
        )
    else:
        sliced = _assign_slices(events, boundaries).withColumns(period_columns)
    salt = F.when(
        F.col("is_instant") | ~_has_key_and_position(), F.spark_partition_id()
    ).otherwise(-1)
    result = partition_by(
        sliced.withColumn("lane", salt), num_partitions, "key", "slice", "lane"
    )
    for (period_column, ahead), specs in specs_by_window.items():
        order_by = map(F.desc if ahead else F.asc, ("position", "is_probe"))
        window = Window.partitionBy("key", "slice", "lane", period_column).orderBy(
            *order_by
        )
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        result = result.withColumns(
            {
                name: spec.fold.aggregate(spec.value).over(running_window)
                for name, spec in specs.items()
            }
        )
    result = result.filter("is_probe")
    if boundaries is None:
        return result.select(*probes.columns, *aggregates)

    agg_exprs = (
        spec.fold.aggregate(spec.value).alias(name) for name, spec in aggregates.items()
    )
    slice_totals = materialize(
        sliced.filter("is_hot").groupBy("key", "slice", *period_columns).agg(*agg_exprs)
    )
    for (period_column, ahead), specs in specs_by_window.items():
        result = result.join(
            F.broadcast(_compute_carryover(slice_totals, period_column, ahead, specs)),
            ["key", period_column, "slice"],
            "left",
        )
    final_totals = (
        spec.fold.combine(F.col(name), F.col(f"carried_{name}")).alias(name)
        for name, spec in aggregates.items()
    )
    return result.select(*probes.columns, *final_totals)
