"""Trailing time-window aggregates over the events preceding each row.

Spark's range frames recompute each window from scratch and need all rows for a key in one task. This
module splits time into blocks of the window length, so every window is a suffix of one block plus a
prefix of the next (van Herk, 1992). Each event is emitted in its own block and again in the next, at
its expiry time. Two running aggregates then cover any window, regardless of its event count. Nothing is
subtracted, so this also works for min and max, and large values leave no residual rounding error.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.functions.times import MICROSECOND
from modelyard.operators.sweeps import (
    MAX,
    MIN,
    SUM,
    Aggregator,
    Timeline,
    SweepAggregate,
    sweep,
)

_AGGREGATORS = {"sum": SUM, "min": MIN, "max": MAX}
STATISTICS = (*_AGGREGATORS, "count", "mean")


class WindowAggregate(NamedTuple):
    """One of ``STATISTICS``, computed over the non-null event values in a window of ``length``."""

    statistic: str
    value: Column
    length: timedelta


def with_trailing_aggregates(
    spine: Timeline,
    events: Timeline,
    windows: Mapping[str, WindowAggregate],
    delay: timedelta = timedelta(0),
) -> DataFrame:
    """Return each spine row exactly once, with a column for each named aggregate in ``windows``.

    For a row at time ``t``, the window is ``[t - delay - length, t - delay)``. When the events are also
    the spine, this excludes the row itself and any others with the same timestamp. Empty windows give
    a count of 0 and null for other statistics. Spine rows with a null key or timestamp get empty
    windows, and events with a null key or timestamp are ignored.
    """
    if len(spine.keys) != len(events.keys) or delay < timedelta(0) or not windows:
        raise InvalidInput(
            "trailing frames need as many keys on both sides, a delay of 0 or more, and a frame"
        )
    for name, window in windows.items():
        if window.statistic not in STATISTICS or window.length <= timedelta(0):
            raise InvalidInput(
                f"{name} needs a positive length and one of: {', '.join(STATISTICS)}"
            )
    value_cols, aggs = [], {}

    def register_aggregate(
        value: Column, aggregator: Aggregator, length: timedelta
    ) -> Column:
        name = f"value_{len(value_cols)}"
        period = length // MICROSECOND
        value_cols.append(value.alias(name))
        aggs[f"entered_{name}"] = SweepAggregate(
            F.when(F.col("offset") == 0, F.col(name)), aggregator, period
        )
        aggs[f"lasting_{name}"] = SweepAggregate(
            F.when(F.col("offset") == period, F.col(name)),
            aggregator,
            period,
            ahead=True,
        )
        return aggregator.combine(F.col(f"entered_{name}"), F.col(f"lasting_{name}"))

    def build_statistic(statistic: str, value: Column, length: timedelta) -> Column:
        if statistic == "mean":
            return F.try_divide(
                build_statistic("sum", value, length),
                build_statistic("count", value, length),
            )
        if statistic == "count":
            return F.zeroifnull(
                register_aggregate(value.isNotNull().cast("int"), SUM, length)
            )
        return register_aggregate(value, _AGGREGATORS[statistic], length)

    result_cols = [
        build_statistic(*window).alias(name) for name, window in windows.items()
    ]
    offsets = F.array(
        *(
            F.lit(offset).cast("bigint")
            for offset in {0, *(agg.period for agg in aggs.values())}
        )
    )
    available_from = F.try_add(events.micros(), F.lit(delay // MICROSECOND + 1))
    events_df = events.rows.select(
        events.key(),
        available_from.alias("position"),
        *value_cols,
        F.explode(offsets).alias("offset"),
    )
    spine_df = spine.rows.select(
        spine.key(), spine.micros().alias("position"), F.struct("*").alias("row")
    )
    aggregated_df = sweep(
        spine_df,
        events_df.withColumn("position", F.try_add("position", "offset")),
        aggs,
    )
    return aggregated_df.select("row.*", *result_cols)
