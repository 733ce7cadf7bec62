"""As-of join: match each row to the history record that was current at its timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.functions.names import column
from modelyard.functions.times import MICROSECOND
from modelyard.operators.sweeps import Aggregator, Timeline, SweepAggregate, sweep

_LATEST = Aggregator(lambda version: F.max_by(version, version["rank"]), F.coalesce)


def as_of_join(
    spine: Timeline,
    history: Timeline,
    columns: Sequence[str],
    name: str,
    *,
    tie_breakers: Sequence[str] = (),
    delay: timedelta = timedelta(0),
    max_age: timedelta | None = None,
    forward: bool = False,
) -> DataFrame:
    """Return each spine row exactly once, with the ``columns`` of its matching history row as the struct ``name``.

    The match is the latest row with the same key that is at least ``delay`` and at most ``max_age``
    older than the spine row. With ``forward``, it is the earliest row that is newer within the same
    bounds. A delay of one microsecond excludes exact timestamp matches. Ties are broken by the highest
    ``tie_breakers`` (nulls lowest), then by a hash of the values, so the result is deterministic.

    The struct is null if there is no match. Null keys and timestamps never match, on either side.
    """
    if len(spine.keys) != len(history.keys):
        raise InvalidInput("both sides of an as-of join need as many keys")
    if delay < timedelta(0) or max_age is not None and max_age < delay:
        raise InvalidInput(f"no row is at least {delay} and at most {max_age} old")
    sign = -1 if forward else 1
    values_df = history.rows.select(*map(column, columns))
    hashable = [
        column(field)
        for field, dtype in values_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    signed_time = sign * history.micros()
    tie_cols = (
        column(tie_breaker).alias(f"tie_{i}")
        for i, tie_breaker in enumerate(tie_breakers)
    )
    rank = F.struct(
        signed_time.alias("time"),
        *tie_cols,
        F.xxhash64(F.lit(0), *hashable).alias("lot"),
    )
    version = F.struct(
        rank.alias("rank"), F.struct(*map(column, columns)).alias("values")
    )
    available_from = F.try_add(signed_time, F.lit(delay // MICROSECOND))

    history_df = history.rows.select(
        history.key(), available_from.alias("position"), version.alias("version")
    )
    spine_df = spine.rows.select(
        spine.key(),
        (sign * spine.micros()).alias("position"),
        F.struct("*").alias("row"),
    )
    matched_df = sweep(
        spine_df, history_df, {"newest": SweepAggregate(F.col("version"), _LATEST)}
    )
    age = F.try_subtract("position", "newest.rank.time")
    is_fresh = F.lit(True) if max_age is None else age <= max_age // MICROSECOND
    return matched_df.select(
        "row.*", F.when(is_fresh, F.col("newest.values")).alias(name)
    )
