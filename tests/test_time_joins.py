"""Tests comparing as-of joins, trailing windows and interval joins with brute-force implementations."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.functions.times import MICROSECOND
from modelyard.operators.as_of import as_of_join
from modelyard.operators.frames import (
    STATISTICS,
    WindowAggregate,
    with_trailing_aggregates,
)
from modelyard.operators.lookups import FeatureEnricher, FeatureLookup
from modelyard.operators.partitions import ROWS_PER_TASK_SETTING
from modelyard.operators.sweeps import Timeline
from modelyard.plans.training.history import (
    point_in_time_training_set,
    trailing_features,
)
from modelyard.sources.tables import literal_table
from tests.odd_workspace import SPRING_FORWARD
from tests.support import assert_same_rows, physical_plan, session_settings

MILLISECOND = timedelta(milliseconds=1)


def events(seed, count=250):
    """Generate skewed (id, key, time, value) rows, including some duplicates.

    One hot key holds most of the rows, and about a third of those share a single timestamp.
    """
    choice = random.Random(seed).choice
    keys = ["hot"] * 6 + ["a", "b", None]
    values = [None, -3, 5, 8]
    rows = [
        (
            n,
            choice(keys),
            choice([7, 7, None, *[choice(range(-40, 90))] * 4]),
            choice(values),
        )
        for n in range(count)
    ]
    return rows + rows[:10]


def make_timeline(spark, rows):
    """Build a Timeline whose column names deliberately collide with the operators' internal names."""
    df = literal_table(
        spark, rows, "`row` BIGINT, slice STRING, position BIGINT, `a.b` BIGINT"
    )
    return Timeline(df, ["slice"], "position")


def rows_with_same_key(row, candidates):
    return [
        other
        for other in candidates
        if None not in (*row[1:3], other[2]) and other[1] == row[1]
    ]


@pytest.mark.parametrize(
    "delay, max_age, forward", [(0, None, False), (3, 4, False), (1, 20, True)]
)
def test_as_of_join_matches_brute_force_search(
    spark, as_if_large, delay, max_age, forward
):
    spine = events(1)
    history = events(2)
    sign = -1 if forward else 1

    def find_match(row):
        candidates = [
            other
            for other in rows_with_same_key(row, history)
            if delay <= sign * (row[2] - other[2]) <= (max_age or 999)
        ]
        best = max(
            candidates, key=lambda other: (sign * other[2], other[0]), default=None
        )
        return best and (best[0], best[3])

    time_bounds = {
        "delay": delay * MILLISECOND,
        "max_age": max_age and max_age * MILLISECOND,
    }
    timelines = make_timeline(spark, spine), make_timeline(spark, history)
    joined_df = as_of_join(
        *timelines,
        ["row", "a.b"],
        "match",
        tie_breakers=["row"],
        forward=forward,
        **time_bounds,
    )
    assert_same_rows(joined_df, [(*row, find_match(row)) for row in spine])


def test_as_of_join_supports_mixed_time_types_and_map_columns(spark):
    spine_df = literal_table(
        spark, [(datetime(2025, 3, 9),), (SPRING_FORWARD,)], "at TIMESTAMP_NTZ"
    )
    daily_rows = [(date(2025, 3, 8), [("day", 8)]), (date(2025, 3, 9), [("day", 9)])]
    history = Timeline(
        literal_table(spark, daily_rows, "day DATE, tags MAP<STRING, INT>"), [], "day"
    )
    joined_df = as_of_join(
        Timeline(spine_df, [], "at"), history, ["tags"], "match", delay=MICROSECOND
    )
    assert_same_rows(
        joined_df.select("at", "match.tags.day"),
        [(datetime(2025, 3, 9), 8), (SPRING_FORWARD, 9)],
    )


@pytest.mark.parametrize("delay", [0, 2])
def test_trailing_aggregates_match_self_join(spark, as_if_large, delay):
    rows, lengths = events(3), (1, 13)

    def compute_stats(row, length):
        window = [
            other[3]
            for other in rows_with_same_key(row, rows)
            if delay < row[2] - other[2] <= delay + length
        ]
        values = [value for value in window if value is not None]
        if not values:
            return None, None, None, 0, None
        return (
            sum(values),
            min(values),
            max(values),
            len(values),
            sum(values) / len(values),
        )

    aggs = {
        f"{stat}_{n}": WindowAggregate(stat, F.col("`a.b`"), n * MILLISECOND)
        for n in lengths
        for stat in STATISTICS
    }
    result_df = with_trailing_aggregates(
        make_timeline(spark, rows),
        make_timeline(spark, rows),
        aggs,
        delay * MILLISECOND,
    )
    assert_same_rows(
        result_df,
        [
            (*row, *(value for n in lengths for value in compute_stats(row, n)))
            for row in rows
        ],
    )


@pytest.mark.parametrize("time", ["id", "0", "NULL"])
def test_hot_key_is_split_across_partitions_even_with_identical_timestamps(
    spark, as_if_large, time
):
    timeline = Timeline(
        spark.range(0, 40_000, 1, 16).selectExpr("1 AS key", f"bigint({time}) AS at"),
        ["key"],
        "at",
    )
    df = with_trailing_aggregates(
        timeline,
        timeline,
        {"earlier": WindowAggregate("count", F.lit(1), timedelta(days=30))},
    )
    partitions = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.sum("earlier"))
        .collect()
    )
    assert max(partition.rows for partition in partitions) <= 15_000
    assert sum(partition[2] for partition in partitions) == (
        40_000 * 39_999 // 2 if time == "id" else 0
    )


@pytest.mark.parametrize("keys", [1, 20_000], ids=["hot", "ordinary"])
def test_trailing_aggregates_respect_rows_per_task_limit(spark, as_if_large, keys):
    timeline = Timeline(
        spark.range(20_000).selectExpr(f"id % {keys} AS key", "id AS at"), ["key"], "at"
    )
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "1000"}):
        df = with_trailing_aggregates(
            timeline,
            timeline,
            {"earlier": WindowAggregate("count", F.lit(1), timedelta(days=30))},
        )
    partitions = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.sum("earlier"))
        .collect()
    )
    assert max(partition.rows for partition in partitions) <= 1000
    assert (
        sum(partition[2] for partition in partitions)
        == 20_000 * (20_000 // keys - 1) // 2
    )


def visit(number, at, basket_value=None, channel=None, customer=1):
    return {
        "observation_id": number,
        "customer_id": customer,
        "observed_at": at and SPRING_FORWARD + at,
        "basket_value": basket_value,
        "channel": channel,
    }


def test_window_start_is_inclusive_and_expired_outlier_does_not_affect_sum(
    spark, workspace
):
    day = timedelta(1)
    visits = [
        visit(1, day, 1e300),
        visit(2, 2 * day, 0.1),
        visit(3, 31 * day),
        visit(4, 31 * day + MICROSECOND),
    ]
    result_df = trailing_features(
        spark,
        workspace.add("observations", [*visits, visits[1], visit(5, None, 2.0)]).data,
    )
    expected = [
        (1, 0, 0, None),
        (2, 1, 1, 1e300),
        (3, 0, 2, 1e300),
        (4, 1, 2, 0.1),
        (5, 0, 0, None),
    ]
    assert_same_rows(
        result_df.select(
            "observation_id", "visits_7days", "visits_30days", "basket_sum_30days"
        ),
        expected,
    )


def test_point_in_time_features_lag_one_week_and_preserve_nulls(spark, workspace):
    day = timedelta(1)
    visits = [
        visit(1, day, 5.0, "web"),
        visit(2, day),
        visit(3, 8 * day - MICROSECOND),
        visit(4, 8 * day),
    ]
    workspace.add(
        "observations", [*visits, visits[3], visit(5, 9 * day, customer=None)]
    )
    result_df = point_in_time_training_set(spark, workspace.data)
    assert physical_plan(result_df).count("Exchange") == 1
    expected = [
        *((number, None, "none", None) for number in (1, 2, 3, 5)),
        (4, 2, None, None),
        (4, 2, None, None),
    ]
    assert_same_rows(
        result_df.select(
            "observation_id", "feature_id", "last_channel", "last_basket_value"
        ),
        expected,
    )


def test_config_combines_point_in_time_and_static_lookups(spark, workspace, tmp_path):
    tiers = [
        {"customer": 1, "since": date(2025, 3, day), "tier": tier}
        for day, tier in ((1, "gold"), (12, "none"))
    ]
    workspace.add("tiers", tiers, "customer BIGINT, since DATE, tier STRING")
    workspace.add("customer_features", [{"customer_id": 1, "age": 40}])
    workspace.add("observations", [visit(1, timedelta(1)), visit(2, timedelta(3))])
    history = {
        "table_name": "tiers",
        "lookup_key": "customer_id",
        "table_key": "customer",
    }
    history |= {"lookup_time": "observed_at", "table_time": "since"}
    recent = {
        **history,
        "max_age_hours": 24,
        "output_names": {"tier": "new_tier"},
        "found_column": "changed",
    }
    static = {
        "table_name": "customer_features",
        "lookup_key": "customer_id",
        "feature_names": ["age"],
    }
    (config_path := tmp_path / "lookups.json").write_text(
        json.dumps({"feature_lookups": [history, static, recent]})
    )
    result_df = point_in_time_training_set(
        spark, workspace.data, config_file=str(config_path)
    )
    assert result_df.columns[4:] == ["tier", "age", "new_tier", "changed"]
    expected = [(1, "gold", 40, None, False), (2, "none", 40, "none", True)]
    assert_same_rows(
        result_df.select("observation_id", *result_df.columns[4:]), expected
    )


@pytest.mark.parametrize(
    "settings, message",
    [
        ({"lookup_time": "at", "table_time": "when"}, "table t has no column when"),
        ({"lookup_time": "when", "table_time": "at"}, "the spine has no column when"),
        ({"lookup_time": "at", "table_time": "note"}, "a time must be"),
        ({"lookup_time": "at", "delay_hours": -1}, "no row is"),
        ({"delay_hours": 1}, "needs a lookup_time"),
    ],
)
def test_rejects_invalid_point_in_time_lookups(spark, settings, message):
    df = literal_table(spark, [], "id BIGINT, at DATE, note STRING")
    with pytest.raises(InvalidInput, match=message):
        FeatureEnricher(
            [FeatureLookup("t", "id", ["note"], **settings)], lambda name: df
        ).apply(df.drop("note"))


def random_periods(seed, count=150):
    """Generate random intervals, including empty, reversed and centuries-long ones. Many share only an endpoint."""
    choice = random.Random(seed).choice
    starts = [
        choice([0, 64, choice(range(-300, 300)), choice(range(-300, 300)), -(10**12)])
        for _ in range(count)
    ]
    ends = [
        choice(
            [
                None,
                *(start + length for length in (-1, 0, 1, 4, 17, 64, 65, 500, 10**13)),
            ]
        )
        for start in starts
    ]
    return [
        (row_id, choice(["a", "a", "b", None]), *bounds)
        for row_id, bounds in enumerate(zip(starts, ends))
    ]
