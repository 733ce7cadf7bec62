"""Tests that check Pareto fronts against brute-force results and subtotals against hand-computed values."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.operators.skyline import mark_pareto_optimal
from modelyard.operators.subtotals import rollup_levels, compute_subtotals
from modelyard.plans.tracking.subtotals import run_subtotals
from modelyard.sources.tables import literal_table
from tests.support import assert_same_rows, physical_plan


def scattered(pick):
    """Generate a point from a small set of values so that ties are common."""
    return [
        pick([0.0, -0.0, 1.0, 2.0, 3.0, 4.0, 5.0, math.inf, math.nan, None])
        for _ in range(4)
    ]


def traded_off(pick):
    """Generate a point with conflicting objectives so that most points lie on the Pareto front."""
    first, second = pick(range(30)), pick(range(30))
    return [float(first), float(-second), float(pick([0, 0, 2]) - first - second), 1.0]


@pytest.mark.parametrize(
    "make, axes, points_per_cell",
    [(scattered, 4, 12), (traded_off, 3, 40), (traded_off, 1, 10)],
)
def test_pareto_front_matches_brute_force(spark, make, axes, points_per_cell):
    pick = random.Random(axes).choice
    rows = [(pick(["hot"] * 8 + ["small", None]), *make(pick)) for _ in range(500)]
    objectives = dict(
        list(
            {
                "point": "lower",
                "cell": "higher",
                "a.b": "lower",
                "row": "higher",
            }.items()
        )[:axes]
    )

    def compute_costs(row):
        values = row[1 : 1 + axes]
        if all(value is not None and not math.isnan(value) for value in values):
            return [
                value if direction == "lower" else -value
                for value, direction in zip(values, objectives.values())
            ]

    def is_pareto_optimal(group, costs):
        candidates = (
            other
            for other_group, other in scored_rows
            if other_group == group and other and other != costs
        )
        return costs is not None and not any(
            all(a <= b for a, b in zip(other, costs)) for other in candidates
        )

    scored_rows = [(row[0], compute_costs(row)) for row in rows]
    df = literal_table(
        spark,
        rows,
        "group STRING, point DOUBLE, cell DOUBLE, `a.b` DOUBLE, `row` DOUBLE",
    )
    marked_df = mark_pareto_optimal(
        df, objectives, ["group"], "unbeaten", points_per_cell
    )
    assert_same_rows(
        marked_df,
        [(*row, is_pareto_optimal(*score)) for row, score in zip(rows, scored_rows)],
    )


def test_integers_beyond_double_precision_are_compared_exactly(spark, as_if_large):
    df = literal_table(
        spark, [(2**62 + offset, offset % 2) for offset in range(6)], "a BIGINT, b INT"
    )
    marked_df = mark_pareto_optimal(
        df, {"a": "lower", "b": "higher"}, [], "unbeaten", points_per_cell=3
    )
    assert_same_rows(marked_df.filter("unbeaten").select("a"), [(2**62,), (2**62 + 1,)])


def test_invalid_objective_direction_is_rejected(spark):
    with pytest.raises(InvalidInput, match="lower or higher"):
        mark_pareto_optimal(spark.range(1), {"id": "best"}, [], "unbeaten")


def test_rollup_distinguishes_null_keys_from_subtotals(spark):
    df = literal_table(
        spark,
        [("x", None, 1), ("x", "p", 2), (None, None, None)],
        "a STRING, b STRING, n INT",
    )
    totals_df = compute_subtotals(
        df,
        {"a": "by_a", "b": "by_b"},
        {"n": F.col("n")},
        [*rollup_levels(["a", "b"]), ["b", "a"]],
    )
    detail_rows = [
        (True, True, "x", None, 1),
        (True, True, "x", "p", 2),
        (True, True, None, None, 0),
    ]
    subtotal_rows = [
        (True, False, "x", None, 3),
        (True, False, None, None, 0),
        (False, False, None, None, 3),
    ]
    assert_same_rows(totals_df, detail_rows + subtotal_rows)


def test_subtotals_are_computed_in_single_scan(spark, sample_dir):
    plan = physical_plan(run_subtotals(spark, sample_dir))
    assert plan.count("FileScan") == 1 and plan.count("Expand") == 1
