"""Compute subtotals for multiple grouping sets in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.functions.names import column


def rollup_levels(dimensions: Sequence[str]) -> list[Sequence[str]]:
    """Return the grouping sets of a rollup: every prefix of ``dimensions``, starting with the empty grand total."""
    return [dimensions[:size] for size in range(len(dimensions) + 1)]


def compute_subtotals(
    df: DataFrame,
    dimensions: Mapping[str, str],
    measures: Mapping[str, Column],
    levels: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Sum ``measures`` for each grouping set in ``levels``, defaulting to the full cube of the dimensions.

    ``dimensions`` maps each column to the name of a flag that is true when the level groups by that column,
    distinguishing a real null from a subtotal. An all-null sum is 0, and empty input produces no rows.
    Data is pre-aggregated at the finest grain, so only the aggregated rows are expanded per level.
    """
    if levels is None:
        levels = [
            level
            for size in range(len(dimensions) + 1)
            for level in combinations(dimensions, size)
        ]
    distinct_levels = sorted({tuple(sorted(set(level))) for level in levels})
    if not distinct_levels or any(
        set(level) - set(dimensions) for level in distinct_levels
    ):
        raise InvalidInput(f"levels must be lists of: {', '.join(dimensions)}")
    keys = list(map(column, dimensions))
    pre_aggregated = df.groupBy(*keys).agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    totals = pre_aggregated.groupingSets(
        [list(map(column, level)) for level in distinct_levels], *keys
    ).agg(
        *(
            (F.grouping(column(name)) == 0).alias(flag)
            for name, flag in dimensions.items()
        ),
        *(F.zeroifnull(F.sum(column(name))).alias(name) for name in measures),
    )
    return totals.select(*map(column, [*dimensions.values(), *dimensions, *measures]))
