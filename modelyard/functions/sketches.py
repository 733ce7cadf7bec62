"""Fixed-size sketches that can be merged across tasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KB per sketch, for a relative standard error of about 0.8%.
_LOG2_REGISTERS = 14


def hll_sketch(values: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch supports only a few types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(values.isNotNull(), F.xxhash64(values)), _LOG2_REGISTERS
    )


def approx_quantiles(
    values: Column, rank_error: float, **quantiles: float
) -> list[Column]:
    """Return one aggregate per named quantile, all computed from a single sketch with the given rank error."""
    estimates = F.percentile_approx(
        values, list(quantiles.values()), round(1 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
