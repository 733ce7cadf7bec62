"""Numeric validity checks and exact integer arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_number(value: Column) -> Column:
    """Return true unless the value is null or NaN. Infinite values count as numbers."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), value)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, avoiding the implicit cast to double that ``/`` applies."""
    return F.call_function("div", dividend, divisor)


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round the value down to the nearest multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def equal_width_bucket(
    value: Column, min_value: Column, max_value: Column, num_buckets: int
) -> Column:
    """Return the value's zero-based equal-width bucket in the inclusive integer range ``min_value..max_value``.

    Falls back to slower decimal arithmetic only when 64-bit arithmetic would overflow.
    """
    bigint_bucket = integer_divide(
        F.try_multiply(F.try_subtract(value, min_value), F.lit(num_buckets)),
        F.try_add(F.try_subtract(max_value, min_value), F.lit(1)),
    )
    decimal_min = min_value.cast("decimal(20, 0)")
    decimal_bucket = integer_divide(
        (value - decimal_min) * num_buckets, max_value - decimal_min + 1
    )
    return F.coalesce(bigint_bucket, decimal_bucket).cast("int")


def min_max_mean_aggs(values: Column, name: str) -> list[Column]:
    """Build the aggregate expressions ``min_<name>``, ``max_<name>`` and ``mean_<name>``."""
    return [
        F.min(values).alias(f"min_{name}"),
        F.max(values).alias(f"max_{name}"),
        F.avg(values).alias(f"mean_{name}"),
    ]
