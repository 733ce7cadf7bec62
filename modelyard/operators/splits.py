"""Split rows deterministically into training and evaluation sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput

_BUCKETS_PER_PERCENT = 100


def validate_percentage(percentage: float) -> None:
    """Raise InvalidInput unless the evaluation percentage is between 0 and 100 inclusive."""
    if not 0 <= percentage <= 100:
        raise InvalidInput(
            f"the evaluation percentage must be from 0 to 100, not {percentage}"
        )


def is_held_out(key: Column, percentage: float, seed: int) -> Column:
    """Return a boolean column that is true for rows in the evaluation set.

    Assignment depends only on the key and seed, so duplicates share a split, which is stable across reruns,
    executor loss and added rows. The key is hashed as a string, so widening its type has no effect either.
    """
    validate_percentage(percentage)
    bucket = F.pmod(
        F.xxhash64(F.lit(str(seed)), key.cast("string")),
        F.lit(100 * _BUCKETS_PER_PERCENT),
    )
    return bucket < round(percentage * _BUCKETS_PER_PERCENT)
