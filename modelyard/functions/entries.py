"""Helpers for arrays of key-value entries: the metrics, parameters and tags of runs and models.

If a key is duplicated, its last entry takes precedence, even if the value is null.
Deduplication happens within each row, so it requires no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entry_count(entries: Column) -> Column:
    """Return the array size, or 0 for null."""
    return F.coalesce(F.array_size(entries), F.lit(0))


def last_value(entries: Column, key: str) -> Column:
    """Return the value of the last entry that matches ``key`` exactly, or null if there is none.

    Avoids higher-order functions, which would disable whole-stage codegen for the enclosing stage.
    """
    position_from_end = F.array_position(F.reverse(entries["key"]), key).cast("int")
    return F.get(entries, F.array_size(entries) - position_from_end)["value"]


def last_entries(entries: Column) -> Column:
    """Return the last entry for each non-null key, in no particular order. Null input gives an empty array."""
    indexed = F.transform(
        entries,
        lambda entry, index: F.struct(
            entry["key"].alias("key"),
            (-index).alias("age"),
            entry["value"].alias("value"),
        ),
    )

    def deduplicate_by_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry["key"].eqNullSafe(
                F.get(sorted_entries, i - 1)["key"]
            ),
        )

    # Wrapping the sorted array binds it to a lambda variable, so it is sorted once rather than per entry.
    # Null keys sort first and match the out-of-bounds (null) predecessor, so they are dropped as duplicates.
    deduplicated = F.flatten(
        F.transform(F.array(F.sort_array(indexed)), deduplicate_by_key)
    )
    unique_keys = F.array_except(entries["key"], F.array(F.lit(None)))
    cleaned = F.transform(deduplicated, lambda entry: entry.dropFields("age"))
    return F.when(F.array_size(unique_keys) < F.array_size(entries), cleaned).otherwise(
        F.coalesce(entries, F.array())
    )


def last_values_map(entries: Column, prefix: str = "") -> Column:
    """Build a map from each non-null key, with ``prefix`` prepended, to its last value."""
    return F.transform_keys(
        F.map_from_entries(last_entries(entries)),
        lambda key, _: F.concat(F.lit(prefix), key),
    )
