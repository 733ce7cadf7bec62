"""Helpers for building document row keys and filtering rows by key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.bloom import build_bloom_filter
from modelyard.operators.joins import join_large_to_small
from modelyard.operators.sets import union_all
from modelyard.sources.scratch import materialize


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Build a non-null join key: a struct of ``doc_id`` and a text hash, matching rows with the same id and text."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``row_key`` and ``text`` of every row."""
    return docs.select(row_key(), text_or_empty().alias("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Inlined in a lambda, it would run per array element."""
    return F.transform(F.array(value), body)[0]


def _prefilter_by_keys(
    docs: DataFrame, keys: DataFrame
) -> tuple[list[DataFrame], DataFrame]:
    """Pack rows into structs and split them by Bloom filter into definite non-matches, if any, and join candidates."""
    packed = docs.select(row_key(), F.struct("*").alias("row"))
    if (bloom_filter := build_bloom_filter(keys, "row_key")) is None:
        return [], packed
    unmatched, candidates = bloom_filter.split(packed)
    return [unmatched], materialize(candidates)


def drop_rows_by_key(
    docs: DataFrame, keys: DataFrame, dedup_keys: DataFrame | None = None
) -> DataFrame:
    """Drop the rows of ``docs`` that match the distinct ``row_key`` values in ``keys``, preserving all columns.

    Keys also listed in ``dedup_keys`` are deduplicated to one row instead. Only rows that pass a Bloom filter of
    the keys are shuffled; with too many keys for a filter, all rows are. Both tables are read more than once.
    """
    key_type = docs.select(row_key()).schema[0].dataType.simpleString()
    keys = keys.select(F.col("row_key").cast(key_type))
    retained_parts, candidates = _prefilter_by_keys(docs, keys)
    retained_parts.append(
        join_large_to_small(candidates, keys, ["row_key"], "left_anti")
    )
    if dedup_keys is not None:
        duplicates = join_large_to_small(
            candidates, dedup_keys.select("row_key"), ["row_key"], "left_semi"
        )
        retained_parts.append(duplicates.dropDuplicates(["row_key"]))
    return union_all(part.select("row") for part in retained_parts).select("row.*")


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as ``kept`` in ``decisions``, which must have a ``row_key`` for every row.

    Rows with the same id and text share a key. If only some of them are marked, one arbitrary row is kept.
    """
    per_key = decisions.groupBy("row_key").agg(
        F.bool_or("kept").alias("some"), F.bool_and("kept").alias("every")
    )
    drop_keys = materialize(per_key.filter(~F.col("every")))
    dedup_keys = drop_keys.filter("some")
    return drop_rows_by_key(
        docs, drop_keys, None if dedup_keys.isEmpty() else dedup_keys
    )
