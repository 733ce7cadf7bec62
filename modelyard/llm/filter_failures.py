"""Evaluate document filters in a single pass and persist only the ids that fail them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.rows import row_key, text_or_empty
from modelyard.operators.joins import join_large_to_small
from modelyard.session import run_parallel
from modelyard.sources import files
from modelyard.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"


def _extract_words() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(_WORD), 0)


def is_too_short(min_words: int = 200) -> Column:
    """Flag texts with fewer than ``min_words`` words, split on ASCII whitespace."""
    return F.size(_extract_words()) < min_words


def repetitive(min_distinct_percent: int = 50) -> Column:
    """Flag texts with too low a percentage of distinct words (case-sensitive). Texts without words pass."""
    word_count, distinct_count = (
        F.size(words).cast("bigint")
        for words in (_extract_words(), F.array_distinct(_extract_words()))
    )
    return distinct_count * 100 < word_count * min_distinct_percent


def shouting(max_uppercase_percent: int = 3) -> Column:
    """Flag texts with too high a percentage of code points in A-Z. Empty texts pass."""
    uppercase_count = F.length(F.regexp_replace(text_or_empty(), "[^A-Z]+", ""))
    return (
        uppercase_count.cast("bigint") * 100
        > F.length(text_or_empty()).cast("bigint") * max_uppercase_percent
    )


def has_symbols(pattern: str = "[#$%&*|]") -> Column:
    """Flag texts containing a symbol typical of markup or low-quality content."""
    return text_or_empty().rlike(pattern)


def _find_duplicate_keys(digests_df: DataFrame) -> DataFrame:
    """Return the keys whose text also appears under a smaller id. Only digests with multiple ids are joined back."""
    doc_id = F.col("row_key.doc_id")
    digest_stats_df = digests_df.groupBy("digest").agg(
        F.min(doc_id).alias("first_id"),
        F.max(doc_id).alias("last_id"),
        F.count("*").alias("count"),
    )
    duplicates_df = materialize(
        digest_stats_df.filter(F.col("first_id") < F.col("last_id"))
    )
    first_ids_df = duplicates_df.select("digest", "first_id")
    key_counts_df = duplicates_df.select("digest", "count")
    return join_large_to_small(
        digests_df, first_ids_df, ["digest"], "inner", key_counts_df
    ).filter(doc_id > F.col("first_id"))


def write_failed_ids(
    docs_df: DataFrame,
    conditions: Mapping[str, Column],
    copies: str | None = None,
    path: str | None = None,
) -> dict[str, DataFrame]:
    """Write one table of distinct failing ``row_key`` values per filter, scanning the texts once.

    A row fails when a condition on its ``text`` and ``doc_id`` is true; a null result passes. ``copies``
    names an additional exact-duplicate filter, which a row fails if a smaller id has the same text,
    compared by SHA-256. Null text is treated as empty. A null id is neither smaller nor larger than
    any other id, and identical rows get the same result.

    Each table is written to a new directory ``path/<filter name>``, or to scratch space if ``path`` is None.
    """
    flag_columns = {name: f"fails_{index}" for index, name in enumerate(conditions)}
    digest_columns = (
        [F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")] if copies else []
    )
    flags_df = materialize(
        docs_df.select(
            row_key(),
            *digest_columns,
            *(conditions[name].alias(flag_columns[name]) for name in flag_columns),
        )
    )
    failures_by_filter = {
        name: flags_df.filter(flag) for name, flag in flag_columns.items()
    }
    if copies:
        failures_by_filter[copies] = _find_duplicate_keys(
            flags_df.select("row_key", "digest")
        )

    def write_ids(name: str) -> DataFrame:
        ids_df = failures_by_filter[name].select("row_key").distinct()
        if path is None:
            return materialize(ids_df)
        ids_df.write.parquet(f"{path}/{name}")
        return docs_df.sparkSession.read.parquet(f"{path}/{name}")

    return dict(
        zip(
            failures_by_filter,
            run_parallel(docs_df.sparkSession, write_ids, failures_by_filter),
        )
    )


def read_failed_ids(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read all id tables that ``write_failed_ids`` wrote under ``path``, so any subset of them can be audited."""
    return {
        name: spark.read.parquet(f"{path}/{name}")
        for name in files.list_names(spark, path)
    }
