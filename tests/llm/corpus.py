"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.sources.tables import literal_table

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = "row_key row count _salt _slices serial kept score spans words lot lane partition owner key copy a.b".split()


def prose(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 11)))
        for _ in range(n_words)
    )


LONG_TEXT = prose(-1, 160_000)

# Null and blank texts, null ids, a duplicate row, an id with two texts, non-ASCII text, and a text larger than one batch.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (None, "a row that has no id at all"),
    (None, None),
    (904, "this whole row comes twice"),
    (904, "this whole row comes twice"),
    (905, "the first text of an id"),
    (905, "quite another one"),
    (-906, "Ünï 語 🙂\x00 ▁x y\r\n"),
    (907, LONG_TEXT),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, with all ``CLASHING_COLUMNS`` added."""
    return with_clashing_columns(
        literal_table(spark, rows, "doc_id BIGINT, text STRING")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add ``CLASHING_COLUMNS``, setting the first to null and each of the others to its own name."""
    values = [F.lit(None).cast("string"), *map(F.lit, CLASHING_COLUMNS[1:])]
    return df.select(
        "*", *(value.alias(name) for value, name in zip(values, CLASHING_COLUMNS))
    )


def to_document_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Append the ``CLASHING_COLUMNS`` values to each row to match the output of ``documents``."""
    return [(*row, None, *CLASHING_COLUMNS[1:]) for row in rows]
