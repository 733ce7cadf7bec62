"""String cleaning, parsing and formatting."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind keeps matching linear-time on strings with long internal runs of whitespace.
_TRIM_PATTERN = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"


def is_filled(text: Column) -> Column:
    """Return true unless the text is null or empty. Whitespace-only text counts as non-empty."""
    return text.isNotNull() & (text != "")


def default_if_empty(text: Column, fallback: str | None) -> Column:
    """Replace null or empty text with ``fallback``."""
    return F.when(text != "", text).otherwise(fallback)


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def ascii_lower(text: Column) -> Column:
    """Lowercase only ASCII letters, matching how catalog names are compared."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove ``prefix`` from the text, or return null if the text doesn't start with it."""
    return F.when(text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1)))


def title_case(text: Column) -> Column:
    """Replace underscores with spaces and capitalize each run of letters: ``f1score`` becomes ``F1Score``."""
    tokens = F.regexp_extract_all(
        F.translate(text, "_", " "), F.lit(r"\p{L}+|\P{L}+"), 0
    )

    def capitalize(token: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\A\p{L}"), capitalized).otherwise(token)

    return F.array_join(F.transform(tokens, capitalize), "")


def parse_id(text: Column) -> Column:
    """Parse form input as a 64-bit id, or return null if it is invalid.

    Accepts ASCII digits with an optional sign and surrounding whitespace.
    """
    stripped = strip_space(text)
    return F.when(stripped.rlike(r"\A[+-]?[0-9]+\z"), stripped.try_cast("bigint"))


def format_yes_no(flag: Column) -> Column:
    """Return ``Yes`` for true and ``No`` for false or null."""
    return F.when(flag, "Yes").otherwise("No")


def sorted_json(mapping: Column) -> Column:
    """Serialize a map to JSON with sorted keys, so equal maps give equal strings. An empty map gives null."""
    return F.when(
        F.size(mapping) > 0,
        F.to_json(F.map_from_entries(F.sort_array(F.map_entries(mapping)))),
    )


def sql_string_literal(text: str) -> str:
    """Build a SQL string constant, hex-encoded so that no characters need escaping."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"
