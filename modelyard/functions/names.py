"""Helpers for column, table and view identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.text import ascii_lower, is_filled, strip_space


def quote_identifier(*parts: str) -> str:
    """Build a dot-separated SQL identifier with each part escaped and quoted in backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def column(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains dots or backticks."""
    return F.col(quote_identifier(name))


def qualified_name(catalog: str, schema: str, name: str) -> Column:
    """Concatenate the catalog, schema and name columns into a dot-separated name."""
    return F.concat_ws(".", catalog, schema, name)


def comparable_name(table_name: Column) -> Column:
    """Normalize a user-supplied table name for comparison."""
    return ascii_lower(strip_space(table_name))


def clean_table_list(table_names: Column) -> Column:
    """Trim the names and drop blank ones, preserving order and duplicates. Null input gives an empty array."""
    return F.coalesce(
        F.filter(F.transform(table_names, strip_space), is_filled), F.array()
    )
