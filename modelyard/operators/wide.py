"""Build and unpivot wide tables with one column per key found in the data.

Keys are case-sensitive but Spark column names are not by default, so ``rmse`` and ``RMSE`` can
only coexist in a case-sensitive session. Wide tables are built and read in such a session.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.names import column
from modelyard.functions.text import sql_string_literal
from modelyard.session import rebind_to_session, create_sibling_session

_SESSION_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def with_case_sensitive_session(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a sibling session with case-sensitive column names, if needed.

    The session also limits codegen method size for very wide rows, as the JVM won't JIT-compile methods over 8,000 bytes.
    """
    spark = df.sparkSession
    if all(spark.conf.get(key) == value for key, value in _SESSION_SETTINGS.items()):
        return df
    return rebind_to_session(create_sibling_session(spark, _SESSION_SETTINGS), df)


def expand_map_columns(
    df: DataFrame, id_columns: Sequence[str], map_column_by_key: Mapping[str, str]
) -> DataFrame:
    """Select ``id_columns`` plus one column per key in ``map_column_by_key``, extracted from its map column.

    Unlike ``pivot``, this operates row by row and requires no shuffle.
    """
    value_exprs = [
        f"try_element_at({map_column}, {sql_string_literal(key)})"
        for key, map_column in map_column_by_key.items()
    ]
    return (
        with_case_sensitive_session(df)
        .selectExpr(*id_columns, *value_exprs)
        .toDF(*id_columns, *map_column_by_key)
    )


def columns_with_prefix(wide_df: DataFrame, prefix: str) -> list[str]:
    """Return the column names that start with ``prefix``, in schema order."""
    return [name for name in wide_df.columns if name.startswith(prefix)]


def unpivot_by_prefix(
    wide_df: DataFrame, id_columns: Sequence[str], prefix: str, value_type: str
) -> DataFrame:
    """Unpivot the columns with ``prefix`` into ``key`` (the unprefixed name) and ``value``, dropping null values."""
    map_args = [
        arg
        for name in columns_with_prefix(wide_df, prefix)
        for arg in (F.lit(name[len(prefix) :]), column(name))
    ]
    value_map = F.create_map(*map_args).cast(f"map<string, {value_type}>")
    return wide_df.select(*id_columns, F.explode(value_map)).filter(
        F.isnotnull("value")
    )
