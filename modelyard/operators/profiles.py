"""Profile the columns of any table in a single pass."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.names import column


def profile_columns(
    df: DataFrame, **aggregates: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per column with its name, ordinal, data type, row count, null count and extra ``aggregates``."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(column(name).isNull()).alias("null_count"),
            *(
                aggregate(column(name)).alias(alias)
                for alias, aggregate in aggregates.items()
            ),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("entries")).select(
        F.inline_outer("entries")
    )
