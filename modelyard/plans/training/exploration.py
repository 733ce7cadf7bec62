"""Ad hoc table exploration: run user-supplied SQL and compare tables."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.errors import InvalidInput
from modelyard.functions.names import quote_identifier
from modelyard.operators.sets import union_all
from modelyard.session import rebind_to_session, create_sibling_session
from modelyard.sources.tables import open_table, table_names

# Pre-aggregate visits per customer so that a high-volume customer does not skew the join.
VISITS_BY_TIER_SQL = """
    WITH per_customer AS (
        SELECT customer_id, count(*) AS visits, count_if(repurchased = 1) AS repurchases,
               max(observed_at) AS last_visit
        FROM observations
        WHERE observed_at >= :since AND channel = :channel
        GROUP BY customer_id
    )
    SELECT membership_tier, sum(visits) AS visits, count(*) AS customers, sum(repurchases) AS repurchases,
           max(last_visit) AS last_visit
    FROM per_customer JOIN customer_features USING (customer_id)
    WHERE membership_tier IS NOT NULL
    GROUP BY membership_tier
"""
VISITS_BY_TIER_PARAMETERS = {"since": datetime(2025, 4, 1), "channel": "web"}

TABLE_PAIRS = (("observations", "customer_features"), ("experiment_runs", "job_runs"))


def _to_sql_parameter(value: Any) -> Any:
    """Convert naive datetimes to TIMESTAMP_NTZ so Spark does not interpret them in the system time zone."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.expr(f"TIMESTAMP_NTZ'{value.isoformat()}'")
    return value


def run_sql(
    spark: SparkSession,
    text: str,
    parameters: Mapping[str, Any],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Run a single query against the catalog and ``tables``, binding ``:name`` parameter markers.

    ``tables`` are registered as temporary views in an isolated session, so the caller's views are unaffected.
    Non-query statements are rejected before execution.
    """
    session = create_sibling_session(spark, {"spark.sql.variable.substitute": "false"})
    for name, df in tables.items():
        rebind_to_session(session, df).createTempView(quote_identifier(name))
    # Parentheses make commands fail to parse without changing the meaning of a query.
    wrapped_sql = f"({text.rstrip(string.whitespace + ';')}\n)"
    try:
        result = session.sql(
            wrapped_sql,
            args={name: _to_sql_parameter(value) for name, value in parameters.items()},
        )
    except ParseException as error:
        raise InvalidInput(
            f"the text is not one query: {str(error).strip()}"
        ) from error
    return rebind_to_session(spark, result)


def compare_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per top-level column of either table, with its outer types and both tables' dimensions."""
    left_types, right_types = (
        {name: dtype.partition("<")[0] for name, dtype in df.dtypes}
        for df in (left, right)
    )
    shared_columns = left_types.keys() & right_types.keys()
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(left_types.get(name)).alias("left_type"),
            F.lit(right_types.get(name)).alias("right_type"),
        )
        for name in left_types | right_types
    ]
    union_df = left.select(F.lit(True).alias("is_left")).unionByName(
        right.select(F.lit(False).alias("is_left"))
    )
    counts_df = union_df.agg(
        F.count_if("is_left").alias("left_rows"),
        F.count_if(~F.col("is_left")).alias("right_rows"),
    )
    return counts_df.select(F.inline(F.array(*column_structs)), "*").select(
        "column_name",
        "left_type",
        "right_type",
        (F.isnotnull("left_type") & F.isnotnull("right_type")).alias("shared"),
        F.equal_null("left_type", "right_type").alias("same_type"),
        "left_rows",
        "right_rows",
        F.lit(len(left_types)).alias("left_columns"),
        F.lit(len(right_types)).alias("right_columns"),
        F.lit(len(shared_columns)).alias("shared_columns"),
    )


@entry_point
def sql_query(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = VISITS_BY_TIER_SQL,
    parameters: Mapping[str, Any] = VISITS_BY_TIER_PARAMETERS,
) -> DataFrame:
    """Run a single query with named parameters against tables in the data directory and the catalog."""
    tokens = set(re.findall(r"\w+", text.lower()))
    referenced_tables = [
        name for name in table_names(spark, data_dir) if name.lower() in tokens
    ]
    return run_sql(
        spark,
        text,
        parameters,
        {name: open_table(spark, data_dir, name) for name in referenced_tables},
    )


@entry_point
def table_compare(
    spark: SparkSession, data_dir: str, *, pairs: Sequence[Sequence[str]] = TABLE_PAIRS
) -> DataFrame:
    """Compare pairs of tables by row count, column count, shared columns and column types."""
    return union_all(
        compare_tables(
            open_table(spark, data_dir, left), open_table(spark, data_dir, right)
        ).select(
            F.lit(left).alias("left_table"), F.lit(right).alias("right_table"), "*"
        )
        for left, right in pairs
    )
