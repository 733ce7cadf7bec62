"""Validate and profile candidate feature tables and lookup keys before building a training set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.errors import InvalidInput
from modelyard.functions.names import column
from modelyard.functions.sketches import hll_sketch
from modelyard.operators.lookups import require_columns
from modelyard.operators.profiles import profile_columns
from modelyard.operators.sets import union_all
from modelyard.plans import defaults
from modelyard.sources.tables import open_table, read_tables

REQUIRED_FEATURES = (
    "membership_tier",
    "age",
    "page_views_count_30days",
    "basket_value",
)

# The minimum support that Spark's freqItems accepts.
_MIN_SHARE = 1e-4


def validate_feature_table(
    table: DataFrame, key: str, wanted: Sequence[str]
) -> DataFrame:
    """Return one row per existing or requested column, indicating whether it is usable in a feature lookup."""
    require_columns(table, [key], "the feature table")
    dtypes = dict(table.dtypes)
    null_aliases = {name: f"nulls_{index}" for index, name in enumerate(dtypes)}
    key_counts_df = table.groupBy(column(key).alias("key")).agg(
        F.count("*").alias("rows"),
        *(
            F.count_if(column(c).isNull()).alias(alias)
            for c, alias in null_aliases.items()
        ),
    )
    totals_df = key_counts_df.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.count_if(F.isnotnull("key") & (F.col("rows") > 1)).alias("repeated_keys"),
        *(
            F.coalesce(F.sum(alias), F.lit(0)).alias(alias)
            for alias in null_aliases.values()
        ),
    )
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(
                "key" if name == key else "wanted" if name in wanted else "other"
            ).alias("role"),
            F.lit(name in dtypes).alias("present"),
            F.lit(dtypes.get(name)).alias("data_type"),
            (F.col(null_aliases[name]) if name in dtypes else F.lit(None)).alias(
                "null_count"
            ),
        )
        for name in dict.fromkeys([*dtypes, *wanted])
    ]
    is_usable = (
        F.col("present") & (F.col("role") != "key") & (F.col("repeated_keys") == 0)
    )
    return totals_df.select(
        F.inline(F.array(*entries)), "row_count", "repeated_keys"
    ).withColumn("usable", is_usable)


def profile_features(table: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each scalar column."""
    scalar_columns = [
        name
        for name, data_type in table.dtypes
        if not data_type.startswith(("array", "map", "struct"))
    ]
    profile_df = profile_columns(
        table.select(*map(column, scalar_columns)),
        distinct_values=lambda col: F.hll_sketch_estimate(hll_sketch(col)),
    )
    return profile_df.select(
        "column_name", "row_count", "null_count", "distinct_values"
    )


def find_hot_lookup_keys(
    spine_df: DataFrame, features_df: DataFrame, key: str, share: float
) -> DataFrame:
    """Return keys that account for at least ``share`` of the spine rows with a non-null key.

    Each result includes its row count and whether the key exists in ``features_df``. ``freqItems``
    finds at most ``1 / share`` candidates without shuffling the keys. A second scan computes their
    exact counts to remove false positives.
    """
    if not _MIN_SHARE <= share <= 1:
        raise InvalidInput(f"the share must be from {_MIN_SHARE} to 1, not {share}")
    keys_df = spine_df.select(column(key).alias("key")).dropna()
    (candidates,) = keys_df.freqItems(["key"], share).first()
    is_candidate = F.col("key").isin(candidates)
    spine_keys_df = keys_df.select(
        F.when(is_candidate, F.col("key")).alias("key"),
        F.lit(False).alias("in_features"),
    )
    feature_keys_df = features_df.select(
        column(key).alias("key"), F.lit(True).alias("in_features")
    ).filter(is_candidate)
    # Non-candidate keys are grouped under null, leaving one row per candidate plus one for the rest.
    counts_df = (
        spine_keys_df.unionByName(feature_keys_df)
        .groupBy("key")
        .agg(
            F.count_if(~F.col("in_features")).alias("estimated_rows"),
            F.bool_or("in_features").alias("key_found"),
        )
    )
    return (
        counts_df.agg(
            F.collect_list(F.struct("*")).alias("counted"),
            F.sum("estimated_rows").alias("total"),
        )
        .select(F.inline("counted"), "total")
        .filter(
            F.isnotnull("key") & (F.col("estimated_rows") / F.col("total") >= share)
        )
        .select(F.col("key").alias(key), "estimated_rows", "key_found")
    )


@entry_point
def feature_table_validate(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = defaults.SOURCE_TABLES,
    key: str = defaults.LOOKUP_KEY,
    wanted: Sequence[str] = REQUIRED_FEATURES,
) -> DataFrame:
    """Report the schema, presence of required features and key uniqueness of each candidate feature table."""
    reports = {
        name: validate_feature_table(open_table(spark, data_dir, name), key, wanted)
        for name in tables
    }
    return union_all(
        report_df.select(F.lit(name).alias("table_name"), "*")
        for name, report_df in reports.items()
    )


@entry_point
def approx_feature_profile(
    spark: SparkSession, data_dir: str, *, table: str = "customer_features"
) -> DataFrame:
    """Report the completeness and approximate cardinality of each scalar column in a feature table."""
    return profile_features(open_table(spark, data_dir, table))


@entry_point
def approx_hot_lookup_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find hot customer keys in the observations and report whether they exist in the feature table."""
    spine_df, features_df = read_tables(
        spark, data_dir, "observations", "customer_features"
    )
    return find_hot_lookup_keys(spine_df, features_df, defaults.LOOKUP_KEY, share)
