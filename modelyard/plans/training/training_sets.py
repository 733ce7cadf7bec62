"""Build training sets from configured feature lookups and measure their coverage of a spine."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.names import column
from modelyard.functions.times import format_year_month
from modelyard.operators.lookups import FeatureEnricher, FeatureLookup, TableSource
from modelyard.operators.splits import is_held_out
from modelyard.plans import defaults
from modelyard.sources.config import read_section
from modelyard.sources.tables import open_table, read_table

SPINE_COLUMNS = ("observation_id", "customer_id", "observed_at", "repurchased")

CUSTOMER_LOOKUP = FeatureLookup(
    table_name="customer_features",
    lookup_key="customer_id",
    feature_names=["membership_tier", "age", "page_views_count_30days"],
    default_values={"membership_tier": "bronze", "age": 18},
    found_column="key_found",
)

ORDER_LINE_COLUMNS = (
    "l_orderkey",
    "l_linenumber",
    "l_partkey",
    "l_suppkey",
    "l_returnflag",
)

ORDER_LINE_LOOKUPS = (
    FeatureLookup(
        "orders",
        "l_orderkey",
        ["o_orderpriority", "o_totalprice"],
        {"o_orderpriority": "unknown"},
        "o_orderkey",
    ),
    FeatureLookup(
        "part",
        "l_partkey",
        ["p_brand", "p_size"],
        {"p_brand": "unknown", "p_size": 0},
        "p_partkey",
    ),
    FeatureLookup("supplier", "l_suppkey", ["s_acctbal"], table_key="s_suppkey"),
)


def load_enrichment(
    spark: SparkSession,
    data_dir: str,
    config_file: str | None,
    lookups: Sequence[FeatureLookup],
) -> FeatureEnricher:
    """Build a validated enricher from the config file's ``feature_lookups``, or ``lookups`` if no file is given."""
    if config_file:
        lookups = [
            FeatureLookup.from_dict(entry)
            for entry in read_section(spark, config_file, "feature_lookups")
        ]
    return FeatureEnricher(lookups, partial(open_table, spark, data_dir))


def compute_feature_coverage(
    spine_df: DataFrame, month: Column, lookup: FeatureLookup, load_table: TableSource
) -> DataFrame:
    """Count spine rows with a null key, unmatched key, null value or non-null value, per feature and month.

    Rows are pre-aggregated by key and month, so each key is looked up only once per month.
    """
    key_counts_df = spine_df.groupBy(
        *map(column, lookup.spine_keys), month.alias("month")
    ).agg(F.count("*").alias("_rows"))
    enriched_df = FeatureEnricher(
        [replace(lookup, default_values={}, found_column="key_found")], load_table
    ).apply(key_counts_df)
    feature_names = enriched_df.columns[len(key_counts_df.columns) : -1]
    is_matched = F.col("key_found")
    has_null_key = F.array_contains(
        F.array(*(column(key).isNull() for key in lookup.spine_keys)), True
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_rows")).otherwise(0))

    def build_coverage_struct(feature: str) -> Column:
        return F.struct(
            F.lit(feature).alias("feature"),
            "month",
            F.sum("_rows").alias("spine_rows"),
            count_rows_where(has_null_key).alias("null_key"),
            count_rows_where(~is_matched & ~has_null_key).alias("key_missing"),
            count_rows_where(is_matched & column(feature).isNull()).alias("found_null"),
            count_rows_where(column(feature).isNotNull()).alias("found_value"),
            count_rows_where(
                ~is_matched & F.lit(feature in lookup.default_values)
            ).alias("defaulted"),
        )

    monthly_df = enriched_df.groupBy("month").agg(
        F.array(*map(build_coverage_struct, feature_names)).alias("counts")
    )
    return monthly_df.select(F.inline("counts"))


@entry_point
def training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    spine_table: str = "observations",
    spine_columns: Sequence[str] = SPINE_COLUMNS,
    config_file: str | None = None,
) -> DataFrame:
    """Add customer features to every observation, with defaults where the customer is not found."""
    spine_df = open_table(spark, data_dir, spine_table).select(
        *map(column, spine_columns)
    )
    return load_enrichment(spark, data_dir, config_file, [CUSTOMER_LOOKUP]).apply(
        spine_df
    )


@entry_point
def multi_table_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    spine_table: str = "lineitem",
    spine_columns: Sequence[str] = ORDER_LINE_COLUMNS,
    config_file: str | None = None,
) -> DataFrame:
    """Enrich order lines from several feature tables, each with its own join key, features and defaults."""
    spine_df = open_table(spark, data_dir, spine_table).select(
        *map(column, spine_columns)
    )
    return load_enrichment(spark, data_dir, config_file, ORDER_LINE_LOOKUPS).apply(
        spine_df
    )


@entry_point
def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations that receive a value, a null or a default, per customer feature and month."""
    month = F.coalesce(format_year_month(F.col("observed_at")), F.lit("unknown"))
    spine_df = read_table(spark, data_dir, "observations")
    return compute_feature_coverage(
        spine_df, month, CUSTOMER_LOOKUP, partial(open_table, spark, data_dir)
    )


@entry_point
def dataset_split(
    spark: SparkSession,
    data_dir: str,
    *,
    percentage: float = defaults.EVAL_PERCENTAGE,
    seed: int = defaults.SPLIT_SEED,
) -> DataFrame:
    """Assign each observation to the train or eval split, keeping duplicates in the same split."""
    key = defaults.SPLIT_KEY
    split = F.when(is_held_out(F.col(key), percentage, seed), "eval").otherwise("train")
    counts_df = (
        read_table(spark, data_dir, "observations")
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.select(key, split.alias("split"), "row_count")
