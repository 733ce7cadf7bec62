"""Precompute a customer feature table and publish it for reuse across lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.names import column
from modelyard.functions.numbers import finite_or_null
from modelyard.functions.times import from_millis, parse_millis
from modelyard.operators.lookups import require_columns
from modelyard.plans import defaults
from modelyard.sources.bucketed import publish_bucketed
from modelyard.sources.folders import output_folder
from modelyard.sources.tables import open_table


def build_customer_profiles(
    features: DataFrame, observations: DataFrame, key: str, before: str
) -> DataFrame:
    """Full outer join stored features with aggregates of distinct visits before the cutoff, giving one row per key."""
    require_columns(features, [key], "the stored features")
    require_columns(
        observations,
        [key, "observation_id", "observed_at", "basket_value"],
        "the visits",
    )
    is_eligible = column(key).isNotNull() & (
        F.col("observed_at") < from_millis(F.lit(parse_millis(before)).cast("bigint"))
    )
    visit_stats = (
        observations.filter(is_eligible)
        .groupBy(column(key))
        .agg(
            F.count_distinct("observation_id").alias("visit_count"),
            F.max("observed_at").alias("last_visit"),
            F.max(finite_or_null(F.col("basket_value"))).alias("largest_basket"),
        )
    )
    feature_columns = map(column, features.drop(key).columns)
    flagged_features = features.select(
        column(key), F.lit(True).alias("has_stored_features"), *feature_columns
    )
    return flagged_features.join(visit_stats, key, "full").fillna(
        {"has_stored_features": False, "visit_count": 0}
    )


@entry_point
def feature_table_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    table_name: str = f"{defaults.SOURCE_SCHEMA}.customer_profile",
    key: str = defaults.LOOKUP_KEY,
    before: str = defaults.TRAIN_BEFORE,
    buckets: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Join the stored customer features with visit aggregates, and publish them as a bucketed table for lookups."""
    features, observations = (
        open_table(spark, data_dir, name)
        for name in ("customer_features", "observations")
    )
    folder = output_folder(spark, output_dir, "feature_tables").path
    return publish_bucketed(
        build_customer_profiles(features, observations, key, before),
        table_name,
        [key],
        folder,
        buckets,
    )
