"""Check that bucketed feature tables are joined without being shuffled and replaced only by complete tables."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.operators.lookups import FeatureEnricher, FeatureLookup
from modelyard.plans.training.training_sets import (
    CUSTOMER_LOOKUP,
    SPINE_COLUMNS,
    training_set,
)
from modelyard.sources.bucketed import publish_bucketed, get_published_table
from modelyard.sources.tables import literal_table, read_table
from tests.support import assert_same_rows, physical_plan


def test_bucketed_lookup_shuffles_only_spine_and_returns_same_rows(
    spark, sample_dir, tmp_path, as_if_large
):
    name = "spark_catalog.bucket_tests.customers"
    features_df = read_table(spark, sample_dir, "customer_features")
    bucketed_df = publish_bucketed(features_df, name, ["customer_id"], str(tmp_path), 5)
    spine_df = read_table(spark, sample_dir, "observations").select(*SPINE_COLUMNS)
    enriched_df = FeatureEnricher(
        [replace(CUSTOMER_LOOKUP, table_name=name)], spark.table
    ).apply(spine_df)
    feature_side_plan = re.split(r"\n +\+- Sort ", physical_plan(enriched_df))[-1]
    assert "Bucketed: true" in feature_side_plan and "Exchange" not in feature_side_plan
    assert_same_rows(enriched_df, training_set(spark, sample_dir))
    assert len(bucketed_df.inputFiles()) == 5
    assert "SelectedBucketsCount: 1 out of 5" in physical_plan(
        bucketed_df.filter("customer_id = 7").distinct()
    )


def test_hot_and_null_keys_do_not_skew_partitions(spark, tmp_path, as_if_large):
    features_df = spark.range(50).selectExpr("string(id) AS key", "id AS value")
    bucketed_df = publish_bucketed(
        features_df, "spark_catalog.bucket_tests.texts", ["key"], str(tmp_path)
    )
    spine_df = spark.range(0, 8000, 1, 2).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN '7' WHEN 1 THEN 'unknown' END AS key"
    )
    lookup = FeatureLookup("texts", "key", default_values={"value": -1})
    enriched_df = FeatureEnricher([lookup], lambda name: bucketed_df).apply(spine_df)
    counts = (
        enriched_df.groupBy(F.spark_partition_id(), "key", "value").count().collect()
    )
    assert {(row.key, row.value) for row in counts} == {
        ("7", 7),
        ("unknown", -1),
        (None, -1),
    }
    assert (
        sum(row["count"] for row in counts) == 8000
        and max(row["count"] for row in counts) < 600
    )


def test_table_is_replaced_only_by_complete_table_with_valid_keys(spark, tmp_path):
    name = "spark_catalog.replacement_tests.features"

    def publish(rows, schema="id INT, value INT", num_buckets=2):
        return publish_bucketed(
            literal_table(spark, rows, schema), name, ["id"], str(tmp_path), num_buckets
        )

    original_df = publish([(1, 10)])
    for invalid_rows in ([(1, 1), (1, 2)], [(None, 1)]):
        with pytest.raises(InvalidInput, match="null or repeated key"):
            publish(invalid_rows)
    assert_same_rows(get_published_table(spark, name), [(1, 10)])
    assert_same_rows(publish([(2, 20)]), [(2, 20)])
    assert_same_rows(
        publish([(3, "wider", 1.5)], "id INT, value STRING, more DOUBLE", 3),
        [(3, "wider", 1.5)],
    )
    assert_same_rows(original_df, [(1, 10)])
    tables_df = spark.sql("SHOW TABLES IN replacement_tests").filter("NOT isTemporary")
    assert_same_rows(tables_df.select("tableName"), [("features",)])


def test_publish_does_not_overwrite_table_it_does_not_own(spark, tmp_path):
    spark.range(3).write.saveAsTable(
        "default.their_features", path=str(tmp_path / "theirs")
    )
    try:
        with pytest.raises(InvalidInput, match="someone else's"):
            publish_bucketed(
                spark.range(1),
                "spark_catalog.default.their_features",
                ["id"],
                str(tmp_path),
            )
        assert (
            get_published_table(spark, "spark_catalog.default.their_features") is None
        )
        assert spark.table("default.their_features").count() == 3
    finally:
        spark.sql("DROP TABLE default.their_features")
