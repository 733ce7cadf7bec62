"""Tests for the partitioning and cleanup of intermediate tables."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from modelyard.operators.joins import is_partitioned_by
from modelyard.sources.scratch import (
    materialize,
    materialize_bucketed,
    materialize_stages,
    passing_tables,
)
from tests.support import assert_same_rows


def get_table_directory(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_bucketed_table_preserves_partitioning_and_leaves_no_catalog_entry(spark):
    df = spark.range(50).withColumn("key", F.col("id") % 7)
    tables_before = spark.catalog.listTables()
    bucketed_df = materialize_bucketed(df, "key", 4, "id")
    assert spark.catalog.listTables() == tables_before
    assert is_partitioned_by(bucketed_df, ["key"])
    assert_same_rows(bucketed_df, df)


def test_stages_clean_up_earlier_outputs_but_keep_source(spark):
    source_df = materialize(spark.range(5))
    folders = []
    remaining_by_stage = []

    def add_one(df):
        remaining_by_stage.append([folder for folder in folders if folder.exists()])
        intermediate_df = materialize(df.withColumn("id", F.col("id") + 1))
        folders.extend([get_table_directory(df), get_table_directory(intermediate_df)])
        return intermediate_df

    with passing_tables():
        result_df = materialize_stages(source_df, [add_one] * 3)
        assert_same_rows(result_df, spark.range(3, 8))
        folders.append(get_table_directory(result_df))
    assert remaining_by_stage == [
        [],
        [get_table_directory(source_df)],
        [get_table_directory(source_df)],
    ]
    assert [folder for folder in folders if folder.exists()] == [
        get_table_directory(source_df)
    ]
