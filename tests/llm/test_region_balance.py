"""Test that a skewed region is split to avoid a straggler, even if it fits in a single task."""

from __future__ import annotations

from modelyard.llm.metric_join import MetricJoin
from tests.support import assert_same_rows, session_settings


def test_large_regions_returns_only_skewed_regions(spark):
    members_df = spark.range(3000).selectExpr(
        "if(id < 1000, -1, id div 4) AS region", "100 AS size"
    )
    assert MetricJoin.balanced(members_df, 90).large_regions(members_df).isEmpty()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        join = MetricJoin.balanced(members_df, 90)
    assert_same_rows(
        join.large_regions(members_df).select("region", "count"), [(-1, 1000)]
    )
