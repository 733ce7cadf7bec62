"""Check that approximate results stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from modelyard.expected_sql import expected_sql
from modelyard.plans.jobs.health import approx_job_duration_quantiles
from modelyard.plans.tracking.metric_curves import (
    active_runs,
    approx_active_runs,
    approx_metric_quantiles,
    metric_quantiles,
)
from modelyard.plans.training.feature_tables import (
    approx_feature_profile,
    find_hot_lookup_keys,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_duckdb


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact_rows(data_dir, job, statement):
    return collect_sorted_rows(run_duckdb(data_dir, expected_sql(job, statement)))


def check_quantiles(estimates, exact, probabilities, relative_error):
    """Assert that the rank of each approximate quantile is within the error bound.

    Rows of ``estimates`` hold the group keys, a count and one quantile per probability.
    Rows of ``exact`` hold the same keys and the sorted values.
    """
    for estimate, (*keys, values) in zip(
        collect_sorted_rows(estimates), exact, strict=True
    ):
        assert estimate[: -len(probabilities)] == (*keys, len(values))
        for probability, quantile in zip(
            probabilities, estimate[-len(probabilities) :]
        ):
            assert quantile in values
            assert bisect_left(values, quantile) <= (
                probability + relative_error
            ) * len(values)
            assert bisect_right(values, quantile) >= (
                probability - relative_error
            ) * len(values)


def test_metric_quantiles(spark, data_dir):
    exact = exact_rows(data_dir, approx_metric_quantiles, "sorted_metric_values")
    check_quantiles(
        approx_metric_quantiles(spark, data_dir), exact, (0.05, 0.5, 0.95), 0.01
    )


def test_job_duration_quantiles(spark, data_dir):
    exact = exact_rows(data_dir, approx_job_duration_quantiles, "sorted_job_durations")
    check_quantiles(
        approx_job_duration_quantiles(spark, data_dir), exact, (0.5, 0.9, 0.99), 0.002
    )


@pytest.mark.parametrize(
    "job, statement, slack",
    [
        (approx_active_runs, "exact_active_runs", 2),
        (approx_feature_profile, "exact_feature_profile", 1),
    ],
)
def test_distinct_counts(spark, data_dir, job, statement, slack):
    estimates = collect_sorted_rows(job(spark, data_dir))
    exact = exact_rows(data_dir, job, statement)
    assert [row[:-1] for row in estimates] == [row[:-1] for row in exact]
    for (*_, approx_count), (*_, exact_count) in zip(estimates, exact):
        assert abs(approx_count - exact_count) <= (
            max(slack, 0.05 * exact_count) if exact_count else 0
        )


@pytest.fixture
def many_points(spark):
    """Generate enough metric points to force sketch compression and merging."""
    return spark.range(0, 400_000, numPartitions=16).select(
        (F.col("id") % 150_000).cast("string").alias("run_id"),
        F.lit("loss").alias("key"),
        (F.col("id") * 7919 % 400_000).cast("double").alias("value"),
        (F.col("id") * 1000).alias("timestamp"),
    )


def test_merged_sketches_stay_accurate(many_points):
    total_row = active_runs(many_points).filter("grain = 'all'").first()
    assert total_row.active_runs == pytest.approx(150_000, rel=0.03)
    (estimate,) = metric_quantiles(
        many_points, many_points.withColumn("experiment_id", F.lit("1"))
    ).collect()
    assert (estimate.p05, estimate.p50, estimate.p95) == pytest.approx(
        (20_000, 200_000, 380_000), abs=400
    )


def test_detects_hot_key_at_exact_threshold_among_rare_keys(spark):
    key = (
        F.when(F.col("id") < 500, -1)
        .when(F.col("id") % 200 == 7, -2)
        .otherwise(F.col("id"))
    )
    spine_df = spark.range(0, 100_000, numPartitions=9).select(key.alias("id"))
    assert_same_rows(
        find_hot_lookup_keys(spine_df, spark.range(5), "id", 0.005), [(-1, 500, False)]
    )
