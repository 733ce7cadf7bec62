"""Test that sharding produces exact shard sizes and a uniformly random permutation."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.llm.hypergeometric import (
    sample_communication_matrix,
    draw_hypergeometric,
)
from modelyard.llm.sharding import shuffle_into_shards, write_shards
from modelyard.sources.tables import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_document_rows
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    session_settings,
)


def drawn(spark, num_samples, *params):
    return [
        successes
        for (successes,) in spark.range(num_samples)
        .select(draw_hypergeometric(*map(F.lit, params), F.col("id")))
        .collect()
    ]


def compute_shard_matrix(spark, partition_sizes, num_shards):
    matrix_df = sample_communication_matrix(
        literal_table(spark, enumerate(partition_sizes), "partition INT, rows BIGINT"),
        num_shards,
        seed=1,
    )
    return np.diff([boundaries for _, boundaries in sorted(matrix_df.collect())])


def test_draws_follow_hypergeometric_distribution(spark):
    counts = Counter(drawn(spark, 5000, 7, 5, 8))
    pmf = {
        k: math.comb(7, k) * math.comb(5, 8 - k) / math.comb(12, 8) for k in range(3, 8)
    }
    assert {k: count / 5000 for k, count in counts.items()} == pytest.approx(
        pmf, abs=0.02
    )


def test_draws_from_large_population_have_expected_mean_and_stddev(spark):
    draws = drawn(spark, 1000, 10**10, 3 * 10**10, 40_000)
    assert (np.mean(draws), np.std(draws)) == pytest.approx(
        (10_000, math.sqrt(7500)), abs=8
    )


def test_matrix_has_exact_marginals_and_is_unbiased(spark):
    partition_sizes = [10, 0, 31, 1] * 301
    shard_sizes = np.array([3161, 3161, 3160, 3160])
    matrix = compute_shard_matrix(spark, partition_sizes, 4)
    shard_probs = shard_sizes / sum(partition_sizes)
    assert (
        (matrix.sum(axis=1) == partition_sizes).all()
        and (matrix.sum(axis=0) == shard_sizes).all()
        and matrix.min() == 0
    )
    replicates = matrix.reshape(301, 4, 4)
    assert replicates.mean(axis=0) == pytest.approx(
        np.outer(partition_sizes[:4], shard_probs), abs=0.25
    )
    assert replicates.var(axis=0) == pytest.approx(
        np.outer(partition_sizes[:4], shard_probs * (1 - shard_probs)), rel=0.25
    )


def test_matrix_dispersion_matches_uniform_permutation(spark):
    matrix = compute_shard_matrix(spark, [3700] * 101, 37)
    # The chi-squared statistic has 3,600 degrees of freedom, so its standard deviation is 85.
    assert ((matrix - 100) ** 2 / 100).sum() == pytest.approx(3600, abs=260)


def test_high_shard_count_keeps_partitions_separate_and_shuffles_once(spark):
    sharded_df = shuffle_into_shards(spark.range(25_000, numPartitions=120), 10_000)
    sharded_rows = collect_sorted_rows(sharded_df)
    assert [row[:2] for row in sharded_rows] == sorted(
        divmod(i, 10_000)[::-1] for i in range(25_000)
    )
    assert sorted(row[2] for row in sharded_rows) == list(range(25_000))
    assert len(sharded_df.inputFiles()) > 120
    assert "Bucketed: true" in physical_plan(
        sharded_df
    ) and "Bucketed: false" not in physical_plan(sharded_df)


def test_max_records_per_file_does_not_change_assignments(spark):
    docs = spark.range(100, numPartitions=2)
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "7"}):
        rows_with_limit = collect_sorted_rows(shuffle_into_shards(docs, 3))
    assert_same_rows(shuffle_into_shards(docs, 3), rows_with_limit)


def test_single_shard_contains_all_rows(spark):
    assert [
        row[:2] for row in collect_sorted_rows(shuffle_into_shards(spark.range(9), 1))
    ] == [(0, slot) for slot in range(9)]


@pytest.mark.parametrize(
    "rows, shards",
    [(EDGE_CASE_ROWS + [(1, "hot")] * 50, 7), (EDGE_CASE_ROWS[:3], 5)],
    ids=["odd", "few"],
)
def test_assigns_unique_slot_to_every_row(spark, as_if_large, rows, shards):
    sharded_rows = collect_sorted_rows(
        shuffle_into_shards(
            documents(spark, rows).withColumn("slot", F.lit("old")), shards
        )
    )
    assert [row[:2] for row in sharded_rows] == sorted(
        divmod(i, shards)[::-1] for i in range(len(rows))
    )
    assert_same_rows([row[2:] for row in sharded_rows], to_document_rows(rows))


def test_assignments_are_reproducible_and_uncorrelated_with_input_order(
    spark, tmp_path
):
    docs = spark.range(6000, numPartitions=3).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )
    write_shards(shuffle_into_shards(docs, 4, seed=1), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "shard", "slot"
    )
    assert_same_rows(
        shuffle_into_shards(docs, 4, seed=1).select(*written_df.columns), written_df
    )

    assignments, reseeded = (
        np.array(collect_sorted_rows(df.select(*written_df.columns)))
        for df in (written_df, shuffle_into_shards(docs, 4))
    )
    assert (assignments[:, 1] == reseeded[:, 1]).mean() == pytest.approx(0.25, abs=0.03)
    cell_counts = np.bincount(
        (assignments[:, 0] // 1000 * 4 + assignments[:, 1]) * 5
        + assignments[:, 2] // 300,
        minlength=120,
    )
    # Chi-squared with 95 degrees of freedom: a stratified assignment would score too low, a biased one too high.
    assert 55 < ((cell_counts - 50) ** 2 / 50).sum() < 150


def test_exact_duplicates_are_distributed_across_all_shards(spark):
    rows = [(None, None) if i % 3 == 0 else (i, "text") for i in range(1800)]
    duplicate_counts_df = (
        shuffle_into_shards(documents(spark, rows), 6)
        .filter("doc_id IS NULL")
        .groupBy("shard")
        .count()
    )
    # The expected count is 100 duplicates per shard, with a standard deviation of 7.5.
    assert [70 < count < 130 for _, count in duplicate_counts_df.collect()] == [
        True
    ] * 6
