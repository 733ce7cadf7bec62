"""Join, ordering and graph traversal operators, checked against brute-force results on skewed data."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.operators import joins, ordered
from modelyard.operators.dependents import count_dependents
from modelyard.operators.groups import summarize_distinct
from modelyard.operators.partitions import ROWS_PER_TASK_SETTING
from modelyard.sources.tables import literal_table
from tests.support import (
    assert_same_rows,
    physical_plan,
    session_settings,
    watching_writes,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 600 rows, of which about a third share one hot key and a sixth have a null key."""
    rng = random.Random(5)
    rows = [
        (
            row_id,
            rng.choice([7, 7, None, *rng.sample(range(40), 3)]),
            rng.randint(-9, 9),
        )
        for row_id in range(600)
    ]
    return literal_table(spark, rows, "id INT, key INT, amount INT")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_many_to_one_join_matches_native_join(spark, skewed, either_size, how):
    lookup_df = literal_table(
        spark,
        [(key, f"name {key}") for key in (None, *range(0, 40, 7))],
        "key INT, name STRING",
    )
    assert_same_rows(
        joins.join_many_to_one(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, ["key"], how),
    )


def test_join_is_correct_when_hot_keys_exceed_limit(
    spark, skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    lookup_df = spark.range(40).select(
        F.col("id").alias("key"), F.lit("known").alias("name")
    )
    assert_same_rows(
        joins.join_many_to_one(skewed, lookup_df, ["key"]),
        skewed.join(lookup_df, ["key"], "left"),
    )


def test_many_to_many_join_matches_native_join(skewed, either_size):
    right_df = skewed.filter("id < 90").select("key", F.col("id").alias("other_id"))
    assert_same_rows(
        joins.join_many_to_many(skewed, right_df, ["key"]),
        skewed.join(right_df, ["key"]),
    )


@pytest.mark.parametrize("key", [1, None])
@pytest.mark.parametrize(
    "partitions, content", [(32, "0"), (1, "id")], ids=["exact_copies", "one_partition"]
)
def test_hot_key_rows_are_distributed_across_tasks(
    spark, as_if_large, key, partitions, content
):
    hot_key = F.when(F.col("id") >= 0, F.lit(key)).otherwise(F.col("id")).alias("id")
    df = spark.range(0, 3200, numPartitions=partitions).select(
        hot_key, F.expr(content).alias("content")
    )
    joined = joins.join_many_to_one(df, spark.range(9), ["id"])
    rows_per_task = Counter(
        row[0] for row in joined.select(F.spark_partition_id()).collect()
    )
    assert rows_per_task.total() == 3200
    assert max(rows_per_task.values()) < 1000


def test_salted_join_is_deterministic_after_shuffle_output_loss(
    spark, skewed, as_if_large
):
    lookup_df = spark.range(40).select(
        F.col("id").alias("key"), F.lit("known").alias("name")
    )
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    joined = joins.join_many_to_one(skewed.repartition(6, "id"), lookup_df, ["key"])
    existing_shuffle_ids = set(tracker.shuffleStatuses().keys().mkString(" ").split())
    expected = joined.collect()

    # Unregistering the first map output of each shuffle makes Spark recompute only those tasks.
    join_shuffle_ids = (
        set(tracker.shuffleStatuses().keys().mkString(" ").split())
        - existing_shuffle_ids
    )
    for shuffle_id in join_shuffle_ids:
        tracker.unregisterMapOutput(
            int(shuffle_id), 0, spark_env.blockManager().shuffleServerId()
        )
    assert join_shuffle_ids
    assert_same_rows(joined.collect(), expected)


def test_salt_bucket_limit_depends_on_shuffle_partitions(spark):
    key_counts = literal_table(
        spark,
        [(1, 3 * 10**11), (2, 10**11), (3, 10**6), (4, 10)],
        "key INT, count BIGINT",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert_same_rows(
            joins.find_hot_keys(key_counts), [(1, 6000), (2, 2000), (3, 1)]
        )


def test_broadcasts_only_within_size_threshold(spark):
    left_df = spark.range(50_000)
    right_df = spark.range(10_000)
    assert "BroadcastHashJoin" in physical_plan(
        joins.join_many_to_one(left_df, right_df, ["id"])
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in physical_plan(
            joins.join_many_to_one(left_df, right_df, ["id"])
        )


def test_group_totals_match_window_aggregation(skewed, either_size):
    df = skewed.dropna().select("key", "id", "amount")
    expected = df.withColumn("total", F.sum("amount").over(Window.partitionBy("key")))
    assert_same_rows(
        joins.with_group_totals(df, ["key"], F.sum("amount").alias("total")), expected
    )


@pytest.mark.parametrize(
    "rows_per_slice", ["1", "12", "1000"], ids=["all_hot", "some_hot", "none_hot"]
)
def test_summarize_distinct_is_correct_with_and_without_hot_keys(
    spark, skewed, rows_per_slice
):
    edge_case_amount = F.when(F.col("amount") > 5, math.nan).when(
        F.col("amount") > -5, F.col("amount")
    )
    df = skewed.dropna().select("key", edge_case_amount.alias("amount"))
    expected = df.distinct().withColumn(
        "lowest", F.min("amount").over(Window.partitionBy("key"))
    )
    with session_settings(spark, {joins.ROWS_PER_SALT_BUCKET_SETTING: rows_per_slice}):
        assert_same_rows(
            summarize_distinct(df, ["key"], lambda x: x, lowest=F.min("amount")),
            expected,
        )


@pytest.mark.parametrize(
    "key",
    ["id % 10000", "0", "greatest(id % 10000, 5000)"],
    ids=["ordinary", "hot", "mixed"],
)
def test_summarize_distinct_bounds_rows_per_task(spark, key):
    df = spark.range(60_000).selectExpr(
        f"{key} AS key", "if(id = 0, -0D, double(id % 30000)) AS amount"
    )
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "2000"}):
        distinct_df = summarize_distinct(df, ["key"], lambda x: x)
        partition_sizes = [
            size
            for _, size in distinct_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) <= 2000


def test_running_sum_and_min_match_window_aggregation(skewed, either_size):
    df, order = skewed.dropna(), [F.desc("id")]
    window = Window.partitionBy("key").orderBy(*order)
    sparse = F.when(F.col("id") % 50 == 0, F.col("amount"))
    assert_same_rows(
        ordered.with_running_sum(df, ["key"], order, sparse, "x"),
        df.withColumn("x", F.sum(sparse).over(window)),
    )
    assert_same_rows(
        ordered.with_running_min(df, ["key"], order, sparse, "x"),
        df.withColumn("x", F.min(sparse).over(window)),
    )


def test_only_hot_groups_are_range_partitioned(spark, skewed):
    df, written_dfs = skewed.dropna(), []
    with session_settings(
        spark, {joins.ROWS_PER_SALT_BUCKET_SETTING: "50"}
    ), watching_writes(written_dfs.append):
        numbered = ordered.with_group_ordinal(df, ["key"], ["id"], "x")
    assert_same_rows(
        numbered,
        df.withColumn(
            "x", F.row_number().over(Window.partitionBy("key").orderBy("id"))
        ),
    )
    (partitioned_df,) = (
        written_df
        for written_df in written_dfs
        if "rangepartitioning" in physical_plan(written_df)
    )
    assert_same_rows(partitioned_df.select("key").distinct(), [(7,)])


def test_ordinals_have_no_gaps(skewed, either_size):
    sorted_rows = sorted(skewed.collect(), key=lambda row: (row.amount, row.id))
    expected = [(*row, ordinal) for ordinal, row in enumerate(sorted_rows, start=100)]
    assert_same_rows(
        ordered.with_ordinal(skewed, ["amount", "id"], "ordinal", start=100), expected
    )
    assert ordered.with_ordinal(skewed.limit(0), ["id"], "ordinal").isEmpty()


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_rows_per_group_above_and_below_window_group_limit_threshold(
    spark, skewed, threshold
):
    df = skewed.dropna()
    order = [F.desc("amount"), "id"]
    expected = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        assert_same_rows(
            ordered.top_rows_per_group(df, ["key"], order, 4, "place"),
            expected.filter("place <= 4"),
        )


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_rows_above_and_below_window_group_limit_threshold(
    spark, skewed, threshold
):
    expected_rows = sorted(skewed.collect(), key=lambda row: (-row.amount, row.id))[:40]
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}
    ):
        result = ordered.top_rows(skewed, [F.desc("amount"), "id"], 40, "place")
    assert result.dtypes[-1] == ("place", "int")
    assert_same_rows(
        result, [(*row, rank) for rank, row in enumerate(expected_rows, start=1)]
    )


def test_top_rows_rejects_count_below_one(skewed):
    with pytest.raises(InvalidInput):
        ordered.top_rows(skewed, ["id"], 0, "place")


def make_mixed_topology_graph() -> dict[int, list[int]]:
    """Build an adjacency list combining a chain with shortcut edges, a ladder, a hub, and a cycle with dependents."""
    rng = random.Random(3)
    chain = {
        node: [node - 1, *rng.sample(range(node - 1), node % 9 == 0)]
        for node in range(1, 45)
    }
    ladder = {node: [node - 1, node - 2] for node in range(45, 52)}
    hub = {node: [3] for node in range(52, 80)}
    return {
        0: [],
        **chain,
        **ladder,
        **hub,
        80: [81, 5],
        81: [82],
        82: [80],
        83: [0, 82],
        84: [84],
        85: [],
    }


def breadth_first_distances(adjacency):
    for start in adjacency:
        visited, frontier, distance = {start}, {start}, 0
        while (
            frontier := {target for node in frontier for target in adjacency[node]}
            - visited
        ):
            visited, distance = visited | frontier, distance + 1
            yield from ((start, target, distance) for target in frontier)


def make_edges(spark, adjacency):
    return literal_table(
        spark,
        [(node, target) for node in adjacency for target in adjacency[node]],
        "node INT, target INT",
    )


@pytest.mark.parametrize(
    "bounds",
    [{}, {"max_ways": 0, "max_searched_links": 15}],
    ids=["lines", "partly_searched"],
)
def test_dependents_match_bfs(spark, bounds):
    rng = random.Random(8)
    adjacency = make_mixed_topology_graph()
    # Add many small subgraphs: chains with branches, shortcut edges and back edges.
    for first_node in range(100, 1300, 12):
        for node in range(first_node, first_node + 12):
            random_targets = rng.sample(
                range(first_node, first_node + 12), rng.choice([0, 0, 0, 0, 1, 2])
            )
            adjacency[node] = {
                *random_targets,
                *[node - 1] * (node > first_node and rng.random() < 0.85),
            }
    groups = {node: rng.randrange(9) for node in adjacency}
    dependent_distances = {node: {} for node in adjacency}
    for node, target, distance in breadth_first_distances(adjacency):
        dependent_distances[target][node] = distance
    nodes = literal_table(spark, groups.items(), "node INT, group INT")
    assert_same_rows(
        count_dependents(nodes, make_edges(spark, adjacency), **bounds),
        [
            (
                node,
                len(distances),
                len(set(map(groups.get, distances))),
                max(distances.values(), default=0),
            )
            for node, distances in dependent_distances.items()
        ],
    )


def test_long_chain_dependents_are_counted_without_materializing_pairs(spark):
    nodes = spark.range(5000, numPartitions=2).selectExpr(
        "id AS node", "id DIV 2 AS group"
    )
    row_counts = []
    with watching_writes(lambda df: row_counts.append(df.count())):
        result = count_dependents(
            nodes, nodes.filter("node > 0").selectExpr("node", "node - 1 AS target")
        )
    assert_same_rows(
        result,
        [(node, 4999 - node, (5000 - node) // 2, 4999 - node) for node in range(5000)],
    )
    assert max(row_counts) <= 5000


def test_long_cycle_dependents_are_counted_without_materializing_pairs(spark):
    nodes = spark.range(300, numPartitions=2).selectExpr("id AS node", "id AS group")
    row_counts = []
    with watching_writes(lambda df: row_counts.append(df.count())):
        result = count_dependents(
            nodes, nodes.selectExpr("node", "(node + 7) % 300 AS target")
        )
    assert_same_rows(result, [(node, 299, 299, 299) for node in range(300)])
    assert max(row_counts) <= 300
