"""Connected components and dependent counts in graphs whose nodes have multiple upstream dependencies."""

from __future__ import annotations

import random

import pytest

from modelyard.operators.dependents import count_dependents
from modelyard.sources.tables import literal_table
from tests.support import assert_same_rows, watching_writes


def shortest_distances_from(start, adjacency):
    """Return the shortest distance from `start` to every other reachable node, using breadth-first search."""
    distances, frontier, distance = {}, {start}, 0
    while (
        frontier := {neighbour for node in frontier for neighbour in adjacency[node]}
        - distances.keys()
        - {start}
    ):
        distance += 1
        distances |= dict.fromkeys(frontier, distance)
    return distances


def build_adjacency(nodes, edges):
    adjacency = {node: set() for node in nodes}
    for node, neighbour in edges:
        adjacency[node].add(neighbour)
    return adjacency


def test_ladder_graph_dependents_are_counted_without_materializing_pairs(spark):
    num_nodes, row_counts = 20_000, []
    nodes = spark.range(num_nodes, numPartitions=2).selectExpr(
        "id AS node", "id DIV 2 AS group"
    )
    edges = nodes.selectExpr(
        "node", "explode(array(node - 1, node - 2)) AS target"
    ).filter("target >= 0")
    with watching_writes(lambda df: row_counts.append(df.count())):
        result = count_dependents(nodes, edges)
    max_depths = [(num_nodes - node) // 2 for node in range(num_nodes)]
    assert_same_rows(
        result,
        [
            (node, num_nodes - 1 - node, depth, depth)
            for node, depth in enumerate(max_depths)
        ],
    )
    assert max(row_counts) <= 8 * num_nodes


def test_large_random_graph_dependents_match_bfs(spark):
    rng = random.Random(6)
    groups = {f"view_{i}": rng.choice([None, *range(300)]) for i in range(1800)}
    names = list(groups)
    edges = {
        (name, names[rng.randrange(min(i + 9, 1800))])
        for i, name in enumerate(names)
        for _ in range(3)
    }
    reverse_adjacency = build_adjacency(names, map(reversed, edges))
    dependent_distances = {
        name: shortest_distances_from(name, reverse_adjacency) for name in names
    }
    result = count_dependents(
        literal_table(spark, groups.items(), "node STRING, group INT"),
        literal_table(spark, edges, "node STRING, target STRING"),
        max_ways=0,
    )
    expected = [
        (
            name,
            len(distances),
            len(set(map(groups.get, distances))),
            max(distances.values(), default=0),
        )
        for name, distances in dependent_distances.items()
    ]
    assert_same_rows(result, expected)


def test_graphs_without_edges_or_nodes(spark):
    nodes = spark.range(3).selectExpr("id AS node", "id AS group")
    empty_edges = nodes.selectExpr("node", "node AS target").limit(0)
    assert_same_rows(
        count_dependents(nodes, empty_edges), [(node, 0, 0, 0) for node in range(3)]
    )
    assert count_dependents(nodes.limit(0), empty_edges).collect() == []
