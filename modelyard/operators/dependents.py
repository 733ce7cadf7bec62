"""Count each node's transitive dependents without materializing the transitive closure.

The graph is decomposed into chains (the ``line`` column). Below the head, each node in a chain depends
directly only on its parent. Chains follow the deepest branch, so a path or cycle is a single chain and
a tree has few chains above any leaf. Anything that reaches a node also reaches its ancestors in the
chain. Pairs are therefore formed only between chains: each is recorded at the deepest node it reaches,
and running totals propagate the counts toward the head.

Where many nodes have multiple dependencies, chains are short and produce many pairs. Those components
use breadth-first search (BFS) instead, which outputs only the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.operators.graph_search import search_dependents
from modelyard.operators.graphs import (
    TooManyWays,
    connected_parts,
    shortest_distances,
    subtree_heights,
    trace_tops,
)
from modelyard.operators.joins import (
    join_many_to_many,
    join_many_to_one,
    with_group_totals,
)
from modelyard.operators.ordered import with_running_totals
from modelyard.operators.sets import union_all
from modelyard.sources.scratch import materialize

# BFS holds all edges of a component in one task. Components with more edges than this use chain decomposition.
MAX_SEARCHED_LINKS = 1_000_000

# Approximate cost, in BFS steps, of one chain pair, which every iteration joins and writes. Only affects performance.
_STEPS_PER_PAIR = 10_000

# Up to this many paths between chains, pairing them is cheaper than computing connected components.
_SMALL_PATH_COUNT = 100_000
_PATHS_PER_EDGE = 4

_CHAIN_POSITION_COLUMNS = ["line", "depth"]


def _assign_chain_positions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's chain (``line``, identified by its head node) and its ``depth`` in that chain."""
    dependencies = edges.groupBy("node").agg(
        F.count("*").alias("sources"), F.min("target").alias("parent")
    )
    tree_edges = materialize(dependencies.filter(F.col("sources") == 1).drop("sources"))
    tallest_child = F.max(F.struct("height", "node"))["node"].alias("node")
    chain_edges = (
        tree_edges.join(subtree_heights(tree_edges), "node")
        .groupBy("parent")
        .agg(tallest_child)
    )
    chain_heads = trace_tops(nodes.join(chain_edges, "node", "left"))
    return materialize(
        nodes.join(chain_heads, "node").select(
            "node", "group", F.col("top").alias("line"), "depth"
        )
    )


def _find_chain_entry_points(
    positions: DataFrame, edges: DataFrame, max_ways: int | None
) -> DataFrame:
    """Return each position where a ``reader`` chain enters a chain (possibly itself), with the ``distance`` from its head."""
    head_edges = edges.join(positions.filter(F.col("depth") == 0), "node", "left_semi")
    targets = positions.select(F.col("node").alias("target"), *_CHAIN_POSITION_COLUMNS)
    hops = materialize(
        join_many_to_one(head_edges, targets, ["target"], "inner").select(
            "node", *_CHAIN_POSITION_COLUMNS
        )
    )
    head_distances = shortest_distances(
        hops.withColumnRenamed("line", "target"), F.col("depth") + 1, max_ways
    )
    indirect = join_many_to_many(
        head_distances.toDF("reader", "node", "distance"), hops, ["node"]
    )
    direct = hops.withColumns({"reader": F.col("node"), "distance": F.lit(0)})
    entry_points = (
        union_all([direct, indirect])
        .groupBy("reader", *_CHAIN_POSITION_COLUMNS)
        .agg((F.min("distance") + 1).alias("distance"))
    )
    return materialize(entry_points)


def _node_contributions(positions: DataFrame, entry_points: DataFrame) -> DataFrame:
    """Return the node counts and distances that incoming chains contribute to each position.

    ``nodes`` is the count and ``far`` is the distance from the entered chain's head to the farthest node.
    Both also apply to all ancestors in the chain, while ``nodes_here`` and ``far_here`` do not.
    """
    depth = F.col("depth")
    is_same_chain = F.col("reader") == F.col("line")
    chain_sizes = positions.groupBy(F.col("line").alias("reader")).agg(
        F.count("*").alias("size")
    )
    depth_window = Window.partitionBy("reader", "line").orderBy(depth.desc())
    segments = join_many_to_one(entry_points, chain_sizes, ["reader"]).withColumns(
        {
            "is_deepest": F.row_number().over(depth_window) == 1,
            "to_top": F.min(F.col("distance") + depth).over(depth_window),
            "next_depth": F.lead(depth).over(depth_window),
        }
    )
    farthest = F.col("to_top") + F.col("size") - 1
    is_shallowest = F.isnull("next_depth")
    propagated = segments.filter(~is_same_chain).select(
        *_CHAIN_POSITION_COLUMNS,
        F.when(F.col("is_deepest"), F.col("size")).alias("nodes"),
        F.when(is_shallowest, farthest).alias("far"),
    )
    # A shallower entry point may give a shorter path, so a distance is only valid up to that point.
    # In a cycle, a node's ancestors are also its dependents.
    segment_depths = F.explode(
        F.sequence(F.coalesce(F.col("next_depth") + 1, F.lit(0)), depth)
    )
    local = segments.filter(is_same_chain | ~is_shallowest).withColumn(
        "depth", segment_depths
    )
    local_farthest = F.when(~is_same_chain, farthest).when(
        depth > 0, F.col("to_top") + depth - 1
    )
    return union_all(
        [
            propagated,
            local.select(
                *_CHAIN_POSITION_COLUMNS,
                F.when(is_same_chain, depth).alias("nodes_here"),
                local_farthest.alias("far_here"),
            ),
        ]
    )


def _group_contributions(positions: DataFrame, entry_points: DataFrame) -> DataFrame:
    """Count each group once in ``groups``, at the deepest position it reaches in each chain."""
    chain_groups = positions.groupBy("line", "group").agg(
        F.max("depth").alias("own_depth"), F.count("*").alias("members")
    )
    deepest_entries = entry_points.groupBy("reader", "line").agg(
        F.max("depth").alias("entry_depth")
    )
    is_same_chain = F.col("reader") == F.col("line")
    incoming = join_many_to_many(
        deepest_entries.filter(~is_same_chain),
        chain_groups.select(F.col("line").alias("reader"), "group"),
        ["reader"],
    )
    cycles = deepest_entries.filter(is_same_chain).select(
        "line", F.col("entry_depth").alias("cycle_depth")
    )
    grouped = union_all(
        [incoming, join_many_to_one(chain_groups, cycles, ["line"])]
    ).groupBy("line", "group")
    max_depths = grouped.agg(
        *(
            F.max(name).alias(name)
            for name in ("entry_depth", "cycle_depth", "own_depth", "members")
        )
    )
    own_depth = F.col("own_depth")
    propagated = max_depths.select(
        "line", F.greatest("entry_depth", "cycle_depth", own_depth - 1).alias("depth")
    )
    # A node in a cycle reaches itself, but its group only counts if another member also reaches it.
    is_self_only = (F.col("members") == 1) & own_depth.between(
        F.coalesce("entry_depth", F.lit(-1)) + 1, F.col("cycle_depth")
    )
    corrections = max_depths.filter(is_self_only).select(
        "line", own_depth.alias("depth"), F.lit(-1).alias("groups_here")
    )
    return union_all([propagated.withColumn("groups", F.lit(1)), corrections])


def _count_along_chains(
    nodes: DataFrame, edges: DataFrame, max_ways: int | None = None
) -> DataFrame:
    positions = _assign_chain_positions(nodes, edges)
    entry_points = _find_chain_entry_points(positions, edges, max_ways)
    depth = F.col("depth")
    base_counts = positions.select(
        "node",
        *_CHAIN_POSITION_COLUMNS,
        F.lit(1).alias("nodes"),
        F.lit(-1).alias("nodes_here"),
        depth.alias("far"),
    )
    count_cols = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("nodes", "nodes_here", "groups", "groups_here")
    )
    contributions = union_all(
        [
            base_counts,
            _node_contributions(positions, entry_points),
            _group_contributions(positions, entry_points),
        ]
    )
    per_position = contributions.groupBy(*_CHAIN_POSITION_COLUMNS).agg(
        *count_cols, *(F.max(name).alias(name) for name in ("node", "far", "far_here"))
    )
    sums = {"nodes_below": F.col("nodes"), "groups_below": F.col("groups")}
    totals = with_running_totals(
        per_position.filter(depth >= 0),
        ["line"],
        [depth.desc()],
        sums,
        {"minus_far": -F.col("far")},
    )
    return totals.select(
        "node",
        (F.col("nodes_below") + F.col("nodes_here")).alias("dependents"),
        (F.col("groups_below") + F.col("groups_here")).alias("groups"),
        (F.greatest(-F.col("minus_far"), "far_here") - depth).alias("farthest"),
    )


def _with_component_strategy(
    nodes: DataFrame, edges: DataFrame, max_searched_links: int
) -> DataFrame:
    """Add each node's component (``part``), its ``size`` in nodes plus edges, and whether to use BFS (``is_searched``)."""
    out_edges = edges.select("node", F.lit(1).alias("sources"))
    in_edges = edges.select(F.col("target").alias("node"), F.lit(1).alias("readers"))
    degrees = (
        union_all([connected_parts(nodes, edges), out_edges, in_edges])
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in ("group", "part")),
            *(F.count(name).alias(name) for name in ("sources", "readers")),
        )
    )
    node_count = F.count("*")
    edge_count = F.sum("sources")
    fan_in_count = F.count_if(F.col("sources") > 1) + 1.0
    leaf_count = F.count_if(F.col("readers") == 0)
    is_bfs_cheaper = (
        node_count.cast("double") * edge_count
        <= _STEPS_PER_PAIR * (fan_in_count + leaf_count) * fan_in_count
    )
    use_bfs = (is_bfs_cheaper & (edge_count <= max_searched_links)).alias("is_searched")
    size = (node_count + edge_count).alias("size")
    return materialize(
        with_group_totals(materialize(degrees), ["part"], size, use_bfs).drop(
            "sources", "readers"
        )
    )


def _count_by_component(
    nodes: DataFrame, edges: DataFrame, max_searched_links: int
) -> DataFrame:
    def get_subgraph(node_subset: DataFrame) -> tuple[DataFrame, DataFrame]:
        return node_subset, materialize(
            join_many_to_one(edges, node_subset.select("node"), ["node"], "left_semi")
        )

    nodes = _with_component_strategy(nodes, edges, max_searched_links)
    bfs_counts = search_dependents(*get_subgraph(nodes.filter("is_searched")))
    chain_nodes = nodes.filter("NOT is_searched")
    if chain_nodes.isEmpty():
        return bfs_counts
    return bfs_counts.unionByName(
        _count_along_chains(*get_subgraph(chain_nodes.select("node", "group")))
    )


def count_dependents(
    nodes: DataFrame,
    edges: DataFrame,
    max_ways: int | None = None,
    max_searched_links: int = MAX_SEARCHED_LINKS,
) -> DataFrame:
    """For each node, count the other nodes that reach it along edges from ``node`` to ``target``.

    ``nodes`` has ``node`` and ``group`` columns. Returns the number of ``dependents``, the number of
    distinct ``groups`` among them, and their maximum shortest-path distance as ``farthest``. Edges
    must be distinct and may form cycles.

    The graph is split into connected components once an iteration would produce more than ``max_ways``
    paths between chains (by default, a few per edge). ``max_searched_links`` limits memory per task.
    Neither affects the result.
    """
    edges = edges.filter(F.col("node") != F.col("target"))
    if max_ways is None:
        max_ways = _SMALL_PATH_COUNT + _PATHS_PER_EDGE * edges.count()
    try:
        return _count_along_chains(nodes, edges, max_ways)
    except TooManyWays:
        return _count_by_component(
            nodes.select("node", "group"), edges, max_searched_links
        )
