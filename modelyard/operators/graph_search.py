"""Breadth-first search from every node of a graph's connected components, with tasks emitting only totals.

Small components are bundled so that one call searches many. A large component is replicated across
several shards (the ``lane`` column), each with its own subset of start nodes. Each lane runs a block of
searches together, level by level, and tracks visited nodes in a matrix of bounded size.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target bundle size in nodes plus edges. Larger components get one lane per multiple of this size.
_SIZE_PER_LANE = 4_000

# Size limit, in bytes, for each of a block's two visited matrices.
_MAX_VISITED_PER_BLOCK = 2**26

_COUNT_COLUMNS = ("dependents", "groups", "farthest")

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _VisitedNodes:
    """Track the visited nodes and their count for each search in a block."""

    def __init__(self, num_searches: int, num_nodes: int):
        self._places = num_nodes
        self._seen = np.zeros(num_searches * num_nodes, bool)
        self.counts = np.zeros(num_searches, np.int64)

    def visit(
        self, search_ids: np.ndarray, node_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Mark each (search, node) pair as visited and return the distinct pairs not seen before."""
        flat_indices = search_ids * self._places + node_ids
        flat_indices = np.sort(flat_indices[~self._seen[flat_indices]])
        self._seen[flat_indices] = True
        search_ids, node_ids = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], self._places
        )
        self.counts += np.bincount(search_ids, minlength=len(self.counts))
        return search_ids, node_ids


def _search_lane(rows: pa.Table) -> pa.Table:
    nodes = rows["node"].combine_chunks()
    dependencies = rows["sources"].combine_chunks()
    group_ids = (
        rows["group"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    targets = pc.index_in(dependencies.flatten(), nodes).to_numpy()
    dependents = dependencies.value_parent_indices().to_numpy()[np.argsort(targets)]
    in_degrees = np.bincount(targets, minlength=len(nodes))
    end_offsets = np.cumsum(in_degrees)

    def search_block(frontier: np.ndarray) -> np.ndarray:
        size = len(frontier)
        visited = _VisitedNodes(size, len(nodes))
        visited_groups = _VisitedNodes(size, len(nodes))
        farthest = np.zeros(size, np.int64)
        (search_ids, frontier), distance = visited.visit(np.arange(size), frontier), 0
        while len(frontier):
            fanout = in_degrees[frontier]
            distance = distance + 1
            neighbors = dependents[
                np.repeat(end_offsets[frontier] - np.cumsum(fanout), fanout)
                + np.arange(fanout.sum())
            ]
            search_ids, frontier = visited.visit(
                np.repeat(search_ids, fanout), neighbors
            )
            visited_groups.visit(search_ids, group_ids[frontier])
            farthest[search_ids] = distance
        return np.stack([visited.counts - 1, visited_groups.counts, farthest])

    start_ids = np.flatnonzero(rows["is_start"].to_numpy())
    blocks = np.array_split(
        start_ids, len(start_ids) * len(nodes) // _MAX_VISITED_PER_BLOCK + 1
    )
    return pa.table(
        [nodes.take(start_ids), *np.hstack(list(map(search_block, blocks)))],
        names=["node", *_COUNT_COLUMNS],
    )


def search_dependents(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each node's ``dependents`` and their distinct ``groups``, and find the distance to the ``farthest``.

    ``nodes`` must have ``node``, ``group``, the connected component (``part``) and that component's
    ``size`` in nodes plus edges. The caller must ensure that each component fits in one task.
    ``edges`` must contain exactly the edges of these components.
    """
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_bundles = (nodes.count() + edges.count()) // _SIZE_PER_LANE + 1
    num_lanes = F.least(F.ceil(F.col("size") / _SIZE_PER_LANE), F.lit(num_partitions))
    is_large = F.col("size") > _SIZE_PER_LANE
    adjacency_lists = edges.groupBy("node").agg(
        F.collect_list("target").alias("sources")
    )
    lane_assignments = nodes.join(adjacency_lists, "node", "left").select(
        "node",
        "group",
        "sources",
        F.when(is_large, F.col("part")).alias("part"),
        F.when(~is_large, F.pmod(F.xxhash64("part"), F.lit(num_bundles))).alias(
            "bundle"
        ),
        F.pmod(F.xxhash64("node"), num_lanes).alias("own_lane"),
        F.explode(F.sequence(F.lit(0), num_lanes - 1)).alias("lane"),
    )
    schema = ", ".join(
        [
            f"node {dict(nodes.dtypes)['node']}",
            *(f"{name} BIGINT" for name in _COUNT_COLUMNS),
        ]
    )
    # Lanes are small in bytes but compute-heavy, so fix the partition count to stop Spark from coalescing them.
    return (
        lane_assignments.withColumn("is_start", F.col("lane") == F.col("own_lane"))
        .repartition(num_partitions, "part", "bundle", "lane")
        .groupBy("part", "bundle", "lane")
        .applyInArrow(_search_lane, schema)
    )
