"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.batches import distribute_library
from modelyard.llm.hashing import mix64
from modelyard.operators.joins import join_many_to_one
from modelyard.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def _contract_edges(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Label each node with the node that has the lowest random ``priority`` in its local component."""
    nodes, node_indices = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    priorities = mix64(nodes, seed).view(np.int64)
    order = np.argsort(priorities)
    endpoints = np.argsort(order)[node_indices].reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    roots = order[parents]
    return pa.record_batch(
        {"node": nodes[order], "label": nodes[roots], "priority": priorities[roots]}
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Map each ``node`` to a representative node of its ``component``.

    ``edges`` must have two non-null ``bigint`` columns. Each task contracts a bounded chunk of the
    edges in memory. Where tasks label a node differently, the conflicting labels form a graph that
    is smaller by a constant factor and is solved recursively. Edges are never grouped by node, so
    even a hub with a third of all edges causes no skew.
    """
    distribute_library(edges.sparkSession)

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _contract_edges(pa.Table.from_batches(buffer), seed)
                buffer = []
        if buffer:
            yield _contract_edges(pa.Table.from_batches(buffer), seed)

    edges = materialize(edges.toDF("one", "other"))
    coalesced_edges = edges.coalesce(max(math.ceil(edges.count() / links_per_task), 1))
    local_labels = materialize(
        coalesced_edges.mapInArrow(
            contract_partition, "node bigint, label bigint, priority bigint"
        )
    )
    label_aggs = [
        F.min_by("label", "priority").alias("component"),
        (F.min("label") != F.max("label")).alias("disputed"),
    ]
    node_labels = materialize(local_labels.groupBy("node").agg(*label_aggs))
    components = node_labels.drop("disputed")
    if node_labels.filter("disputed").isEmpty():
        return components

    label_edges = join_many_to_one(local_labels, components, ["node"]).select(
        F.col("component").alias("one"), "label"
    )
    component_edges = join_many_to_one(
        label_edges, components.toDF("label", "other"), ["label"]
    ).select("one", "other")
    merged = connected_components(
        component_edges.filter("one != other").distinct(), links_per_task, seed + 1
    )
    relabelled = join_many_to_one(
        components, merged.toDF("component", "merged"), ["component"]
    )
    return relabelled.select(
        "node", F.coalesce("merged", "component").alias("component")
    )
