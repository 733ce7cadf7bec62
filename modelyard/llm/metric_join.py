"""An exact similarity self-join in the Jaccard metric space, using recursive Voronoi partitioning.

The members table has one row per ``region`` and ``set_id``, with the set's ``size``, its ``shingles``
as packed 64-bit hashes, and the number of ``copies`` it represents. Each set has exactly one ``home``
region, where every possible match is present as a ``candidate``. A region too large for one task is
split by pivots: each home set is assigned to its nearest pivot, and each candidate is replicated into
the windows required by the triangle inequality. Tasks continue the recursion in memory.

A region that pivots cannot split is a dense cluster of near-duplicates. The sets in its ``core``, within
half the radius of the pivot, all match each other, so they are counted without comparison. Only the other
sets are compared with the cluster, in tiles of bounded size. Matching pairs are never enumerated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.batches import to_raw_bytes, distribute_library
from modelyard.llm.hashing import mix64
from modelyard.llm.voronoi import (
    NUM_PIVOTS,
    DISTANCE_TOLERANCE,
    MAX_CANDIDATE_FRACTION,
    join_region,
    pivot_distances,
    windows,
)
from modelyard.operators.joins import join_many_to_one, with_group_totals
from modelyard.operators.sets import union_all
from modelyard.sources.scratch import materialize

# A set's load is its shingle count plus a fixed overhead, so a task's load also bounds its number of sets.
TARGET_TASK_LOAD = 3_000_000
_PER_SET_OVERHEAD = 256

# Split a region once it exceeds this multiple of the average task load, unless it is too small to benefit.
_TASK_SHARES = 8
_SMALL_LOAD_THRESHOLD = 50_000

_MEMBER_COLUMNS = ("region", "set_id", "copies", "size", "shingles", "home")


def unpack_sets(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Unpack a ``shingles`` column into one array of hashes per row."""
    content, offsets = to_raw_bytes(
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    return np.split(content.view(np.uint64), offsets[1:-1] // 8)


def _estimate_load() -> Column:
    return F.col("size") + _PER_SET_OVERHEAD


@dataclass(frozen=True)
class MetricJoin:
    """Links sets that are at least ``percent`` similar, holding about ``task_load`` in memory per task."""

    percent: int
    task_load: int = TARGET_TASK_LOAD

    @classmethod
    def balanced(
        cls, members: DataFrame, percent: int, task_load: int = TARGET_TASK_LOAD
    ) -> MetricJoin:
        """Create a join that also splits regions that would fit in one task but make it a straggler."""
        n_partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        total_load = members.agg(F.zeroifnull(F.sum(_estimate_load()))).first()[0]
        return cls(
            percent,
            min(
                task_load,
                max(_SMALL_LOAD_THRESHOLD, _TASK_SHARES * total_load // n_partitions),
            ),
        )

    def large_regions(self, members: DataFrame) -> DataFrame:
        """Return the ``load`` and member ``count`` of each ``region`` that is too large for one task."""
        region_stats = members.groupBy("region").agg(
            F.sum(_estimate_load()).alias("load"), F.count("*").alias("count")
        )
        return materialize(region_stats.filter(F.col("load") > self.task_load))

    @staticmethod
    def with_load(members: DataFrame, large_regions: DataFrame) -> DataFrame:
        """Add the ``load`` of each member's region, or null if the region is not in ``large_regions``."""
        return join_many_to_one(
            members,
            large_regions.drop("count"),
            ["region"],
            key_counts=large_regions.drop("load"),
        )

    def _assign(self, rows: pa.Table) -> pa.Table:
        pivots = rows.filter(rows["is_pivot"]).sort_by("set_id")
        members = rows.filter(~rows["is_pivot"].to_numpy())
        if not len(members):
            return members.select([*_MEMBER_COLUMNS, "load"]).append_column(
                "core", members["home"]
            )
        radius = 1 - self.percent / 100
        distances = pivot_distances(
            unpack_sets(members["shingles"]), unpack_sets(pivots["shingles"])
        )
        pivot_indices, member_indices = np.nonzero(windows(distances, radius))
        assigned = members.take(member_indices)
        updated_columns = {
            "region": mix64(mix64(assigned["region"].to_numpy()), pivot_indices).view(
                np.int64
            ),
            "home": assigned["home"].to_numpy()
            & (distances.argmin(axis=0)[member_indices] == pivot_indices),
            "core": distances[pivot_indices, member_indices]
            <= radius / 2 - DISTANCE_TOLERANCE,
        }
        return pa.table(
            {name: assigned[name] for name in (*_MEMBER_COLUMNS, "load")}
            | updated_columns
        )

    def _divide(self, members: DataFrame) -> DataFrame:
        """Split each region into its pivots' Voronoi cells, recording the region's load as ``parent_load``."""
        # A member may be replicated into every window, so slices are sized to allow for that growth.
        n_slices = F.ceil(F.col("load") * NUM_PIVOTS / self.task_load)
        member_hash = F.xxhash64("region", "set_id")
        ranked = members.filter("home").withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("region").orderBy(member_hash)),
        )
        # A constant rank limit lets Spark prune each region before the shuffle.
        pivots = ranked.filter(
            (F.col("rank") <= NUM_PIVOTS)
            & (F.col("rank") <= F.ceil(2 * F.col("load") / self.task_load))
        )
        slice_ids = F.explode(F.sequence(F.lit(0), n_slices - 1))
        rows = members.select(
            *_MEMBER_COLUMNS,
            "load",
            F.pmod(member_hash, n_slices).alias("slice"),
            F.lit(False).alias("is_pivot"),
        )
        rows = rows.union(
            pivots.select(*_MEMBER_COLUMNS, "load", slice_ids, F.lit(True))
        )
        output_schema = members.select(
            *_MEMBER_COLUMNS, "load", F.col("home").alias("core")
        ).schema
        return (
            rows.groupBy("region", "slice")
            .applyInArrow(lambda group: self._assign(group), output_schema)
            .withColumnRenamed("load", "parent_load")
        )

    def _tiles(self, dense_members: DataFrame) -> DataFrame:
        """Split dense regions into tiles that cover each home-candidate pair once, excluding core-to-core pairs."""
        is_home = F.col("home")
        target_core_flag = F.explode(
            F.when(F.col("core"), F.lit([False])).otherwise(F.lit([False, True]))
        )
        home_members = dense_members.filter(is_home).withColumn(
            "meets_core", F.col("core")
        )
        candidates = dense_members.withColumns(
            {"home": F.lit(False), "meets_core": target_core_flag}
        )
        join_sides = home_members.unionByName(candidates).withColumn(
            "region", F.xxhash64("region", "meets_core")
        )

        def count_blocks(side_filter: Column) -> Column:
            return F.ceil(
                2 * F.sum(F.when(side_filter, _estimate_load())) / self.task_load
            )

        grid = with_group_totals(
            join_sides,
            ["region"],
            count_blocks(is_home).alias("rows"),
            count_blocks(~is_home).alias("columns"),
        )
        block_id = F.pmod(
            F.xxhash64("set_id"),
            F.when(is_home, F.col("rows")).otherwise(F.col("columns")),
        )
        other_block_ids = F.sequence(
            F.lit(0), F.when(is_home, F.col("columns")).otherwise(F.col("rows")) - 1
        )
        tile_id = F.when(is_home, F.xxhash64("region", block_id, "other")).otherwise(
            F.xxhash64("region", "other", block_id)
        )
        return grid.withColumn("other", F.explode(other_block_ids)).withColumns(
            {"region": tile_id, "candidate": ~is_home}
        )

    @staticmethod
    def _core_links(dense_members: DataFrame) -> DataFrame:
        core = dense_members.filter("core").select("region", "set_id", "copies", "home")
        with_totals = with_group_totals(
            core,
            ["region"],
            F.min("set_id").alias("anchor"),
            F.sum("copies").alias("linked"),
        )
        return with_totals.filter("home").select("set_id", "anchor", "linked")

    def _join_in_memory(self, members: pa.Table) -> pa.Table:
        ids = members["set_id"].to_numpy()
        copies = members["copies"].to_numpy()
        home_indices, candidate_indices = (
            np.flatnonzero(members[role].to_numpy()) for role in ("home", "candidate")
        )
        anchors, link_counts = join_region(
            unpack_sets(members["shingles"]),
            copies,
            home_indices,
            candidate_indices,
            self.percent,
        )
        is_linked = (link_counts > 0) | (ids[anchors] != ids)
        return pa.table(
            {
                "set_id": ids[is_linked],
                "anchor": ids[anchors[is_linked]],
                "linked": link_counts[is_linked],
            }
        )

    def links(self, members: DataFrame, large_regions: DataFrame) -> DataFrame:
        """Self-join within the disjoint regions of ``members``, given their precomputed ``large_regions``.

        Returns rows with a ``set_id``, an ``anchor`` it is connected to, and a ``linked`` count.
        The anchor edges form the same connected components as the full set of links. A set's counts
        sum to the total copies of all sets it links to, including itself.
        """
        distribute_library(members.sparkSession)
        members = members.withColumns(
            {
                "home": F.lit(True),
                "core": F.lit(False),
                "parent_load": F.lit(float("inf")),
            }
        )
        small_dfs, dense_dfs = [], []
        while not large_regions.isEmpty():
            members_with_load = self.with_load(members, large_regions)
            has_shrunk = F.col("load") <= MAX_CANDIDATE_FRACTION * F.col("parent_load")
            small_dfs.append(members_with_load.filter(F.col("load").isNull()))
            dense_dfs.append(
                members_with_load.filter(~has_shrunk).select(*_MEMBER_COLUMNS, "core")
            )
            members = members_with_load.filter(has_shrunk)
            if members.isEmpty():
                break
            members = materialize(self._divide(members))
            large_regions = self.large_regions(members)

        region_dfs = [
            df.withColumn("candidate", F.lit(True)) for df in (*small_dfs, members)
        ]
        core_link_dfs = []
        if dense_dfs:
            dense_members = materialize(union_all(dense_dfs))
            region_dfs.append(self._tiles(dense_members))
            core_link_dfs.append(self._core_links(dense_members))
        by_region = union_all(
            df.select(*_MEMBER_COLUMNS, "candidate") for df in region_dfs
        ).groupBy("region")
        region_links = by_region.applyInArrow(
            lambda group: self._join_in_memory(group),
            "set_id bigint, anchor bigint, linked bigint",
        )
        return union_all([region_links, *core_link_dfs])
