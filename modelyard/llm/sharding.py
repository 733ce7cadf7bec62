"""Uniform shuffle into shards of exact sizes, using a hypergeometric communication matrix.

In a uniformly random permutation, the row counts sent from each input partition to each shard
follow a multivariate hypergeometric distribution (Gustedt, "Randomized permutations in a coarse
grained parallel environment", 2003). The matrix of those counts is therefore sampled first, from the
partition sizes alone. Each partition is permuted locally and split according to its matrix row, the
rows are exchanged once, and each shard is permuted again. Rows are processed only by Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.llm.hypergeometric import sample_communication_matrix, bisection_steps
from modelyard.sources.scratch import materialize_bucketed

# Bounds the broadcast table of lane offsets, which has fewer than 2 * MAX_SHARDS rows.
MAX_SHARDS = 2**20

# Shards are permuted in sub-partitions (lanes) so no task holds a whole shard. Several lanes per task balance the load.
_LANES_PER_TASK = 8

# Partitions are hashed to buckets, so several buckets per task reduce skew.
_BUCKETS_PER_TASK = 4


def _permute_locally(docs: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """Return each packed ``row`` with a unique ``serial``, its ``partition`` and a random zero-based ``position`` in it.

    The result is materialized so positions stay consistent between counting and shuffling, even after executor
    loss. Each partition is one file, bucketed by ``home`` so it can be joined to its matrix row in place.
    """
    origin_cols = F.spark_partition_id().alias(
        "home"
    ), F.monotonically_increasing_id().alias("serial")
    keyed = docs.select(*origin_cols, F.struct("*").alias("row")).withColumn(
        "lot", F.xxhash64(F.lit(seed), "serial")
    )
    bucketed = materialize_bucketed(keyed, "home", n_buckets, "lot")
    position_cols = {
        "partition": F.col("_metadata.file_name"),
        "position": F.col("_metadata.row_index"),
    }
    return bucketed.withColumns(position_cols).drop("lot")


def _assign_shards(permuted: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Add a ``shard`` column by binary searching the partition's cut points for each row's position."""
    sizes = permuted.groupBy(F.struct("home", "partition").alias("partition")).agg(
        F.count("*").alias("rows")
    )
    matrix = (
        sample_communication_matrix(sizes, n_shards, seed)
        .select("partition.*", "cuts")
        .toDF("home", "owner", "cuts")
    )
    # An equality predicate would become part of the join key and shuffle the rows out of their buckets.
    is_same_partition = F.col("partition").startswith(F.col("owner"))
    assigned = (
        permuted.join(matrix.hint("shuffle_hash"), "home")
        .filter(is_same_partition)
        .withColumn("shard", F.lit(0))
    )
    for step in bisection_steps(n_shards):
        is_past_cut = F.get("cuts", F.col("shard") + step) <= F.col("position")
        assigned = assigned.withColumn(
            "shard", F.col("shard") + F.when(is_past_cut, step).otherwise(0)
        )
    return assigned.drop("cuts")


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous zero-based ``slot`` in it; shard sizes differ by at most one row.

    All input columns follow these two, except existing ``shard`` or ``slot`` columns, which are replaced.
    Rows are identified by position alone, so duplicates and rows with nulls are shuffled like any
    other. With fewer rows than shards the last shards stay empty. The result is deterministic for the
    same seed and the same partitions in the same order, such as when the same files are read again.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise InvalidInput(
            f"the number of shards must be between 1 and {MAX_SHARDS}, not {n_shards}"
        )
    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_lanes = math.ceil(min(_LANES_PER_TASK * n_tasks, MAX_SHARDS) / n_shards)
    permuted = _permute_locally(
        docs.drop("shard", "slot"), _BUCKETS_PER_TASK * n_tasks, seed
    )
    assigned = _assign_shards(permuted, n_shards, seed).withColumns(
        {
            "lane": F.pmod(
                F.xxhash64(F.lit(seed), F.lit("lane"), "serial"), F.lit(n_lanes)
            ),
            "lot": F.xxhash64(F.lit(seed), F.lit("lot"), "serial"),
        }
    )
    start_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    lane_offsets = (
        assigned.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", start_offset.alias("start"))
    )
    # Assign lanes to tasks round-robin; hash partitioning would give some tasks twice as many as others.
    with_task = assigned.withColumn(
        "task", ((F.col("shard") * n_lanes + F.col("lane")) % n_tasks).cast("int")
    )
    lane_window = Window.partitionBy("task", "shard", "lane").orderBy("lot", "serial")
    return (
        with_task.repartitionById(n_tasks, "task")
        .withColumn("place", F.row_number().over(lane_window))
        .join(F.broadcast(lane_offsets), ["shard", "lane"])
        .select("shard", (F.col("start") + F.col("place") - 1).alias("slot"), "row.*")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``shuffle_into_shards`` output to a new Parquet dataset partitioned by shard, each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
