"""Sample how many rows each partition sends to each shard, in parallel using Spark SQL.

Each block of partitions tracks its row count per shard. The block is bisected, a multivariate
hypergeometric sample splits those counts between the halves, and each half recurses independently.
Randomness comes from hashing the seed and the position in the matrix, so task retries are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.rows import let
from modelyard.sources.scratch import materialize

# Outcomes more than this many standard deviations from the mean are too rare to sample at double precision.
_TAIL_CUTOFF = 10

# Repartition the blocks across the cluster after this many bisections in one task.
_BISECTIONS_PER_STAGE = 5


def draw_hypergeometric(
    good: Column, bad: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of good items among ``draws`` items drawn without replacement.

    Uses weighted reservoir sampling: each outcome in turn replaces the current selection with probability
    equal to its share of the cumulative weight. This needs only the ratios of adjacent weights, which
    stay accurate for any population size.
    """

    def sample(params: Column) -> Column:
        good, bad, draws = (
            params[name].cast("double") for name in ("good", "bad", "draws")
        )
        population = good + bad
        support_min = F.greatest(draws - bad, F.lit(0.0))
        support_max = F.least(draws, good)
        mean = draws * good / population
        margin = _TAIL_CUTOFF * (
            1
            + F.sqrt(mean * bad / population * (population - draws) / (population - 1))
        )
        lower = F.floor(F.greatest(support_min, mean - margin))
        upper = F.ceil(F.least(support_max, mean + margin))

        def make_state(selected: Column, weight_share: Column) -> Column:
            return F.struct(selected.alias("pick"), weight_share.alias("share"))

        def update_reservoir(acc: Column, k: Column) -> Column:
            odds = (
                acc["share"]
                * (good - k + 1)
                * (draws - k + 1)
                / (k * (bad - draws + k))
            )
            uniform = F.shiftrightunsigned(F.xxhash64(params["seed"], k), 11) / 2.0**53
            weight_share = odds / (1 + odds)
            return make_state(
                F.when(uniform < weight_share, k).otherwise(acc["pick"]), weight_share
            )

        sampled = F.aggregate(
            F.sequence(lower + 1, upper),
            make_state(lower, F.lit(1.0)),
            update_reservoir,
        )["pick"]
        return F.when(support_min == support_max, support_min.cast("bigint")).otherwise(
            sampled
        )

    return let(
        F.struct(
            good.alias("good"),
            bad.alias("bad"),
            draws.alias("draws"),
            seed.alias("seed"),
        ),
        sample,
    )


def bisection_steps(num_shards: int) -> list[int]:
    """Return the step sizes, in descending powers of two, needed to reach every shard by bisection."""
    return [2**power for power in reversed(range((num_shards - 1).bit_length()))]


def _sample_boundaries(
    boundaries: Column, draws: Column, num_shards: int, seed: Column
) -> Column:
    """Sample how many of ``draws`` rows, drawn without replacement, fall before each of ``boundaries``.

    The two endpoint counts are known, and each pass samples the count midway between adjacent known ones.
    """

    def refine(known_counts: Column, step: Column) -> Column:
        def append_midpoint(count: Column, index: Column) -> Column:
            start = 2 * step * index
            low, middle, high = (
                F.get(boundaries, F.least(start + i * step, F.lit(num_shards)))
                for i in range(3)
            )
            interval_draws = F.get(known_counts, index + 1) - count
            left_draws = draw_hypergeometric(
                middle - low,
                high - middle,
                interval_draws,
                F.xxhash64(seed, start + step),
            )
            return F.when(F.isnull(interval_draws), F.array(count)).otherwise(
                F.array(count, count + left_draws)
            )

        return F.flatten(F.transform(known_counts, append_midpoint))

    steps = F.lit(bisection_steps(num_shards)).cast("array<int>")
    endpoint_counts = F.array(F.lit(0).cast("bigint"), draws)
    return F.slice(F.aggregate(steps, endpoint_counts, refine), 1, num_shards + 1)


def _bisect_block(num_shards: int, seed: int) -> Column:
    """Split a (``block``, ``members``, ``cuts``) row into two halves. A single-member block has an empty first half."""
    block_id = F.col("block")
    members = F.col("members")
    boundaries = F.col("cuts")
    num_members = F.size("members")
    middle = F.shiftright(num_members, 1)
    left = F.slice(members, 1, middle)
    right = F.slice(members, middle + 1, num_members)
    left_row_count = F.aggregate(
        left["rows"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )

    def make_half(side: int, members: Column, boundaries: Column) -> Column:
        return F.struct(
            (2 * block_id + side).alias("block"),
            members.alias("members"),
            boundaries.alias("cuts"),
        )

    def make_halves(left_boundaries: Column) -> Column:
        return F.array(
            make_half(0, left, left_boundaries),
            make_half(
                1, right, F.zip_with(boundaries, left_boundaries, lambda x, y: x - y)
            ),
        )

    return let(
        _sample_boundaries(
            boundaries, left_row_count, num_shards, F.xxhash64(F.lit(seed), block_id)
        ),
        make_halves,
    )


def sample_communication_matrix(
    sizes_df: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Sample the shard boundaries (``cuts``) of each ``partition``, given its row count (``rows``).

    Cut ``i`` is the number of rows sent to shards before ``i``, so the last of the ``num_shards + 1``
    cuts equals ``rows``. If the total does not divide evenly, the first shards get one extra row each.
    A task holds at most a few arrays with an entry per partition or per shard, and the driver holds none.
    """
    sizes_df = materialize(sizes_df.select("partition", "rows"))
    num_partitions, total_rows = sizes_df.agg(
        F.count("*"), F.zeroifnull(F.sum("rows"))
    ).first()
    rows_per_shard, remainder = divmod(total_rows, num_shards)
    boundaries = F.transform(
        F.sequence(F.lit(0), F.lit(num_shards)),
        lambda shard: shard.cast("bigint") * rows_per_shard
        + F.least(shard, F.lit(remainder)),
    )
    members = F.sort_array(F.collect_list(F.struct("partition", "rows")))
    blocks_df = sizes_df.agg(members.alias("members")).withColumns(
        {"block": F.lit(1), "cuts": boundaries}
    )
    shuffle_partitions = int(
        sizes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    halves = _bisect_block(num_shards, seed)
    for depth in range(max(num_partitions - 1, 0).bit_length()):
        if depth and depth % _BISECTIONS_PER_STAGE == 0:
            blocks_df = blocks_df.repartition(shuffle_partitions, "block")
        blocks_df = blocks_df.select(F.inline(halves)).filter(F.size("members") > 0)
    return materialize(
        blocks_df.select(F.explode("members.partition").alias("partition"), "cuts")
    )
