"""Compute the skyline (Pareto front) of each group: the rows that no other row dominates.

A small group is a single cell whose points are compared pairwise. A large group is split into a quantile
grid, and dense cells are split recursively. Bounding boxes determine which cells may dominate others, and
which are fully dominated and can be pruned without comparing their points. Subcells are compared only if
they are siblings or their parents were a candidate pair, which avoids a cross join of all points or cells
and keeps a front of any size distributed across tasks.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import batched, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.functions.names import column
from modelyard.functions.numbers import is_number
from modelyard.operators.joins import join_many_to_many, join_many_to_one
from modelyard.sources.scratch import materialize

DIRECTIONS = ("lower", "higher")
POINTS_PER_CELL = 512

# A dense cell is split at these quantiles along this many axes, chosen round-robin, giving at most 27 subcells.
_SPLIT_QUANTILES = (1 / 3, 2 / 3)
_AXES_PER_SPLIT = 3


class _PointSpace:
    """Dominance tests and bounding boxes for points, represented as structs with one field per axis."""

    def __init__(self, directions: Sequence[str]):
        self.axes = {
            f"axis_{index}": direction == "lower"
            for index, direction in enumerate(directions)
        }

    def no_worse(self, point: Column, other: Column) -> Column:
        operands = (
            (point[axis], other[axis]) if minimize else (other[axis], point[axis])
            for axis, minimize in self.axes.items()
        )
        return reduce(operator.and_, (left <= right for left, right in operands))

    def is_beaten(self, point: Column, candidates_column: str) -> Column:
        return F.exists(
            candidates_column,
            lambda other: self.no_worse(other, point) & (other != point),
        )

    def boxes(self, points: DataFrame) -> DataFrame:
        """Return each cell's point ``count`` and the ``best`` and ``worst`` corners of its bounding box."""

        def build_corner(is_best: bool) -> Column:
            aggregates = {
                axis: F.min if minimize == is_best else F.max
                for axis, minimize in self.axes.items()
            }
            return F.struct(
                *(
                    aggregate(f"point.{axis}").alias(axis)
                    for axis, aggregate in aggregates.items()
                )
            )

        corners = build_corner(True).alias("best"), build_corner(False).alias("worst")
        return materialize(
            points.groupBy("cell", "parent").agg(F.count("*").alias("count"), *corners)
        )

    def rivalries(self, boxes: DataFrame, parent_pairs: DataFrame) -> DataFrame:
        """Return subcell pairs where ``rival`` may dominate a point in ``cell``; ``beats_all`` flags full dominance."""
        right_boxes = boxes.select(
            F.col("parent").alias("rival_parent"),
            F.struct("cell", "best", "worst").alias("rival"),
        )
        left_boxes = join_many_to_many(
            parent_pairs.toDF("parent", "rival_parent"), boxes, ["parent"]
        )
        pairs = join_many_to_many(left_boxes, right_boxes, ["rival_parent"]).filter(
            F.col("cell") != F.col("rival.cell")
        )
        return materialize(
            pairs.filter(self.no_worse(F.col("rival.best"), F.col("worst"))).select(
                "cell",
                F.col("rival.cell").alias("rival"),
                self.no_worse(F.col("rival.worst"), F.col("best")).alias("beats_all"),
            )
        )


def _split_dense_cells(
    points: DataFrame, dense_cells: DataFrame, axes: Sequence[str]
) -> DataFrame:
    """Reassign points in dense cells to subcells, recording every point's previous ``cell`` as ``parent``."""
    grids, path_digits = [], []
    for axis in axes:
        value, grid = F.col("point")[axis], F.col(f"grid_{axis}")
        bounds = F.min(value).alias("low"), F.max(value).alias("high")
        boundaries = F.percentile_approx(
            value, list(_SPLIT_QUANTILES), accuracy=100
        ).alias("cuts")
        grids.append(F.struct(*bounds, boundaries).alias(f"grid_{axis}"))
        # The minimum and maximum land in different buckets regardless of the quantiles, so splitting terminates.
        bucket = F.size(
            F.filter(
                grid["cuts"],
                lambda boundary: (value >= boundary) | (value == grid["high"]),
            )
        )
        path_digits.append(
            F.when(value > grid["low"], bucket).when(grid.isNotNull(), 0)
        )
    cell_counts = dense_cells.select("cell", "count")
    dense_points = join_many_to_one(
        points, cell_counts.drop("count"), ["cell"], "left_semi", cell_counts
    )
    gridded = join_many_to_one(
        points,
        materialize(dense_points.groupBy("cell").agg(*grids)),
        ["cell"],
        key_counts=cell_counts,
    )
    cell = F.struct(
        "cell.group", F.concat_ws("", "cell.path", *path_digits).alias("path")
    )
    return materialize(
        gridded.select(cell.alias("cell"), F.col("cell").alias("parent"), "point")
    )


def _compute_skyline(
    candidates: DataFrame, space: _PointSpace, points_per_cell: int
) -> DataFrame:
    """Return the distinct non-dominated (``group``, ``point``) pairs."""
    root_cell = F.struct("group", F.lit("").alias("path"))
    points = materialize(
        candidates.distinct().select(
            root_cell.alias("cell"), root_cell.alias("parent"), "point"
        )
    )
    boxes, cell_pairs = space.boxes(points), None
    axis_batches = batched(cycle(space.axes), min(len(space.axes), _AXES_PER_SPLIT))
    while not (dense_cells := boxes.filter(F.col("count") > points_per_cell)).isEmpty():
        points = _split_dense_cells(points, dense_cells, next(axis_batches))
        boxes = space.boxes(points)
        self_pairs = dense_cells.select("cell", F.col("cell").alias("rival"))
        subcell_pairs = space.rivalries(
            boxes,
            self_pairs if cell_pairs is None else self_pairs.unionByName(cell_pairs),
        )
        dominated_cells = materialize(
            subcell_pairs.filter("beats_all").select("cell").distinct()
        )
        points = join_many_to_one(
            points,
            dominated_cells,
            ["cell"],
            "left_anti",
            boxes.select("cell", "count"),
        )
        boxes = boxes.join(dominated_cells, "cell", "left_anti")
        cell_pairs = subcell_pairs.join(dominated_cells, "cell", "left_anti").join(
            dominated_cells.toDF("rival"), "rival", "left_anti"
        )
        cell_pairs = cell_pairs.select("cell", "rival")

    local_skyline = F.filter("points", lambda point: ~space.is_beaten(point, "points"))
    points_by_cell = points.groupBy("cell").agg(F.collect_list("point").alias("points"))
    cells = materialize(points_by_cell.withColumn("points", local_skyline))
    skyline = cells.select("cell.group", F.explode("points").alias("point"))
    if cell_pairs is None:
        return skyline
    # Cell pairs are small but CPU-intensive, so repartition them across all cores.
    repartitioned = cell_pairs.repartition(
        candidates.sparkSession.sparkContext.defaultParallelism, "cell", "rival"
    )
    paired_points = join_many_to_one(
        join_many_to_one(repartitioned, cells, ["cell"]),
        cells.toDF("rival", "rivals"),
        ["rival"],
    )
    dominated_points = F.filter(
        "points", lambda point: space.is_beaten(point, "rivals")
    )
    return materialize(
        skyline.subtract(
            paired_points.select("cell.group", F.explode(dominated_points))
        )
    )


def mark_pareto_optimal(
    df: DataFrame,
    objectives: Mapping[str, str],
    group_by: Sequence[str],
    output_column: str,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Add a boolean ``output_column`` flagging the non-dominated rows of each group. ``df`` is read twice.

    ``objectives`` maps numeric columns to their preferred direction, ``lower`` or ``higher``. A row dominates
    another if it is at least as good on all objectives and better on one, so tied rows get the same flag.
    A row with a null or NaN objective dominates nothing and is not flagged. Null is a valid group key.
    """
    if (
        not objectives
        or set(objectives.values()) - set(DIRECTIONS)
        or points_per_cell < 1
    ):
        raise InvalidInput(
            f"a front needs goals that are each {' or '.join(DIRECTIONS)}, and room in a cell"
        )
    space = _PointSpace(list(objectives.values()))
    group = F.struct(
        F.lit(0).alias("all"),
        *(column(key).alias(f"part_{index}") for index, key in enumerate(group_by)),
    )
    point = F.struct(
        *(
            column(objective).alias(axis)
            for objective, axis in zip(objectives, space.axes)
        )
    )
    packed = df.select(
        group.alias("group"), point.alias("point"), F.struct("*").alias("row")
    )
    is_valid = reduce(
        operator.and_, (is_number(F.col("point")[axis]) for axis in space.axes)
    )
    skyline = _compute_skyline(
        packed.filter(is_valid).drop("row"), space, points_per_cell
    ).withColumn("unbeaten", F.lit(True))
    return join_many_to_one(packed, skyline, ["group", "point"]).select(
        "row.*", F.isnotnull("unbeaten").alias(output_column)
    )
