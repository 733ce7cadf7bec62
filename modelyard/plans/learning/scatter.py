"""Grid-based downsampling of trips for scatter plots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.errors import InvalidInput
from modelyard.functions.names import column
from modelyard.operators.lookups import require_columns
from modelyard.sources.tables import open_table

CELL_SIZES = {"distance_km": 0.5, "fare": 1.0}

# Values of at least this magnitude are invalid measurements and are excluded, as are nulls, NaNs and infinities.
_OUT_OF_RANGE_LIMIT = 1e9


def downsample_to_grid(
    df: DataFrame, id_column: str, cell_sizes: Mapping[str, float]
) -> DataFrame:
    """Return each non-empty grid cell's indices (``cells``), distinct ID count (``weight``) and lowest-ID ``row``.

    Unlike random sampling this preserves outliers, and unlike a histogram it returns actual rows. Rows with
    the same ID must be exact duplicates.
    """
    require_columns(df, [id_column, *cell_sizes], "the table to plot")
    if not cell_sizes or not all(size > 0 for size in cell_sizes.values()):
        raise InvalidInput(
            f"every axis needs a positive cell size, not {dict(cell_sizes)}"
        )
    for axis in cell_sizes:
        df = df.filter(
            (column(axis) > -_OUT_OF_RANGE_LIMIT) & (column(axis) < _OUT_OF_RANGE_LIMIT)
        )
    cell_indices = F.array(
        *(F.floor(column(axis) / size) for axis, size in cell_sizes.items())
    ).alias("cells")
    first_row = F.min_by(F.struct(*map(column, df.columns)), column(id_column))
    return (
        df.distinct()
        .groupBy(cell_indices)
        .agg(F.count("*").alias("weight"), first_row.alias("row"))
    )


@entry_point
def fare_scatter_data(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "taxi_trips",
    cell_sizes: Mapping[str, float] = CELL_SIZES,
) -> DataFrame:
    """Downsample taxi trips to one weighted trip per grid cell, binning by distance and fare by default."""
    trips = open_table(spark, data_dir, table)
    output_columns = ["trip_id", "pickup_zone", "dropoff_zone", *cell_sizes]
    require_columns(trips, output_columns, f"table {table}")
    cell_indices = (
        F.col("cells")[index].alias(f"{axis.split('_')[0]}_cell")
        for index, axis in enumerate(cell_sizes)
    )
    points = downsample_to_grid(
        trips.select(*map(column, dict.fromkeys(output_columns))), "trip_id", cell_sizes
    )
    return points.select(*cell_indices, F.col("weight").alias("trips"), "row.*")
