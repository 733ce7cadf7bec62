"""Point-in-time features, computed from events preceding each row to prevent data leakage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.names import column
from modelyard.functions.numbers import finite_or_null
from modelyard.operators.frames import WindowAggregate, with_trailing_aggregates
from modelyard.operators.lookups import FeatureLookup, require_columns
from modelyard.operators.sweeps import Timeline
from modelyard.plans import defaults
from modelyard.plans.training.training_sets import SPINE_COLUMNS, load_enrichment
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import open_table, read_table

# A visit's label is finalized within a week. Duplicate visits are identical, so it doesn't matter which one matches.
LAST_VISIT_LOOKUP = FeatureLookup(
    table_name="observations",
    lookup_key="customer_id",
    feature_names=[
        "observation_id",
        "observed_at",
        "channel",
        "basket_value",
        "repurchased",
    ],
    default_values={"channel": "none"},
    output_names={
        "observation_id": "feature_id",
        "observed_at": "feature_time",
        "channel": "last_channel",
        "basket_value": "last_basket_value",
        "repurchased": "last_repurchased",
    },
    lookup_time="observed_at",
    delay_hours=168,
    tie_breakers=["observation_id"],
)


@entry_point
def point_in_time_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    spine_table: str = "observations",
    spine_columns: Sequence[str] = SPINE_COLUMNS,
    config_file: str | None = None,
) -> DataFrame:
    """Join features as of each spine row's timestamp, by default from the customer's latest finalized visit."""
    spine_df = open_table(spark, data_dir, spine_table).select(
        *map(column, spine_columns)
    )
    return load_enrichment(spark, data_dir, config_file, [LAST_VISIT_LOOKUP]).apply(
        spine_df
    )


@entry_point
def trailing_features(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = defaults.LOOKUP_KEY,
    time_column: str = "observed_at",
    visit_days: Sequence[int] = (7, 30),
    basket_days: Sequence[int] = (30,),
    delay_hours: float = 0,
) -> DataFrame:
    """Add the customer's prior visit count and total and max basket value over trailing windows to each observation."""
    observations_df = read_table(spark, data_dir, "observations")
    require_columns(observations_df, [key, time_column], "table observations")
    spine_columns = [
        column(name) for name in dict.fromkeys(["observation_id", key, time_column])
    ]
    basket_value = F.col("finite_basket")
    visits_df = materialize(
        observations_df.select(
            *spine_columns, finite_or_null(F.col("basket_value")).alias("finite_basket")
        ).distinct()
    )
    aggregates = {
        f"visits_{days}days": WindowAggregate("count", F.lit(1), timedelta(days))
        for days in visit_days
    }
    for days in basket_days:
        aggregates[f"basket_sum_{days}days"] = WindowAggregate(
            "sum", basket_value, timedelta(days)
        )
        aggregates[f"largest_basket_{days}days"] = WindowAggregate(
            "max", basket_value, timedelta(days)
        )
    spine, events = (
        Timeline(df, [key], time_column)
        for df in (visits_df.select(*spine_columns), visits_df)
    )
    return with_trailing_aggregates(
        spine, events, aggregates, timedelta(hours=delay_hours)
    )
