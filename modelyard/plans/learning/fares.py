"""Taxi fare prediction from pickup and drop-off zones.

Trips have a ``trip_id``, a ``pickup_zone``, a ``dropoff_zone`` and, once completed, a ``fare``.
A prediction is the mean fare plus additive effects for the pickup zone, the drop-off zone and the
route. Effects estimated from few trips are shrunk towards zero, so frequent routes rely on their
own history while unseen routes fall back to the zone effects. The effects are stored as tables,
so the model can be of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.numbers import is_finite
from modelyard.operators.joins import join_many_to_one
from modelyard.operators.lookups import require_columns
from modelyard.operators.splits import is_held_out
from modelyard.plans import defaults
from modelyard.sources.folders import TableFolder, output_folder, replace
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import open_table

_ROUTE_COLUMNS = ["pickup_zone", "dropoff_zone"]

# Order matters: each effect is fitted on the residuals of the preceding ones.
_EFFECT_KEYS = {
    "pickup_effects": ["pickup_zone"],
    "dropoff_effects": ["dropoff_zone"],
    "route_effects": _ROUTE_COLUMNS,
}


@dataclass(frozen=True)
class FareModel:
    """Additive fare model made up of the mean fare (``None`` without training trips) and the effect tables."""

    mean_fare: float | None
    effects: dict[str, DataFrame]

    @classmethod
    def learn(cls, trips: DataFrame, prior_count: float = 3.0) -> FareModel:
        """Fit on trips with a finite, positive fare. An effect based on ``prior_count`` trips is shrunk by half."""
        valid = trips.filter(is_finite(F.col("fare")) & (F.col("fare") > 0))
        routes = materialize(
            valid.groupBy(*_ROUTE_COLUMNS).agg(
                F.count("*").alias("trips"), F.sum("fare").alias("takings")
            )
        )
        model = cls(
            routes.agg((F.sum("takings") / F.sum("trips")).cast("double")).first()[0],
            {},
        )
        for name, keys in _EFFECT_KEYS.items():
            residual_sum = F.sum(
                F.col("takings") - F.col("trips") * F.col("predicted_fare")
            )
            effect = (residual_sum / (F.sum("trips") + prior_count)).alias("effect")
            effects = materialize(
                model.predict(routes).dropna(subset=keys).groupBy(*keys).agg(effect)
            )
            model = cls(model.mean_fare, {**model.effects, name: effects})
        return model

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add a ``predicted_fare`` column based on the pickup and drop-off zones. Unseen zones have zero effect."""
        predictions = trips.withColumn(
            "predicted_fare", F.lit(self.mean_fare).cast("double")
        )
        for name, effects in self.effects.items():
            adjusted_fare = F.col("predicted_fare") + F.coalesce("effect", F.lit(0))
            joined = join_many_to_one(predictions, effects, _EFFECT_KEYS[name])
            predictions = joined.select(
                *trips.columns, adjusted_fare.alias("predicted_fare")
            )
        return predictions

    def save(self, folder: TableFolder) -> None:
        """Save this model as the folder's current model."""
        folder.commit(
            *(replace(name, effects) for name, effects in self.effects.items()),
            mean_fare=self.mean_fare,
        )

    @classmethod
    def load(cls, folder: TableFolder) -> FareModel:
        """Load the folder's current model."""
        effects = {name: folder.read(name) for name in _EFFECT_KEYS}
        return cls(folder.notes["mean_fare"], effects)


def train_and_predict(
    trips: DataFrame, folder: TableFolder, percentage: float = defaults.EVAL_PERCENTAGE
) -> DataFrame:
    """Deduplicate trips, fit and save a model on the training split, and predict fares for the holdout split."""
    columns = ["trip_id", *_ROUTE_COLUMNS, "fare"]
    require_columns(trips, columns, "the trip table")
    distinct_trips = trips.select(*columns).distinct()
    in_holdout = is_held_out(F.col("trip_id"), percentage, defaults.SPLIT_SEED)
    FareModel.learn(distinct_trips.filter(~in_holdout)).save(folder)
    return FareModel.load(folder).predict(distinct_trips.filter(in_holdout))


@entry_point
def fare_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "taxi_trips",
    percentage: float = defaults.EVAL_PERCENTAGE,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a taxi fare model on historical trips, and predict the fares of held-out trips."""
    return train_and_predict(
        open_table(spark, data_dir, table),
        output_folder(spark, output_dir, "fare_model"),
        percentage,
    )
