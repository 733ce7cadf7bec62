"""Shortlist logged models by Pareto optimality across multiple metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.numbers import finite_or_null
from modelyard.operators.skyline import mark_pareto_optimal
from modelyard.plans.tracking.records import model_metric
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import read_table

OBJECTIVES = {"rmse": "lower", "mae": "lower", "r2_score": "higher"}


def pareto_front(
    models: DataFrame, dataset: str, goals: Mapping[str, str]
) -> DataFrame:
    """Return each experiment's Pareto front, flagging globally non-dominated models in ``unbeaten_overall``.

    Only models with a finite value for every objective are considered. A dominating model is either on its
    experiment's front or dominated by a model on it, so the global front only needs the per-experiment fronts.
    """
    objectives = {f"{dataset}_{key}": direction for key, direction in goals.items()}
    metric_columns = (
        finite_or_null(model_metric(dataset, key)).alias(name)
        for key, name in zip(goals, objectives)
    )
    scored = materialize(
        models.select(
            "model_id",
            "experiment_id",
            F.col("info.name").alias("model_name"),
            *metric_columns,
        )
    )
    fronts = (
        mark_pareto_optimal(scored, objectives, ["experiment_id"], "unbeaten")
        .filter("unbeaten")
        .drop("unbeaten")
    )
    return mark_pareto_optimal(materialize(fronts), objectives, [], "unbeaten_overall")


@entry_point
def model_pareto_front(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset: str = "test",
    goals: Mapping[str, str] = OBJECTIVES,
) -> DataFrame:
    """List the logged models that are Pareto-optimal on the given metrics, per experiment and overall."""
    return pareto_front(read_table(spark, data_dir, "logged_models"), dataset, goals)
