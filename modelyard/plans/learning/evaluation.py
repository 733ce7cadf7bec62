"""Evaluation metrics for regression and classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.ordered import with_running_sum

_LOG_LOSS_EPSILON = 1e-15


def regression_errors(target: Column, prediction: Column) -> list[Column]:
    """Return the ``rmse``, ``mae`` and ``r2_score`` aggregates. ``r2_score`` is null if the target is constant."""
    error = prediction - target
    mse = F.avg(F.pow(error, 2))
    return [
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        (1 - F.try_divide(mse, F.var_pop(target))).alias("r2_score"),
    ]


def classification_metrics(scored: DataFrame, target: str) -> DataFrame:
    """Compute ``roc_auc``, ``accuracy`` and ``log_loss`` per ``dataset`` from the positive-class ``probability``.

    The AUC is exact, with tied pairs weighted 0.5. Rows are aggregated by distinct probability before ranking.
    """
    is_positive = F.col(target) == 1
    probability = F.col("probability")
    likelihood = F.greatest(
        F.when(is_positive, probability).otherwise(1 - probability),
        F.lit(_LOG_LOSS_EPSILON),
    )
    by_probability = scored.groupBy("dataset", "probability").agg(
        F.count_if(is_positive).cast("double").alias("ones"),
        F.count_if(~is_positive).cast("double").alias("zeros"),
        F.count_if(is_positive == (probability >= 0.5)).alias("correct"),
        F.sum(-F.log(likelihood)).alias("loss"),
    )
    row_count = F.sum(F.col("ones") + F.col("zeros"))
    return (
        with_running_sum(
            by_probability, ["dataset"], ["probability"], F.col("zeros"), "zeros_so_far"
        )
        .withColumn(
            "ordered_pairs",
            F.col("ones") * (F.col("zeros_so_far") - F.col("zeros") / 2),
        )
        .groupBy("dataset")
        .agg(
            F.try_divide(F.sum("ordered_pairs"), F.sum("ones") * F.sum("zeros")).alias(
                "roc_auc"
            ),
            (F.sum("correct") / row_count).alias("accuracy"),
            (F.sum("loss") / row_count).alias("log_loss"),
        )
    )
