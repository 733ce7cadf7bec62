"""Ridge regression for multiple regularization strengths in a single pass over the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.names import column
from modelyard.operators.lookups import FeatureLookup
from modelyard.plans.learning.evaluation import regression_errors
from modelyard.plans.learning.linear import NumericEncoding, LinearModel


def fit_ridge_path(
    df: DataFrame,
    target: str,
    encoding: NumericEncoding,
    lookups: Sequence[FeatureLookup],
    alphas: Sequence[str],
) -> dict[str, LinearModel]:
    """Fit one model per alpha, minimizing MSE plus alpha times the squared L2 norm of the standardized weights.

    All models are derived from the covariance matrix of the terms and the target, computed in one pass,
    so each additional alpha costs only a small linear solve. Returns an empty dict for empty input.
    """
    values = [*encoding.terms(), column(target)]
    pairs = list(combinations_with_replacement(range(len(values)), 2))
    count, means, pair_covariances = df.agg(
        F.count("*"),
        F.array(*map(F.avg, values)),
        F.array(*(F.covar_pop(values[i], values[j]) for i, j in pairs)),
    ).first()
    if not count:
        return {}
    covariance = np.empty((len(values), len(values)))
    for (i, j), pair_covariance in zip(pairs, pair_covariances):
        covariance[i, j] = covariance[j, i] = pair_covariance
    scale = np.sqrt(np.diag(covariance)[:-1])
    scale[scale == 0] = 1
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)

    def solve(alpha: float) -> LinearModel:
        regularized = correlation + alpha * np.eye(len(scale))
        weights = (
            np.linalg.lstsq(regularized, covariance[:-1, -1] / scale, rcond=1e-12)[0]
            / scale
        )
        return LinearModel(
            list(lookups),
            encoding,
            weights.tolist(),
            float(means[-1] - weights @ means[:-1]),
        )

    return {alpha: solve(float(alpha)) for alpha in alphas}


def evaluate_path(
    df: DataFrame, target: str, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Compute regression metrics for every model and ``dataset`` in a single pass."""
    metric_structs = [
        F.struct(
            F.lit(alpha).alias("alpha"),
            "dataset",
            F.count("*").alias("row_count"),
            *regression_errors(column(target), model.numeric_part()),
        )
        for alpha, model in models.items()
    ]
    return (
        df.groupBy("dataset")
        .agg(F.array(*metric_structs).alias("results"))
        .select(F.inline("results"))
    )
