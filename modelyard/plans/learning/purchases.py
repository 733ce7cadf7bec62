"""Repeat-purchase classification and next-spend regression models.

Observations before ``train_before`` are used for training; the rest are held out for evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace as replace_fields
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.numbers import is_finite
from modelyard.operators.lookups import FeatureEnricher
from modelyard.plans import defaults
from modelyard.plans.learning.evaluation import classification_metrics
from modelyard.plans.learning.linear import REG_PARAM, NumericEncoding, fit
from modelyard.plans.learning.model_log import (
    FinishedRun,
    load_model,
    build_model_record,
    now_millis,
    build_run_records,
    save_model,
)
from modelyard.plans.learning.ridge import evaluate_path, fit_ridge_path
from modelyard.plans.training.training_sets import CUSTOMER_LOOKUP
from modelyard.sources.folders import append, output_folder, replace
from modelyard.sources.scratch import materialize
from modelyard.sources.tables import literal_table, open_table, read_table

LOOKUPS = [replace_fields(CUSTOMER_LOOKUP, found_column=None)]
NUMERIC_FEATURES = ("basket_value", "age", "page_views_count_30days")
CATEGORICAL_FEATURES = ("channel", "membership_tier")

_REGRESSION_METRICS = ("rmse", "mae", "r2_score")
_SWEEP_RESULTS_SCHEMA = "alpha STRING, dataset STRING, row_count BIGINT, rmse DOUBLE, mae DOUBLE, r2_score DOUBLE"


def _load_distinct_observations(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load observations deduplicated by ID, with the columns every model needs plus ``extra_columns``."""
    columns = (
        "observation_id",
        "customer_id",
        "observed_at",
        "basket_value",
        *extra_columns,
    )
    return (
        read_table(spark, data_dir, "observations")
        .select(*columns)
        .dropDuplicates(["observation_id"])
    )


def _is_before(cutoff: str) -> Column:
    return F.col("observed_at") < F.lit(cutoff).cast("timestamp_ntz")


def _materialize_examples(
    spark: SparkSession, data_dir: str, condition: Column, *extra_columns: str
) -> DataFrame:
    """Join features onto timestamped observations matching ``condition``; materialize for multi-pass training."""
    spine = _load_distinct_observations(spark, data_dir, *extra_columns).filter(
        condition & F.isnotnull("observed_at")
    )
    return materialize(
        FeatureEnricher(LOOKUPS, partial(open_table, spark, data_dir)).apply(spine)
    )


def _as_run(alpha: str, results: Sequence[Row]) -> FinishedRun:
    metrics = {
        f"{row.dataset}_{metric}": row[metric]
        for row in results
        if row.alpha == alpha
        for metric in _REGRESSION_METRICS
    }
    return FinishedRun(f"ridge-alpha-{alpha}", {"alpha": alpha}, metrics)


@entry_point
def train_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: str = defaults.TRAIN_BEFORE,
    experiment_id: str = "0",
    output_dir: str | None = None,
) -> DataFrame:
    """Train, save and log a repeat-purchase classifier, and return its predictions for the held-out rows."""
    dataset = F.when(_is_before(train_before), "train").otherwise("eval")
    examples = _materialize_examples(
        spark, data_dir, F.col("repurchased").isin(0, 1), "channel", "repurchased"
    )
    train_df = examples.filter(_is_before(train_before))
    model = fit(
        train_df,
        "repurchased",
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        LOOKUPS,
        logistic=True,
    )

    scored = model.predict(examples.withColumn("dataset", dataset)).withColumnRenamed(
        "prediction", "probability"
    )
    params = {
        "algorithm": "logistic_regression",
        "penalty": REG_PARAM,
        "train_before": train_before,
    }
    record = build_model_record(
        experiment_id,
        "repurchase_classifier",
        params,
        classification_metrics(scored, "repurchased"),
    )
    save_model(
        output_folder(spark, output_dir, "repurchase_classifier"),
        model,
        append("logged_models", record),
    )
    predicted = (F.col("probability") >= 0.5).cast("int").alias("predicted")
    return scored.filter(~_is_before(train_before)).select(
        "observation_id", "repurchased", "probability", predicted
    )


@entry_point
def regression_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    alphas: Sequence[str] = ("0", "0.1", "0.5", "1"),
    train_before: str = defaults.TRAIN_BEFORE,
    experiment_id: str = "0",
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a next-spend ridge model per alpha, log each as a run, and save the one with the lowest test RMSE."""
    start_ms = now_millis()
    examples = _materialize_examples(
        spark, data_dir, is_finite(F.col("next_spend")), "next_spend"
    )
    train_df = examples.filter(_is_before(train_before))
    encoding = NumericEncoding.learn(train_df, NUMERIC_FEATURES)
    models = fit_ridge_path(
        train_df, "next_spend", encoding, LOOKUPS, [str(alpha) for alpha in alphas]
    )
    if not models:
        return literal_table(spark, [], _SWEEP_RESULTS_SCHEMA)

    dataset = F.when(_is_before(train_before), "train").otherwise("test")
    results = evaluate_path(
        examples.withColumn("dataset", dataset), "next_spend", models
    ).collect()
    # Fall back to the training RMSE if the test set is empty.
    best = min(results, key=lambda row: (row.dataset != "test", row.rmse))
    runs = build_run_records(
        spark, experiment_id, start_ms, (_as_run(alpha, results) for alpha in models)
    )
    save_model(
        output_folder(spark, output_dir, "spend_sweep"),
        models[best.alpha],
        append("experiment_runs", runs),
    )
    return literal_table(spark, results, _SWEEP_RESULTS_SCHEMA)


@entry_point
def batch_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: str = defaults.TRAIN_BEFORE,
    retrain: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the next spend of every observation with a saved model, and write the predictions.

    If ``retrain`` is true, a new model is trained and saved first; otherwise the folder's current model is used.
    """
    folder = output_folder(spark, output_dir, "spend_model")
    is_train_row = _is_before(train_before).eqNullSafe(True) & is_finite(
        F.col("next_spend")
    )
    if retrain:
        train_df = _materialize_examples(
            spark, data_dir, is_train_row, "channel", "next_spend"
        )
        save_model(
            folder,
            fit(
                train_df, "next_spend", NUMERIC_FEATURES, CATEGORICAL_FEATURES, LOOKUPS
            ),
        )

    spine = _load_distinct_observations(spark, data_dir, "channel", "next_spend")
    scored = load_model(folder).score(spine, partial(open_table, spark, data_dir))
    predictions = scored.select(
        "observation_id",
        "next_spend",
        is_train_row.alias("used_for_training"),
        "prediction",
    )
    return folder.commit(replace("predictions", predictions)).read("predictions")
