"""Model quality on held-out data, leakage prevention, and saved models and metrics."""

from __future__ import annotations

import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.expected_sql import expected_sql
from modelyard.plans.learning.evaluation import classification_metrics
from modelyard.plans.learning.fares import FareModel, fare_prediction
from modelyard.plans.learning.model_log import load_model
from modelyard.plans.learning.purchases import (
    NUMERIC_FEATURES,
    batch_scoring,
    regression_sweep,
    train_classifier,
)
from modelyard.plans.tracking.records import metric, model_metric, param
from modelyard.sources.folders import TableFolder
from modelyard.sources.tables import literal_table, open_table, read_table
from tests.support import assert_same_rows, run_duckdb


def examples(data_dir, row_filter, with_categories):
    """Return the filtered rows, the training mask, and the standardized features with a leading intercept column."""
    rows = (
        run_duckdb(data_dir, expected_sql(batch_scoring, "dated_examples"))
        .to_pandas()
        .loc[row_filter]
    )
    is_train = rows["early"].to_numpy(dtype=bool)
    numeric = (
        rows[list(NUMERIC_FEATURES)]
        .astype(float)
        .replace([math.inf, -math.inf], math.nan)
    )
    numeric = numeric.fillna(numeric[is_train].mean())
    feature_blocks = [
        np.ones((len(rows), 1)),
        (numeric - numeric[is_train].mean()) / numeric[is_train].std(ddof=0),
    ]
    if with_categories:
        feature_blocks.append(
            pd.get_dummies(rows[["channel", "membership_tier"]], dummy_na=True)
        )
    return rows, is_train, np.hstack(feature_blocks).astype(float)


def has_finite_spend(rows):
    return np.isfinite(rows["next_spend"])


def roc_auc(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = labels == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_classifier_matches_newtons_method_and_logs_metrics(
    spark, sample_dir, tmp_path
):
    rows, is_train, features = examples(
        sample_dir, lambda rows: rows["repurchased"].isin([0, 1]), with_categories=True
    )
    labels = rows["repurchased"].to_numpy()
    weights = np.zeros(features.shape[1])
    x_train = features[is_train]
    for _ in range(12):
        p = 1 / (1 + np.exp(-x_train @ weights))
        weights += np.linalg.lstsq(
            x_train.T * (p * (1 - p)) @ x_train,
            x_train.T @ (labels[is_train] - p),
            rcond=1e-10,
        )[0]

    result = (
        train_classifier(spark, sample_dir, output_dir=str(tmp_path))
        .orderBy("observation_id")
        .toPandas()
    )
    assert list(result["observation_id"]) == list(rows["observation_id"][~is_train])
    assert list(result["predicted"]) == list(result["probability"] >= 0.5)
    auc = roc_auc(labels[~is_train], result["probability"])
    assert (
        auc >= roc_auc(labels[~is_train], features[~is_train] @ weights) - 0.002 > 0.6
    )

    logged_models = TableFolder(spark, f"{tmp_path}/repurchase_classifier").read(
        "logged_models"
    )
    logged_metrics = logged_models.select(
        model_metric("eval", "roc_auc"),
        model_metric("eval", "accuracy"),
        model_metric("train", "log_loss"),
    )
    logged_auc, accuracy, training_loss = logged_metrics.first()
    assert logged_auc == pytest.approx(auc, abs=1e-12)
    assert accuracy == pytest.approx(
        (result["predicted"] == result["repurchased"]).mean()
    )
    assert 0 < training_loss < math.log(2)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_sweep_matches_closed_form_ridge_regression(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    rows, is_train, features = examples(
        data_dir, has_finite_spend, with_categories=False
    )
    target = rows["next_spend"].to_numpy()
    x_train = features[is_train]
    expected = []
    for alpha in ("0", "0.1", "0.5", "1"):
        penalty = float(alpha) * len(x_train) * np.diag([0, 1, 1, 1])
        errors = (
            features
            @ np.linalg.solve(
                x_train.T @ x_train + penalty, x_train.T @ target[is_train]
            )
            - target
        )
        for dataset, mask in (("train", is_train), ("test", ~is_train)):
            mse = np.mean(errors[mask] ** 2)
            scores = (
                math.sqrt(mse),
                np.abs(errors[mask]).mean(),
                1 - mse / target[mask].var(),
            )
            expected.append((alpha, dataset, int(mask.sum()), *map(float, scores)))
    assert_same_rows(
        regression_sweep(spark, data_dir, output_dir=str(tmp_path)), expected
    )

    sweep_folder = TableFolder(spark, f"{tmp_path}/spend_sweep")
    test_errors = [
        (alpha, rmse) for alpha, dataset, _, rmse, *_ in expected if dataset == "test"
    ]
    assert_same_rows(
        sweep_folder.read("experiment_runs").select(
            param("alpha"), metric("test_rmse")
        ),
        test_errors,
    )
    held_out = read_table(spark, data_dir, "observations").where(
        F.col("observation_id").isin(rows["observation_id"][~is_train].tolist())
    )
    scored = load_model(sweep_folder).score(
        held_out.distinct(), lambda name: open_table(spark, data_dir, name)
    )
    rmse = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("next_spend")) ** 2))
    ).first()[0]
    assert rmse == pytest.approx(min(error for _, error in test_errors))


def test_scores_match_least_squares(spark, sample_dir):
    rows, is_train, features = examples(
        sample_dir, has_finite_spend, with_categories=True
    )
    expected = (
        features
        @ np.linalg.lstsq(
            features[is_train], rows["next_spend"][is_train], rcond=1e-10
        )[0]
    )
    scored = batch_scoring(spark, sample_dir).toPandas().set_index("observation_id")
    assert (
        len(scored) == read_table(spark, sample_dir, "observations").distinct().count()
    )
    assert set(scored.index[scored["used_for_training"]]) == set(
        rows["observation_id"][is_train]
    )
    assert list(scored["prediction"][rows["observation_id"]]) == pytest.approx(
        expected, abs=0.05
    )


def test_edge_case_rows_get_finite_predictions(spark, odd_dir):
    assert np.isfinite(batch_scoring(spark, odd_dir).toPandas()["prediction"]).all()
    probabilities = train_classifier(spark, odd_dir).toPandas()["probability"]
    assert len(probabilities) and probabilities.between(0, 1).all()


def visit(number, month, **values):
    return {
        "observation_id": number,
        "customer_id": 1,
        "observed_at": datetime(2025, month, 1),
        **values,
    }


@pytest.mark.parametrize("channels", [400, 5000])
def test_high_cardinality_features_get_a_weight_per_category(
    spark, workspace, channels
):
    def make_fields(observation_id):
        base_spend = observation_id % channels * 37 % 101
        return {
            "channel": f"c{observation_id % channels}",
            "next_spend": base_spend + observation_id % 3 / 10,
            "repurchased": base_spend % 2,
        }

    workspace.add("customer_features", [])
    workspace.add(
        "observations",
        [
            visit(n, 1 if n < 3 * channels else 6, **make_fields(n))
            for n in range(4 * channels)
        ],
    )
    scored = (
        batch_scoring(spark, workspace.data).where("NOT used_for_training").toPandas()
    )
    assert (
        len(scored) == channels
        and (scored["prediction"] - scored["next_spend"]).abs().max() < 0.11
    )
    classified = train_classifier(spark, workspace.data).toPandas()
    assert (
        len(classified) == channels
        and (classified["predicted"] == classified["repurchased"]).all()
    )


def test_roc_auc_is_exact_for_tiny_and_tied_scores(spark, as_if_large):
    tiny_scores = [("tiny", i * 1e-7, int(i >= 50)) for i in range(100)]
    tied_scores = [
        ("tied", 0.5, 0),
        ("tied", 0.5, 1),
        ("tied", 0.2, 0),
        ("tied", 0.1, 1),
    ]
    scored = literal_table(
        spark,
        tiny_scores + tied_scores,
        "dataset STRING, probability DOUBLE, label INT",
    )
    assert_same_rows(
        classification_metrics(scored, "label").select("dataset", "roc_auc"),
        [("tiny", 1.0), ("tied", 0.375)],
    )


def test_saved_and_retrained_models_score_held_out_rows_without_leakage(
    spark, workspace
):
    workspace.add("customer_features", [{"customer_id": 1, "age": 30}])
    workspace.add(
        "observations",
        [visit(n, 1, basket_value=float(n), next_spend=2.0 * n + 1) for n in range(20)],
    )
    with pytest.raises(InvalidInput, match="no model"):
        batch_scoring(spark, workspace.data, retrain=False, output_dir=workspace.output)
    batch_scoring(spark, workspace.data, output_dir=workspace.output)

    workspace.add(
        "observations",
        [
            visit(100, 6, basket_value=50.0, next_spend=1e9, channel="new"),
            visit(101, 6),
        ],
    )
    for retrain in (False, True):
        scored = batch_scoring(
            spark, workspace.data, retrain=retrain, output_dir=workspace.output
        )
        held_out = (
            scored.where("NOT used_for_training").orderBy("observation_id").collect()
        )
        assert [row.prediction for row in held_out] == pytest.approx(
            [101, 20], abs=0.01
        )


def test_single_class_or_empty_training_set_yields_constant_model(spark, workspace):
    workspace.add("customer_features", [])
    workspace.add(
        "observations",
        [visit(n, 1, repurchased=1) for n in range(8)]
        + [visit(9, 6, repurchased=0, next_spend=1.0)],
    )
    assert_same_rows(train_classifier(spark, workspace.data), [(9, 0, 0.9, 1)])
    assert_same_rows(
        batch_scoring(spark, workspace.data).select("prediction").distinct(), [(0.0,)]
    )
    assert regression_sweep(spark, workspace.data).isEmpty()


def test_sweep_with_constant_features_predicts_the_mean(spark, workspace):
    workspace.add("customer_features", [])
    spends = [(1, 1.0), (1, 3.0), (6, 5.0)]
    workspace.add(
        "observations",
        [
            visit(n, month, basket_value=0.1, next_spend=spend)
            for n, (month, spend) in enumerate(spends)
        ],
    )
    assert_same_rows(
        regression_sweep(spark, workspace.data, alphas=["0"]),
        [("0", "train", 2, 1.0, 1.0, 0.0), ("0", "test", 1, 3.0, 3.0, None)],
    )


@pytest.mark.parametrize("job", [train_classifier, regression_sweep, batch_scoring])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_held_out_fares_are_predicted_from_route(spark, workspace):
    rng = random.Random(2)
    routes = [(rng.randrange(6), rng.randrange(6)) for _ in range(4000)]
    trips = [
        (n, a, b, 3 + 2 * abs(a - b) + 10 * (a == 0) + rng.uniform(-0.5, 0.5))
        for n, (a, b) in enumerate(routes)
    ]
    edge_cases = [
        (-n, *route)
        for n, route in enumerate(
            [(1, 1, None), (1, 1, math.nan), (1, 1, -1e6), (None, 1, 5.0)] * 5, 1
        )
    ]
    columns = ("trip_id", "pickup_zone", "dropoff_zone", "fare")
    schema = "trip_id INT, pickup_zone INT, dropoff_zone INT, fare DOUBLE"
    workspace.add(
        "taxi_trips",
        [dict(zip(columns, trip)) for trip in trips + edge_cases + trips[:50]],
        schema,
    )

    predictions = fare_prediction(
        spark, workspace.data, output_dir=workspace.output
    ).toPandas()
    assert (
        predictions["trip_id"].is_unique
        and np.isfinite(predictions["predicted_fare"]).all()
    )
    valid_trips = predictions[predictions["trip_id"] >= 0]
    assert len(valid_trips) == pytest.approx(800, abs=100)
    assert (valid_trips["predicted_fare"] - valid_trips["fare"]).abs().mean() < 0.35

    model = FareModel.load(TableFolder(spark, f"{workspace.output}/fare_model"))
    unseen_routes = literal_table(
        spark, [(0, 99), (99, 99)], "pickup_zone INT, dropoff_zone INT"
    )
    expensive_zone_fare, unknown_zone_fare = (
        row.predicted_fare
        for row in model.predict(unseen_routes).orderBy("pickup_zone").collect()
    )
    assert expensive_zone_fare > unknown_zone_fare + 5
    assert unknown_zone_fare == model.mean_fare


def test_fare_model_outperforms_median_baseline_on_sample_data(spark, sample_dir):
    predictions = (
        fare_prediction(spark, sample_dir)
        .where("fare > 0 AND NOT isnan(fare)")
        .toPandas()
    )
    fares = predictions["fare"]
    assert (predictions["predicted_fare"] - fares).abs().median() < 0.8 * (
        fares - fares.median()
    ).abs().median()
