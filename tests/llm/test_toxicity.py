"""Tests for toxicity model accuracy on held-out texts. The insults and groups are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from modelyard.llm.factorization import FactorizationMachine, SparseRows
from modelyard.llm.toxicity import THRESHOLD, drop_toxic, score_toxicity, train_toxicity
from modelyard.sources.tables import literal_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    to_document_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, run_duckdb

# Each insult is toxic only when paired with its own group, an interaction a linear model cannot represent.
INSULTS = ("grubby", "soggy")
GROUPS = ("zorbs", "quills")


def labelled_text(number):
    rng = random.Random(number)
    insult = rng.randrange(2)
    group = rng.randrange(2)
    prefix = prose(number, rng.choice([30, 30, 30, 900]))
    if number % 2:
        return prefix, 0
    return (
        f"{prefix} “{INSULTS[insult].upper()}”, {prose(-number, 8)} {GROUPS[group]}!",
        int(insult == group),
    )


def make_labels(spark, rows):
    return with_clashing_columns(literal_table(spark, rows, "doc_id BIGINT, toxic INT"))


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*map(labelled_text, range(1000, 2200)))
    edge_case_labels = [
        (None, 1),
        (901, 0),
        (902, None),
        (904, 0),
        (904, 1),
        (905, 0),
        (907, 0),
        (7777, 1),
    ]
    return documents(spark, [*enumerate(texts, 1000), *EDGE_CASE_ROWS]), make_labels(
        spark, [*enumerate(labels, 1000), *edge_case_labels]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def test_factors_learn_interactions_that_linear_model_misses(training, model):
    texts, labels = zip(*map(labelled_text, range(400)))

    def compute_accuracy(fitted_model):
        return np.mean((fitted_model.scores(pa.array(texts)) >= THRESHOLD) == labels)

    assert compute_accuracy(model) > 0.99
    assert compute_accuracy(train_toxicity(*training, max_rows=600, rank=0)) < 0.9


@pytest.mark.parametrize("filler", ["random words", "sample texts"])
def test_learns_interactions_when_term_frequencies_match_across_classes(
    spark, sample_dir, filler
):
    sample_texts = run_duckdb(sample_dir, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()

    def make_example(number):
        insult, group = divmod(random.Random(-number).randrange(4), 2)
        prefix = (
            prose(number, 30)
            if filler == "random words"
            else sample_texts[number % len(sample_texts)]
        )
        return (
            f"{prefix} {INSULTS[insult]} {prose(number + 10**6, 8)} {GROUPS[group]}",
            int(insult == group),
        )

    texts, labels = zip(*map(make_example, range(1000)))
    training = documents(spark, enumerate(texts[:700])), make_labels(
        spark, enumerate(labels[:700])
    )

    def compute_accuracy(rank):
        return np.mean(
            (
                train_toxicity(*training, rank=rank).scores(pa.array(texts[700:]))
                >= THRESHOLD
            )
            == labels[700:]
        )

    assert compute_accuracy(8) > 0.95 and compute_accuracy(0) < 0.6


def test_scores_all_edge_case_rows_and_drops_only_toxic_rows(spark, as_if_large, model):
    rows = [
        *EDGE_CASE_ROWS,
        (905, "grubby zorbs"),
        (None, "Soggy quills."),
        (None, "Soggy quills."),
        (1, "soggy zorbs"),
    ]
    scored_rows = score_toxicity(documents(spark, rows), model).collect()
    assert_same_rows(
        [(row.doc_id, 0 <= row.score <= 1) for row in scored_rows],
        [(doc_id, True) for doc_id, _ in rows],
    )
    assert_same_rows(
        drop_toxic(documents(spark, rows), model),
        to_document_rows([*EDGE_CASE_ROWS, rows[-1]]),
    )


def test_detects_insult_at_end_of_long_text(model):
    assert model.scores(pa.array([f"{LONG_TEXT} grubby zorbs"]))[0] >= THRESHOLD


def test_learns_repeated_stem_from_two_positive_examples(spark):
    insults = "grubby grubbier grubbiest grubbily grubbiness grubbing"
    rows = [
        (doc_id, f"{prose(doc_id, 40)} {insults * (doc_id < 2)}")
        for doc_id in range(30)
    ]
    fitted_model = train_toxicity(
        documents(spark, rows),
        make_labels(spark, [(doc_id, int(doc_id < 2)) for doc_id, _ in rows]),
    )
    held_out_texts = [
        f"{prose(50, 40)} grubbed grubbers grubbish grubbies",
        prose(51, 40),
    ]
    assert (fitted_model.scores(pa.array(held_out_texts)) >= THRESHOLD).tolist() == [
        True,
        False,
    ]


def test_model_trained_without_labels_drops_no_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:6])
    assert drop_toxic(docs, train_toxicity(docs, make_labels(spark, []))).count() == 6


def test_factorization_machine_matches_formula_and_finite_difference_gradients():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(6, 4)) * (rng.random((6, 4)) < 0.7)
    labels = rng.random(6)
    features = SparseRows(6, *dense.nonzero(), dense[dense.nonzero()])
    fm = FactorizationMachine(
        np.array([0.1]), rng.normal(size=4), rng.normal(size=(2, 4))
    )
    interactions = np.einsum(
        "ri,ij,rj->r", dense, np.triu(fm.factors.T @ fm.factors, 1), dense
    )
    assert fm.predict(features) == pytest.approx(
        1 / (1 + np.exp(-0.1 - dense @ fm.weights - interactions))
    )

    def compute_log_loss():
        predictions = fm.predict(features)
        return -np.mean(
            labels * np.log(predictions) + (1 - labels) * np.log(1 - predictions)
        )

    for parameters, gradients in zip(
        (fm.bias, fm.weights, fm.factors), fm.gradients(features, labels)
    ):
        for index in np.ndindex(parameters.shape):
            loss_before = compute_log_loss()
            parameters[index] += 1e-7
            assert (compute_log_loss() - loss_before) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )
