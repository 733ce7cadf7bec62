"""Tests for feature lookups, train/eval splits and ad hoc SQL."""

from __future__ import annotations

import json
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.operators.lookups import FeatureEnricher, FeatureLookup
from modelyard.operators.splits import is_held_out
from modelyard.plans.training.exploration import sql_query
from modelyard.plans.training.training_sets import dataset_split, training_set
from modelyard.sources.tables import literal_table, read_table
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark):
    table_specs = {
        "people": (
            [(1, "gold", 40), (2, None, None), (None, "a", 1), (None, "b", 2)],
            "id INT, tier STRING, age INT",
        ),
        "stays": (
            [(1, "x", 0.5), (1, "y", 1.5)],
            "person BIGINT, place STRING, `nights.mean` DOUBLE",
        ),
    }
    return lambda name: literal_table(spark, *table_specs[name])


@pytest.fixture(scope="module")
def spine(spark):
    return literal_table(
        spark,
        [("y", 1), ("y", 1), ("x", 2), ("x", 3), ("x", None)],
        "place STRING, id INT",
    )


def test_defaults_apply_only_to_unmatched_keys(spine, tables, either_size):
    lookups = [
        FeatureLookup(
            "people", "id", ["age", "tier"], {"age": 18}, found_column="known"
        ),
        FeatureLookup(
            "stays",
            ["id", "place"],
            table_key=["person", "place"],
            default_values={"nights.mean": 0},
        ),
    ]
    enriched_df = FeatureEnricher(lookups, tables).apply(spine)
    assert enriched_df.columns == ["place", "id", "age", "tier", "known", "nights.mean"]
    assert_same_rows(
        enriched_df,
        [
            ("y", 1, 40, "gold", True, 1.5),
            ("y", 1, 40, "gold", True, 1.5),
            ("x", 2, None, None, True, 0.0),
            ("x", 3, 18, None, False, 0.0),
            ("x", None, 18, None, False, 0.0),
        ],
    )


@pytest.mark.parametrize(
    "lookups, complaint",
    [
        ([FeatureLookup("people", "id", ["height"])], "no column height"),
        ([FeatureLookup("stays", "id")], "stays has no column id"),
        (
            [FeatureLookup("people", "person", table_key="id")],
            "spine has no column person",
        ),
        (
            [FeatureLookup("stays", "id", ["nights.mean"], table_key="person")],
            'repeats the key {"person":1}',
        ),
        (
            [FeatureLookup("people", "id"), FeatureLookup("people", "id", ["AGE"])],
            "would be named age",
        ),
        (
            [FeatureLookup("people", "id", ["age"], {"tier": "bronze"})],
            "defaults for tier",
        ),
        ([FeatureLookup("people", "id", ["age"], {"age": [1]})], "does not fit"),
        (
            [FeatureLookup("stays", "id", table_key=["person", "place"])],
            "as many spine keys",
        ),
    ],
)
def test_rejects_invalid_lookups(spine, tables, lookups, complaint):
    with pytest.raises(InvalidInput, match=complaint):
        FeatureEnricher(lookups, tables).apply(spine)


def test_lookups_round_trip_through_config_file(spark, workspace, tmp_path):
    workspace.add("visits", [{"shop": 1}, {"shop": 2}], "shop INT")
    workspace.add("shops", [{"id": 1, "size": 9}], "id INT, size INT")
    config_path = tmp_path / "lookups.json"
    config_path.write_text(
        json.dumps(
            {
                "feature_lookups": [
                    FeatureLookup("shops", "shop", None, {"size": 0}, "id").to_dict()
                ]
            }
        )
    )
    df = training_set(
        spark,
        workspace.data,
        spine_table="visits",
        spine_columns=["shop"],
        config_file=str(config_path),
    )
    assert_same_rows(df, [(1, 9), (2, 0)])


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_split_ratio_is_consistent_across_months_and_labels(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    observations_df = read_table(spark, data_dir, "observations")
    split_df = dataset_split(spark, data_dir)
    assert_same_rows(
        split_df.drop("split"), observations_df.groupBy("observation_id").count()
    )
    joined_df = observations_df.distinct().join(split_df, "observation_id")
    for group in (F.lit("all"), F.month("observed_at"), F.col("repurchased")):
        for _, n_rows, n_eval in (
            joined_df.groupBy(group)
            .agg(F.count("*"), F.count_if(F.col("split") == "eval"))
            .collect()
        ):
            assert abs(n_eval - 0.2 * n_rows) <= 2 * math.sqrt(n_rows)


def test_split_depends_only_on_key_percentage_and_seed(spark):
    def get_eval_ids(df, percentage=20, seed=0):
        return {
            row.id
            for row in df.filter(is_held_out(F.col("id"), percentage, seed)).collect()
            if row.id < 500
        }

    eval_ids = get_eval_ids(spark.range(500))
    assert eval_ids == get_eval_ids(
        spark.range(900).repartition(7).select(F.col("id").cast("int"))
    )
    assert eval_ids != get_eval_ids(spark.range(500), seed=1)
    assert (
        set()
        == get_eval_ids(spark.range(500), 0)
        < eval_ids
        < get_eval_ids(spark.range(500), 100)
        == set(range(500))
    )


@pytest.mark.parametrize("percentage", [-0.01, 100.01, math.nan])
def test_rejects_out_of_range_percentage(spark, sample_dir, percentage):
    with pytest.raises(InvalidInput):
        dataset_split(spark, sample_dir, percentage=percentage)


def test_parameter_binding_prevents_sql_injection(spark, workspace):
    # Synthetic SQL injection payload for this test.
    payload = "web' OR '1'='1 \\ ${env:HOME}"
    ts = datetime(2025, 3, 9, 2, 30)
    channels = enumerate([payload, "web"])
    workspace.add(
        "observations",
        [
            {"observation_id": n, "channel": channel, "observed_at": ts}
            for n, channel in channels
        ],
    )
    query = "SELECT observation_id FROM Observations WHERE channel = :channel AND observed_at = :at"
    assert_same_rows(
        sql_query(
            spark, workspace.data, text=query, parameters={"channel": payload, "at": ts}
        ),
        [(0,)],
    )
    assert not spark.catalog.tableExists("observations")
