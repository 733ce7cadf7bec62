"""Tests for jobs that run SQL from the registry: view publishing, stored lookups and dataset materialization."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.expected_sql import expected_sql
from modelyard.operators import lookups as lookup_operator
from modelyard.plans.registry.sync import registry_sync
from modelyard.plans.training.customer_profiles import feature_table_publish
from modelyard.plans.training.datasets import (
    DATASETS,
    dataset_catalog_publish,
    dataset_materialize,
)
from modelyard.plans.training.exploration import sql_query
from modelyard.plans.training.refresh import dataset_refresh
from modelyard.plans.training.spines import nested_spines_materialize
from modelyard.plans.training.stored_lookups import (
    RecipeBuilder,
    load_registry_views,
    stored_lookup_training_set,
)
from modelyard.sources.folders import TableFolder, replace
from modelyard.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    project_fields,
    request,
    collect_sorted_rows,
    run_duckdb,
    stopping_at_commit,
    watching_writes,
)

SPINE_SQL = "SELECT observation_id, customer_id, repurchased AS label FROM observations"
VISITS = "SELECT customer_id, count(*) AS visits FROM observations GROUP BY customer_id"
FEATURE_TABLE = "spark_catalog.shop.customer_features"


@pytest.fixture
def registry(spark, workspace):
    """Return a function that builds a workspace whose project ``p`` has the given schema, definitions and lookups."""

    def build_workspace(schema, definitions, lookups=()):
        workspace.add(
            "projects",
            [
                {"id": 1, **project_fields("p", schema)},
                {"id": 2, **project_fields("p", "twin")},
            ],
        )
        workspace.add(
            "eol_definitions",
            (
                {"id": n, "project_id": 1, "name": name, "sql_definition": sql}
                for n, (name, sql) in enumerate(definitions, 1)
            ),
        )
        workspace.add(
            "feature_lookups",
            (
                {
                    "id": n,
                    "project_id": 1,
                    "name": f"lookup {n}",
                    "eol_id": eol_id,
                    "features": tables,
                }
                for n, (eol_id, tables) in enumerate(lookups, 1)
            ),
        )
        workspace.add("customer_features", [{"customer_id": 1, "age": 30}])
        visits = [
            {
                "observation_id": n,
                "customer_id": [1, 2, None][n % 3],
                "repurchased": n % 2,
            }
            for n in range(30)
        ]
        return workspace.add("observations", visits * 2)

    return build_workspace


def test_registry_sync_publishes_saved_definitions_as_views(spark, registry):
    save_request = request(
        1, "save_eol", project_id=1, name="top", sql_definition="FROM syncing.spine"
    )
    workspace = registry("syncing", [("spine", SPINE_SQL)]).add(
        "write_requests", [save_request]
    )
    registry_sync(spark, workspace.data, publish_views=True)
    assert spark.table("syncing.top").count() == 60


def test_nested_views_resolve_from_registry_instead_of_catalog(spark, registry):
    chained_views = [
        (f"v{n}", f"SELECT v{n - 1}.* FROM nesting.v{n - 1}" if n else SPINE_SQL)
        for n in range(30)
    ]
    edge_case_views = [
        (
            "observations",
            "SELECT observation_id FROM spark_catalog.shop.observations LIMIT 1",
        ),
        (
            "both",
            "SELECT '🙂' AS label FROM observations a, `spark_catalog`.nesting.observations b, Absent.far.one;",
        ),
        ("ring", "FROM nesting.ring"),
        ("lost", "FROM nesting.only_published"),
    ]
    workspace = registry(
        "nesting",
        chained_views + edge_case_views,
        [(eol_id, []) for eol_id in (30, 30, 32, 33, 34, 99)],
    )
    workspace.add(
        "projects", [{"id": 3, **project_fields("q", "far"), "catalog": "absent"}]
    )
    workspace.add(
        "eol_definitions",
        [{"id": 50, "project_id": 3, "name": "one", "sql_definition": "SELECT 1 AS n"}],
    )
    spark.sql("CREATE SCHEMA nesting")
    for name in ("v3", "only_published"):
        spark.sql(f"CREATE VIEW nesting.{name} AS SELECT 1 AS label")
    assert_same_rows(
        nested_spines_materialize(spark, workspace.data),
        [
            (30, 2, True, ["observation_id", "customer_id", "label"], 60, 30.0),
            (32, 1, True, ["label"], 60, None),
            *((eol_id, 1, False, None, None, None) for eol_id in (33, 34)),
        ],
    )
    assert_same_rows(
        nested_spines_materialize(spark, workspace.data, eol_ids=[50]),
        [(50, 0, True, ["n"], 1, None)],
    )


def test_view_shared_by_lookups_is_materialized_and_validated_once(
    spark, registry, monkeypatch
):
    workspace = registry(
        "sharing",
        [
            ("spine", SPINE_SQL),
            ("visits", VISITS.replace("observations", "sharing.spine")),
        ],
    )
    builder = RecipeBuilder(
        load_registry_views(
            spark, workspace.data, "spark_catalog.shop", ["observations"]
        ),
        "customer_id",
    )
    writes = []
    key_checks = []
    original_check = lookup_operator.repeated_keys
    monkeypatch.setattr(
        lookup_operator,
        "repeated_keys",
        lambda *args: key_checks.append(args) or original_check(*args),
    )
    with watching_writes(writes.append):
        training_sets = [
            builder.build("FROM sharing.spine", ["spark_catalog.sharing.visits"])
            for _ in range(50)
        ]
    assert (
        len(writes),
        len(key_checks),
        training_sets[-1].filter("visits = 20").count(),
    ) == (1, 1, 40)


def test_data_error_in_lookup_view_raises_instead_of_returning_empty_training_set(
    spark, registry
):
    definitions = [
        ("spine", SPINE_SQL),
        ("ratio", "SELECT customer_id, 1 / (age - 30) AS ratio FROM customer_features"),
    ]
    workspace = registry(
        "dividing", definitions, [(1, ["spark_catalog.dividing.ratio"])]
    )
    with pytest.raises(ArithmeticException):
        stored_lookup_training_set(
            spark, workspace.data, project="p", lookup="lookup 1"
        )


# These SQL commands are synthetic test inputs.
@pytest.mark.parametrize(
    "text",
    [
        "DROP VIEW default.kept",
        "SELECT 1); DROP VIEW default.kept; (SELECT 1",
        "BEGIN DROP VIEW default.kept; END",
    ],
)
def test_user_sql_must_be_single_query(spark, sample_dir, text):
    spark.sql("CREATE OR REPLACE VIEW default.kept AS SELECT 1 AS one")
    with pytest.raises(InvalidInput, match="not one query"):
        sql_query(spark, sample_dir, text=text)
    assert_same_rows(sql_query(spark, sample_dir, text="FROM default.kept;\n"), [(1,)])


def test_datasets_are_published_to_catalog_per_project(spark, registry, tmp_path):
    config_path = tmp_path / "registry.json"
    config_path.write_text(
        json.dumps(
            {
                "database": {
                    "catalog": "spark_catalog",
                    "schema": "sets",
                    "location": str(tmp_path / "a b"),
                }
            }
        )
    )
    workspace = registry(
        "naming",
        [("spine", SPINE_SQL)],
        [(1, [FEATURE_TABLE]), (1, ["a.b.c"]), (9, None)],
    )
    workspace.add("projects", [{"id": 3, **project_fields("q", "second")}])

    def publish(project, **options):
        dataset_catalog_publish(
            spark,
            workspace.data,
            project=project,
            config_file=str(config_path),
            **options,
        )
        return spark.table("sets.datasets").orderBy("id").collect()

    with stopping_at_commit(folder="lookup_1"):
        publish("p")
    initial_entries = publish("p")
    workspace.add(
        "feature_lookups", [{"id": 0, "project_id": 3, "name": "later", "eol_id": 1}]
    )
    all_entries = publish("q", percentage=100)
    assert all_entries[:2] == initial_entries and (
        all_entries[2].percentage,
        all_entries[2].eval_rows,
    ) == (100, 60)
    assert [
        (row.id, row.lookup_id, row.feature_tables, row.total_rows)
        for row in all_entries
    ] == [(1, 1, [FEATURE_TABLE], 60), (2, 2, ["a.b.c"], None), (3, 0, [], 60)]
    for row, schema in ((all_entries[0], "naming"), (all_entries[2], "second")):
        assert row.training_table_name.startswith(f"spark_catalog.{schema}.")
        counts = [
            spark.sql(f"FROM {name}").count()
            for name in (row.training_table_name, row.eval_table_name)
        ]
        assert counts == [60 - row.eval_rows, row.eval_rows]


def test_sample_lookup_matches_reference_with_large_table_plan(
    spark, sample_dir, as_if_large
):
    expected = run_duckdb(sample_dir, expected_sql(stored_lookup_training_set))
    assert_same_rows(stored_lookup_training_set(spark, sample_dir), expected)


def test_lookup_view_resolves_to_latest_definition(spark, registry):
    definitions = [
        ("spine", SPINE_SQL),
        ("visits", "SELECT broken"),
        ("Visits", VISITS),
    ]
    workspace = registry(
        "newest", definitions, [(1, [" spark_catalog.newest.VISITS", FEATURE_TABLE])]
    )
    training_set_df = stored_lookup_training_set(
        spark, workspace.data, project="p", lookup="lookup 1"
    )
    assert_same_rows(
        training_set_df.groupBy("customer_id", "visits", "age").count(),
        [(1, 20, 30, 20), (2, 20, None, 20), (None, None, None, 20)],
    )


@pytest.mark.parametrize("job", [stored_lookup_training_set, dataset_materialize])
def test_unknown_project_returns_no_rows(spark, registry, job):
    assert job(
        spark, registry("unknown", [("spine", SPINE_SQL)], [(1, [])]).data, project="P"
    ).isEmpty()


def test_invalid_datasets_stay_pending_without_blocking_others(spark, registry):
    definitions = [
        ("spine", SPINE_SQL),
        ("command", "SHOW TABLES"),
        ("unlabelled", "SELECT observation_id FROM observations"),
        (
            "dividing",
            "SELECT observation_id, 1 / repurchased AS label FROM observations",
        ),
    ]
    invalid_lookups = [
        (2, []),
        (3, []),
        (4, []),
        (1, ["a.b.c"]),
        (1, [None]),
        (1, [FEATURE_TABLE, FEATURE_TABLE]),
    ]
    workspace = registry(
        "unusable", definitions, [(1, None), (None, []), (99, []), *invalid_lookups]
    )
    report_df = dataset_materialize(spark, workspace.data, project="p")
    assert_same_rows(
        report_df.select("lookup_id", "materialized", "total_rows", "label_sum"),
        [
            (1, True, 60, 30.0),
            *((lookup_id, False, None, None) for lookup_id in range(4, 10)),
        ],
    )


def test_train_and_eval_splits_are_complete_and_disjoint(spark, sample_dir):
    dataset = (
        dataset_materialize(spark, sample_dir)
        .filter("name = 'repeat purchase inputs'")
        .first()
    )
    train_df = spark.table(dataset.training_table_name)
    eval_df = spark.table(dataset.eval_table_name)
    expected = run_duckdb(sample_dir, expected_sql(stored_lookup_training_set))
    assert_same_rows(train_df.unionByName(eval_df), expected)
    assert train_df.join(eval_df, "observation_id").isEmpty()
    assert (dataset.column_names, dataset.total_rows) == (
        expected.column_names,
        expected.num_rows,
    )
    assert (dataset.label_sum, dataset.eval_rows) == (
        sum(expected["label"].to_pylist()),
        eval_df.count(),
    )
    assert abs(dataset.eval_rows - 0.2 * dataset.total_rows) <= 3 * math.sqrt(
        dataset.total_rows
    )


def test_rerun_after_interruption_writes_only_pending_datasets(spark, registry):
    workspace = registry(
        "stopped", [("spine", SPINE_SQL)], [(1, []), (1, [FEATURE_TABLE])]
    )
    with stopping_at_commit(folder="lookup_2"):
        dataset_materialize(
            spark,
            workspace.data,
            project="p",
            percentage=50,
            output_dir=workspace.output,
        )
    entries_df = TableFolder(spark, f"{workspace.output}/datasets").read(DATASETS)
    assert_same_rows(
        entries_df.select("materialized", "target", "percentage"),
        [(True, "label", 50.0), (False, "label", 50.0)],
    )

    report_df = dataset_materialize(
        spark, workspace.data, project="p", percentage=50, output_dir=workspace.output
    )
    assert_same_rows(
        report_df.select("lookup_id", "materialized", "total_rows"),
        [(1, True, 60), (2, True, 60)],
    )
    assert [
        TableFolder(spark, f"{workspace.output}/datasets/lookup_{n}").version
        for n in (1, 2)
    ] == [1, 1]


def test_stored_lookup_can_reference_published_feature_table(spark, registry):
    workspace = registry(
        "profiled", [("spine", SPINE_SQL)], [(1, ["spark_catalog.profiled.Customers"])]
    )
    feature_table_publish(
        spark, workspace.data, table_name="spark_catalog.profiled.customers"
    )
    training_set_df = stored_lookup_training_set(
        spark, workspace.data, project="p", lookup="lookup 1"
    )
    assert_same_rows(
        training_set_df.groupBy("age", "visit_count").count(),
        [(30, 0, 20), (None, None, 40)],
    )


def update_row_in_place(spark, workspace, table, row_id, **values):
    df = read_table(spark, workspace.data, table)
    is_target_row = F.col("id") == row_id
    changes = {
        name: F.when(is_target_row, F.lit(value)).otherwise(F.col(name))
        for name, value in values.items()
    }
    TableFolder(spark, f"{workspace.data}/{table}").commit(
        replace(table, df.withColumns(changes))
    )


def test_rerun_materializes_corrected_lookup_with_same_dataset_id(spark, registry):
    workspace = registry(
        "corrected", [("spine", SPINE_SQL)], [(1, [FEATURE_TABLE[:-1]])]
    )
    assert (
        not dataset_materialize(
            spark, workspace.data, project="p", output_dir=workspace.output
        )
        .first()
        .materialized
    )
    update_row_in_place(
        spark, workspace, "feature_lookups", 1, features=[FEATURE_TABLE]
    )
    dataset_materialize(spark, workspace.data, project="p", output_dir=workspace.output)
    entries_df = TableFolder(spark, f"{workspace.output}/datasets").read(DATASETS)
    assert_same_rows(
        entries_df.select("id", "feature_tables", "materialized", "total_rows"),
        [(1, [FEATURE_TABLE], True, 60)],
    )


def test_refresh_rebuilds_only_stale_datasets(spark, registry):
    definitions = [
        ("spine", SPINE_SQL),
        ("visits", "FROM fresh.counted"),
        ("counted", VISITS),
    ]
    workspace = registry(
        "fresh",
        definitions,
        [(1, [FEATURE_TABLE]), (1, ["spark_catalog.fresh.visits"]), (1, ["a.b.c"])],
    )

    def refresh(**options):
        options |= {"project": "p", "lookup": "lookup 1", "output_dir": workspace.data}
        return [
            row[1:]
            for row in collect_sorted_rows(
                dataset_refresh(spark, workspace.data, **options).drop("column_names")
            )
        ]

    def open_splits(lookup_id):
        return TableFolder(spark, f"{workspace.data}/datasets/lookup_{lookup_id}")

    failed_row = ("failed", None, None, None)
    assert refresh(tables=None) == [
        ("kept", 60, 0, 600),
        ("kept", 60, 0, 0),
        failed_row,
    ]
    eval_ids = collect_sorted_rows(
        open_splits(1).read("evaluation").select("observation_id")
    )
    with stopping_at_commit(folder="datasets/lookup_1"):
        refresh()
    assert refresh(tables=None) == [
        ("rebuilt", 60, 40, 1320),
        ("kept", 60, 0, 0),
        failed_row,
    ]
    assert (
        collect_sorted_rows(open_splits(1).read("evaluation").select("observation_id"))
        == eval_ids
    )
    training_set_df = stored_lookup_training_set(
        spark, workspace.data, project="p", lookup="lookup 1"
    )
    assert_same_rows(
        training_set_df,
        open_splits(1).read("training").union(open_splits(1).read("evaluation")),
    )

    update_row_in_place(
        spark,
        workspace,
        "eol_definitions",
        3,
        sql_definition=VISITS.replace("visits", "age"),
    )
    assert refresh() == [("kept", 60, 40, 1320), ("rebuilt", 60, 0, 800), failed_row]
    misspelled_specs = [
        {
            "table_name": FEATURE_TABLE,
            "lookup_key": "customer_id",
            "feature_names": ["aeg"],
        }
    ]
    assert refresh(tables=misspelled_specs, rebuild=["lookup 2"]) == [
        failed_row,
        ("rebuilt", 60, 0, 800),
        failed_row,
    ]
    assert (open_splits(1).version, open_splits(2).version) == (2, 3)
    entries_df = TableFolder(spark, f"{workspace.data}/datasets").read(DATASETS)
    assert_same_rows(
        entries_df.select("id", "lookup_id", "materialized"),
        [(1, 1, True), (2, 2, True), (3, 3, False)],
    )
