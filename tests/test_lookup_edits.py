"""Edits to stored lookups, checked against a reference implementation that applies requests sequentially."""

from __future__ import annotations

import random

import pytest

from modelyard.plans.registry.lookup_changes import (
    LIST_ACTIONS,
    edit_table_lists,
    replay_lookup_requests,
)
from modelyard.sources.tables import read_tables
from tests.support import assert_same_rows, request, session_settings

STORED_LOOKUPS = {
    1: ["c.s.a", None, "c.s.a", " c.s.b"],
    2: [],
    3: ["c.s.b"],
    4: ["c.s.c"],
}


def random_requests(actions, count=150):
    rng = random.Random(11)
    return [
        request(
            request_id,
            rng.choice(actions),
            lookup_id=rng.choice([1, 1, 1, 2, 3, 9]),
            catalog="c",
            schema="s",
            table_name=rng.choice("abcdefgh"),
            list_index=rng.randint(-1, 4),
            name="updated",
            eol_id_text="",
            features=[f"c.s.{letter}" for letter in rng.sample("abcd", 2)],
        )
        for request_id in range(count)
    ]


def apply_requests_sequentially(requests):
    tables_by_lookup = {key: list(tables) for key, tables in STORED_LOOKUPS.items()}
    edit_counts = dict.fromkeys(STORED_LOOKUPS, 0)
    for change in (
        change for change in requests if change["lookup_id"] in tables_by_lookup
    ):
        tables, qualified_name = (
            tables_by_lookup[change["lookup_id"]],
            f"c.s.{change['table_name']}",
        )
        previous_length = len(tables)
        if change["action"] == "update_lookup":
            tables[:] = change["features"]
        elif change["action"] == "add_table" and qualified_name not in tables:
            tables.append(qualified_name)
        elif change["action"] == "remove_table" and change["list_index"] in range(
            previous_length
        ):
            del tables[change["list_index"]]
        edit_counts[change["lookup_id"]] += len(tables) != previous_length
    return [(key, tables_by_lookup[key], edit_counts[key]) for key in tables_by_lookup]


def stored(spark, workspace, requests):
    lookups = [
        {"id": key, "project_id": 1, "name": "", "features": tables}
        for key, tables in STORED_LOOKUPS.items()
    ]
    workspace.add("feature_lookups", lookups).add(
        "write_requests", requests[::-1] + requests[::7]
    )
    return read_tables(spark, workspace.data, "feature_lookups", "write_requests")


@pytest.mark.parametrize(
    "count, batch_rows", [(150, "10000"), (150, "7"), (30_000, "10000")]
)
def test_list_edits_match_sequential_replay_across_arrow_batch_sizes(
    spark, workspace, count, batch_rows
):
    requests = random_requests(LIST_ACTIONS, count)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        edited = edit_table_lists(*stored(spark, workspace, requests))
        assert_same_rows(
            edited.select("id", "features", "edits_applied"),
            apply_requests_sequentially(requests),
        )


def test_updates_and_list_edits_interleave_in_request_order(spark, workspace):
    requests = random_requests([*LIST_ACTIONS * 8, "update_lookup"])
    replayed = replay_lookup_requests(*stored(spark, workspace, requests), last_id=4)
    assert_same_rows(
        replayed.select("id", "features"),
        [row[:2] for row in apply_requests_sequentially(requests)],
    )
