"""Check that every job with reference SQL matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from modelyard.entry_points import get_entry_points
from modelyard.expected_sql import expected_sql
from modelyard.plans.training.stored_lookups import stored_lookup_training_set
from modelyard.plans.training.training_sets import multi_table_training_set
from modelyard.session import create_sibling_session
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    physical_plan,
    run_duckdb,
    watching_writes,
)

JOBS = [job for job in get_entry_points().values() if expected_sql(job)]

# The two excluded jobs need the order tables and the stored lookup, which exist only in the sample workspace.
WORKSPACE_JOBS = [
    job
    for job in JOBS
    if job not in (multi_table_training_set, stored_lookup_training_set)
]


def check_plan(rows):
    """Assert that the plan has no Cartesian products, nested loop joins or Python UDFs other than ``fold_edits``."""
    assert not re.search(
        "Python|InPandas|InArrow(?! fold_edits)|CartesianProduct|NestedLoopJoin",
        physical_plan(rows),
    )


def check(spark, job, data_dir):
    result = job(spark, data_dir)
    expected = run_duckdb(data_dir, expected_sql(job))
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    check_plan(result)
    assert_same_rows(result, expected)
    return expected.num_rows


@pytest.fixture(scope="module")
def started():
    """Yield a thread pool and its futures keyed by test name. Also check the plan of every DataFrame written."""
    pool = ThreadPoolExecutor(4)
    with watching_writes(check_plan):
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def checked_rows(request, started):
    """Return a function that checks this test's job and returns its row count.

    Small queries spend most of their time waiting, so all selected cases of the test are submitted together.
    """
    pool, futures = started

    def run_check(session, data_dir):
        for item in request.session.items:
            if item.function is request.function and item.name not in futures:
                futures[item.name] = pool.submit(
                    check, session, item.callspec.params["job"], data_dir
                )
        return futures[request.node.name].result()

    return run_check


@pytest.mark.parametrize("job", JOBS)
def test_matches_sql_on_sample_workspace(spark, sample_dir, checked_rows, job):
    assert checked_rows(spark, sample_dir) > 0


@pytest.mark.parametrize("job", WORKSPACE_JOBS)
def test_matches_sql_on_edge_cases_with_large_data_settings(
    spark, odd_dir, checked_rows, job
):
    assert checked_rows(create_sibling_session(spark, LARGE_DATA_SETTINGS), odd_dir) > 0


@pytest.mark.parametrize("job", WORKSPACE_JOBS)
def test_matches_sql_on_empty_tables(spark, empty_dir, checked_rows, job):
    checked_rows(spark, empty_dir)
