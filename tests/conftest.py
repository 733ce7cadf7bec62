"""Shared fixtures: a local Spark session, execution setting overrides and test workspaces."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from modelyard.session import build_session
from modelyard.sources.schemas import SCHEMAS
from tests.odd_workspace import fill_with_edge_case_rows
from tests.support import LARGE_DATA_SETTINGS, Workspace, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with daylight saving time, to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def few_partitions(spark):
    """Use fewer shuffle partitions, since a stateful stream opens one state store per partition, which is slow."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(params=[{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_large"])
def either_size(spark, request):
    with session_settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the data directory of the sample workspace."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return the data directory of a workspace with nulls, ties, duplicates and dangling foreign keys."""
    return fill_with_edge_case_rows(
        Workspace(tmp_path_factory.mktemp("odd")), seed=1
    ).data


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return the data directory of a workspace whose tables are all empty."""
    empty_workspace = Workspace(tmp_path_factory.mktemp("empty"))
    for table in SCHEMAS:
        empty_workspace.add(table, [])
    return empty_workspace.data


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    """Return an empty workspace for a test to populate."""
    return Workspace(tmp_path)
