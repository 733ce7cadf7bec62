"""Tests for table folders, scratch space, configuration files and the catalog."""

from __future__ import annotations
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from modelyard.errors import ConcurrentWriteError, InvalidInput
from modelyard.plans.jobs.settings import jobs_refresh
from modelyard.plans.tracking.run_analysis import metrics_plot_data
from modelyard.sources import files, scratch, tables
from modelyard.sources.config import read_section
from modelyard.sources.folders import TableFolder, append, route_by_condition, replace
from modelyard.sources.tables import open_table, read_table
from modelyard.streaming.job_runs import stream_job_run_states
from tests.support import assert_same_rows, session_settings


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a function that reopens the same table folder, as a later job would."""
    return lambda: TableFolder(spark, str(tmp_path / "folder"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_commit_replaces_appends_and_preserves_tables(spark, reopen):
    reopen().commit(
        replace("a", spark.range(2)),
        append("b", spark.range(2)),
        replace("c", spark.range(1)),
        first=1,
    )
    snapshot_df = reopen().read("a")
    reopen().commit(
        replace("a", spark.range(5, 6)), append("b", spark.range(5, 6)), second=2
    )
    folder = reopen()
    assert [ids(folder.read(table)) for table in "abc"] == [[5], [0, 1, 5], [0]]
    assert (folder.version, folder.notes) == (2, {"first": 1, "second": 2})
    assert ids(snapshot_df) == [0, 1]


def test_commit_is_atomic_when_a_write_fails(spark, reopen):
    reopen().commit(replace("a", spark.range(2)))
    with pytest.raises(PySparkException):
        reopen().commit(
            replace("a", spark.range(9)),
            replace("b", spark.range(9).select((1 / F.col("id")).alias("x"))),
        )
    assert ids(reopen().read("a")) == [0, 1]
    assert not reopen().has("b")
    assert ids(reopen().commit(replace("a", spark.range(3))).read("a")) == [0, 1, 2]


def test_commit_from_stale_writer_is_rejected(spark, reopen):
    stale_writer = reopen()
    reopen().commit(replace("a", spark.range(1)))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.commit(replace("a", spark.range(5)))
    assert ids(reopen().read("a")) == [0]


def test_routing_with_no_matches_writes_readable_empty_table(spark, reopen):
    reopen().commit(
        route_by_condition(
            spark.range(3),
            F.col("id") < 0,
            matching="bad",
            others="good",
            keep_existing=False,
        )
    )
    assert (ids(reopen().read("good")), ids(reopen().read("bad"))) == ([0, 1, 2], [])
    assert reopen().read("bad").columns == reopen().read("good").columns == ["id"]


def test_committed_table_takes_precedence_over_export(spark, workspace):
    workspace.add("eol_definitions", [{"id": 1}])
    TableFolder(spark, f"{workspace.data}/eol_definitions").commit(
        replace("eol_definitions", spark.range(5, 7))
    )
    assert ids(read_table(spark, workspace.data, "eol_definitions")) == [5, 6]


@pytest.mark.parametrize(
    "table, job",
    [
        ("experiment_runs", metrics_plot_data),
        ("jobs", jobs_refresh),
        ("job_runs", stream_job_run_states),
    ],
)
def test_json_exports_give_the_same_results_as_parquet(
    spark, odd_dir, tmp_path, table, job
):
    read_table(spark, odd_dir, table).write.json(str(tmp_path / f"{table}.json"))
    assert_same_rows(job(spark, str(tmp_path)), job(spark, odd_dir))


def test_malformed_json_record_raises_error(spark, tmp_path):
    # The malformed record is synthetic test data.
    (tmp_path / "jobs.json").write_text('{"job_id": 1}\n{"job_id": "on\n')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_table(spark, str(tmp_path), "jobs").collect()


@pytest.mark.parametrize("name", ["absent", "spark_catalog.default.absent"])
def test_missing_table_error_includes_table_name(spark, workspace, name):
    with pytest.raises(InvalidInput, match="absent"):
        open_table(spark, workspace.data, name)


def test_intermediate_results_are_written_to_shared_folder(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}):
            df = scratch.materialize(spark.range(3))
    assert ids(df) == [0, 1, 2]
    assert all(str(tmp_path) in file for file in df.inputFiles())


def test_cleanup_removes_only_tables_created_in_scope(spark):
    retained_df = scratch.materialize(spark.range(1))
    with scratch.passing_tables():
        temp_files = scratch.materialize(spark.range(1)).inputFiles()
    assert temp_files and not any(files.exists(spark, file) for file in temp_files)
    assert ids(retained_df) == [0]


def test_spooling_preserves_all_rows_across_batches(spark, monkeypatch):
    monkeypatch.setattr(tables, "_SPOOLED_ROWS", 4)
    assert ids(tables.spool_rows(spark, zip(range(9)), "id BIGINT")) == list(range(9))


def test_scratch_path_requires_shared_folder_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="application_1", getCheckpointDir=lambda: None
    )
    with pytest.raises(InvalidInput, match=scratch.SHARED_FOLDER_SETTING):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "stage"
        )


@pytest.mark.parametrize(
    "name, content",
    [
        ("a.json", '{"part": {"x": 1}}'),
        ("a.toml", "[part]\nx = 1"),
        ("a.yaml", "part:\n  x: 1"),
    ],
)
def test_configuration_formats(spark, tmp_path, name, content):
    if name.endswith("yaml"):
        pytest.importorskip("yaml")
    (tmp_path / name).write_text(content)
    assert read_section(spark, str(tmp_path / name), "part") == {"x": 1}
    with pytest.raises(InvalidInput, match="other"):
        read_section(spark, str(tmp_path / name), "other")
