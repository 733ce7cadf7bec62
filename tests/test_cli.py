"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from modelyard import cli
from modelyard.entry_points import get_entry_points


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name, job in get_entry_points().items():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_passes_typed_options_to_job(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "best")
    options = [
        "--by",
        "metrics.rmse",
        "--descending",
        "--count",
        "3",
        "--save-to",
        output_path,
    ]
    assert cli.main(["runs_top_k", sample_dir, *options]) == 0
    rmse_values = [
        row.rmse for row in spark.read.parquet(output_path).orderBy("place").collect()
    ]
    assert len(rmse_values) == 3 and rmse_values == sorted(rmse_values, reverse=True)


def test_results_are_printed(sample_dir, capsys):
    query = "SELECT :word AS greeting, count(*) > 0 AS any_jobs FROM jobs"
    assert (
        cli.main(
            [
                "sql_query",
                sample_dir,
                "--text",
                query,
                "--parameters",
                '{"word": "it\'s here"}',
            ]
        )
        == 0
    )
    assert "|it's here|    true|" in capsys.readouterr().out


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(sample_dir, capsys):
    assert cli.main(["dataset_split", sample_dir, "--percentage", "120"]) == 2
    assert "from 0 to 100" in capsys.readouterr().err
