"""Parse project Git repository URLs and list the notebooks in each repository."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.text import strip_prefix
from modelyard.operators.joins import join_many_to_many
from modelyard.plans import defaults
from modelyard.plans.tracking.records import tag
from modelyard.sources.tables import read_table, read_tables

DEFAULT_FOLDER = "notebooks"


def with_repository(projects: DataFrame, host: str) -> DataFrame:
    """Add ``valid``, ``owner`` and ``repo``, parsed from a ``git_url`` of the form ``https://host/owner/repo``."""
    path = strip_prefix(F.rtrim("git_url", F.lit("/")), f"https://{host}/")
    segments = F.split(path, "/", 3)
    repo = F.get(segments, 1)
    owner = F.when(repo.isNotNull(), F.get(segments, 0))
    return projects.withColumns(
        {"valid": repo.isNotNull(), "owner": owner, "repo": repo}
    )


def files_seen_in_runs(runs: DataFrame) -> DataFrame:
    """Extract the ``repository`` and ``path`` of each run's source file from its tags."""
    return runs.select(
        tag("repository").alias("repository"), tag("source_path").alias("path")
    )


def notebooks(
    projects: DataFrame, repo_files: DataFrame, host: str, folder: str = DEFAULT_FOLDER
) -> DataFrame:
    """List the distinct files directly under ``folder`` (``notebooks`` if blank) in each project's repository.

    ``repo_files`` has a ``repository`` (``owner/repo``) and a ``path`` per file.
    """
    folder = re.sub(r"\A[\s/]+|[\s/]+\Z", "", folder or "") or DEFAULT_FOLDER
    file_name = F.col("file_name")
    folder_files = (
        repo_files.select(
            "repository", strip_prefix(F.col("path"), f"{folder}/").alias("file_name")
        )
        .distinct()
        .filter((file_name != "") & ~file_name.contains("/"))
    )
    repos = (
        with_repository(projects, host)
        .filter("valid")
        .withColumn("repository", F.concat_ws("/", "owner", "repo"))
    )
    return join_many_to_many(repos, folder_files, ["repository"]).select(
        F.col("id").alias("project_id"),
        "file_name",
        "owner",
        "repo",
        (file_name == F.col("training_notebook")).alias("is_training_notebook"),
    )


@entry_point
def repo_url_parse(
    spark: SparkSession, data_dir: str, *, host: str = defaults.GIT_HOST
) -> DataFrame:
    """Validate every project's repository URL, and extract its owner and repository name."""
    parsed = with_repository(read_table(spark, data_dir, "projects"), host)
    return parsed.select(
        F.col("id").alias("project_id"), "git_url", "valid", "owner", "repo"
    )


@entry_point
def project_notebooks(
    spark: SparkSession,
    data_dir: str,
    *,
    host: str = defaults.GIT_HOST,
    folder: str = DEFAULT_FOLDER,
) -> DataFrame:
    """List the notebooks in each project's repository that were used by runs, and flag its training notebook."""
    projects, runs = read_tables(spark, data_dir, "projects", "experiment_runs")
    return notebooks(projects, files_seen_in_runs(runs), host, folder)
