"""Reference SQL queries that define the expected output of jobs.

Each query lives in the ``sql`` directory next to its job's module and runs on DuckDB, with the input
tables registered as views. The queries share no code with the jobs that are tested against them.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame


def expected_sql(job: Callable[..., DataFrame], name: str | None = None) -> str | None:
    """Return the reference SQL for a job with default options, or None if its result can't be expressed in SQL.

    ``name`` selects another query in the same directory, such as the exact version of an approximate result.
    """
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{name or job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
