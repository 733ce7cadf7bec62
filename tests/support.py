"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.operators.joins import ROWS_PER_SALT_BUCKET_SETTING
from modelyard.sources import files
from modelyard.sources.schemas import SCHEMAS

# Force large-table plans on small tables: no broadcast joins, no partition coalescing, and a low salting threshold.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_SALT_BUCKET_SETTING: "3",
}


class Workspace:
    """A data directory with one subdirectory of files per table, and a sibling output directory."""

    def __init__(self, root: Path):
        self.data = str(root / "data")
        self.output = str(root / "output")

    def add(
        self, table: str, rows: Iterable[Mapping[str, Any]], schema: str | None = None
    ) -> Workspace:
        """Append one Parquet file to a table. Columns missing from a row are null."""
        table_dir = Path(self.data) / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema or SCHEMAS[table]))
        file_path = table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
        # Write to a hidden file and then rename it, so a running stream never reads a partial file.
        pq.write_table(
            pa.Table.from_pylist(list(rows), arrow_schema), table_dir / "_arriving"
        )
        (table_dir / "_arriving").rename(file_path)
        return self


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value: Any) -> Any:
    if isinstance(value, Mapping):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return (2, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.8g}"))
    return (2, value)


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Collect rows into a sorted list of tuples, converting nested arrays and structs to tuples too."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(_normalize_value, result), key=_sort_key)


def _values_match(one: Any, other: Any) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return (math.isnan(one) and math.isnan(other)) or math.isclose(
            one, other, rel_tol=1e-9, abs_tol=1e-12
        )
    return type(one) is type(other) and one == other


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that the rows match, ignoring order. NaN equals NaN, and floats may differ by rounding error."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(inspect: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``inspect`` on every DataFrame before it is written to Parquet, from any thread."""
    original_write = DataFrameWriter.parquet

    def inspect_then_write(writer: DataFrameWriter, path: str) -> None:
        inspect(writer._df)
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", inspect_then_write):
        yield


class SimulatedCrash(Exception):
    """Simulates the application being killed. No job handles this exception."""


@contextmanager
def stopping_at_commit(number: int = 1, folder: str = "") -> Iterator[None]:
    """Crash a job on its ``number``-th commit to a matching folder, after writing the data but before publishing it."""
    original_create_text = files.create_text
    commit_counter = itertools.count(1)

    def create_or_crash(spark: SparkSession, path: str, text: str) -> None:
        if folder in path and next(commit_counter) >= number:
            raise SimulatedCrash
        original_create_text(spark, path, text)

    with mock.patch.object(files, "create_text", create_or_crash), pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        yield


def request(request_id: int, action: str, **arguments: Any) -> dict[str, Any]:
    """Build a ``write_requests`` row."""
    return {
        "request_id": request_id,
        "requested_at": datetime(2025, 7, 1),
        "action": action,
        **arguments,
    }


def project_fields(name: str, schema: str = "team") -> dict[str, str]:
    """Build the six fields of a project."""
    empty_fields = dict.fromkeys(("description", "git_url", "training_notebook"), "")
    return {"name": name, "catalog": "spark_catalog", "schema": schema, **empty_fields}


def run_record(
    run_id: str, experiment_id: str = "1", status: str = "FINISHED", **run_data: Any
) -> dict[str, Any]:
    """Build an ``experiment_runs`` row. Pass ``metrics``, ``params`` or ``tags`` as lists of key-value pairs."""
    return {
        "run_id": run_id,
        "experiment_id": experiment_id,
        "info": {"status": status},
        "data": run_data,
    }
