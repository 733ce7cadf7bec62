"""Versioned output folders with atomic commits across multiple Parquet tables.

Parquet has no transactions, and an overwrite deletes the old data before the new data is complete.
Each write therefore goes to a new directory, and a numbered commit file, created last, lists the
directories of each table. A failed job leaves the previous version current, and nothing is ever
overwritten or deleted. Each folder supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.errors import InvalidInput
from modelyard.session import run_parallel
from modelyard.sources import files, scratch

_ROUTE_COLUMN = "routed_to"


@dataclass(frozen=True)
class TableWrite:
    """A pending write to one table, or to several with ``route`` giving each row's target table."""

    rows: DataFrame
    tables: tuple[str, ...]
    keep_existing: bool
    route: Column | None = None


def replace(table: str, rows: DataFrame) -> TableWrite:
    """Build a write that replaces the table's contents with ``rows``."""
    return TableWrite(rows, (table,), keep_existing=False)


def append(table: str, rows: DataFrame) -> TableWrite:
    """Build a write that appends ``rows`` to the table."""
    return TableWrite(rows, (table,), keep_existing=True)


def route_by_condition(
    rows: DataFrame,
    condition: Column,
    *,
    matching: str,
    others: str,
    keep_existing: bool,
) -> TableWrite:
    """Build a write that routes each row to one of two tables, computing the rows only once."""
    return TableWrite(
        rows,
        (matching, others),
        keep_existing,
        F.when(condition, matching).otherwise(others),
    )


class TableFolder:
    """A snapshot of a folder of tables at its latest committed version.

    ``notes`` is a small metadata dictionary committed atomically with the tables. Jobs use it for
    state that must stay consistent with the data, such as the last applied batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.version = self._newest_version()
        manifest = (
            json.loads(files.read_text(spark, self._commit_path(self.version)))
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})

    def has(self, table: str) -> bool:
        """Return whether the table has been committed."""
        return table in self._tables

    def locations(self, table: str) -> list[str]:
        """Return the table's Parquet directories, oldest first."""
        return [f"{self.path}/{part}" for part in self._parts(table)]

    def read(self, table: str) -> DataFrame:
        """Read the table as of this version. Later commits don't affect the result."""
        if not self.has(table):
            raise InvalidInput(f"{self.path} has no table {table!r}")
        schema = StructType.fromJson(self._tables[table]["schema"])
        return self.spark.read.schema(schema).parquet(*self.locations(table))

    def commit(self, *writes: TableWrite, **notes: Any) -> TableFolder:
        """Execute the writes, then commit them with ``notes`` as the next version."""
        tables = dict(self._tables)
        for table_updates in run_parallel(self.spark, self._write, writes):
            tables.update(table_updates)
        notes = {**self.notes, **notes}
        manifest_json = json.dumps({"tables": tables, "notes": notes})
        files.create_text(
            self.spark, self._commit_path(self.version + 1), manifest_json
        )
        self.version, self.notes, self._tables = self.version + 1, notes, tables
        return self

    def _write(self, write: TableWrite) -> dict[str, dict[str, Any]]:
        directory = f"data/{self.version + 1:08d}-{'-'.join(write.tables)}-{uuid.uuid4().hex[:12]}"
        if write.route is None:
            write.rows.write.parquet(f"{self.path}/{directory}")
            new_parts = {write.tables[0]: directory}
        else:
            routed_df = write.rows.select("*", write.route.alias(_ROUTE_COLUMN))
            routed_df.write.partitionBy(_ROUTE_COLUMN).parquet(
                f"{self.path}/{directory}"
            )
            new_parts = {
                table: f"{directory}/{_ROUTE_COLUMN}={table}" for table in write.tables
            }
            for part in new_parts.values():
                files.make_folder(self.spark, f"{self.path}/{part}")
        schema = write.rows.schema.jsonValue()
        retained_parts = {
            table: self._parts(table) if write.keep_existing else []
            for table in new_parts
        }
        return {
            table: {"schema": schema, "parts": [*retained_parts[table], part]}
            for table, part in new_parts.items()
        }

    def _parts(self, table: str) -> list[str]:
        return self._tables[table]["parts"] if self.has(table) else []

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:08d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )


def output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> TableFolder:
    """Open the folder ``name`` under ``output_dir``, or a new scratch folder for a trial run without one."""
    return TableFolder(
        spark,
        f"{output_dir}/{name}" if output_dir else scratch.new_scratch_path(spark, name),
    )
