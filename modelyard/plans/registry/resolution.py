"""Run stored SQL that depends on other definitions' views, without publishing them."""

from __future__ import annotations

import hashlib
import json
import threading
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.functions.text import ascii_lower
from modelyard.sources.scratch import materialize
from modelyard.sources.stored_sql import StoredSqlResolver

# Materialize a view whose plan exceeds this many definitions, truncating lineage so views can nest to any depth.
_DEFINITIONS_PER_PLAN = 24


class _View(NamedTuple):
    rows: DataFrame
    definitions: int
    digest: str


def compute_digest(*values: object) -> str:
    """Return the SHA-256 hex digest of the JSON-serialized values."""
    return hashlib.sha256(json.dumps(values, sort_keys=True).encode()).hexdigest()


class RegistryViews:
    """Resolve registry views to DataFrames. Each view name maps to the matching definition with the highest id.

    Definitions are fetched on demand and cached; catalog objects with the same names are ignored.
    Every method raises ``InvalidInput`` if the SQL, or any of its transitive dependencies, is
    invalid, references an unknown name or is part of a dependency cycle.
    """

    def __init__(
        self, stored_sql: StoredSqlResolver, definitions: DataFrame, projects: DataFrame
    ):
        self.stored_sql = stored_sql
        self._definitions = definitions.withColumn("name", ascii_lower(F.col("name")))
        namespace = ascii_lower(F.concat_ws(".", "catalog", "schema")).alias(
            "namespace"
        )
        self._projects = projects.select(F.col("id").alias("project_id"), namespace)
        self._views: dict[str, _View | InvalidInput] = {}
        self._resolving = threading.Lock()

    def query(self, sql: str) -> DataFrame:
        """Return a lazily evaluated DataFrame for a stored query."""
        with self._resolving:
            self._resolve(self.stored_sql.views_read(sql))
        return self._build(sql).rows

    def view(self, name: str) -> DataFrame:
        """Return the DataFrame for a view, given its ASCII-lowercased three-level name."""
        with self._resolving:
            self._resolve([name])
        return self._resolved(name).rows

    def digests(self, names: Sequence[str]) -> list[str]:
        """Return a digest for each view, covering its SQL and that of its transitive dependencies."""
        with self._resolving:
            self._resolve(names)
        return [self._resolved(name).digest for name in names]

    def _resolved(self, name: str) -> _View:
        if isinstance(view := self._views[name], InvalidInput):
            raise InvalidInput(*view.args)
        return view

    def _build(self, sql: str) -> _View:
        deps = {name: self._resolved(name) for name in self.stored_sql.views_read(sql)}
        df = self.stored_sql.query(
            sql, {name: view.rows for name, view in deps.items()}
        )
        digest = compute_digest(sql, [view.digest for view in deps.values()])
        return _View(df, 1 + sum(view.definitions for view in deps.values()), digest)

    def _fetch(self, names: set[str]) -> dict[str, str]:
        """Return the SQL for each name that matches a view. Both tables are filtered before the join."""
        splits = [
            (name[:pos], name[pos + 1 :])
            for name in names
            for pos, char in enumerate(name)
            if char == "."
        ]
        projects = self._projects.filter(
            F.col("namespace").isin([namespace for namespace, _ in splits])
        )
        joined = self._definitions.filter(
            F.col("name").isin([name for _, name in splits])
        ).join(projects, "project_id")
        view = F.concat_ws(".", "namespace", "name")
        return dict(
            joined.filter(view.isin(list(names)))
            .groupBy(view)
            .agg(F.max_by("sql_definition", "id"))
            .collect()
        )

    def _resolve(self, names: Iterable[str]) -> None:
        pending, to_fetch = {}, set(names)
        while to_fetch := to_fetch - self._views.keys() - pending.keys():
            sql_by_name = self._fetch(to_fetch)
            next_deps = set()
            for name in to_fetch:
                try:
                    if name not in sql_by_name:
                        raise InvalidInput(
                            "it is neither a table nor a definition's view"
                        )
                    pending[name] = sql_by_name[name], set(
                        self.stored_sql.views_read(sql_by_name[name])
                    )
                    next_deps |= pending[name][1]
                except InvalidInput as error:
                    self._views[name] = InvalidInput(f"{name}: {error}")
            to_fetch = next_deps

        while ready := [
            name for name, (_, deps) in pending.items() if deps <= self._views.keys()
        ]:
            for name in ready:
                sql, deps = pending.pop(name)
                dep_errors = [
                    self._views[dep]
                    for dep in sorted(deps)
                    if isinstance(self._views[dep], InvalidInput)
                ]
                try:
                    view = self._build(sql)
                    exceeds_limit = view.definitions > _DEFINITIONS_PER_PLAN
                    self._views[name] = (
                        _View(materialize(view.rows), 1, view.digest)
                        if exceeds_limit
                        else view
                    )
                except InvalidInput as error:
                    self._views[name] = (
                        dep_errors[0]
                        if dep_errors
                        else InvalidInput(f"{name}: {error}")
                    )
        self._views |= {
            name: InvalidInput(f"{name} lies on a cycle or reads one")
            for name in pending
        }
