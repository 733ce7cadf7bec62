"""Read user-saved SQL queries as data sources.

Stored SQL is never executed as a standalone statement. It is only accepted as the body of a view,
where Spark's grammar allows exactly one query, so commands are rejected rather than run. Dependencies
come from Spark's parser, so comments, strings, quoting and subqueries are handled correctly.
A few dozen Py4J calls take longer than a Spark statement, so calls per query are kept to a minimum.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import lru_cache
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark import errors
from pyspark.sql import DataFrame, SparkSession

from modelyard.errors import InvalidInput
from modelyard.functions.names import quote_identifier
from modelyard.session import rebind_to_session, create_sibling_session
from modelyard.sources import files, scratch
from modelyard.sources.catalog import Namespace, register_tables

# Errors that a valid query raises on bad data, as opposed to cluster failures.
VALUE_ERRORS = (
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.NumberFormatException,
    errors.SparkRuntimeException,
)

_SETTINGS = {
    "spark.sql.variable.substitute": "false",
    "spark.sql.legacy.allowAutoGeneratedAliasForView": "true",
    # This limit guards against cycles. Raising it is safe because queries in a cycle are never analyzed.
    "spark.sql.view.maxNestedViewDepth": str(2**30),
}
_CACHE_SIZE = 1024
_PUBLICATION_KEY = "modelyard.publication"

_WHITESPACE_OR_COMMENTS = r"(?:\s|--[^\n]*|/\*.*?\*/)*"
_QUALIFIER_PART = (
    rf"(?:`(?:[^`]|``)*`|\w+){_WHITESPACE_OR_COMMENTS}\.{_WHITESPACE_OR_COMMENTS}"
)


class _RelationReference(NamedTuple):
    """The span of a relation reference in SQL text, and the relation's ASCII-lowercased three-level name."""

    start: int
    end: int
    name: str


def first_line(error: Exception | str) -> str:
    """Return the first line of an error message, without the plan or stack trace that Spark appends."""
    return str(error).strip().partition("\n")[0]


@contextmanager
def _translate_analysis_errors() -> Iterator[None]:
    try:
        yield
    except errors.AnalysisException as error:
        raise InvalidInput(first_line(error)) from error


def _seq_to_list(sequence: JavaObject) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


def _walk_plan(plan: JavaObject) -> Iterator[tuple[str, JavaObject]]:
    """Yield ``(node_type, node)`` for every node of a logical plan, including subqueries and CTEs."""
    stack = [plan]
    while stack:
        node = stack.pop()
        yield node.nodeName(), node
        stack += _seq_to_list(node.children()) + _seq_to_list(node.innerChildren())


def _may_have_more_matches(plan: JavaObject, pattern: str, known_count: int) -> bool:
    """Return whether a traversal is needed: the plan string is truncated or has over ``known_count`` matches."""
    tree_string = plan.treeString()
    return (
        not tree_string.endswith("\n")
        or len(re.findall(pattern, tree_string, re.I)) > known_count
    )


def _find_relation_nodes(plan: JavaObject) -> list[tuple[str, JavaObject]]:
    """Return a subset of ``_walk_plan`` that includes every relation reference. The leaves usually suffice."""
    leaves = [(leaf.nodeName(), leaf) for leaf in _seq_to_list(plan.collectLeaves())]
    relation_count = sum(node_type == "UnresolvedRelation" for node_type, _ in leaves)
    has_more = _may_have_more_matches(
        plan, r"UnresolvedRelation|PlanWithUnresolvedIdentifier|CTE \[", relation_count
    )
    return list(_walk_plan(plan)) if has_more else leaves


def _iter_column_references(node: JavaObject) -> Iterator[tuple[int, list[str]]]:
    """Yield the start offset and lowercased name parts of each qualified column or star in a node's own expressions."""
    stack = _seq_to_list(node.expressions())
    while stack:
        expression = stack.pop()
        node_type, parts = expression.nodeName(), []
        if node_type == "UnresolvedAttribute":
            parts = _seq_to_list(expression.nameParts())
        elif node_type.startswith("UnresolvedStar") and expression.target().isDefined():
            parts = [*_seq_to_list(expression.target().get()), "*"]
        if len(parts) > 1:
            yield expression.origin().startIndex().get(), [
                part.lower() for part in parts
            ]
        stack += _seq_to_list(expression.children())


def _resolve_qualifier(
    parts: list[str], scope: Sequence[str], views: Mapping[str, DataFrame]
) -> tuple[str | None, int]:
    """Return the first relation in scope that matches a column's qualifier, and the number of qualifier parts."""
    for num_parts in range(min(len(parts) - 1, 3), 0, -1):
        for name in scope:
            if f".{name.lower()}".endswith("." + ".".join(parts[:num_parts])):
                if name not in views or parts[num_parts] in (
                    "*",
                    *map(str.lower, views[name].columns),
                ):
                    return name, num_parts
    return None, 0


class StoredSqlResolver:
    """Resolves stored queries against an allowlist of tables in one schema; no other catalog table can be read.

    Uses an isolated session, where the caller's temporary views cannot shadow a table and
    ``${...}`` substitution of settings and environment variables is disabled.
    """

    def __init__(
        self, spark: SparkSession, namespace: Namespace, tables: Iterable[str]
    ):
        self.spark = spark
        self._namespace = namespace
        self._publication = uuid.uuid4().hex
        self._tables = {
            self._full_name([name]): namespace.identifier(name) for name in tables
        }
        self._session = create_sibling_session(spark, _SETTINGS)
        self._session.sql(f"USE {quote_identifier(*namespace)}")
        session_state = self._session._jsparkSession.sessionState()
        self._parser = session_state.sqlParser()
        self._catalog = session_state.catalog().externalCatalog()
        self._execute = self._session._jsparkSession.sql
        schemas_dir = files.qualify_path(
            spark, scratch.new_scratch_path(spark, "schemas")
        )
        self._file_system, self._schemas_path = files.resolve_hadoop_path(
            spark, schemas_dir
        )
        memoize = lru_cache(_CACHE_SIZE)
        self._parse, self._names_read = memoize(self._parse), memoize(self._names_read)
        self._create_schema, self.is_unpublished = memoize(
            self._create_schema
        ), memoize(self.is_unpublished)

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        namespace: Namespace,
        tables: Sequence[str],
    ) -> StoredSqlResolver:
        """Register tables from the data folder in ``namespace`` and return a resolver for them."""
        register_tables(spark, data_dir, namespace, tables)
        return cls(spark, namespace, tables)

    def _full_name(self, parts: Sequence[str]) -> str:
        return (
            ".".join([*self._namespace[: max(3 - len(parts), 0)], *parts])
            .encode()
            .lower()
            .decode()
        )

    def table(self, name: str) -> DataFrame | None:
        """Return the source table with this ASCII-lowercased three-level name, or ``None`` if not found."""
        return self.spark.table(self._tables[name]) if name in self._tables else None

    def _relations(self, sql_text: str) -> Iterator[tuple[JavaObject, str]]:
        """Yield the node and name of each relation reference, excluding source tables and the query's CTEs."""
        with _translate_analysis_errors():
            nodes = _find_relation_nodes(self._parser.parsePlan(sql_text))
        with_clauses = (
            _seq_to_list(node.innerChildren())
            for node_type, node in nodes
            if node_type == "UnresolvedWith"
        )
        cte_names = {cte.alias().lower() for ctes in with_clauses for cte in ctes}
        for node_type, node in nodes:
            if node_type == "PlanWithUnresolvedIdentifier":
                raise InvalidInput("it computes the name of a table")
            if node_type == "UnresolvedRelation":
                name = self._full_name(
                    parts := _seq_to_list(node.multipartIdentifier())
                )
                if (
                    not (len(parts) == 1 and parts[0].lower() in cte_names)
                    and name not in self._tables
                ):
                    yield node, name

    def _parse(self, sql_text: str) -> list[_RelationReference]:
        origins = ((node.origin(), name) for node, name in self._relations(sql_text))
        return sorted(
            {
                _RelationReference(
                    origin.startIndex().get(), origin.stopIndex().get() + 1, name
                )
                for origin, name in origins
            }
        )

    def _names_read(self, sql_text: str) -> frozenset[str]:
        return frozenset(name for _, name in self._relations(sql_text))

    def views_read(self, sql_text: str) -> list[str]:
        """Return the ASCII-lowercased three-level names that a query references, excluding source tables."""
        return sorted(self._names_read(sql_text))

    def _qualifiers(
        self, sql_text: str, views: Mapping[str, DataFrame]
    ) -> set[_RelationReference]:
        """Find the view qualifiers of columns and stars. Each spans one to three parts, including the trailing dot."""
        view_by_offset = {ref.start: ref.name for ref in self._parse(sql_text)}
        references = set()

        def visit(node: JavaObject, outer_scope: list[str]) -> list[str]:
            """Collect the qualifiers in a plan and return the relation names visible to its parent."""
            node_type, scope = node.nodeName(), []
            if node_type == "UnresolvedRelation":
                identifier = ".".join(_seq_to_list(node.multipartIdentifier()))
                return [
                    view_by_offset.get(node.origin().startIndex().get(), identifier)
                ]
            for child in _seq_to_list(node.children()):
                scope += visit(child, outer_scope)
            for inner_child in _seq_to_list(node.innerChildren()):
                visit(inner_child, scope + outer_scope)
            for start, parts in _iter_column_references(node):
                name, num_parts = _resolve_qualifier(parts, scope + outer_scope, views)
                if name in views and (
                    qualifier := re.compile(_QUALIFIER_PART * num_parts, re.S).match(
                        sql_text, start
                    )
                ):
                    references.add(_RelationReference(*qualifier.span(), name))
            return [node.alias()] if node_type == "SubqueryAlias" else scope

        visit(self._parser.parsePlan(sql_text), [])
        return references

    def query(
        self, sql_text: str, views: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Return the result of a query as a lazy DataFrame in the caller's session.

        ``views`` maps every name in ``views_read`` to a DataFrame. If omitted, they are resolved from the catalog.
        """
        result_view = f"stored_{uuid.uuid4().hex}"
        temp_views = {
            name: f"{result_view}_{index}" for index, name in enumerate(views or ())
        }
        if views:
            suffixes = dict.fromkeys(self._parse(sql_text), "") | dict.fromkeys(
                self._qualifiers(sql_text, views), "."
            )
            for (start, end, name), suffix in sorted(suffixes.items(), reverse=True):
                sql_text = (
                    sql_text[:start]
                    + quote_identifier(temp_views[name])
                    + suffix
                    + sql_text[end:]
                )
        with _translate_analysis_errors():
            try:
                for name, temp_view in temp_views.items():
                    rebind_to_session(self._session, views[name]).createTempView(
                        temp_view
                    )
                self._session.sql(f"CREATE TEMPORARY VIEW {result_view} AS {sql_text}")
                return rebind_to_session(self.spark, self._session.table(result_view))
            finally:
                for view in (result_view, *temp_views.values()):
                    self._session.catalog.dropTempView(view)

    def check(self, sql_text: str, view: str | None) -> bool:
        """Raise unless the SQL is one valid query. Return whether it reads the catalog view, directly or transitively."""
        result_view = f"stored_{uuid.uuid4().hex}"
        with _translate_analysis_errors():
            self._execute(f"CREATE TEMPORARY VIEW {result_view} AS {sql_text}")
            try:
                return view is not None and _has_view(
                    self._session.table(result_view), view
                )
            finally:
                self._session.catalog.dropTempView(result_view)

    def _entry(self, view: str) -> JavaObject | None:
        """Return the session catalog's entry for a three-level name, or ``None`` if not found."""
        catalog, schema, name = view.split(".", 2)
        try:
            return (
                self._catalog.getTable(schema, name)
                if catalog == "spark_catalog"
                else None
            )
        except errors.AnalysisException:
            return None

    def _create_schema(self, namespace: Namespace) -> None:
        if (
            namespace.catalog.lower() == "spark_catalog"
            and self._catalog.databaseExists(namespace.schema.lower())
        ):
            return
        # Create the folder up front; the catalog would do so while holding a lock that blocks all other statements.
        schema_dir = self._schemas_path.suffix(f"/{uuid.uuid4().hex}")
        self._file_system.mkdirs(schema_dir)
        self._execute(
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(*namespace)} LOCATION :path",
            {"path": schema_dir.toString()},
        )

    def publish(self, namespace: Namespace, name: str, sql_text: str) -> list[str]:
        """Create or replace a permanent view, creating its schema if needed, and return its columns. Call once per view."""
        properties_clause = (
            f"TBLPROPERTIES ('{_PUBLICATION_KEY}' = '{self._publication}')"
        )
        with _translate_analysis_errors():
            self._create_schema(namespace)
            self._execute(
                f"CREATE OR REPLACE VIEW {namespace.identifier(name)} {properties_clause} AS {sql_text}"
            )
        entry = self._entry(self._full_name([*namespace, name]))
        return entry and [
            field["name"] for field in json.loads(entry.schema().json())["fields"]
        ]

    def is_unpublished(self, view: str) -> bool:
        """Return whether the view was not published by this resolver, as tracked by a table property.

        The result is cached, so call this only after the view has been processed.
        """
        entry = self._entry(view)
        return entry is None or not entry.properties().get(_PUBLICATION_KEY).contains(
            self._publication
        )


def _has_view(df: DataFrame, view: str) -> bool:
    plan = df._jdf.queryExecution().analyzed()
    if not _may_have_more_matches(
        plan, re.escape(quote_identifier(*view.split(".")[1:])), 0
    ):
        return False
    return any(
        node_type == "View" and node.desc().qualifiedName().lower() == view
        for node_type, node in _walk_plan(plan)
    )
