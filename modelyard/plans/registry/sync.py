"""Recurring job that applies pending write requests to all registry tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.operators.changes import APPLIED_REQUESTS
from modelyard.operators.sets import union_all
from modelyard.plans import defaults
from modelyard.plans.registry.definitions import apply_definition_requests
from modelyard.plans.registry.lookup_changes import apply_lookup_requests
from modelyard.plans.registry.projects import apply_project_requests
from modelyard.plans.registry.publishing import Publisher
from modelyard.plans.registry.tables import CATALOG_NAMES, Registry
from modelyard.plans.registry.views import publish_definitions
from modelyard.session import run_parallel
from modelyard.sources.catalog import Namespace
from modelyard.sources.stored_sql import StoredSqlResolver
from modelyard.sources.tables import read_table

_REQUEST_HANDLERS = {
    "projects": apply_project_requests,
    "eol_definitions": apply_definition_requests,
    "feature_lookups": apply_lookup_requests,
}


def _summarize_table(registry: Registry, table: str) -> DataFrame:
    folder = registry.folder(table)
    return union_all([folder.read(table), folder.read(APPLIED_REQUESTS)]).agg(
        F.lit(CATALOG_NAMES[table]).alias("table_name"),
        F.count("id").alias("row_count"),
        F.count("created_by").alias("created_rows"),
        F.count("request_id").alias("applied_requests"),
    )


@entry_point
def registry_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    config_file: str | None = None,
    publish_views: bool = False,
    source_schema: str = defaults.SOURCE_SCHEMA,
    source_tables: Sequence[str] = defaults.SOURCE_TABLES,
) -> DataFrame:
    """Apply all pending registry requests, publish the three tables to the catalog, and report their totals.

    If the registry doesn't exist yet, it is first created and loaded from ``data_dir``. With
    ``publish_views``, the saved definitions are then published as views in dependency order.
    """
    registry = Registry.configured(spark, config_file)
    registry.set_up()
    requests = read_table(spark, data_dir, "write_requests")

    def sync_table(table: str) -> DataFrame:
        if not registry.folder(table).has(table):
            registry.load(table, read_table(spark, data_dir, table))
        folder = registry.folder(table)
        _REQUEST_HANDLERS[table](folder, folder.read(table), requests)
        registry.publish(table)
        return _summarize_table(registry, table)

    totals = union_all(run_parallel(spark, sync_table, CATALOG_NAMES))
    if publish_views:
        publisher = Publisher(
            StoredSqlResolver.over(
                spark, data_dir, Namespace.parse(source_schema), source_tables
            ),
            count_rows=False,
        )
        publish_definitions(
            publisher, registry.read("eol_definitions"), registry.read("projects")
        )
    return totals
