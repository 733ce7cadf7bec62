"""Build training sets from the spine queries and feature table lists stored in the registry."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Sequence
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.errors import InvalidInput
from modelyard.functions.names import comparable_name, quote_identifier
from modelyard.operators.lookups import FeatureEnricher, FeatureLookup
from modelyard.plans import defaults
from modelyard.plans.registry.resolution import RegistryViews, compute_digest
from modelyard.plans.registry.views import first_named
from modelyard.plans.training.lookup_settings import load_stored_lookups
from modelyard.sources.bucketed import get_published_table
from modelyard.sources.catalog import Namespace
from modelyard.sources.scratch import materialize
from modelyard.sources.stored_sql import VALUE_ERRORS, StoredSqlResolver
from modelyard.sources.tables import literal_table, read_tables

log = logging.getLogger(__name__)

# Errors raised when materializing stored SQL: an invalid query, a type the file format can't store, or bad values.
INVALID_LOOKUP_ERRORS = (InvalidInput, AnalysisException, *VALUE_ERRORS)

# The default lookup's schema, preserved in empty results so that downstream consumers don't break.
_DEFAULT_LOOKUP_COLUMNS = """
    observation_id BIGINT, customer_id BIGINT, observed_at TIMESTAMP_NTZ, label INT, membership_tier STRING,
    age INT, page_views_count_30days BIGINT, home_area STRING, interests ARRAY<STRING>, account_note STRING,
    visit_count BIGINT, largest_basket DOUBLE"""


def load_registry_views(
    spark: SparkSession, data_dir: str, source_schema: str, source_tables: Sequence[str]
) -> RegistryViews:
    """Load the views that the registry in ``data_dir`` defines over its source tables."""
    sql_resolver = StoredSqlResolver.over(
        spark, data_dir, Namespace.parse(source_schema), source_tables
    )
    return RegistryViews(
        sql_resolver, *read_tables(spark, data_dir, "eol_definitions", "projects")
    )


def to_recipe_tables(column_name: str) -> Column:
    """Normalize an array column of table names into the ``tables`` column that ``RecipeBuilder`` expects."""
    return F.transform(F.coalesce(column_name, F.array()), comparable_name).alias(
        "tables"
    )


class RecipeBuilder:
    """Builds training sets from stored lookups, computing and validating each table only once.

    A recipe consists of the spine SQL, the table names from ``to_recipe_tables`` and the ``settings`` from
    ``load_stored_lookups``. A table without settings is joined on ``key`` and contributes all non-key columns.
    """

    def __init__(self, views: RegistryViews, key: str):
        self._views, self._key = views, key
        self._table, self._open_listed, self._checked = (
            cache(self._table),
            cache(self._open_listed),
            set(),
        )
        self._preparing = threading.Lock()

    def _table(self, name: str | None) -> DataFrame | None:
        """Return the named source or published feature table, or None if it must be resolved as a registry view."""
        if not name:
            raise InvalidInput("a listed table has no name")
        source_df = self._views.stored_sql.table(name)
        return (
            get_published_table(self._views.stored_sql.spark, name)
            if source_df is None
            else source_df
        )

    def _open_listed(self, name: str | None) -> DataFrame:
        # Materialize views so that key validation and every join see the same rows.
        return (
            materialize(self._views.view(name))
            if self._table(name) is None
            else self._table(name)
        )

    def _lookups(
        self, tables: Sequence[str | None], settings: Sequence[Row] | None
    ) -> list[FeatureLookup]:
        table_configs = {
            name: json.loads(lookup_json) for name, lookup_json in settings or ()
        }
        default_config = {"lookup_key": self._key}
        return [
            FeatureLookup.from_dict(
                {**table_configs.get(name, default_config), "table_name": name}
            )
            for name in tables
        ]

    def digest(
        self,
        spine_sql: str,
        tables: Sequence[str | None],
        settings: Sequence[Row] | None = None,
    ) -> str:
        """Return a digest that changes whenever the recipe or any upstream definition changes."""
        view_names = [name for name in tables if self._table(name) is None]
        view_digests = self._views.digests(
            [*self._views.stored_sql.views_read(spine_sql), *view_names]
        )
        return compute_digest(
            spine_sql,
            [lookup.to_dict() for lookup in self._lookups(tables, settings)],
            view_digests,
        )

    def build(
        self,
        spine_sql: str,
        tables: Sequence[str | None],
        settings: Sequence[Row] | None = None,
    ) -> DataFrame:
        """Join each table's features to the spine. Raise ``InvalidInput`` if the spine or a table is invalid."""
        spine_df = self._views.query(spine_sql)
        lookups = self._lookups(tables, settings)
        with self._preparing:
            enricher = FeatureEnricher(lookups, self._open_listed, self._checked)
            self._checked.update(
                (lookup.table_name, tuple(lookup.table_keys))
                for lookup in lookups
                if not lookup.lookup_time
            )
        return enricher.apply(spine_df)


def _find_recipe(
    spark: SparkSession, data_dir: str, project: str, lookup: str
) -> tuple:
    """Return a lookup's recipe, using successive filters to avoid joining the registry tables."""
    projects_df, definitions_df = read_tables(
        spark, data_dir, "projects", "eol_definitions"
    )
    if (project_row := first_named(projects_df, project)) is None:
        raise InvalidInput("there is no such project")
    lookups_df = load_stored_lookups(spark, data_dir).filter(
        F.col("project_id") == project_row.id
    )
    lookup_row = first_named(
        lookups_df.select("*", to_recipe_tables("features")), lookup
    )
    if (
        lookup_row is None
        or (
            spine_row := definitions_df.filter(F.col("id") == lookup_row.eol_id).first()
        )
        is None
    ):
        raise InvalidInput("the lookup or its definition does not exist")
    return spine_row.sql_definition, lookup_row.tables, lookup_row.settings


@entry_point
def stored_lookup_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    project: str = defaults.PROJECT,
    lookup: str = defaults.LOOKUP,
    key: str = defaults.LOOKUP_KEY,
    source_schema: str = defaults.SOURCE_SCHEMA,
    source_tables: Sequence[str] = defaults.SOURCE_TABLES,
) -> DataFrame:
    """Run a stored lookup's spine query and enrich the result from each of its feature tables.

    A missing or invalid lookup logs a warning and returns an empty DataFrame. Views in the table list
    or referenced by the SQL are resolved from the registry and do not need to be published.
    """
    builder = RecipeBuilder(
        load_registry_views(spark, data_dir, source_schema, source_tables), key
    )
    try:
        return builder.build(*_find_recipe(spark, data_dir, project, lookup))
    except InvalidInput as error:
        log.warning("lookup %r of project %r gives no rows: %s", lookup, project, error)
        is_default = (project, lookup) == (defaults.PROJECT, defaults.LOOKUP)
        return literal_table(
            spark,
            [],
            (
                _DEFAULT_LOOKUP_COLUMNS
                if is_default
                else f"{quote_identifier(key)} BIGINT"
            ),
        )
