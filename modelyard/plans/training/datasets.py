"""Materialize stored lookups as training and evaluation tables, and track them in a metadata table."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.entry_points import entry_point
from modelyard.functions.names import column, quote_identifier
from modelyard.operators.changes import get_max_id
from modelyard.operators.joins import join_many_to_one
from modelyard.operators.lookups import require_columns
from modelyard.operators.ordered import with_ordinal
from modelyard.operators.sets import union_all, append_missing_keys
from modelyard.operators.splits import validate_percentage, is_held_out
from modelyard.plans import defaults
from modelyard.plans.registry.resolution import compute_digest
from modelyard.plans.registry.tables import Registry
from modelyard.plans.registry.views import first_named
from modelyard.plans.training.lookup_settings import load_stored_lookups
from modelyard.plans.training.stored_lookups import (
    INVALID_LOOKUP_ERRORS,
    RecipeBuilder,
    to_recipe_tables,
    load_registry_views,
)
from modelyard.session import run_parallel_unordered
from modelyard.sources.catalog import Namespace, create_schema, register_table
from modelyard.sources.folders import (
    TableFolder,
    route_by_condition,
    output_folder,
    replace,
)
from modelyard.sources.stored_sql import first_line
from modelyard.sources.tables import (
    TableLocation,
    literal_table,
    read_tables,
    spool_rows,
)

log = logging.getLogger(__name__)

DATASETS = "datasets"

_REQUEST_SCHEMA = """
    id BIGINT, lookup_id BIGINT, project_id BIGINT, name STRING, eol_id BIGINT, feature_tables ARRAY<STRING>,
    target STRING, evaluation_type STRING, percentage DOUBLE, split_key STRING, seed BIGINT"""
_OUTCOME_SCHEMA = """
    materialized BOOLEAN, column_names ARRAY<STRING>, total_rows BIGINT, label_sum DOUBLE, eval_rows BIGINT,
    training_table_name STRING, eval_table_name STRING"""
_ENTRY_SCHEMA = f"{_REQUEST_SCHEMA}, {_OUTCOME_SCHEMA}, recipe_digest STRING"
_SPLITS = ("training", "evaluation")

# Takes a dataset request, the folder holding its splits and a split name, and returns that split's SQL table name.
TableNamer = Callable[[Row, TableFolder, str], str]


def _path_table_name(request: Row, sides: TableFolder, side: str) -> str:
    """Return a path-based table name that works in any session, without a metastore."""
    return f"parquet.{quote_identifier(*sides.locations(side))}"


def _register_catalog_table(
    namespace: Namespace, request: Row, sides: TableFolder, side: str
) -> str:
    """Register a split's table and return its name, which includes a path hash to avoid collisions across registries."""
    name = f"dataset_{request.id}_{hashlib.sha256(sides.path.encode()).hexdigest()[:8]}_{side}"
    create_schema(sides.spark, namespace)
    register_table(
        sides.spark,
        namespace.identifier(name),
        sides.read(side).schema.toDDL(),
        TableLocation(*sides.locations(side)),
    )
    return ".".join([*namespace, name])


def with_spine_sql(lookups: DataFrame, definitions: DataFrame) -> DataFrame:
    """Add each lookup's SQL definition as ``spine_sql``, dropping lookups that have no definition."""
    spines = definitions.select(
        F.col("id").alias("eol_id"), F.col("sql_definition").alias("spine_sql")
    )
    return join_many_to_one(lookups, spines, ["eol_id"], "inner")


def split_settings(percentage: float, split_key: str, seed: int) -> dict[str, Column]:
    """Return the metadata columns that configure a dataset's holdout split."""
    validate_percentage(percentage)
    return {
        "evaluation_type": F.lit("holdout"),
        "percentage": F.lit(float(percentage)),
        "split_key": F.lit(split_key),
        "seed": F.lit(seed),
    }


def _as_entries(lookups: DataFrame, *extra_columns: str) -> DataFrame:
    tables = F.coalesce("features", F.array()).alias("feature_tables")
    return lookups.select(
        F.col("id").alias("lookup_id"),
        "project_id",
        "name",
        "eol_id",
        tables,
        *extra_columns,
    )


def record_datasets(
    folder: TableFolder, lookups: DataFrame, settings: dict[str, Column]
) -> None:
    """Upsert dataset entries: insert new lookups as unmaterialized with new ids, and refresh unmaterialized entries."""
    incoming = _as_entries(lookups)
    entries = literal_table(folder.spark, [], _ENTRY_SCHEMA)
    new_entries, max_id = incoming, 0
    if folder.has(DATASETS):
        existing = union_all([entries, folder.read(DATASETS)])
        updates = (
            existing.filter(~F.col("materialized"))
            .drop(*incoming.columns[1:])
            .join(incoming, "lookup_id")
        )
        entries = append_missing_keys(updates, existing, ["lookup_id"]).select(
            *existing.columns
        )
        new_entries = incoming.join(existing, "lookup_id", "left_anti")
        max_id = get_max_id(existing, "id")
    with_ids = with_ordinal(new_entries, ["lookup_id"], "id", start=max_id + 1)
    inserts = with_ids.withColumns({**settings, "materialized": F.lit(False)})
    folder.commit(replace(DATASETS, union_all([entries, inserts])))


@dataclass(frozen=True)
class DatasetMaterializer:
    """Materializes the datasets recorded in a folder.

    A dataset's two splits are committed together with their recipe digest. After an interruption,
    a completed dataset is therefore detected and not rewritten, even if its entry was not yet updated.
    """

    folder: TableFolder
    builder: RecipeBuilder
    name_table: TableNamer = _path_table_name

    def _finish(self, dataset: Row, force: bool) -> tuple:
        """Materialize a dataset if needed; return ``kept`` or ``rebuilt``, its ``_OUTCOME_SCHEMA`` values and digest.

        Statistics are computed by reading the split tables back by name.
        """
        spark = self.folder.spark
        request = dataset.request
        recipe = dataset.recipe
        digest = compute_digest(
            self.builder.digest(*recipe),
            request.percentage,
            request.split_key,
            request.seed,
        )
        if (digest, request.target) == (
            dataset.before.recipe_digest,
            dataset.before.target,
        ) and not force:
            return (
                "kept",
                *(
                    dataset.before[name]
                    for name in StructType.fromDDL(_OUTCOME_SCHEMA).names
                ),
                digest,
            )
        split_folder = TableFolder(
            spark, f"{self.folder.path}/lookup_{request.lookup_id}"
        )
        is_up_to_date = split_folder.notes.get("recipe_digest") == digest and not force
        df = (
            split_folder.read(_SPLITS[0])
            if is_up_to_date
            else self.builder.build(*recipe)
        )
        require_columns(
            df, [*filter(None, [request.target]), request.split_key], "the training set"
        )
        if not is_up_to_date:
            held_out = is_held_out(
                column(request.split_key), request.percentage, request.seed
            )
            split_write = route_by_condition(
                df,
                held_out,
                matching="evaluation",
                others="training",
                keep_existing=False,
            )
            split_folder.commit(split_write, recipe_digest=digest)
        table_names = [
            self.name_table(request, split_folder, split) for split in _SPLITS
        ]
        label = (
            (column(request.target) if request.target else F.lit(None))
            .try_cast("double")
            .alias("label")
        )
        labels = union_all(
            spark.table(name).select(
                label, F.lit(name == table_names[1]).alias("held_out")
            )
            for name in table_names
        )
        totals = labels.agg(
            F.count("*"), F.sum("label"), F.count_if("held_out")
        ).first()
        return "rebuilt", True, df.columns, *totals, *table_names, digest

    def bring_up_to_date(
        self,
        lookups: DataFrame,
        settings: dict[str, Column],
        rebuild: Container[str] = (),
        reopen_failed: bool = True,
    ) -> DataFrame:
        """Build the lookups' datasets that are unmaterialized, stale or named in ``rebuild``, and update their entries.

        Returns each ``lookup_id`` with its ``outcome``: ``kept``, ``rebuilt`` or ``failed``. A dataset with invalid
        SQL, tables or target does not block the others; with ``reopen_failed`` it is marked as unmaterialized.
        Any other error is re-raised after the completed datasets have been recorded.
        """
        unexpected_errors = []

        def try_materialize(dataset: Row) -> tuple | None:
            request = dataset.request
            try:
                return *request, *self._finish(dataset, request.name in rebuild)
            except INVALID_LOOKUP_ERRORS as error:
                log.warning(
                    "dataset %r (lookup %d) failed: %s",
                    request.name,
                    request.lookup_id,
                    first_line(error),
                )
                return *request, "failed", False, *[None] * 7
            except Exception as error:
                unexpected_errors.append(error)
                return None

        spark = self.folder.spark
        entries = self.folder.read(DATASETS)
        existing = entries.select(
            "lookup_id", "id", "target", F.struct("*").alias("before")
        )
        datasets = (
            _as_entries(lookups, "spine_sql", "settings")
            .join(existing, "lookup_id")
            .withColumns(settings)
            .select(
                F.struct(*StructType.fromDDL(_REQUEST_SCHEMA).names).alias("request"),
                F.struct(
                    "spine_sql", to_recipe_tables("feature_tables"), "settings"
                ).alias("recipe"),
                "before",
            )
        )
        pending = takewhile(lambda _: not unexpected_errors, datasets.toLocalIterator())
        completed = filter(
            None, run_parallel_unordered(spark, try_materialize, pending)
        )
        results = spool_rows(
            spark,
            completed,
            f"{_REQUEST_SCHEMA}, outcome STRING, {_OUTCOME_SCHEMA}, recipe_digest STRING",
        )
        updates = results.filter(F.col("materialized") | F.lit(reopen_failed)).drop(
            "outcome"
        )
        self.folder.commit(
            replace(DATASETS, append_missing_keys(updates, entries, ["lookup_id"]))
        )
        if unexpected_errors:
            raise unexpected_errors[0]
        return results.select("lookup_id", "outcome")


@entry_point
def dataset_materialize(
    spark: SparkSession,
    data_dir: str,
    *,
    project: str = defaults.PROJECT,
    target: str = "label",
    percentage: float = defaults.EVAL_PERCENTAGE,
    seed: int = defaults.SPLIT_SEED,
    key: str = defaults.LOOKUP_KEY,
    split_key: str = defaults.SPLIT_KEY,
    source_schema: str = defaults.SOURCE_SCHEMA,
    source_tables: Sequence[str] = defaults.SOURCE_TABLES,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize each lookup of a project as training and evaluation tables, and return a summary per dataset.

    A rerun writes only the datasets that are unmaterialized, or whose lookup, definitions or split have changed.
    """
    projects, definitions = read_tables(spark, data_dir, "projects", "eol_definitions")
    project_row = first_named(projects, project)
    project_lookups = load_stored_lookups(spark, data_dir, output_dir).filter(
        F.col("project_id") == F.lit(project_row and project_row.id)
    )
    lookups = with_spine_sql(project_lookups, definitions)

    folder = output_folder(spark, output_dir, DATASETS)
    settings = {"target": F.lit(target), **split_settings(percentage, split_key, seed)}
    record_datasets(folder, lookups, settings)
    builder = RecipeBuilder(
        load_registry_views(spark, data_dir, source_schema, source_tables), key
    )
    outcomes = DatasetMaterializer(folder, builder).bring_up_to_date(lookups, settings)
    entries = folder.read(DATASETS).join(outcomes, "lookup_id", "left_semi")
    return entries.select(
        "lookup_id", "name", "eol_id", *StructType.fromDDL(_OUTCOME_SCHEMA).names
    )


@entry_point
def dataset_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    project: str = defaults.PROJECT,
    target: str = "label",
    percentage: float = defaults.EVAL_PERCENTAGE,
    seed: int = defaults.SPLIT_SEED,
    key: str = defaults.LOOKUP_KEY,
    split_key: str = defaults.SPLIT_KEY,
    source_schema: str = defaults.SOURCE_SCHEMA,
    source_tables: Sequence[str] = defaults.SOURCE_TABLES,
    config_file: str | None = None,
) -> DataFrame:
    """Update the registry's ``datasets`` table, publish one project's datasets to the catalog, and list all entries.

    Every lookup whose project and definition exist is recorded once, with its feature tables. The project's
    tables are registered in its own catalog and schema. Other projects' entries and tables are left unchanged.
    """
    projects, definitions = read_tables(spark, data_dir, "projects", "eol_definitions")
    registry = Registry.configured(spark, config_file)
    create_schema(spark, registry.namespace, registry.location)
    folder = registry.folder(DATASETS)
    project_ids = projects.select(F.col("id").alias("project_id"))
    matched_lookups = join_many_to_one(
        load_stored_lookups(spark, data_dir), project_ids, ["project_id"], "left_semi"
    )
    lookups = with_spine_sql(matched_lookups, definitions)
    settings = {"target": F.lit(target), **split_settings(percentage, split_key, seed)}
    record_datasets(folder, lookups, settings)
    if project_row := first_named(projects, project):
        builder = RecipeBuilder(
            load_registry_views(spark, data_dir, source_schema, source_tables), key
        )
        materializer = DatasetMaterializer(
            folder,
            builder,
            partial(
                _register_catalog_table,
                Namespace(project_row.catalog, project_row.schema),
            ),
        )
        materializer.bring_up_to_date(
            lookups.filter(F.col("project_id") == project_row.id), settings
        )

    identifier = registry.namespace.identifier(DATASETS)
    register_table(
        spark, identifier, _ENTRY_SCHEMA, TableLocation(*folder.locations(DATASETS))
    )
    return spark.table(identifier).select(
        *(
            "lookup_id",
            "project_id",
            "name",
            "eol_id",
            "feature_tables",
            "target",
            "percentage",
            "materialized",
        ),
        *("training_table_name", "eval_table_name", "total_rows", "eval_rows"),
    )
