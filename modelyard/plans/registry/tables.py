"""Manage the registry's schema and its three catalog tables."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.errors import InvalidInput
from modelyard.operators.changes import LAST_ID
from modelyard.operators.profiles import profile_columns
from modelyard.operators.sets import union_all
from modelyard.session import run_parallel
from modelyard.sources import catalog, files, scratch
from modelyard.sources.catalog import Namespace
from modelyard.sources.config import read_section
from modelyard.sources.folders import TableFolder, route_by_condition
from modelyard.sources.schemas import SCHEMAS
from modelyard.sources.tables import TableLocation, read_table

# The catalog name of each registry table.
CATALOG_NAMES = {
    "projects": "project",
    "eol_definitions": "eol_definition",
    "feature_lookups": "feature_lookups",
}

# All other columns of the three tables are required.
OPTIONAL_COLUMNS = ("eol_id", "features")


@dataclass(frozen=True)
class Registry:
    """Catalog tables in ``namespace``, backed by the latest versions of the table folders in ``location``."""

    spark: SparkSession
    namespace: Namespace
    location: str

    @classmethod
    def configured(cls, spark: SparkSession, config_file: str | None) -> Registry:
        """Build a registry from the ``database`` config section: ``catalog``, ``schema`` and optional ``location``.

        Without a config file, return a temporary registry with a new schema in scratch space.
        """
        if config_file is None:
            temp_namespace = Namespace(
                "spark_catalog", f"registry_{uuid.uuid4().hex[:12]}"
            )
            return cls(
                spark, temp_namespace, scratch.new_scratch_path(spark, "registry")
            )
        settings = read_section(spark, config_file, "database")
        if not (
            isinstance(settings, dict)
            and settings.get("catalog")
            and settings.get("schema")
        ):
            raise InvalidInput(
                f"{config_file} must give database.catalog and database.schema"
            )
        default_path = (
            f"{spark.conf.get('spark.sql.warehouse.dir')}/{settings['schema']}.db"
        )
        return cls(
            spark,
            Namespace(settings["catalog"], settings["schema"]),
            settings.get("location", default_path),
        )

    def identifier(self, table: str) -> str:
        """Return the table's quoted catalog identifier."""
        return self.namespace.identifier(CATALOG_NAMES[table])

    def folder(self, table: str) -> TableFolder:
        """Return the folder that stores the table's versions."""
        return TableFolder(self.spark, f"{self.location}/{table}")

    def read(self, table: str) -> DataFrame:
        """Read the table from the catalog."""
        return self.spark.table(self.identifier(table))

    def set_up(self) -> None:
        """Create the schema and tables if they don't exist, stopping at the first failed statement."""
        catalog.create_schema(self.spark, self.namespace, self.location)
        for table in CATALOG_NAMES:
            empty_location = TableLocation(f"{self.location}/{table}/empty")
            files.make_folder(self.spark, empty_location.path)
            catalog.create_table(
                self.spark, self.identifier(table), SCHEMAS[table], empty_location
            )

    def load(self, table: str, df: DataFrame) -> None:
        """Insert rows with new ids. Rows with a null in a required column are quarantined in the ``refused`` table."""
        folder = self.folder(table)
        if LAST_ID in folder.notes:
            # Requests have been applied, so a missing id at or below this high-water mark was deleted on purpose.
            df = df.filter(F.isnull("id") | (F.col("id") > folder.notes[LAST_ID]))
        required_columns = [name for name in df.columns if name not in OPTIONAL_COLUMNS]
        if folder.has(table):
            existing = folder.read(table)
            df = union_all([existing, df.join(existing, "id", "left_anti")])
        is_incomplete = F.array_contains(
            F.array(*map(F.isnull, required_columns)), True
        )
        folder.commit(
            route_by_condition(
                df, is_incomplete, matching="refused", others=table, keep_existing=False
            )
        )
        self.publish(table)

    def publish(self, table: str) -> None:
        """Point the catalog at the table's latest version."""
        (path,) = self.folder(table).locations(table)
        catalog.point_table(self.spark, self.identifier(table), TableLocation(path))


@entry_point
def registry_init(
    spark: SparkSession, data_dir: str, *, config_file: str | None = None
) -> DataFrame:
    """Initialize the registry, load the stored rows, and profile every column as read back from the catalog."""
    registry = Registry.configured(spark, config_file)
    registry.set_up()
    run_parallel(
        spark,
        lambda table: registry.load(table, read_table(spark, data_dir, table)),
        CATALOG_NAMES,
    )
    profiles = union_all(
        profile_columns(registry.read(table)).withColumn("table_name", F.lit(name))
        for table, name in CATALOG_NAMES.items()
    )
    is_required = ~F.col("column_name").isin(*OPTIONAL_COLUMNS)
    return profiles.select(
        "table_name",
        "column_name",
        "ordinal",
        "data_type",
        is_required.alias("required"),
        "row_count",
        "null_count",
    )
