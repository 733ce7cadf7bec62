"""Apply lookup edits and rebuild stale datasets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.functions.names import column
from modelyard.operators.lookups import FeatureLookup
from modelyard.plans import defaults
from modelyard.plans.registry.views import first_named
from modelyard.plans.training.datasets import (
    DATASETS,
    DatasetMaterializer,
    record_datasets,
    split_settings,
    with_spine_sql,
)
from modelyard.plans.training.lookup_settings import edit_lookups, load_stored_lookups
from modelyard.plans.training.stored_lookups import RecipeBuilder, load_registry_views
from modelyard.session import run_parallel_unordered
from modelyard.sources.folders import output_folder
from modelyard.sources.scratch import new_scratch_path
from modelyard.sources.tables import read_tables, spool_rows

EDITED_LOOKUP_TABLES = (
    {
        "table_name": f"{defaults.SOURCE_SCHEMA}.customer_features",
        "lookup_key": defaults.LOOKUP_KEY,
        "feature_names": ["membership_tier", "age", "page_views_count_30days"],
        "default_values": {"membership_tier": "bronze", "age": 18},
    },
)

_REPORT_SCHEMA = """
    lookup_id BIGINT, outcome STRING, column_names ARRAY<STRING>, total_rows BIGINT, bronze_rows BIGINT,
    age_sum BIGINT"""


def _read_dataset_stats(spark: SparkSession, entry: Row) -> tuple:
    """Return a dataset's report row, with its row count and two totals that verify the customer defaults."""
    if entry.outcome == "failed":
        return entry.lookup_id, entry.outcome, None, None, None, None
    df = spark.table(entry.training_table_name).union(
        spark.table(entry.eval_table_name)
    )

    def get_feature(name: str, data_type: str) -> Column:
        return next(
            (column(c) for c in df.columns if c.lower() == name), F.lit(None)
        ).try_cast(data_type)

    is_bronze = get_feature("membership_tier", "string") == "bronze"
    age = get_feature("age", "bigint")
    totals = df.agg(
        F.count("*"), F.count_if(is_bronze), F.zeroifnull(F.sum(age))
    ).first()
    return entry.lookup_id, entry.outcome, df.columns, *totals


@entry_point
def dataset_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    project: str = defaults.PROJECT,
    lookup: str = defaults.LOOKUP,
    tables: Sequence[Mapping[str, Any]] | None = EDITED_LOOKUP_TABLES,
    rebuild: Sequence[str] = (),
    percentage: float = defaults.EVAL_PERCENTAGE,
    seed: int = defaults.SPLIT_SEED,
    key: str = defaults.LOOKUP_KEY,
    split_key: str = defaults.SPLIT_KEY,
    source_schema: str = defaults.SOURCE_SCHEMA,
    source_tables: Sequence[str] = defaults.SOURCE_TABLES,
    output_dir: str | None = None,
) -> DataFrame:
    """Edit a lookup's tables, features and defaults, then rebuild the project's stale datasets.

    Unmaterialized datasets are built first. If ``tables`` is None, no edit is applied. A dataset is
    stale if its lookup, split settings or any upstream definition has changed. New source rows do not
    make it stale; list it in ``rebuild`` to pick them up. A dataset that can no longer be built is
    reported as failed and keeps its entry and previous tables.
    """
    table_configs = (
        None if tables is None else [FeatureLookup.from_dict(table) for table in tables]
    )
    projects_df, definitions_df = read_tables(
        spark, data_dir, "projects", "eol_definitions"
    )
    project_row, output_dir = first_named(
        projects_df, project
    ), output_dir or new_scratch_path(spark, "refresh")
    in_project = F.col("project_id") == F.lit(project_row and project_row.id)
    folder = output_folder(spark, output_dir, DATASETS)
    settings = split_settings(percentage, split_key, seed)
    views = load_registry_views(spark, data_dir, source_schema, source_tables)
    materializer = DatasetMaterializer(folder, RecipeBuilder(views, key))

    def load_project_lookups() -> DataFrame:
        return with_spine_sql(
            load_stored_lookups(spark, data_dir, output_dir).filter(in_project),
            definitions_df,
        )

    record_datasets(folder, load_project_lookups(), settings)
    unmaterialized_df = (
        folder.read(DATASETS)
        .filter(~F.col("materialized"))
        .select(F.col("lookup_id").alias("id"))
    )
    materializer.bring_up_to_date(
        load_project_lookups().join(unmaterialized_df, "id", "left_semi"), settings
    )
    if table_configs is not None:
        edit_lookups(
            spark,
            data_dir,
            output_dir,
            in_project & (F.col("name") == lookup),
            table_configs,
        )
    outcomes_df = materializer.bring_up_to_date(
        load_project_lookups(), settings, rebuild, reopen_failed=False
    )
    entries = folder.read(DATASETS).join(outcomes_df, "lookup_id").toLocalIterator()
    return spool_rows(
        spark,
        run_parallel_unordered(spark, partial(_read_dataset_stats, spark), entries),
        _REPORT_SCHEMA,
    )
