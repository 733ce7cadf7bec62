"""Materialize frequently used spines to avoid rerunning their SQL for every training set."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from modelyard.entry_points import entry_point
from modelyard.errors import InvalidInput
from modelyard.functions.names import column
from modelyard.plans import defaults
from modelyard.plans.training.stored_lookups import (
    INVALID_LOOKUP_ERRORS,
    load_registry_views,
)
from modelyard.session import run_parallel_unordered
from modelyard.sources.folders import TableFolder, output_folder, replace
from modelyard.sources.stored_sql import first_line
from modelyard.sources.tables import literal_table, read_tables, spool_rows

log = logging.getLogger(__name__)

_REPORT_SCHEMA = """
    eol_id BIGINT, lookups BIGINT, materialized BOOLEAN, column_names ARRAY<STRING>, row_count BIGINT,
    label_sum DOUBLE, reason STRING"""


def select_spines(
    definitions_df: DataFrame,
    lookups_df: DataFrame,
    count: int,
    eol_ids: Sequence[int] | None,
) -> DataFrame:
    """Return the definitions in ``eol_ids``, or the ``count`` most referenced if None, with their lookup counts."""
    if count < 1:
        raise InvalidInput(f"the number of spines must be positive, not {count}")
    usage_df = lookups_df.groupBy(F.col("eol_id").alias("id")).agg(
        F.count("*").alias("lookups")
    )
    if eol_ids is None:
        return (
            definitions_df.join(usage_df, "id")
            .orderBy(F.desc("lookups"), "id")
            .limit(count)
        )
    requested_ids_df = literal_table(
        definitions_df.sparkSession, zip(eol_ids), "id BIGINT"
    )
    return (
        definitions_df.join(requested_ids_df, "id", "left_semi")
        .join(usage_df, "id", "left")
        .fillna({"lookups": 0})
    )


def _summarize_spine(spine_df: DataFrame) -> tuple[list[str], int, float | None]:
    numeric_columns = (
        field.name
        for field in spine_df.schema
        if isinstance(field.dataType, NumericType)
    )
    label = next(
        (column(name) for name in numeric_columns if name.lower() == "label"),
        F.lit(None),
    )
    return (
        spine_df.columns,
        *spine_df.agg(F.count("*"), F.sum(label.cast("double"))).first(),
    )


@entry_point
def nested_spines_materialize(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    eol_ids: Sequence[int] | None = None,
    source_schema: str = defaults.SOURCE_SCHEMA,
    source_tables: Sequence[str] = defaults.SOURCE_TABLES,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize the most referenced definitions, or those in ``eol_ids``, and report on each.

    View dependencies are resolved recursively from the registry, so they do not need to be published.
    Each spine is written to the ``rows`` table in ``spines/eol_<id>``. An invalid definition does not
    block the others; its error is recorded in the ``report`` table.
    """
    views = load_registry_views(spark, data_dir, source_schema, source_tables)
    folder = output_folder(spark, output_dir, "spines")

    def materialize_spine(spine: Row) -> tuple:
        try:
            spine_folder = TableFolder(spark, f"{folder.path}/eol_{spine.id}").commit(
                replace("rows", views.query(spine.sql_definition))
            )
        except INVALID_LOOKUP_ERRORS as error:
            log.warning(
                "definition %d was not materialized: %s", spine.id, first_line(error)
            )
            return spine.id, spine.lookups, False, None, None, None, first_line(error)
        return (
            spine.id,
            spine.lookups,
            True,
            *_summarize_spine(spine_folder.read("rows")),
            None,
        )

    spines_df = select_spines(
        *read_tables(spark, data_dir, "eol_definitions", "feature_lookups"),
        count,
        eol_ids,
    )
    report_df = spool_rows(
        spark,
        run_parallel_unordered(spark, materialize_spine, spines_df.toLocalIterator()),
        _REPORT_SCHEMA,
    )
    return folder.commit(replace("report", report_df)).read("report").drop("reason")
