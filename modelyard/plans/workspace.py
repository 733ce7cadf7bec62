"""Refresh a workspace's flattened run, model and job tables in parallel."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.entry_points import entry_point
from modelyard.errors import InvalidInput
from modelyard.operators.lookups import TableSource
from modelyard.operators.sets import union_all
from modelyard.plans.jobs.settings import flat_jobs
from modelyard.plans.tracking.records import (
    filter_by_live_experiments,
    model_fields,
    deduplicate_runs,
    run_fields,
)
from modelyard.session import run_parallel
from modelyard.sources.folders import output_folder, replace
from modelyard.sources.tables import literal_table, read_table

log = logging.getLogger(__name__)

_TOTALS_SCHEMA = (
    "entity STRING, total BIGINT, out_of_scope BIGINT, repeated_rows BIGINT"
)


def _flatten_runs(runs: DataFrame, tables: TableSource) -> DataFrame:
    flattened_df = runs.select("run_id", "experiment_id", *run_fields())
    return deduplicate_runs(
        filter_by_live_experiments(flattened_df, tables("experiments"))
    )


def _flatten_models(models: DataFrame, tables: TableSource) -> DataFrame:
    return filter_by_live_experiments(
        models.select("model_id", "experiment_id", *model_fields()),
        tables("experiments"),
    )


@dataclass(frozen=True)
class _Entity:
    source: str
    id_column: str
    flatten: Callable[[DataFrame, TableSource], DataFrame]


_ENTITIES = {
    "runs": _Entity("experiment_runs", "run_id", _flatten_runs),
    "models": _Entity("logged_models", "model_id", _flatten_models),
    "jobs": _Entity("jobs", "job_id", lambda jobs, _: flat_jobs(jobs)),
}


def _reconcile_row_counts(
    entity_name: str, source_ids_df: DataFrame, written_df: DataFrame
) -> DataFrame:
    """Break down the source row count into written, out-of-scope and duplicate rows."""
    written_count = F.count("written")
    distinct_id_count = F.count_distinct("id")
    return union_all(
        [source_ids_df.toDF("id"), written_df.select(F.lit(True).alias("written"))]
    ).agg(
        F.lit(entity_name).alias("entity"),
        written_count.alias("total"),
        (distinct_id_count - written_count).alias("out_of_scope"),
        (F.count("id") - distinct_id_count).alias("repeated_rows"),
    )


@entry_point
def workspace_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    entities: Sequence[str] = tuple(_ENTITIES),
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the selected flattened tables (by default live runs, live models and jobs) and return row counts.

    If an entity fails to refresh, the error is logged, its previous table is retained and its counts are null.
    The remaining entities are still refreshed.
    """
    if not entities or not set(entities) <= _ENTITIES.keys():
        raise InvalidInput(f"choose one or more of: {', '.join(_ENTITIES)}")
    tables = partial(read_table, spark, data_dir)

    def refresh_entity(entity_name: str) -> DataFrame:
        entity = _ENTITIES[entity_name]
        try:
            source_df = tables(entity.source)
            folder = output_folder(spark, output_dir, f"flat_{entity_name}")
            folder.commit(replace(entity_name, entity.flatten(source_df, tables)))
        except (InvalidInput, PySparkException, Py4JJavaError):
            log.exception("the %s were not refreshed", entity_name)
            return literal_table(
                spark, [(entity_name, None, None, None)], _TOTALS_SCHEMA
            )
        return _reconcile_row_counts(
            entity_name, source_df.select(entity.id_column), folder.read(entity_name)
        )

    return union_all(run_parallel(spark, refresh_entity, dict.fromkeys(entities)))
