"""Model persistence, and logging of runs and models in the schemas that the tracking jobs read."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from modelyard.errors import InvalidInput
from modelyard.plans.learning.linear import LinearModel
from modelyard.sources.folders import TableFolder, TableWrite
from modelyard.sources.schemas import SCHEMAS
from modelyard.sources.tables import literal_table


class FinishedRun(NamedTuple):
    """The name, parameters and metrics logged for a training run."""

    name: str
    params: Mapping[str, Any]
    metrics: Mapping[str, float | None]


def now_millis() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


def _stringify_params(params: Mapping[str, Any]) -> list[tuple[str, str]]:
    return [(key, str(value)) for key, value in params.items()]


def build_run_records(
    spark: SparkSession, experiment_id: str, start_ms: int, runs: Iterable[FinishedRun]
) -> DataFrame:
    """Build ``experiment_runs`` rows for finished runs, using the current time as the end time."""
    records = [
        (
            uuid.uuid4().hex,
            experiment_id,
            (run.name, "FINISHED", start_ms, now_millis()),
            (list(run.metrics.items()), _stringify_params(run.params), []),
        )
        for run in runs
    ]
    return literal_table(spark, records, SCHEMAS["experiment_runs"])


def build_model_record(
    experiment_id: str, name: str, params: Mapping[str, Any], metrics: DataFrame
) -> DataFrame:
    """Build a ``logged_models`` row. ``metrics`` has one row per ``dataset`` and one column per metric."""
    spark = metrics.sparkSession
    metric_keys = metrics.drop("dataset").columns
    entries = [
        (key, row[key], row.dataset) for row in metrics.collect() for key in metric_keys
    ]
    info = (
        name,
        now_millis(),
        now_millis(),
        spark.sparkContext.sparkUser(),
        "",
        entries,
        _stringify_params(params),
    )
    return literal_table(
        spark,
        [(f"m-{uuid.uuid4().hex}", experiment_id, info)],
        SCHEMAS["logged_models"],
    )


def save_model(
    folder: TableFolder, model: LinearModel, *log_writes: TableWrite
) -> None:
    """Save ``model`` as the folder's current model in one commit with ``log_writes``. Earlier models are retained."""
    model_folder = f"models/{uuid.uuid4().hex}"
    model.save(folder.spark, f"{folder.path}/{model_folder}")
    folder.commit(*log_writes, model_folder=model_folder)


def load_model(folder: TableFolder) -> LinearModel:
    """Load the folder's current model."""
    if "model_folder" not in folder.notes:
        raise InvalidInput(f"{folder.path} holds no model")
    return LinearModel.load(
        folder.spark, f"{folder.path}/{folder.notes['model_folder']}"
    )
