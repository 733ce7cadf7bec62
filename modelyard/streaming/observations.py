"""A training table built incrementally from streaming observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.entry_points import entry_point
from modelyard.plans.training.training_sets import (
    CUSTOMER_LOOKUP,
    SPINE_COLUMNS,
    load_enrichment,
)
from modelyard.sources.folders import output_folder
from modelyard.sources.tables import read_stream
from modelyard.streaming.sinks import append_deduplicated


@entry_point
def stream_feature_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    config_file: str | None = None,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate incoming observations, enrich them with features and defaults, and append to a training table."""
    enrichment = load_enrichment(spark, data_dir, config_file, [CUSTOMER_LOOKUP])
    spine = read_stream(spark, data_dir, "observations", files_per_batch).select(
        *SPINE_COLUMNS
    )
    folder = output_folder(spark, output_dir, "growing_training_set")
    return append_deduplicated(
        spine, folder, "training_set", ["observation_id"], enrichment.apply
    )
