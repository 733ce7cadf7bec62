"""Per-table settings for stored lookups: join key, feature names and default values.

The registry stores only a lookup's table names. An edit saves the new table list with a ``FeatureLookup``
for each table. If the registry's list changes afterwards, it takes precedence over the edit, and tables
that are still listed keep their settings.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.functions.names import comparable_name
from modelyard.operators.lookups import FeatureLookup
from modelyard.operators.sets import append_missing_keys
from modelyard.sources.folders import TableFolder, replace
from modelyard.sources.tables import read_table

SETTINGS_TABLE = "lookup_settings"

_SETTINGS_TYPE = "array<struct<table_name: string, lookup: string>>"


def load_stored_lookups(
    spark: SparkSession, data_dir: str, settings_dir: str | None = None
) -> DataFrame:
    """Load registry lookups with their edits and ``settings`` from ``settings_dir``, falling back to ``data_dir``."""
    lookups_df = read_table(spark, data_dir, "feature_lookups")
    folders = (
        TableFolder(spark, f"{path}/{SETTINGS_TABLE}")
        for path in filter(None, [settings_dir, data_dir])
    )
    if (folder := next((folder for folder in folders if folder.version), None)) is None:
        return lookups_df.withColumn("settings", F.lit(None).cast(_SETTINGS_TYPE))
    is_edit_current = F.isnotnull("settings") & F.col("features").eqNullSafe(
        F.col("former_features")
    )
    features = F.when(is_edit_current, F.col("settings.table_name")).otherwise(
        F.col("features")
    )
    edited_df = lookups_df.join(folder.read(SETTINGS_TABLE), "id", "left").withColumn(
        "features", features
    )
    return edited_df.select(*lookups_df.columns, "settings")


def edit_lookups(
    spark: SparkSession,
    data_dir: str,
    settings_dir: str,
    condition: Column,
    configs: Sequence[FeatureLookup],
) -> None:
    """Replace the table list and per-table settings of the lookups that match ``condition``."""
    if len({cfg.table_name.strip().lower() for cfg in configs}) < len(configs):
        raise InvalidInput("a stored lookup can list each table only once")
    entries = (
        F.struct(
            comparable_name(F.lit(cfg.table_name)), F.lit(json.dumps(cfg.to_dict()))
        )
        for cfg in configs
    )
    settings = F.array(*entries).cast(_SETTINGS_TYPE).alias("settings")
    matched_df = read_table(spark, data_dir, "feature_lookups").filter(condition)
    edits_df = matched_df.select(
        "id", F.col("features").alias("former_features"), settings
    )
    for path in dict.fromkeys([settings_dir, data_dir]):
        if (existing_folder := TableFolder(spark, f"{path}/{SETTINGS_TABLE}")).version:
            edits_df = append_missing_keys(
                edits_df, existing_folder.read(SETTINGS_TABLE), ["id"]
            )
    TableFolder(spark, f"{settings_dir}/{SETTINGS_TABLE}").commit(
        replace(SETTINGS_TABLE, edits_df)
    )
