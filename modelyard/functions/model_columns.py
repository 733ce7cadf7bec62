"""Column naming, grouping, ordering and labelling for wide model tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.text import ascii_lower, title_case, strip_prefix

# Leading columns of every wide model table, in display order.
STANDARD_COLUMNS = (
    "model_id",
    "model_name",
    "creation_timestamp",
    "last_updated_timestamp",
    "user_id",
    "description",
)

# Name prefixes that identify dataset-specific metrics.
DATASET_PREFIXES = ("train", "validation", "val", "test", "eval", "evaluation")

COLUMN_GROUPS = ("standard", "dataset", "general", "parameter")
PARAM_PREFIX = "param_"


def build_metric_column_name(dataset: Column, key: Column) -> Column:
    """Return ``<dataset>_<key>``, or just the key if the dataset is null or empty. A null key gives null."""
    return F.when(dataset != "", F.concat(dataset, F.lit("_"), key)).otherwise(key)


def extract_dataset_prefix(name: Column) -> Column:
    """Return the text before the first underscore if it is a dataset prefix, otherwise null. Preserves case."""
    prefix = F.substring_index(name, "_", 1)
    return F.when(
        name.contains("_") & ascii_lower(prefix).isin(*DATASET_PREFIXES), prefix
    )


def strip_dataset_prefix(name: Column) -> Column:
    """Remove the dataset prefix from a name, if present."""
    return F.coalesce(F.substr(name, F.length(extract_dataset_prefix(name)) + 2), name)


def column_group(name: Column) -> Column:
    """Classify a column into one of ``COLUMN_GROUPS`` based only on its name."""
    return (
        F.when(name.isin(*STANDARD_COLUMNS), "standard")
        .when(name.startswith(PARAM_PREFIX), "parameter")
        .when(extract_dataset_prefix(name).isNotNull(), "dataset")
        .otherwise("general")
    )


def display_sort_keys(name: Column) -> list[Column]:
    """Return sort keys that order standard columns, dataset metrics by dataset, general metrics, then parameters."""
    return [
        F.array_position(F.lit(list(COLUMN_GROUPS)), column_group(name)),
        F.array_position(F.lit(list(STANDARD_COLUMNS)), name),
        extract_dataset_prefix(name),
        name,
    ]


def header_label(name: Column) -> Column:
    """A readable header, such as ``TRAIN: R2 Score`` or ``Param: Max Depth``."""
    param_name = strip_prefix(name, PARAM_PREFIX)
    label_prefix = F.when(param_name.isNotNull(), "Param").otherwise(
        F.upper(extract_dataset_prefix(name))
    )
    return F.concat_ws(
        ": ",
        label_prefix,
        title_case(F.coalesce(param_name, strip_dataset_prefix(name))),
    )
