"""Join feature table columns onto a spine by key, with point-in-time lookups and default values."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from functools import reduce
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.functions.names import column
from modelyard.operators.as_of import as_of_join
from modelyard.operators.joins import (
    fits_broadcast,
    is_partitioned_by,
    join_in_place,
    join_many_to_one,
)
from modelyard.operators.sets import union_all
from modelyard.operators.sweeps import Timeline
from modelyard.sources.scratch import materialize

TableSource = Callable[[str], DataFrame]


def _as_name_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


@dataclass(frozen=True)
class FeatureLookup:
    """Specification of the features to retrieve from one feature table.

    ``lookup_key`` names the spine's join key column(s); set ``table_key`` if the table uses different
    names. If ``feature_names`` is omitted, all other columns are selected. ``default_values``
    apply only to null or unmatched keys: a null stored in the table stays null.
    ``found_column`` adds a boolean column that distinguishes the two cases. ``output_names``
    renames features in the result.

    Setting ``lookup_time``, the spine's time column, makes this a point-in-time lookup. The table may then
    have multiple rows per key; set ``table_time`` if its time column has a different name. Each spine row
    matches the latest row that is at least ``delay_hours`` and at most ``max_age_hours`` older, with ties
    resolved by the highest ``tie_breakers``. If no row qualifies, the key is treated as unmatched.
    """

    table_name: str
    lookup_key: str | Sequence[str]
    feature_names: Sequence[str] | None = None
    default_values: Mapping[str, Any] = field(default_factory=dict)
    table_key: str | Sequence[str] | None = None
    found_column: str | None = None
    output_names: Mapping[str, str] = field(default_factory=dict)
    lookup_time: str | None = None
    table_time: str | None = None
    delay_hours: float = 0
    max_age_hours: float | None = None
    tie_breakers: Sequence[str] = field(default_factory=list)

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> FeatureLookup:
        """Create a lookup from a configuration file entry."""
        try:
            return cls(**settings)
        except TypeError as error:
            raise InvalidInput(f"not a feature lookup: {settings!r}") from error

    def to_dict(self) -> dict[str, Any]:
        """Return the lookup as a JSON-serializable dict."""
        return asdict(self)

    @property
    def spine_keys(self) -> list[str]:
        return _as_name_list(self.lookup_key)

    @property
    def table_keys(self) -> list[str]:
        return _as_name_list(self.table_key or self.lookup_key)

    @property
    def history_columns(self) -> list[str]:
        """The table's time and tie-breaker columns; empty unless this is a point-in-time lookup."""
        return (
            [self.table_time or self.lookup_time, *_as_name_list(self.tie_breakers)]
            if self.lookup_time
            else []
        )

    def features_of(self, table: DataFrame) -> list[str]:
        """Return the names of the feature columns to select from the table."""
        if self.feature_names is not None:
            return _as_name_list(self.feature_names)
        keys = {key.lower() for key in [*self.table_keys, *self.history_columns[:1]]}
        return [name for name in table.columns if name.lower() not in keys]

    def outputs_of(self, table: DataFrame) -> list[str]:
        """Return the output names of the selected features."""
        return [self.output_names.get(name, name) for name in self.features_of(table)]


def require_columns(df: DataFrame, names: Sequence[str], description: str) -> None:
    """Raise InvalidInput if any column is missing. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    if missing := [name for name in names if name.lower() not in present]:
        raise InvalidInput(f"{description} has no column {', '.join(missing)}")


def repeated_keys(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, ignoring any that contain a null."""
    non_null_keys = table.select(*_as_join_keys(keys)).dropna()
    return (
        non_null_keys.groupBy(*non_null_keys.columns)
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
        .toDF(*keys)
    )


def _as_join_keys(keys: Sequence[str]) -> list[Column]:
    return [column(key).alias(f"_key_{index}") for index, key in enumerate(keys)]


def _found_column_name(lookup_index: int) -> str:
    return f"_found_{lookup_index}"


class FeatureEnricher:
    """Validates lookups against their tables once, then applies them to any number of spines.

    Each table must exist and contain the key and feature columns. A point-in-time table must have its time
    column, and any other table must have unique keys: a duplicate key would silently multiply training rows.
    ``known_unique_keys`` holds the (table name, keys) pairs that can skip the uniqueness check.
    """

    def __init__(
        self,
        lookups: Sequence[FeatureLookup],
        tables: TableSource,
        known_unique_keys: Container[tuple] = (),
    ):
        self._sources = [(lookup, tables(lookup.table_name)) for lookup in lookups]
        for lookup, table in self._sources:
            self._check_columns(lookup, table)
        self._check_unique_keys(known_unique_keys)

    def apply(self, spine: DataFrame) -> DataFrame:
        """Add each lookup's features to the spine, in order, without dropping or duplicating rows."""
        self._check_spine(spine)
        try:
            enriched = self._with_histories(spine)
            for spine_keys, feature_df, join_fn in self._feature_sides():
                key_counts = spine.groupBy(*_as_join_keys(spine_keys)).count()
                join_keys = key_counts.columns[:-1]
                keyed = enriched.select(*_as_join_keys(spine_keys), "*")
                enriched = join_fn(
                    keyed, feature_df, join_keys, key_counts=key_counts
                ).drop(*join_keys)
            return enriched.select(*map(column, spine.columns), *self._added_columns())
        except AnalysisException as error:
            raise InvalidInput(
                f"a key or a default does not fit its column: {error.getCondition()}"
            ) from error

    def _with_histories(self, spine: DataFrame) -> DataFrame:
        """Apply the as-of joins. Each rescans its spine, so they run first and results are materialized in between."""
        enriched = spine
        for index, (lookup, table) in enumerate(self._sources):
            if lookup.lookup_time:
                (time_column, *tie_breakers), features = (
                    lookup.history_columns,
                    lookup.features_of(table),
                )
                left_df = spine if enriched is spine else materialize(enriched)
                matched = as_of_join(
                    Timeline(left_df, lookup.spine_keys, lookup.lookup_time),
                    Timeline(table, lookup.table_keys, time_column),
                    features or [time_column],
                    "_match",
                    tie_breakers=tie_breakers,
                    delay=timedelta(hours=lookup.delay_hours),
                    max_age=(
                        None
                        if lookup.max_age_hours is None
                        else timedelta(hours=lookup.max_age_hours)
                    ),
                )
                outputs = (
                    F.col("_match")[name].alias(alias)
                    for name, alias in zip(features, lookup.outputs_of(table))
                )
                enriched = matched.select(
                    "*",
                    *outputs,
                    F.when(F.isnotnull("_match"), True).alias(
                        _found_column_name(index)
                    ),
                )
                enriched = enriched.drop("_match")
        return enriched

    def _feature_sides(
        self,
    ) -> list[tuple[Sequence[str], DataFrame, Callable[..., DataFrame]]]:
        """Plan the equi-joins as (spine keys, feature DataFrame, join function) tuples.

        Large tables with the same spine key are joined to each other first. They have one row per
        key, so this is cheap, and the spine is then shuffled once for all of them. A large table that
        is bucketed by its key is joined separately to avoid shuffling it.
        """
        broadcast_joins = []
        bucketed_joins = []
        large_tables = {}
        for index, (lookup, table) in enumerate(self._sources):
            if lookup.lookup_time:
                continue
            features = (
                column(name).alias(lookup.output_names.get(name, name))
                for name in lookup.features_of(table)
            )
            feature_df = table.select(
                *_as_join_keys(lookup.table_keys),
                *features,
                F.lit(True).alias(_found_column_name(index)),
            )
            spine_keys = tuple(lookup.spine_keys)
            join_keys = feature_df.columns[: len(spine_keys)]
            feature_df = feature_df.filter(
                reduce(operator.and_, map(F.isnotnull, join_keys))
            )
            if fits_broadcast(feature_df):
                broadcast_joins.append((spine_keys, feature_df, join_many_to_one))
            elif is_partitioned_by(feature_df, join_keys):
                bucketed_joins.append((spine_keys, feature_df, join_in_place))
            else:
                large_tables[spine_keys] = (
                    large_tables[spine_keys].join(feature_df, join_keys, "full")
                    if spine_keys in large_tables
                    else feature_df
                )
        return [
            *bucketed_joins,
            *((*entry, join_many_to_one) for entry in large_tables.items()),
            *broadcast_joins,
        ]

    def _added_columns(self) -> Iterator[Column]:
        for index, (lookup, table) in enumerate(self._sources):
            found = F.isnotnull(_found_column_name(index))
            feature_schema = table.select(
                *map(column, lookup.features_of(table))
            ).schema
            for feature, name in zip(feature_schema, lookup.outputs_of(table)):
                value = column(name)
                if feature.name in lookup.default_values:
                    value = F.when(found, value).otherwise(
                        F.lit(lookup.default_values[feature.name]).cast(
                            feature.dataType
                        )
                    )
                yield value.alias(name)
            if lookup.found_column:
                yield found.alias(lookup.found_column)

    @staticmethod
    def _check_columns(lookup: FeatureLookup, table: DataFrame) -> None:
        features = lookup.features_of(table)
        require_columns(
            table,
            [*lookup.table_keys, *lookup.history_columns, *features],
            f"table {lookup.table_name}",
        )
        if not lookup.spine_keys or len(lookup.spine_keys) != len(lookup.table_keys):
            raise InvalidInput(
                f"the lookup in {lookup.table_name} needs as many spine keys as table keys"
            )
        if unused := sorted(set(lookup.default_values) - set(features)):
            raise InvalidInput(
                f"defaults for {', '.join(unused)}, which are not taken from {lookup.table_name}"
            )
        if unused := sorted(set(lookup.output_names) - set(features)):
            raise InvalidInput(
                f"new names for {', '.join(unused)}, which are not taken from {lookup.table_name}"
            )
        time_options = (
            lookup.table_time,
            lookup.delay_hours,
            lookup.max_age_hours is not None,
            lookup.tie_breakers,
        )
        if any(time_options) and not lookup.lookup_time:
            raise InvalidInput(
                f"the lookup in {lookup.table_name} depends on time, and needs a lookup_time"
            )

    def _check_unique_keys(self, known_unique_keys: Container[tuple]) -> None:
        duplicates = [
            repeated_keys(table, lookup.table_keys).select(
                F.lit(lookup.table_name).alias("table_name"),
                F.to_json(F.struct("*")).alias("key"),
            )
            for lookup, table in self._sources
            if not lookup.lookup_time
            and (lookup.table_name, tuple(lookup.table_keys)) not in known_unique_keys
        ]
        if duplicates and (
            example := union_all(duplicates).agg(F.min(F.struct("*"))).first()[0]
        ):
            raise InvalidInput(
                f"table {example.table_name} repeats the key {example.key}"
            )

    def _check_spine(self, spine: DataFrame) -> None:
        names = list(spine.columns)
        for lookup, table in self._sources:
            require_columns(
                spine,
                [*lookup.spine_keys, *filter(None, [lookup.lookup_time])],
                "the spine",
            )
            names += [*lookup.outputs_of(table), *filter(None, [lookup.found_column])]
        if duplicate_names := [
            name
            for name, count in Counter(name.lower() for name in names).items()
            if count > 1
        ]:
            raise InvalidInput(
                f"more than one column would be named {', '.join(duplicate_names)}"
            )
