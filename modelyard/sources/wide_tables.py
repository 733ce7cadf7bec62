"""Store wide tables with one column per key, for any number of keys.

Columns are split into groups, each stored as a Parquet table that starts with the row ID. The first
group also holds the other fixed columns. Each group has a bounded width and no column names that
differ only in case, so any session can read it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from modelyard.errors import InvalidInput
from modelyard.functions.text import sql_string_literal
from modelyard.operators.sets import union_all
from modelyard.operators.wide import with_case_sensitive_session, expand_map_columns
from modelyard.sources.folders import TableFolder, TableWrite, replace
from modelyard.sources.tables import literal_table

COLUMNS_PER_GROUP = 500

_CELL_COLUMNS = {"metric_value": DoubleType(), "param_value": StringType()}


def _group_columns(
    fixed_cols: Sequence[str], expanded_cols: Sequence[str]
) -> list[list[str]]:
    """Assign each column to the first group with spare capacity and no case-insensitive name collision."""
    groups = [{name.lower(): name for name in fixed_cols}]
    for name in expanded_cols:
        candidates = (
            group
            for group in groups
            if len(group) < COLUMNS_PER_GROUP and name.lower() not in group
        )
        if (group := next(candidates, None)) is None:
            groups.append(group := {})
        group[name.lower()] = name
    first_group, *extra_groups = (list(group.values()) for group in groups)
    return [first_group[len(fixed_cols) :], *extra_groups]


@dataclass(frozen=True)
class WideTable:
    """A wide table stored as column groups in a ``TableFolder``."""

    folder: TableFolder

    def write(
        self,
        df: DataFrame,
        key: str,
        fixed_cols: Sequence[str],
        expanded_cols: Mapping[str, str],
        *extra_writes: TableWrite,
        **notes: Any,
    ) -> None:
        """Replace the table with the output of ``expand_map_columns``, in one commit with extra writes and notes."""
        df = with_case_sensitive_session(df)

        def build_extra_group(names: list[str]) -> DataFrame:
            id_col = key
            while id_col in map(str.lower, names):
                id_col += "_"
            return expand_map_columns(
                df, [key], {name: expanded_cols[name] for name in names}
            ).toDF(id_col, *names)

        first_group, *extra_groups = _group_columns(fixed_cols, list(expanded_cols))
        group_dfs = [
            expand_map_columns(
                df, fixed_cols, {name: expanded_cols[name] for name in first_group}
            ),
            *map(build_extra_group, extra_groups),
        ]
        writes = (
            replace(f"columns_{index}", group_df)
            for index, group_df in enumerate(group_dfs)
        )
        self.folder.commit(
            *writes,
            *extra_writes,
            key=key,
            fixed=list(fixed_cols),
            spread=list(expanded_cols),
            groups=len(group_dfs),
            **notes,
        )

    def _groups(self) -> Iterator[tuple[DataFrame, dict[str, str]]]:
        """Yield each group with safe column aliases, and a mapping from alias to original name."""
        notes = self.folder.notes
        if "groups" not in notes:
            raise InvalidInput(f"{self.folder.path} holds no wide table")
        for index in range(notes["groups"]):
            group_df, leading_cols = self.folder.read(f"columns_{index}"), (
                [notes["key"]] if index else notes["fixed"]
            )
            name_by_alias = {
                f"value_{index}_{pos}": name
                for pos, name in enumerate(group_df.columns[len(leading_cols) :])
            }
            yield group_df.toDF(*leading_cols, *name_by_alias), name_by_alias

    def read(self) -> DataFrame:
        """Read the full table in a case-sensitive session, since its column names may differ only in case."""
        group_dfs, name_mappings = zip(*self._groups())
        key, fixed_cols, expanded_cols = (
            self.folder.notes[note] for note in ("key", "fixed", "spread")
        )
        alias_by_name = {
            name: alias
            for name_by_alias in name_mappings
            for alias, name in name_by_alias.items()
        }
        joined_df = reduce(lambda left, right: left.join(right, key), group_dfs).select(
            *fixed_cols, *map(alias_by_name.get, expanded_cols)
        )
        return with_case_sensitive_session(joined_df).toDF(*fixed_cols, *expanded_cols)

    def filled_cells(self) -> DataFrame:
        """Unpivot non-null cells into rows of fixed columns, ``column_name``, and ``metric_value`` or ``param_value``.

        Rows with no non-null cells are kept, with an empty ``column_name``.
        """
        groups = list(self._groups())
        key = self.folder.notes["key"]
        cell_dfs = [
            literal_table(
                self.folder.spark,
                [],
                f"{key} STRING, column_name STRING, metric_value DOUBLE, param_value STRING",
            )
        ]
        for group_df, name_by_alias in groups:
            for value_col, data_type in _CELL_COLUMNS.items():
                if aliases := [
                    field.name
                    for field in group_df.schema
                    if field.name in name_by_alias and field.dataType == data_type
                ]:
                    exploded_df = group_df.selectExpr(
                        key,
                        f"posexplode(array({', '.join(aliases)})) AS (place, {value_col})",
                    )
                    name_literals = ", ".join(
                        sql_string_literal(name_by_alias[alias]) for alias in aliases
                    )
                    unpivoted_df = exploded_df.selectExpr(
                        key, f"array({name_literals})[place] AS column_name", value_col
                    )
                    cell_dfs.append(unpivoted_df.filter(F.isnotnull(value_col)))
        fixed_df = groups[0][0].select(*self.folder.notes["fixed"])
        return fixed_df.join(union_all(cell_dfs), key, "left").fillna(
            {"column_name": ""}
        )
