"""Filter and sort records by attributes that the user specifies at runtime."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.functions.text import ascii_lower
from modelyard.operators.ordered import top_rows

# Each filter is (attribute, comparison, operand).
Filters = Sequence[Sequence[Any]]


def _contains(value: Column, text: str) -> Column:
    return ascii_lower(value).contains(ascii_lower(F.lit(text))).eqNullSafe(True)


# A null value fails every comparison except "not contains" and "is missing".
COMPARISONS: dict[str, Callable[[Column, Any], Column]] = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda value, choices: value.isin(list(choices)),
    "contains": _contains,
    "not contains": lambda value, text: ~_contains(value, text),
    "is missing": lambda value, missing: value.isNull() == missing,
}


@dataclass(frozen=True)
class Search:
    """A DataFrame of records and its searchable attributes.

    An attribute is either one of ``fields`` (columns of ``records``) or ``<list>.<key>``, resolved by the
    accessor in ``lists``. Results contain the ``shown`` attributes, the first of which is the id,
    followed by any other requested attributes. Set ``has_copies`` to deduplicate results by id.
    """

    records: DataFrame
    fields: Sequence[str]
    lists: Mapping[str, Callable[[str], Column]]
    shown: Sequence[str]
    has_copies: bool = False

    def attribute(self, name: str) -> Column:
        """Resolve an attribute name to a column expression."""
        prefix, separator, key = name.partition(".")
        if separator and prefix in self.lists:
            return self.lists[prefix](key)
        if name in self.fields:
            return F.col(name)
        valid_names = [*self.fields, *(f"{prefix}.<key>" for prefix in self.lists)]
        raise InvalidInput(
            f"unknown attribute {name!r}; use one of: {', '.join(valid_names)}"
        )

    def matching(
        self, filters: Filters, extra_attributes: Sequence[str] = ()
    ) -> DataFrame:
        """Return the records that match all filters, including the list attributes used in those filters."""
        attributes = self._attributes(filters, extra_attributes)
        return self._select(filters, attributes).toDF(*_output_column_names(attributes))

    def first(
        self, sort_by: str, limit: int, descending: bool = False, filters: Filters = ()
    ) -> DataFrame:
        """Return the top ``limit`` matches with non-null ``sort_by``, ranked as ``place`` with ties broken by id."""
        attributes = self._attributes(filters, [sort_by])
        candidates = self._select(filters, attributes)
        sort_column = F.col(candidates.columns[attributes.index(sort_by)])
        order_by = [
            sort_column.desc() if descending else sort_column.asc(),
            candidates.columns[0],
        ]
        ranked = top_rows(
            candidates.filter(sort_column.isNotNull()), order_by, limit, "place"
        )
        return ranked.select("place", *candidates.columns).toDF(
            *_output_column_names(["place", *attributes])
        )

    def _attributes(
        self, filters: Filters, extra_attributes: Sequence[str]
    ) -> list[str]:
        filter_attributes = (name for name, *_ in filters if name not in self.fields)
        return list(dict.fromkeys([*self.shown, *extra_attributes, *filter_attributes]))

    def _passes(self, condition: Sequence[Any]) -> Column:
        if len(condition) != 3 or condition[1] not in COMPARISONS:
            raise InvalidInput(
                f"{condition!r} needs an attribute, one of {list(COMPARISONS)}, and an operand"
            )
        name, comparison, operand = condition
        return COMPARISONS[comparison](self.attribute(name), operand)

    def _select(self, filters: Filters, attributes: Sequence[str]) -> DataFrame:
        # Keys can contain any character, so use positional aliases until the final rename.
        values = (
            self.attribute(name).alias(f"value_{index}")
            for index, name in enumerate(attributes)
        )
        selected = self.records.filter(
            reduce(operator.and_, map(self._passes, filters), F.lit(True))
        ).select(*values)
        return (
            selected.dropDuplicates(selected.columns[:1])
            if self.has_copies
            else selected
        )


def _output_column_names(attributes: Sequence[str]) -> list[str]:
    """Strip the prefix from each attribute name, unless that would cause a name collision."""
    keys = [name.split(".", 1)[-1] for name in attributes]
    return [
        key if keys.count(key) == 1 else name for key, name in zip(keys, attributes)
    ]
