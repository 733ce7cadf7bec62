"""Apply ordered append and remove operations to string array columns.

Each edit has a list ``id``, an ``order``, and either an ``entry`` to append if not already present or
an ``index`` to remove if in range. An edit's effect depends on all earlier edits to the same list, so
edits run sequentially within a list and in parallel across lists. Spark sorts the edits, spilling if
needed, and each task streams through them, keeping edit state only for the current list.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.sets import union_all
from modelyard.sources.scratch import materialize

_LISTS_PER_BATCH = 1_000


def _apply_edit_steps(steps_df: DataFrame) -> DataFrame:
    """Apply the edits and return the changed lists. A row with a null ``order`` holds a list's initial ``entries``."""

    def replay_edits(
        entries: list[str | None], edits: Iterable[tuple]
    ) -> tuple[list[str | None], int]:
        current = deque(entries)
        entry_counts = Counter(entries)
        num_applied = 0
        for _, _, entry, index in edits:
            if entry is not None and not entry_counts[entry]:
                entry_counts[entry] += 1
                current.append(entry)
                num_applied += 1
            elif index is not None and 0 <= index < len(current):
                entry_counts[current[index]] -= 1
                del current[index]
                num_applied += 1
        return list(current), num_applied

    def iter_changed_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for list_id, list_rows in groupby(rows, itemgetter(0)):
            if (entries := next(list_rows)[1]) is not None and (
                result := replay_edits(entries, list_rows)
            )[1]:
                yield list_id, *result

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "id": pa.int64(),
                "_edited": pa.list_(pa.string()),
                "edits_applied": pa.int64(),
            }
        )
        for changed_lists in batched(iter_changed_lists(batches), _LISTS_PER_BATCH):
            yield pa.record_batch(list(zip(*changed_lists)), schema=schema)

    sorted_df = (
        steps_df.repartition("id")
        .sortWithinPartitions("id", "order")
        .select("id", "entries", "entry", "index")
    )
    return sorted_df.mapInArrow(
        process_partition, "id BIGINT, _edited ARRAY<STRING>, edits_applied BIGINT"
    )


def edit_lists(df: DataFrame, list_col: str, edits_df: DataFrame) -> DataFrame:
    """Apply distinct edits to ``list_col``, and count those that changed it as ``edits_applied``.

    A null list is treated as empty, and stays null unless an edit changes it.
    """
    df = df.drop("edits_applied")
    edits_df = materialize(edits_df)
    affected_df = df.join(edits_df.select("id").distinct(), "id")
    initial_df = affected_df.select(
        "id", F.coalesce(list_col, F.array()).alias("entries")
    )
    return (
        df.join(_apply_edit_steps(union_all([initial_df, edits_df])), "id", "left")
        .withColumn(list_col, F.coalesce("_edited", list_col))
        .select(
            *df.columns, F.coalesce("edits_applied", F.lit(0)).alias("edits_applied")
        )
    )
