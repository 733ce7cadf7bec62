"""Term counts per language and source, using the stripes pattern (Lin and Dyer, 2010).

A stripe is one row per language and term: ``documents`` is its document frequency, and ``uses`` is
its occurrence count per source. Each task hash-aggregates its documents into stripes and spills
them when its buffer reaches a threshold. This map-side aggregation prevents skew: even the most
frequent term, or a source with most of the corpus, shuffles only one row per term per spill.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.llm.batches import (
    split_batches_by_size,
    from_raw_bytes,
    sizes_to_offsets,
    to_raw_bytes,
    distribute_library,
)

# A task spills after buffering about this many (language, term, source) cells, roughly 50 bytes each.
SPILL_THRESHOLD_CELLS = 400_000

_STRIPE_SCHEMA = "lang STRING, term STRING, documents BIGINT, uses ARRAY<STRUCT<source: STRING, count: BIGINT>>"
_STRIPES_PER_BATCH = 10_000

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_TERM_BYTE = np.array(
    [byte > 127 or chr(byte) in string.ascii_letters for byte in range(256)]
)


def filled(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the row index and dictionary-encoded term of every term occurrence."""
    text_bytes, text_offsets = to_raw_bytes(texts)
    in_term = _IS_TERM_BYTE[text_bytes]
    continues_term = np.zeros(len(text_bytes) + 1, bool)
    continues_term[1:-1] = in_term[1:] & in_term[:-1]
    continues_term[text_offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    inclusive_ends = np.flatnonzero(in_term & ~continues_term[1:])
    terms = from_raw_bytes(
        _LOWERCASE_TABLE[text_bytes[in_term]],
        sizes_to_offsets(inclusive_ends - starts + 1),
    )
    return (
        np.arange(len(texts)).repeat(np.diff(starts.searchsorted(text_offsets))),
        terms.dictionary_encode(),
    )


def _count_document_terms(batch: pa.RecordBatch) -> pa.Table:
    """Count term occurrences, returning one row per document and distinct term."""
    row_indices, terms = _extract_terms(batch["text"])
    packed_keys, counts = np.unique(
        row_indices << 32 | terms.indices.to_numpy(), return_counts=True
    )
    return pa.table(
        {
            "lang": batch["lang"].take(packed_keys >> 32),
            "term": terms.dictionary.cast(batch["text"].type).take(
                packed_keys.astype(np.uint32)
            ),
            "source": batch["source"].take(packed_keys >> 32),
            "documents": np.ones_like(counts),
            "count": counts,
        }
    )


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by(
        ["lang", "term", "source"], use_threads=False
    )
    sums = grouped.aggregate([("documents", "sum"), ("count", "sum")])
    return sums.rename_columns({"documents_sum": "documents", "count_sum": "count"})


def _spill_stripes(term_counts: pa.Table) -> Iterator[pa.RecordBatch]:
    grouped = term_counts.group_by(["lang", "term"], use_threads=False)
    stripes = grouped.aggregate(
        [("documents", "sum"), ("source", "list"), ("count", "list")]
    )
    for batch in stripes.to_batches(_STRIPES_PER_BATCH):
        sources = batch["source_list"]
        counts = batch["count_list"]
        entries = pa.StructArray.from_arrays(
            [sources.flatten(), counts.flatten()], ["source", "count"]
        )
        source_counts = pa.ListArray.from_arrays(
            sizes_to_offsets(counts.value_lengths().to_numpy()), entries
        )
        yield pa.record_batch(
            {
                "lang": batch["lang"],
                "term": batch["term"],
                "documents": batch["documents_sum"],
                "uses": source_counts,
            }
        )


def build_partial_stripes(
    docs: DataFrame, spill_cells: int = SPILL_THRESHOLD_CELLS
) -> DataFrame:
    """Build map-side partial stripes, possibly several per term. A document is never split across spills."""
    if spill_cells < 1:
        raise InvalidInput(f"a task must hold at least one cell, not {spill_cells}")

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches_by_size(batches):
            buffer.append(_count_document_terms(batch))
            if sum(map(len, buffer)) >= 2 * spill_cells:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) >= spill_cells:
                    yield from _spill_stripes(buffer.pop())
        if buffer:
            yield from _spill_stripes(_merge_counts(buffer))

    distribute_library(docs.sparkSession)
    return docs.select(*map(filled, ("lang", "source", "text"))).mapInArrow(
        aggregate_partition, _STRIPE_SCHEMA
    )


def merge_stripes(stripes: DataFrame) -> DataFrame:
    """Merge stripes by language and term, including across corpora. Both aggregations share one shuffle."""
    exploded = stripes.repartition("lang", "term").select(
        "lang", "term", "documents", F.posexplode("uses")
    )
    source_counts = exploded.groupBy("lang", "term", "col.source").agg(
        F.sum(F.when(F.col("pos") == 0, F.col("documents"))).alias("documents"),
        F.sum("col.count").alias("count"),
    )
    return source_counts.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"),
        F.collect_list(F.struct("source", "count")).alias("uses"),
    )


def build_term_stripes(
    docs: DataFrame, spill_cells: int = SPILL_THRESHOLD_CELLS
) -> DataFrame:
    """Build one stripe per language and term from the ``lang``, ``source`` and ``text`` columns of ``docs``.

    A term is a run of ASCII letters and non-ASCII characters; only A-Z are lowercased. Nulls in any
    of the three columns are treated as empty strings, and duplicate rows count as separate documents.
    """
    return merge_stripes(build_partial_stripes(docs, spill_cells))
