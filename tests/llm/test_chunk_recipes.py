"""Tests for exact deduplication, checked against grouping by full text."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from modelyard.llm.chunk_recipes import (
    MAX_CHUNK_LENGTH,
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    to_document_rows,
)
from tests.support import assert_same_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *((i, prose(i % 45, 400)) for i in range(60)),
    *((100 + i, "a hot text") for i in range(40)),
    (200, "ahot\x0b\x0ctext"),
    (201, "A hot text"),
    (202, "a hot text"),
    (203, LONG_TEXT.replace(" ", "\r\n")),
    (204, LONG_TEXT[:-1] + "!"),
    (None, "quite another one"),
]


def brute_force_expected_rows(rows):
    """Yield each input row paired with its expected ``find_exact_duplicates`` output."""
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub("[ \t-\r]", "", row[1] or "")].append(row)
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        for rank, row in enumerate(members):
            yield row, (
                row[0],
                members[0][0],
                len(members),
                rank == 0,
                hashlib.sha256(normalized_text.encode()).hexdigest(),
            )


def test_duplicate_groups_match_brute_force(spark, as_if_large):
    result = find_exact_duplicates(documents(spark, ROWS)).drop("row_key")
    assert_same_rows(
        result, [expected for _, expected in brute_force_expected_rows(ROWS)]
    )


def test_identifier_collisions_do_not_merge_distinct_texts(spark):
    rows = [(i, f"text {i}") for i in range(300)]
    result = find_exact_duplicates(documents(spark, rows), identifier_bytes=1).drop(
        "row_key"
    )
    assert_same_rows(
        result, [expected for _, expected in brute_force_expected_rows(rows)]
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_keeps_one_full_row_per_duplicate_group(spark, rows):
    deduplicated_rows = [
        row for row, expected in brute_force_expected_rows(rows) if expected[3]
    ]
    assert_same_rows(
        drop_exact_duplicates(documents(spark, rows)),
        to_document_rows(deduplicated_rows),
    )


def test_chunks_reconstruct_text_and_are_stable_under_insertion(spark):
    texts = [LONG_TEXT[:100_000], "inserted" + LONG_TEXT[:100_000], "🙂a" * 20_000, ""]
    chunked_df = (
        documents(spark, enumerate(texts))
        .orderBy("doc_id")
        .select(content_defined_chunks(F.col("text")))
    )
    chunks = [doc_chunks for (doc_chunks,) in chunked_df.collect()]
    assert ["".join(doc_chunks) for doc_chunks in chunks] == texts
    assert (
        max(len(chunk) for doc_chunks in chunks for chunk in doc_chunks)
        == MAX_CHUNK_LENGTH
    )
    assert len(set(chunks[0]) & set(chunks[1])) > 0.9 * len(chunks[0]) > 50
