"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from modelyard.llm.decontamination import drop_contaminated, find_contamination
from modelyard.sources.tables import literal_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    to_document_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows

QUESTION = prose(1, 14)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (10, QUESTION + " and more"),
    (2, "Short ÉTÉ"),
    (2, "whole row"),
    (3, None),
    (4, "?!"),
    (None, "no id"),
    (5, LONG_TEXT[-200:]),
    (1, QUESTION),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, f"Before: {QUESTION.upper().replace(' ', '_')}, between; {QUESTION}"),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[2:12])),
    (4, "(short-ÉTÉ) stays, short été too. SHORT ÉTÉ"),
    (5, "it ends short"),
]


def benchmark(spark, items):
    return with_clashing_columns(
        literal_table(spark, items, "item_id BIGINT, text STRING")
    )


def words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(words(text)) - 9, bool(words(text)))):
            ngram_index[words(text)[start : start + 10]].add(item_id)
    for doc_id, text in rows:
        tokens, hit_positions, item_ids = words(text), set(), set()
        for size in set(map(len, ngram_index)):
            for start in (
                start
                for start in range(len(tokens) - size + 1)
                if tokens[start : start + size] in ngram_index
            ):
                hit_positions.update(range(start, start + size))
                item_ids |= ngram_index[tokens[start : start + size]]
        yield doc_id, len(tokens), len(hit_positions), sorted(item_ids - {None})


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 8000], ids=["one scan", "several scans"]
)
def test_contamination_matches_brute_force(spark, as_if_large, broadcast_bytes):
    result = find_contamination(
        documents(spark, ROWS),
        benchmark(spark, BENCHMARK_ITEMS),
        broadcast_bytes=broadcast_bytes,
    )
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force_contamination(ROWS, BENCHMARK_ITEMS),
    )


def test_handles_varying_item_lengths_and_shared_instruction(spark, either_size):
    instruction = prose(2, 11)
    prefix_words = prose(3, 12).split()
    items = [
        (item_id, f"{instruction} {prose(item_id, 5)}") for item_id in range(100, 160)
    ]
    items += [(size, " ".join(prefix_words[:size])) for size in range(1, 13)]
    rows = [
        (size, f"{prose(-size, 4)} {' '.join(prefix_words[:size])}")
        for size in range(13)
    ]
    rows += [
        (doc_id, f"{prose(doc_id, 3)} {instruction}") for doc_id in range(20, 30)
    ] + [(30, items[0][1][8:])]
    result = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force_contamination(rows, items),
    )


def test_spans_are_merged_and_removed_from_text(spark):
    result = find_contamination(
        documents(spark, [(0, None), *ROWS[-5:]]), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert_same_rows(
        result.select("doc_id", "spans", "clean_text"),
        [
            (0, [], ""),
            (1, [(1, 15), (16, 30)], "Before: between; "),
            (2, [], ROWS[-4][1]),
            (3, [(0, 10)], ""),
            (4, [(0, 2), (6, 8)], "(stays, short été too. "),
            (5, [], "it ends short"),
        ],
    )


@pytest.mark.parametrize(
    "rows, items",
    [(ROWS, BENCHMARK_ITEMS), ([], BENCHMARK_ITEMS), (ROWS[:5], [])],
    ids=["odd", "no rows", "no items"],
)
def test_keeps_only_uncontaminated_rows(spark, rows, items):
    clean_rows = [
        row
        for row, (_, _, n_hit, _) in zip(rows, brute_force_contamination(rows, items))
        if not n_hit
    ]
    assert_same_rows(
        drop_contaminated(documents(spark, rows), benchmark(spark, items)),
        to_document_rows(clean_rows),
    )
