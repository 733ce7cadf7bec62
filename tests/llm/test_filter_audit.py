"""Tests for the filter audit, checked against running every filter permutation in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.llm.filter_audit import audit_filter_orders, build_audit_rows
from modelyard.llm.filter_failures import (
    write_failed_ids,
    has_symbols,
    repetitive,
    shouting,
    read_failed_ids,
    is_too_short,
)
from modelyard.sources.tables import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, prose, with_clashing_columns
from tests.support import assert_same_rows, physical_plan


def tables(spark, rows, labels=()):
    internal_columns = dict.fromkeys(
        ("part", "documents", "marks", "digest", "prefix", "filter", "id", "loss_0"),
        F.lit(1),
    )
    docs = literal_table(spark, rows, "doc_id BIGINT, text STRING, lang STRING")
    labels = literal_table(spark, labels, "doc_id BIGINT, quality INT, toxic INT")
    return [
        with_clashing_columns(df).withColumns(internal_columns) for df in (docs, labels)
    ]


def standard_conditions():
    return {"A": is_too_short(), "B": repetitive(), "C": shouting(), "D": has_symbols()}


def failed_filters(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lower_id_texts = [
        other_text or ""
        for other_id, other_text, _ in rows
        if None not in (other_id, doc_id) and other_id < doc_id
    ]
    failure_flags = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        re.search("[#$%&*|]", text),
        text in lower_id_texts,
    )
    return {name for name, failed in zip("ABCDE", failure_flags) if failed}


def brute_force_audit(rows, labels):
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[index] == 1} - {None} for index in (1, 2)
    )
    for group in {lang or "" for *_, lang in rows}:
        docs = [
            (doc_id, failed_filters(doc_id, text or "", rows))
            for doc_id, text, lang in rows
            if (lang or "") == group
        ]
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed, remaining = [
                    doc_id for doc_id, failures in remaining if name in failures
                ], [doc for doc in remaining if name not in doc[1]]
                failure_sets = [failures for _, failures in docs if name in failures]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failure_sets) - len(removed),
                    failure_sets.count({name}),
                )
                losses = (
                    sum(doc_id in labelled_ids for doc_id in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                steps.append((name, (group, "".join(order), step, *counts, *losses)))
                shapley[name] += len(removed)
        yield from ((*row, shapley[name]) for name, row in steps)


def random_rows(seed):
    rng = random.Random(seed)
    for doc_id in range(150):
        text = prose(rng.randrange(4), rng.choice([20, 199, 200, 260]))
        text = " ".join([text] * rng.choice([1, 1, 2, 3])) + rng.choice(
            ["", "", " #", "|"]
        )
        yield doc_id, rng.choice([text, text, text.title()]), rng.choice(
            ["en", "en", "de", "", None]
        )


def test_every_filter_order_matches_brute_force(spark, either_size):
    rejected_rows, clean_rows = [(500, "#", "xx")], [(501, prose(501, 300), "yy")]
    rows = [
        *random_rows(1),
        *((*row, "en") for row in EDGE_CASE_ROWS),
        (904, EDGE_CASE_ROWS[5][1], "de"),
        *[(None, "", "de")] * 9,
    ]
    rows += rejected_rows + clean_rows
    edge_case_labels = [
        (None, 1, 1),
        (904, 1, None),
        (904, 0, 1),
        (904, 1, 1),
        (905, None, 2),
        (7777, 1, 1),
    ]
    labels = [
        *((doc_id, doc_id % 2, int(doc_id % 3 == 0)) for doc_id in range(100)),
        *edge_case_labels,
    ]
    docs, labels_df = tables(spark, rows, labels)
    losses = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    failures = write_failed_ids(docs, standard_conditions(), copies="E")
    audit = audit_filter_orders(
        build_audit_rows(docs, "lang", labels_df, losses), failures
    )
    assert_same_rows(audit, brute_force_audit(rows, labels))


def test_text_exactly_at_threshold_passes(spark):
    texts = [
        "a\x0ba b\tb",
        "a a a b b",
        "ABC" + "é" * 97,
        "ABC" + "😀" * 96,
        "É" * 9,
        "a\u00a0a\u00a0a",
        None,
    ]
    docs, _ = tables(spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)])
    failures = write_failed_ids(
        docs,
        {"short": is_too_short(4), "repetitive": repetitive(), "shouting": shouting()},
    )
    failed_ids = {
        name: sorted(row.row_key.doc_id for row in ids.collect())
        for name, ids in failures.items()
    }
    assert failed_ids == {"short": [2, 3, 4, 5, 6], "repetitive": [1], "shouting": [3]}


def test_audit_of_stored_ids_includes_filter_added_later(spark, tmp_path):
    docs, labels = tables(
        spark, [(1, "a #", "en"), (2, "a #", "en"), (3, "b", "en"), (4, "b", "en")]
    )
    write_failed_ids(docs, {"symbols": has_symbols()}, path=str(tmp_path))
    write_failed_ids(docs, {}, copies="copies", path=str(tmp_path))
    audit = audit_filter_orders(
        build_audit_rows(docs, "lang", labels, {}),
        read_failed_ids(spark, str(tmp_path)),
        ">",
    )
    expected = [
        ("en", "copies>symbols", 1, 2, 2, 0, 1, 3),
        ("en", "copies>symbols", 2, 1, 1, 1, 1, 3),
        ("en", "symbols>copies", 1, 2, 2, 0, 1, 3),
        ("en", "symbols>copies", 2, 1, 1, 1, 1, 3),
    ]
    plan = physical_plan(audit)
    assert "LeftAnti" in plan and "LeftSemi" in plan and "text#" not in plan
    assert not re.search(r"Exchange hashpartitioning\(row_key.*\n.*Generate", plan)
    assert_same_rows(audit, expected)


def test_audit_requires_at_least_one_filter(spark):
    with pytest.raises(InvalidInput, match="1 to 7 filters"):
        audit_filter_orders(tables(spark, [])[0], {})
