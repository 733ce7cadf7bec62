"""Tests for source divergences, checked against a Python reference that uses arbitrary-precision integers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.llm.divergence import (
    compute_smoothed_frequencies,
    compute_source_divergences,
    compute_stripe_divergences,
)
from modelyard.llm.stripes import (
    merge_stripes,
    build_partial_stripes,
    build_term_stripes,
)
from modelyard.sources.tables import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, with_clashing_columns
from tests.support import assert_same_rows, physical_plan, session_settings


def make_corpus(spark, rows):
    df = literal_table(spark, rows, "lang STRING, source STRING, text STRING")
    return with_clashing_columns(df).withColumns(
        dict.fromkeys(("term", "uses", "documents", "block"), F.lit(1))
    )


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_divergence(rows, min_documents, top_terms=10):
    doc_freqs = defaultdict(Counter)
    counts = defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in rows:
        doc_freqs[lang or ""].update(set(extract_terms(text)))
        counts[lang or ""][source or ""].update(extract_terms(text))
    for lang, sources in counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]

        def smooth(term_counts):
            total = sum(term_counts[term] + 2 for term in vocabulary)
            return {
                term: 1 + 10**9 * (term_counts[term] + 2) // total
                for term in vocabulary
            }

        def compute_divergences(p, q):
            return {
                term: (p[term] - q[term]) ** 2 // (p[term] + q[term])
                for term in vocabulary
            }

        baseline, source_freqs = smooth(sum(sources.values(), Counter())), {
            name: smooth(sources[name]) for name in sources
        }
        for source, p in source_freqs.items():
            pairs = {
                other: sum(compute_divergences(p, q).values())
                for other, q in source_freqs.items()
                if other != source
            }
            terms = {
                term: score
                for term, score in compute_divergences(p, baseline).items()
                if sources[source][term] and p[term] > baseline[term]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                items = sorted(scores, key=lambda item: (-scores[item], item.encode()))[
                    :limit
                ]
                yield from (
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(items, 1)
                )


def random_rows(seed, count=300):
    rng = random.Random(seed)
    words = [
        prefix + suffix
        for prefix in "abcÉéｚ😀Q"
        for suffix in ("", "x", "Y", "ß", "1z", "_a", "\u00a0")
    ]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    sources = ["hot"] * 6 + ["a", "A", "ｚ", "😀", "", None]
    return [
        (
            rng.choice(["en", "en", "de", "", None]),
            rng.choice(sources),
            rng.choice(" \n,`").join(rng.choices(words, weights, k=rng.randint(0, 30))),
        )
        for _ in range(count)
    ]


def test_edge_case_corpus_matches_brute_force(spark, either_size):
    no_vocabulary_rows = [
        ("en", "silent", None),
        ("xx", "a", "12 3"),
        ("xx", "b", "rare"),
    ]
    single_source_rows = [("yy", "only", "a b")] * 12
    rows = [
        *random_rows(1),
        *random_rows(1, 20),
        *no_vocabulary_rows,
        *single_source_rows,
        *(("en", "odd", text) for _, text in EDGE_CASE_ROWS),
    ]
    assert_same_rows(
        compute_source_divergences(make_corpus(spark, rows)),
        brute_force_divergence(rows, 10),
    )


def test_tied_terms_and_sources_are_ranked_in_byte_order(spark):
    tied_terms = " ".join(["😀", "ｚ", "é", *"abcdefghij"])
    rows = [
        ("en", "first", tied_terms),
        ("en", "😀", "other " * 40),
        ("en", "ｚ", "other " * 40),
    ]
    report = compute_source_divergences(
        make_corpus(spark, rows), min_documents=1, top_terms=12
    )
    assert_same_rows(report, brute_force_divergence(rows, 1, 12))


def test_spills_and_blocks_do_not_change_the_result(spark):
    rows = random_rows(2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        docs = make_corpus(spark, rows).coalesce(1)
        assert (
            build_partial_stripes(docs, spill_cells=40).count()
            > 3 * build_partial_stripes(docs).count()
        )
        frequent_stripes = build_term_stripes(docs, spill_cells=40).filter(
            "documents >= 4"
        )
        report = compute_stripe_divergences(
            frequent_stripes,
            docs.select("lang", "source").fillna(""),
            stripes_per_block=2,
        )
        assert_same_rows(report, brute_force_divergence(rows, 4))


def test_hot_term_emits_one_stripe_per_task_and_merges_in_one_shuffle(spark):
    docs = spark.range(0, 3000, 1, 4).select(
        F.lit("en").alias("lang"), (F.col("id") % 2).alias("source")
    )
    stripes = build_partial_stripes(docs.withColumn("text", F.lit("The the")))
    assert stripes.count() == 4
    merged = merge_stripes(stripes)
    assert physical_plan(merged).count("Exchange") == 1
    expected = [("en", "the", 3000, [("0", 3000), ("1", 3000)])]
    assert_same_rows(merged.withColumn("uses", F.sort_array("uses")), expected)


@pytest.mark.parametrize(
    "count, total", [(0, 0), (7, 7), (10**13 + 1, 3 * 10**13), (10**15 - 1, 10**15)]
)
def test_smoothed_frequencies_are_exact_when_products_exceed_64_bits(count, total):
    assert compute_smoothed_frequencies(
        np.array([count]), np.array([total]), 3
    ).tolist() == [1 + 10**9 * (count + 2) // (total + 6)]
