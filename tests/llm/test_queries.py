"""Tests for the corpus queries and pipeline on sample tables, edge-case rows and empty tables."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

import corpus_pipeline
from modelyard.expected_sql import expected_sql
from modelyard.llm import queries
from modelyard.llm.pii_candidates import BASE_KINDS
from modelyard.llm.tokenizing import resolve_tokenizer_path
from modelyard.session import run_parallel
from modelyard.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, to_document_rows
from tests.llm.test_pii import base_spans
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    run_duckdb,
    watching_writes,
)

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING",
    "labels": "doc_id BIGINT, toxic INT, quality INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    return collect_sorted_rows(
        run_duckdb(sample_dir, "SELECT doc_id, text FROM documents")
    )


@pytest.mark.parametrize(
    "query", [query for query in queries.JOBS if expected_sql(query)]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    result = query(spark, sample_dir)
    expected = run_duckdb(sample_dir, expected_sql(query))
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result, expected)


def test_personal_data_returns_base_spans_plus_secrets_and_embedded_cards(
    spark, sample_dir, sample_texts
):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    expected = []
    for doc_id, text in sample_texts:
        base, secrets = base_spans(text), [
            ("secret", *match.span(1)) for match in re.finditer('token = "(.*?)"', text)
        ]
        candidates = [
            match
            for match in re.finditer("[0-9]{16}", text)
            if ("card", *match.span()) not in base
        ]
        cards = [
            ("embedded_card", *match.span())
            for match in candidates
            if base_spans(match[0])
        ]
        counts = [sum(span[0] == kind for span in base) for kind in BASE_KINDS]
        all_spans = format_spans(
            sorted(base + secrets + cards, key=lambda span: span[1])
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(format_spans(base).encode()).hexdigest(),
                all_spans,
            )
        )
    assert_same_rows(queries.personal_data(spark, sample_dir), expected)


def test_stored_token_ids_match_tokenizer_output(spark, sample_dir, sample_texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for _, text in sample_texts
    ]
    expected = zip(
        dict(sample_texts),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_same_rows(queries.token_ids(spark, sample_dir), expected)


def test_page_texts_extracts_article_blocks(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(run_duckdb(sample_dir, "FROM pages")):
        blocks = re.split("<.*?>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)


def test_uniform_shards_preserves_text(spark, sample_dir, sample_texts):
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in sample_texts
    ]
    assert_same_rows(
        queries.uniform_shards(spark, sample_dir).drop("shard", "slot"), expected
    )


def add_tables(workspace, **tables):
    for name, schema in SCHEMAS.items():
        columns = [column.split()[0] for column in schema.split(", ")]
        workspace.add(
            name, [dict(zip(columns, row)) for row in tables.get(name, [])], schema
        )
    return workspace.data


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


# The toxic phrase is synthetic test data.
LABELLED = [
    (doc_id, prose(doc_id, 50) + " grubby zorbs" * (doc_id % 5 == 0))
    for doc_id in range(200)
]


def test_held_out_labels_do_not_leak_into_training(spark, workspace):
    poisoned_labels = [
        (doc_id, int((doc_id % 5 == 0) != is_held_out(doc_id)))
        for doc_id, _ in LABELLED
    ]
    marked_rows = [
        (doc_id, text + " marker" * is_held_out(doc_id)) for doc_id, text in LABELLED
    ]
    scored_df = queries.toxicity_scores(
        spark,
        add_tables(
            workspace, documents=[*marked_rows, (None, None)], labels=poisoned_labels
        ),
    )
    expected = [
        (doc_id, is_held_out(doc_id), int(doc_id % 5 == 0)) for doc_id, _ in LABELLED
    ]
    assert_same_rows(scored_df.drop("score"), [*expected, (None, False, 0)])


def test_each_pipeline_stage_drops_only_expected_rows(spark, workspace):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in LABELLED]
    question = prose(-5, 20)
    data_dir = add_tables(
        workspace, documents=LABELLED, labels=labels, benchmark=[(1, question)]
    )
    dropped_by_stage = {
        "toxicity": [(300, "Grubby zorbs!"), (None, "grubby zorbs")],
        "exact_dedup": [
            (301, LABELLED[1][1]),
            (901, None),
            (902, ""),
            (None, None),
            EDGE_CASE_ROWS[5],
        ],
        "jaccard_join": [(302, LABELLED[2][1] + " more")],
        "decontamination": [(303, f"{prose(303, 30)} {question}")],
    }
    rows = [
        *EDGE_CASE_ROWS,
        *LABELLED[1:5],
        *(
            row
            for dropped in dropped_by_stage.values()
            for row in dropped
            if row not in EDGE_CASE_ROWS
        ),
    ]
    docs = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert_same_rows(docs, to_document_rows(rows))
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    expected = [
        (doc_id, True) for doc_id, text in rows for _ in range(2 if text else 1)
    ]
    assert_same_rows(encoded_df.select("doc_id", "round_trip"), expected)


def test_pipeline_samples_encodings_without_replacement(spark, workspace):
    encoded_df = corpus_pipeline.encode(
        spark, documents(spark, [(1, prose(1, 30))]), workspace.data
    )
    first, second = encoded_df.orderBy("sample").collect()
    assert first.ids != second.ids and first.perturbed >= second.perturbed
    assert first.round_trip and second.round_trip


@pytest.mark.parametrize(
    "query",
    [
        queries.line_dedup,
        queries.benchmark_decontamination,
        queries.exact_dedup,
        queries.uniform_shards,
    ],
)
def test_native_queries_avoid_python_udfs_and_cross_joins(spark, workspace, query):
    data_dir = add_tables(workspace, documents=LABELLED[:3], benchmark=LABELLED[:1])
    plans = []
    with watching_writes(lambda df: plans.append(physical_plan(df))):
        plans.append(physical_plan(query(spark, data_dir)))
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|CartesianProduct|NestedLoopJoin",
        "".join(plans),
    )


def test_empty_tables_produce_empty_results(spark, workspace):
    data_dir = add_tables(workspace)
    jobs = [corpus_pipeline.run, *queries.JOBS]
    assert (
        run_parallel(spark, lambda job: job(spark, data_dir).collect(), jobs)
        == [[]] * 14
    )
