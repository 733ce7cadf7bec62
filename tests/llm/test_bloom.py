"""Tests for the Bloom filter and for dropping rows by key without shuffling definite non-matches."""

from __future__ import annotations

import pytest

from modelyard.llm.bloom import DEFAULT_MAX_WORDS, MAX_WORDS_SETTING, build_bloom_filter
from modelyard.llm.rows import row_key, drop_rows_by_key
from modelyard.sources.tables import literal_table
from tests.support import assert_same_rows, session_settings, watching_writes


def test_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    non_matches, candidates = build_bloom_filter(df.filter("id % 10 = 0"), "id").split(
        df
    )
    assert non_matches.filter("id % 10 = 0").isEmpty()
    assert 10_000 <= candidates.count() == 100_000 - non_matches.count() < 11_000


def test_filter_size_never_exceeds_max_words(spark):
    with session_settings(spark, {MAX_WORDS_SETTING: "10"}):
        assert build_bloom_filter(spark.range(150), "id").words.count() <= 10
        assert build_bloom_filter(spark.range(200), "id") is None


@pytest.mark.parametrize(
    "max_words", [0, 7, DEFAULT_MAX_WORDS], ids=["no_filter", "crowded", "roomy"]
)
def test_drop_rows_result_is_independent_of_filter_size(spark, max_words):
    distinct_rows = [(i, f"text {i}", "a", i) for i in range(300)]
    edge_cases = [
        (None, None, "b", 0),
        (None, "kept", None, 1),
        (3, "another text", "c", 1),
        (1, "text 1", "a", 1),
    ]
    docs = literal_table(
        spark,
        distinct_rows + edge_cases + [distinct_rows[6]] * 2,
        "doc_id BIGINT, text STRING, row STRING, _word INT",
    )
    keys = docs.filter("_word % 3 = 0").select(row_key()).distinct()
    with session_settings(spark, {MAX_WORDS_SETTING: str(max_words)}):
        result = drop_rows_by_key(docs, keys, keys.filter("row_key.doc_id = 6"))
    assert result.columns == docs.columns
    assert_same_rows(
        result,
        [row for row in distinct_rows + edge_cases if row[3] % 3] + [distinct_rows[6]],
    )


def test_shuffles_few_rows_even_when_keys_have_narrower_id_type(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    shuffled_counts = []
    keys = (
        docs.filter("doc_id % 20 = 0")
        .selectExpr("int(doc_id) AS doc_id", "text")
        .select(row_key())
    )
    with watching_writes(
        lambda df: shuffled_counts.append(df.count() if "row" in df.columns else 0)
    ):
        result = drop_rows_by_key(docs, keys)
    assert result.count() == 19_000
    assert 1_000 <= sum(shuffled_counts) < 1_300


def test_drop_rows_handles_empty_keys_and_empty_input(spark):
    docs = spark.range(5).selectExpr(
        "id AS doc_id", "string(id) AS text", "map('id', id) AS tags", "null AS nothing"
    )
    keys = docs.select(row_key())
    assert sorted(drop_rows_by_key(docs, keys.limit(0)).collect()) == docs.collect()
    assert (
        sorted(drop_rows_by_key(docs, keys.filter("doc_id < 2")).collect())
        == docs.collect()[2:]
    )
    assert drop_rows_by_key(docs.limit(0), keys).collect() == []
