"""Tests for segmentation sampling, checked against exhaustive enumeration and the SentencePiece decoder."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from modelyard.llm import segmentation
from modelyard.llm.lattice import vocabulary_for
from modelyard.llm.queries import PIECE_MODEL
from modelyard.llm.segmentation import decode_pieces, sample_segmentations
from modelyard.llm.tokenizing import resolve_tokenizer_path
from modelyard.sources.tables import literal_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows

TEXT, ALPHA = "the bé", 0.2


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def law(model):
    """Return the exact probability distribution over segmentations of ``TEXT``."""
    processor = SentencePieceProcessor(model_file=model)
    log_probs = vocabulary_for(Path(model).read_bytes()).log_probs

    def list_segmentations(text):
        splits = [
            (processor.piece_to_id(text[:size]), text[size:])
            for size in range(1, len(text) + 1)
        ]
        return (
            [
                (piece_id, *tail_ids)
                for piece_id, tail in splits
                if piece_id
                for tail_ids in list_segmentations(tail)
            ]
            if text
            else [()]
        )

    weights = {
        ids: math.exp(ALPHA * log_probs[list(ids)].sum())
        for ids in list_segmentations(f" {TEXT}".replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_large_sample_returns_every_segmentation_once(spark, model, law):
    samples = (
        sample_segmentations(documents(spark, [(1, TEXT)]), model, 100, ALPHA)
        .orderBy("sample")
        .collect()
    )
    assert len(samples) == len(law) > 10
    assert {tuple(row.ids): math.exp(row.log_prob) for row in samples} == pytest.approx(
        law
    )
    assert [row.perturbed for row in samples] == sorted(
        (row.perturbed for row in samples), reverse=True
    )
    assert {row.log_inclusion for row in samples} == {0.0}


@pytest.mark.parametrize("stretch", [1, 128])
def test_samples_without_replacement_with_unbiased_inclusion_scores(
    spark, model, law, monkeypatch, stretch
):
    monkeypatch.setattr(segmentation, "_STRETCH", stretch)
    keyed_df = literal_table(
        spark,
        [(key, key, TEXT) for key in range(3000)],
        "doc_id BIGINT, key BIGINT, text STRING",
    )
    (batch,) = keyed_df.toArrow().combine_chunks().to_batches()
    frequencies = [Counter(), Counter()]
    estimates = Counter()
    for row in segmentation._sample_batch(
        batch, vocabulary_for(Path(model).read_bytes()), 2, ALPHA
    ).to_pylist():
        frequencies[row["sample"]][tuple(row["ids"])] += 1 / 3000
        estimates[tuple(row["ids"])] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / 3000
        )
    second_draw_probs = {
        ids: sum(
            p * law[ids] / (1 - p) for first_ids, p in law.items() if first_ids != ids
        )
        for ids in law
    }
    for actual, expected in (
        (frequencies[0], law),
        (frequencies[1], second_draw_probs),
        (estimates, law),
    ):
        assert {ids: actual[ids] for ids in law} == pytest.approx(expected, abs=0.03)


def test_edge_case_rows_produce_distinct_samples_that_round_trip(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a" * 3000),
        (2, " " * 40),
        (3, "<s> <0x41> ﬁ"),
        (4, "語言模型" * 50_000 + "model"),
    ]
    samples = (
        decode_pieces(sample_segmentations(documents(spark, rows), model), model)
        .toArrow()
        .to_pylist()
    )
    expected = [
        (doc_id, text or "", sample)
        for doc_id, text in rows
        for sample in range(2 if text else 1)
    ]
    assert_same_rows(
        [(row["doc_id"], row["text"], row["sample"]) for row in samples], expected
    )
    processor = SentencePieceProcessor(model_file=model)
    encodings_by_text = defaultdict(set)
    for row in samples:
        assert row["round_trip"] and processor.decode(row["ids"]) == row["text"]
        assert (
            row["n_pieces"] == len(row["ids"]) and -math.inf < row["log_inclusion"] <= 0
        )
        encodings_by_text[row["text"]].add(tuple(row["ids"]))
    assert all(
        len(encodings) == (2 if text else 1)
        for text, encodings in encodings_by_text.items()
    )


def test_samples_depend_on_key_and_seed_but_not_other_rows(spark, model):
    def collect_samples(rows, seed=0):
        samples_df = sample_segmentations(
            documents(spark, rows).coalesce(1), model, seed=seed
        )
        return {
            (row.doc_id, row.sample): (row.ids, row.perturbed)
            for row in samples_df.collect()
        }

    rows = [(doc_id, prose(doc_id // 2, 200)) for doc_id in range(8)]
    all_samples = collect_samples(rows)
    assert collect_samples(rows[:4:-1]).items() <= all_samples.items()
    assert collect_samples(rows, seed=1)[0, 0] != all_samples[0, 0] != all_samples[1, 0]


def test_decoding_inverts_standard_encoder_and_skips_nulls(spark, model):
    ids = SentencePieceProcessor(model_file=model).encode(
        " Grüße,\n 語", add_bos=True, add_eos=True
    )
    ids_df = literal_table(spark, [(ids,), ([None, *ids],), (None,)], "ids ARRAY<INT>")
    assert_same_rows(
        decode_pieces(ids_df, model).select("text"),
        [(" Grüße,\n 語",), (" Grüße,\n 語",), ("",)],
    )
