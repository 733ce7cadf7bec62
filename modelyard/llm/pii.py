"""PII detection using weak supervision, with no labelled spans required.

Regex, gazetteer and context labelers vote on candidate spans. Spark counts the vote patterns across
the whole corpus, and expectation-maximisation estimates each labeler's reliability from their
agreement. The resulting soft labels train a span classifier, which also uses a span's shape and
neighbouring words to generalise beyond the labelers' own lists. No text is shuffled.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.errors import InvalidInput
from modelyard.llm.batches import map_texts
from modelyard.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
    sigmoid,
)
from modelyard.llm.pii_candidates import (
    BASE_KINDS,
    KINDS,
    LABELERS,
    Candidate,
    find_candidates,
)
from modelyard.sources.scratch import materialize

MAX_EXAMPLES = 20_000

# Column 0 of the feature matrix holds the labelers' log-odds; the rest hold hashed features.
_NUM_FEATURES = 2**14

# A candidate with no votes has a 20% prior probability of being PII.
_PRIOR_LOG_ODDS = np.log(1 / 4)

# The weight of a labeler's initial reliability, in votes, and the range its estimate is clipped to.
_PRIOR_VOTES = 50
_RELIABILITY_RANGE = (0.55, 0.98)
_EM_STEPS = 100


class PiiSpan(NamedTuple):
    """A span of PII. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def _compute_labeler_weights(reliabilities: np.ndarray) -> np.ndarray:
    return np.log(reliabilities / (1 - reliabilities))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, is_known_pii: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using the one-coin Dawid-Skene model.

    ``counts`` gives the frequency of each row of ``votes``, and ``is_known_pii`` marks the known
    positives. Other rows with a single vote are ignored because they say nothing about agreement.
    """
    counts = counts * (is_known_pii | (np.count_nonzero(votes, axis=1) > 1))
    reliabilities = priors
    for _ in range(_EM_STEPS):
        posterior = np.where(
            is_known_pii, 1.0, sigmoid(votes @ _compute_labeler_weights(reliabilities))
        )
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        estimates = (expected_correct + _PRIOR_VOTES * priors) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        reliabilities = estimates.clip(*_RELIABILITY_RANGE)
    return reliabilities


class _Evidence(NamedTuple):
    kind: str
    votes: list[int]
    features: list[int]

    @classmethod
    def of(cls, span: Candidate) -> _Evidence:
        votes = [labeler.vote(span) for labeler in LABELERS]
        shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d+", "0", span.value))
        preceding_tokens = reversed(
            re.findall(r"\w+|[^\w\s]+", span.before.lower())[-3:]
        )
        raw_features = [
            "",
            f"votes {votes}",
            f"shape {shape}",
            f"size {len(span.value).bit_length()}",
            *enumerate(preceding_tokens),
        ]
        hashes = (
            zlib.crc32(f"{span.kind} {feature}".encode()) for feature in raw_features
        )
        return cls(
            span.kind, votes, [1 + value % (_NUM_FEATURES - 1) for value in hashes]
        )


def _compute_log_odds(
    evidence: Sequence[_Evidence], reliabilities: np.ndarray
) -> np.ndarray:
    return (
        np.reshape([item.votes for item in evidence], (-1, len(LABELERS)))
        @ _compute_labeler_weights(reliabilities)
        + _PRIOR_LOG_ODDS
    )


def _build_features(
    evidence: Sequence[_Evidence], reliabilities: np.ndarray
) -> SparseRows:
    columns = np.array(
        [column for item in evidence for column in (0, *item.features)], np.int64
    )
    values = np.full(len(columns), 0.25)
    values[columns == 0] = _compute_log_odds(evidence, reliabilities)
    return SparseRows(len(evidence), np.cumsum(columns == 0) - 1, columns, values)


def _select_spans(spans: list[PiiSpan], text_length: int) -> list[PiiSpan]:
    """Keep all base spans, plus others scoring above 0.5, whose overlaps are resolved by rounded score, then length."""
    selected = [span for span in spans if span.kind in BASE_KINDS]
    covered = bytearray(text_length)
    positive_spans = [
        span for span in spans if span.kind not in BASE_KINDS and span.score > 0.5
    ]
    for span in sorted(
        positive_spans, key=lambda span: (-round(span.score, 1), span.start - span.end)
    ):
        if not any(covered[span.start : span.end]):
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            selected.append(span)
    return sorted(selected, key=lambda span: (span.start, KINDS.index(span.kind)))


@dataclass(frozen=True)
class SpanModel:
    """The estimated reliabilities of ``LABELERS`` and the span classifier trained with them."""

    reliabilities: np.ndarray
    classifier: FactorizationMachine

    def spans(self, texts: Sequence[str]) -> list[list[PiiSpan]]:
        """Return the PII spans in each text, sorted by start offset and then kind. Base spans always score 1."""
        candidates = list(map(find_candidates, texts))
        evidence = list(map(_Evidence.of, chain.from_iterable(candidates)))
        predictions = self.classifier.predict(
            _build_features(evidence, self.reliabilities)
        )
        scores = iter(
            np.where(
                [item.kind in BASE_KINDS for item in evidence], 1.0, predictions
            ).tolist()
        )
        return [
            _select_spans(
                [
                    PiiSpan(*span[:3], score)
                    for span, score in zip(
                        text_candidates, islice(scores, len(text_candidates))
                    )
                ],
                len(text),
            )
            for text, text_candidates in zip(texts, candidates)
        ]


def train_span_model(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> SpanModel:
    """Estimate reliabilities from all candidates in ``docs`` and fit the classifier on at most ``max_examples``.

    If there are no candidates, the model detects only base spans.
    """
    if max_examples < 1:
        raise InvalidInput(
            f"the classifier needs at least one example, not {max_examples}"
        )

    def extract_evidence(batch: pa.RecordBatch) -> list[list]:
        return [
            [
                list(map(_Evidence.of, find_candidates(text)))
                for text in batch["text"].to_pylist()
            ]
        ]

    schema = "evidence array<struct<kind: string, votes: array<tinyint>, features: array<int>>>"
    evidence = map_texts(docs.select("text"), extract_evidence, schema).select(
        F.inline("evidence")
    )
    evidence_counts = materialize(evidence.groupBy(*evidence.columns).count())
    # Safe to collect: there is at most one row per kind and vote pattern.
    pattern_stats = evidence_counts.groupBy("kind", "votes").agg(
        F.sum("count").alias("spans"), F.count("*").alias("variants")
    )
    patterns = sorted(pattern_stats.collect())
    reliabilities = estimate_reliabilities(
        np.reshape([pattern.votes for pattern in patterns], (-1, len(LABELERS))),
        np.array([pattern.spans for pattern in patterns]),
        np.array([pattern.kind in BASE_KINDS for pattern in patterns], bool),
        np.array([labeler.reliability for labeler in LABELERS]),
    )

    # Stratify the sample with an equal quota per pattern so that frequent patterns do not crowd out rare ones.
    quota = max_examples / max(len(patterns), 1)
    uniform_hash = F.xxhash64("features") / 2.0**64 + 0.5
    eligible = evidence_counts.filter(~F.col("kind").isin(*BASE_KINDS)).join(
        F.broadcast(pattern_stats), ["kind", "votes"]
    )
    approx_rank = uniform_hash * F.col("variants")
    sample = (
        eligible.filter(approx_rank <= quota)
        .orderBy(approx_rank)
        .limit(max_examples)
        .collect()
    )
    examples = [_Evidence(row.kind, row.votes, row.features) for row in sample]
    labels = sigmoid(_compute_log_odds(examples, reliabilities))
    return SpanModel(
        reliabilities,
        fit_factorization_machine(
            _build_features(examples, reliabilities), labels, _NUM_FEATURES, rank=0
        ),
    )


def _redact_spans(text: str, spans: Sequence[PiiSpan]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join(parts) + text[offset:]


def find_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id``, PII ``spans`` and ``redacted`` text, with each span replaced by its kind.

    Base spans of different kinds may overlap, in which case they are redacted together; other spans
    never overlap. A null or empty text has no spans.
    """

    def detect_and_redact(batch: pa.RecordBatch) -> list[list]:
        texts = batch["text"].to_pylist()
        spans = model.spans(texts)
        return [spans, list(map(_redact_spans, texts, spans))]

    schema = "spans array<struct<kind: string, start: int, end: int, score: double>>, redacted string"
    return map_texts(docs.select("doc_id", "text"), detect_and_redact, schema)
