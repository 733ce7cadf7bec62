"""Tests for PII detection and redaction. All names, numbers, addresses and keys here are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from modelyard.llm.pii import estimate_reliabilities, find_pii, train_span_model
from modelyard.llm.pii_candidates import BASE_KINDS, find_candidates
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows

REDACTIONS = {
    "🙂 jo@mail.example.com, 10.0.0.255 or +1 (437) 555-0689.": "🙂 [EMAIL], [IP] or [PHONE].",
    "pay with 4111-1111-1111-1111 today": "pay with [CARD] today",
    "both at once: 1.2.3.4@example.org": "both at once: [EMAIL]",
    "card 4111 1111 1111 1111 12/29": "card [EMBEDDED_CARD] 12/29",
    'token = "ffc3105535f423f352535e4ac53b5fef"': 'token = "[SECRET]"',
    "it leaked ghp_a1B2c3D4e5F6g7H8 once": "it leaked [SECRET] once",
    "Dear John Smith, ask Dr. Quillfeather.": "Dear [NAME], ask Dr. [NAME].",
    "call 437-555-0689, SSN 536-22-1234": "call [LOCAL_PHONE], SSN [SSN]",
    "to DE89 3704 0044 0532 0130 00 from 2001:db8::8a2e:370": "to [IBAN] from [IPV6]",
    "jo [at] example [dot] org lives at 12 Elm Street now": "[SPELLED_EMAIL] lives at [ADDRESS] now",
}
NON_PII_TEXTS = [
    "version 10.0.0.256 and 4111111111111112 and +1 23",
    "commit ffc3105535f423f352535e4ac53b5fef, order 437-555-0689, 000-12-3456",
    "In New York, Maria Maria sang 12 Good Songs on iso8859-1x",
    "password: xxxxxxx1",
]


def base_spans(text):
    """Find the ``BASE_KINDS`` spans using reference regexes and validators."""

    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def luhn_checksum(digits):
        return sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and luhn_checksum(extract_digits(value)) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: (span[1], BASE_KINDS.index(span[0])))


def test_base_spans_match_reference_regexes_on_random_texts():
    rng, seen_kinds = random.Random(3), set()
    fragments = [
        *"..@@+ -()aé\n",
        "1",
        "25",
        "0007",
        "256",
        ".1",
        "1.",
        "a.b",
        "4111111",
        "555 0689",
        "+1",
    ]
    for _ in range(6000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert {
            span[:3] for span in find_candidates(text) if span.kind in BASE_KINDS
        } == set(base_spans(text)), text
        seen_kinds |= {kind for kind, *_ in base_spans(text)}
    assert seen_kinds == set(BASE_KINDS)


@pytest.mark.parametrize(
    "unit", ["a", "7", "7 ", "a@", "a.", "+1 ", "A", "a-", "x[at]"]
)
def test_long_repetitive_input_avoids_quadratic_runtime(unit):
    assert not [
        span
        for span in find_candidates(unit * 200_000 + " 1")
        if span.kind in BASE_KINDS
    ]


def test_reliabilities_are_recovered_from_votes_alone():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((20_000, 4)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimates = estimate_reliabilities(
        patterns, counts, np.zeros(len(counts), bool), np.full(4, 0.75)
    )
    assert estimates == pytest.approx(true_reliabilities, abs=0.02)


def test_redacts_pii_and_preserves_other_text(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate([*REDACTIONS, *NON_PII_TEXTS])]
    docs = documents(spark, rows)
    result = find_pii(docs, train_span_model(docs)).collect()
    expected = [(doc_id, REDACTIONS.get(text, text or "")) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.redacted) for row in result], expected)
    assert [row.spans for row in result if row.doc_id == 2] == [
        [("email", 14, 33, 1.0), ("ip", 14, 21, 1.0)]
    ]


def test_model_trained_on_small_sample_generalizes_to_unseen_texts(spark):
    texts = [
        f"{prose(n, 3).title()} key: {n}abcdef{n}x, {4 * 10**15 + n}, ask Mr. {prose(-n, 1).title()}"
        for n in range(300)
    ]
    model = train_span_model(documents(spark, enumerate(texts)), max_examples=60)
    result = find_pii(documents(spark, enumerate([*REDACTIONS, *NON_PII_TEXTS])), model)
    assert_same_rows(
        result.select("doc_id", "redacted"),
        enumerate([*REDACTIONS.values(), *NON_PII_TEXTS]),
    )
