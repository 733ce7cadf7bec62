"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from modelyard.llm import queries
from modelyard.llm.secret_scan import (
    BASE_KINDS,
    find_secrets,
    mask_secrets,
    name_sensitivity,
    scan_text,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    run_duckdb,
)

FAKE_SECRET = "v9!Qx7#mZt2pLw4K"


def base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            ("assign", *match.span())
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 8
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 16
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 32
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def additional_secret_spans(text):
    return [
        (span.kind, text[span.start : span.end], span.target)
        for span in scan_text(text)
        if span.target
    ]


@pytest.mark.parametrize(
    "template, target",
    [
        ('db_password = "…"', "db_password"),
        ("self.apiKey = r'…'  # from the console", "self.apiKey"),
        ('client_secret: str = "…"', "client_secret"),
        ("const authToken: string = `…`;", "authToken"),
        ('signingKey := []byte("…")', "signingKey"),
        ('var pwd string = "…"', "pwd"),
        ("$config = ['passphrase' => '…'];", "passphrase"),
        ('os.environ["ACCESS_KEY"] = "…"', "ACCESS_KEY"),
        ('pwd = os.getenv("PWD_OF_DB", "…")', "pwd"),
        ('const secret = process.env.SECRET || "…"', "secret"),
        ('connect(user="me", passwd="…")', "passwd"),
        ('{"user": "me", "password": "…"}', "password"),
        ('log("{\\"password\\": \\"…\\"}")', "password"),
        ("database:\n  password: …  # rotate\n  port: 5", "password"),
        ("private_key: |\n  …\nnext: 1", "private_key"),
        ("- name: DB_PASSWORD\n  value: …", "DB_PASSWORD"),
        ("export MASTER_KEY=…\n", "MASTER_KEY"),
        ("mail.smtp.password = …\r\n", "mail.smtp.password"),
        ("<password>…</password>", "password"),
        ('<add key="LicenseKey" value="…"/>', "LicenseKey"),
        ('link = "Server=db;Uid=me;Pwd=…;"', "Pwd"),
        ('#define WIFI_PASS "…"', "WIFI_PASS"),
        ("ENV APP_SECRET …", "APP_SECRET"),
        ("tool --db-password … --verbose", "db-password"),
        ('props.put("ssl.key.password", "…");', "ssl.key.password"),
        ('source.setPassword("…");', "Password"),
        ('Écris 🙂, it\'s simple: secret = """…""" and so on', "secret"),
    ],
)
def test_detects_secret_literal_in_each_syntax(template, target):
    assert additional_secret_spans(template.replace("…", FAKE_SECRET)) == [
        ("literal", FAKE_SECRET, target)
    ]


@pytest.mark.parametrize(
    "template",
    [
        'a = "…"\nb = a\npassword = b',
        'first = "…"\nconnect(password=self.first)',
        'raw = "…"\npassword = f"{raw}"',
        "RAW=…\npassword=${RAW}",
        "password=$LATER\nLATER=…",
        "[a]\nbase = …\npassword = %(base)s",
        "shared: &anchor …\npassword: *anchor",
        'a = "harmless-1"\na = "…"\npassword = a\na = "harmless-2"',
    ],
)
def test_propagates_constants_to_sensitive_target(template):
    assert additional_secret_spans(template.replace("…", FAKE_SECRET)) == [
        ("propagated", FAKE_SECRET, "password")
    ]


@pytest.mark.parametrize(
    "text",
    [
        'a = "v9!Q"\nb = "x7#m"\npassword = a + b + "Zt2p"',
        'password = (\n    "v9!Q"\n    "x7#m"\n    "Zt2p"\n)',
        'password = "v9!Q"\npassword += "x7#m"\npassword += "Zt2p"',
        "$a = 'v9!Q'; $password = $a . 'x7#m' . 'Zt2p';",
    ],
)
def test_detects_secret_concatenated_from_short_fragments(text):
    assert [fragment for _, fragment, _ in additional_secret_spans(text)] == [
        "v9!Q",
        "x7#m",
        "Zt2p",
    ]


@pytest.mark.parametrize(
    "text",
    [
        f'greeting = "{FAKE_SECRET}"',
        f'public_key = "{FAKE_SECRET}"',
        f'password_file = "{FAKE_SECRET}"',
        f'tokenizer = "{FAKE_SECRET}"',
        f'if password == "{FAKE_SECRET}": pass',
        f'a = "{FAKE_SECRET}"\na = input()\npassword = a',
        'password = os.environ["DB_PASSWORD_2"]',
        "password = user_password",
        "password = self.settings.password",
        'password = "${DB_PASSWORD_2}"',
        "password=$DB_PASSWORD",
        'api_key = "<your key 123>"',
        'secret = "/run/secrets/database"',
        'password = "Please enter it again"',
        "The secret: nobody4ever knew of it.",
        "a = b\nb = a\npassword = a",
    ],
)
def test_benign_assignments_produce_no_additional_spans(text):
    assert additional_secret_spans(text) == []


def test_name_sensitivity_scores_identifier_words():
    names = [
        "AWSSecretAccessKey",
        "x-auth-token",
        "db_pass",
        "cache_key",
        "token_url",
        "compass",
    ]
    assert list(map(name_sensitivity, names)) == [1.0, 0.9, 0.7, 0.5, 0.2, 0.0]


def test_base_spans_match_reference_regexes_on_random_texts(spark):
    rng = random.Random(1)
    parts = [
        *"\"' :=\n(){}$<>+,é🙂",
        "Password",
        "toKen",
        "to\u212aen",
        "ſecret",
        "api_key",
    ]
    parts += ["AKIA", "B7" * 6, "0af" * 6]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(3000)]
    spans_by_doc = dict(
        collect_sorted_rows(find_secrets(documents(spark, enumerate(texts))))
    )
    for doc_id, text in enumerate(texts):
        assert list(spans_by_doc[doc_id]) == scan_text(text)
        assert [
            span[:3] for span in spans_by_doc[doc_id] if span[0] in BASE_KINDS
        ] == base_spans(text)
    assert {span[0] for spans in spans_by_doc.values() for span in spans} >= {
        *BASE_KINDS,
        "literal",
    }


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        "a",
        'a="',
        "a=(",
        "a=`",
        "a='''x",
        "a: |\n ",
        "--",
        "${",
        "x=x+x\n",
        "a=b&",
        "set",
        "<a>",
        'a=\\"x',
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    def time_scan(size):
        start_time = time.process_time()
        scan_text("password=" + unit * (size // len(unit)))
        return time.process_time() - start_time

    assert time_scan(100_000) < 1 + 4 * 20 * time_scan(5_000)


def test_resolves_long_exponentially_expanding_reference_chains():
    assignments = "".join(f"v{i + 1} = v{i} + v{i}\n" for i in range(5000))
    assert additional_secret_spans(
        f'v0 = "{FAKE_SECRET}"\n{assignments}secret = v5000'
    ) == [("propagated", FAKE_SECRET, "secret")]


def test_scans_edge_case_rows_without_truncation_or_shuffle(spark, as_if_large):
    rows = [*EDGE_CASE_ROWS, (1, f'{LONG_TEXT} 🙂 pwd="{FAKE_SECRET}"')]
    secrets_df = find_secrets(documents(spark, rows))
    start = len(LONG_TEXT) + 8
    expected = [
        *((doc_id, []) for doc_id, _ in EDGE_CASE_ROWS),
        (1, [("literal", start, start + 16, "pwd", 1.0)]),
    ]
    assert_same_rows(secrets_df, expected)
    assert "Exchange" not in physical_plan(secrets_df)


def test_overlapping_spans_are_masked_together(spark):
    rows = [
        (1, f'token = "{"0af1" * 9}", a = "{FAKE_SECRET}"; pwd = a'),
        (2, None),
        (3, "plain"),
    ]
    expected = [(1, '[SECRET]", a = "[SECRET]"; pwd = a'), (2, ""), (3, "plain")]
    assert_same_rows(mask_secrets(documents(spark, rows)), expected)


def test_secret_spans_returns_base_spans_plus_token_literals(spark, sample_dir):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    expected = []
    for doc_id, text in collect_sorted_rows(
        run_duckdb(sample_dir, "SELECT doc_id, text FROM documents")
    ):
        base, literals = base_spans(text), [
            ("literal", *m.span(1)) for m in re.finditer('token = "(.*?)"', text)
        ]
        counts = [sum(span[0] == kind for span in base) for kind in BASE_KINDS]
        all_spans = format_spans(sorted(base + literals, key=lambda span: span[1]))
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(format_spans(base).encode()).hexdigest(),
                all_spans,
            )
        )
    assert_same_rows(queries.secret_spans(spark, sample_dir), expected)
