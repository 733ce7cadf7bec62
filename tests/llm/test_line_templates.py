"""Tests for line deduplication on documents with known boilerplate."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.types import ArrayType

from modelyard.errors import InvalidInput
from modelyard.llm.bloom import MAX_WORDS_SETTING
from modelyard.llm.line_templates import (
    TemplateTreeConfig,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import (
    assert_same_rows,
    physical_plan,
    session_settings,
    watching_writes,
)

PASSAGE = prose(0, 60)


def make_document_lines(doc_id):
    """Return the ``(line, is_boilerplate)`` pairs for one document."""
    author = prose(100 + doc_id % 4, 1)
    topic = prose(200 + doc_id, 1)
    return [
        (f"Posted by {author} in the section on {topic} of this site", True),
        (prose(300 + doc_id, 11), False),
        ("", False),
        (f"  Page {doc_id} of 30, see https://example.org/{topic}\r", True),
        ("Posted by " + prose(400 + doc_id, 9), False),
        (f"{doc_id} {doc_id * 7}.5", False),
        (PASSAGE if doc_id % 2 else PASSAGE.rsplit(" ", 1)[0] + " " + topic, True),
        ("Only four documents say this." if doc_id < 4 else "Home", doc_id >= 4),
    ]


ROWS = [
    (doc_id, "\n".join(line for line, _ in make_document_lines(doc_id)))
    for doc_id in range(30)
]
UNCHANGED_ROWS = [
    *EDGE_CASE_ROWS,
    (50, "a chorus line\n" * 20),
    *[(51, "one document, delivered often")] * 8,
]


def test_drops_exactly_the_boilerplate_lines(spark, as_if_large):
    expected = [
        (doc_id, text or "", (text or "").count("\n") + 1, 0, [])
        for doc_id, text in UNCHANGED_ROWS
    ]
    for doc_id, _ in ROWS:
        dropped = [
            line_no
            for line_no, (_, is_boilerplate) in enumerate(make_document_lines(doc_id))
            if is_boilerplate
        ]
        text = "\n".join(
            line
            for line, is_boilerplate in make_document_lines(doc_id)
            if not is_boilerplate
        )
        expected.append((doc_id, text, 8, len(dropped), dropped))
    assert_same_rows(
        drop_recurring_lines(documents(spark, ROWS + UNCHANGED_ROWS)), expected
    )


def test_variable_fields_become_wildcards(spark):
    assert_same_rows(
        find_recurring_templates(documents(spark, ROWS + ROWS[:1])),
        [
            ("Posted by <*> in the section on <*> of this site", 30, 31),
            ("Page <*> of <*> see <*>", 30, 31),
            (" ".join(PASSAGE.split()[:59] + ["<*>"]), 30, 31),
            ("Home", 26, 26),
        ],
    )


def replace_tokens(line, positions, replacement):
    return " ".join(
        replacement if position in positions else token
        for position, token in enumerate(line.split())
    )


def test_long_line_template_masks_only_scattered_variable_tokens(spark, either_size):
    line = prose(1, 100)
    positions = (7, 28, 49, 70, 91)
    rows = [
        (
            doc_id,
            f"{replace_tokens(line, positions, 'x' * (doc_id + 1))}\n{prose(doc_id + 2, 100)}",
        )
        for doc_id in range(30)
    ]
    docs = documents(spark, rows)
    assert_same_rows(
        find_recurring_templates(docs),
        [(replace_tokens(line, positions, "<*>"), 30, 30)],
    )
    assert_same_rows(drop_recurring_lines(docs).select("dropped_lines"), [([0],)] * 30)


def test_single_variant_of_recurring_line_is_dropped_if_similar_enough(spark):
    line = prose(1, 100)
    variants = [
        replace_tokens(line, range(10, 100, 3), "xx"),
        replace_tokens(line, range(7, 100, 3), "yy"),
    ]
    result = drop_recurring_lines(
        documents(spark, list(enumerate([line] * 12 + variants)))
    )
    assert_same_rows(result.filter("n_dropped = 0").select("text"), [(variants[1],)])


def test_rare_passage_shared_by_distinct_texts_is_kept_only_in_first_document(spark):
    recurring_lines = (
        [PASSAGE] * 2
        + [prose(1, 10)] * 4
        + [replace_tokens(prose(2, 30), (5, 20), word) for word in ("xx", "yy")]
    )
    recurring_lines += [
        replace_tokens(prose(3, 10), (7, 8, 9), word)
        for word in ("xx", "xx", "xx", "yy", "zz")
    ]
    recurring_lines += [
        prose(6, 11),
        prose(6, 11),
        replace_tokens(prose(6, 11), (4, 6, 8), "xx"),
    ]
    retained_lines = [prose(4, 9)] * 4 + [
        "Totals 1 2 3 4 5 6 7 8 9 10",
        "Totals 9 8 7 6 5 4 3 2 1 0",
    ]
    rows = [
        (doc_id, f"{line}\n{prose(doc_id + 10, 20)}")
        for doc_id, line in enumerate(recurring_lines + retained_lines)
    ]
    rows += [(100, prose(5, 60)), (101, prose(5, 60))]
    modified_ids = set(range(len(recurring_lines))) - {0, 2, 6, 13}
    assert_same_rows(
        drop_recurring_lines(documents(spark, rows)).select("doc_id", "dropped_lines"),
        [(doc_id, [0] if doc_id in modified_ids else []) for doc_id, _ in rows],
    )


def test_only_one_near_duplicate_keeps_its_text(spark):
    text = "\n".join(prose(seed, 20) for seed in range(5))
    result = drop_recurring_lines(
        documents(spark, [(7, text + "\n"), (3, text), (None, text + " ")])
    )
    assert_same_rows(result.select("doc_id", "text"), [(3, text), (7, ""), (None, "")])


def expected_dropped_lines(texts, config):
    def tokenize(line):
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in line.split()
        ]
        return masked if re.search("[a-z]", "".join(masked)) else line.split()

    line_tokens = {
        (doc_id, line_no): tokenize(line)
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate(text.split("\n"))
    }
    line_fields = {
        line_key: [
            (len(tokens), *tokens[: config.depth], *field)
            for field in enumerate(tokens)
        ]
        for line_key, tokens in line_tokens.items()
    }
    support = Counter(field for fields in line_fields.values() for field in fields)
    occurrences = defaultdict(list)
    for line_key, fields in line_fields.items():
        min_support = 2 if len(fields) >= config.passage_words else config.min_documents
        frequent_fields = [field for field in fields if support[field] >= min_support]
        ranked = sorted(frequent_fields, key=support.get, reverse=True)
        if cutoff_fields := [
            field
            for rank, field in enumerate(ranked, 1)
            if rank / len(fields) >= config.similarity
        ]:
            cutoff_support = support[cutoff_fields[0]]
            words = [field for field in ranked if field[-1] != "<*>"]
            if (
                cutoff_support < config.min_documents
                and len(words) >= config.passage_words
            ):
                cutoff_support = min(
                    cutoff_support, support[words[config.passage_words - 1]]
                )
            min_template_support = max(
                cutoff_support // 2 + 1, min(cutoff_support, config.min_documents)
            )
            occurrences[
                frozenset(
                    field
                    for field in frequent_fields
                    if support[field] >= min_template_support
                )
            ].append(line_key)
    retained_doc_ids = {}
    for template, line_keys in occurrences.items():
        doc_ids, n_words = {doc_id for doc_id, _ in line_keys}, sum(
            field[-1] != "<*>" for field in template
        )
        if len(doc_ids) >= config.min_documents:
            retained_doc_ids[template] = None
        elif (
            n_words >= config.passage_words
            and len({texts[doc_id] for doc_id in doc_ids}) > 1
        ):
            retained_doc_ids[template] = min(doc_ids)
    recurring = [
        template
        for template in occurrences
        if any(template <= other for other in retained_doc_ids)
    ]
    return [
        line_key
        for template in recurring
        for line_key in occurrences[template]
        if line_key[0] != retained_doc_ids.get(template)
    ]


def test_random_corpus_matches_python_reference(spark):
    rng = random.Random(5)
    config = TemplateTreeConfig()
    base_lines = [
        prose(seed, rng.choice([1, 4, 9, 10, 14, 30])).split() for seed in range(150)
    ]

    def generate_line():
        (words,), noise = rng.choices(
            base_lines, [1 / rank for rank in range(1, 151)]
        ), rng.choice([0, 0, 0.1, 0.3])
        return " ".join(
            rng.choice(["x", "y", "17", "a@b"]) if rng.random() < noise else word
            for word in words
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(0, 6))) for _ in range(200)
    ]
    texts += texts[:5]
    result = drop_recurring_lines(documents(spark, enumerate(texts)), config)
    assert_same_rows(
        result.selectExpr("doc_id", "explode(dropped_lines)"),
        expected_dropped_lines(texts, config),
    )


@pytest.mark.parametrize(
    "settings", [{}, {MAX_WORDS_SETTING: "1"}], ids=["sifted", "too_many_to_sift"]
)
def test_matches_python_reference_for_any_leaf_size_and_whitespace(spark, settings):
    rng, texts = random.Random(7), []
    for seed, (n_variants, length) in enumerate(
        [(1, 20), (2, 20), (8, 20), (9, 20), (3, 500), (3, 501), (60, 100)]
    ):
        for i in range(n_variants):
            words = replace_tokens(
                prose(seed, length), rng.sample(range(2, length), 3), "x" * (i + 1)
            ).split()
            for separator in rng.sample(
                [" ", "  ", "\t", " \r", "\x0b", "\f"], 1 if i % 2 else 2
            ):
                texts.append(
                    rng.choice(["", separator])
                    + separator.join(words)
                    + rng.choice(["", separator])
                    + f"\n{separator}"
                )
    with session_settings(spark, settings):
        result = drop_recurring_lines(documents(spark, enumerate(texts))).selectExpr(
            "doc_id", "explode(dropped_lines)"
        )
        assert_same_rows(result, expected_dropped_lines(texts, TemplateTreeConfig()))


def test_does_not_tokenize_full_corpus_or_materialize_template_token_arrays(spark):
    line, plans, array_sizes = prose(1, 300), [], []
    docs = documents(
        spark,
        [
            (doc_id, replace_tokens(line, (50, 150), "x" * (doc_id + 1)))
            for doc_id in range(6)
        ],
    )

    def record_write(df):
        plans.append(physical_plan(df))
        array_columns = [
            field.name for field in df.schema if isinstance(field.dataType, ArrayType)
        ]
        array_sizes.extend(
            len(values)
            for name in array_columns
            for (values,) in df.select(name).collect()
        )

    with watching_writes(record_write):
        assert_same_rows(
            drop_recurring_lines(docs).select("dropped_lines"), [([0],)] * 6
        )
    text_split_plans = [plan for plan in plans if re.search(r"split\(text#", plan)]
    assert text_split_plans and not any(",  , -1)" in plan for plan in text_split_plans)
    assert max(array_sizes) == 1


def test_config_rejects_min_documents_of_one():
    with pytest.raises(InvalidInput):
        TemplateTreeConfig(min_documents=1)
