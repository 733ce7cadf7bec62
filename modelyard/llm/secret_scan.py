"""Credential detection based on assignment targets.

Fixed patterns match the simple cases (base spans). Each text is also lexed into assignments, and
constants are propagated through references, concatenation and interpolation. A value is scored by
the sensitivity of its target's name and how much it looks like a credential, and the score is
propagated back to each of its literals. Texts are scanned within their partition, without a shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from modelyard.errors import InvalidInput
from modelyard.llm.assignments import ASSIGNMENT_HINT, Assignment, parse_assignments
from modelyard.llm.batches import map_texts

THRESHOLD = 0.5

# Each base kind's pattern, and the minimum length of its last capture group.
_BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]{32,})", 32),
}
BASE_KINDS = tuple(_BASE_PATTERNS)
KINDS = (*BASE_KINDS, "literal", "propagated")

_PREFILTER_PATTERN = "|".join(
    [ASSIGNMENT_HINT, *(pattern for pattern, _ in _BASE_PATTERNS.values())]
)

# Confidence that a name refers to a credential. The first pattern to match its lower-cased words sets the weight.
_NAME_WEIGHTS = (
    (0.0, r"\b(public|example|sample|dummy|fake)\b"),
    (
        0.2,
        r" (name|id|path|file|dir|url|uri|endpoint|type|field|label|prompt|hint|header|length|size|count|policy)s?$",
    ),
    (
        1.0,
        r"(password|passwd|passphrase|secret|credential)s?\b|\b(pwd|passwort|kennwort)\b",
    ),
    (
        1.0,
        r"(api|access|account|private|signing|encryption|master|license|auth|client|app|ssh) ?keys?\b",
    ),
    (0.9, r"token\b|\b(authorization|bearer|jwt)\b"),
    (0.7, r"\b(pass|pw|auth)$"),
    (0.5, r"\b(key|salt|signature|cookie)$"),
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Placeholder values: fill-in prompts, keywords, file paths, and URLs without embedded credentials.
_PLACEHOLDER = re.compile(
    r"(?i)change.?(me|it)|example|placeholder|redacted|dummy|^your[ _-]|[ _-]here$|xxxx|\*{4}|^<.*>$"
    r"|^(true|false|null|none|undefined|string|required|optional)$|^[~.]{0,2}(/[a-z_.-]+){2,}+$|^\w++://[^@]*$"
)
_CHARACTER_CLASSES = tuple(
    map(
        frozenset,
        (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            "!#$%&*+/=?@^~",
        ),
    )
)
# An unquoted word of this form is treated as a variable that is defined elsewhere.
_IDENTIFIER = re.compile(r"\*?[A-Za-z_.]+")


class Secret(NamedTuple):
    """A credential span in code points (end exclusive) and the name of its assignment target. Base spans score 1."""

    kind: str
    start: int
    end: int
    target: str | None = None
    score: float = 1.0


class _ConstantSummary(NamedTuple):
    """The features needed to score a value. Stays small even if concatenation grows the value exponentially."""

    length: int = 0
    spaces: int = 0
    characters: frozenset[str] = frozenset()
    is_stand_in: bool = False

    @classmethod
    def of(cls, literal: str) -> _ConstantSummary:
        characters = frozenset(literal.encode("ascii", "backslashreplace").decode())
        return cls(
            len(literal),
            literal.count(" "),
            characters,
            bool(_PLACEHOLDER.search(literal)),
        )

    @classmethod
    def joined(cls, parts: Sequence[_ConstantSummary]) -> _ConstantSummary:
        lengths, spaces, characters, placeholder_flags = zip(cls(), *parts)
        return cls(
            min(sum(lengths), 2**62),
            min(sum(spaces), 2**62),
            frozenset().union(*characters),
            any(placeholder_flags),
        )

    def plausibility(self) -> float:
        """Score the value from 0 (short, repetitive, prose or a placeholder) to 1 (long, mixed character classes)."""
        if (
            self.length < 6
            or len(self.characters) < 4
            or self.is_stand_in
            or 12 * self.spaces > self.length
        ):
            return 0.0
        n_classes = sum(
            not self.characters.isdisjoint(char_class)
            for char_class in _CHARACTER_CLASSES
        )
        return (
            min(
                4
                + n_classes
                + 2 * (self.length >= 16)
                + 2 * (len(self.characters) >= 10 and n_classes > 1),
                10,
            )
            / 10
        )


def name_sensitivity(name: str) -> float:
    """Return the confidence, from 0 to 1, that a name in any common casing refers to a credential."""
    words = " ".join(_NAME_WORD.findall(name)).lower()
    return next(
        (weight for weight, pattern in _NAME_WEIGHTS if re.search(pattern, words)), 0.0
    )


def _find_base_spans(text: str) -> Iterator[Secret]:
    for kind, (pattern, min_length) in _BASE_PATTERNS.items():
        matches = re.finditer(pattern, text, re.ASCII)
        yield from (
            Secret(kind, *match.span())
            for match in matches
            if len(match[1]) >= min_length
        )


def _resolve(
    text: str, assignments: Sequence[Assignment]
) -> tuple[list[list[tuple[int, int]]], list[list[int]]]:
    """Return each assignment's literal spans and the indices of the assignments it depends on.

    A reference resolves to the latest earlier assignment to its name, or else the first later one, since
    config files allow forward references. ``self.name`` and ``config.name`` fall back to plain ``name``.
    """
    bindings = {
        assignment.name: index
        for index, assignment in reversed(list(enumerate(assignments)))
    }
    literals = [[] for _ in assignments]
    dependencies = [[] for _ in assignments]
    for index, (name, operands) in enumerate(assignments):
        for start, end, reference, is_literal in operands:
            dep = (
                bindings.get(reference, bindings.get(re.split("[.>]", reference)[-1]))
                if reference
                else None
            )
            if dep not in (None, index):
                dependencies[index].append(dep)
            elif is_literal and not (
                reference and _IDENTIFIER.fullmatch(text[start:end].removeprefix("$"))
            ):
                literals[index].append((start, end))
        bindings[name] = index
    return literals, dependencies


def _topological_sort(dependencies: Sequence[Sequence[int]]) -> list[int]:
    """Return assignment indices with dependencies first. Cycles are broken by ignoring back edges."""
    order = []
    visited = set()
    stack = [(None, iter(range(len(dependencies))))]
    while stack:
        next_node = next((dep for dep in stack[-1][1] if dep not in visited), None)
        if next_node is None:
            order.append(stack.pop()[0])
        else:
            visited.add(next_node)
            stack.append((next_node, iter(dependencies[next_node])))
    return order[:-1]


def _find_assignment_spans(text: str, threshold: float) -> list[Secret]:
    assignments = list(parse_assignments(text))
    literals, dependencies = _resolve(text, assignments)
    order = _topological_sort(dependencies)
    values = [_ConstantSummary()] * len(assignments)
    for index in order:
        literal_values = (
            _ConstantSummary.of(text[start:end]) for start, end in literals[index]
        )
        values[index] = _ConstantSummary.joined(
            [*literal_values, *(values[dep] for dep in dependencies[index])]
        )

    scores = [
        round(name_sensitivity(name) * value.plausibility(), 2)
        for (name, _), value in zip(assignments, values)
    ]
    targets = list(range(len(assignments)))
    for index in reversed(order):
        for dep in dependencies[index]:
            if scores[index] > scores[dep]:
                scores[dep], targets[dep] = scores[index], targets[index]

    secrets_by_span = {}
    for index in sorted(order, key=lambda index: (-scores[index], index)):
        kind = "literal" if targets[index] == index else "propagated"
        target = assignments[targets[index]].name
        for span in literals[index] if scores[index] >= threshold else ():
            secrets_by_span.setdefault(span, Secret(kind, *span, target, scores[index]))
    return list(secrets_by_span.values())


def scan_text(text: str, threshold: float = THRESHOLD) -> list[Secret]:
    """Return the base spans and the literals that score at least ``threshold``, sorted by start, kind and end."""
    spans = [*_find_base_spans(text), *_find_assignment_spans(text, threshold)]
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _scan_batch(texts: pa.Array, threshold: float) -> list[list[Secret]]:
    """Scan a batch. A vectorised prefilter skips texts with no operator or base pattern, as they cannot match."""
    hint_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        scan_text(text.as_py(), threshold) if has_hint else []
        for text, has_hint in zip(texts, hint_mask)
    ]


def _check_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise InvalidInput(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )


def find_secrets(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``doc_id`` and credential ``spans`` for each row, including duplicates. Null or empty texts have no spans.

    A ``literal`` span is assigned directly to its sensitive target; a ``propagated`` span reaches it
    through other variables. A literal that reaches several targets is reported once, with the highest
    score; ties go to its direct target. Spans of different kinds may overlap.
    """
    _check_threshold(threshold)
    schema = "spans array<struct<kind: string, start: int, end: int, target: string, score: double>>"
    return map_texts(
        docs.select("doc_id", "text"),
        lambda batch: [_scan_batch(batch["text"], threshold)],
        schema,
    )


def mask_secrets(
    docs: DataFrame, threshold: float = THRESHOLD, marker: str = "[SECRET]"
) -> DataFrame:
    """Return ``doc_id`` and ``text``, replacing each run of credential spans with ``marker``. Null text becomes empty."""
    _check_threshold(threshold)

    def mask_text(text: str, spans: Sequence[Secret]) -> str:
        parts, last_end = [], 0
        for span in spans:
            if span.start > last_end or not parts:
                parts += [text[last_end : span.start], marker]
            last_end = max(last_end, span.end)
        return "".join(parts) + text[last_end:]

    def mask_batch(batch: pa.RecordBatch) -> list[list[str]]:
        return [
            list(
                map(
                    mask_text,
                    batch["text"].to_pylist(),
                    _scan_batch(batch["text"], threshold),
                )
            )
        ]

    return map_texts(docs.select("doc_id", "text"), mask_batch, "text string")
