"""PII candidate span detection and the labeling functions that vote on the candidates.

Every pattern runs in time linear in the text length, even on long runs of letters or digits.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Spans of these kinds are PII by definition. The other kinds are classified by labeler votes.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "spelled_email",
    "ipv6",
    "embedded_card",
    "local_phone",
    "ssn",
    "iban",
    "secret",
    "address",
    "name",
)

# Gazetteers: common English, German, French and Spanish names, and prefixes and suffixes of well-known identifiers.
GIVEN_NAMES = frozenset(
    "alice andreas anna antonio barbara bob carlos carmen catherine charles daniel david elizabeth emily emma hans "
    "isabelle james jane jean jennifer jessica john jose josé joseph juan julia karen klaus laura linda manuel maria "
    "maría marie mary michael michel olivia patricia paul peter pierre richard robert sabine sarah sophie susan "
    "thomas ursula william wolfgang".split()
)
SURNAMES = frozenset(
    "anderson becker bernard brown davis doe dubois durand fernández fischer garcia garcía gonzález jackson johnson "
    "jones lee lópez martin martinez martínez meyer miller moore moreau müller rodriguez rodríguez sánchez schmidt "
    "schneider smith taylor thompson wagner weber williams wilson".split()
)
STREET_TYPES = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square st street way".split()
)
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
CARD_PREFIXES = ("2", "3", "4", "5", "6")
EMAIL_TLDS = ("com", "de", "edu", "es", "fr", "gov", "net", "org", "uk")

# Keywords that precede each kind of PII, and keywords that precede non-personal numbers.
_CONTEXT_KEYWORDS = {
    ("email", "spelled_email"): "e-?mail|mail|contact|write to",
    ("ip", "ipv6"): "ip|address|host|client",
    ("card", "embedded_card"): "card|visa|mastercard|amex",
    ("phone", "local_phone"): "call|phone|tel|telephone|mobile|fax",
    ("ssn",): "ssn|social security",
    ("iban",): "iban|account",
    ("secret",): "token|key|apikey|secret|password|passwd|bearer",
    ("address",): "address|lives at|ship to",
    (
        "name",
    ): "mr|mrs|ms|dr|prof|dear|name|signed|herr|frau|madame|monsieur|señor|señora",
}
_NEGATIVE_CONTEXT_KEYWORDS = (
    "version|isbn|order|invoice|serial|part|commit|checksum|digest|hash|md5|sha-?[0-9]*"
)
_CONTEXT_CHARACTERS = 40


def _compile_context_pattern(keywords: str) -> re.Pattern:
    return re.compile(
        rf"(?<![a-z])(?:{keywords})(?: (?:number|no|is|me|us|at|on))*\W{{0,5}}\Z",
        re.IGNORECASE,
    )


_CONTEXT_PATTERNS = {
    kind: _compile_context_pattern(words)
    for kinds, words in _CONTEXT_KEYWORDS.items()
    for kind in kinds
}
_NEGATIVE_CONTEXT_PATTERN = _compile_context_pattern(_NEGATIVE_CONTEXT_KEYWORDS)

_LOCAL_PART_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_SPELLED_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++"
)
_DIGIT_TO_LINE_END = re.compile(r"[0-9].*")
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "ipv6": re.compile(
        r"(?<![\w:])[0-9a-fA-F]{4}:(?:[0-9a-fA-F]{0,4}+:){1,6}[0-9a-fA-F]{1,4}(?![\w:])"
    ),
    "embedded_card": re.compile(
        r"(?<!\w)[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b"
    ),
    "local_phone": re.compile(
        r"(?<![\w.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?![\w-])"
    ),
    "ssn": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "secret": re.compile(
        r"(?<![\w+/@.-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{8,}+"
    ),
    "address": re.compile(r"\b[0-9]{1,5}(?: [A-Z][a-z]++){2,4}\b"),
}
# Consumes only the first capital, so that overlapping pairs of capitalised words are all found.
_CAPITALISED_PAIR = re.compile(
    r"[A-ZÀ-Þ](?<!\w.)(?=(?:(?P<title>(?<=M)(?:rs?|s)|(?<=D)r|(?<=P)rof)\.?|[a-zß-ÿ]++(?: [A-Z]\.)?)"
    r" (?P<last>[A-ZÀ-Þ][a-zß-ÿ]++)\b)"
)


class Candidate(NamedTuple):
    """A candidate PII span with its code point offsets (end exclusive), matched text and preceding context."""

    kind: str
    start: int
    end: int
    value: str
    before: str


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10)) for index, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


# Each validator returns whether a value is well formed, or None if the format is inconclusive.
_FORMAT_VALIDATORS: dict[str, Callable[[str], bool | None]] = {
    "email": lambda value: True,
    "ip": lambda value: all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
    ),
    "card": _is_card,
    "phone": lambda value: 10 <= len(_extract_digits(value)) <= 15,
    "spelled_email": lambda value: True,
    "ipv6": _is_ipv6,
    "embedded_card": _is_card,
    "local_phone": lambda value: (
        _extract_digits(value)[0] > "1" if re.search("[(.-]", value) else None
    ),
    "ssn": lambda value: not re.search("^(?:000|666|9)|-00-|-0000", value),
    "iban": _is_iban,
}


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield leftmost non-overlapping email spans by scanning backwards from each ``@domain`` match."""
    last_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART_CHARACTERS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _find_candidate_spans(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", *span) for span in _find_email_spans(text))
    for line_tail in _DIGIT_TO_LINE_END.finditer(text):
        line_bounds = text.rfind("\n", 0, line_tail.start()) + 1, line_tail.end()
        for kind, pattern in _NUMERIC_PATTERNS.items():
            yield from (
                (kind, *match.span()) for match in pattern.finditer(text, *line_bounds)
            )
    if "at]" in text or "at)" in text:
        yield from (
            ("spelled_email", *match.span()) for match in _SPELLED_EMAIL.finditer(text)
        )
    for pair in _CAPITALISED_PAIR.finditer(text):
        yield "name", pair.start("last") if pair["title"] else pair.start(), pair.end(
            "last"
        )


def find_candidates(text: str) -> list[Candidate]:
    """Return the valid ``BASE_KINDS`` spans, followed by the spans of other kinds that do not overlap them."""
    candidates = [
        Candidate(
            kind,
            start,
            end,
            text[start:end],
            text[max(start - _CONTEXT_CHARACTERS, 0) : start],
        )
        for kind, start, end in _find_candidate_spans(text)
    ]
    base_spans = [
        span
        for span in candidates
        if span.kind in BASE_KINDS and _FORMAT_VALIDATORS[span.kind](span.value)
    ]
    covered = bytearray(len(text))
    for span in base_spans:
        covered[span.start : span.end] = b"\1" * len(span.value)
    return base_spans + [
        span
        for span in candidates
        if span.kind not in BASE_KINDS and not any(covered[span.start : span.end])
    ]


def _vote_on_format(span: Candidate) -> int:
    is_valid = (
        _FORMAT_VALIDATORS[span.kind](span.value)
        if span.kind in _FORMAT_VALIDATORS
        else None
    )
    return 0 if is_valid is None else 1 if is_valid else -1


def _vote_on_placeholder(span: Candidate) -> int:
    words = span.value.split()
    has_repeated_word = span.kind in ("name", "address") and len(set(words)) < len(
        words
    )
    return -(
        has_repeated_word
        or len(set(re.findall(r"\w", span.value))) <= 2 < len(span.value) // 2
    )


def _vote_on_registry(span: Candidate) -> int:
    if span.kind in ("card", "embedded_card"):
        return -(not span.value.startswith(CARD_PREFIXES))
    if span.kind == "address":
        return 1 if span.value.split()[-1].lower() in STREET_TYPES else -1
    if span.kind == "secret":
        return int(span.value.startswith(KEY_PREFIXES))
    return int(
        span.kind in ("email", "spelled_email") and span.value.endswith(EMAIL_TLDS)
    )


def _vote_on_given_name(span: Candidate) -> int:
    return int(span.kind == "name" and span.value.split()[0].lower() in GIVEN_NAMES)


def _vote_on_surname(span: Candidate) -> int:
    return int(span.kind == "name" and span.value.split()[-1].lower() in SURNAMES)


def _vote_on_context(span: Candidate) -> int:
    return int(bool(_CONTEXT_PATTERNS[span.kind].search(span.before)))


def _vote_on_negative_context(span: Candidate) -> int:
    return -bool(_NEGATIVE_CONTEXT_PATTERN.search(span.before))


class Labeler(NamedTuple):
    """A labeling function that votes 1 (PII), -1 (not PII) or 0 (abstain). ``reliability`` is its prior accuracy."""

    name: str
    vote: Callable[[Candidate], int]
    reliability: float


LABELERS = (
    Labeler("regex: form", _vote_on_format, 0.95),
    Labeler("regex: filler", _vote_on_placeholder, 0.95),
    Labeler("gazetteer: registry", _vote_on_registry, 0.9),
    Labeler("gazetteer: given name", _vote_on_given_name, 0.75),
    Labeler("gazetteer: surname", _vote_on_surname, 0.75),
    Labeler("context: cue", _vote_on_context, 0.95),
    Labeler("context: counter-cue", _vote_on_negative_context, 0.97),
)
