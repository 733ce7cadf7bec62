"""Extract assignments from text that may mix prose, source code and configuration.

The language is unknown and the text may be truncated anywhere, so no full parse is attempted. The
lexer finds each assignment target and reads the literals and references that follow it.
Assignments embedded in strings, such as connection strings or URLs, are also detected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple


class ValueSegment(NamedTuple):
    """A span of an assigned value. If ``reference`` is set, the span resolves to that variable's value.

    An unquoted word is a reference in code but a literal in configuration, so it sets both
    ``reference`` and ``is_literal``.
    """

    start: int
    end: int
    reference: str | None = None
    is_literal: bool = True


class Assignment(NamedTuple):
    """A target name and the segments that concatenate to its value. ``pieces`` is empty for non-constant values."""

    name: str
    pieces: list[ValueSegment]


_NAME = r"[A-Za-z_][\w.-]*+"

# Every supported assignment syntax contains a match for this pattern. Compatible with both Python and RE2.
ASSIGNMENT_HINT = r"""[=:<]|--|\( *["']|#define|ENV"""

_ASSIGNMENT_TARGET = re.compile(
    rf"""
      (?<![\w.-]) -*+ (?P<assigned>{_NAME}) (?:\\?["'])? \]? [ \t]*+
        (?= (?: :[ \t]++ &?[A-Za-z][\w.\[\]<>?]*+ [ \t]++ (?==) | string [ \t]++ (?==) )?
            (?P<operator> := | => | <- | \+= | \?= | =(?![=~]) | :(?!:|//) ) )
    | < (?P<element>{_NAME}) > (?:<!\[CDATA\[)?
    | (?: \#define | (?<!\w)ENV ) [ \t]++ (?P<defined>{_NAME}) [ \t]++ (?![=:])
    | (?<![\w-]) -- (?P<option>{_NAME}) [ ]++ (?![-=:])
    | (?<!\w) (?: [sS]et|put|define|add ) \w*+ \( [ ]*+ ["'] (?P<keyed>{_NAME}) ["'] [ ]*+ ,
    | (?<!\w) [sS]et_? (?P<setter>[A-Za-z]\w*+) \( (?=[ ]*+["'])
    """,
    re.VERBOSE | re.ASCII,
)
_TARGET_GROUP_NAMES = ("assigned", "element", "defined", "option", "keyed", "setter")

# Syntax allowed before a value: a YAML anchor, a newline before a string, parentheses, and calls that wrap a constant.
_VALUE_PREFIX = re.compile(
    r"""
    [ \t]*+ (?: &(?P<anchor>\w++) [ \t]++ )? (?: \\?\s++ (?=["'][^\n:=]*+(?![:=])) )?
    (?: (?:new[ ])? [\w.]*? (?: \[\]byte | [Ss]tring | [Ss]tr | bytes | decode | atob | from | Secret )\( \s*+
      | \( \s*+
      | [\w.]*? (?: [gG]et[Ee]nv | environ\.get | getProperty | fetch | env ) \( ["'][\w.-]++["'] , \s*+
      | [\w.]++ [ ]++ (?: \|\| | \?\? | or ) [ ]++ (?=["']) ){0,4}
    """,
    re.VERBOSE | re.ASCII,
)
_STRING = re.compile(
    r"""
    (?P<prefix> [rRbBuUfF]{0,2} | [@$] )
    (?: (?P<fence> "{3} | '{3} | ` ) (?P<long> (?s:.*?) ) (?P=fence)
      | (?P<quote> \\?["'] ) (?P<short> (?: (?!(?P=quote)) (?:\\.|.) )*+ ) (?P=quote) )
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(
    r"""\s*+(?:\+|\.\.?|\|\|)\s*+(?=["'`$]|(?<!\.)[A-Za-z_])|[ \t]*+(?:\\\n\s*+)?(?=["'])"""
)
_STRING_CONTINUATION = re.compile(r"""\s*+(?=[rRbBfF]?["'])""")
_VARIABLE = re.compile(
    r"\$?([A-Za-z_]\w*+(?:(?:\.|->)[A-Za-z_]\w*+)*+)(?![(\[])", re.ASCII
)
_CONCATENATED_VARIABLE = re.compile(
    _VARIABLE.pattern + r"""(?=[ ]++(?:\+|\.\.?|\|\|)\s|[+.]["'$])""", re.ASCII
)
_UNQUOTED_VALUE = re.compile(
    r"""(?:\$\{[^\s{}]*+\}|[$%]\(\w++\)s?|[^\s"'`,;()<>\[\]{}&\\]|&(?!\w++=))++"""
)
_LINE_END = re.compile(r"""[ \t]*+(?:$|[\r\n,;}\])"'#]|//)""")
_YAML_BLOCK_SCALAR = re.compile(
    r"[|>][+-]?[ \t]*+\r?\n(?P<indent>[ \t]++)(?P<lines>.++(?:\n(?P=indent).*+)*+)"
)

_SHELL_PLACEHOLDER = r"[$#]\{([\w.-]++)(?::-?([^{}]*+))?\}|\{\{ *+([\w.]++) *+\}\}|[$%]\((\w++)\)s?|\$([A-Za-z_]\w*+)"
_FIELD = re.compile(_SHELL_PLACEHOLDER, re.ASCII)
_FORMAT_FIELD = re.compile(_SHELL_PLACEHOLDER + r"|\{([\w.]++)\}", re.ASCII)
_ALIAS = re.compile(rf"\*?({_NAME})", re.ASCII)

# Values are scanned for nested assignments. Limiting the depth keeps the running time linear.
_MAX_NESTING_DEPTH = 4


def _parse_interpolation(
    text: str, start: int, end: int, pattern: re.Pattern = _FIELD
) -> Iterator[ValueSegment]:
    """Split an interpolated value into literal and reference segments. ``$word`` may be either."""
    for match in pattern.finditer(text, start, end):
        if match.start() > start:
            yield ValueSegment(start, match.start())
        name = next(filter(None, match.groups()))
        default = match[2]
        is_unbracketed = match[5] is not None
        yield ValueSegment(
            *match.span(2 if default else 0), name, is_unbracketed or bool(default)
        )
        start = match.end()
    if end > start:
        yield ValueSegment(start, end)


def _parse_concatenation(text: str, pos: int, in_parens: bool) -> list[ValueSegment]:
    """Parse a concatenation of string literals and variables starting at ``pos``."""
    segments = []
    while operand := _STRING.match(text, pos) or _VARIABLE.match(text, pos):
        if operand.re is _VARIABLE:
            segments.append(ValueSegment(*operand.span(), operand[1], is_literal=False))
        else:
            pattern = _FORMAT_FIELD if set(operand["prefix"]) & set("fF$") else _FIELD
            segments += _parse_interpolation(
                text, *operand.span("long" if operand["fence"] else "short"), pattern
            )
        separator = (
            _CONCAT_OPERATOR.match(text, operand.end())
            or in_parens
            and _STRING_CONTINUATION.match(text, operand.end())
        )
        if not separator:
            break
        pos = separator.end()
    return segments


def _value(text: str, target: re.Match, prefix: re.Match) -> list[ValueSegment]:
    pos = prefix.end()
    after_colon = target["operator"] == ":"
    if (
        _STRING.match(text, pos)
        or _CONCATENATED_VARIABLE.match(text, pos)
        or "(" in prefix[0]
    ):
        return _parse_concatenation(text, pos, "(" in prefix[0])
    if after_colon and (block := _YAML_BLOCK_SCALAR.match(text, pos)):
        return [ValueSegment(*block.span("lines"))]
    token = _UNQUOTED_VALUE.match(text, pos)
    # Skip calls and subscripts. After a colon, a word followed by more text on the same line is treated as prose.
    if (
        not token
        or text.startswith(("(", "["), token.end())
        or after_colon
        and not _LINE_END.match(text, token.end())
    ):
        return []
    if alias := _ALIAS.fullmatch(token[0]):
        return [ValueSegment(*token.span(), alias[1])]
    return list(_parse_interpolation(text, *token.span()))


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in the order their targets appear in the text.

    Supports the assignment operators of common languages, JSON, YAML, TOML, INI and environment files,
    XML elements, macros, command-line options and setter calls. A ``value`` entry that follows a ``name``
    or ``key`` entry uses that entry's value as its target name.
    """
    pending_name, enclosing_ends = None, []
    for target in _ASSIGNMENT_TARGET.finditer(text):
        enclosing_ends = [end for end in enclosing_ends if end > target.end()]
        if len(enclosing_ends) > _MAX_NESTING_DEPTH:
            continue
        name = next(filter(None, target.group(*_TARGET_GROUP_NAMES)))
        # The operator is matched by lookahead because an apparent type annotation before it may be the real target.
        prefix = _VALUE_PREFIX.match(text, max(target.end(), target.end("operator")))
        segments = _value(text, target, prefix)
        enclosing_ends += [segment.end for segment in segments[-1:]]
        if target["operator"] == "+=":
            segments.insert(
                0, ValueSegment(*target.span("assigned"), name, is_literal=False)
            )
        if prefix["anchor"]:
            yield Assignment(prefix["anchor"], segments)
        yield Assignment(
            pending_name if pending_name and name.lower() == "value" else name, segments
        )
        is_name_entry = name.lower() in ("name", "key") and len(segments) == 1
        pending_name = (
            text[segments[0].start : segments[0].end] if is_name_entry else None
        )
