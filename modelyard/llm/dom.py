"""Parse HTML, including malformed markup, into a tree of block elements in linear time."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# The tags that set each node flag, followed by the class, id or role keywords that set it.
_TAGS_BY_FLAG = {
    "prose": "blockquote p pre",
    "h1": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td tfoot th thead tr",
    "figure": "figcaption figure",
    "section": "section",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "aside dialog footer menu nav",
    "form": "fieldset form legend",
}
_KEYWORDS_BY_FLAG = {
    "content": "article articlebody body content entry main post story text",
    "header": "hd head header masthead top topbar",
    "furniture": "bottom breadcrumb breadcrumbs complementary contentinfo copyright crumbs foot footer ft legal logo "
    "menu nav navbar navigation pager pagination rail side sidebar toolbar widget",
    "advert": "ad ads adsense advert advertisement adverts banner promo sponsor sponsored",
    "notice": "alert consent cookie cookies disclaimer gdpr modal notice overlay paywall popup",
    "comment": "comment comments discussion replies reply respond responses",
    "extra": "author byline meta more popular recommended related share sharing social tags teaser trending",
    "form": "login newsletter search signup subscribe",
}
NODE_FLAGS = tuple(
    dict.fromkeys(["run", "title", "set apart", *_TAGS_BY_FLAG, *_KEYWORDS_BY_FLAG])
)
FLAG_BITS = {flag: 1 << i for i, flag in enumerate(NODE_FLAGS)}

_TAG_BITS = {
    tag: FLAG_BITS[flag] for flag, tags in _TAGS_BY_FLAG.items() for tag in tags.split()
}
_TAG_BITS |= {
    tag: _TAG_BITS[tag] | FLAG_BITS["set apart"]
    for tag in "aside dialog footer form menu nav".split()
}
_KEYWORD_BITS = {
    word: FLAG_BITS[flag]
    for flag, words in _KEYWORDS_BY_FLAG.items()
    for word in words.split()
}

# HTML element categories: block-level, void, raw text (content is not markup), and ignored.
_BLOCK_TAGS = frozenset(
    [*_TAG_BITS, *"address body center details div hgroup hr section summary".split()]
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.I)
    for tag in "iframe noscript script style textarea title".split()
}
_IGNORED_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)

# The open blocks that each start tag implicitly closes. Every block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# These class names describe an element's topic or state, not its role in the layout.
_IGNORED_CLASS_NAME = re.compile(
    r"(?<![\w-])(?:category|tag|topic|has|with|no)[-_]\S*+"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the flag bitmask derived from an element's attributes, and whether they hide the element."""
    flags, hidden = 0, False
    for name, value in _ATTRIBUTE.findall(attributes):
        if (name := name.lower()) in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD.findall(_IGNORED_CLASS_NAME.sub("", value)):
                flags |= _KEYWORD_BITS.get(word.lower(), 0)
        hidden |= name == "hidden" or (
            name == "style" and bool(_INVISIBLE_STYLE.search(value))
        )
    return flags, hidden


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text)) if "&" in text else text


@dataclass
class DomTree:
    """The nodes of a page in document order: a root, the block elements, and their text runs as leaves."""

    parents: list[int] = field(default_factory=lambda: [0])
    marks: list[int] = field(default_factory=lambda: [0])
    texts: list[str] = field(default_factory=lambda: [""])
    linked: list[int] = field(default_factory=lambda: [0])

    def add(self, parent: int, flags: int, text: str = "", link_chars: int = 0) -> int:
        """Append a node and return its index. ``link_chars`` is the number of its text characters inside links."""
        self.parents.append(parent)
        self.marks.append(flags)
        self.texts.append(text)
        self.linked.append(link_chars)
        return len(self.parents) - 1


class _OpenElement(NamedTuple):
    """An open element. ``node`` is its nearest block, which is at ``level`` in the stack of open elements."""

    tag: str
    node: int
    level: int
    inline_marks: int
    in_link: bool
    hidden: bool


class _TreeBuilder:
    def __init__(self) -> None:
        self.tree, self.title = DomTree(), ""
        self._stack = [_OpenElement("", 0, 0, 0, False, False)]
        self._levels: dict[str, list[int]] = defaultdict(list)
        self._run: list[tuple[str, _OpenElement]] = []

    def is_within(self, tag: str) -> bool:
        return bool(self._levels.get(tag))

    def text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].hidden:
            self._run.append((_decode_entities(raw_text), self._stack[-1]))

    def end_run(self) -> None:
        run, self._run = self._run, []
        if run and (
            text := " ".join("".join([fragment for fragment, _ in run]).split())
        ):
            flags, link_chars = -1, 0
            for fragment, parent in run:
                if not fragment.isspace():
                    flags &= parent.inline_marks
                    link_chars += len(fragment) * parent.in_link
            flags |= FLAG_BITS["run"] | FLAG_BITS["title"] * (
                3 * len(text) >= len(self.title) and text in self.title
            )
            self.tree.add(self._stack[-1].node, flags, text, min(link_chars, len(text)))

    def _close_from(self, level: int) -> None:
        while len(self._stack) > level:
            self._levels[self._stack.pop().tag].pop()

    def start(self, tag: str, attributes: str) -> None:
        if is_block := tag in _BLOCK_TAGS:
            self.end_run()
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._stack[self._stack[-1].level].tag in tags_to_close:
                self._close_from(self._stack[-1].level)
        if tag in _VOID_TAGS or (tag in _IGNORED_TAGS and attributes.endswith("/")):
            self.text(" " if tag == "br" else "")
            return
        parent, level = self._stack[-1], len(self._stack)
        flags, hidden = _parse_attributes(attributes)
        in_link = parent.in_link or tag == "a"
        hidden = hidden or parent.hidden or tag in _IGNORED_TAGS
        if is_block:
            node = self.tree.add(
                parent.node, flags | parent.inline_marks | _TAG_BITS.get(tag, 0)
            )
            self._stack.append(_OpenElement(tag, node, level, 0, in_link, hidden))
        else:
            self._stack.append(
                _OpenElement(
                    tag,
                    parent.node,
                    parent.level,
                    flags | parent.inline_marks,
                    in_link,
                    hidden,
                )
            )
        self._levels[tag].append(level)

    def end(self, tag: str) -> None:
        if is_block := tag in _BLOCK_TAGS:
            self.end_run()
        # An inline element's end tag never closes a block.
        if (levels := self._levels.get(tag)) and (
            is_block or tag in _IGNORED_TAGS or levels[-1] > self._stack[-1].level
        ):
            self._close_from(levels[-1])


def read_html(html: str) -> DomTree:
    """Parse a page into a tree of visible blocks, decoding entities and collapsing whitespace in each text run."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            builder.start(tag, attributes)
        # A self-closing slash is ignored on raw text elements, except inside SVG, which is XML.
        elif not (attributes.endswith("/") and builder.is_within("svg")):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            if tag == "title" and not builder.title:
                builder.title = " ".join(
                    _decode_entities(html[markup.end() : position]).split()
                )
    builder.text(html[position:])
    builder.end_run()
    return builder.tree
