"""Tests for main text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import itertools
import random

import pytest

from modelyard.llm.dom import read_html
from modelyard.llm.layouts import MAIN_TEXT_MARKER, generate_random_page
from modelyard.llm.main_text import (
    decode_tree,
    extract_main_text,
    predict_main_texts,
    train_extractor,
)
from modelyard.sources.tables import literal_table
from tests.llm.corpus import prose, with_clashing_columns
from tests.support import assert_same_rows

BLOCKS = [
    "Tides & harbours",
    f"{prose(1, 60)}.",
    "Low water",
    f"See the tables for {prose(2, 30)}.",
    "Yes.",
]
HEADLINE = "<h1>Tides &amp;\n harbours</h1>"
BODY = (
    f"<p>{BLOCKS[1]}<h2>Low water</h2>"
    f"<p>See <a href='/t?a>b'>the <b>tab</b>les</a> for {prose(2, 30)}.</p><p>Yes.</p>"
)
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{prose(n, 2)}</a>" for n in range(5))
    + "</ul>"
)
OTHER_TEXT = f"{prose(9, 35)}."
LAYOUTS = [
    f"<header><h1>The Site</h1><nav>{LINKS}</nav></header><main><article>{HEADLINE}{BODY}</article>"
    f"<section id=comments><h3>Comments</h3><article><p>{OTHER_TEXT * 4}</p></article></section></main>"
    f"<aside><p>{OTHER_TEXT}</p></aside><footer>&copy; {OTHER_TEXT}</footer>",
    f"<div id=top>{LINKS}</div><div class=cookieBanner><p>{OTHER_TEXT}</p><button>OK</button></div>"
    "<div class='page has-sidebar'>"
    f"<div class=post>{HEADLINE}<div class=ad-slot>{OTHER_TEXT}</div>{BODY}</div><div class=sidebar><p>{OTHER_TEXT}</div></div>"
    f"<div class=comment-list><div><p>{OTHER_TEXT}</p></div></div><div class=site-footer>{OTHER_TEXT}</div>",
    f"<div class=c1>{LINKS}</div><div class=c2><div class=c3>{HEADLINE}{BODY}</div>"
    f"<div class=c4><h3>More</h3>{LINKS}</div></div><div class=c5>All rights reserved.</div>",
    f"<article><header>{HEADLINE}</header><div class=entry-content>{BODY}<p style='display: none'>{OTHER_TEXT}</p></div>"
    f"<form><p>{OTHER_TEXT}</p><input></form><div class=share><a href=#>Share</a></div><footer>{OTHER_TEXT}</footer></article>",
    f"<table><tr><td>{LINKS}<td>{HEADLINE}{BODY}<tr><td colspan=2>&copy; The Site</table>",
    f"<nav>{LINKS}</nav>{HEADLINE}{BODY}<footer>{OTHER_TEXT}</footer>",
]
PAGES = [
    f"<!DOCTYPE html><title>Tides &amp; harbours - The Site</title><script>a='<p>x'</script><body>{body}"
    for body in LAYOUTS
]


def make_pages(spark, rows):
    return with_clashing_columns(
        literal_table(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(make_pages(spark, []))


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "a<br>b<!-- <p>c --> <i>d</i>e<hr>f &lt;p&gt; &#x41;&nbsp;&amp;lt;",
            ["a b de", "f <p> A &lt;"],
        ),
        (
            "<P>1 < 2<p><b>open<li>one<li>two</div></b>tail",
            ["1 < 2", "open", "one", "two", "tail"],
        ),
        (
            "<style>p{}</STYLE><svg><text>x</text></svg><svg/>seen<span hidden>no</span><script>never closed",
            ["seen"],
        ),
        ("<p title='a>b' x=\"'\">text<![if !IE]><a href='", ["text"]),
        ("<script data-u=/a/>hidden()</script><svg><title/></svg>seen", ["seen"]),
        (
            "&#" + "9" * 5000 + ";<div>" * 2 + "<div>" * 50_000 + "deep",
            ["�", ";", "deep"],
        ),
    ],
    ids=["inline", "unclosed", "unseen", "attributes", "slashes", "extreme"],
)
def test_malformed_html_is_parsed_into_blocks(html, blocks):
    assert [text for text in read_html(html).texts if text] == blocks


def test_decode_tree_finds_best_consistent_labelling():
    tree = read_html("<div><p>a<p>b</div><div><div></div>c</div>")
    rng = random.Random(0)
    nodes = range(len(tree.parents))
    children = [
        [child for child in nodes[1:] if tree.parents[child] == node] for node in nodes
    ]
    consistent_labellings = [
        list(labels)
        for labels in itertools.product([False, True], repeat=len(nodes))
        if all(
            tree.texts[node]
            or labels[node] == any(labels[child] for child in children[node])
            for node in nodes
        )
    ]
    for _ in range(200):
        log_odds = [rng.gauss(0, 1) for _ in nodes]
        assert decode_tree(tree, log_odds) == max(
            consistent_labellings,
            key=lambda labels: sum(itertools.compress(log_odds, labels)),
        )


@pytest.mark.parametrize(
    "page", PAGES, ids=["tags", "names", "neither", "inside", "table", "flat"]
)
def test_extracts_article_from_handwritten_layouts(model, page):
    assert predict_main_texts(model, [page]) == ["\n\n".join(BLOCKS)]


@pytest.mark.parametrize(
    "article, chapter",
    [
        ("", "id=discussion"),
        ("", "id=side-effects"),
        ("", "id=popular-culture"),
        ('class="post category-social"', ""),
    ],
)
def test_keeps_content_with_boilerplate_like_id_or_class(model, article, chapter):
    blocks = [
        "Tides",
        f"{prose(1, 50)}.",
        f"{prose(2, 40)}.",
        "What follows",
        f"{prose(3, 45)}.",
        f"{prose(4, 50)}.",
    ]
    content = "<h2>{}</h2><p>{}<p>{}</p><section {name}><h2>{}</h2><p>{}<p>{}</section>".format(
        *blocks, name=chapter
    )
    comments = f"<section id=comments><h3>Comments</h3><div><b>Kim</b><p>{OTHER_TEXT}</div></section>"
    page = f"<nav>{LINKS}</nav><article {article}>{content}{comments}</article><footer>{OTHER_TEXT}</footer>"
    assert predict_main_texts(model, [page]) == ["\n\n".join(blocks)]


def test_held_out_layouts_are_extracted_accurately(model):
    pages = [generate_random_page(seed) for seed in range(10**6, 10**6 + 200)]
    n_main_text_letters = sum(
        text.count(MAIN_TEXT_MARKER) for page in pages for text in read_html(page).texts
    )
    extracted_letters = [
        letter
        for text in predict_main_texts(model, pages)
        for letter in text
        if letter.isalpha()
    ]
    assert extracted_letters.count(MAIN_TEXT_MARKER) > 0.97 * max(
        n_main_text_letters, len(extracted_letters)
    )


def test_returns_one_row_per_edge_case_page(spark):
    paragraphs = [f"{prose(seed, 30)}." for seed in range(6000)]
    long_page = (
        f"<nav>{LINKS}</nav><article>{HEADLINE}<p>{'<p>'.join(paragraphs)}</article>"
    )
    blocks_by_html = {
        None: [],
        "": [],
        f"<nav>{LINKS}</nav>": [],
        PAGES[0]: BLOCKS,
        long_page: [BLOCKS[0], *paragraphs],
    }
    rows = [
        *((page_id, "u", html) for page_id, html in enumerate(blocks_by_html)),
        (None, None, PAGES[0]),
        (3, "u", PAGES[0]),
    ]
    pages = make_pages(spark, rows).withColumnRenamed("words", "text")
    expected = [
        (page_id, url, "\n\n".join(blocks_by_html[html])) for page_id, url, html in rows
    ]
    assert_same_rows(extract_main_text(pages, train_extractor(pages)), expected)
