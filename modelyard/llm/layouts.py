"""Generate random page layouts with known main text as synthetic training data for the extractor.

Crawled pages are unlabelled, and those that can be labelled from an ``article`` element all have
semantic markup. These layouts cover the other cases: pages with only descriptive class names, with none,
or with misleading ones. The node features ignore wording, so the text is filler that repeats one marker
letter in the main text and another in the boilerplate.
"""

from __future__ import annotations

import random
from collections.abc import Callable

MAIN_TEXT_MARKER = "x"
_BOILERPLATE_MARKER = "o"

# Article section ids that resemble the names of layout elements.
_MISLEADING_NAMES = "discussion side-effects social-life legal-status top-speed alert-levels search-methods".split()


class _LayoutGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        # The probabilities that this site uses a semantic tag and a descriptive class name, respectively.
        self.tags, self.names = self.random.choice(
            [(1, 1), (1, 0.3), (0.5, 0.7), (0, 1), (0, 0.5), (0, 0)]
        )
        self.paragraph_tag = "p" if self.chance(0.85) else "div"

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def several(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            builder()
            for builder in self.random.sample(builders, len(builders))
            if self.chance(probability)
        )

    def words(self, median_words: float, marker: str = _BOILERPLATE_MARKER) -> str:
        return " ".join(
            [marker * self.random.randint(4, 7)]
            * (1 + int(median_words * self.random.lognormvariate(0, 0.8)))
        )

    def prose(self, median_words: float, marker: str = _BOILERPLATE_MARKER) -> str:
        link = (
            f" <a>{self.words(2, marker)}</a> {self.words(median_words / 4, marker)}"
            if self.chance(0.2)
            else ""
        )
        return self.words(median_words, marker) + link + "." * self.chance(0.9)

    def paragraph(
        self, median_words: float = 20, marker: str = _BOILERPLATE_MARKER
    ) -> str:
        return f"<{self.paragraph_tag}>{self.prose(median_words, marker)}</{self.paragraph_tag}>"

    def remark(self) -> str:
        return (
            self.several(self.paragraph, 1, 2) if self.chance(0.5) else self.prose(12)
        )

    def box(self, tag: str, class_name: str, inner_html: str) -> str:
        tag = tag if self.chance(self.tags) else "div"
        inner_html = f"<div>{inner_html}</div>" if self.chance(0.15) else inner_html
        return f'<{tag} class="{class_name * self.chance(self.names)}">{inner_html}</{tag}>'

    def heading(self) -> str:
        return f"<h3>{self.words(2)}</h3>" * self.chance(0.6)

    def links(self, median_words: float) -> str:
        item_template = self.random.choice(
            [
                "<li><a>{}</a></li>",
                "<li><a>{}</a></li>",
                "<a>{}</a> | ",
                "<p><a>{}</a></p>",
            ]
        )
        items = self.several(
            lambda: item_template.format(self.words(median_words)), 2, 6
        )
        return f"<ul>{items}</ul>" if item_template.startswith("<li>") else items

    def menu(self) -> str:
        return self.box("nav", "menu", self.links(1))

    def masthead(self) -> str:
        logo_template = self.random.choice(
            ["<h1><a>{}</a></h1>", "<h1>{}</h1>", "<div>{}</div>", "<a>{}</a>"]
        )
        return self.box(
            "header",
            "header",
            logo_template.format(self.words(2))
            + self.some(0.4, self.menu, lambda: self.paragraph(6)),
        )

    def advert(self) -> str:
        return self.box(
            self.random.choice(["div", "div", "aside"]),
            "ad",
            self.remark() + f"<a>{self.words(3)}</a>" * self.chance(0.5),
        )

    def notice(self) -> str:
        return self.box("div", "notice", self.remark())

    def form(self) -> str:
        return self.box("form", "newsletter", self.heading() + self.remark())

    def related(self) -> str:
        def build_teaser() -> str:
            return self.box(
                "article", "post", f"<h3><a>{self.words(6)}</a></h3>{self.paragraph()}"
            )

        inner_html = (
            self.links(6) if self.chance(0.7) else self.several(build_teaser, 2, 3)
        )
        return self.box(
            self.random.choice(["aside", "section"]),
            "related",
            self.heading() + inner_html,
        )

    def comments(self) -> str:
        tag = self.random.choice(["article", "div", "li"])
        class_name = self.random.choice(["comment", "comment text", ""])
        author_template = self.random.choice(
            ["", "<div>{}</div>", "<b>{}</b>", "<p><a>{}</a></p>"]
        )
        thread = self.several(
            lambda: self.box(
                tag,
                class_name,
                author_template.format(self.words(2)) + self.paragraph(35),
            ),
            1,
            5,
        )
        return self.box("section", "comments", self.heading() + thread)

    def sidebar(self) -> str:
        return self.box(
            "aside",
            "sidebar",
            self.heading() + self.some(0.55, self.remark, self.related, self.advert),
        )

    def footer(self) -> str:
        return self.box("footer", "footer", self.remark() + self.some(0.3, self.menu))

    def chapter(self, median_words: float) -> str:
        section_id = self.random.choice(_MISLEADING_NAMES) * self.chance(0.5)
        tag = "section" if self.chance(0.75) else "div"
        paragraphs = self.several(
            lambda: f"<p>{self.prose(median_words, MAIN_TEXT_MARKER)}</p>", 1, 4
        )
        return f'<{tag} id="{section_id}"><h2>{self.words(3, MAIN_TEXT_MARKER)}</h2>{paragraphs}</{tag}>'

    def story_block(self, median_words: float) -> str:
        def fill_template(template: str, words_per_field: float) -> str:
            return template.format(
                *(self.prose(words_per_field, MAIN_TEXT_MARKER) for _ in range(4))
            )

        block_builders = [
            lambda: f"<h2>{self.words(4, MAIN_TEXT_MARKER)}</h2>",
            lambda: self.paragraph(2, MAIN_TEXT_MARKER),
            lambda: fill_template("<ul><li>{}</li><li>{}</li><li>{}</li></ul>", 7),
            lambda: fill_template(
                self.random.choice(
                    ["<blockquote><p>{}</p></blockquote>", "<pre>{}</pre>"]
                ),
                20,
            ),
            lambda: fill_template(
                "<table><tr><td>{}</td><td>{}</td></tr><tr><td>{}</td><td>{}</td></tr></table>",
                2,
            ),
            lambda: fill_template("<figure><figcaption>{}</figcaption></figure>", 8),
            lambda: self.chapter(median_words),
        ]
        if self.chance(0.07):
            return self.random.choice(
                [self.advert, self.advert, self.related, self.form, self.notice]
            )()
        return (
            self.random.choice(block_builders)()
            if self.chance(0.3)
            else self.paragraph(median_words, MAIN_TEXT_MARKER)
        )

    def story(self, title: str) -> str:
        median_words = self.random.choice([8, 25, 50, 90])
        headline = self.random.choice(
            [f"<h1>{title}</h1>"] * 6 + [f"<h2>{title}</h2>", ""]
        )
        headline += f'<div class="byline">{self.words(4)}</div>' * self.chance(
            0.25 * self.names
        )
        headline = (
            self.box("header", "entry header", headline)
            if self.chance(0.2)
            else headline
        )

        def build_passage() -> str:
            return self.paragraph(median_words, MAIN_TEXT_MARKER) + self.several(
                lambda: self.story_block(median_words), 0, 9
            )

        body = (
            self.several(lambda: self.box("section", "text", build_passage()), 1, 2)
            if self.chance(0.35)
            else build_passage()
        )
        tag = "article" if self.chance(0.8) else "div"
        return self.box(
            tag,
            "post",
            headline + body + self.some(0.1, self.related, self.comments, self.footer),
        )

    def page(self) -> str:
        title = self.words(7, MAIN_TEXT_MARKER)
        content = (
            self.some(0.2, self.advert, self.menu)
            + self.story(title)
            + self.some(0.3, self.comments, self.related, self.form)
        )
        content = self.box("main", "content", content) if self.chance(0.5) else content
        content = self.some(0.2, self.sidebar) + content + self.some(0.4, self.sidebar)
        content = (
            self.box("div", self.random.choice(["", "main", "with-sidebar"]), content)
            if self.chance(0.4)
            else content
        )
        body = (
            self.some(0.5, self.masthead, self.menu, self.notice, self.advert)
            + content
            + self.some(0.6, self.footer, self.notice)
        )
        if self.chance(0.06):
            cells = f"<td>{self.links(1)}</td><td>{self.story(title)}</td>"
            body = f"<table><tr><td>{self.words(3)}</td></tr><tr>{cells}</tr><tr><td>{self.remark()}</td></tr></table>"
        body = f"<form>{body}</form>" if self.chance(0.03) else body
        return f"<title>{title * self.chance(0.8)}{f' | {self.words(1)}' * self.chance(0.5)}</title><body>{body}</body>"


def generate_random_page(seed: int) -> str:
    """Generate an HTML page in which all main-text blocks, and no others, begin with ``MAIN_TEXT_MARKER``."""
    return _LayoutGenerator(seed).page()
