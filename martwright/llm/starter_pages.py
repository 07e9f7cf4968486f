"""A small dataset of HTML pages and their main text, for bootstrapping the block classifier until you have your own.

All pages are synthetic, generated from a seed in a variety of layouts whose semantic markup may be accurate,
missing or misleading.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import cycle, islice, product
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martwright.llm.starter_labels import CODE_WORDS

# Maps each page part to the HTML element and CSS class that identify it in pages with semantic markup.
PAGE_PARTS = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "ad"),
    "main": ("main", "content"),
    "article": ("article", "post"),
    "title": ("header", "entry-header"),
    "form": ("form", "subscribe"),
    "more": ("aside", "related"),
    "comments": ("aside", "comments"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
}
NAMING_STYLES = ("element", "class", "mixed", "none")
BODY_LAYOUTS = ("flat", "sections", "wrapped", "split", "note")
# Wrappers that can enclose a whole page, even if their tag or class suggests boilerplate.
PAGE_WRAPPERS = {
    "bare": "{}",
    "form": "<form>{}</form>",
    "named": '<div class="page with-sidebar">{}</div>',
}


@dataclass
class _PageWriter:
    """Generates one HTML page and records its main text blocks in ``content``."""

    random: Random
    naming: str
    body: str
    frame: str
    content: list[str] = field(default_factory=list)

    @property
    def words(self) -> int:
        return sum(len(block.split()) for block in self.content)

    @property
    def names_all(self) -> bool:
        return self.naming in ("element", "class")

    def maybe(self, probability: float, html: str) -> str:
        return html if self.random.random() < probability else ""

    def prose(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(CODE_WORDS, k=self.random.randint(min_words, max_words))
        )

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.prose(1, max_words).title()}</a>'

    def links(self, max_words: int) -> str:
        return f"<ul>{''.join(f'<li>{self.link(max_words)}</li>' for _ in range(self.random.randint(2, 4)))}</ul>"

    def part(
        self,
        name: str,
        inner_html: str,
        probability: float = 1.0,
        naming: str | None = None,
    ) -> str:
        naming, (element, css_class) = naming or self.naming, PAGE_PARTS[name]
        if naming == "mixed":
            naming = self.random.choice(["element", "class", "none"])
        tag, attribute = {
            "element": (element, ""),
            "class": ("div", f' class="{css_class}"'),
            "none": ("div", ""),
        }[naming]
        return self.maybe(probability, f"<{tag}{attribute}>{inner_html}</{tag}>")

    def kept(
        self, tag: str, min_words: int, max_words: int, linked: float = 0.0
    ) -> str:
        """Generate and record a main text block that ends in link text with probability ``linked``."""
        plain_text = self.prose(min_words, max_words)
        link_text = self.maybe(linked, self.prose(1, 6))
        self.content.append(f"{plain_text} {link_text}".strip())
        return f'<{tag}>{plain_text} <a href="/">{link_text}</a></{tag}>'

    def insert(self, name: str, inner_html: str, probability: float) -> str:
        """Generate optional in-article boilerplate that is identifiable only by its tag or class."""
        return (
            ""
            if self.naming == "none"
            else self.part(
                name, inner_html, probability, self.random.choice(NAMING_STYLES[:2])
            )
        )

    def paragraphs(self, max_paragraphs: int) -> str:
        tag = self.random.choice(["p", "p", "p", "div"])
        html = ""
        for index in range(self.random.randint(1, max_paragraphs)):
            length_ranges = [(8, 30), (30, 90), (30, 90), (60, 400)] + [(1, 6)] * (
                index > 0
            )
            html += self.kept(tag, *self.random.choice(length_ranges), linked=0.25)
            if self.random.random() < 0.1:
                html += f"<ul>{self.kept('li', 1, 9)}{self.kept('li', 1, 9, linked=0.2)}</ul>"
            html += self.insert("advert", self.prose(2, 60), 0.08)
        return html

    def section(self) -> str:
        section_id = self.random.choice(
            ["", "background", "related-work", "discussion"]
        )
        tag = self.random.choice(["section", "div"]) if self.names_all else "section"
        return f'<{tag} id="{section_id}">{self.kept("h2", 1, 5)}{self.paragraphs(3)}</{tag}>'

    def title(self) -> str:
        if self.random.random() < 0.2:
            return ""
        title = (
            self.kept("h1", 0, 0, linked=1)
            if self.random.random() < 0.2
            else self.kept("h1", 1, 14)
        )
        return (
            self.insert(
                "title",
                f"{title}<p>{self.prose(1, 6)} {self.maybe(0.5, self.link())}</p>",
                0.3,
            )
            or title
        )

    def story(self) -> str:
        html = self.title()
        if self.body == "note":
            length_range = (1, 8) if self.names_all else (25, 60)
            return html + "".join(
                self.kept("p", *length_range, linked=0.3)
                for _ in range(self.random.randint(1, 3))
            )
        if self.body == "wrapped":
            return html + self.part(
                "main",
                self.paragraphs(7),
                naming="none" if self.naming == "none" else "class",
            )
        if self.body == "split":
            wrapper = (
                "<div>{}</div>" if self.names_all else "<blockquote>{}</blockquote>"
            )
            return html + "".join(
                wrapper.format(self.paragraphs(4))
                for _ in range(self.random.randint(2, 5))
            )
        if self.body == "sections":
            return (
                html
                + self.paragraphs(2)
                + "".join(self.section() for _ in range(self.random.randint(1, 3)))
            )
        return html + self.paragraphs(8)

    def comments(self, is_named: bool = True) -> str:
        """Generate comments. Those without semantic markup are short unless they follow a long, marked-up article."""
        can_be_long = is_named or self.names_all and self.words > 80
        max_words = self.random.choice([30, 200]) if can_be_long else 30
        tag = self.random.choice(
            ["div", "article" if is_named else "div", "li" if can_be_long else "div"]
        )
        replies = (
            f"<{tag}>{self.maybe(0.7, f'<p>{self.link()} {self.prose(0, 3)}</p>')}<p>{self.prose(3, max_words)}</p></{tag}>"
            for _ in range(self.random.randint(1, 4))
        )
        return self.maybe(0.6, f"<h3>{self.prose(1, 2)}</h3>") + "".join(replies)

    def teaser(self, naming: str | None = None) -> str:
        headline = self.maybe(0.6, f"<h3>{self.link(8)}</h3>")
        return self.part(
            "article", f"{headline}<p>{self.prose(8, 45)}</p>", self.words > 90, naming
        )

    def article(self) -> str:
        html = (
            self.story()
            + self.insert("form", self.prose(1, 15), 0.15)
            + self.maybe(0.15, self.links(8))
        )
        html += self.insert("more", f"<h3>{self.prose(1, 3)}</h3>{self.links(8)}", 0.2)
        html += self.insert("comments", self.comments(), 0.12)
        if self.naming == "element" and self.random.random() < 0.15:
            return f'<article class="post comments-open">{html}</article>'
        if (
            self.naming != "none"
            and self.body != "note"
            and self.random.random() < 0.25
        ):
            return f"<main>{html}{self.maybe(0.7, self.teaser('element'))}</main>"
        return self.part("article", html)

    def page(self) -> str:
        main_html = (
            self.article() if not self.names_all or self.random.random() < 0.92 else ""
        )
        if main_html:
            unnamed_comments = self.part(
                "comments", self.comments(is_named=False), 0.4, "none"
            )
            main_html += (
                self.insert("comments", self.comments(), 0.25) or unnamed_comments
            )
            main_html = (
                self.part(
                    "main", main_html, 0 if main_html.startswith("<main>") else 0.4
                )
                or main_html
            )
        widget = self.random.choice(
            [self.links(8), self.teaser(), f"<p>{self.prose(3, 30)}</p>{self.links(3)}"]
        )
        sidebar = self.part(
            "sidebar", f"<h3>{self.prose(1, 3)}</h3>{widget}", 0.5 if main_html else 0
        )
        tag = self.random.choice(["p", "h1"])
        logo = f"<{tag}>{self.random.choice([self.link(), self.prose(1, 4)])}</{tag}>"
        tagline = self.maybe(0.6, f"<p>{self.prose(1, 8)}</p>")
        header_parts = [
            self.part(
                "notice", f"{self.prose(4, 25)} {self.maybe(0.6, self.link())}", 0.3
            ),
            self.part(
                "header", logo + tagline, 0.6, "element" if tag == "h1" else None
            ),
            self.part("menu", self.links(2), 0.7),
            self.part("advert", self.prose(1, 20), 0.4),
        ]
        footer = self.part(
            "footer", f"<p>{self.prose(2, 20)}</p>{self.maybe(0.5, self.link())}", 0.8
        )
        wrapped_html = PAGE_WRAPPERS[self.frame].format(
            self.random.choice([main_html + sidebar, sidebar + main_html])
        )
        return (
            f"<html><body>{''.join(header_parts)}{wrapped_html}{footer}</body></html>"
        )


def generate_labelled_pages(
    spark: SparkSession, rows: int = 960, seed: int = 0
) -> DataFrame:
    """Generate pages with columns ``html``, ``main_text`` and ``layout`` (naming style, body layout and wrapper)."""
    rng, pages = Random(seed), []
    for layout in islice(
        cycle(product(NAMING_STYLES, BODY_LAYOUTS, PAGE_WRAPPERS)), rows
    ):
        writer = _PageWriter(rng, *layout)
        pages.append(
            {
                "html": writer.page(),
                "main_text": "\n\n".join(writer.content),
                "layout": " ".join(layout),
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(pages))
