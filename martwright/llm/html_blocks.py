"""Parse an HTML page into a flat list of text blocks with shallow features for boilerplate detection.

This module does not classify blocks. Names in the markup are unreliable (``sidebar-right`` may be the sidebar or
a wrapper around the whole page), so they are only encoded as numeric features for a classifier.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa

TEXT_FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)
POSITION_FEATURES = (
    "salience",
    "levels_from_lead",
    "blocks_after_lead",
    "marks_from_lead",
)
MARKUP_FEATURES = (
    "heading",
    "mark",
    "trust",
    "chrome_apart",
    "header_apart",
    "doubtful_apart",
    "articles_apart",
)
FEATURES = TEXT_FEATURES + POSITION_FEATURES + MARKUP_FEATURES
BLOCKS_TYPE = (
    f"array<struct<text: string, {', '.join(f'{name}: double' for name in FEATURES)}>>"
)

HEADINGS = {"h1": 2, "h2": 1, "h3": 1, "h4": 1, "h5": 1, "h6": 1}
CONTAINER_TAGS = set(
    "article aside body dialog div footer form header html main menu nav td".split()
)
# Elements that are closed by the next start tag of the same name if their end tag is missing.
IMPLICITLY_CLOSED_TAGS = set("dd dt li p td th tr".split())
OTHER_BLOCK_TAGS = set(
    """address blockquote caption details dl fieldset figcaption figure ol pre section summary table
    ul""".split()
)
# Elements whose content is not readable page text.
IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Keywords in tag names and class, id and role attributes that indicate page chrome (boilerplate).
CHROME_WORDS = set(
    """ad ads advert advertisement aside banner breadcrumb breadcrumbs byline comment comments
    complementary consent contentinfo cookie cookies dialog footer form masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo replies reply sidebar sponsor sponsored subscribe toolbar""".split()
)
# Keywords used for both boilerplate and article sections.
AMBIGUOUS_WORDS = set("alert discussion related responses share social widget".split())
# How strongly each keyword suggests that an element contains the main content.
CONTENT_HINT_SCORES = {
    "content": 1,
    "main": 1,
    "article": 2,
    "entry": 2,
    "post": 2,
    "story": 2,
}

_ELEMENTS = (
    set(HEADINGS)
    | CONTAINER_TAGS
    | IMPLICITLY_CLOSED_TAGS
    | OTHER_BLOCK_TAGS
    | IGNORED_TAGS
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects very long integer strings. Character references over eight digits are outside Unicode anyway.
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)

# Group salience weights: by content hint score, for following a title, and for being inside a boilerplate
# element with or without evidence of main content.
_MARK_WEIGHTS = (1, 3, 3.5)
_TITLE_WEIGHT = 2
_VOUCHED_WEIGHT = 0.5
_CHROME_WEIGHT = 0.02
_ARTICLE_WORDS = 100


@dataclass(eq=False, slots=True)
class _Element:
    """A DOM element. ``hints`` counts the chrome, header, ambiguous and article elements from the root to this one.

    ``mark`` is the highest ``CONTENT_HINT_SCORES`` value on that path; ``is_marked`` is set if it has its own score.
    """

    tag: str = ""
    parent: _Element | None = None
    depth: int = 0
    hints: tuple[int, ...] = (0, 0, 0, 0)
    is_marked: bool = False
    mark: int = 0
    is_read: bool = True
    is_vouched: bool = False
    blocks: int = 0
    words: int = 0
    trust: float = 1.0

    @property
    def kind(self) -> tuple[int, ...]:
        """The element's hint counts and content hint score, excluding the ambiguous count."""
        chrome, headers, _, articles = self.hints
        return chrome, headers, articles, self.mark


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element | None


def _create_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    labels = (
        ""
        if tag in ("html", "body")
        else " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    )
    names = [
        {tag},
        *(
            {word.lower() for word in _NAME_WORD.findall(label)}
            for label in labels.split()
        ),
    ]
    words = set().union(*names)
    hint_words = (
        word
        for name in names
        if name.isdisjoint(CHROME_WORDS) and "header" not in name
        for word in name
    )
    hint_score = max(
        (CONTENT_HINT_SCORES.get(word, 0) for word in hint_words), default=0
    )
    is_article = tag == "article" or hint_score == 2 > parent.mark
    flags = (
        not words.isdisjoint(CHROME_WORDS),
        "header" in words,
        not words.isdisjoint(AMBIGUOUS_WORDS),
        is_article,
    )
    hints = tuple(map(sum, zip(parent.hints, flags))) if any(flags) else parent.hints
    is_hidden = (
        tag in IGNORED_TAGS
        or "hidden" in attributes
        or _INVISIBLE.search(attributes.get("style") or "")
    )
    is_visible = parent.is_read and not is_hidden
    return _Element(
        tag,
        parent,
        parent.depth + 1,
        hints,
        hint_score > 0,
        max(parent.mark, hint_score),
        is_visible,
    )


class _BlockParser(HTMLParser):
    """HTML parser that starts a new text block at every block-level tag."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_Block] = []
        self.elements = [_Element()]
        self.open = self.elements[:]
        self.open_tags = Counter()
        self.link_depth = self.linked_words = 0
        self.parts: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.link_depth = len(self.open) if "href" in dict(attrs) else 0
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in _ELEMENTS:
            if tag not in IGNORED_TAGS:
                self.end_block()
                if (
                    self.open[-1].tag == "p"
                    or self.open[-1].tag == tag
                    and tag in IMPLICITLY_CLOSED_TAGS
                ):
                    self.handle_endtag(self.open[-1].tag)
            self.elements.append(_create_element(tag, dict(attrs), self.open[-1]))
            self.open.append(self.elements[-1])
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            if tag not in IGNORED_TAGS:
                self.end_block()
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self.open.pop().tag
                self.open_tags[closed_tag] -= 1
        elif tag == "p":
            self.end_block()
        if tag == "a" or self.link_depth > len(self.open):
            self.link_depth = 0

    def handle_data(self, data: str) -> None:
        if self.open[-1].is_read:
            self.place = self.open[-1]
            self.parts.append(data)
            self.linked_words += len(data.split()) if self.link_depth else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if words := "".join(self.parts).split():
            self.blocks.append(
                _Block(
                    " ".join(words),
                    len(words),
                    min(self.linked_words / len(words), 1),
                    self.place,
                )
            )
            self.place.blocks += 1
            self.place.words += max(len(words) - self.linked_words, 0)
        self.parts, self.linked_words = [], 0


def _summarise_elements(elements: list[_Element]) -> None:
    """Aggregate block and word counts up the tree, and reduce ``trust`` inside boilerplate elements.

    The penalty is smaller if the element contains a title or content hint or, on pages without hints, enough text.
    """
    for element in reversed(elements[1:]):
        element.is_vouched |= element.blocks > 0 and (
            element.tag == "h1" or element.is_marked
        )
        element.parent.is_vouched |= element.is_vouched
        element.parent.blocks += element.blocks
        element.parent.words += element.words
    has_content_hints = any(
        element.is_marked and element.blocks for element in elements
    )
    for element in elements[1:]:
        confidence = element.is_vouched or (
            0 if has_content_hints else min(element.words / _ARTICLE_WORDS, 1) ** 4
        )
        weight = max(_VOUCHED_WEIGHT * confidence, _CHROME_WEIGHT)
        element.trust = element.parent.trust * (
            weight if element.hints[:2] != element.parent.hints[:2] else 1
        )


def _groups(parser: _BlockParser) -> list[_Element]:
    """Return each block's group: the nearest element that changes ``kind`` or is a container outside hinted content.

    A container with only one block is treated as a paragraph.
    """

    def changes_kind(element: _Element) -> bool:
        return not element.parent or element.kind != element.parent.kind

    group_of = {}
    for element in parser.elements:
        starts_group = (
            changes_kind(element) or element.tag in CONTAINER_TAGS and not element.mark
        )
        group_of[element] = element if starts_group else group_of[element.parent]
    elements = (block.element for block in parser.blocks)
    return [
        group_of[
            element if element.blocks > 1 or changes_kind(element) else element.parent
        ]
        for element in elements
    ]


def _compute_saliences(
    blocks: list[_Block], groups: list[_Element]
) -> dict[_Element, float]:
    words, titled = Counter(), set()
    for i, (block, group) in enumerate(zip(blocks, groups)):
        words[group] += block.words * (1 - block.link_density)
        if block.element.tag == "h1":
            titled.update(groups[i : i + 3])
    weights = {
        group: _MARK_WEIGHTS[group.mark]
        * group.trust
        * _TITLE_WEIGHT ** (group in titled)
        for group in words
    }
    return {group: math.sqrt(words[group]) * weights[group] for group in words}


def extract_page_blocks(html: str) -> list[tuple]:
    """Return each block's text and ``FEATURES`` in document order. A missing neighbour counts as zero words.

    Blocks in the same container form a group, whose ``salience`` depends on its non-link word count and markup
    hints. The most salient group is the page's lead, with salience normalised to 1. The ``_apart`` features count
    the elements of each hint type that enclose a block but not the lead, so common ancestors are excluded.
    """
    parser = _BlockParser()
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    if not (blocks := parser.blocks):
        return []
    _summarise_elements(parser.elements)
    groups = _groups(parser)
    saliences = _compute_saliences(blocks, groups)
    lead = ancestor = max(saliences, key=saliences.get)
    common_ancestors = {}
    lead_start = groups.index(lead)
    while ancestor is not None:
        common_ancestors[ancestor], ancestor = ancestor, ancestor.parent
    for element in parser.elements[1:]:
        common_ancestors.setdefault(element, common_ancestors[element.parent])

    def build_feature_row(
        i: int, prev_block: _Block, block: _Block, next_block: _Block
    ) -> tuple:
        node = block.element
        common_ancestor = common_ancestors[block.element]
        text_features = (
            value
            for b in (block, prev_block, next_block)
            for value in (b.words, b.link_density)
        )
        salience = saliences[groups[i]] / (saliences[lead] or 1)
        position = (
            salience,
            lead.depth - common_ancestor.depth,
            i - lead_start,
            lead.mark - common_ancestor.mark,
        )
        hint_deltas = (
            count - shared_count
            for count, shared_count in zip(node.hints, common_ancestor.hints)
        )
        return (
            block.text,
            *text_features,
            *position,
            HEADINGS.get(node.tag, 0),
            node.mark,
            node.trust,
            *hint_deltas,
        )

    sentinel = _Block("", 0, 0.0, None)
    return list(
        map(
            build_feature_row,
            range(len(blocks)),
            [sentinel, *blocks],
            blocks,
            [*blocks[1:], sentinel],
        )
    )


def text_blocks(pages: pa.Array) -> pa.Array:
    """Apply ``extract_page_blocks`` to each page. Pages must be non-null."""
    block_type = pa.struct(
        {"text": pa.string(), **dict.fromkeys(FEATURES, pa.float64())}
    )
    return pa.array(
        [extract_page_blocks(html) for html in pages.to_pylist()], pa.list_(block_type)
    )
