"""Parse HTML into a list of text blocks and an element tree annotated with markup-derived features."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from rainshed.llm.html_names import (
    ARTICLE_WORDS,
    BOILERPLATE_WORDS,
    STORY_WORDS,
    STRONG_BOILERPLATE_WORDS,
    is_hidden_or_comment,
    extract_keywords,
)

# HTML tags grouped by their role in the text structure.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd th td caption figcaption address summary".split()
)
GROUPING_TAGS = frozenset(
    "ul ol dl table thead tbody tfoot tr blockquote figure hgroup details".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer menu form fieldset dialog".split())
CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "body main article section div center header".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | GROUPING_TAGS | CONTAINER_TAGS | {"hr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video button label select textarea".split()
)
# Tags and keywords for which `header` means an article or table header rather than the page header.
_HEADER_TAGS = HEADING_TAGS | {"thead", "tr", "th"}
_HEADER_OWNER_WORDS = STORY_WORDS | {"content", "chapter"}
# Maps each start tag to the open tags it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
}
# References this long are not valid code points, and Python's int conversion raises on thousands of digits.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
# Characters that separate the links of a single-line menu.
_MENU_SEPARATORS = "|·•›»>/ \t\n\r\xa0"
_MENU_TAGS = (CONTAINER_TAGS | GROUPING_TAGS) - {"tr", "header"}
_MENU_LINK_DENSITY = 0.6


class Block(NamedTuple):
    element: "Element"
    text: str
    link_chars: int
    is_dated: bool
    is_menu: bool


@dataclass(slots=True)
class _BlockBuilder:
    """Mutable state for the text block currently being parsed."""

    pieces: list[str] = field(default_factory=list)
    links: int = 0
    link_chars: int = 0
    has_prose: bool = False
    is_dated: bool = False
    after_break: bool = False


@dataclass(eq=False, repr=False, slots=True)
class Element:
    tag: str
    parent: "Element | None"
    children: list["Element"] = field(default_factory=list)
    # Features derived from the markup of this element and its ancestors. `furniture` flags boilerplate.
    classes: str = ""
    words: frozenset[str] = frozenset()
    furniture: bool = False
    silent: bool = False
    in_link: bool = False
    in_code: bool = False
    in_story: bool = False
    is_article: bool = False
    block: "Element | None" = None
    article: "Element | None" = None
    # Subtree statistics, as of the last `Page.measure` call.
    opening: Block | None = None
    closing: Block | None = None
    holds_title: bool = False
    holds_article: bool = False
    chars: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    # Scoring results.
    points: float = 0.0
    kept: bool = False

    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    def is_one_block(self) -> bool:
        return self.opening is not None and self.opening is self.closing

    def is_mostly_links(self) -> bool:
        return self.link_density() > _MENU_LINK_DENSITY

    def is_menu(self) -> bool:
        """Return whether this is a container or list with high link density, other than a lone linked heading."""
        is_heading = self.is_one_block() and self.opening_heading()
        return self.tag in _MENU_TAGS and self.is_mostly_links() and not is_heading

    def opening_heading(self) -> str | None:
        """Return the tag of the first text block if it is a heading, otherwise None."""
        return (
            self.opening.element.tag
            if self.opening and self.opening.element.tag in HEADING_TAGS
            else None
        )


class Page(HTMLParser):
    """A parsed page, with its `elements` in pre-order and its text `blocks` in document order."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("body", None)]
        self.blocks: list[Block] = []
        self._open = self.elements[0]
        self._open_tags = Counter()
        self._block = _BlockBuilder()
        self.feed(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
        self.close()
        self._end_block()

    def measure(self) -> None:
        """Recompute each subtree's total, link and prose character counts. Prose excludes headings and links.

        Boilerplate elements get their own statistics but do not contribute to their ancestors.
        """
        for element in self.elements:
            element.chars = element.link_chars = element.prose_chars = 0
            element.opening = element.closing = None
            element.holds_title = element.holds_article = False
        for block in self.blocks:
            element = block.element
            element.chars += len(block.text)
            element.link_chars += block.link_chars
            element.prose_chars += (
                0 if element.tag in HEADING_TAGS else len(block.text) - block.link_chars
            )
            while element and not element.opening:
                element.opening, element = block, (
                    None if element.furniture else element.parent
                )
        for block in reversed(self.blocks):
            element = block.element
            while element and not element.closing:
                element.closing, element = block, (
                    None if element.furniture else element.parent
                )
        for element in self.elements[:0:-1]:
            element.holds_title |= element.tag in ("h1", "main") and element.chars > 0
            element.holds_article |= element.is_article and element.prose_chars > 0
            if not element.furniture:
                parent = element.parent
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.prose_chars += element.prose_chars
                parent.holds_title |= element.holds_title
                parent.holds_article |= element.holds_article

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._block.after_break:
                self._end_block()
            self._block.pieces.append(" ")
            self._block.after_break = True
        elif tag == "a":
            if self._open.tag == "a":
                self.handle_endtag("a")
            self._block.links += 1
        elif tag == "time":
            self._block.is_dated = True
        elif tag in _BLOCK_TAGS and not self._open.silent:
            self._end_block()
            self._end_implied(tag)
        if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._open = _build_element(tag, dict(attrs), self._open)
            self._open.parent.children.append(self._open)
            self._open_tags[tag] += 1
            self.elements.append(self._open)

    def _end_implied(self, tag: str) -> None:
        for tags_to_close in (
            ("p",),
            _IMPLIED_END_TAGS["td"] if tag == "tr" else (),
            _IMPLIED_END_TAGS.get(tag, ()),
        ):
            if (enclosing_tag := (self._open.block or self._open).tag) in tags_to_close:
                self.handle_endtag(enclosing_tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        """Close a tag. As in browsers, `</br>` is a line break and an unmatched `</p>` is an empty paragraph."""
        if tag in ("br", "p") and not self._open_tags[tag]:
            self.handle_starttag(tag, [])
        depth = self._open_tags[tag]
        while depth and self._open_tags[tag] == depth:
            if self._open.tag in _BLOCK_TAGS and not self._open.silent:
                self._end_block()
            self._open_tags[self._open.tag] -= 1
            self._open = self._open.parent

    def handle_data(self, data: str) -> None:
        if self._open.silent:
            return
        builder = self._block
        builder.pieces.append(data)
        builder.after_break = builder.after_break and data.isspace()
        if self._open.in_link:
            builder.link_chars += len(data.strip())
        elif not builder.has_prose:
            builder.has_prose = bool(data.strip(_MENU_SEPARATORS))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def _end_block(self) -> None:
        builder, self._block = self._block, _BlockBuilder()
        if text := " ".join("".join(builder.pieces).split()):
            element = self._open.block or self._open
            is_menu = (
                builder.links > 1
                and not builder.has_prose
                and (element.tag == "p" or element.tag in CONTAINER_TAGS)
            )
            self.blocks.append(
                Block(
                    element,
                    text,
                    min(builder.link_chars, len(text)),
                    builder.is_dated,
                    is_menu,
                )
            )


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    element = Element(
        tag, parent, article=parent if parent.tag == "article" else parent.article
    )
    element.block = None if tag in _BLOCK_TAGS else parent.block or parent
    # Inside code, class names such as `comment` are only for syntax highlighting.
    if attributes and not parent.in_code:
        element.classes = attributes.get("class") or ""
        element.words, element.furniture = extract_keywords(
            tag, *_get_name_attributes(element, attributes)
        ), is_hidden_or_comment(attributes)
    else:
        element.words = extract_keywords(tag) if "-" in tag else frozenset([tag])
    element.is_article = "header" not in element.words and not element.words.isdisjoint(
        ARTICLE_WORDS
    )
    element.furniture |= _has_boilerplate_name(element)
    element.silent = (
        parent.silent
        or tag in _NON_TEXT_TAGS
        or (element.furniture and tag not in _BLOCK_TAGS)
    )
    element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
    element.in_code = tag in ("pre", "code") or (
        parent.in_code and tag not in _BLOCK_TAGS
    )
    element.in_story = (
        parent.in_story or tag == "main" or not element.words.isdisjoint(STORY_WORDS)
    )
    return element


def _get_name_attributes(
    element: Element, attributes: dict[str, str | None]
) -> list[str | None]:
    """Return the attribute values to extract keywords from.

    Skips ids in headings, which are anchors repeating the heading text, and multi-word labels, which are free text.
    """
    element_id = (
        None if (element.block or element).tag in HEADING_TAGS else attributes.get("id")
    )
    label = attributes.get("aria-label") or ""
    label = label if element.tag in CONTAINER_TAGS and label.isalpha() else None
    return [
        element.classes,
        element_id,
        label,
        attributes.get("role"),
        attributes.get("itemprop"),
    ]


def _has_boilerplate_name(element: Element) -> bool:
    tag, keywords = element.tag, element.words
    if element.block and element.block.tag in PARAGRAPH_TAGS:
        return not keywords.isdisjoint(STRONG_BOILERPLATE_WORDS)
    if tag in _BOILERPLATE_TAGS or not keywords.isdisjoint(BOILERPLATE_WORDS):
        return True
    is_content_header = (
        element.parent.in_story
        or tag in _HEADER_TAGS
        or not keywords.isdisjoint(_HEADER_OWNER_WORDS)
    )
    return "header" in keywords and not is_content_header
