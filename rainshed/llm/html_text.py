"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with decaying
weights. An element's score is discounted by its link density. The highest-scoring container is kept,
along with any siblings that appear to continue the same article.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.llm.frames import pack_row, read_corpus, unpack_row
from rainshed.llm.html_furniture import remove_boilerplate
from rainshed.llm.html_tree import CONTAINER_TAGS, HEADING_TAGS, Block, Element, Page

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_PARAGRAPH_CHARS = 25
_ARTICLE_BONUS = 25
# Score multiplier for elements outside the article, when the page marks up an article with a title and prose.
_OUTSIDE_WEIGHT = 0.05
# Fraction of the best score a sibling must exceed. A container with its own title is more likely to be complete.
_SIBLING_SHARE = 0.2
_SIBLING_SHARE_IF_TITLED = 0.5
# Minimum number of similar single-block sibling containers for them to count as paragraphs of one text.
_MIN_PARAGRAPH_CONTAINERS = 3
_COPYRIGHT_LINE = re.compile(r"©|\(c\) ?\d|copyright (©|\(c\)|\d)", re.IGNORECASE)


def parse_main_text(html: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines."""
    page = Page(html)
    remove_boilerplate(page)
    for block in page.blocks:
        if block.element.tag in HEADING_TAGS or 2 * block.link_chars <= len(block.text):
            _propagate_score(block)
    candidates = [element for element in page.elements if element.points]
    if not candidates:
        return ""
    best = _expand_container(_select_best_container(candidates))
    before_best = True
    for element in page.elements:
        if element is best:
            before_best = False
        elif element.parent is best.parent:
            element.kept = _is_continuation(element, best, before_best)
        elif element.parent and not element.kept:
            element.kept = element.parent.kept and not element.is_menu()
    return "\n\n".join(block.text for block in page.blocks if block.element.kept)


def _propagate_score(block: Block) -> None:
    text = block.text
    element = _find_container(block.element)
    score = (
        min(len(text) / _MIN_PARAGRAPH_CHARS, 1)
        + text.count(",")
        + text.count("，")
        + min(len(text) / 100, 3)
    )
    for weight in _ANCESTOR_WEIGHTS:
        element.points += score * weight
        if not (element := element.parent):
            break


def _find_container(element: Element) -> Element:
    """Lists, quotations and tables of data are parts of an article. A cell that lays out the page can hold one."""
    if (
        element.tag == "td"
        and element.is_one_block()
        and not element.parent.is_mostly_links()
    ):
        element = element.parent
    while element.tag not in CONTAINER_TAGS and element.tag != "td":
        element = element.parent
    return element


def _score(element: Element) -> float:
    return element.points * (1 - element.link_density())


def _select_best_container(candidates: list[Element]) -> Element:
    """Return the highest-scoring candidate.

    If an `article` element has a title and prose, only candidates within article markup are considered.
    """
    titled = [
        element
        for element in candidates
        if element.in_story and element.holds_title and "header" not in element.words
    ]
    if any(element.tag == "article" and element.prose_chars for element in titled):
        candidates = [element for element in candidates if element.in_story]
    has_article_markup = any(
        element.prose_chars >= _MIN_PARAGRAPH_CHARS for element in titled
    )

    def adjusted_score(element: Element) -> float:
        score = _score(element) * (
            _OUTSIDE_WEIGHT if has_article_markup and not element.in_story else 1
        )
        return score + element.is_article * min(_ARTICLE_BONUS, score * 0.9)

    return max(candidates, key=adjusted_score)


def _expand_container(best: Element) -> Element:
    """Expand the selection to the enclosing text or article, and to any wrappers that add only headings.

    Marks the selected elements as kept and returns the outermost one.
    """
    if _is_paragraph_container(best):
        best.parent.points, best = best.points, best.parent
    article_root = best if best.tag == "article" else best.article or best
    best.kept = True
    while best.parent and (not article_root.kept or _is_wrapper(best.parent, best)):
        best.parent.is_article |= best.is_article
        best.parent.points, best.parent.kept = best.points, True
        best = best.parent
    return best


def _is_paragraph_container(element: Element) -> bool:
    if not (element.is_one_block() and element.parent and element.parent.parent):
        return False
    similar = (
        other
        for other in element.parent.children
        if (other.tag, other.words) == (element.tag, element.words)
    )
    return (
        sum(other.is_one_block() and not other.is_mostly_links() for other in similar)
        >= _MIN_PARAGRAPH_CONTAINERS
    )


def _is_wrapper(parent: Element, child: Element) -> bool:
    lacks_heading = not child.opening_heading() and child.tag != "article"
    adds_heading = parent.opening_heading() and parent.prose_chars == child.prose_chars
    return parent.chars == child.chars or bool(
        lacks_heading and adds_heading and parent.parent
    )


def _is_continuation(sibling: Element, best: Element, before_best: bool) -> bool:
    """Whether a sibling of the best container is its title, a loose paragraph, or another part of it."""
    if _is_outside_article(sibling, best, before_best):
        return False
    if sibling.tag in HEADING_TAGS:
        return (
            before_best and not best.holds_title
            if best.is_article
            else sibling.link_density() < 0.5
        )
    if best.tag in ("article", "main") and sibling.tag != best.tag:
        return False
    if sibling.tag not in CONTAINER_TAGS and sibling.tag not in ("td", "tr"):
        return sibling.link_density() < 0.25
    if (
        sibling.holds_title
        and sibling.in_story
        and before_best
        and not best.holds_title
    ):
        return True
    if _is_same_kind(sibling, best):
        return _score(sibling) > 0
    if (
        best.is_article
        and best.holds_title
        and not (sibling.is_article or sibling.in_story)
    ):
        return False
    min_ratio = (
        _SIBLING_SHARE_IF_TITLED
        if best.holds_title and not sibling.in_story
        else _SIBLING_SHARE
    )
    return _score(sibling) > max(2, min_ratio * _score(best))


def _is_outside_article(sibling: Element, best: Element, before_best: bool) -> bool:
    """Return whether a sibling precedes the article's title, is a teaser for another article or is a copyright line."""
    if before_best and best.opening_heading() == "h1":
        return not (sibling.is_article or _is_same_kind(sibling, best))
    if sibling.opening_heading():
        is_teaser = sibling.tag in CONTAINER_TAGS and sibling.opening.link_chars == len(
            sibling.opening.text
        )
        return is_teaser and best.holds_title and not _is_same_kind(sibling, best)
    return sibling.is_one_block() and bool(_COPYRIGHT_LINE.match(sibling.opening.text))


def _is_same_kind(first: Element, second: Element) -> bool:
    """Return whether two elements have the same tag and class.

    Elements without a class must also be sections or start with the same heading level.
    """
    same_heading_level = (
        first.opening_heading() is not None
        and first.opening_heading() == second.opening_heading()
    )
    is_distinctive = bool(first.classes) or first.tag == "section" or same_heading_level
    return is_distinctive and (first.tag, first.classes) == (second.tag, second.classes)


def extract_main_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """Add a `text` column with each page's article, stripped of menus, ads, forms, user comments and markup.

    Character references are decoded and whitespace within a block collapses to one space. A single `<br>` is
    whitespace, and two in a row end a block. Null, empty and article-free pages yield an empty string. Malformed
    HTML is parsed on a best-effort basis, with no depth or length limit. Score ties go to the first element.

    Does not shuffle. Duplicate rows are preserved, empty input gives empty output, and an existing `text`
    column is overwritten.
    """

    @F.arrow_udf("string")
    def main_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            (parse_main_text(value.as_py() or "") for value in batch),
            pa.string(),
            size=len(batch),
        )

    return unpack_row(
        pack_row(pages, text=main_text_udf(F.make_valid_utf8(html))), "text"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every crawled page, with its length in code points."""
    texts_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
