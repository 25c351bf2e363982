"""Boilerplate removal: drop the menus, ads, notices and user comments around an article.

Elements are first flagged by tag and class name. Structural heuristics then fix false positives (a content
wrapper named after its sidebar) and false negatives (a comment thread with no recognizable name).
"""

import re
from itertools import pairwise

from rainshed.llm.html_names import tokenize_names
from rainshed.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    Page,
)

# Keywords that identify layout wrappers and page headers.
_LAYOUT_WORDS = frozenset("form wrap wrapper layout container page".split())
_HEADER_WORDS = frozenset("header masthead banner topbar nav navbar".split())
# Comment section headings and comment bylines in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?(reader |user )?(comments?|replies|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?"
    r"|\d+ (responses?|thoughts?)( (to|on) .*)?|leave a (comment|reply)",
    re.IGNORECASE,
)
_BYLINE_PATTERN = re.compile(
    r"\b(wrote|says|schrieb|sagt|a écrit|dit|escribió|dice) ?:$|\w \d+ (minute|hour|day|week|month)s? ago$"
    r"|^(reply|antworten|répondre|responder)$",
    re.IGNORECASE,
)
# Ad labels, and keywords found in cookie and subscription prompts.
_ADVERT_LABEL = re.compile(
    r"advertisement|sponsored( content)?|anzeige|werbung|publicité|publicidad",
    re.IGNORECASE,
)
_NOTICE_TOPIC = re.compile(r"\b(cookies|newsletter|subscribe)\b", re.IGNORECASE)
_MAX_NOTICE_CHARS = 400
_MIN_COMMENT_POSTS = 3
_MAX_BYLINE_CHARS = 60


def remove_boilerplate(page: Page) -> None:
    """Remove boilerplate blocks from the page in place and recompute its subtree statistics."""
    page.measure()
    root, ancestors = page.elements[0], set()
    for element in page.elements[:0:-1]:
        if element in ancestors or (
            element.furniture and _is_false_positive(element, root)
        ):
            element.furniture = False
            ancestors.add(element.parent)
    if ancestors:
        page.measure()
    for element in page.elements:
        if element.tag in ("div", "section") and _is_notice(element, root):
            element.furniture = True
        elif len(element.children) > 1:
            comments = _find_comment_section(element) or _find_comment_posts(
                element, root
            )
            for match in comments + _find_menu_headings(element):
                match.furniture = True
    for element in page.elements[1:]:
        element.furniture |= element.parent.furniture
    page.blocks = [
        block for block in page.blocks if not (block.element.furniture or block.is_menu)
    ]
    page.measure()


def _is_false_positive(element: Element, root: Element) -> bool:
    return (
        _wraps_article(element, root)
        or _is_headline(element, root)
        or _is_article_section(element)
    )


def _wraps_article(element: Element, root: Element) -> bool:
    """Return whether a flagged element has the title or the only article, and more prose than the rest of the page."""
    if element.prose_chars <= root.prose_chars or not element.words.isdisjoint(
        _HEADER_WORDS
    ):
        return False
    if element.holds_title:
        return not (root.holds_title and root.holds_article)
    has_other_article = root.holds_article or (
        root.holds_title and root.prose_chars > 0
    )
    return (
        element.holds_article
        and not has_other_article
        and not element.words.isdisjoint(_LAYOUT_WORDS)
    )


def _is_headline(element: Element, root: Element) -> bool:
    """Return whether a header has the page's only title and sits directly above an unflagged parent's paragraphs."""
    parent = element.parent
    is_plain_header = element.words - {"div", "page"} == {"header"}
    if (
        not (is_plain_header and element.holds_title)
        or element.link_chars
        or root.holds_title
    ):
        return False
    starts_with_p = (
        parent.opening is not None
        and parent.opening.element.tag == "p"
        and parent.opening.element.parent is parent
    )
    return (
        starts_with_p
        and parent is not root
        and not parent.furniture
        and 2 * parent.prose_chars > root.prose_chars
    )


def _is_article_section(element: Element) -> bool:
    """Return whether the element is a plain article section named after its own heading, such as `related-work`."""
    return (
        element.tag == "section"
        and element.parent.tag in ("article", "main")
        and not (element.classes or element.parent.furniture)
        and element.opening_heading() is not None
        and element.words == tokenize_names(element.opening.text) | {"section"}
        and not _COMMENTS_HEADING.fullmatch(element.opening.text)
        and not any(child.tag in CONTAINER_TAGS for child in element.children)
    )


def _is_notice(element: Element, root: Element) -> bool:
    """Return whether a small container is only an ad label, a form description or a consent prompt with a button."""
    if (
        not 0 < element.chars <= _MAX_NOTICE_CHARS
        or element.holds_title
        or 2 * element.prose_chars >= root.prose_chars
    ):
        return False
    if element.is_one_block() and _ADVERT_LABEL.fullmatch(element.opening.text):
        return True
    child_tags = {child.tag for child in element.children}
    is_prompt = "button" in child_tags and _NOTICE_TOPIC.search(
        f"{element.opening.text} {element.closing.text}"
    )
    return not element.holds_article and bool("form" in child_tags or is_prompt)


def _find_comment_section(parent: Element) -> list[Element]:
    """Return a heading such as "12 comments" and all siblings after it.

    A one-word heading such as "Comments" followed by a plain paragraph is treated as part of the article.
    """
    for index, (heading, next_sibling) in enumerate(pairwise(parent.children)):
        title = (
            heading.opening.text
            if heading.tag in HEADING_TAGS and heading.tag != "h1" and heading.opening
            else ""
        )
        if _COMMENTS_HEADING.fullmatch(title) and not (
            title.isalpha() and next_sibling.tag in PARAGRAPH_TAGS
        ):
            return parent.children[index:]
    return []


def _find_menu_headings(parent: Element) -> list[Element]:
    """Return headings such as "More stories" whose section contains only a menu."""
    children = [child for child in parent.children if child.chars]
    return [
        heading
        for heading, menu, after_menu in zip(
            children, children[1:], [*children[2:], None], strict=False
        )
        if heading.tag in HEADING_TAGS
        and heading.tag != "h1"
        and menu.is_menu()
        and not menu.furniture
        if after_menu is None
        or (after_menu.tag in HEADING_TAGS and after_menu.tag <= heading.tag)
    ]


def _find_comment_posts(parent: Element, root: Element) -> list[Element]:
    """Return `[parent]` if it looks like a comment thread, otherwise an empty list.

    A thread's children share a tag and class, and each starts or ends with a byline. The page's title and
    main text must be outside it.
    """
    if (
        parent.holds_title
        or parent.article
        or not root.holds_title
        or parent.prose_chars >= root.prose_chars
    ):
        return []
    posts = [
        child
        for child in parent.children
        if child.chars and child.tag not in HEADING_TAGS
    ]
    if len({(post.tag, post.classes) for post in posts}) != 1 or any(
        map(_lacks_byline, posts)
    ):
        return []
    if len(posts) > 1 and all(
        _is_byline(post.opening) or _is_byline(post.closing) for post in posts
    ):
        return [parent]
    # List and timeline entries also start with a link or date, so only apply this to containers next to other prose.
    has_other_prose = root.prose_chars - parent.prose_chars > _MAX_BYLINE_CHARS
    are_containers = len(posts) >= _MIN_COMMENT_POSTS and posts[0].tag in CONTAINER_TAGS
    return (
        [parent]
        if has_other_prose
        and are_containers
        and all(_is_linked_or_dated(post.opening) for post in posts)
        else []
    )


def _lacks_byline(post: Element) -> bool:
    return post.is_one_block() or post.opening_heading() is not None


def _is_byline(block: Block) -> bool:
    return len(block.text) <= _MAX_BYLINE_CHARS and bool(
        _BYLINE_PATTERN.search(block.text)
    )


def _is_linked_or_dated(block: Block) -> bool:
    return len(block.text) <= _MAX_BYLINE_CHARS and (
        block.link_chars > 0 or block.is_dated
    )
