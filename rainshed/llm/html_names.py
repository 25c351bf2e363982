"""Keyword heuristics for classifying an HTML element by its tag, classes, id and role."""

import re
from collections.abc import Mapping
from functools import lru_cache

# Boilerplate keywords in English, followed by German, French and Spanish.
STRONG_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pager pagination toolbar topbar masthead
    footer contentinfo sidebar complementary widget share sharing social
    cookie cookies consent gdpr popup modal newsletter subscribe signup login paywall
    comment comments reply replies
    werbung anzeige kommentar kommentare publicite commentaire commentaires publicidad comentario comentarios""".split()
)
# Adds weaker keywords, which only indicate styling when used on inline elements within a paragraph.
BOILERPLATE_WORDS = STRONG_BOILERPLATE_WORDS | frozenset(
    """foot copyright disclaimer side aside rail related recommended trending tags bio
    notice alert dialog search respond responses discussion thread feedback""".split()
)
# Keywords for the article itself and for its enclosing content region.
STORY_WORDS = frozenset("article entry post story".split())
ARTICLE_WORDS = STORY_WORDS | {"content", "main"}

# Compound names join a keyword with a position prefix or layout suffix, as in `leftsidebar` and `adbox`.
_POSITION_PREFIXES = (
    "main site page top bottom left right sub global user reader".split()
)
_LAYOUT_SUFFIXES = "bar box list links area block section panel slot unit wrap wrapper container body text".split()
_KEYWORD_ALTERNATION = "|".join(sorted(BOILERPLATE_WORDS | ARTICLE_WORDS | {"header"}))
_COMPOUND_PATTERN = re.compile(
    f"(?:{'|'.join(_POSITION_PREFIXES)})?({_KEYWORD_ALTERNATION})({_KEYWORD_ALTERNATION})?(?:{'|'.join(_LAYOUT_SUFFIXES)})?"
)
# Modifier classes describe an element's topic or state rather than its role.
_MODIFIER_PATTERN = re.compile(
    r"(has|no|with|is|tag|category)[-_].*|.*[-_](open|closed|enabled|disabled|free)"
)
# Treat segments with a letter after a digit as auto-generated, since they can contain `ad` by chance.
_GENERATED_NAME_PATTERN = re.compile(r"[A-Za-z0-9]*[0-9][A-Za-z][A-Za-z0-9]*")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# The schema.org types for user comments.
_COMMENT_TYPES = ("/Comment", "/UserComments")
_MAX_NAME_LENGTH = 100


def tokenize_names(names: str) -> frozenset[str]:
    """Split names such as `post-body` and `adSlot` into lowercase tokens."""
    return frozenset(token.lower() for token in _WORD_PATTERN.findall(names))


def extract_keywords(*names: str | None) -> frozenset[str]:
    """Extract keywords from space-separated names, splitting compounds and skipping modifiers and generated names."""
    split_names = " ".join(filter(None, names)).split()
    return frozenset().union(
        *(
            _keywords_for_name(name)
            for name in split_names
            if len(name) <= _MAX_NAME_LENGTH
        )
    )


@lru_cache(maxsize=8192)
def _keywords_for_name(name: str) -> frozenset[str]:
    keywords = set()
    for token in (
        ()
        if _MODIFIER_PATTERN.fullmatch(name)
        else tokenize_names(_GENERATED_NAME_PATTERN.sub("", name))
    ):
        compound = _COMPOUND_PATTERN.fullmatch(token)
        keywords.update([token, *filter(None, compound.groups() if compound else ())])
    return frozenset(keywords)


def is_hidden_or_comment(attributes: Mapping[str, str | None]) -> bool:
    """Return whether the attributes hide an element or mark it as a user comment."""
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        or (attributes.get("itemtype") or "").endswith(_COMMENT_TYPES)
    )
