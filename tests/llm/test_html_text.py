"""Tests for extracting the main text from HTML. All pages are synthetic."""

import html
import random
import re

import pytest

from rainshed.llm.html_text import extract_main_text, parse_main_text, page_texts
from rainshed.session import create_small_df
from tests.llm.corpus import get_executed_plan, read_arrow_table, with_clashing_columns

FIRST_PARAGRAPH = "The river rose overnight, flooding the lower meadows, and the ferry stayed in port."
SECOND_PARAGRAPH = (
    "By noon, the water had begun to fall again, to the relief of the farmers."
)
COMMENTS_HTML = (
    "<p>I think, having read this, that nothing, truly nothing, was ever better written.</p>"
    * 9
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
BOTH = [FIRST_PARAGRAPH, SECOND_PARAGRAPH]
LINKS_HTML = "".join(
    f'<li><a href="/{i}">Another story, number {i}, that you may like</a></li>'
    for i in range(9)
)
POSTS_HTML = "".join(
    f'<div class="x7"><a href="/u/{i}">reader {i}</a>{COMMENTS_HTML}</div>'
    for i in range(3)
)
TITLED = f"<h1>Flood</h1>{BODY}"
STORY = ["Flood", *BOTH]

PAGES = {
    "landmarks": (
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main>{BODY}</main>"
        f"<aside>{COMMENTS_HTML}</aside><footer>c</footer>",
        BOTH,
    ),
    "no hints at all": (
        f"<div><ul>{LINKS_HTML}</ul></div><div><div>{BODY}</div></div><div>All rights kept</div>",
        BOTH,
    ),
    "comments longer than the article": (
        f"<div>{BODY}</div><div id='comments'><div>{COMMENTS_HTML}</div></div>",
        BOTH,
    ),
    "furniture inside the article": (
        f"<article><h1>Flood</h1><div class='adSlot'>Buy</div><p>{FIRST_PARAGRAPH}<script>x='</p>'</script></p>"
        f"<form><p>Sign up, now, for more</p></form><p hidden>no</p><ul>{LINKS_HTML}</ul><p>{SECOND_PARAGRAPH}</p>"
        f"<div class='cookie-notice'>We use cookies</div><section class='comments'>{COMMENTS_HTML}</section></article>",
        ["Flood", *BOTH],
    ),
    "short blocks, lists, quotations and tables": (
        f"<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<p>No.<h2 id='search'>Then</h2><ul><li>one<li>two</ul>"
        "<blockquote>Wet</blockquote><table><tr><td>a<td>b<tr><td>c</table><pre> x\n  y</pre>tail</article>",
        [
            "Flood",
            FIRST_PARAGRAPH,
            "No.",
            "Then",
            "one",
            "two",
            "Wet",
            "a",
            "b",
            "c",
            "x y",
            "tail",
        ],
    ),
    "an article in sections": (
        f"<article><h1>Flood</h1><div><section>{BODY * 3}</section></div><section><p>End.</p></section></article>",
        ["Flood", *BOTH * 3, "End."],
    ),
    "siblings of the best container": (
        f"<h1>Flood</h1><div class='part'>{BODY}</div><div class='ad'>{COMMENTS_HTML}</div>"
        "<div class='part'><p>End.</p></div>"
        f"<div><ul>{LINKS_HTML}</ul></div>",
        ["Flood", *BOTH, "End."],
    ),
    "a form around the whole page": (
        f"<form><div class='has-sidebar'><h1>Flood</h1>{BODY}</div></form>",
        ["Flood", *BOTH],
    ),
    "a form around a page with no main heading": (
        f"<form><div><ul>{LINKS_HTML}</ul></div><div id=content><h2>Flood</h2>{BODY}</div></form>",
        STORY,
    ),
    "a state in the article's class": (
        f"<article class='post comments-open'>{TITLED}</article><div id=comments>{COMMENTS_HTML}</div>",
        STORY,
    ),
    "a wrapper named after its sidebar": (
        f"<div class='content-sidebar-wrap'><article><h2>Flood</h2>{BODY}</article><aside>{COMMENTS_HTML}</aside></div>",
        STORY,
    ),
    "such wrappers nested, beside long comments": (
        f"<form><div class='sidebar-right'><main>{TITLED}</main></div></form><div id=comments>{COMMENTS_HTML}</div>",
        STORY,
    ),
    "a long sidebar with a main heading": (
        f"<article>{TITLED}</article><aside><h1>Us</h1>{COMMENTS_HTML}</aside>",
        STORY,
    ),
    "comments marked up as articles": (
        f"<div>{TITLED}</div><div class='comments-wrapper'><article>{COMMENTS_HTML}</article></div>",
        STORY,
    ),
    "comments known by their heading": (
        f"<div>{TITLED}</div><div><h3>9 comments</h3>{COMMENTS_HTML}</div>",
        STORY,
    ),
    "comments known by their bylines": (
        f"<div>{TITLED}</div><div>{POSTS_HTML}</div>",
        STORY,
    ),
    "comments nested in the article": (
        f"<article>{TITLED}<section><h2>Comments</h2><article>{COMMENTS_HTML}</article></section></article>",
        STORY,
    ),
    "longer unnamed text beside a marked article": (
        f"<article>{TITLED}</article><div>{COMMENTS_HTML}</div>",
        STORY,
    ),
    "an unnamed box beside the main region": (
        f"<div id=main>{TITLED}</div><div><p>{SECOND_PARAGRAPH}</p></div>",
        STORY,
    ),
    "a labelled advert": (
        f"<article>{BODY}<div aria-label='Advertisement'>{COMMENTS_HTML}</div></article>",
        BOTH,
    ),
    "the page's header and the article's": (
        f"<header>Site</header><main><header><h1>Flood</h1></header>{BODY}</main>",
        STORY,
    ),
    "the title in a box of its own": (
        f"<div><div><h1>Flood</h1></div><div>{BODY}</div></div>",
        STORY,
    ),
    "title and lead before the body": (
        f"<div class=post><div class=entry-header><h1>Flood</h1><p>Wet.</div><div class=entry-content>{BODY * 9}</div>",
        ["Flood", "Wet.", *BOTH * 9],
    ),
    "a long chapter and a short one": (
        f"<div><h1>Flood</h1><div><h2>Night</h2><div>{BODY * 9}</div></div><div><h2>Day</h2><p>Dry.</p></div></div>",
        ["Flood", "Night", *BOTH * 9, "Day", "Dry."],
    ),
    "chapters that sound like furniture": (
        f"<article>{TITLED}<section id=related-work><h2>Related work</h2>{BODY}</section><h2>Comments</h2>{BODY}",
        [*STORY, "Related work", *BOTH, "Comments", *BOTH],
    ),
    "a comment in code": (
        f"<div>{BODY}<pre>x <span class=comment># y</span></pre></div>",
        [*BOTH, "x # y"],
    ),
    "a table as the layout": (
        f"<table><tr><td><ul>{LINKS_HTML}</ul></td><td>{BODY}</td></tr></table>",
        BOTH,
    ),
    "references, inline markup and breaks": (
        "<div><p> Fish &amp;\n\t<i>chi</i>ps&nbsp;&#8364;5 &lt;b&gt;<br>at <a href=x>Bo's</a>"
        "<br> <br>Next<!-- c --></div>",
        ["Fish & chips €5 <b> at Bo's", "Next"],
    ),
    "unclosed and stray tags": (
        f"<div></span><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i><![odd]>",
        BOTH,
    ),
    "impossible references": (f"a&#{'9' * 5000};b&#xD800;", ["a\ufffdb\ufffd"]),
    "names that run together": (
        f"<div id=mainmenu>{FIRST_PARAGRAPH}</div><div id=maincontent>{TITLED}<div class=adbox>Buy</div>"
        f"<div class=usercomments>{COMMENTS_HTML}</div></div><div id=leftsidebar>{COMMENTS_HTML}</div>",
        STORY,
    ),
    "names in other languages": (
        f"<div>{TITLED}<div class=publicidad>Buy</div></div><div class=commentaires>{COMMENTS_HTML}</div>"
        f"<div><h3>9 Kommentare</h3>{COMMENTS_HTML}</div>",
        STORY,
    ),
    "names that tell a state": (
        f"<div class='content ad-free share-enabled'>{BODY}</div>",
        BOTH,
    ),
    "generated names": (
        f"<div class=css-1ad9x><p id=3ad7>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>",
        BOTH,
    ),
    "custom elements": (
        f"<site-header>Site</site-header><div>{TITLED}<amp-ad>Buy</amp-ad></div>",
        STORY,
    ),
    "styled words within a sentence": (
        f"<div>{BODY}<p>A <span class=search-hit>wet</span> day<span class=ad> Buy</span></p></div>",
        [*BOTH, "A wet day"],
    ),
    "an anchor within a heading": (
        f"<div>{TITLED}<h2><span id=Social_effects>Social effects</span></h2>{BODY}</div>",
        [*STORY, "Social effects", *BOTH],
    ),
    "heads of chapters and tables": (
        f"<div>{TITLED}<h2 class=section-header>Day</h2><table><tr class=header><th>a<tr><td>1</table></div>",
        [*STORY, "Day", "a", "1"],
    ),
    "the only title in a header": (
        f"<div><div class=page-header><h1>Flood</h1></div>{BODY}</div>",
        STORY,
    ),
    "a linked title": (
        f"<article><div><h1><a href=/flood>Flood</a></h1></div>{BODY}</article>",
        STORY,
    ),
    "the site's name and copyright line": (
        f"<h1>Site</h1><div>{TITLED}</div><p>© 2020 Site, Inc.</p>",
        STORY,
    ),
    "a menu on one line": (
        f"<article>{TITLED}<p><a href=/1>Back</a> | <a href=/3>Next</a></p><p>See <a href=/r>the report</a></article>",
        [*STORY, "See the report"],
    ),
    "headings of menus": (
        f"<div>{TITLED}<h2>See also</h2><ul>{LINKS_HTML}</ul></div><h3>More stories</h3><ul>{LINKS_HTML}</ul>",
        STORY,
    ),
    "a heading above a menu and more text": (
        f"<article>{TITLED}<h2>Day</h2><ul>{LINKS_HTML}</ul>{BODY}</article>",
        [*STORY, "Day", *BOTH],
    ),
    "boxes as paragraphs": (
        f"<div><div>{FIRST_PARAGRAPH * 6}</div><div>Wet.</div><div><p>{SECOND_PARAGRAPH}</p></div></div><div>Us</div>",
        [FIRST_PARAGRAPH * 6, "Wet.", SECOND_PARAGRAPH],
    ),
    "bare text in a layout table": (
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td><h1>Flood</h1>{FIRST_PARAGRAPH}<br/><br/>{SECOND_PARAGRAPH}<tr><td>Us</table>",
        STORY,
    ),
    "teasers beside the article": (
        f"<main><article>{TITLED}</article><article class=card><h3><a href=/2>Next</a></h3>{BODY}</article></main>",
        STORY,
    ),
    "a very short article beside long text": (
        f"<div>{COMMENTS_HTML}</div><article><h1>Flood</h1>No.",
        ["Flood", "No."],
    ),
    "comments signed in words": (
        f"<div>{TITLED}</div><ol>{f'<li><b>reader</b> wrote:{COMMENTS_HTML}' * 2}</ol>",
        STORY,
    ),
    "comments with reply links": (
        f"<div>{TITLED}</div><div>{f'<div>{COMMENTS_HTML}<a href=/r>Reply</a></div>' * 2}",
        STORY,
    ),
    "dated comments": (
        f"<div>{TITLED}</div><div>{f'<div><time>1 May</time>{COMMENTS_HTML}</div>' * 3}</div>",
        STORY,
    ),
    "a declared comment": (
        f"<div>{TITLED}</div><div itemtype='https://schema.org/Comment'>{COMMENTS_HTML}</div>",
        STORY,
    ),
    "a timeline that is no comment thread": (
        f"<div>{TITLED}<ul>{f'<li><time>1901</time><p>{FIRST_PARAGRAPH}</p></li>' * 3}</ul></div>",
        [*STORY, *["1901", FIRST_PARAGRAPH] * 3],
    ),
    "unnamed notices": (
        f"<div><p>We use cookies to count, measure and follow you.</p><button>Fine</button></div><div><p>{FIRST_PARAGRAPH}</p>"
        f"<div>Advertisement</div><p>{SECOND_PARAGRAPH}</p><div><h3>Stay in touch</h3><form><input></form></div></div>",
        BOTH,
    ),
    "form fields and hidden parts": (
        f"<article>{TITLED}<fieldset><legend>Join</legend></fieldset><label>Mail</label><p aria-hidden=true>no",
        STORY,
    ),
    "a link that the next one ends": (
        f"<a href=/1>Home<a href=/2>News</a><div>{TITLED}</div>",
        STORY,
    ),
    "end tags that end nothing": (
        f"<article>{FIRST_PARAGRAPH}</p>one</br>two</article>",
        [FIRST_PARAGRAPH, "one two"],
    ),
    "bare text": ("Just words", ["Just words"]),
    "only furniture": (
        f"<title>T</title><nav>{LINKS_HTML}</nav><footer>{FIRST_PARAGRAPH}</footer>",
        [],
    ),
    "only a masthead and comments": (
        f"<div class=masthead><h1>Site</h1>{FIRST_PARAGRAPH}</div><div id=comments>{COMMENTS_HTML}",
        [],
    ),
    "very deep": ("<div>" * 20_000 + BODY, BOTH),
    "very long": (f"<article>{BODY * 10_000}</article>", BOTH * 10_000),
}


@pytest.mark.parametrize("case", PAGES)
def test_extracts_article_and_removes_boilerplate(case):
    page, expected_blocks = PAGES[case]
    assert parse_main_text(page).split("\n\n") == (expected_blocks or [""])


def test_random_malformed_html_yields_normalised_blocks_in_source_order():
    rng = random.Random(0)
    tags = "p div li ul td tr table h1 h2 article section main nav a b pre br hr form header script body".split()
    tags += ["time", "button", "side-bar"]
    markup = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} class=ad href>", "<{}/>")
    ] + ["<![x]>"]
    for _ in range(500):
        text = parse_main_text(
            "".join(rng.choice([*markup, *[f" {i} "] * 40]) for i in range(60))
        )
        numbers = list(map(int, text.split()))
        assert numbers == sorted(set(numbers)) and re.fullmatch(
            r"(\d+(( |\n\n)\d+)*)?", text
        )


@pytest.mark.together
def test_sample_page_text_matches_article_element(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_arrow_table(sample_dir, "pages").to_pylist()
    }
    result_df = page_texts(spark, sample_dir)
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1
    assert {row.page_id: (row.text, row.n_chars) for row in result_df.collect()} == {
        page_id: (text, len(text)) for page_id, text in expected.items()
    }


@pytest.mark.together
def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(spark):
    pages_df = create_small_df(
        spark, [(None,), ("",), ("<p>😀</p>",), ("<p>😀</p>",)], "html string"
    )
    rows = extract_main_text(with_clashing_columns(pages_df, "text", "row")).collect()
    assert [(row.text, row.row) for row in rows] == [("", "mine")] * 2 + [
        ("😀", "mine")
    ] * 2
    assert extract_main_text(pages_df.limit(0)).collect() == []
