"""Test article extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import row_multiset
from tillworks.llm.main_text import article_text, extract_main_text
from tillworks.llm.queries import html_extraction
from tillworks.llm.recipe import table
from tillworks.storage.tables import create_small_df

FIRST_PARAGRAPH = (
    "The river rose overnight, flooding the lower fields, the mill and two roads."
)
SECOND_PARAGRAPH = (
    "By noon, however, the water had gone down, and the ferry was running again."
)
ARTICLE = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_WITH_H2 = ARTICLE.replace("h1", "h2")
EXPECTED_TEXT = f"Flood\n{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
LINKS = (
    "<ul>"
    + "<li><a href='/x'>Another story, with a long title, that is linked</a></li>" * 12
    + "</ul>"
)
COMMENT_HTML = "<p>Well, I think, honestly, that this is, all in all, quite a long remark, is it not?</p>"
COMMENT_SECTION = COMMENT_HTML * 8

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><article>{ARTICLE}</article><aside>{COMMENT_SECTION}</aside>",
    "unnamed": f"<div>{LINKS}</div><div>{ARTICLE}</div><div>Site, 2024</div>",
    "comments": f"<div class='post'>{ARTICLE}</div><div id='readerComments'><article>{COMMENT_SECTION}</article></div>",
    "unnamed comments": f"<div><div class=x1>{ARTICLE}</div><div class=x2>{f'<div>{COMMENT_HTML}</div>' * 3}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>Imprint</table>",
    "form": f"<form><div class='menu'>Home</div><div>{ARTICLE}</div></form>",
    "misnamed wrapper": f"<p>Skip</p><div class=layout-sidebar><main>{ARTICLE}</main><aside>{COMMENT_SECTION}</aside></div>",
    "own header": f"<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<p>Yes.<p>{SECOND_PARAGRAPH}<footer>x</footer></article>",
    "split": f"<h1>Flood</h1><div class=t><p>{FIRST_PARAGRAPH}<p>Yes.</div><div class=ad>Buy</div><div class=t>{SECOND_PARAGRAPH}</div>",
    "wrapped": f"<div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</div><div><p>Yes.</div><div><p>{SECOND_PARAGRAPH}</div></div>{LINKS}",
    "inserts": (
        f"<main><h1>Flood</h1><p>{FIRST_PARAGRAPH}<span class='ad'>Buy</span></p><form><p>Join us</p></form><p>Yes.</p>"
        "<div style='display: none'>x</div><script>'</p>'</script><!-- <p>x -->"
        f"<p>{SECOND_PARAGRAPH}</p><div>{LINKS}</div></main>"
    ),
    "comment sign in a script": f"<script>var start = '<!--';</script><article>{ARTICLE}</article>",
    "open comment": f"<article>{ARTICLE}<!-- {COMMENT_SECTION}",
    "open anchor": f"<div><a name=top>{ARTICLE}</div>",
    "logo": f"<h1><a href=/>Site</a></h1><div class='layout sidebar-right'><main>{ARTICLE}</main></div>",
    "misnamed article": f"<p>Skip</p><main><article class='story share-enabled'>{ARTICLE}</article></main>",
    "site title": f"<header><h1>Site</h1></header><div class=content-sidebar-wrap><article>{ARTICLE_WITH_H2}</article></div>",
    "form without title": f"<form><div id=menu>Home</div><div id=content>{ARTICLE_WITH_H2}</div></form>",
    "comments without title": f"<div>{ARTICLE_WITH_H2}</div><div class=comments><article>{COMMENT_SECTION}</article></div>",
    "cut off": f"<title>Site</title><div class='cookie-notice'>{COMMENT_SECTION}</div><div></span>{ARTICLE}<a href='",
}
HTML_FRAGMENTS = [
    *re.findall(r"<[^>]*>", "".join(LAYOUTS.values())),
    *"<>&;!/x, ",
    "&#" + "9" * 5000,
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert article_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_decodes_html_entities_and_collapses_whitespace_per_block():
    page = "<article><p> a\n\t<b>b</b>c &amp;amp; &#233;&lt;p&gt; <a href='/'>d</a><ul><li>e<li>f</ul>g<br>h</article>"
    assert article_text(page) == "a bc &amp; é<p> d\ne\nf\ng\nh"


def test_preserves_styled_inline_text_and_table_headers():
    sentence_html = "<p>See <a class=search-link href=/>the index</a> and <span class=notice>this</span> for the figures."
    table_html = "<table><tr class=header><th>Year<tr><td>2024</table>"
    assert (
        article_text(f"<article>{sentence_html}{table_html}")
        == "See the index and this for the figures.\nYear\n2024"
    )


def test_page_without_article_returns_empty_string():
    assert (
        article_text(
            f"<nav>{LINKS}</nav><div>{LINKS}</div><footer>{FIRST_PARAGRAPH}</footer>"
        )
        == ""
    )


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<p><b>x", "<a ", "</i>", "<!--", "<![x", "<ul><li>x", "<figure>x", "&#"],
)
def test_parses_deeply_nested_and_malformed_html_in_linear_time(unit):
    assert article_text(f"<article>{FIRST_PARAGRAPH}{unit * 50_000}").startswith(
        FIRST_PARAGRAPH
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in article_text("".join(fragments)).splitlines()
    )


def test_extract_main_text_returns_text_for_every_row(spark):
    schema = "page_id bigint, url string, html string, text int, n_chars int"
    rows = [
        (1, "u", "<p>é😀", 0, 0),
        (1, "u", "<p>é😀", 0, 0),
        (None, None, None, 0, 0),
        (2, "v", "", 0, 0),
    ]
    actual = row_multiset(extract_main_text(create_small_df(spark, rows, schema)))
    assert actual == Counter(
        {(1, "u", "é😀", 2): 2, (None, None, "", 0): 1, (2, "v", "", 0): 1}
    )
    assert extract_main_text(create_small_df(spark, [], schema)).count() == 0


def test_query_returns_article_element_text(spark, folders):
    text_by_page = {
        row.page_id: row.text
        for row in html_extraction(spark, folders["sf0.01"]).collect()
    }
    for page in table(spark, folders["sf0.01"], "pages").collect():
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page.html, re.S)[1]
        )
        assert text_by_page[page.page_id] == "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
