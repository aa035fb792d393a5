"""The pages here are made up for the tests, including the deliberately broken markup."""

import time

import pytest

from feedlens.llm.html_text import extract_main_text, html_to_main_text
from feedlens.operators.frames import create_literal_df
from tests.llm.corpora import add_conflicting_columns
from tests.support import collect_sorted_rows

ARTICLE_TEXT = " ".join(
    ["The old mill by the river ground its last sack of flour on Monday."] * 3
)
COMMENT_TEXT = " ".join(["I remember that mill well, and I am sorry to see it go."] * 9)
MENU_HTML = (
    "<ul><li><a href='/'>Home</a> |<li><a href='/news'>News of the valley</a></ul>"
)


def test_extracts_article_from_semantic_markup():
    html = f"""<!DOCTYPE html><html><head><title>Mill</title><style>p {{ top: 0 }}</style></head>
    <body class="has-sidebar"><header><h1>Valley Post</h1></header><nav>{MENU_HTML}</nav>
    <div id="cookieBar">{COMMENT_TEXT}</div><div>{COMMENT_TEXT}</div><!-- <p>draft</p> -->
    <main><article><header><h1>Mill &amp; river</h1></header><p>{ARTICLE_TEXT}
    <div class="ad-slot"><p>{COMMENT_TEXT}</div><script>let end = "</p></article>";</script>
    <P>So<b>on</b>,&#32;<a title="a > b" href="/x">very\n  soon</a>.<BR>1 &lt; 2 &amp;lt; 3</P>
    <p hidden>Secret</p><form><p>Sign up<button>Go</button></form><p>End.</p>
    <section class="comments"><article><p>{COMMENT_TEXT}</p></article></section></article></main>
    <aside>{COMMENT_TEXT}</aside><footer>&copy; Valley Post</footer></body></html>"""
    expected = [
        "Mill & river",
        ARTICLE_TEXT,
        "Soon, very soon.",
        "1 < 2 &lt; 3",
        "End.",
    ]
    assert html_to_main_text(html).split("\n") == expected


def test_extracts_article_from_plain_divs_by_text_density():
    html = f"""<div><div>Valley Post</div><div>{MENU_HTML}</div></div>
    <div><div><h1>Mill</h1></div>
    <div><p>{ARTICLE_TEXT}<p>Yes.<p>No.<p>Why?<p>So.<p>Well.<p>{ARTICLE_TEXT}</div></div>
    <div><div>Weather: fair</div></div>
    <div><div><p>{ARTICLE_TEXT}</p></div></div>
    <div><div>{MENU_HTML}</div><div>Printed on the web</div></div>"""
    expected = [
        "Mill",
        ARTICLE_TEXT,
        "Yes.",
        "No.",
        "Why?",
        "So.",
        "Well.",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
    ]
    assert html_to_main_text(html).split("\n") == expected


@pytest.mark.parametrize(
    "html, text",
    [
        (
            f"<nav>{MENU_HTML}</nav><article><p>Hi.</article><footer>{COMMENT_TEXT}</footer>",
            "Hi.",
        ),
        (
            f"<form><div>Log in</div><article>{ARTICLE_TEXT}</article></form>",
            ARTICLE_TEXT,
        ),
        (
            f"Skip<div class='sidebar-left'><main>{ARTICLE_TEXT}</main><div>{COMMENT_TEXT}</div></div>",
            ARTICLE_TEXT,
        ),
        (
            f"<div class='content-sidebar-wrap'><p>{ARTICLE_TEXT}<div class='sidebar'>{COMMENT_TEXT}</div>",
            ARTICLE_TEXT,
        ),
        ("<div><div>one</div></div><div><div>two</div></div>", "one\ntwo"),
        ("<p>a<svg/>b<svg><text>icon</text></svg><script src='x'/>c", "abc"),
        ("plain < text & more", "plain < text & more"),
        ("</div></p>text<script>never closed", "text"),
        ("text<a href='never closed", "text"),
        (f"&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        (
            "<h2 id='related-work'>Related</h2><pre><i class='comment'># why",
            "Related\n# why",
        ),
        (MENU_HTML, ""),
    ],
)
def test_handles_markup_edge_cases(html, text):
    assert html_to_main_text(html) == text


@pytest.mark.parametrize(
    "unit",
    ["<div>", "</p>", "<", "<a ", "<a b='", "<!--", "<script ", "<p>x", "&", "<b>x "],
)
def test_parses_malformed_markup_in_linear_time(unit):
    start_time = time.process_time()
    html_to_main_text(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_extracts_text_for_every_row(spark):
    long_html = f"<p>{ARTICLE_TEXT}</p>" * 5000
    pages = [
        (1, "u", None),
        (2, None, ""),
        *[(3, "u", "<p>\U0001f30d</p>")] * 2,
        (None, "u", long_html),
    ]
    pages = add_conflicting_columns(
        create_literal_df(spark, pages, "page_id long, url string, html string")
    )
    assert collect_sorted_rows(extract_main_text(pages)) == [
        (
            None,
            "u",
            "\n".join([ARTICLE_TEXT] * 5000),
            5000 * (len(ARTICLE_TEXT) + 1) - 1,
        ),
        (1, "u", "", 0),
        (2, None, "", 0),
        *[(3, "u", "\U0001f30d", 1)] * 2,
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()
