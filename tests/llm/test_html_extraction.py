"""Tests for main text extraction from synthetic HTML pages."""

import pytest

from crowdtab.llm import tables
from crowdtab.llm.html_extraction import extract_main_text
from crowdtab.llm.html_page import Page
from tests.llm.corpus import prose, table
from tests.support.compare import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
LONG_TEXT = prose(1, 300)

BOILERPLATE_HTML = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style><script>var t = "</p>";</script>
</head><body class="has-sidebar"><header><h1>Site</h1></header><div class="cookie-notice">{LONG_TEXT}</div>
<ul><li><a href=a>Home</a><li><a href=b>News</a><li><a href=c>Shop</a></ul>
<main><article class="post-12 tag-social"><header><h1>Head&shy;line</h1></header><div class="entry-content">
<p title="a > b">One <b>bo</b>ld\t&amp;\n <a href=x>linked</a><p>Two &lt;p&gt; &#x1F98E;<br>Three
<div class="ad">{LONG_TEXT}</div><!-- <p>gone</p> --><form><input name=q><p>{LONG_TEXT}</p></form><p hidden>{LONG_TEXT}</p>
<ul><li>Four<li>Five</ul></div><section id="comments"><article><p>{LONG_TEXT}</p></article></section></article></main>
<aside>{LONG_TEXT}</aside><footer>{LONG_TEXT}</footer>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            BOILERPLATE_HTML,
            "Head­line\nOne bold & linked\nTwo <p> 🦎\nThree\nFour\nFive",
        ),
        ("bare text, 1 < 2", "bare text, 1 < 2"),
        ("<nav>only furniture</nav>", ""),
        ("<p>cut <b>off<a href='", "cut off"),
        ("</div></p><P>stray</B> ends<script>never closed", "stray ends"),
        (
            f"<form><nav>Home</nav><div><h1>Wrapped</h1><p>{LONG_TEXT}</div></form>",
            f"Wrapped\n{LONG_TEXT}",
        ),
        (
            "<div class=text>First</div><div class=ad>Buy</div><div class=text>Second</div>",
            "First\nSecond",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_single_page(html, text):
    assert Page(html).extract([])[0] == text


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_host_consensus_selects_article_over_longer_boilerplate(
    spark, monkeypatch, broadcast_bytes
):
    def make_page(page_id, article):
        return f'<div class="col c{page_id}"><p>{article}</div><div><div><div class="box"><p>{prose(2, 40)}'

    monkeypatch.setattr(tables, "_BROADCAST_BYTES", broadcast_bytes)
    articles = {1: LONG_TEXT, 2: LONG_TEXT, 3: prose(3, 100_000), 4: "Short é."}
    rows = [
        (page_id, f"https://WWW.site.example:8/{page_id}", make_page(page_id, text))
        for page_id, text in articles.items()
    ]
    rows += [
        rows[0],
        (5, None, "<p>No host"),
        (6, "https://other.example", None),
        (None, "", ""),
    ]
    texts = articles | {5: "No host", 6: "", None: ""}
    expected = [
        {
            "page_id": page_id,
            "url": url,
            "text": texts[page_id],
            "n_chars": len(texts[page_id]),
            "by_consensus": page_id in articles,
        }
        for page_id, url, _ in rows
    ]
    assert Page(rows[3][2]).extract([])[0] != "Short é."
    assert_same_rows(
        extract_main_text(table(spark, rows, PAGES_SCHEMA)).select(*expected[0]),
        expected,
    )


def test_empty_table(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).isEmpty()
