"""Tests for HTML main-text extraction. All pages, hosts and user comments are synthetic."""

import pytest

from fleetledger.llm import html_extraction
from fleetledger.llm.html_extraction import extract_main_text
from tests.llm.corpus import documents, keeps_extra_columns, prose
from tests.support.tables import to_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string"
BODY = prose(1, 60)
MORE = prose(2, 40)
NOISE = prose(3, 150)

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class='ad'>Buy</div><main><article>"
        f"<h1>Title</h1><p>{BODY}</p><aside>{NOISE}</aside><form><label>Mail</label></form><p>{MORE}</p></article>"
        f"<section id=comments><article><p>{NOISE}</p></article></section></main><footer>© us</footer>"
    ),
    "divs": (
        f"<div id=cookie-notice>We use cookies</div><div class='page has-sidebar'><div class=post><h1>Title</h1>"
        f"<div class=entry-body><p>{BODY}<div class=adSlot>Buy</div><p>{MORE}</div></div>"
        f"<div class=sidebar>{NOISE}</div></div>"
    ),
    "table": (
        f"<table><tr><td><a href=a>One</a> | <a href=b>Two</a><td><h1>Title</h1>{BODY}<br>{MORE}<tr><td>Fine print"
    ),
    "wrapped in a form": f"<form><div role=navigation>Go</div><div><h1>Title</h1><p>{BODY}<p>{MORE}</div></form>",
    "wrapper named like furniture": (
        f"<div class=content-sidebar-wrap><main><h1>Title</h1><p>{BODY}</p><p>{MORE}</p></main>"
        f"<div class=sidebar><p>{NOISE}</p></div></div>"
    ),
    "wrapper without a headline": f"<div class='page sidebar-left'><article><h2>Title</h2>{BODY}<p>{MORE}</div>",
    "long comments": (
        f"<div class=story><h1>Title</h1><p>{BODY}</p><ul><li><a href=x>Next story</a></ul><p>{MORE}</p></div>"
        f"<div class=comment-list><p>{NOISE}</p><p>{NOISE}</p></div>"
    ),
    "grid columns": (
        f"<div class=top><h1>Site</h1>{prose(4, 20)}</div><div class=col-8><h2>Title</h2><p>{BODY}<p>{MORE}</div>"
        f"<div class=col-4><p>{prose(5, 50)}</div>"
    ),
    "parts between adverts": (
        f"<div class=part>Title {BODY}</div><div class=x1>{prose(6, 70)}</div><div class=part>{MORE}</div>"
    ),
    "a div per paragraph": f"<div><h1>Title</h1><div>{BODY}</div><div>{MORE}</div></div><div>{prose(7, 30)}</div>",
    "own header": f"<article><header><h1>Title</h1></header><section>{BODY}</section><section>{MORE}</section>",
    "own header by name": f"<div class=post><div class=post-header><h1>Title</h1></div><div><p>{BODY}<p>{MORE}",
    "own header in main": f"<main><div class=header>Site</div><header><h1>Title</h1></header><p>{BODY}<p>{MORE}",
    "article named like furniture": (
        f"<article class='post comments-open'><h1>Title</h1><p>{BODY}<p>{MORE}</article><div id=comments>{NOISE}"
    ),
    "comment with a headline": (
        f"<article><h1>Title</h1><p>{BODY}<p>{MORE}</p><article class=comment><h1>Ann</h1>Nice</article></article>"
    ),
    "open anchor": f"<article><h1>Title</h1><a name=top><div>{BODY}</div><div>{MORE}</div></article>",
}
MARKUP_CASES = {
    "<p>a &amp;amp; b &lt;i&gt; &#233;&#xE9;&eacute; &bogus; &#"
    + "9" * 5000: "a &amp; b <i> ééé &bogus; �",
    "<p>un<b>bro</b><i>ken</i>\n\t word<br>next<p><b>open<p>still": "unbroken word next open still",
    '<script>var t="</p><p>x";</script><style>p{}</style><!-- <p>no --><P TITLE="a>b">1 < 2</P>': "1 < 2",
    "<p><a href=x>a paragraph that is one link</a></p><p hidden>no</p></div></span>": "a paragraph that is one link",
    "<p>cut off <a href='x": "cut off",
    "<p>kept</p><script>never closed <p>x": "kept",
    "<div>" * 20_000 + "deep": "deep",
    "<b>" * 20_000 + "<p>x" * 3: "x x x",
    "<h2 id=related-work>Related work</h2><p>text<h2 class=related>More": "Related work text",
    "<pre><code>x = 1 <span class=hljs-comment># one</span><button>Copy</button></code></pre>": "x = 1 # one",
    "<p>before<iframe src='x'/><p>after<iframe src='y'>no frames</iframe>": "before after",
    "<p>shown</p><div style='visibility: hidden'>no</div><div role=search>Find</div>": "shown",
    "no markup at all": "no markup at all",
    "<nav>only a menu</nav>": "",
}


def alone(html):
    return html_extraction._extract_page_text(html.encode(), [])[0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_from_common_layouts(layout):
    page = (
        f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{LAYOUTS[layout]}"
    )
    assert alone(page) == f"Title {BODY} {MORE}"


def test_handles_entities_whitespace_and_malformed_markup():
    assert [alone(html) for html in MARKUP_CASES] == list(MARKUP_CASES.values())


def test_host_consensus_selects_article_over_longer_teasers(spark):
    def make_page(post_id, article, teasers):
        return f"<div class='post-{1000 + post_id} text'><p>{article}</p></div><div class=box><p>{teasers}</p></div>"

    rows = [
        (i, f"https://www.a.example/{i}", make_page(i, prose(i, 200), "See also"))
        for i in range(6)
    ]
    rows += [
        (6 + i, f"http://a.example/old{i}", f"<center>{prose(i, 30)}</center>")
        for i in range(2)
    ]
    long_teaser_page = make_page(99, "Brief.", NOISE)
    rows += [
        (10, "http://A.example:80/x?y", long_teaser_page),
        (11, "https://b.example/", long_teaser_page),
    ]
    rows += [(12, "http://a.example/empty", make_page(98, "", NOISE))]
    expected = [(i, prose(i, 200), True) for i in range(6)] + [
        (6 + i, prose(i, 30), True) for i in range(2)
    ]
    expected += [(10, "Brief.", True), (11, NOISE, False), (12, "", True)]
    extracted_df = extract_main_text(documents(spark, rows, PAGES_SCHEMA))
    assert to_multiset(
        extracted_df.select("page_id", "text", "by_consensus")
    ) == to_multiset(expected)


def test_returns_text_for_every_edge_case_row(spark):
    paragraphs = [prose(i, 100) for i in range(2000)]
    rows = [
        (1, None, "<p>x"),
        (2, "no host", "<p>y"),
        (None, "http://a.example", None),
        (4, "http://a.example", ""),
    ]
    rows += [
        (
            5,
            "http://b.example",
            "<article>" + "".join(f"<p>{text}" for text in paragraphs),
        )
    ] * 2
    extracted_df = extract_main_text(
        documents(spark, rows, PAGES_SCHEMA).selectExpr("*", "1 AS text")
    )
    expected = [
        (1, "x"),
        (2, "y"),
        (None, ""),
        (4, ""),
        *[(5, " ".join(paragraphs))] * 2,
    ]
    assert to_multiset(extracted_df.select("page_id", "text")) == to_multiset(expected)
    assert keeps_extra_columns(extracted_df)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).isEmpty()
