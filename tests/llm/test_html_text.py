"""Tests for main text extraction across HTML layouts. All pages, including malformed ones, are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableferry.llm import jobs
from tableferry.llm.html_text import (
    extract,
    gaussian_smooth,
    extract_main_text,
    two_means_threshold,
)
from tests.llm.texts import generate_prose
from tests.support import to_multiset, read_records

FIRST = generate_prose(70, "first")
SECOND = generate_prose(50, "second")
REMARK = generate_prose(200, "remark")
BODY = f"<h1>Title</h1><p>{FIRST}</p><h2>Next</h2><p>Yes.</p><ul><li>One<li>Two</ul><p>{SECOND}</p><p>End.</p>"
ARTICLE = "\n\n".join(["Title", FIRST, "Next", "Yes.", "One", "Two", SECOND, "End."])
MENU = "<ul>" + '<li><a href="/x">Some section</a></li>' * 6 + "</ul>"
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <svg> </svg> <main> <nav> <b> </b> <br/> <![ <!-- & x".split()

LAYOUTS = {
    "semantic": f"""<head><title>Tab</title><style>p {{}}</style><script>x = "</p>"</script></head>
        <header><p>A site</p></header><nav>{MENU}</nav><main><article>{BODY}<footer>Filed under</footer></article>
        <section id="comments"><article><p>{REMARK}</p></article></section></main><aside><p>{REMARK}</p></aside>""",
    "named": f"""<body class="has-sidebar"><div class="cookieNotice"><p>{REMARK}</p></div><div id="header">A site</div>
        <div class="post">{BODY}<div class="ad">Buy now</div><form><label>Your mail</label></form></div>
        <div class="comment-list"><p>{REMARK}</p><p>{REMARK}</p></div><div class="site_footer">Imprint</div>""",
    "unmarked": f"""<div>{MENU}</div><div><span>An offer for you</span></div><div><div>{BODY}</div></div>
        <div>{MENU}<div><b>All</b> <i>rights</i> reserved</div></div>""",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{MENU}<tr><td>Made by hand</table>",
    "flat": f"<body>{MENU}{BODY}{MENU}<div>Imprint</div></body>",
    "wrapped": f'<form><div class="layout-with-sidebar"><div>{BODY}</div><div class="sidebar">More</div></div></form>',
    "misnamed": f'<div class="no-ads"><article class="share">{BODY}</article><div id="replies">{REMARK}</div></div>',
    "headline outside": f"<div>{MENU}</div>"
    + BODY.replace("</h1>", "</h1><div>")
    + "</div><div>Imprint</div>",
    "links inside": f"<article>{BODY}{MENU}<div hidden>Unseen</div><p style='display: none'>Unseen</p></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a &amp;amp; &lt;b&gt;\n\t&#233;&nbsp;un<b>cut</b><!-- no --> </p>",
            "a &amp; <b> é uncut",
        ),
        (
            "<article><p><b>open<br>line<br><p>next<br><br>last",
            "open line\n\nnext\n\nlast",
        ),
        (
            '<article><header><h1>T</h1></header><p><a href="/x">A link</a></p></article>',
            "T\n\nA link",
        ),
        ("<p>a <noscript><p>enable it</p></noscript><button>Go</button>b</p>", "a b"),
        ("<p>a<![broken]> &#" + "9" * 5000 + "; &#000000000065;", "a \ufffd A"),
        ("plain text", "plain text"),
        (f"<nav>{MENU}</nav><footer>Only furniture</footer>", ""),
        ("", ""),
    ],
    ids=range(8),
)
def test_blocks_are_decoded_and_trimmed(page, text):
    assert extract(page) == text


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_malformed_html(fragments):
    text = extract("".join(fragments))
    assert text == text.strip()


def test_smoothing_and_clustering():
    assert gaussian_smooth(np.full(3, 2.0), 1) == pytest.approx([2, 2, 2])
    assert gaussian_smooth(np.eye(13)[6], 1)[5:8] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert two_means_threshold(np.array([9, 0, 1, 7, 2, 8])) == 7


def test_handles_null_duplicate_long_and_deeply_nested_pages(frame):
    long_page = "<article>" + f"<p>{FIRST}</p>" * 3000
    nested_page = "<div><b>" * 20_000 + "deep"
    pages = frame(
        "html string, text int",
        *((page, 1) for page in (None, "<p>a", "<p>a", long_page, nested_page)),
    )
    expected = "", "a", "a", "\n\n".join([FIRST] * 3000), "deep"
    assert to_multiset(pages.select(extract_main_text(F.col("html")))) == to_multiset(
        zip(expected)
    )
    assert frame("html string").select(extract_main_text(F.col("html"))).collect() == []


def test_extract_articles_returns_article_element_text(spark, medium_dir):
    expected = []
    for page in read_records(medium_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        cleaned = (
            " ".join(html.unescape(re.sub("</?br?>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, cleaned))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_multiset(jobs.extract_articles(spark, medium_dir)) == to_multiset(
        expected
    )
