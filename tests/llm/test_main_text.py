"""Tests for exact article text extraction across HTML layouts. All pages are synthetic."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanlab.frames import create_literal_df
from loanlab.llm.main_text import composite_density, extract_main_text, main_text
from loanlab.llm.page_tree import parse_page
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows

LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(6))
NOTE = generate_text("note", 12)
COMMENTS = "".join(
    f'<div><a href="/u">{generate_text(n, 1)}</a><p>{generate_text(("said", n), 150)}</p></div>'
    for n in range(5)
)

LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav><ul>{links}</ul></nav></header><main><article><header><h1>{title}</h1>"
    "</header>{all}<aside>{note}</aside></article><section id='comments'>{comments}</section></main>"
    "<footer>{note}</footer>",
    "named boxes": "<div id='topNav'><ul>{links}</ul></div><div class='cookie-bar'>{note}</div>"
    "<div class='page has-sidebar'><div class='story'><h1>{title}</h1>{first}<div class='ad slot'>{note}</div>{rest}"
    "</div><div class='sidebar'><p>{note}</p></div><div class='comments'>{comments}</div></div>",
    "unnamed boxes": "<div><ul>{links}</ul></div><div>{note}</div><div><h1>{title}</h1>{all}</div>"
    "<div><ul>{links}</ul>{note}</div>",
    "title apart": "<div><ul>{links}</ul></div><div class='a'><h1>{title}</h1><div class='b'>{all}</div></div>"
    "<div class='c'>{note}</div>",
    "split": "<ul>{links}</ul><div><h1>{title}</h1><div class='part'>{first}</div><div class='x'><ul>{links}</ul></div>"
    "<div class='part'>{rest}</div></div>",
    "table": "<table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{all}<tr><td>{note}</table>",
    "inside a form": "<form><ul>{links}</ul><div><h1>{title}</h1>{all}<button>Send</button></div></form>",
    "links inside": "<article><h1>{title}</h1>{first}<ul>{links}</ul>{rest}<form>{note}</form></article><p>{note}",
    "blog": "<div class='header'><h1>Site</h1></div><div class='content-sidebar'><div class='post'><div "
    "class='post-header'><h1>{title}</h1></div><div class='entry'>{all}</div></div><aside>{note}</aside></div>"
    "<ol class='comment-list'>{comments}</ol>",
    "unnamed comments": "<div><h1>Site</h1><ul>{links}</ul></div><div><div><h1>{title}</h1>{all}</div>"
    "<div><h3>Replies</h3>{comments}</div><div><h3>About</h3><p>{note}</p><ul>{links}</ul></div></div>",
    "lesser title": "<div><p>{note}</p></div><div><h1><a href='/'>Site</a></h1><ul>{links}</ul></div>"
    "<div><h2>{title}</h2><div>{first}</div><div>{rest}</div></div><div><p>{note}</p></div>",
    "bare": "<h1>{title}</h1>{all}",
}


@pytest.mark.parametrize("sizes", [(60, 2, 90, 40, 1, 70), (300, 5), (25, 30)], ids=str)
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout, sizes):
    title = generate_text("title", 5)
    blocks = [generate_text(("block", i), size) for i, size in enumerate(sizes)]
    paragraphs = [f"<p>{block}</p>\n" for block in blocks]
    midpoint = len(paragraphs) // 2
    parts = {
        "all": "".join(paragraphs),
        "first": "".join(paragraphs[:midpoint]),
        "rest": "".join(paragraphs[midpoint:]),
    }
    body = LAYOUTS[layout].format(
        title=title, links=LINKS, note=NOTE, comments=COMMENTS, **parts
    )
    head = "<head><title>Site</title><style>p{}</style><script>var t='</p><p>no';</script></head>"
    assert main_text(f"<!DOCTYPE html><html>{head}<body>{body}</body></html>").split(
        "\n"
    ) == [title, *blocks]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp; b&nbsp;&#233;&#x41; &lt;i&gt;\n\t c </p>", "a & b éA <i> c"),
        (
            "<article><p><b>open<br><p>un<i>bro</i>ken <a href=x>link</a> end</article>",
            "open\nunbroken link end",
        ),
        (
            "<p>seen<span hidden>un<span>seen</span></span><!-- no --><svg><title>x</title></svg> too",
            "seen too",
        ),
        (
            "<div style='display: none'><p>a long hidden paragraph</p></div><p>shown",
            "shown",
        ),
        (
            "<article><p>first<ul><li>one<li>two</ul><p><a href=x>only a link</a>",
            "first\none\ntwo\nonly a link",
        ),
        ("<![odd]> plain text", "plain text"),
        (f"<nav>{NOTE}</nav><footer>{NOTE}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<P title='a>b'>1 < 2 &#" + "9" * 5000 + ";<a href='cut off", "1 < 2 \ufffd"),
        ("<p>kept" + "<!--" * 50_000, "kept"),
        ("<p>kept" + '<a b="' * 50_000, "kept"),
    ],
    ids=range(11),
)
def test_html_parsing_matches_browser_behaviour(html, text):
    assert main_text(html) == text


def test_composite_density_matches_formula():
    nodes = parse_page(
        f"<div><p>{'x' * 90}<a href=x>{'y' * 10}</a></div><a href=x>{'z' * 100}</a>"
    )
    log_base = math.log(100 / 90 * 10 + 110 / 200 * 100 + math.e)
    assert composite_density(nodes[1], nodes[0]) == pytest.approx(
        100 / 2 * math.log(100 / 10 * 2 / 1, log_base)
    )


FRAGMENTS = [
    "<a href=x>",
    "word ",
    *"<p> </p> <div> </div> </a> <article> <nav> <h1> <td> <svg> <!-- <![ < &#".split(),
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_malformed_html_yields_trimmed_non_empty_lines(html):
    assert all(
        line and line == " ".join(line.split()) for line in main_text(html).splitlines()
    )


def test_extracts_text_for_every_row(spark):
    long_text = generate_text("long", 200_000)
    schema = "page_id long, text int, html string"
    rows = [
        (1, 0, None),
        (2, 0, ""),
        (None, 0, "<p>a"),
        (None, 0, "<p>a"),
        (3, None, f"<p>{long_text}"),
    ]
    actual = (
        extract_main_text(create_literal_df(spark, rows, schema))
        .select("page_id", "text")
        .collect()
    )
    assert_same_rows(
        actual, [(1, ""), (2, ""), (None, "a"), (None, "a"), (3, long_text)]
    )
    assert extract_main_text(create_literal_df(spark, [], schema)).collect() == []
