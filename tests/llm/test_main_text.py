"""Tests for article extraction on synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaynet.llm import queries
from assaynet.llm.main_text import extract_content_blocks, with_main_text
from tests.llm.corpus import (
    documents,
    generate_text,
    collect_rows_by_key,
    read_column_by_key,
    with_conflicting_columns,
)

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
CHATTER = generate_text(3, 150)
BODY = f"<p>{FIRST}</p><h2>Part two</h2><ul><li>One<li>Two</ul><p>Yes.<p>{SECOND}</p>"
EXPECTED_BLOCKS = ["Title", FIRST, "Part two", "One", "Two", "Yes.", SECOND]
LINKS = "<ul>" + "<li><a href='/x'>Another page, to see.</a></li>" * 30 + "</ul>"

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>
        <h1>Title</h1></header>{BODY}<form><p>Sign up.</p></form></article><section id=comments>
        <article><p>{CHATTER}</p></article></section></main><aside><p>{CHATTER}</aside>
        <footer>All rights, reserved.</footer>""",
    "class names": f"""<div class="cookieNotice"><p>{CHATTER}</p></div>
        <div class="page has-sidebar">
        <div class=post><h1>Title</h1>{BODY}<div class=ad-slot>Buy, now.</div></div>
        <div id=sidebar><p>{CHATTER}</p></div></div><div class="comment-list"><p>{CHATTER}</div>""",
    "no hints": f"""<div class=q>{LINKS}</div><div class=w>Sale, today.</div>
        <div class=e><h1>Title</h1>{BODY}</div>
        <div class=r><div><p>Nice one.</p></div><div><p>{
            generate_text(4, 20)
        }</p></div></div>""",
    "headline apart": f"""<div><h1>Title</h1></div><div class=x>{BODY}</div>
        <div class=y>Contact</div>""",
    "layout table": f"""<table><tr><td class=a>{LINKS}Elsewhere<td class=b><h1>Title</h1>{BODY}
        <tr><td class=c>Imprint</table>""",
    "form around all": f"<form><nav>{LINKS}</nav><main><h1>Title</h1>{BODY}</main></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title><body>{LAYOUTS[layout]}"
    assert extract_content_blocks(page) == EXPECTED_BLOCKS


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("just text", ["just text"]),
        (
            "<p>a&amp;b &lt;i&gt; &#x1F600;&nbsp;&bogus; 1 < 2",
            ["a&b <i> 😀 &bogus; 1 < 2"],
        ),
        (
            "<p>un<b>broken</b>\n\t word<br>next<!-- <p>no --> one",
            ["unbroken word next one"],
        ),
        ("<p>a<script>t='</p>'</script><style>p{}</style><span hidden>x</span>", ["a"]),
        ('<P title="a>b">text</i></div><img src=x><a href="cut', ["text"]),
        (
            "<article><p>Ok.</article><footer>A long, long line, with commas.</footer>",
            ["Ok."],
        ),
        (
            "<article><p>Cells:<table><tr><td>1<td>2</table></article>",
            ["Cells:", "1", "2"],
        ),
        (f"<nav>{LINKS}</nav><article></article><footer>Imprint.</footer>", []),
        (LINKS, []),
        (
            "<h2 id=related-work>Work</h2><pre>x <span class=comment># y</span>",
            ["Work", "x # y"],
        ),
        (f"<p>&#{'9' * 5000};", ["�"]),
        (f"{'<div>' * 30_000}deep{'</span>' * 30_000}", ["deep"]),
    ],
    ids=range(12),
)
def test_handles_edge_case_markup(page, expected):
    assert extract_content_blocks(page) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <a href= \" ' & x <article> <h1> <nav> <!-- <td>".split()
        )
    )
)
def test_malformed_html_yields_non_empty_trimmed_blocks(parts):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_content_blocks(" ".join(parts))
    )


def test_handles_null_html_duplicate_rows_and_empty_input(spark):
    pages = documents(spark, [(1, None), (2, "<p>é😀"), (2, "<p>é😀")]).toDF(
        "page_id", "html"
    )
    rows = with_main_text(with_conflicting_columns(pages, "text")).collect()
    assert sorted((row.text, row.n_chars) for row in rows) == [
        ("", 0),
        ("é😀", 2),
        ("é😀", 2),
    ]
    assert with_main_text(pages.limit(0)).collect() == []


def test_page_articles_query_returns_article_element_text(spark, lab_tables):
    result = collect_rows_by_key(queries.page_articles(spark, lab_tables), "page_id")
    for page_id, page in read_column_by_key(lab_tables, "pages", "html").items():
        inner_text = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = " ".join(html.unescape(inner_text).split())
        row = result.pop(page_id)
        assert (row["text"], row["n_chars"]) == (text, len(text))
    assert not result
