"""Main text of small pages made up for these tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from eventide.llm.html_text import extract, main_text

LONG = "A sentence of the article that is long enough to look like prose, with commas."


@pytest.mark.parametrize(
    "html,text",
    [
        (None, ""),
        ("", ""),
        ("just text &amp; more", "just text & more"),
        (f"<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{LONG}<p>Short.</article><footer>(c)</footer>", f"Title\n\n{LONG}\n\nShort."),
        (f"<body><div class='cookie-notice'>{LONG * 5}</div><div id=content><h2>T</h2><p>a <b>b</b>c\n d<br>e</p><p>{LONG}</p></div></body>", f"T\n\na bc d e\n\n{LONG}"),
        (f"<main><p>{LONG}</p><section id='comments'><p>{LONG} {LONG}</p></section><form><p>{LONG}</p></form></main>", LONG),
        (f"<article><script>var a='</p><p>no';</script><p>{LONG}</p><style>p{{}}</style><!-- <p>no</p> --></article>", LONG),
        (f"<div><div><p>{LONG}</p><p>{LONG}</p></div><div><p>{LONG}</p></div></div><div><a>x</a> <a>y</a></div>", "\n\n".join([LONG] * 3)),
        (f"<body class='has-sidebar'><div class='sidebar'>{LONG}</div><p>{LONG} unclosed <b>tag", f"{LONG} unclosed tag"),
        ("<article><p>&lt;p&gt; caf&eacute; &#8364;&nbsp;5</p></article>", "<p> café € 5"),
        (f"<article><header><h1>Title</h1></header><p>{LONG}</p><article class='comment'><p>{LONG}</p></article></article>", f"Title\n\n{LONG}"),
        (f"<article><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table><p>{LONG}</article>", f"one\n\ntwo\n\na b\n\nc\n\n{LONG}"),
        (f"<main><article class='post category-social'><p>{LONG}</p></article></main>", LONG),
        (f"<article id='banner-ads-explained'><h1>T</h1><p>{LONG}</p><div class='share'>Share {LONG}</div></article>", f"T\n\n{LONG}"),
        (f"<nav>{LONG}</nav><div class='widget content'><p>{LONG}</p><p>{LONG}</p></div><div>(c)</div>", f"{LONG}\n\n{LONG}"),
    ],
)
def test_article_of_page(html, text):
    assert main_text(html) == text


def test_very_long_and_broken_pages():
    assert len(main_text("<p>" + "word " * 300_000)) == 5 * 300_000 - 1
    assert main_text("<div " * 3000) == ""
    assert main_text("<a href=\"" * 3000) is not None


@pytest.mark.parametrize("tag", ["<b>", "<div>", "<a>", "<li>", "<ul><li>", "<p><i>", "</b><b><i>", "<article>"])
def test_unclosed_tags_take_seconds(tag):
    began = time.time()
    assert main_text(tag * (200_000 // tag.count("<")) + LONG) == LONG
    assert time.time() - began < 20


def test_column_is_never_null(spark):
    rows = spark.createDataFrame([(1, "<p>a</p>"), (2, None), (2, None)], "page_id int, html string")
    assert sorted(r.text for r in rows.select(extract(F.col("html")).alias("text")).collect()) == ["", "", "a"]
