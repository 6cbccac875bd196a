"""Pages as people write them: left-out end tags, comments as articles, boxes inside articles, deep nesting.

All pages are made up for the tests.
"""

import time

import pytest

from civic_analytics.llm.page_text import extract_text, parse_page
from civic_analytics.sources.workspace import fresh_dir


@pytest.mark.parametrize("html, text", [
    # head, body, paragraphs, list items and cells need no end tag
    ("<html><head><title>T</title><body><p>One<p>Two", ["One", "Two"]),
    ("<head><meta charset=utf-8><title>T</title><h1>Head</h1><p>One", ["Head", "One"]),
    ("<body><p class=notice>We use cookies<p>One<div>Two</div>", ["One", "Two"]),
    ("<body><p><b>One<p>Two</p>", ["One", "Two"]),
    ("<body><ul><li>One<li class=ad>Buy<li>Two <i>x<li>Three</ul>", ["One", "Two x", "Three"]),
    ("<body><table><tr><td>A<td>B<tr><td><p>C</table>", ["A", "B", "C"]),
    # comments, inside the article or beside it
    ("<article>Text<article class='comment'>First!</article></article>", ["Text"]),
    ("<article class='post has-comments'>Text</article><article class='comment odd'>First!</article>", ["Text"]),
    ("<main><p>Text</p><section id=comments><p>First!</section></main>", ["Text"]),
    ("", []), (None, []), ("   ", []), ("no markup", ["no markup"]), ("<p>a &lt; b &amp; c\n  d", ["a < b & c d"]),
])
def test_blocks(html, text):
    assert parse_page(html)[0] == text


def test_repeated_boxes_leave_the_article(spark):
    box = "<div><p>Read our guide</p><p>More from this site</p></div>"
    pages = [(n, f"https://a.example/{n}", f"<main><h1>News</h1><p>Story number {n}</p>{box}<p>Same closing words.</p></main>") for n in range(5)]
    pages += [(10 + n, f"https://b.example/{n}", f"<main><p>Story {n}</p>{box}</main>") for n in range(2)]  # too few to tell
    pages += [(20 + n, "https://c.example/", f"<main>{box}<p>A copied page</p></main>") for n in range(9)]  # one page, many copies
    pages += [(30, None, None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    got = {r.page_id: r.text for r in extract_text(df, fresh_dir(spark, "pages")).collect()}
    kept = "Read our guide\nMore from this site"
    assert got == (
        {n: f"News\nStory number {n}\nSame closing words." for n in range(5)}
        | {10 + n: f"Story {n}\n{kept}" for n in range(2)} | {20 + n: f"{kept}\nA copied page" for n in range(9)} | {30: ""}
    )
    assert extract_text(df.where("false"), fresh_dir(spark, "pages")).count() == 0


def test_time_grows_with_the_page():
    for unclosed in ("<div>x", "<b>x", "<p>x", "<li>x"):
        began = time.process_time()
        texts = parse_page(unclosed * 40_000)[0]
        assert "".join(texts).replace(" ", "") == "x" * 40_000
        assert time.process_time() - began < 20
