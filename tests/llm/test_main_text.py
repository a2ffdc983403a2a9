"""Main text of made-up web pages, and of the stored ones against a plain reading of their markup."""

import html
import os
import re

import pytest

from tollgauge.llm.main_text import extract, extract_pages, main_text

LONG = "Prose that goes on for a while, as articles do, with commas and a full stop at its end. " * 3
LONG = LONG.strip()
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Part {i}</a></li>' for i in range(12)) + "</ul>"


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), (" \n ", ""), ("<nav>Menu</nav>", ""), ("just words", "just words"),
    # References, white space, breaks and inline markup within a block.
    ("<article><p>A &amp; B&nbsp;&#x2014;\n <b>bold</b>ly<br>new   line</article>", "A & B — boldly new line"),
    # Blocks that are never closed.
    (f"<article><h1>T</h1><p>{LONG}<p>Yes.<ul><li>one<li>two</ul></article><footer>c</footer>", f"T\n{LONG}\nYes.\none\ntwo"),
    ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", "a b\nc"),
    # What markup names as something else, within the article and around it.
    (f'<header><h1>Site</h1></header><div class="site-sidebar">{LONG}</div><article><header><h1>T</h1>by me</header>'
     f'<p>{LONG}</p><div class="shareButtons">Share</div><aside>{LONG}</aside><form>Mail <input></form><p>End'
     f'<span class="ad">Buy</span>ing.</p><section id="comments">{LONG}</section></article>', f"T\n{LONG}\nEnding."),
    (f'<article><p>{LONG}</p><article>A reader: {LONG}</article></article>', LONG),
    (f'<div class="no-sidebar"><p>{LONG}</p></div>', LONG),
    (f"<form><main>{MENU}<p>{LONG}</p></main></form>", "\n".join([*(f"Part {i}" for i in range(12)), LONG])),
    # Without markup for the article, the text per tag decides.
    (f"<body><div>{MENU}</div><h1>Title</h1><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><div>{MENU}</div>",
     f"Title\n{LONG}\nShort.\n{LONG}"),
    # Comments, sections only old browsers know, scripts with markup, and a page that breaks off.
    (f"<title>x</title><p>{LONG}<!-- <p>no --><![if !IE]><![odd[ x ]]><script>'<p>no'</script><!-- <p>no", LONG),
])
def test_pages(page, text):
    assert extract(page) == text


def test_long_and_deep_pages():
    assert extract(f"<article><p>{'word ' * 200_000}</p></article>") == ("word " * 200_000).strip()
    assert extract("<div>" * 5000 + LONG) == LONG


def test_columns_and_rows_stay(spark):
    pages = spark.createDataFrame([(1, "<p>a", "old"), (1, "<p>a", "old"), (2, None, None)], "page_id long, html string, text string")
    got = main_text(pages)
    assert got.columns == pages.columns
    assert sorted(map(tuple, got.select("page_id", "text").collect())) == [(1, "a"), (1, "a"), (2, "")]
    assert main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stored_pages(spark, data_root, tables):
    # These pages mark their articles, which hold headlines and paragraphs alone.
    folder = os.path.join(data_root, tables)
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for row in extract_pages(spark, folder).collect():
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.S)
        blocks = re.split("</?(?:p|h1)>", article[1] if article else "")
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " " if "<br>" in b else "", b)).split()) for b in blocks]
        assert row.text == "\n".join(b for b in blocks if b)
        assert row.n_chars == len(row.text)
