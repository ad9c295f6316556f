"""Main texts of small sites built by the test, template and odd pages included."""

import time
from functools import reduce

import pytest

from carelake.llm.html_wrapper import (align, extract_main_text, main_region, main_text,
                                       page_wrapper)

PAGE = """<!DOCTYPE html><html><head><title>T {i}</title><style>p{{}}</style>
<script>var a = "</p><article>no</article>";</script></head><body>
<header><a href="/">Site {i}</a></header><nav><ul><li>Home<li>News {i}</ul></nav>
<div class="cookie-notice"><p>We use cookies</p></div><!-- <p>hidden</p> -->
<article><h1>Title&nbsp;{i} &amp;amp; more</h1><p>First <b>bold</b>{i}
 line<br>next<p>Second {i}{extra}<div class="ad">Buy {i}</div><p>Follow us for more</p>
<section id="comments"><p>Reader {i}: nice</p></section></article>
<aside>Other {i}</aside><form><label>Mail</label></form><footer>&copy; 2020</footer></body></html>"""
SCHEMA = "page_id long, url string, html string"


def test_article_without_its_surroundings(spark):
    extra = ["", "<ul><li>one</li><li>two &lt;3</li></ul>"]
    rows = [(i, f"http://a.b/{i}", PAGE.format(i=i, extra=extra[i % 2])) for i in range(24)]
    rows += [(90, "http://a.b/x", None), (91, None, ""), (92, "nohost", "plain  text <p>a<p>b"),
             (93, "http://q.r/", "<div>only <i>di</i>v</div> tail"), (90, "http://a.b/x", None)]
    got = extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: r.text for r in got}
    for i in range(24):
        listed = ["one", "two <3"] if i % 2 else []
        assert texts[i].split("\n\n") == [f"Title {i} &amp; more", f"First bold{i} line next",
                                          f"Second {i}", *listed, "Follow us for more"]
    assert texts[90] == texts[91] == ""
    assert texts[92] == "plain text\n\na\n\nb"
    assert texts[93] == "only div\n\ntail"
    assert all(r.n_chars == len(r.text) for r in got)


def test_unmarked_pages_lose_only_what_all_share():
    page = "<div><p>Our site</p></div><div class='x'><p>Text {}</p><p>More</p></div>"
    merged = reduce(align, (page_wrapper(page.format(i)) for i in range(20)))
    assert main_text(page.format(3), main_region(merged)) == "Text 3\n\nMore"
    equal = reduce(align, (page_wrapper(page.format(1)) for i in range(20)))
    assert main_text(page.format(1), main_region(equal)) == "Our site\n\nText 1\n\nMore"


@pytest.mark.parametrize("page", [
    "<body><div>Site</div><h1 class='post-title'>Title {0}</h1><div class='post-body'>Text {0}</div>",
    "<body><div>Site</div><h1>Title {0}</h1><div class='content'><p>Text {0}</p></div>",
    "<body><div>Site</div><div class='story-a'>Title {0}</div><div><p class='entry'>Text {0}</p></div>",
])
def test_article_in_several_blocks(page):
    merged = reduce(align, (page_wrapper(page.format(i)) for i in range(12)))
    assert main_text(page.format(3), main_region(merged)) == "Title 3\n\nText 3"


@pytest.mark.parametrize("pages", [5, 40])
def test_menus_and_long_notices_of_unmarked_pages(pages):
    notice = "<section>" + "All rights are reserved. " * 10 + "</section>"
    page = "<ul><li>Home</li><li>News</li></ul><div><p>Text {}</p><p>{}</p></div>"
    made = [page.format(i, f"word{i} " * 100) + notice * (i != 7) for i in range(pages)]
    merged = reduce(align, map(page_wrapper, [None, *made, ""]))
    for i in (0, 3, pages - 1):
        want = f"Text {i}\n\n" + (f"word{i} " * 100).strip()
        assert main_text(made[i], main_region(merged)) == want


@pytest.mark.parametrize("layout", ["container has-sidebar", "layout no-sidebar", "sidebar-left"])
def test_layout_named_after_its_sidebar(layout):
    page = (f"<body><div class='{layout}'><article><h1>Title {{0}}</h1><p>Text {{0}}</p>"
            "<div class='social-science'><p>Study {0}</p></div><div class='social-links'>Share</div>"
            "</article><div class='sidebar'>More {0}</div></div>"
            "<div id='comments'><article>Reader {0}</article></div>")
    merged = reduce(align, (page_wrapper(page.format(i)) for i in range(12)))
    assert main_text(page.format(3), main_region(merged)) == "Title 3\n\nText 3\n\nStudy 3"


@pytest.mark.parametrize("unclosed, text", [
    ("<script ", ""), ("<select>", ""), ("<div class=\"", ""), ("<!-- ", ""), ("</p>", ""),
    ("<div>x", "x"), ("<div></p>x", "x"), ("<p>x<h2>x", "x"), ("< ", "<")])
def test_a_megabyte_of_broken_markup(unclosed, text):
    page = "<p>Start</p>" + unclosed * (1_000_000 // len(unclosed))
    started = time.monotonic()
    merged = align(page_wrapper(page), page_wrapper(page))
    found = main_text(page, main_region(merged)).split()
    assert found[0] == "Start" and set(found[1:]) == ({text} if text else set())
    assert time.monotonic() - started < 30


def test_many_kinds_of_blocks_in_a_row():
    letters = [a + b for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrst"]
    page = "<main>" + "".join(f"<div class='x{w}'>{w}</div>" for w in letters) + "</main><p>End</p>"
    merged = align(page_wrapper(page), page_wrapper(page))
    assert len(merged["kids"][0]["kids"]) <= 200
    assert main_text(page, main_region(merged)).split() == letters


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
