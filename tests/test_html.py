"""Tree building by the rules that browsers follow, one made-up page for each rule."""

from __future__ import annotations

import pytest

from offerlens.functions.html import parse, select
from offerlens.functions.page_fragments import detail_fragments, listing_fragments

#: Page, and the HTML of its body as a browser builds it.
PAGES = {
    "text without any tag": ("hi", "hi"),
    "head and body tags left out": ("<title>t</title><meta charset=x><p>a", "<p>a</p>"),
    "second body tag": ("<p>a<body class=x>b", "<p>ab</p>"),
    "paragraph ended by a block": ("<p>a<div>b</div>c", "<p>a</p><div>b</div>c"),
    "stray paragraph end": ("a</p>b", "a<p></p>b"),
    "list items": ("<ul><li>a<li>b<ul><li>c</ul></ul>", "<ul><li>a</li><li>b<ul><li>c</li></ul></li></ul>"),
    "terms": ("<dl><dt>a<dd>b<dt>c</dl>", "<dl><dt>a</dt><dd>b</dd><dt>c</dt></dl>"),
    "headings": ("<h1>a<h2>b</h3>c", "<h1>a</h1><h2>b</h2>c"),
    "inline end across a block": ("<span><div>a</span>b</div>", "<span><div>ab</div></span>"),
    "options": ("<select><option>a<option>b</select>", "<select><option>a</option><option>b</option></select>"),
    "rows and cells": (
        "<table><tr><td>a<td>b<tr><th>c</table>",
        "<table><tbody><tr><td>a</td><td>b</td></tr><tr><th>c</th></tr></tbody></table>",
    ),
    "cell without row": ("<table><td>a</table>", "<table><tbody><tr><td>a</td></tr></tbody></table>"),
    "sections": (
        "<table><caption>t<thead><tr><th>a<tbody><tr><td>b</table>",
        "<table><caption>t</caption><thead><tr><th>a</th></tr></thead><tbody><tr><td>b</td></tr></tbody></table>",
    ),
    "cells outside tables": ("<div><td>a</td></div>", "<div>a</div>"),
    "end tag held back by a cell": (
        "<div><table><tr><td>a</div>b</table>c</div>",
        "<div><table><tbody><tr><td>ab</td></tr></tbody></table>c</div>",
    ),
    "misplaced content of a table": ("<table>x<div>y</div><tr><td>a</table>", "x<div>y</div><table><tbody><tr><td>a</td></tr></tbody></table>"),
    "table in a cell": (
        "<table><tr><td><table><tr><td>a</table>b</table>",
        "<table><tbody><tr><td><table><tbody><tr><td>a</td></tr></tbody></table>b</td></tr></tbody></table>",
    ),
    "formatting closed in the wrong order": ("<b>a<i>b</b>c</i>d", "<b>a<i>b</i></b><i>c</i>d"),
    "formatting left open": ("<p><b>a</p><p>c</b>d", "<p><b>a</b></p><p><b>c</b>d</p>"),
    "formatting around a block": ("<b>1<p>2</b>3</p>", "<b>1</b><p><b>2</b>3</p>"),
    "link in a link": ("<a href=x>a<a href=y>b</a>", '<a href="x">a</a><a href="y">b</a>'),
    "tags in scripts": ("a<script>x='</p><div>'</script>b", "a<script>x='</p><div>'</script>b"),
    "tags in text fields": ("<textarea><b>&amp;</textarea>", "<textarea>&lt;b&gt;&amp;</textarea>"),
    "self-closing tags": ("<div/>a<svg><path/><g/></svg>b", "<div>a<svg><path></path><g></g></svg>b</div>"),
    "block in a drawing": ("<svg><g><p>a</svg>", "<svg><g></g></svg><p>a</p>"),
    "comments": ("a<!-- <p> --><!x>b</ >c<!-->d", "abcd"),
    "no tags": ("1 < 2 <3 &lt; &eacute", "1 &lt; 2 &lt;3 &lt; é"),
    "quotes in tags": ("""<i title="a>b" x='"' "q">c""", """<i title="a&gt;b" x="&quot;" "q"="">c</i>"""),
    "references in links": ('<a href="?a=1&copy=2&amp;b&lt;">x</a>', '<a href="?a=1&amp;copy=2&amp;b&lt;">x</a>'),
    "repeated attributes": ("<i id=a ID=b>c</i>", '<i id="a">c</i>'),
    "page that breaks off in a tag": ('<p>a<span class="b', "<p>a</p>"),
}


def body(page: str) -> str:
    whole = select(parse(page), "body")[0].outer_html()
    return whole[whole.index(">") + 1 :].removesuffix("</body>")


@pytest.mark.parametrize("rule", PAGES)
def test_body_is_that_of_a_browser(rule):
    page, want = PAGES[rule]
    assert body(page) == want


def test_head_and_body_always_exist():
    for page in ("", "<p>a", "<!doctype html><html><head></head><body></body></html>"):
        assert [n.tag for n in parse(page).elements()][:3] == ["html", "head", "body"]


@pytest.mark.parametrize("hidden", ["template", "iframe", "noscript", "script", "style", "textarea", "xmp", "title", "noembed"])
def test_cards_and_counts_in_text_or_templates_are_none(hidden):
    card = '<div class="mb-4 relative"><a href="/{}">x</a></div><div total-items={}></div>'
    found = listing_fragments(f"<body><{hidden}>{card.format(1, 1)}</{hidden}>{card.format(2, 2)}", "http://a.example/")
    assert (found["links"], found["total_items_text"]) == (["http://a.example/2"], "2")


def test_each_cell_keeps_its_own_link():
    cell = '<td><div class="mb-4 relative">{}</div>'
    page = f"<table><tr>{cell.format('none')}{cell.format('<a href=/2>x</a>')}"
    assert listing_fragments(page, "http://a.example/")["links"] == [None, "http://a.example/2"]


def test_unclosed_cards_in_cells_end_with_their_cell():
    page = '<table><tr><td><div class="mb-4 relative">none<td><div class="mb-4 relative"><a href=/2>x</a>'
    assert listing_fragments(page, "http://a.example/")["links"] == [None, "http://a.example/2"]


def test_thousands_of_nested_elements():
    deep = "<div>" * 5000 + "x" + "</div>" * 5000
    found = detail_fragments(f'<h1>t</h1><div class="html-renderer prose-content">{deep}</div><h1>u</h1>')
    assert found["description"] == [f'<div class="html-renderer prose-content">{deep}</div>'] and found["title"] == "t"


def test_publication_line_without_html_and_body_tags():
    page = "<div><div><div><div><div>" + "<div>" * 4 + "<div></div><div><div><div><span>Publiée"
    assert detail_fragments(page)["publication"] == "Publiée"
