"""Page extraction: pages rendered by the test from known offers are read back.

All page content below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from html import escape

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import offerlens.functions.page_fragments as PF
from offerlens.functions.html import parse, select
from offerlens.operators import pages as P
from offerlens.sources.search import search_grid

# Icon dictionary made up for the test; the salary prefix extends another one.
ICONS = [
    (1, "M1 calendar", "start_date"),
    (2, "M2 clock", "duration"),
    (3, "M3 wallet long", "salary"),
    (4, "M4 briefcase", "experience"),
    (5, "M5 house", "remote_work"),
    (6, "M6 pin", "location"),
    (7, "M3 wallet", "salary"),
    (8, "M2", "duration"),
]
PATHS = {"start_date": "M1 calendar x", "duration": "M2 clock x", "salary": "M3 wallet long x",
         "experience": "M4 briefcase x", "remote_work": "M5 house x", "location": "M6 pin x"}

Y, D = "€⁄an", "€⁄j"  # pay markers with U+2044


def sidebar_row(path, value):
    icon = f'<svg viewBox="0 0 24 24"><path d="{escape(path)}"></path></svg>' if path is not None else ""
    return f'<div class="flex items-center py-1">{icon}<span class="w-full text-sm line-clamp-2">{escape(value)}</span></div>'


def detail_html(o, rows):
    contracts = "".join(f'<span class="tag"><div class="truncate">{escape(c)}</div></span>' for c in o["contracts"])
    skills = "".join(f'<a class="tag" href="/s"><div class="truncate">{escape(s)}</div></a>' for s in o["skills"])
    profile = "".join(f"<span>{escape(p)}</span>" for p in o["profile"])
    side = "".join(sidebar_row(p, v) for p, v in rows)
    return (
        "<!DOCTYPE html><html><head><title>t</title><script>var s='</p>';</script></head><body>"
        "<div><div><div><div><div class=\"page\"><div><div><div>"
        f'<div class="header"><div class="crumbs"></div><div class="meta"><div><div><span>{o["pub"]}</span></div></div></div></div>'
        f'<div class="main"><h1>\n  {escape(o["title"])}\n</h1>'
        f'<p class="font-semibold text-sm">{escape(o["company"])}</p>'
        f'<div class="flex items-center mr-6 mb-4">{profile}</div>'
        f'<div class="tags">{contracts}</div><div class="skills">{skills}</div>'
        f'<div class="html-renderer prose-content"><p>{escape(o["desc"])}<p>second</div>'
        "<p>Postuler<p>Partager</div>"
        f'<aside><div class="flex flex-col gap-4"><div class="grid">{side}</div></div></aside>'
        "</div></div></div></div></div></div></div></div></body></html>"
    )


OFFER = {
    "title": "Data Engineer (H/F)",
    "company": "Société < Test >",
    "contracts": [" CDI ", "Freelance", ""],
    "skills": ["Python", " SQL", "python"],
    "profile": ["Paris, Île-de-France ", " 20 - 99 salariés ", " ESN"],
    "pub": "  Publiée le 06/08/2025 - Mise à jour le 07/08/2025 ",
    "desc": "Mission <longue> & passionnante",
}
ROWS = [
    (PATHS["location"], " Lyon, Auvergne "),
    ("M9 unknown", "ignored"),
    (None, "no icon"),
    (PATHS["duration"], "3 mois"),
    (PATHS["salary"], f"40k {Y}"),
    (PATHS["duration"], "6 mois"),
    ("M3 wallet short", f"45k-55k {Y}, 400-500 {D}"),
    (PATHS["remote_work"], "   "),
]


def test_tree_builder_handles_unclosed_and_raw_text():
    root = parse("<div class='a'><p>one<p>two</div><script>x='</p>'</script><div/><span>s</span>")
    assert [n.texts() for n in select(root, "div.a p")] == [["one"], ["two"]]
    spans = select(root, "div span")
    assert [s.texts() for s in spans] == [["s"]]


@pytest.fixture(scope="module")
def icons(spark):
    return P.IconDictionary(spark.createDataFrame(ICONS, "priority int, prefix string, field string"))


@pytest.fixture(scope="module")
def details(spark):
    pages = [
        (1, 10, "https://jobs.example.org/o/1", 200, dt.datetime(2026, 1, 5, 8), detail_html(OFFER, ROWS)),
        (2, 10, "https://jobs.example.org/o/2", 200, dt.datetime(2026, 1, 6, 8), None),
        (3, 10, "https://jobs.example.org/o/3", 200, dt.datetime(2026, 1, 6, 9), "<html><body><h1>Only a title"),
    ]
    df = spark.createDataFrame(pages, "page_id long, crawl_id long, url string, status int, fetched_at timestamp_ntz, html string")
    return P.parse_details(df).cache()


def test_extracted_offer_fields(details, icons):
    offers = {r.page_id: r for r in P.offers_from_details(details, icons).collect()}
    o = offers[1]
    assert o.job_title == "Data Engineer (H/F)"
    assert o.company_name == "Société < Test >"
    assert o.contract_types == ["CDI", "Freelance"]
    assert o.skills == ["Python", "SQL", "python"]
    assert o.company_description == OFFER["profile"]
    assert o.publication_date == "Publiée le 06/08/2025 - Mise à jour le 07/08/2025"
    assert o.description == [
        '<div class="html-renderer prose-content"><p>Mission &lt;longue&gt; &amp; passionnante</p><p>second</p></div>'
    ]
    assert o.location == "Lyon, Auvergne"
    assert o.duration == "6 mois"  # the later row wins
    assert (o.salary, o.daily_rate) == (f"45k-55k {Y}", f"400-500 {D}")
    assert o.remote_work == "" and o.start_date == "" and o.experience == ""
    truncated = offers[3]
    assert truncated.job_title == "Only a title" and truncated.skills == []


def test_rejects_and_labels(details, icons):
    rejects = P.rejects_from_details(details).collect()
    assert [(r.page_id, r.error) for r in rejects] == [(2, "page has no html")]
    labelled = [(r.pos, r.field, r.value) for r in P.labelled_rows(details, icons).orderBy("page_id", "pos").collect()]
    assert labelled == [
        (0, "location", "Lyon, Auvergne"),
        (3, "duration", "3 mois"),
        (4, "salary", f"40k {Y}"),
        (5, "duration", "6 mois"),
        (6, "salary", f"45k-55k {Y}, 400-500 {D}"),
    ]
    pivot = P.pivot_sidebar(details, icons).collect()
    assert len(pivot) == 1 and pivot[0].duration == "6 mois" and pivot[0].remote_work is None


def test_thousands_of_icons_are_matched_by_priority(spark, details, icons):
    more = [(100 + i, f"N{i} ", f"other{i % 40}") for i in range(5000)] + [(1, "N77 7", "first"), (2, "N77 7", "second")]
    big = P.IconDictionary(spark.createDataFrame(ICONS + more, "priority int, prefix string, field string"))
    small_result = sorted(map(tuple, P.labelled_rows(details, icons).collect()))
    assert small_result == sorted(map(tuple, P.labelled_rows(details, big).collect()))
    paths = spark.createDataFrame([("N4999 x",), ("N77 7z",), ("n1 ",), ("N5000 ",)], "path string")
    assert [r[0] for r in paths.select(big.label(F.col("path"))).collect()] == ["other39", "first", None, None]


@pytest.mark.parametrize(
    "page, selector, texts",
    [
        ("<p class=a class=b>x", "p.a", [["x"]]),  # the first of repeated attributes counts
        ("<div class=a>x</span>y</div>", "div.a", [["xy"]]),  # a stray end tag closes nothing
        ("<b>12<!-- --> mois</b>", "b", [["12", " mois"]]),  # a comment ends a text
        ("<title><p>x</p></title><textarea><p>&lt;</textarea>", "textarea", [["<p><"]]),
        ("<title><p>x</p></title>", "p", []),
        ("<a>one<a>two</a>", "a a", []),  # a link ends an open link
        ("<table><tr><td><b>x</table>y", "td b", [["x"]]),
    ],
)
def test_tree_follows_browser_rules(page, selector, texts):
    assert [n.texts() for n in select(parse(page), selector)] == texts


def test_one_bad_link_keeps_the_others(spark):
    card = '<div class="mb-4 relative"><a href="{}">x</a></div>'
    html = '<div total-items="0000000040" items-per-page="16">' + card.format("http://[bad") + card.format("/o/2") + "</div>"
    rows = [(1, "https://jobs.example.org/jobs", 200, html)]
    listing = P.parse_listings(spark.createDataFrame(rows, "page_id long, url string, status int, html string"))
    assert [(r.card, r.job_url) for r in P.offer_links(listing).collect()] == [(1, "https://jobs.example.org/o/2")]
    assert P.page_counts(listing).first().total_pages == 3


def test_error_answers_are_rejects_with_their_title(spark, icons):
    rows = [(1, "u1", 404, "<h1>Gone</h1>"), (2, "u2", 200, "<h1>Here</h1>"), (3, "u3", 200, None)]
    details = P.parse_details(spark.createDataFrame(rows, "page_id long, url string, status int, html string"))
    assert [r.page_id for r in P.offers_from_details(details, icons).collect()] == [2]
    rejects = {r.page_id: (r.ad_title, r.error) for r in P.rejects_from_details(details).collect()}
    assert rejects == {1: ("Gone", "HTTP status 404"), 3: (None, "page has no html")}


def test_lone_percent_signs_stay(spark):
    df = spark.createDataFrame([("https://x/?q=100%&z=%C3%A9+a&page=3",)], "url string")
    assert df.select(P.search_url_of("url")).first()[0] == "https://x/?q=100%&z=é+a"


LISTING = (
    '<html><body><div total-items=" 35 " items-per-page="16">'
    '<div class="mb-4 relative"><a href="/o/1">1</a></div>'
    '<div class="mb-4 relative"><span>no link</span></div>'
    '<div class="relative mb-4 card"><a>none</a><a href="https://jobs.example.org/o/2?x=1&amp;y=2">2</a></div>'
    "</div></body></html>"
)


@pytest.fixture(scope="module")
def listings(spark):
    base = "https://jobs.example.org/jobs?query=data%20engineer&locations=fr&contracts=permanent"
    pages = [
        (100, 10, base, 200, dt.datetime(2026, 1, 1), LISTING),
        (101, 10, base + "&page=2", 200, dt.datetime(2026, 1, 2), LISTING.replace("35", "x")),
        (102, 10, base + "&page=3", 429, dt.datetime(2026, 1, 3), LISTING),
        (103, 10, base + "&page=3", 200, dt.datetime(2026, 1, 4), '<div total-items="0"></div>'),
    ]
    df = spark.createDataFrame(pages, "page_id long, crawl_id long, url string, status int, fetched_at timestamp_ntz, html string")
    return P.parse_listings(P.usable_with_html(df)).cache()


def test_links_counts_and_next_pages(listings):
    links = sorted((r.page_id, r.card, r.job_url) for r in P.offer_links(listings).collect())
    assert links[:2] == [(100, 0, "https://jobs.example.org/o/1"), (100, 2, "https://jobs.example.org/o/2?x=1&y=2")]
    counts = {r.page_id: (r.total_items, r.total_pages) for r in P.page_counts(listings).collect()}
    assert counts == {100: (35, 3), 101: (None, 1), 103: (0, 1)}
    nxt = [(r.page_id, r.current_page, r.total_pages, r.next_url[-7:]) for r in P.next_page_urls(listings).collect()]
    assert nxt == [(100, 1, 3, "&page=2")]


def test_search_context_first_link_wins(spark, listings):
    config = spark.createDataFrame(
        [(1, "base_url", "https://jobs.example.org/jobs?query=", 0), (2, "job", "data engineer", 0),
         (3, "location", "fr", 0), (4, "contract", "permanent", 0), (5, "contract", "permanent", 1)],
        "entry_id long, kind string, value string, position int",
    )
    grid = search_grid(config)
    assert grid.count() == 2
    links = P.offer_links(listings)
    detail_urls = spark.createDataFrame([("https://jobs.example.org/o/1",), ("https://jobs.example.org/o/9",)], "url string")
    ctx = {r.job_url: r for r in P.attach_search_context(grid, links, detail_urls).collect()}
    assert ctx["https://jobs.example.org/o/1"].job_category == "data engineer"
    assert ctx["https://jobs.example.org/o/1"].listing_page_id == 100
    assert ctx["https://jobs.example.org/o/9"].job_category is None


def test_filters(spark):
    df = spark.createDataFrame(
        [("https://example.com", 200), ("http://example.com/path", 503), ("", 200), ("invalid-url", None),
         ("ftp://example.com", 404), ("HTTPS://x", 429), (None, 200)],
        "url string, status int",
    )
    assert [r.url for r in P.filter_valid_urls(df).collect()] == ["https://example.com", "http://example.com/path", "HTTPS://x"]
    assert [r.status for r in P.filter_usable_pages(df).collect()] == [200, 200, None, 404, 200]


def test_next_page_bumps_only_first_page_parameter(spark):
    df = spark.createDataFrame([("https://x/j?page=2&per_page=5",), ("https://x/j?q=1",)], "url string")
    got = [r.n for r in df.select(P.next_page_url("url", P.current_page("url")).alias("n")).collect()]
    assert got == ["https://x/j?page=3&per_page=5", "https://x/j?q=1&page=2"]
    assert [r.s for r in df.select(P.search_url_of(F.lit("https://x/j?query=c%2B%2B+dev&page=4")).alias("s")).limit(1).collect()] == [
        "https://x/j?query=c+++dev"
    ]


def test_page_cut_inside_a_tag_drops_the_partial_tag():
    root = parse('<div><span class="a">val</span><div cl')
    assert [(n.tag, n.texts()) for n in select(root, "body")[0].elements()] == [("div", []), ("span", ["val"])]


def test_only_valid_escapes_are_decoded(spark):
    urls = {"a%C3%A9": "aé", "a%E9": "a%E9", "a%E8": "a%E8", "%C3%A9%E9%41+%": "é%E9A+%", "%F0%9F%98%80": "😀", "%ED%A0%80": "%ED%A0%80"}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", P.percent_decoded("url").alias("plain")).collect()
    assert {r.url: r.plain for r in rows} == urls


@pytest.mark.parametrize("parse", [PF.detail_batches, PF.listing_batches])
def test_pages_are_handed_on_in_small_batches(parse):
    pages = pa.record_batch({"page_id": range(300), "url": ["https://a.example/"] * 300, "html": ["<h1>Title</h1>"] * 300})
    found = list(parse([pages], ["page_id"]))
    assert max(b.num_rows for b in found) <= PF.PAGES_AT_ONCE
    assert [i for b in found for i in b["page_id"].to_pylist()] == list(range(300))
