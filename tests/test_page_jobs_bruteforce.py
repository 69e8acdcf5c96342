"""Page jobs on the stored tables against a brute-force reading with regular expressions.

The stored pages have flat cards and sidebar rows (no nested div inside
them), so a regular expression per element reads them independently of the
tree builder.
"""

from __future__ import annotations

import math
import os
import re
from html import unescape
from urllib.parse import urljoin

import pandas as pd
import pytest

from offerlens.plans import page_jobs

UNUSABLE = {429, 500, 502, 503, 504}
CARD = re.compile(r'<div class="([^"]*)"[^>]*>(.*?)</div>', re.S)
HREF = re.compile(r'<a\b[^>]*\bhref="([^"]*)"')
COUNT = re.compile(r'<[a-z]+\b[^>]*\btotal-items="([^"]*)"[^>]*>')
ROW = re.compile(r'<div class="flex items-center py-1">(.*?)</div>', re.S)
PATH = re.compile(r'<svg\b.*?<path\b[^>]*\bd="([^"]*)"', re.S)
VALUE = re.compile(r'<span class="w-full text-sm line-clamp-2">([^<]*)</span>')
WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def usable(df):
    return df[df["html"].notna() & ~df["status"].isin(UNUSABLE)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def brute_links(listings):
    out = set()
    for page_id, url, html in listings[["page_id", "url", "html"]].itertuples(index=False):
        card = 0
        for m in CARD.finditer(html):
            classes = m.group(1).split()
            if "mb-4" in classes and "relative" in classes:
                href = HREF.search(m.group(2))
                if href:
                    out.add((page_id, card, urljoin(url, unescape(href.group(1)))))
                card += 1
    return out


def test_offer_links(spark, folder):
    listings = usable(pd.read_parquet(os.path.join(folder, "listing_pages.parquet")))
    got = {tuple(r) for r in page_jobs.extract_offer_links(spark, folder).collect()}
    assert got == brute_links(listings)


def test_page_counts(spark, folder):
    listings = usable(pd.read_parquet(os.path.join(folder, "listing_pages.parquet")))
    want = {}
    for page_id, html in listings[["page_id", "html"]].itertuples(index=False):
        m = COUNT.search(html)
        total, size = None, 16
        if m:
            t = m.group(1).strip()
            total = int(t) if re.fullmatch(r"[+-]?\d+", t) else None
            s = re.search(r'items-per-page="([^"]*)"', m.group(0))
            if s and re.fullmatch(r"\s*[+-]?\d+\s*", s.group(1)) and int(s.group(1)) > 0:
                size = int(s.group(1))
        want[page_id] = (total, math.ceil(total / size) if total and total > 0 else 1)
    got = {r.page_id: (r.total_items, r.total_pages) for r in page_jobs.listing_page_counts(spark, folder).collect()}
    assert got == want


def test_sidebar_rows(spark, folder, tmp_path):
    details = usable(pd.read_parquet(os.path.join(folder, "detail_pages.parquet"))).drop_duplicates("page_id")
    icons = pd.read_parquet(os.path.join(folder, "icon_fields.parquet")).sort_values("priority")
    want = set()
    for page_id, html in details[["page_id", "html"]].itertuples(index=False):
        start = html.find("<aside")
        if start < 0:
            continue
        for pos, m in enumerate(ROW.finditer(html[start:])):
            path, value = PATH.search(m.group(1)), VALUE.search(m.group(1))
            if not path or not value:
                continue
            text = unescape(value.group(1)).strip(WS)
            d = unescape(path.group(1))
            field = next((f for p, f in zip(icons["prefix"], icons["field"]) if d.startswith(p)), None)
            if text and field:
                want.add((page_id, pos, field, text))
    got = {tuple(r) for r in page_jobs.label_sidebar_rows(spark, folder).collect()}
    # Truncated pages may end inside a row, which the tree builder still reads.
    assert want <= got
    extra = got - want
    assert len(extra) <= len(details) * 0.05


def brute_link_rows(listings):
    """(page_id, card, job_url, page url, crawl_id, fetched_at) for every linked card."""
    rows = []
    for page_id, url, crawl, fetched, html in listings[["page_id", "url", "crawl_id", "fetched_at", "html"]].itertuples(index=False):
        card = 0
        for m in CARD.finditer(html):
            classes = m.group(1).split()
            if "mb-4" in classes and "relative" in classes:
                href = HREF.search(m.group(2))
                if href:
                    rows.append((page_id, card, urljoin(url, unescape(href.group(1))), url, crawl, fetched))
                card += 1
    return rows


def search_urls(folder):
    cfg = pd.read_parquet(os.path.join(folder, "search_config.parquet"))
    vals = {k: cfg[cfg["kind"] == k]["value"].tolist() for k in ("base_url", "job", "location", "contract")}
    out = {}
    for b in vals["base_url"]:
        for j in vals["job"]:
            for loc in vals["location"]:
                for c in vals["contract"]:
                    url = f"{b}{j}&locations={loc}&contracts={c}"
                    if re.match(r"(?i)^https?://[^/?#]", url):
                        out.setdefault(url, (j, loc, c))
    return out


def test_search_context(spark, folder):
    from urllib.parse import unquote

    listings = usable(pd.read_parquet(os.path.join(folder, "listing_pages.parquet")))
    details = pd.read_parquet(os.path.join(folder, "detail_pages.parquet"))
    searches = search_urls(folder)
    best = {}
    for page_id, card, job_url, url, _, fetched in brute_link_rows(listings):
        key = unquote(re.sub(r"&page=\d+", "", url))
        if key in searches:
            cand = (fetched, page_id, card, *searches[key])
            if job_url not in best or cand < best[job_url]:
                best[job_url] = cand
    urls = set(details[~details["status"].isin(UNUSABLE)]["url"])
    want = {u: (best[u][3], best[u][4], best[u][5], best[u][1]) if u in best else (None, None, None, None) for u in urls}
    got = {r.job_url: (r.job_category, r.location_filter, r.contract_filter, r.listing_page_id)
           for r in page_jobs.attach_search_context(spark, folder).collect()}
    assert got == want


def test_missing_and_orphan_pages(spark, folder):
    listings = usable(pd.read_parquet(os.path.join(folder, "listing_pages.parquet")))
    details = pd.read_parquet(os.path.join(folder, "detail_pages.parquet"))
    ok = set(details[(details["status"] == 200) & details["html"].notna()]["url"])
    links = brute_link_rows(listings)
    missing = {}
    for _, _, job_url, _, _, fetched in links:
        if job_url not in ok:
            n, first = missing.get(job_url, (0, fetched))
            missing[job_url] = (n + 1, min(first, fetched))
    got = {r.job_url: (r.links, pd.Timestamp(r.first_listing_fetch)) for r in page_jobs.missing_detail_pages(spark, folder).collect()}
    assert got == {k: (n, pd.Timestamp(t)) for k, (n, t) in missing.items()}
    linked = {r[2] for r in links}
    fetches = details.groupby("url")["page_id"].nunique().to_dict()
    want = {u: fetches[u] for u in ok if u not in linked}
    got = {r.url: r.fetches for r in page_jobs.orphan_detail_pages(spark, folder).collect()}
    assert got == want


def test_listing_coverage(spark, folder):
    listings = usable(pd.read_parquet(os.path.join(folder, "listing_pages.parquet")))
    groups = {}
    for page_id, url, crawl, html in listings[["page_id", "url", "crawl_id", "html"]].itertuples(index=False):
        key = (crawl, re.sub(r"&page=\d+", "", url))
        m = re.search(r"&page=(\d+)", url)
        g = groups.setdefault(key, {"declared": None, "numbers": set(), "links": set()})
        g["numbers"].add(int(m.group(1)) if m else 1)
        c = COUNT.search(html)
        if c and re.fullmatch(r"\s*[+-]?\d+\s*", c.group(1)):
            t = int(c.group(1))
            g["declared"] = t if g["declared"] is None else max(g["declared"], t)
    for _, _, job_url, url, crawl, _ in brute_link_rows(listings):
        groups[(crawl, re.sub(r"&page=\d+", "", url))]["links"].add(job_url)
    want = {}
    for key, g in groups.items():
        d = g["declared"]
        expected = math.ceil(d / 16) if d is not None and d > 0 else 1
        within = len([n for n in g["numbers"] if 1 <= n <= expected])
        want[key] = (d, expected, len(g["numbers"]), expected - within, len(g["links"]))
    got = {(r.crawl_id, r.search_url): (r.declared, r.expected_pages, r.fetched_pages, r.missing_pages, r.listed)
           for r in page_jobs.listing_coverage(spark, folder).collect()}
    assert got == want


def _strip(s):
    return s.strip(WS) if s is not None else ""


def _split_pay(v):
    y, d = "€⁄an", "€⁄j"
    if y in v and d in v:
        parts = v.split(", ")
        return (parts[0].strip(WS), parts[1].strip(WS)) if len(parts) == 2 else (v, "")
    if d in v:
        return "", v
    return v, ""


def test_extracted_offers(spark, folder):
    details = usable(pd.read_parquet(os.path.join(folder, "detail_pages.parquet"))).drop_duplicates("page_id")
    icons = pd.read_parquet(os.path.join(folder, "icon_fields.parquet")).sort_values("priority")
    want = {}
    for page_id, html in details[["page_id", "html"]].itertuples(index=False):
        if "</aside>" not in html:
            continue  # truncated pages are checked by the rendered-page tests
        h1 = re.search(r"<h1[^>]*>(.*?)</h1>", html, re.S)
        # Direct text nodes of the h1: child elements split them.
        texts = re.split(r"<[^>]+>[^<]*</[^>]+>", h1.group(1)) if h1 else []
        title = next((t for t in texts if t.strip(" \t\n\r")), None)
        company = re.search(r'<p class="font-semibold text-sm">([^<]*)', html)
        tags = re.search(r'<div class="tags">(.*?)<div class="skills">', html, re.S)
        skills = re.search(r'<div class="skills">((?:<a\b.*?</a>)*)', html, re.S)
        profile = re.search(r'<div class="flex items-center mr-6 mb-4">(.*?)</div>', html, re.S)
        pub = re.search(r'<div class="pub"><span>([^<]*)</span>', html)
        side = {}
        for m in ROW.finditer(html[html.find("<aside"):]):
            path, value = PATH.search(m.group(1)), VALUE.search(m.group(1))
            if not path or not value:
                continue
            text = unescape(value.group(1)).strip(WS)
            d = unescape(path.group(1))
            field = next((f for p, f in zip(icons["prefix"], icons["field"]) if d.startswith(p)), None)
            if text and field:
                side[field] = text
        salary, daily = _split_pay(side["salary"]) if "salary" in side else ("", "")

        def norm(v):
            return v.replace(" ", " ").strip(WS)

        truncs = lambda seg: [unescape(t).strip(WS) for t in re.findall(r'<div class="truncate">([^<]*)</div>', seg or "")]
        want[page_id] = (
            _strip(unescape(title) if title else None),
            _strip(unescape(company.group(1)) if company else None),
            [t for t in truncs(tags.group(1) if tags else "") if t],
            [t for t in truncs(skills.group(1) if skills else "") if t],
            [unescape(t) for t in re.findall(r"<span>([^<]*)</span>", profile.group(1))] if profile else [],
            _strip(unescape(pub.group(1)) if pub else None),
            norm(side.get("start_date", "")),
            norm(side.get("duration", "")),
            salary,
            daily,
            norm(side.get("experience", "")),
            norm(side.get("remote_work", "")),
            norm(side.get("location", "")),
        )
    got = {
        r.page_id: (
            r.job_title, r.company_name, r.contract_types, r.skills, r.company_description, r.publication_date,
            r.start_date, r.duration, r.salary, r.daily_rate, r.experience, r.remote_work, r.location,
        )
        for r in page_jobs.extract_offers(spark, folder).collect()
        if r.page_id in want
    }
    assert len(got) == len(want)
    assert got == want


def test_sidebar_field_coverage(spark, folder):
    details = usable(pd.read_parquet(os.path.join(folder, "detail_pages.parquet"))).drop_duplicates("page_id")
    icons = pd.read_parquet(os.path.join(folder, "icon_fields.parquet")).sort_values("priority")
    fields = sorted(set(icons["field"]))
    pages, having = {}, {}
    for page_id, crawl, html in details[["page_id", "crawl_id", "html"]].itertuples(index=False):
        pages[crawl] = pages.get(crawl, 0) + 1
        start = html.find("<aside")
        if start < 0 or "</aside>" not in html:
            continue
        for m in ROW.finditer(html[start:]):
            path, value = PATH.search(m.group(1)), VALUE.search(m.group(1))
            if path and value and unescape(value.group(1)).strip(WS):
                d = unescape(path.group(1))
                field = next((f for p, f in zip(icons["prefix"], icons["field"]) if d.startswith(p)), None)
                if field:
                    having.setdefault((crawl, field), set()).add(page_id)
    got = {(r.crawl_id, r.field): (r.pages, r.with_field) for r in page_jobs.sidebar_field_coverage(spark, folder).collect()}
    assert set(got) == {(c, f) for c in pages for f in fields}
    for (c, f), (n, w) in got.items():
        assert n == pages[c]
        assert w >= len(having.get((c, f), ()))  # truncated pages may add rows
        assert w - len(having.get((c, f), ())) <= 0.05 * n + 1


def test_reachable_pages(spark, folder):
    from urllib.parse import unquote

    listings = usable(pd.read_parquet(os.path.join(folder, "listing_pages.parquet")))
    searches = search_urls(folder)
    stored = {}
    for url, crawl, html in listings[["url", "crawl_id", "html"]].itertuples(index=False):
        m = COUNT.search(html)
        total = None
        if m and re.fullmatch(r"\s*[+-]?\d+\s*", m.group(1)):
            total = int(m.group(1))
        s = re.search(r'items-per-page="([^"]*)"', m.group(0)) if m else None
        size = int(s.group(1)) if s and re.fullmatch(r"\s*[+-]?\d+\s*", s.group(1)) and int(s.group(1)) > 0 else 16
        pages = math.ceil(total / size) if total and total > 0 else 1
        stored.setdefault((crawl, url), set()).add(pages)
    want = {}
    frontier = [k for k in stored if unquote(k[1].replace("+", "%2B")) in searches]
    for k in frontier:
        want[k] = 1
    depth = 1
    while frontier:
        nxt = []
        for crawl, url in frontier:
            m = re.search(r"[?&]page=(\d+)", url)
            cur = int(m.group(1)) if m else 1
            for total in stored[(crawl, url)]:
                if cur < total:
                    to = re.sub(r"^(.*?[?&])page=\d+", lambda x: f"{x.group(1)}page={cur + 1}", url) if m else url + "&page=2"
                    if (crawl, to) in stored and (crawl, to) not in want:
                        want[(crawl, to)] = depth + 1
                        nxt.append((crawl, to))
        frontier, depth = nxt, depth + 1
    got = {(r.crawl_id, r.url): r.depth for r in page_jobs.reachable_listing_pages(spark, folder).collect()}
    assert got == want
