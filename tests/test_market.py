"""Market views, rewording, search, ranks, layouts and silent offers against plain Python versions.

Each plain version reads the stored lines and states the rule directly.  The helpers that type a text, such as
``pay_bounds``, have their own tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import os
import re
import statistics

import pytest
from pyspark.sql import functions as F

from offerlens.functions import fields as FX
from offerlens.operators import market, rewording, search_index
from offerlens.plans import market_jobs, page_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def current(spark, base):
    """The latest line of each URL, with the typed pay and dates."""
    raw = spark.read.parquet(f"{base}/raw_offers.parquet").withColumns(
        {
            "low_salary": FX.pay_bounds("salary")[0],
            "low_rate": FX.pay_bounds("daily_rate")[0],
            "start": FX.start_date("start_date")[0],
            "days": FX.duration_days("duration"),
        }
    )
    latest = {}
    for r in raw.collect():
        if r.job_url not in latest or (r.crawled_at, r.offer_seq) > (latest[r.job_url].crawled_at, latest[r.job_url].offer_seq):
            latest[r.job_url] = r
    return list(latest.values())


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_market_cube(spark, base, current):
    groups = collections.defaultdict(list)
    for r in current:
        key = (r.job_category or "", *((x or "").replace(" ", " ").strip() for x in (r.location, r.experience)))
        for shown in itertools.product((True, False), repeat=3):
            groups[tuple(k if s else None for k, s in zip(key, shown))].append(r)

    def median(values):
        values = [v for v in values if v is not None]
        return round(statistics.median(values), 2) if values else None

    want = [(*k, len(g), median(r.low_salary for r in g), median(r.low_rate for r in g)) for k, g in groups.items()]
    assert rows(market_jobs.market_cube(spark, base)) == sorted(want, key=repr)


def test_missions_running_per_day(spark, base, current):
    running = collections.Counter()
    for r in current:
        if r.start and r.days and r.days > 0:
            for i in range(min(math.ceil(r.days), (dt.date.max - r.start).days + 1)):
                running[r.start + dt.timedelta(i), r.job_category] += 1
    got = market_jobs.missions_running_per_day(spark, base)
    assert rows(got) == sorted(((*k, n) for k, n in running.items()), key=repr)


def test_missions_end_with_the_calendar(spark):
    # Made-up offers: one that never ends, and one whose number of days is too large for any date.
    lines = [("u1", "c", "30/12/9999", "5 jours"), ("u2", "c", "31/12/9999", "9" * 30 + " ans"), ("u3", "c", "ASAP", "1 an"), ("u4", "c", "1/1/2026", "0 jours")]
    raw = spark.createDataFrame([(*r, 1, 1) for r in lines], "job_url string, job_category string, start_date string, duration string, crawled_at int, offer_seq long")
    got = market.missions_running_per_day(raw)
    assert rows(got) == [(dt.date(9999, 12, 30), "c", 1), (dt.date(9999, 12, 31), "c", 2)]


def skills_of(line):
    return {s.strip() for s in line.skills or [] if s and s.strip()}


def test_skill_trend_breaks(spark, base):
    urls, weeks = collections.defaultdict(set), collections.defaultdict(set)
    for r in spark.read.parquet(f"{base}/raw_offers.parquet").select("job_url", "crawled_at", "skills").collect():
        week = r.crawled_at.date() - dt.timedelta(r.crawled_at.weekday())
        weeks[week].add(r.job_url)
        for s in skills_of(r):
            urls[s, week].add(r.job_url)
    order = sorted(weeks)
    want = {}
    for skill in {s for s, _ in urls}:
        scores = []
        for w in order[1:]:
            k1, n1 = (sum(len(f(v)) for v in order if v < w) for f in (lambda v: urls.get((skill, v), ()), weeks.get))
            k2, n2 = (sum(len(f(v)) for v in order if v >= w) for f in (lambda v: urls.get((skill, v), ()), weeks.get))
            p = (k1 + k2) / (n1 + n2)
            if p < 1:
                scores.append((-round(abs(k2 / n2 - k1 / n1) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2)), 9), w, k1 / n1, k2 / n2))
        if scores:
            want[skill] = min(scores)
    got = {r.skill: r for r in market_jobs.skill_trend_breaks(spark, base).collect()}
    assert got.keys() == want.keys()
    for skill, (score, week, before, after) in want.items():
        assert got[skill].break_week == week
        assert (got[skill].score, got[skill].share_before, got[skill].share_after) == pytest.approx((-score, before, after))


def plain_closed_sets(offers, least, smallest):
    """Every set of skills that is the intersection of some offers and frequent enough."""
    closed = set(offers)
    fresh = set(offers)
    while fresh:
        fresh = {a & b for a in fresh for b in set(offers)} - closed
        closed |= fresh
    counts = {s: sum(s <= o for o in offers) for s in closed if len(s) >= smallest}
    return {tuple(sorted(s)): n for s, n in counts.items() if n >= least}


def test_skill_sets_equal_all_intersections(spark):
    # Made-up skill lists over 90 names, so that they need more than one number of bits; one profile is long.
    import random

    random.seed(3)
    names = [f"skill {i}" for i in range(90)]
    profile = names[40:75]
    lists = [random.sample(names[:12], random.randint(0, 5)) for _ in range(50)] + [profile + random.sample(names, 2) for _ in range(5)]
    raw = spark.createDataFrame([(str(i), i, 1, [" ", None, *s, *s[:1]]) for i, s in enumerate(lists)], "job_url string, offer_seq long, crawled_at int, skills array<string>")
    got = {tuple(r.skills): r.offers for r in market.frequent_skill_sets(raw, share=0.06).collect()}
    assert got == plain_closed_sets([frozenset(s) for s in lists], math.ceil(0.06 * len(lists)), 3)
    assert max(map(len, got)) >= 35
    assert market.frequent_skill_sets(raw.limit(0)).count() == 0


def test_skill_sets_of_the_feed(spark, base, current):
    offers = [frozenset(skills_of(r)) for r in current]
    for r in market_jobs.frequent_skill_sets(spark, base).collect():
        asking = [o for o in offers if o >= set(r.skills)]
        assert len(asking) == r.offers >= 0.01 * len(offers) and r.share == r.offers / len(offers)
        assert sorted(frozenset.intersection(*asking)) == r.skills and len(r.skills) >= 3


def plain_key(text):
    return re.sub(r"(?:[^\w+#]|_)+", " ", (text or "").lower()).strip()


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    p = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    swapped = a[p : p + 2] == b[p : p + 2][::-1] and a[p + 2 :] == b[p + 2 :]
    return a != b and (a[p:] == b[p + 1 :] or a[p + 1 :] == b[p + 1 :] or swapped)


def test_same_offer_reworded(spark, base, current):
    keyed = [(r.job_url, plain_key(r.job_title), plain_key(r.company_name), r) for r in current]
    keyed = [k for k in keyed if k[1] and k[2]]
    group = {k[0]: k[0] for k in keyed}

    def root(u):
        while group[u] != u:
            u = group[u]
        return u

    for same, edited in ((1, 2), (2, 1)):
        by_key = collections.defaultdict(list)
        for k in keyed:
            by_key[k[same]].append(k)
        for members in by_key.values():
            for a, b in itertools.combinations(members, 2):
                if a[edited] == b[edited] or abs(len(a[edited]) - len(b[edited])) < 2 and one_edit(a[edited], b[edited]):
                    low, high = sorted((root(a[0]), root(b[0])))
                    group[high] = low
    spellings = collections.defaultdict(set)
    for url, _, _, r in keyed:
        spellings[root(url)].add(tuple(" ".join(t.split()).lower() for t in (r.company_name, r.job_title)))
    want = sorted((k[0], root(k[0])) for k in keyed if len(spellings[root(k[0])]) > 1)
    assert rows(market_jobs.same_offer_reworded(spark, base)) == want


def test_edits_of_short_and_long_texts(spark):
    import random

    random.seed(1)
    pairs = []
    for n in [1, 2, 3, 8, 30, 199, 200, 201, 202, 900]:
        text = [random.choice("abcd ") for _ in range(n)]
        for _ in range(12):
            i, other = random.randrange(n), list(text)
            edit = random.randrange(5)
            if edit == 0:
                other.insert(i, random.choice("abcx"))
            elif edit == 1:
                del other[i]
            elif edit == 2:
                other[i] = "x"
            elif edit == 3:
                other[i : i + 2] = other[i : i + 2][::-1]
            else:
                other[i], other[-1] = "y", "z"
            pairs.append(("".join(text), "".join(other)))
    df = spark.createDataFrame(pairs, "a string, b string")
    found = df.select("a", "b", rewording.one_edit_apart("a", "b").alias("near"), F.arrays_overlap(rewording.edit_keys("a"), rewording.edit_keys("b")).alias("met"))
    for r in found.collect():
        assert r.near == one_edit(r.a, r.b), (r.a, r.b)
        assert r.met or not r.near, (r.a, r.b)


def test_search_offers(spark, base, current):
    terms = {r.value for r in spark.read.parquet(f"{base}/search_config.parquet").where("kind = 'job'").collect()}

    def words(text):
        return re.findall(r"(?:[^\W_]|[+#])+", text.lower())

    texts = {}
    for r in current:
        parts = [r.job_title, *(r.skills or []), *(r.description or [])]
        texts[r.job_url] = collections.Counter(words(re.sub("<[^>]*>", " ", " ".join(p for p in parts if p is not None))))
    n, mean = len(texts), sum(c.total() for c in texts.values()) / len(texts)
    got = collections.defaultdict(list)
    for r in sorted(market_jobs.search_offers(spark, base).collect()):
        got[r.term].append((r.job_url, r.score))
    for term in terms:
        scores = collections.Counter()
        for w in set(words(term)):
            have = sum(w in c for c in texts.values())
            for url, c in texts.items():
                if w in c:
                    scores[url] += math.log(1 + (n - have + 0.5) / (have + 0.5)) * 2.2 * c[w] / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean))
        want = sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:16]
        assert [u for u, _ in got[term]] == [u for u, _ in want]
        assert [s for _, s in got[term]] == pytest.approx([s for _, s in want])


def test_search_reads_each_text_once(spark, base):
    assert not [f for f in market_jobs.search_offers(spark, base).inputFiles() if "raw_offers" in f]


def test_offer_rank_at_fetch(spark, base):
    listings = {r.page_id: r for r in spark.read.parquet(f"{base}/listing_pages.parquet").drop("html").collect()}
    links = collections.defaultdict(dict)
    for r in page_jobs.extract_offer_links(spark, base).collect():
        links[r.job_url][r.page_id] = min(r.card, links[r.job_url].get(r.page_id, r.card))
    want = set()
    for r in spark.read.parquet(f"{base}/detail_pages.parquet").drop("html").distinct().collect():
        earlier = [listings[p] for p in links[r.url] if listings[p].fetched_at <= r.fetched_at]
        if earlier:
            best = min(earlier, key=lambda p: (-p.fetched_at.timestamp(), p.page_id))
            number = re.search(r"[?&]page=(\d+)", best.url)
            want.add((r.page_id, r.url, best.page_id, best.fetched_at, int(number[1]) if number else 1, links[r.url][best.page_id]))
        else:
            want.add((r.page_id, r.url, None, None, None, None))
    assert rows(page_jobs.offer_rank_at_fetch(spark, base)) == sorted(want, key=repr)


def test_every_page_is_in_one_layout_group(spark, base):
    stored = spark.read.parquet(f"{base}/detail_pages.parquet").where("html IS NOT NULL AND status NOT IN (429, 500, 502, 503, 504)")
    groups = page_jobs.page_layout_groups(spark, base).collect()
    assert sum(g.pages for g in groups) == stored.select("page_id").distinct().count()
    assert len({g.example_page_id for g in groups}) == len(groups)
