"""The feed reports, each stated again as plain counting in Python over the same lines."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from offerlens.plans import feed_jobs, offer_jobs, page_jobs
from offerlens.schemas import FEED_COLUMNS, OFFER_FIELDS
from tests.test_fields import plain_bounds


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    """The stored feed and copies of some of its lines that the test makes odd."""
    feed = spark.read.parquet(os.path.join(sf001, "raw_offers.parquet"))
    some = feed.where("offer_seq % 9 = 0").withColumn("offer_seq", F.col("offer_seq") + 10**9)
    text = {"company_name": " ACME　 Data\t", "remote_work": " ", "location": None, "experience": " ", "job_title": None}
    odd = some.withColumns({name: F.lit(value).cast("string") for name, value in text.items()})
    odd = odd.withColumn("skills", F.array(F.lit(" a,b "), F.lit(None), F.lit("a"), F.lit("a"), F.lit("")))
    bare = some.withColumns({name: F.lit(None).cast(feed.schema[name].dataType) for name in ("skills", "contract_types", "company_description", "job_category", "salary")})
    path = str(tmp_path_factory.mktemp("feed"))
    feed.unionByName(odd).unionByName(bare.withColumn("offer_seq", F.col("offer_seq") * 2)).write.parquet(f"{path}/raw_offers.parquet")
    return path


@pytest.fixture(scope="module")
def lines(spark, folder):
    return spark.read.parquet(f"{folder}/raw_offers.parquet").collect()


def frozen(value):
    return tuple(value) if isinstance(value, list) else value


def distinct_offers(lines):
    return list({tuple(frozen(r[f]) for f in OFFER_FIELDS): r for r in lines}.values())


def single_lines(lines):
    return list({r.offer_seq: r for r in lines}.values())


def latest(lines, key=lambda r: r.job_url):
    best = {}
    for r in sorted(lines, key=lambda r: (r.crawled_at, r.offer_seq)):
        best[key(r)] = r
    return best


def grouped(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def elements(values):
    return [v.strip() for v in values or [] if v and v.strip()]


def parts(values):
    """Elements joined by commas and cut at commas again."""
    return elements(",".join(v for v in values or [] if v is not None).split(","))


def folded(text):
    return " ".join((text or "").split()).lower()


def monday(at):
    return at.date() - dt.timedelta(days=at.weekday())


def month(at):
    return at.date().replace(day=1)


def middle(values):
    return round(median(values), 2)


def low(text):
    return plain_bounds(text)[0]


def weekly_new_offers(lines):
    first = {}
    for r in sorted(lines, key=lambda r: (r.crawled_at, r.offer_seq)):
        first.setdefault(r.job_url, r)
    return [(*key, n) for key, n in Counter((monday(r.crawled_at), r.job_category) for r in first.values()).items()]


def offer_lifetime(lines):
    for url, found in grouped((r.job_url, r) for r in lines).items():
        seen = [r.crawled_at for r in found]
        categories = {r.job_category for r in found} - {None}
        yield url, min(seen), max(seen), len({r.offer_seq for r in found}), len(categories), (max(seen) - min(seen)).days


def categories_of_urls(lines):
    return {url: sorted(set(found)) for url, found in grouped((r.job_url, r.job_category) for r in lines if r.job_category is not None).items()}


def multi_category_offers(lines):
    return [(url, tuple(found), len(found)) for url, found in categories_of_urls(lines).items() if len(found) > 1]


def category_overlap(lines):
    pairs = Counter(pair for found in categories_of_urls(lines).values() for pair in combinations(found, 2))
    return [(*pair, n) for pair, n in pairs.items()]


def top_recruiters(lines):
    names = grouped(((r.company_name or "").strip().lower(), r.job_url) for r in lines)
    every = len({r.job_url for r in lines})
    best = sorted((-len(set(urls)), name) for name, urls in names.items() if name)[:20]
    return [(name, -n, -n / every, rank) for rank, (n, name) in enumerate(best, 1)]


def repost_detection(lines):
    for (company, title), found in grouped(((folded(r.company_name), folded(r.job_title)), r) for r in lines).items():
        if company and title and len({r.job_url for r in found}) > 1:
            seen = [r.crawled_at for r in found]
            yield company, title, len({r.job_url for r in found}), min(seen), max(seen)


def skill_cooccurrence(lines):
    pairs = Counter(pair for r in latest(lines).values() for pair in combinations(sorted(set(elements(r.skills))), 2))
    return [(*pair, n) for pair, n in pairs.items()]


def skill_demand_weekly(lines):
    urls = grouped(((monday(r.crawled_at), skill), r.job_url) for r in lines for skill in elements(r.skills))
    return [(*key, len(set(found))) for key, found in urls.items()]


def remote_share_monthly(lines):
    modes = Counter((month(r.crawled_at), (r.remote_work or "").strip().lower()) for r in single_lines(lines))
    modes = {key: n for key, n in modes.items() if key[1]}
    return [(at, mode, n, n / sum(m for (other, _), m in modes.items() if other == at)) for (at, mode), n in modes.items()]


def contract_mix_by_category(lines):
    offers = [r for r in distinct_offers(lines) if r.job_category is not None]
    size = Counter(r.job_category for r in offers)
    found = Counter((r.job_category, kind) for r in offers for kind in set(parts(r.contract_types)))
    return [(category, kind, n, n / size[category]) for (category, kind), n in found.items()]


def daily_rate_by_experience(lines):
    rates = grouped(((r.experience or "").strip(), low(r.daily_rate)) for r in distinct_offers(lines) if low(r.daily_rate) is not None)
    return [(level, len(found), middle(found)) for level, found in rates.items() if level]


def monthly_salary_median_by_category(lines):
    kept = latest(lines, lambda r: (month(r.crawled_at), r.job_url)).values()
    pay = grouped(((month(r.crawled_at), r.job_category), low(r.salary)) for r in kept if low(r.salary) is not None)
    return [(*key, len(found), middle(found)) for key, found in pay.items() if key[1] is not None]


def offers_by_location(lines):
    places = Counter((r.location or "").replace(" ", " ").strip() for r in latest(lines).values())
    return [(place, n) for place, n in places.items() if place]


def offers_by_company_size(lines):
    found = [parts(r.company_description) for r in distinct_offers(lines)]
    return list(Counter(p[len(p) - 2] if len(p) in (2, 3, 4) else None for p in found).items())


def data_quality_profile(lines):
    for name in FEED_COLUMNS:
        values = [frozen(r[name]) for r in lines]
        known = [v for v in values if v is not None]
        blank = [v for v in known if (isinstance(v, str) and not v.strip()) or v == ()]
        yield name, len(values), len(values) - len(known), len(blank), len(set(known))


def cloud_demand(lines):
    names = (("aws", "AWS"), ("azure", "Azure"), ("gcp", "GCP"), ("google cloud", "GCP"))
    skills = [s.lower() for r in distinct_offers(lines) if r.job_category is not None for s in parts(r.skills)]
    return list(Counter(next(p for n, p in names if n in s) for s in skills if any(n in s for n, _ in names)).items())


def dataset_summary(lines):
    offers = distinct_offers(lines)
    kinds = {kind for r in offers for kind in parts(r.contract_types)}
    return [(len(offers), 26 + len(kinds), len({r.job_category for r in offers} - {None}), len(kinds))]


def mean_pay_by_category(lines):
    pay = grouped(
        ((r.job_category, f"{name}_min"), low(r[name])) for r in distinct_offers(lines) for name in ("salary", "daily_rate") if low(r[name]) is not None
    )
    return [(*key, round(mean(found), 2)) for key, found in pay.items() if key[0] is not None]


def medians(found):
    return [middle(known) if (known := [v for v in values if v is not None]) else None for values in zip(*found)]


def pay_by_remote_mode(lines):
    pay = grouped(((r.remote_work or "").strip().lower(), (low(r.salary), low(r.daily_rate))) for r in distinct_offers(lines))
    return [(mode, len(found), *medians(found)) for mode, found in pay.items() if mode]


def pay_by_contract_type(lines):
    pay = grouped((kind, (low(r.salary), low(r.daily_rate))) for r in distinct_offers(lines) for kind in set(parts(r.contract_types)))
    return [(kind, len(found), *medians(found)) for kind, found in pay.items()]


def salary_by_skill(lines):
    pay = grouped((skill, low(r.salary)) for r in distinct_offers(lines) for skill in set(parts(r.skills)))
    return [(skill, len(found), sum(v is not None for v in found), *medians([(v,) for v in found])) for skill, found in pay.items()]


def company_directory(lines):
    for key, found in grouped((folded(r.company_name), r) for r in single_lines(lines)).items():
        if key:
            urls = grouped((" ".join(r.company_name.split()), r.job_url) for r in found)
            name = min(urls, key=lambda n: (-len(set(urls[n])), n))
            profiles = [(r.crawled_at, r.offer_seq, parts(r.company_description)) for r in found]
            # Four parts state a location of two parts; three and two parts leave out its second part, then all of it.
            typed = [p for p in profiles if len(p[2]) in (1, 2, 3, 4)]
            seen = [r.crawled_at for r in found]
            yield key, name, tuple(max(typed)[2]) if typed else (), len({r.job_url for r in found}), min(seen), max(seen)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got, want):
    got, want = (sorted((tuple(map(frozen, r)) for r in rows), key=repr) for rows in (got, want))
    wrong = [(g, w) for g, w in zip(got, want) if not all(map(close, g, w))]
    assert len(got) == len(want) > 0 and not wrong, wrong[:3]


FEED_RULES = [
    weekly_new_offers, offer_lifetime, multi_category_offers, category_overlap, top_recruiters, repost_detection, skill_cooccurrence,
    skill_demand_weekly, remote_share_monthly, contract_mix_by_category, daily_rate_by_experience, monthly_salary_median_by_category,
    offers_by_location, offers_by_company_size, data_quality_profile, pay_by_remote_mode, pay_by_contract_type, salary_by_skill,
]


@pytest.mark.parametrize("rule", FEED_RULES, ids=lambda rule: rule.__name__)
def test_feed_report(spark, folder, lines, rule):
    same_rows(getattr(feed_jobs, rule.__name__)(spark, folder).collect(), rule(lines))


@pytest.mark.parametrize("rule", [cloud_demand, dataset_summary, mean_pay_by_category], ids=lambda rule: rule.__name__)
def test_offer_report(spark, folder, lines, rule):
    same_rows(getattr(offer_jobs, rule.__name__)(spark, folder).collect(), rule(lines))


def test_company_directory(spark, folder, lines):
    got = feed_jobs.company_directory(spark, folder).collect()
    same_rows([(r.company_key, r.company_name, r.offers, r.first_seen, r.last_seen) for r in got], [(k, n, *rest) for k, n, _, *rest in company_directory(lines)])
    profiles = {key: profile for key, _, profile, *_ in company_directory(lines)}
    for r in got:
        stated = [v for v in (r.company_location, r.company_size, r.company_type) if v is not None]
        assert ",".join(stated).replace(", ", ",") == ",".join(profiles[r.company_key]), r


def test_fetches(spark, sf001):
    fetches = {}
    for kind in ("listing", "detail"):
        for r in spark.read.parquet(os.path.join(sf001, f"{kind}_pages.parquet")).collect():
            fetches[kind, r.page_id] = r
    groups = grouped(((kind, r.crawl_id, r.status), r) for (kind, _), r in fetches.items())
    want = [(*k, len(g), sum(r.html is None for r in g), min(r.fetched_at for r in g), max(r.fetched_at for r in g)) for k, g in groups.items()]
    same_rows(page_jobs.fetch_status_summary(spark, sf001).collect(), want)

    want = []
    for url, found in grouped((r.url, r) for (kind, _), r in fetches.items() if kind == "detail").items():
        good = [(r.fetched_at, r.page_id) for r in found if r.status == 200 and r.html is not None]
        at, page = max(good, default=(None, None))
        want.append((url, page, at, len(found), len(found) - len(good)))
    same_rows(page_jobs.latest_usable_detail_page(spark, sf001).collect(), want)
