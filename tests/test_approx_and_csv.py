"""Sketches against brute force, and the CSV export round trip."""

from __future__ import annotations

import os
import random
import tempfile
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from offerlens.functions.fields import pay_bounds
from offerlens.functions.text import clean_list, fold_key
from offerlens.operators import approx as X
from offerlens.sources import csv_io
from offerlens.sources.csv_io import read_offers_csv, write_offers_csv


@pytest.fixture(scope="module")
def feed(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "raw_offers.parquet"))


def test_distinct_estimates_within_bounds(feed):
    est = {r.job_category: r.companies for r in X.approx_distinct_companies_by_category(feed).collect()}
    true = {
        r.job_category: r.n
        for r in feed.where(F.col("job_category").isNotNull())
        .select("job_category", fold_key("company_name").alias("k"))
        .where(F.col("k").isNotNull())
        .groupBy("job_category")
        .agg(F.count_distinct("k").alias("n"))
        .collect()
    }
    assert est.keys() == true.keys()
    assert all(abs(est[k] - true[k]) <= 0.05 * true[k] for k in true)
    days = {r.day: r.urls for r in X.approx_distinct_urls_by_day(feed).collect()}
    exact = {r.day: r.n for r in feed.groupBy(F.to_date("crawled_at").alias("day")).agg(F.count_distinct("job_url").alias("n")).collect()}
    assert days.keys() == exact.keys()
    assert all(abs(days[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def test_quantiles_have_bounded_rank_error(feed):
    offers = feed.select(*[c for c in feed.columns if c not in ("offer_seq", "crawled_at")]).distinct()
    got = {r.job_category: r for r in X.approx_salary_quantiles(offers).collect()}
    low, _ = pay_bounds(F.col("salary"))
    values = {}
    for r in offers.select("job_category", low.alias("v")).where(F.col("v").isNotNull() & F.col("job_category").isNotNull()).collect():
        values.setdefault(r.job_category, []).append(r.v)
    assert got.keys() == values.keys()
    for cat, vs in values.items():
        n = len(vs)
        assert got[cat].n == n
        for q, name in zip(X.QUANTILES, ("p10", "p25", "p50", "p75", "p90")):
            v = got[cat][name]
            assert v in vs
            assert sum(x < v for x in vs) <= (q + 0.01) * n
            assert sum(x <= v for x in vs) >= (q - 0.01) * n


def check_top_skills(raw, n=20, **settings):
    """Estimates within 0.1% of all mentions; no skill wrongly in or out by more than 0.2%."""
    got = {r.skill: r.mentions for r in X.approx_top_skills(raw, n=n, **settings).collect()}
    mentions = raw.dropDuplicates(["offer_seq"]).select(F.explode(clean_list("skills")).alias("s"))
    exact = {r.s: r["count"] for r in mentions.groupBy("s").count().collect()}
    total = sum(exact.values())
    last = sorted(exact.values(), reverse=True)[:n][-1]
    assert len(got) == min(n, len(exact))
    for skill, estimate in got.items():
        assert abs(estimate - exact[skill]) <= 0.001 * total
        assert exact[skill] >= last - 0.002 * total
    assert {s for s, c in exact.items() if c > last + 0.002 * total} <= got.keys()


def test_top_skills_of_the_feed(feed):
    check_top_skills(feed)


def test_top_skills_among_more_skills_than_are_counted(spark):
    # 60,000 rare skills, and some that grow more common with their number.
    rare = F.transform(F.sequence(F.lit(0), F.lit(5)), lambda i: F.concat(F.lit("rare"), (F.col("id") * 6 + i).cast("string")))
    common = F.transform(F.filter(F.sequence(F.lit(1), F.lit(40)), lambda k: F.col("id") % 41 < k), lambda k: F.concat(F.lit("s"), k))
    check_top_skills(spark.range(10_000).select(F.col("id").alias("offer_seq"), F.concat(rare, common).alias("skills")))


def test_top_skills_without_skills(spark):
    assert X.approx_top_skills(spark.createDataFrame([(1, None), (2, [" "])], "offer_seq long, skills array<string>")).count() == 0


def test_near_duplicates_of_one_text_under_many_urls(spark):
    # Made up for the test: 150 copies of one text, and 40 texts that differ from it in one word each.
    words = [f"mot{i}" for i in range(200)]
    rows = [(f"copy{i:03}", [" ".join(words)]) for i in range(150)]
    rows += [(f"near{i:02}", [" ".join(words[:-1] + [f"fin{i}"])]) for i in range(40)]
    df = spark.createDataFrame(rows, "job_url string, description array<string>")
    want = {(a, b) for a, _ in rows for b, _ in rows if a < b}
    for part_rows in (7, 2000):
        got = X.near_duplicate_descriptions(df, part_rows=part_rows).collect()
        assert len(got) == len(want) and {(r.url_a, r.url_b) for r in got} == want
        assert {r.similarity for r in got if r.url_b.startswith("copy")} == {1.0}
        assert {round(r.similarity, 6) for r in got if r.url_b.startswith("near")} == {round(195 / 197, 6)}


def test_sketches_count_differing_minhash_values(spark):
    rng = random.Random(5)
    rows = []
    for changed in range(65):
        a = [rng.getrandbits(32) for _ in range(64)]
        rows.append((a, [h ^ rng.randrange(1, 16) if i < changed else h for i, h in enumerate(a)], changed))
    df = spark.createDataFrame(rows, "a array<long>, b array<long>, changed int")
    df = df.select(X._sketch(F.col("a"), 64).alias("x"), X._sketch(F.col("b"), 64).alias("y"), "changed")
    assert all(found == changed for found, changed in df.select(X._differing("x", "y", 64), "changed").collect())


def test_near_duplicates_against_brute_force(spark):
    # Descriptions made up for the test: a base text, a near copy, an exact
    # copy under another URL, an unrelated text and a too-short one.
    base = " ".join(f"mot{i}" for i in range(60))
    near = base.replace("mot30", "autre")
    rows = [
        ("u1", [f"<p>{base}</p>"]),
        ("u2", [f"<div>{near}</div>"]),
        ("u3", [f"<p>{base}</p>"]),
        ("u4", [" ".join(f"x{i}" for i in range(60))]),
        ("u5", ["trop court"]),
    ]
    current = spark.createDataFrame(rows, "job_url string, description array<string>")
    got = {(r.url_a, r.url_b): r.similarity for r in X.near_duplicate_descriptions(current).collect()}
    sets = {r.job_url: set(r.shingles) for r in X.description_shingles(current).collect()}
    exact = {}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        exact[(a, b)] = j
    for pair, j in exact.items():
        if j >= 0.9:
            assert pair in got
        if j < 0.7:
            assert pair not in got
    for pair, s in got.items():
        assert abs(s - exact[pair]) <= 0.1


# Offer texts made up for the test: quotes, separators, line breaks, padding and accents.
ODD_ROWS = [
    (1, ' "Senior" dev, Paris ', "a\nb", ["CDI", "Freelance"], "NA"),
    (2, "", None, [], "Évry; Île-de-France"),
    (3, "tab\there\r\nwindows", "x", ["ok"], " "),
]


def test_csv_round_trip_keeps_text_exactly(spark):
    df = spark.createDataFrame(ODD_ROWS, "offer_seq long, job_title string, description string, skills array<string>, location string")
    path = os.path.join(tempfile.mkdtemp(prefix="offer-csv-"), "out")
    write_offers_csv(df, path)
    back = {r.offer_seq: r for r in read_offers_csv(spark, path).collect()}
    assert back["1"].job_title == ' "Senior" dev, Paris '
    assert back["1"].description == "a\nb"
    assert back["1"].skills == "CDI,Freelance"
    assert back["1"].location is None  # a missing-value marker
    assert back["2"].job_title is None and back["2"].skills is None
    assert back["2"].location == "Évry; Île-de-France"
    assert back["3"].job_title == "tab\there\r\nwindows"
    assert back["3"].location == " "


def test_csv_errors_and_separator_detection(spark):
    folder = tempfile.mkdtemp(prefix="offer-csv-")
    with pytest.raises(ValueError):
        read_offers_csv(spark, os.path.join(folder, "missing.csv"))
    empty = os.path.join(folder, "empty.csv")
    open(empty, "w").close()
    with pytest.raises(ValueError):
        read_offers_csv(spark, empty)
    header_only = os.path.join(folder, "header.csv")
    with open(header_only, "w", encoding="utf-8") as fh:
        fh.write("name,age,city\n")
    assert read_offers_csv(spark, header_only).count() == 0
    semi = os.path.join(folder, "semi.csv")
    with open(semi, "w", encoding="utf-8") as fh:
        fh.write('name;age;city\nAlice;30;"Paris; France"\nBob;;N/A\n')
    rows = read_offers_csv(spark, semi).orderBy("name").collect()
    assert [tuple(r) for r in rows] == [("Alice", "30", "Paris; France"), ("Bob", None, None)]
    latin = os.path.join(folder, "latin.csv")
    with open(latin, "w", encoding="latin-1") as fh:
        fh.write("name,city\nZoé,Orléans\n")
    assert tuple(read_offers_csv(spark, latin, encoding="latin-1").first()) == ("Zoé", "Orléans")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_write_offers_round_trip_on_the_feed(spark, data_root, folder):
    from offerlens.plans.io_jobs import write_offers
    from offerlens.schemas import OFFER_FIELDS
    from offerlens.sources.csv_io import as_text_columns

    base = os.path.join(data_root, folder)
    raw = spark.read.parquet(os.path.join(base, "raw_offers.parquet")).select("offer_seq", *OFFER_FIELDS)
    want = as_text_columns(raw)
    want = want.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in want.columns])
    got = write_offers(spark, base)
    assert got.count() == raw.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_report_from_csv_export_matches_the_table(spark, sf001):
    from offerlens.plans.io_jobs import analyze_offer_csv
    from offerlens.plans.offer_jobs import analyze_offer_export

    raw = spark.read.parquet(os.path.join(sf001, "raw_offers.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="offer-csv-"), "export")
    write_offers_csv(raw, path)
    a = sorted(map(tuple, analyze_offer_export(spark, sf001).collect()), key=repr)
    b = sorted(map(tuple, analyze_offer_csv(spark, path).collect()), key=repr)
    assert a == b


def test_files_with_other_headers_fail(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header"):
        csv_io.read_offers_csv(spark, str(tmp_path)).collect()


def test_exported_times_ignore_the_session_zone(spark):
    times = spark.sql("SELECT TIMESTAMP_NTZ '2026-03-29 02:30:00.25' t UNION ALL SELECT TIMESTAMP_NTZ '2026-01-01 00:00:00'")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        got = sorted(r[0] for r in csv_io.as_text_columns(times).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2026-01-01 00:00:00.000000", "2026-03-29 02:30:00.250000"]


@pytest.mark.parametrize(
    "values, expected",
    [
        (["true", "FALSE", None], "boolean"),
        (["1", "-07", "+9223372036854775807"], "bigint"),
        (["1", "9223372036854775808"], "double"),
        (["1.5", ".5", "2.", "1e-3"], "double"),
        (["1", " 2"], "string"),
        (["1", "2\n"], "string"),
        (["true", "1"], "string"),
        (["1"] * 50 + ["x"], "string"),
        ([None, None], "string"),
    ],
)
def test_inferred_column_types(spark, values, expected):
    texts = spark.createDataFrame([(v,) for v in values], "`a.b` string").repartition(3)
    row = csv_io.column_types(texts).first()
    assert tuple(row) == ("a.b", expected, len(values), values.count(None))
    assert csv_io.with_inferred_types(texts).dtypes == [("a.b", expected)]
