"""Cleaning and per-category analysis on small tables built by the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from offerlens.functions.keys import content_key
from offerlens.operators import analysis as A
from offerlens.operators import cleaning as C
from offerlens.operators import reports as R

Y = "€⁄an"  # yearly pay marker


def test_dedupe_exact_and_ignoring(spark):
    rows = [
        (1, "Data Scientist", "u1", "Data Science", "CDI"),
        (2, "Data Scientist", "u1", "ML", "CDI"),
        (3, "Data Scientist", "u1", "Data Science", "CDI"),
        (4, "Data Engineer", "u2", "Data Science", "CDI"),
        (5, "Data Scientist", "u1", "ML", "CDI"),
    ]
    df = spark.createDataFrame(rows, "offer_seq long, job_title string, job_url string, job_category string, company_name string")
    exact = sorted((r.offer_seq, r.job_category) for r in C.dedupe_exact(df).collect())
    assert exact == [(1, "Data Science"), (2, "ML"), (4, "Data Science")]
    ignoring = sorted((r.offer_seq, r.job_category) for r in C.dedupe_ignoring(df, ["job_category"]).collect())
    assert ignoring == [(1, "Data Science"), (4, "Data Science")]
    # idempotent; unknown names skipped; ignoring every field returns the input
    again = C.dedupe_ignoring(C.dedupe_ignoring(df, ["job_category", "nope"]), ["job_category"])
    assert again.count() == 2
    assert C.dedupe_ignoring(df, ["job_title", "job_url", "job_category", "company_name"]).count() == 5


def test_dedupe_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, None), (3, "a", None)], "offer_seq long, job_title string, job_url string")
    assert sorted(r.offer_seq for r in C.dedupe_exact(df).collect()) == [1, 3]


def test_content_keys_tell_null_empty_and_order_apart(spark):
    rows = [("a", None, ["x"]), (None, "a", ["x"]), ("a", "", ["x"]), ("", "a", ["x"]), ("a", "x", []), ("a", "x", None), ("a", None, ["x", None])]
    rows += [("a", None, [None, "x"]), ("a", None, ["", "x"]), ("a", None, [None]), ("a", None, []), ("ax", None, []), (None, "ax", [])]
    df = spark.createDataFrame(rows + rows, "p string, q string, r array<string>")
    assert df.select(content_key(df, ["p", "q", "r"])).distinct().count() == len(rows)


def test_contract_flags_come_from_each_row(spark):
    # Two identical CDI rows and one Freelance row: after deduplication each
    # remaining row carries its own flags.
    df = spark.createDataFrame(
        [(1, "a", ["CDI"]), (2, "a", ["CDI"]), (3, "b", ["Freelance"])],
        "offer_seq long, job_title string, contract_types array<string>",
    )
    cleaned = C.contract_flags(C.dedupe_exact(df))
    got = sorted((r.offer_seq, r.contract_flags) for r in cleaned.collect())
    assert got == [(1, {"CDI": True, "Freelance": False}), (3, {"CDI": False, "Freelance": True})]


def test_thousands_of_contract_types(spark):
    df = spark.range(5000).select(F.col("id").alias("offer_seq"), F.array(F.concat(F.lit("type "), "id")).alias("contract_types"))
    flags = C.contract_flags(df).where("offer_seq = 4321").first().contract_flags
    assert len(flags) == 5000 and [t for t, on in flags.items() if on] == ["type 4321"]
    assert C.contract_flags_long(df.where("offer_seq < 300")).where("flag").count() == 300


def nodes(plan):
    """All nodes of a physical plan, as it is before any stage runs."""
    plan = plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    yield plan
    for i in range(plan.children().size()):
        yield from nodes(plan.children().apply(i))


def test_deduplication_never_sorts_lines_with_descriptions(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/raw_offers.parquet")
    for out in (C.dedupe_exact(raw), C.dedupe_ignoring(raw, ["job_category"]), C.clean_offers(raw)):
        found = [(n.nodeName(), n.output().toString()) for n in nodes(out._jdf.queryExecution().executedPlan())]
        assert any("description" in columns for _, columns in found)
        assert not [name for name, columns in found if name in ("Sort", "SortAggregate", "SortMergeJoin") and "description#" in columns]


def test_stored_copies_of_a_line_survive_once(spark, tmp_path):
    lines = [(1, "a", ["x"]), (1, "a", ["x"]), (2, "a", ["x"]), (3, None, ["x"]), (3, None, ["x"]), (None, "b", []), (None, "b", [])]
    df = spark.createDataFrame(lines, "offer_seq long, job_title string, description array<string>")
    df.repartition(3).write.parquet(str(tmp_path / "lines"))
    for table in (df, spark.read.parquet(str(tmp_path / "lines")), spark.read.parquet(str(tmp_path / "lines")).where("offer_seq > 0")):
        got = sorted((r.offer_seq or 0, r.job_title) for r in C.dedupe_exact(table).collect())
        assert got == [(0, "b"), (1, "a"), (3, None)][3 - len(got) :] and len(got) == table.select("job_title").distinct().count()


def test_half_read_pay_ranges_are_quarantined(spark):
    rows = [(1, "380-580 €/j"), (2, f"400-550 €⁄j"), (3, "550 €⁄j"), (4, "soon"), (5, ""), (6, None)]
    clean, bad = C.split_quarantine(spark.createDataFrame(rows, "offer_seq long, daily_rate string"))
    assert {r.offer_seq: r.failed_fields for r in bad.collect()} == {1: ["daily_rate"], 4: ["daily_rate"]}
    assert clean.count() == 4


def test_flag_columns_for_given_types(spark):
    """Each column says whether its type is among the line's; names that differ only in case get a number."""
    types = ["Vacation", "Intérim", "vacation", "types"]
    lists = [[t for i, t in enumerate(types) if n >> i & 1] for n in range(16)]
    df = spark.createDataFrame([(n, " ,".join(kept)) for n, kept in enumerate(lists)], "n int, contract_types string")
    out = C.contract_flags(df, types)
    names = dict(zip(sorted(types), out.columns[2:]))
    assert names == {"Intérim": "contract_Intérim", "Vacation": "contract_Vacation", "types": "contract_types_2", "vacation": "contract_vacation_2"}
    assert all(r[names[t]] == (t in lists[r.n]) for r in out.collect() for t in types)


def test_cleaners_leave_absent_columns_alone(spark):
    df = spark.createDataFrame([("x",)], "job_title string")
    for step in (C.pay_ranges, C.publication_dates, C.start_dates, C.duration_days, C.company_profile, C.contract_flags):
        assert step(df).columns == ["job_title"]


def test_derive_columns_in_place_and_fanned_out(spark):
    df = spark.createDataFrame([(" a ", f"45k {Y}")], "job_title string, salary string")
    out = C.derive_columns(df, "job_title", F.upper)
    assert out.first().job_title == " A "
    from offerlens.functions.fields import pay_bounds

    out = C.derive_columns(df, "salary", pay_bounds, new_columns=["lo", "hi"])
    assert (out.first().lo, out.first().hi) == (45000.0, 45000.0)
    assert C.derive_columns(df, "missing", F.upper) is df


def test_cleaned_dates_are_not_cleaned_again(spark, sf0001):
    once = C.clean_offers(spark.read.parquet(f"{sf0001}/raw_offers.parquet")).drop("contract_flags")
    again = once.transform(C.publication_dates).transform(C.start_dates)
    assert again.schema == once.schema and again.where("publication_date IS NOT NULL AND start_date IS NOT NULL").count() > 0
    assert again.exceptAll(once).isEmpty()


# Two categories with pay in all four columns, and one with a single bound.
PAY = [
    ("Réseau", "31000", "33500", "210", ""),
    ("Réseau", "37000", "", "250", "290"),
    ("Réseau", "", "41000", "", "330"),
    ("Support", "28500", "28500", "", ""),
    (None, "90000", "95000", "900", "950"),
]


@pytest.fixture(scope="module")
def pay(spark):
    return spark.createDataFrame(PAY, "job_category string, salary_min string, salary_max string, daily_rate_min string, daily_rate_max string")


def stats(df):
    return {r.job_category: r for r in df.collect()}


@pytest.mark.parametrize(
    "report, expected",
    [
        (A.salary_min_stats, {"Réseau": (34000, 34000, 31000, 37000, 2), "Support": (28500, 28500, 28500, 28500, 1)}),
        (A.salary_max_stats, {"Réseau": (37250, 37250, 33500, 41000, 2), "Support": (28500, 28500, 28500, 28500, 1)}),
        (A.daily_rate_min_stats, {"Réseau": (230, 230, 210, 250, 2)}),
        (A.daily_rate_max_stats, {"Réseau": (310, 310, 290, 330, 2)}),
    ],
)
def test_pay_statistics(pay, report, expected):
    found = {k: (r["mean"], r["median"], r["min"], r["max"], r["count"]) for k, r in stats(report(pay)).items() if k}
    assert found == expected


def test_median_of_even_count_averages_middle(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", None), ("b", float("nan"))], "job_category string, v double")
    s = stats(A.stats_by_category(df, "v"))
    assert s["a"]["median"] == 1.5 and "b" not in s


def test_zero_and_text_values(spark):
    df = spark.createDataFrame([("a", "0"), ("a", " 12 "), ("a", "12d"), ("a", "NaN"), (None, "5")], "job_category string, v string")
    s = stats(A.stats_by_category(df, "v"))
    assert s["a"]["count"] == 2 and s["a"]["min"] == 0.0 and s["a"]["max"] == 12.0


# One category with every remote mode but one, and one with a single offer.
MODES = [
    ("Réseau", "Sur site", "Débutant", "Cisco, BGP"),
    ("Réseau", "Sur site", "Expert", "BGP, AWS Direct Connect, BGP"),
    ("Réseau", "Nomade", "Expert", ""),
    ("Réseau", "Sur site", "", "OSPF"),
    ("Support", "Mixte", "Débutant", "Azure AD"),
]


@pytest.fixture(scope="module")
def categorical(spark):
    return spark.createDataFrame(MODES, "job_category string, remote_work string, experience_required string, skills string")


def test_remote_work_shares(categorical):
    got = {(r.job_category, r.remote_work): r.proportion for r in A.remote_work_proportions(categorical).collect()}
    assert got == {("Réseau", "Sur site"): 0.75, ("Réseau", "Nomade"): 0.25, ("Support", "Mixte"): 1.0}


def test_experience_uses_experience_required(categorical):
    out = A.experience_proportions(categorical)
    assert out.columns == ["job_category", "experience", "proportion"]
    assert out.count() > 0


def test_wide_proportions_fill_zero(categorical):
    wide = A.proportions_wide(categorical, "remote_work")
    assert wide.columns == ["job_category", "Mixte", "Nomade", "Sur site"]
    assert all(v is not None for r in wide.collect() for v in r)


def test_skill_and_cloud_frequencies(categorical):
    skills = {(r.job_category, r.skill): r.frequency for r in A.skills_frequency(categorical).collect()}
    assert skills[("Réseau", "BGP")] == 3 and skills[("Réseau", "OSPF")] == 1
    cloud = {(r.job_category, r.cloud_provider): r.frequency for r in A.cloud_provider_frequency(categorical).collect()}
    assert cloud == {("Réseau", "AWS"): 1, ("Support", "Azure"): 1}


def test_frequency_counts_mentions_over_all_offers(spark):
    df = spark.createDataFrame([("c", "SQL,SQL,SQL"), ("c", None)], "job_category string, skills string")
    row = A.skills_frequency(df).first()
    assert (row.frequency, row.proportion) == (3, 1.5)
    cloud = spark.createDataFrame([("c", "AWS S3,AWS Glue"), ("c", "Azure/AWS")], "job_category string, skills string")
    got = {r.cloud_provider: r.frequency for r in A.cloud_provider_frequency(cloud).collect()}
    assert got == {"AWS": 3}


def test_frequency_allow_list(spark):
    df = spark.createDataFrame([("c", "a,b"), ("c", "b")], "job_category string, v string")
    out = A.frequency_by_category(df, "v", split_values=True, filter_values=["b"])
    assert [(r.v, r.frequency) for r in out.collect()] == [("b", 2)]
    assert A.frequency_by_category(df, "v", split_values=True, filter_values=[]).count() == 2


def test_empty_and_absent_inputs(spark):
    empty = spark.createDataFrame([], "job_category string, salary_min string, remote_work string, skills string")
    assert A.salary_min_stats(empty).count() == 0
    assert A.remote_work_proportions(empty).count() == 0
    assert A.skills_frequency(empty).count() == 0
    other = spark.createDataFrame([("a", 1)], "job_category string, other_column int")
    assert A.salary_min_stats(other).count() == 0
    assert A.remote_work_proportions(other).count() == 0
    assert A.skills_frequency(other).count() == 0
    assert A.cloud_provider_frequency(other).count() == 0


def test_top_skills_ties_break_by_name(spark):
    df = spark.createDataFrame([("c", "b,a,c,a,b")], "job_category string, skills string")
    got = [(r.skill, r.frequency, r.rank) for r in R.top_skills(df, n=2).collect()]
    assert got == [("a", 2, 1), ("b", 2, 2)]


def test_contract_distribution_counts_each_offer_once(spark):
    df = spark.createDataFrame([(None, "CDI, CDI"), ("c", "CDI,Freelance")], "job_category string, contract_types string")
    got = [(r.contract_type, r.offers) for r in R.contract_distribution(df).collect()]
    assert got == [("CDI", 2), ("Freelance", 1)]


def test_results_do_not_depend_on_partitioning(categorical):
    a = sorted(map(tuple, A.skills_frequency(categorical).collect()))
    b = sorted(map(tuple, A.skills_frequency(categorical.repartition(7)).collect()))
    assert a == b


def test_market_report_equals_its_sections(spark, sf001):
    from offerlens.operators.cleaning import pay_ranges

    raw = spark.read.parquet(f"{sf001}/raw_offers.parquet")
    cleaned = pay_ranges(raw.drop("offer_seq", "crawled_at").distinct())
    got = sorted(map(tuple, R.market_report(cleaned).collect()), key=repr)
    s = R.market_report_sections(cleaned)
    parts = [
        R._stats_long(name, s[name]) for name in ("salary_min_stats", "salary_max_stats", "daily_rate_min_stats", "daily_rate_max_stats")
    ] + [
        R._share_long("remote_work_proportions", s["remote_work_proportions"], "remote_work"),
        R._share_long("experience_proportions", s["experience_proportions"], "experience"),
        R._freq_long("skills_frequency", s["skills_frequency"], "skill"),
        R._freq_long("cloud_provider_frequency", s["cloud_provider_frequency"], "cloud_provider"),
    ]
    want = parts[0]
    for p in parts[1:]:
        want = want.unionByName(p)
    assert got == sorted(map(tuple, want.collect()), key=repr)
