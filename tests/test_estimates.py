"""Salary estimates: better than one median for all, and blind to the offer's own salary."""

from __future__ import annotations

import os
from statistics import median

from offerlens.operators.estimates import estimate_missing_salaries
from offerlens.plans import feed_jobs

COLUMNS = "job_url string, job_category string, experience string, salary string"


def estimates(spark, rows):
    return {r.job_url: r.estimate for r in estimate_missing_salaries(spark.createDataFrame(rows, COLUMNS)).collect()}


def test_error_is_near_that_of_the_median(spark, data_root):
    rows = feed_jobs.estimate_missing_salaries(spark, os.path.join(data_root, "sf0.1")).collect()
    assert len({r.job_url for r in rows}) == len(rows)
    assert all(r.estimate > 0 for r in rows)
    stated = [r for r in rows if r.stated is not None]
    middle = median(r.stated for r in stated)
    assert len(stated) > 1000
    assert sum(abs(r.estimate - r.stated) for r in stated) <= 1.05 * sum(abs(middle - r.stated) for r in stated)


def test_categories_with_one_salary_get_it(spark):
    rows = [(f"{c}{i}", c, f"{i % 40} ans", f"{pay}k €⁄an") for c, pay in (("data", 40), ("web", 60), (None, 75)) for i in range(100)]
    rows += [("new data", "data", None, None), ("new web", "web", "Senior", "Selon profil")]
    found = estimates(spark, rows)
    assert {found[f"data{i}"] for i in range(100)} == {found["new data"]} == {40_000}
    assert {found[f"web{i}"] for i in range(100)} == {found["new web"]} == {60_000}
    assert {found[f"None{i}"] for i in range(100)} == {75_000}


def test_an_offers_own_salary_does_not_matter(spark):
    rows = [(f"u{i}", "data", "Senior", f"{30 + i}k €⁄an") for i in range(50)]
    before = estimates(spark, rows)["u7"]
    rows[7] = ("u7", "data", "Senior", "900k €⁄an")
    assert estimates(spark, rows)["u7"] == before


def test_few_or_no_salaries(spark):
    assert estimates(spark, [("u", "data", None, "50k €⁄an"), ("v", None, None, "0 €⁄an")])["u"] == 40_000
    assert estimates(spark, []) == {}
