"""Pay effects of skills, compared with the normal equations solved by numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from offerlens.operators.feed import latest_per_url
from offerlens.operators.pay_effects import skill_pay_effects
from offerlens.plans import market_jobs

COLUMNS = "job_url string, job_category string, experience string, skills array<string>, salary string"


def effects(spark, rows):
    return {r.skill: (r.offers, r.factor) for r in skill_pay_effects(spark.createDataFrame(rows, COLUMNS)).collect()}


def solved(offers):
    """Offers and factor of each skill for (skills, category, experience, pay), by a dense solver."""
    names = [{("s", s) for s in skills} | {("c", category), ("e", level)} for skills, category, level, _ in offers]
    columns = {n: i for i, n in enumerate(sorted(set().union(*names), key=repr))}
    x = np.zeros((len(offers), len(columns)))
    for row, found in enumerate(names):
        x[row, [columns[n] for n in found]] = 1
    y = np.log([pay for *_, pay in offers])
    centred = x - x.mean(0)
    best = np.linalg.solve(centred.T @ centred + np.eye(len(columns)), centred.T @ (y - y.mean()))
    return {n[1]: (int(x[:, i].sum()), math.exp(best[i])) for n, i in columns.items() if n[0] == "s"}


def close(got, want):
    assert got.keys() == want.keys()
    for skill, (offers, factor) in want.items():
        assert got[skill] == (offers, pytest.approx(factor, rel=1e-6)), skill


def test_matches_the_normal_equations(spark):
    rng = np.random.default_rng(5)
    rows, plain = [], []
    for i in range(400):
        skills = [s for s in ("python", "sql", "rust", "go", "scala") if rng.random() < 0.4]
        category, level = rng.choice(["data", "web", ""]), rng.choice(["Senior", "senior", "2-5 ans"])
        category, level = (None if rng.random() < 0.1 else str(v) for v in (category, level))
        pay = int(rng.integers(30, 90))
        written = [f" {s.upper()} " if rng.random() < 0.3 else s for s in skills] + skills[:1] + [" ", None]
        rows.append((f"u{i}", category, level, written, f"{pay}k €⁄an"))
        plain.append((skills, category, level, pay * 1000))
    rows += [("low", "data", None, ["cobol"], "900 €⁄an"), ("none", "data", None, ["cobol"], None), ("no list", "web", "x", None, "")]
    close(effects(spark, rows), solved(plain))


def test_equal_salaries_leave_every_factor_at_one(spark):
    rows = [(f"u{i}", f"c{i % 3}", None, ["a", f"b{i % 7}"], "47k €⁄an") for i in range(60)]
    assert all(factor == pytest.approx(1) for _, factor in effects(spark, rows).values())


def test_few_or_no_offers(spark):
    assert effects(spark, []) == {}
    assert effects(spark, [("u", None, None, ["a"], None)]) == {}
    assert effects(spark, [("u", None, None, ["a"], "50k €⁄an")]) == {"a": (1, pytest.approx(1))}
    assert effects(spark, [("u", None, None, [], "50k €⁄an")]) == {}


def test_whole_feed(spark, sf001):
    from offerlens.functions.fields import pay_bounds
    from offerlens.functions.text import clean_list
    from offerlens.sources.tables import raw_offers

    current = latest_per_url(raw_offers(spark, sf001), ["skills", "job_category", "experience", "salary"])
    rows = current.select(clean_list("skills"), "job_category", "experience", pay_bounds("salary")[0]).collect()
    used = [({s.lower() for s in skills}, c, e, float(pay)) for skills, c, e, pay in rows if pay is not None and pay >= 1000]
    close({r.skill: (r.offers, r.factor) for r in market_jobs.skill_pay_effects(spark, sf001).collect()}, solved(used))
