"""Plan shape: cleaning, analysis and report jobs stay in the JVM and prune their scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from offerlens.plans import feed_jobs, offer_jobs

JVM_ONLY = [
    offer_jobs.pay_ranges,
    offer_jobs.publication_dates,
    offer_jobs.start_dates,
    offer_jobs.duration_days,
    offer_jobs.company_profile,
    offer_jobs.dedupe_exact,
    offer_jobs.salary_min_stats,
    offer_jobs.remote_work_proportions,
    offer_jobs.skills_frequency,
    offer_jobs.cloud_provider_frequency,
    offer_jobs.top_skills,
    offer_jobs.contract_distribution,
    offer_jobs.mean_pay_by_category,
    offer_jobs.dataset_summary,
    offer_jobs.contract_flags,
    feed_jobs.data_quality_profile,
    feed_jobs.offer_version_history,
    feed_jobs.weekly_new_offers,
    feed_jobs.offer_lifetime,
    feed_jobs.late_lines,
    feed_jobs.skill_cooccurrence,
]

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(feed_jobs.offer_lifetime(spark, sf001))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "description" not in schema and "skills" not in schema and "crawled_at" in schema
