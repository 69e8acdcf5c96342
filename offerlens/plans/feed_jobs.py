"""Jobs that analyse the offer feed over time: lifetimes, trends, reposts, sketches.

Each job takes a ``SparkSession`` and the folder holding the tables and
returns a DataFrame computed from the whole ``raw_offers`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import approx as X
from offerlens.operators import companies, estimates
from offerlens.operators import feed as FD
from offerlens.operators.current_table import merge_batch, read_current
from offerlens.plans.offer_jobs import distinct_offers
from offerlens.session import run_folder
from offerlens.sources.tables import raw_offers


def weekly_new_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.weekly_new_offers(raw_offers(spark, base_dir))


def offer_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.offer_lifetime(raw_offers(spark, base_dir))


def multi_category_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.multi_category_offers(raw_offers(spark, base_dir))


def category_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.category_overlap(raw_offers(spark, base_dir))


def top_recruiters(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.top_recruiters(raw_offers(spark, base_dir))


def repost_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.repost_detection(raw_offers(spark, base_dir))


def skill_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.skill_cooccurrence(raw_offers(spark, base_dir))


def skill_demand_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.skill_demand_weekly(raw_offers(spark, base_dir))


def remote_share_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.remote_share_monthly(raw_offers(spark, base_dir))


def contract_mix_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.contract_mix_by_category(distinct_offers(raw_offers(spark, base_dir), ["job_category", "contract_types"]))


def daily_rate_by_experience(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.daily_rate_by_experience(distinct_offers(raw_offers(spark, base_dir), ["experience", "daily_rate"]))


def monthly_salary_median_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.monthly_salary_median_by_category(raw_offers(spark, base_dir))


def offers_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.offers_by_location(raw_offers(spark, base_dir))


def offers_by_company_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.offers_by_company_size(distinct_offers(raw_offers(spark, base_dir), ["company_description"]))


def late_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.late_lines(raw_offers(spark, base_dir))


def data_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.data_quality_profile(raw_offers(spark, base_dir))


def offer_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the version history and write it as a table; a rerun rebuilds it identically."""
    history = FD.offer_version_history(raw_offers(spark, base_dir))
    path = os.path.join(run_folder(spark, "offer_version_history"), "history")
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_current_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the feed into a current-offers table in two batches, as it would arrive over time."""
    raw = raw_offers(spark, base_dir)
    table = os.path.join(run_folder(spark, "upsert_current_offers"), "current")
    for half in (0, 1):
        merge_batch(table, raw.where(F.pmod("offer_seq", F.lit(2)) == half))
    return read_current(spark, table)


def salary_by_skill(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.salary_by_skill(distinct_offers(raw_offers(spark, base_dir), ["skills", "salary"]))


def pay_by_remote_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.pay_by_remote_mode(distinct_offers(raw_offers(spark, base_dir), ["remote_work", "salary", "daily_rate"]))


def pay_by_contract_type(spark: SparkSession, base_dir: str) -> DataFrame:
    columns = ["contract_types", "salary", "daily_rate"]
    return FD.pay_by_contract_type(distinct_offers(raw_offers(spark, base_dir), columns))


def company_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    return companies.company_directory(raw_offers(spark, base_dir))


def estimate_missing_salaries(spark: SparkSession, base_dir: str) -> DataFrame:
    current = FD.latest_per_url(raw_offers(spark, base_dir), ["job_category", "experience", "salary"])
    return estimates.estimate_missing_salaries(current)


# ---------------------------------------------------------------------------
# Sketches
# ---------------------------------------------------------------------------


def approx_distinct_companies_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_distinct_companies_by_category(raw_offers(spark, base_dir))


def approx_distinct_urls_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_distinct_urls_by_day(raw_offers(spark, base_dir))


def approx_salary_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_salary_quantiles(distinct_offers(raw_offers(spark, base_dir), ["job_category", "salary"]))


def approx_top_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_top_skills(raw_offers(spark, base_dir))


def near_duplicate_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    current = FD.latest_per_url(raw_offers(spark, base_dir), ["description"])
    return X.near_duplicate_descriptions(current)
