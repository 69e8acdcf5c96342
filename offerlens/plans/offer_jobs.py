"""Cleaning, analysis and report jobs over the exported offer feed.

Each job takes a ``SparkSession`` and the folder holding the tables, reads
``raw_offers`` and returns a DataFrame.  The analyses follow the cleaning
pipeline: lines are made distinct over the sixteen offer fields first, the
same way exact deduplication does before any report is computed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions import fields as FX
from offerlens.functions.keys import content_key
from offerlens.functions.text import clean_list, is_blank, normalize_text as normalize_col
from offerlens.operators import analysis as A
from offerlens.operators import cleaning as C
from offerlens.operators import reports as R
from offerlens.schemas import OFFER_FIELDS, SCALAR_TEXT_FIELDS
from offerlens.session import run_folder, shared_root
from offerlens.sources.tables import raw_offers


def distinct_offers(raw: DataFrame, columns=None, key: str | None = None) -> DataFrame:
    """Feed lines made distinct over the sixteen offer fields.

    With ``columns`` only those columns are kept: lines are deduplicated on
    a content hash of all sixteen fields, so the shuffle carries the hash and
    the few needed columns rather than whole offers.  ``key`` names an output
    column holding the hash, a unique id per distinct offer.
    """
    if columns is None:
        return raw.select(*OFFER_FIELDS).distinct()
    name = key or "_content"
    out = raw.select(content_key(raw).alias(name), *columns).dropDuplicates([name])
    return out if key else out.drop(name)


def _lines(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """One row per distinct ``offer_seq`` with the given columns (copies share it)."""
    return C.distinct_lines(raw_offers(spark, base_dir), columns)


# ---------------------------------------------------------------------------
# Cleaning steps, one row per export line
# ---------------------------------------------------------------------------


def dedupe_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    out = C.dedupe_exact(raw_offers(spark, base_dir))
    return out.select("offer_seq", *OFFER_FIELDS)


def dedupe_ignoring(spark: SparkSession, base_dir: str) -> DataFrame:
    out = C.dedupe_ignoring(raw_offers(spark, base_dir), ["job_category"])
    return out.select("offer_seq", *OFFER_FIELDS)


def pay_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _lines(spark, base_dir, "salary", "daily_rate")
    return C.pay_ranges(lines).select(
        "offer_seq", "salary_min", "salary_max", "daily_rate_min", "daily_rate_max"
    )


def publication_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _lines(spark, base_dir, "publication_date")
    return C.publication_dates(lines).select("offer_seq", "publication_date", "update_date")


def start_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _lines(spark, base_dir, "start_date")
    return C.start_dates(lines).select("offer_seq", "start_date", "start_date_asap")


def duration_days(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _lines(spark, base_dir, "duration")
    return C.duration_days(lines).select("offer_seq", "duration_days")


def company_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _lines(spark, base_dir, "company_description")
    return C.company_profile(lines).select(
        "offer_seq", "company_location", "company_size", "company_type"
    )


def contract_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long form: one row per line and contract type seen anywhere in the feed."""
    lines = _lines(spark, base_dir, "contract_types")
    return C.contract_flags_long(lines)


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _lines(spark, base_dir, *SCALAR_TEXT_FIELDS)
    return lines.select("offer_seq", *[normalize_col(c).alias(c) for c in SCALAR_TEXT_FIELDS])


def clean_list_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = _lines(spark, base_dir, "contract_types", "skills")
    return lines.select(
        "offer_seq",
        clean_list("contract_types").alias("contract_types"),
        clean_list("skills").alias("skills"),
    )


def split_pay_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the combined pay text of each line and route it back into its two parts."""
    lines = _lines(spark, base_dir, "salary", "daily_rate")
    s_ok, d_ok = ~is_blank("salary"), ~is_blank("daily_rate")
    pay = (
        F.when(s_ok & d_ok, F.concat_ws(", ", "salary", "daily_rate"))
        .when(s_ok, F.col("salary"))
        .when(d_ok, F.col("daily_rate"))
    )
    combined = lines.select("offer_seq", pay.alias("pay")).where(F.col("pay").isNotNull())
    salary, daily = FX.split_pay(F.col("pay"))
    return combined.select("offer_seq", "pay", salary.alias("salary"), daily.alias("daily_rate"))


def derive_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Show both forms of the derivation hook: in place and fanned out."""
    lines = _lines(spark, base_dir, "job_title", "salary")
    out = C.derive_columns(lines, "job_title", normalize_col)
    out = C.derive_columns(out, "salary", FX.pay_bounds, new_columns=["salary_min", "salary_max"])
    out = C.derive_columns(out, "no_such_column", normalize_col)
    return out.select("offer_seq", "job_title", "salary", "salary_min", "salary_max")


def quarantine_unparsed_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the lines whose non-blank pay, date or duration text could not be typed; return them as written."""
    lines = _lines(
        spark, base_dir, "salary", "daily_rate", "publication_date", "start_date", "duration"
    )
    _, bad = C.split_quarantine(lines)
    path = os.path.join(run_folder(spark, "quarantine"), "quarantined_lines")
    texts = ("salary", "daily_rate", "publication_date", "start_date", "duration")
    bad.select("offer_seq", "failed_fields", *texts).write.parquet(path)
    return spark.read.parquet(path)


def clean_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the feed and write the cleaned table; return it as written."""
    cleaned = C.clean_offers(raw_offers(spark, base_dir))
    path = os.path.join(run_folder(spark, "clean_offers"), "cleaned_offers")
    cleaned.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Per-category analyses over distinct offers
# ---------------------------------------------------------------------------


PAY_COLUMNS = ("job_category", "salary", "daily_rate")


def _priced_offers(spark: SparkSession, base_dir: str, columns=PAY_COLUMNS) -> DataFrame:
    return C.pay_ranges(distinct_offers(raw_offers(spark, base_dir), columns))


def salary_min_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.salary_min_stats(_priced_offers(spark, base_dir))


def salary_max_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.salary_max_stats(_priced_offers(spark, base_dir))


def daily_rate_min_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.daily_rate_min_stats(_priced_offers(spark, base_dir))


def daily_rate_max_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.daily_rate_max_stats(_priced_offers(spark, base_dir))


def stats_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of a caller-chosen column; here the duration in days."""
    offers = C.duration_days(distinct_offers(raw_offers(spark, base_dir), ["job_category", "duration"]))
    return A.stats_by_category(offers, "duration_days")


def remote_work_proportions(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.remote_work_proportions(distinct_offers(raw_offers(spark, base_dir), ["job_category", "remote_work"]))


def experience_proportions(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.experience_proportions(distinct_offers(raw_offers(spark, base_dir), ["job_category", "experience"]))


def proportions_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-tabulation of category against a caller-chosen column; here the location."""
    return A.proportions_by_category(distinct_offers(raw_offers(spark, base_dir), ["job_category", "location"]), "location")


def frequency_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value counts of a caller-chosen column; here contract types, split on commas."""
    return A.frequency_by_category(
        distinct_offers(raw_offers(spark, base_dir), ["job_category", "contract_types"]),
        "contract_types",
        split_values=True,
        value_name="contract_type",
    )


SKILL_COLUMNS = ("job_category", "skills")


def skills_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.skills_frequency(distinct_offers(raw_offers(spark, base_dir), SKILL_COLUMNS))


def cloud_provider_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.cloud_provider_frequency(distinct_offers(raw_offers(spark, base_dir), SKILL_COLUMNS))


# ---------------------------------------------------------------------------
# Market-wide reports
# ---------------------------------------------------------------------------


def top_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_skills(distinct_offers(raw_offers(spark, base_dir), SKILL_COLUMNS))


def cloud_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.cloud_demand(distinct_offers(raw_offers(spark, base_dir), SKILL_COLUMNS))


def contract_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.contract_distribution(distinct_offers(raw_offers(spark, base_dir), ["contract_types"]))


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    offers = distinct_offers(raw_offers(spark, base_dir), ["job_category", "contract_types"], key="offer_key")
    return R.dataset_summary(offers, key="offer_key")


def mean_pay_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.mean_pay_by_category(_priced_offers(spark, base_dir))


REPORT_COLUMNS = ("job_category", "salary", "daily_rate", "remote_work", "experience", "skills")


def market_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight analyses over one cleaned projection, deduplicated and checkpointed once."""
    shared_root(spark)
    cleaned = _priced_offers(spark, base_dir, REPORT_COLUMNS).checkpoint()
    return R.market_report(cleaned)


def analyze_offers(raw: DataFrame) -> DataFrame:
    """Clean an offer table and report on it: market report plus dataset-summary rows.

    ``raw`` may come from Parquet (lists as arrays) or from a CSV export
    (lists as comma-joined text); both are tokenised the same way.
    """
    shared_root(raw.sparkSession)
    offers = distinct_offers(raw, REPORT_COLUMNS + ("contract_types",), key="offer_key")
    offers = C.pay_ranges(offers).checkpoint()
    report = R.market_report(offers)
    summary = R.dataset_summary(offers, key="offer_key")
    summary_long = summary.select(
        F.lit("dataset_summary").alias("section"),
        F.lit(None).cast("string").alias("job_category"),
        F.lit(None).cast("string").alias("item"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in ("offers", "columns", "categories", "contract_types")
                ]
            )
        ).alias("_m"),
    ).select("section", "job_category", "item", "_m.metric", "_m.value")
    return report.unionByName(summary_long)


def analyze_offer_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market report and dataset summary of the exported feed table."""
    return analyze_offers(raw_offers(spark, base_dir))
