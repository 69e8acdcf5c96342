"""The directory of recruiting companies in the offer feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.fields import company_profile
from offerlens.functions.text import collapse_key, collapse_spaces


def company_directory(raw: DataFrame) -> DataFrame:
    """One row per company: usual name, latest known profile, offers and period of activity.

    Names that differ only in case or white space are one company; lines
    without a name are left out.  The usual name is the spelling with most
    offer URLs (ties: the smallest).  The profile is that of the latest line
    that states a company type.
    """
    location, size, kind = company_profile("company_description", raw.schema["company_description"].dataType)
    lines = raw.select(
        collapse_key("company_name").alias("company_key"),
        collapse_spaces("company_name").alias("company_name"),
        "job_url",
        "crawled_at",
        F.when(kind.isNotNull(), F.struct("crawled_at", "offer_seq", location.alias("l"), size.alias("s"), kind.alias("t"))).alias("profile"),
    ).where("company_key IS NOT NULL")

    spellings = lines.groupBy("company_key", "company_name").agg(F.count_distinct("job_url").alias("n"))
    usual = spellings.groupBy("company_key").agg(F.min(F.struct(-F.col("n"), "company_name"))["company_name"].alias("company_name"))
    facts = lines.groupBy("company_key").agg(
        F.max("profile").alias("p"),
        F.count_distinct("job_url").alias("offers"),
        F.min("crawled_at").alias("first_seen"),
        F.max("crawled_at").alias("last_seen"),
    )
    return usual.join(facts, "company_key").select(
        "company_key",
        "company_name",
        F.col("p.l").alias("company_location"),
        F.col("p.s").alias("company_size"),
        F.col("p.t").alias("company_type"),
        "offers",
        "first_seen",
        "last_seen",
    )
