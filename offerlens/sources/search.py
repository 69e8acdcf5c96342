"""The search grid: every job term x location filter x contract filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.urls import VALID_URL


def search_grid(config: DataFrame, valid_only: bool = True) -> DataFrame:
    """One search URL per combination of a base URL, job term, location and contract.

    ``config`` holds ``(kind, value, position)`` entries.  The URL is
    ``base + job + "&locations=" + location + "&contracts=" + contract`` with
    values used exactly as stored (no trimming or encoding).  A value listed
    twice yields repeated rows.  With ``valid_only`` only absolute http(s)
    URLs with a host are kept.

    The grid is the product of four small configuration lists; each list is
    a filtered projection of the same table, joined on a constant key.
    """
    def kind(k: str, name: str) -> DataFrame:
        return config.where(F.col("kind") == k).select(F.lit(1).alias("_k"), F.col("value").alias(name))

    grid = (
        kind("base_url", "_base")
        .join(kind("job", "job_category"), "_k")
        .join(kind("location", "location_filter"), "_k")
        .join(kind("contract", "contract_filter"), "_k")
    )
    url = F.concat(
        "_base", "job_category", F.lit("&locations="), "location_filter", F.lit("&contracts="), "contract_filter"
    )
    out = grid.select(url.alias("url"), "job_category", "location_filter", "contract_filter")
    return out.where(F.col("url").rlike(VALID_URL)) if valid_only else out
