"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hashed_sample(df: DataFrame, key: Column | str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, all of them if there are fewer, picked by a hash of ``key``."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < (1 << 30) * rows // total)


def hashed_sample_of_each(df: DataFrame, group: str, key: Column | str, rows: int) -> DataFrame:
    """About ``rows`` rows of each value of ``group``, all of them where there are fewer.

    The values come from a count over all rows, so none is missed; they must be few.
    """
    totals = df.groupBy(group).agg((F.lit(float(rows << 30)) / F.count("*")).alias("below"))
    picked = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < F.col("below")
    return df.join(F.broadcast(totals), group).where(picked).select(*df.columns)
