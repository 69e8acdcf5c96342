"""Per-category analyses of a cleaned offer table.

Each analysis is one aggregation with a map-side partial step, so a hot
category is pre-aggregated before the shuffle.  Results are small (one row
per category and value) and are sorted only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.fields import cloud_provider
from offerlens.functions.numeric import numeric_value, round_half_even
from offerlens.functions.text import is_blank, strip_ws, tokens

CATEGORY = "job_category"


def _dtype(df: DataFrame, name: str):
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    return None


def _empty(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


STATS_SCHEMA = T.StructType(
    [
        T.StructField(CATEGORY, T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("median", T.DoubleType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ]
)


def stats_by_category(df: DataFrame, column: str, category: str = CATEGORY) -> DataFrame:
    """Mean, exact median, min, max and count of a numeric or numeric-text column.

    NULL categories and blank or non-numeric values are skipped; a category
    with no usable value has no row.  Statistics are rounded to 2 decimals,
    ties to even.  The exact median keeps one counter per distinct value of a
    group, which stays small for pay values.
    """
    if column not in df.columns or category not in df.columns:
        schema = T.StructType([T.StructField(category, T.StringType())] + STATS_SCHEMA.fields[1:])
        return _empty(df, schema)
    value = numeric_value(F.col(column), _dtype(df, column))
    base = df.select(F.col(category), value.alias("_v")).where(
        F.col(category).isNotNull() & F.col("_v").isNotNull()
    )
    return base.groupBy(category).agg(
        round_half_even(F.avg("_v"), 2).alias("mean"),
        round_half_even(F.median("_v"), 2).alias("median"),
        round_half_even(F.min("_v"), 2).alias("min"),
        round_half_even(F.max("_v"), 2).alias("max"),
        F.count("_v").alias("count"),
    )


def salary_min_stats(df: DataFrame) -> DataFrame:
    return stats_by_category(df, "salary_min")


def salary_max_stats(df: DataFrame) -> DataFrame:
    return stats_by_category(df, "salary_max")


def daily_rate_min_stats(df: DataFrame) -> DataFrame:
    return stats_by_category(df, "daily_rate_min")


def daily_rate_max_stats(df: DataFrame) -> DataFrame:
    return stats_by_category(df, "daily_rate_max")


def proportions_by_category(
    df: DataFrame, column: str, category: str = CATEGORY, value_name: str | None = None
) -> DataFrame:
    """Share of each value of ``column`` among a category's offers, in long form.

    Values are taken exactly as stored.  NULL categories and blank values are
    left out of both counts, so the denominator is the category's offers with
    a value.  Pairs that never occur have no row.  Shares are rounded to 4
    decimals, ties to even.  The per-category total is a window over the
    already aggregated counts, so it shuffles only one row per pair.
    """
    name = value_name or column
    schema = T.StructType(
        [
            T.StructField(category, T.StringType()),
            T.StructField(name, T.StringType()),
            T.StructField("proportion", T.DoubleType()),
        ]
    )
    if column not in df.columns or category not in df.columns:
        return _empty(df, schema)
    value = F.col(column).cast("string")
    counts = (
        df.select(F.col(category), value.alias(name))
        .where(F.col(category).isNotNull() & ~is_blank(F.col(name)))
        .groupBy(category, name)
        .count()
    )
    total = F.sum("count").over(Window.partitionBy(category))
    return counts.select(
        category, name, round_half_even(F.col("count") / total, 4).alias("proportion")
    )


def proportions_wide(
    df: DataFrame, column: str, category: str = CATEGORY, values: Sequence[str] | None = None
) -> DataFrame:
    """The cross-tabulation as one row per category and one column per value.

    Unseen combinations are 0.0 and value columns are sorted.  Pass ``values``
    to skip the discovery job.
    """
    long = proportions_by_category(df, column, category, value_name="_value")
    if values is None:
        values = sorted(r[0] for r in long.select("_value").distinct().limit(10001).collect())
        if len(values) > 10000:
            raise ValueError("too many distinct values for a wide table; use the long form")
    wide = long.groupBy(category).pivot("_value", list(values)).agg(F.first("proportion"))
    return wide.fillna(0.0, subset=list(values))


def remote_work_proportions(df: DataFrame) -> DataFrame:
    return proportions_by_category(df, "remote_work")


def experience_column(df: DataFrame) -> str:
    """Cleaned tables may name the level ``experience_required``; extracted ones ``experience``."""
    return "experience_required" if "experience_required" in df.columns else "experience"


def experience_proportions(df: DataFrame) -> DataFrame:
    col = experience_column(df)
    out = proportions_by_category(df, col, value_name="experience")
    return out


def _value_tokens(df: DataFrame, column: str, split_values: bool):
    """Array of the values a cell contributes: comma tokens, or the stripped cell."""
    dtype = _dtype(df, column)
    if split_values or isinstance(dtype, T.ArrayType):
        return tokens(F.col(column), dtype)
    s = strip_ws(F.col(column).cast("string"))
    return F.when(s != "", F.array(s)).otherwise(F.array().cast("array<string>"))


def frequency_by_category(
    df: DataFrame,
    column: str,
    split_values: bool = False,
    filter_values: Sequence[str] | None = None,
    value_name: str | None = None,
    category: str = CATEGORY,
    ordered: bool = True,
) -> DataFrame:
    """Mentions of each value per category, divided by all of the category's offers.

    With ``split_values`` a cell is split on commas into stripped, non-empty
    tokens and repeats count, so a proportion can exceed 1.  A non-empty
    ``filter_values`` keeps only those values (case-sensitive).  The
    denominator counts every offer of the category, with or without a value.
    Sorted by category, then frequency descending, then value, unless
    ``ordered`` is false (for callers that combine results further).
    """
    name = value_name or column
    schema = T.StructType(
        [
            T.StructField(category, T.StringType()),
            T.StructField(name, T.StringType()),
            T.StructField("frequency", T.LongType()),
            T.StructField("proportion", T.DoubleType()),
        ]
    )
    if column not in df.columns or category not in df.columns:
        return _empty(df, schema)
    offers = df.select(F.col(category), _value_tokens(df, column, split_values).alias("_tokens")).where(
        F.col(category).isNotNull()
    )
    mentions = offers.select(category, F.explode("_tokens").alias(name))
    if filter_values:
        mentions = mentions.where(F.col(name).isin(list(filter_values)))
    counts = mentions.groupBy(category, name).agg(F.count(F.lit(1)).alias("frequency"))
    totals = offers.groupBy(category).agg(F.count(F.lit(1)).alias("_offers"))
    out = counts.join(totals, category).select(
        category,
        name,
        "frequency",
        round_half_even(F.col("frequency") / F.col("_offers"), 4).alias("proportion"),
    )
    if ordered:
        out = out.orderBy(F.col(category).asc(), F.col("frequency").desc(), F.col(name).asc())
    return out


def skills_frequency(df: DataFrame, ordered: bool = True) -> DataFrame:
    """How often each skill token is mentioned per category, relative to its offers."""
    return frequency_by_category(df, "skills", split_values=True, value_name="skill", ordered=ordered)


def cloud_provider_frequency(df: DataFrame, category: str = CATEGORY, ordered: bool = True) -> DataFrame:
    """Mentions of AWS, Azure and GCP per category; a token names at most one provider."""
    schema = T.StructType(
        [
            T.StructField(category, T.StringType()),
            T.StructField("cloud_provider", T.StringType()),
            T.StructField("frequency", T.LongType()),
            T.StructField("proportion", T.DoubleType()),
        ]
    )
    if "skills" not in df.columns or category not in df.columns:
        return _empty(df, schema)
    offers = df.select(F.col(category), tokens(F.col("skills"), _dtype(df, "skills")).alias("_t")).where(
        F.col(category).isNotNull()
    )
    tokens_ = offers.select(category, F.explode("_t").alias("_token"))
    mentions = tokens_.select(category, cloud_provider(F.col("_token")).alias("cloud_provider")).where(
        F.col("cloud_provider").isNotNull()
    )
    counts = mentions.groupBy(category, "cloud_provider").agg(F.count(F.lit(1)).alias("frequency"))
    totals = offers.groupBy(category).agg(F.count(F.lit(1)).alias("_offers"))
    out = counts.join(totals, category).select(
        category,
        "cloud_provider",
        "frequency",
        round_half_even(F.col("frequency") / F.col("_offers"), 4).alias("proportion"),
    )
    if ordered:
        out = out.orderBy(F.col(category).asc(), F.col("frequency").desc(), F.col("cloud_provider").asc())
    return out
