"""Market-wide reports built from the per-category analyses.

These are the tables behind a job-market dashboard: top skills, cloud demand,
contract mix, a dataset summary, mean pay and the combined market report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.fields import cloud_provider
from offerlens.functions.numeric import numeric_value, round_half_even
from offerlens.functions.text import is_blank, tokens
from offerlens.operators import analysis as A
from offerlens.operators.cleaning import pay_ranges
from offerlens.schemas import DERIVED_COLUMNS, OFFER_FIELDS

CATEGORY = "job_category"


def _dtype(df: DataFrame, name: str):
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    return None


def _ranked(df: DataFrame, order, n: int) -> DataFrame:
    """First ``n`` rows in ``order`` with a 1-based rank.

    ``limit`` after ``orderBy`` plans as a top-k (``TakeOrderedAndProject``):
    each task keeps only its best ``n`` rows.  The rank window then runs over
    at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def skill_mentions(offers: DataFrame) -> DataFrame:
    """One row per skill token of each offer with a category (repeats kept)."""
    return offers.where(F.col(CATEGORY).isNotNull()).select(
        F.explode(tokens(F.col("skills"), _dtype(offers, "skills"))).alias("skill")
    )


def top_skills(offers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most mentioned skills over all categories, ties by skill name."""
    counts = skill_mentions(offers).groupBy("skill").agg(F.count(F.lit(1)).alias("frequency"))
    return _ranked(counts, [F.col("frequency").desc(), F.col("skill").asc()], n).select(
        "skill", "frequency", F.col("rank").cast("int")
    )


def cloud_demand(offers: DataFrame) -> DataFrame:
    """Mentions of each cloud provider over all categories, most demanded first."""
    providers = skill_mentions(offers).select(cloud_provider(F.col("skill")).alias("cloud_provider"))
    return (
        providers.where(F.col("cloud_provider").isNotNull())
        .groupBy("cloud_provider")
        .agg(F.count(F.lit(1)).alias("frequency"))
        .orderBy(F.col("frequency").desc(), F.col("cloud_provider").asc())
    )


def contract_distribution(offers: DataFrame) -> DataFrame:
    """Offers per contract type over the whole market, NULL categories included.

    A type repeated within one offer counts once for it.
    """
    toks = F.array_distinct(tokens(F.col("contract_types"), _dtype(offers, "contract_types")))
    return (
        offers.select(F.explode(toks).alias("contract_type"))
        .groupBy("contract_type")
        .agg(F.count(F.lit(1)).alias("offers"))
        .orderBy(F.col("offers").desc(), F.col("contract_type").asc())
    )


def dataset_summary(offers: DataFrame, key: str = "offer_seq") -> DataFrame:
    """Offers, cleaned-table width, distinct categories and distinct contract types.

    ``offers`` holds one row per distinct offer with a unique ``key``.  One
    pass: contract tokens are exploded with ``explode_outer`` so that offers
    without a token still count, and three distinct counts run together.
    The width is the 16 offer fields, 10 derived columns and one flag per type.
    """
    base_width = len(OFFER_FIELDS) + len(DERIVED_COLUMNS)
    exploded = offers.select(
        F.col(key),
        F.col(CATEGORY),
        F.explode_outer(tokens(F.col("contract_types"), _dtype(offers, "contract_types"))).alias("_ct"),
    )
    agg = exploded.agg(
        F.count_distinct(key).alias("offers"),
        F.count_distinct(CATEGORY).alias("categories"),
        F.count_distinct("_ct").cast("int").alias("contract_types"),
    )
    return agg.select(
        "offers",
        (F.lit(base_width) + F.col("contract_types")).cast("int").alias("columns"),
        "categories",
        "contract_types",
    )


def mean_pay_by_category(cleaned: DataFrame) -> DataFrame:
    """Mean lower salary bound and mean lower daily rate per category, long form.

    Categories and metrics without any value have no row.
    """
    if "salary_min" not in cleaned.columns and "daily_rate_min" not in cleaned.columns:
        cleaned = pay_ranges(cleaned)
    long = cleaned.where(F.col(CATEGORY).isNotNull()).select(
        CATEGORY,
        F.explode(
            F.array(
                F.struct(F.lit("salary_min").alias("metric"), F.col("salary_min").cast("double").alias("v")),
                F.struct(F.lit("daily_rate_min").alias("metric"), F.col("daily_rate_min").cast("double").alias("v")),
            )
        ).alias("_m"),
    )
    return (
        long.select(CATEGORY, "_m.metric", "_m.v")
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
        .groupBy(CATEGORY, "metric")
        .agg(round_half_even(F.avg("v"), 2).alias("mean"))
    )


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField(CATEGORY, T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def _stats_long(section: str, stats: DataFrame) -> DataFrame:
    metrics = ["mean", "median", "min", "max", "count"]
    return stats.select(
        F.lit(section).alias("section"),
        F.col(CATEGORY),
        F.lit(None).cast("string").alias("item"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("_m"),
    ).select("section", CATEGORY, "item", "_m.metric", "_m.value")


def _share_long(section: str, df: DataFrame, item_col: str) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.col(CATEGORY),
        F.col(item_col).alias("item"),
        F.lit("proportion").alias("metric"),
        F.col("proportion").cast("double").alias("value"),
    )


def _freq_long(section: str, df: DataFrame, item_col: str) -> DataFrame:
    base = df.select(CATEGORY, F.col(item_col).alias("item"), "frequency", "proportion")
    return base.select(
        F.lit(section).alias("section"),
        CATEGORY,
        "item",
        F.explode(
            F.array(
                F.struct(F.lit("frequency").alias("metric"), F.col("frequency").cast("double").alias("value")),
                F.struct(F.lit("proportion").alias("metric"), F.col("proportion").alias("value")),
            )
        ).alias("_m"),
    ).select("section", CATEGORY, "item", "_m.metric", "_m.value")


def market_report_sections(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The eight per-category analyses of one cleaned table, by section name."""
    return {
        "salary_min_stats": A.salary_min_stats(cleaned),
        "salary_max_stats": A.salary_max_stats(cleaned),
        "daily_rate_min_stats": A.daily_rate_min_stats(cleaned),
        "daily_rate_max_stats": A.daily_rate_max_stats(cleaned),
        "remote_work_proportions": A.remote_work_proportions(cleaned),
        "experience_proportions": A.experience_proportions(cleaned),
        "skills_frequency": A.skills_frequency(cleaned, ordered=False),
        "cloud_provider_frequency": A.cloud_provider_frequency(cleaned, ordered=False),
    }


STAT_SECTIONS = (
    ("salary_min_stats", "salary_min"),
    ("salary_max_stats", "salary_max"),
    ("daily_rate_min_stats", "daily_rate_min"),
    ("daily_rate_max_stats", "daily_rate_max"),
)


def market_report(cleaned: DataFrame) -> DataFrame:
    """All eight analyses as one long table ``(section, job_category, item, metric, value)``.

    The eight sections are computed in three grouped passes over the cleaned
    table instead of eight: the four pay statistics share one grouping by
    (category, section), the two share tables another, and skill and cloud
    mentions a third, each on an exploded (section, value) projection.  The
    values equal those of ``market_report_sections``.
    """
    base = cleaned.where(F.col(CATEGORY).isNotNull())

    # 1. Pay statistics: one value per (offer, pay section).
    stat_cols = [(sec, c) for sec, c in STAT_SECTIONS if c in cleaned.columns]
    parts = []
    if stat_cols:
        values = F.array(
            *[
                F.struct(F.lit(sec).alias("section"), numeric_value(F.col(c), _dtype(cleaned, c)).alias("v"))
                for sec, c in stat_cols
            ]
        )
        pay = base.select(CATEGORY, F.explode(values).alias("_x")).select(CATEGORY, "_x.section", "_x.v")
        stats = (
            pay.where(F.col("v").isNotNull())
            .groupBy(CATEGORY, "section")
            .agg(
                round_half_even(F.avg("v"), 2).alias("mean"),
                round_half_even(F.median("v"), 2).alias("median"),
                round_half_even(F.min("v"), 2).alias("min"),
                round_half_even(F.max("v"), 2).alias("max"),
                F.count("v").cast("double").alias("count"),
            )
        )
        metrics = ["mean", "median", "min", "max", "count"]
        parts.append(
            stats.select(
                "section",
                CATEGORY,
                F.lit(None).cast("string").alias("item"),
                F.explode(
                    F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])
                ).alias("_m"),
            ).select("section", CATEGORY, "item", "_m.metric", "_m.value")
        )

    # 2. Shares of remote-work modes and experience levels.
    share_cols = [
        (sec, c)
        for sec, c in (("remote_work_proportions", "remote_work"), ("experience_proportions", A.experience_column(cleaned)))
        if c in cleaned.columns
    ]
    if share_cols:
        values = F.array(
            *[F.struct(F.lit(sec).alias("section"), F.col(c).cast("string").alias("item")) for sec, c in share_cols]
        )
        shares = (
            base.select(CATEGORY, F.explode(values).alias("_x"))
            .select(CATEGORY, "_x.section", "_x.item")
            .where(~is_blank(F.col("item")))
            .groupBy(CATEGORY, "section", "item")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        total = F.sum("n").over(Window.partitionBy(CATEGORY, "section"))
        parts.append(
            shares.select(
                "section",
                CATEGORY,
                "item",
                F.lit("proportion").alias("metric"),
                round_half_even(F.col("n") / total, 4).alias("value"),
            )
        )

    # 3. Skill and cloud-provider mentions over all offers of the category.
    if "skills" in cleaned.columns:
        toks = base.select(CATEGORY, F.explode(tokens(F.col("skills"), _dtype(cleaned, "skills"))).alias("tok"))
        items = F.array(
            F.struct(F.lit("skills_frequency").alias("section"), F.col("tok").alias("item")),
            F.struct(F.lit("cloud_provider_frequency").alias("section"), cloud_provider(F.col("tok")).alias("item")),
        )
        mentions = (
            toks.select(CATEGORY, F.explode(items).alias("_x"))
            .select(CATEGORY, "_x.section", "_x.item")
            .where(F.col("item").isNotNull())
            .groupBy(CATEGORY, "section", "item")
            .agg(F.count(F.lit(1)).alias("frequency"))
        )
        offers = base.groupBy(CATEGORY).agg(F.count(F.lit(1)).alias("_offers"))
        freq = mentions.join(offers, CATEGORY).select(
            "section",
            CATEGORY,
            "item",
            F.explode(
                F.array(
                    F.struct(F.lit("frequency").alias("metric"), F.col("frequency").cast("double").alias("value")),
                    F.struct(
                        F.lit("proportion").alias("metric"),
                        round_half_even(F.col("frequency") / F.col("_offers"), 4).alias("value"),
                    ),
                )
            ).alias("_m"),
        ).select("section", CATEGORY, "item", "_m.metric", "_m.value")
        parts.append(freq)

    if not parts:
        return cleaned.sparkSession.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
