"""Jobs that look at the job market as a whole, over the whole offer feed.

Each job takes a ``SparkSession`` and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import market, pay_effects, rewording, search_index
from offerlens.operators.feed import latest_per_url
from offerlens.sources.tables import raw_offers, search_config


def market_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers and median pay by category, location and experience, with every subtotal."""
    return market.market_cube(raw_offers(spark, base_dir))


def missions_running_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missions under way per day and category."""
    return market.missions_running_per_day(raw_offers(spark, base_dir))


def skill_trend_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The week in which demand for each skill shifted most."""
    return market.skill_trend_breaks(raw_offers(spark, base_dir))


def frequent_skill_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skill profiles of three or more skills that at least one offer in a hundred asks for."""
    return market.frequent_skill_sets(raw_offers(spark, base_dir), share=0.01, smallest=3)


def skill_pay_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each skill adds to yearly pay, other skills, category and experience being equal."""
    current = latest_per_url(raw_offers(spark, base_dir), ["skills", "job_category", "experience", "salary"])
    return pay_effects.skill_pay_effects(current)


def same_offer_reworded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of offers whose title or company differ by a typo or punctuation."""
    return rewording.same_offer_reworded(raw_offers(spark, base_dir))


def search_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first result page for each configured job term."""
    terms = search_config(spark, base_dir).where("kind = 'job'").select(F.col("value").alias("term")).distinct()
    return search_index.search_offers(terms, raw_offers(spark, base_dir), results=16)
