"""A stored table of current offers that takes new batches of feed lines.

A merge appends only lines that are later than what the table holds for their
URL, and readers take the latest line of each URL.  Batches can so come in any
order or twice, and no merge rewrites earlier files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators.feed import current_offers
from offerlens.schemas import FEED_SCHEMA
from offerlens.sources.tables import stored_table


def merge_batch(table_dir: str, batch: DataFrame) -> None:
    """Add the lines of ``batch`` that are the latest of their URL to the table."""
    lines = current_offers(batch)
    stored = stored_table(batch.sparkSession, table_dir, FEED_SCHEMA)
    if stored is not None:
        newest = stored.groupBy("job_url").agg(F.max(F.struct("crawled_at", "offer_seq")).alias("newest"))
        later = F.col("newest").isNull() | (F.struct("crawled_at", "offer_seq") > F.col("newest"))
        lines = lines.join(newest, "job_url", "left").where(later).drop("newest")
    lines.write.mode("append").parquet(table_dir)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per offer URL: its latest line."""
    return current_offers(spark.read.schema(FEED_SCHEMA).parquet(table_dir))
