"""Export jobs: offers to CSV and back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from offerlens.plans.offer_jobs import analyze_offers
from offerlens.schemas import OFFER_FIELDS
from offerlens.session import run_folder
from offerlens.sources.csv_io import read_offers_csv, write_offers_csv
from offerlens.sources.tables import raw_offers


def write_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the feed's offers as CSV (``offer_seq`` and the sixteen fields) and read them back.

    Reading back maps only empty fields to NULL, so every text, even one
    such as ``NA``, returns exactly as it was written.
    """
    path = os.path.join(run_folder(spark, "write_offers"), "offers_csv")
    write_offers_csv(raw_offers(spark, base_dir).select("offer_seq", *OFFER_FIELDS), path)
    return read_offers_csv(spark, path, separator=",", missing_markers=())


def analyze_offer_csv(spark: SparkSession, csv_path: str, separator: str | None = None) -> DataFrame:
    """Market report and dataset summary of an offer CSV export (file or folder)."""
    return analyze_offers(read_offers_csv(spark, csv_path, separator=separator))
