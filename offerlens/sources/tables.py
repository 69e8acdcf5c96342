"""Readers for the stored crawl tables.

Every table is a Parquet data set named ``<name>.parquet`` inside one base
folder.  Readers only declare the scan; Catalyst prunes columns and pushes
filters into it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TABLES = ("search_config", "icon_fields", "listing_pages", "detail_pages", "raw_offers")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def table_pattern(base_dir: str, name: str) -> str:
    """A pattern for just this table.  A stream takes it both for one file and for a folder of part files."""
    return table_path(base_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def stored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """A table that earlier batches were written to, or None before the first one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def raw_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_offers")


def listing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listing_pages")


def detail_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "detail_pages")


def search_config(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_config")


def icon_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "icon_fields")
