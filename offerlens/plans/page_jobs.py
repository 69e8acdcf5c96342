"""Jobs over the stored crawl: search grid, page extraction and crawl audits.

Each job takes a ``SparkSession`` and the folder holding the tables.  Pages
are filtered on status and HTML before the parsing pass, and a parsed table
that feeds more than one output is checkpointed once so that no page is
parsed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import crawl_audit as CA
from offerlens.operators import pages as P
from offerlens.session import run_folder, store_for_run, shared_root
from offerlens.sources import tables as TB
from offerlens.sources.search import search_grid as build_search_grid


def _usable_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.parse_listings(P.usable_with_html(TB.listing_pages(spark, base_dir)))


def _usable_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed usable offer pages with HTML.

    Stored copies of a fetch (same ``page_id``) are parsed as they come and
    dropped afterwards on narrow columns, so the raw HTML is never shuffled.
    """
    return P.parse_details(P.usable_with_html(TB.detail_pages(spark, base_dir)))


def _one_per_page(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["page_id"])


def _pages_of_both_kinds(spark: SparkSession, base_dir: str, columns) -> DataFrame:
    listing = TB.listing_pages(spark, base_dir).select(F.lit("listing").alias("source"), *columns)
    detail = TB.detail_pages(spark, base_dir).select(F.lit("detail").alias("source"), *columns)
    return listing.unionByName(detail)


def search_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_search_grid(TB.search_config(spark, base_dir))


def filter_valid_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.filter_valid_urls(_pages_of_both_kinds(spark, base_dir, ["page_id", "url"]))


def filter_usable_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["page_id", "url", "status", "fetched_at"]
    return P.filter_usable_pages(_pages_of_both_kinds(spark, base_dir, cols))


def extract_offer_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.offer_links(_usable_listings(spark, base_dir)).select("page_id", "card", "job_url")


def listing_page_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    counted = P.page_counts(_usable_listings(spark, base_dir))
    return counted.select("page_id", "total_items", "total_pages")


def next_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.next_page_urls(_usable_listings(spark, base_dir))


def attach_search_context(spark: SparkSession, base_dir: str) -> DataFrame:
    searches = build_search_grid(TB.search_config(spark, base_dir))
    links = P.offer_links(_usable_listings(spark, base_dir))
    details = TB.detail_pages(spark, base_dir).where(P.usable("status"))
    return P.attach_search_context(searches, links, details)


def label_sidebar_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    icons = P.IconDictionary(TB.icon_fields(spark, base_dir))
    details = _one_per_page(_usable_details(spark, base_dir).select("page_id", "sidebar"))
    return P.labelled_rows(details, icons)


def pivot_sidebar(spark: SparkSession, base_dir: str) -> DataFrame:
    icons = P.IconDictionary(TB.icon_fields(spark, base_dir))
    details = _one_per_page(_usable_details(spark, base_dir).select("page_id", "sidebar"))
    return P.pivot_sidebar(details, icons)


def extract_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sixteen-field offer of every usable stored offer page (no search context)."""
    icons = P.IconDictionary(TB.icon_fields(spark, base_dir))
    return _one_per_page(P.offers_from_details(_usable_details(spark, base_dir), icons))


def extraction_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable offer fetches whose extraction failed, including fetches stored without HTML."""
    pages = TB.detail_pages(spark, base_dir).where(P.usable("status"))
    return _one_per_page(P.rejects_from_details(P.parse_details(pages), attach_search_context(spark, base_dir)))


def crawl_pages_to_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored pages -> raw offer table with search categories, plus a table of failed pages.

    Every usable offer fetch is parsed where it is stored (no shuffle of
    HTML) and written once; the offer of each URL is taken from its latest
    successful fetch, and its search category from the result page that
    first linked to it.  Offers and rejects are written next to the parsed
    pages.
    """
    root = run_folder(spark, "crawl_pages_to_offers")
    icons = P.IconDictionary(TB.icon_fields(spark, base_dir))
    detail_pages = TB.detail_pages(spark, base_dir)
    searches = build_search_grid(TB.search_config(spark, base_dir))
    links = P.offer_links(_usable_listings(spark, base_dir))
    context = store_for_run(P.attach_search_context(searches, links, detail_pages.where(P.usable("status"))), "search-context")

    parsed_path = os.path.join(root, "parsed_pages")
    P.parse_details(detail_pages.where(P.usable("status"))).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)

    latest = P.latest_usable_fetch(detail_pages).where(F.col("page_id").isNotNull()).select("page_id")
    offers = _one_per_page(P.offers_from_details(parsed, icons).join(latest, "page_id", "left_semi"))
    offers = offers.drop("job_category").join(context.select("job_url", "job_category"), "job_url", "left")
    offers.select(*P.offers_from_details(parsed, icons).columns).write.parquet(os.path.join(root, "offers"))
    _one_per_page(P.rejects_from_details(parsed, context)).write.parquet(os.path.join(root, "rejects"))
    return spark.read.parquet(os.path.join(root, "offers"))


def fetch_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return CA.fetch_status_summary(TB.listing_pages(spark, base_dir), TB.detail_pages(spark, base_dir))


def latest_usable_detail_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.latest_usable_fetch(TB.detail_pages(spark, base_dir))


def missing_detail_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    links = P.offer_links(_usable_listings(spark, base_dir))
    return CA.missing_detail_pages(links, TB.detail_pages(spark, base_dir))


def orphan_detail_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    links = P.offer_links(_usable_listings(spark, base_dir))
    return CA.orphan_detail_pages(links, TB.detail_pages(spark, base_dir))


def listing_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coverage per crawl and search; the parsed result pages are checkpointed and read twice."""
    shared_root(spark)
    return CA.listing_coverage(_usable_listings(spark, base_dir).checkpoint())


def reachable_listing_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    shared_root(spark)
    searches = build_search_grid(TB.search_config(spark, base_dir))
    listings = _usable_listings(spark, base_dir).checkpoint()
    return CA.reachable_listing_pages(searches, listings)


def sidebar_field_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    icons = P.IconDictionary(TB.icon_fields(spark, base_dir))
    return CA.sidebar_field_coverage(_usable_details(spark, base_dir), icons)



def plan_next_crawl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every URL the crawler still has to fetch, from all stored crawl runs."""
    searches = build_search_grid(TB.search_config(spark, base_dir))
    return CA.plan_next_crawl(searches, TB.listing_pages(spark, base_dir), TB.detail_pages(spark, base_dir))


def offer_rank_at_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The card position of each fetched offer in the latest earlier result page."""
    links = store_for_run(P.offer_links(_usable_listings(spark, base_dir)), "offer-links")
    return CA.offer_rank_at_fetch(links, TB.detail_pages(spark, base_dir))


def page_layout_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable stored offer pages grouped by their layout."""
    return CA.page_layout_groups(P.parse_layouts(P.usable_with_html(TB.detail_pages(spark, base_dir))))
