"""Column names and schemas of the offer data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen fields of an extracted offer, in export order.
OFFER_FIELDS = (
    "job_title",
    "job_url",
    "job_category",
    "company_name",
    "contract_types",
    "description",
    "company_description",
    "publication_date",
    "skills",
    "start_date",
    "duration",
    "salary",
    "daily_rate",
    "experience",
    "remote_work",
    "location",
)

LIST_FIELDS = ("contract_types", "description", "company_description", "skills")

# Scalar text fields cleaned by ``normalize_text`` during extraction.
SCALAR_TEXT_FIELDS = ("job_title", "company_name", "experience", "remote_work", "location")

# Sidebar fields, in the order of the extracted offer.
SIDEBAR_FIELDS = ("start_date", "duration", "salary", "experience", "remote_work", "location")

# The feed adds an export position and a write time to the offer fields.
FEED_COLUMNS = ("offer_seq", "crawled_at") + OFFER_FIELDS

_STR = T.StringType()
_LIST = T.ArrayType(T.StringType())

OFFER_SCHEMA = T.StructType(
    [T.StructField(name, _LIST if name in LIST_FIELDS else _STR, True) for name in OFFER_FIELDS]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("offer_seq", T.LongType(), False),
        T.StructField("crawled_at", T.TimestampNTZType(), False),
    ]
    + list(OFFER_SCHEMA.fields)
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), False),
        T.StructField("crawl_id", T.LongType(), False),
        T.StructField("url", T.StringType(), False),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), False),
        T.StructField("html", T.StringType(), True),
    ]
)

# HTTP statuses of fetches that were rate-limited or failed on the server.
UNUSABLE_STATUSES = (429, 500, 502, 503, 504)

# Offers listed on one search-result page when the page does not say.
DEFAULT_PAGE_SIZE = 16

# Columns the cleaning steps add: pay bounds, dates, duration and company profile.
DERIVED_COLUMNS = (
    "salary_min",
    "salary_max",
    "daily_rate_min",
    "daily_rate_max",
    "update_date",
    "start_date_asap",
    "duration_days",
    "company_location",
    "company_size",
    "company_type",
)
