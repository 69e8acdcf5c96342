"""Extraction of offers and links from stored crawl pages.

A page is parsed once, in an Arrow-batched Python pass that returns its raw
fragments next to the passed-through page columns.  Everything after that,
including labelling sidebar rows, pivoting them into fields, splitting pay
and cleaning text, is native Spark expressions.  Filters on status and
projections run before the Python pass, because Catalyst cannot push them
through it.
"""

from __future__ import annotations

import functools
import json

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import offerlens.functions.html as _html_module
import offerlens.functions.page_fragments as PF
from offerlens.functions.fields import split_pay
from offerlens.functions.text import clean_list, normalize_text, strip_ws
from offerlens.functions.urls import VALID_URL
from offerlens.schemas import DEFAULT_PAGE_SIZE, OFFER_FIELDS, SIDEBAR_FIELDS, UNUSABLE_STATUSES

# Executors may not have this package installed: ship the per-page helpers
# with the task instead of importing them there.
cloudpickle.register_pickle_by_value(_html_module)
cloudpickle.register_pickle_by_value(PF)



def filter_valid_urls(pages: DataFrame, column: str = "url") -> DataFrame:
    """Rows whose URL is an absolute http or https URL with a host; NULL is dropped."""
    return pages.where(F.col(column).rlike(VALID_URL))


def usable(status: Column | str = "status", statuses=UNUSABLE_STATUSES) -> Column:
    """True unless the fetch was rate-limited or failed on the server side."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isNull() | ~s.isin(list(statuses))


def filter_usable_pages(pages: DataFrame, statuses=UNUSABLE_STATUSES) -> DataFrame:
    """Drop fetches whose status is in ``statuses``; NULL and other statuses stay."""
    return pages.where(usable("status", statuses))


def usable_with_html(pages: DataFrame) -> DataFrame:
    return pages.where(usable("status") & F.col("html").isNotNull())


# ---------------------------------------------------------------------------
# Parsing passes
# ---------------------------------------------------------------------------


def _pass_through(pages: DataFrame, keep) -> list[T.StructField]:
    by_name = {f.name: f for f in pages.schema.fields}
    return [by_name[c] for c in keep]


def parse_listings(pages: DataFrame, keep=("page_id", "crawl_id", "url", "status", "fetched_at")) -> DataFrame:
    """Search-result pages with their card links and declared result count.

    Adds ``has_count``, ``total_items_text``, ``page_size_text``, ``links``
    (one entry per card, NULL for a card without a link) and ``error``.
    """
    keep = [c for c in keep if c in pages.columns]
    cols = list(dict.fromkeys(keep + ["url", "html"]))
    schema = T.StructType(
        _pass_through(pages, keep)
        + [
            T.StructField("has_count", T.BooleanType()),
            T.StructField("total_items_text", T.StringType()),
            T.StructField("page_size_text", T.StringType()),
            T.StructField("links", T.ArrayType(T.StringType())),
            T.StructField("error", T.StringType()),
        ]
    )
    fn = functools.partial(PF.listing_batches, keep=keep)
    return pages.select(*cols).mapInArrow(fn, schema)


SIDEBAR_ROW_TYPE = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def parse_details(pages: DataFrame, keep=("page_id", "crawl_id", "url", "status", "fetched_at")) -> DataFrame:
    """Offer pages with their raw fragments and a nullable ``error``."""
    keep = [c for c in keep if c in pages.columns]
    cols = list(dict.fromkeys(keep + ["html"]))
    text, texts = T.StringType(), T.ArrayType(T.StringType())
    schema = T.StructType(
        _pass_through(pages, keep)
        + [
            T.StructField("title", text),
            T.StructField("company", text),
            T.StructField("contracts", texts),
            T.StructField("description", texts),
            T.StructField("company_description", texts),
            T.StructField("publication", text),
            T.StructField("skills", texts),
            T.StructField("sidebar", T.ArrayType(SIDEBAR_ROW_TYPE)),
            T.StructField("error", text),
        ]
    )
    fn = functools.partial(PF.detail_batches, keep=keep)
    return pages.select(*cols).mapInArrow(fn, schema)


def parse_layouts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``fetched_at``, and the ``layout`` of each page with its number of ``paths``."""
    fetched = pages.schema["fetched_at"].dataType.simpleString()
    schema = f"page_id long, fetched_at {fetched}, layout string, paths long"
    return pages.select("page_id", "fetched_at", "html").mapInArrow(PF.layout_batches, schema)


# ---------------------------------------------------------------------------
# Search-result pages
# ---------------------------------------------------------------------------


def offer_links(listings: DataFrame) -> DataFrame:
    """One row per page and linked card: ``page_id, card, job_url`` plus page columns.

    Cards without a link keep their number but give no row.
    """
    extra = [c for c in ("crawl_id", "url", "fetched_at") if c in listings.columns]
    out = listings.select("page_id", *extra, F.posexplode("links").alias("card", "job_url"))
    return out.where(F.col("job_url").isNotNull()).withColumn("card", F.col("card").cast("int"))


def whole_number(text: Column) -> Column:
    """An attribute read as a whole number (surrounding white space allowed), else NULL."""
    s = strip_ws(text)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def page_counts(listings: DataFrame, default_page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Adds ``total_items`` and ``total_pages = ceil(total_items / page size)``.

    The page size falls back to ``default_page_size`` when absent, not a
    number or not positive; a missing or non-positive total gives one page.
    """
    total = whole_number(F.col("total_items_text"))
    size = whole_number(F.col("page_size_text"))
    size = F.when(size > 0, size).otherwise(F.lit(default_page_size))
    pages = F.when(total > 0, F.ceil(total / size)).otherwise(F.lit(1)).cast("int")
    return listings.withColumns({"total_items": total, "total_pages": pages})


PAGE_PARAM = r"[?&]page=([0-9]+)"


def current_page(url: Column | str = "url") -> Column:
    """N of the first ``?page=N`` or ``&page=N``, else 1."""
    u = F.col(url) if isinstance(url, str) else url
    n = F.regexp_extract(u, PAGE_PARAM, 1)
    return F.when(n != "", n.try_cast("int")).otherwise(F.lit(1))


def next_page_url(url: Column | str, page: Column) -> Column:
    """URL of the following result page: bump the first ``page=N`` or append ``&page=2``."""
    u = F.col(url) if isinstance(url, str) else url
    bumped = F.regexp_replace(
        u, r"^(.*?[?&])page=[0-9]+", F.concat(F.lit("$1page="), (page + 1).cast("string"))
    )
    return F.when(u.rlike(PAGE_PARAM), bumped).otherwise(F.concat(u, F.lit("&page=2")))


def next_page_urls(listings: DataFrame) -> DataFrame:
    """Pages that are not the last of their search, with the URL of the next page."""
    counted = page_counts(listings).withColumn("current_page", current_page("url"))
    return counted.where(F.col("current_page") < F.col("total_pages")).select(
        "page_id",
        "current_page",
        "total_pages",
        next_page_url("url", F.col("current_page")).alias("next_url"),
    )


def search_url_of(url: Column | str) -> Column:
    """A result page's search URL: ``&page=N`` removed and percent-decoded, '+' kept."""
    u = F.col(url) if isinstance(url, str) else url
    without_page = F.regexp_replace(u, r"&page=[0-9]+", "")
    return percent_decoded(without_page)


#: The escapes of one character in UTF-8.
ESCAPED_CHARACTER = (
    "%[0-7]h|%(?:c[2-9a-f]|dh)T|%e0%[ab]hT|%e[1-9a-cef]TT|%ed%[89]hT|%f0%[9ab]hTT|%f[1-3]TTT|%f4%8hTT"
).replace("T", "%[89ab]h").replace("h", "[0-9a-f]")


def percent_decoded(url: Column | str) -> Column:
    """The URL with its valid escapes decoded; '+' and escapes that are no UTF-8, such as ``%E9`` alone, stay."""
    kept = F.regexp_replace(url, rf"(?i)\G((?:{ESCAPED_CHARACTER}|[^%])*+)%", "$1%25")
    return F.try_url_decode(F.regexp_replace(kept, r"\+", "%2B"))


# ---------------------------------------------------------------------------
# Sidebar labelling
# ---------------------------------------------------------------------------


class IconDictionary:
    """The icon prefix -> field dictionary as one constant array of rules.

    The table is read once.  Its rules, in order of priority, become a single
    array literal that each path is compared with, so there is no join and no
    shuffle, whatever the number of rules.
    """

    def __init__(self, icons: DataFrame):
        rows = icons.select("priority", "prefix", "field").collect()
        rules = sorted(((r["priority"], r["prefix"], r["field"]) for r in rows), key=lambda r: (r[0], r[1]))
        text = json.dumps([{"prefix": prefix, "field": field} for _, prefix, field in rules])
        self._rules = F.from_json(F.lit(text), "array<struct<prefix: string, field: string>>")
        self.fields = sorted({field for _, _, field in rules})

    def label(self, path: Column) -> Column:
        """Field of the lowest-priority prefix that starts ``path`` (case-sensitive)."""
        return F.get(F.filter(self._rules, lambda rule: path.startswith(rule["prefix"])), 0)["field"]


def labelled_rows(details: DataFrame, icons: IconDictionary, keep=()) -> DataFrame:
    """``page_id, pos, field, value``: sidebar rows with a path, a non-empty value and a field.

    ``keep`` names page columns to carry along (such as ``crawl_id``).
    """
    keep = list(keep)
    rows = details.select("page_id", *keep, F.explode("sidebar").alias("r")).select(
        "page_id",
        *keep,
        F.col("r.pos").alias("pos"),
        F.col("r.path").alias("path"),
        strip_ws("r.value").alias("value"),
    )
    rows = rows.where(F.col("path").isNotNull() & F.col("value").isNotNull() & (F.col("value") != ""))
    labelled = rows.withColumn("field", icons.label(F.col("path")))
    return labelled.where(F.col("field").isNotNull()).select("page_id", *keep, "pos", "field", "value")


def _labelled_array(sidebar: Column, icons: IconDictionary) -> Column:
    """The page's own rows with their field, kept in document order (no explode)."""
    rows = F.transform(
        sidebar,
        lambda r: F.struct(
            icons.label(r["path"]).alias("field"),
            strip_ws(r["value"]).alias("value"),
            r["path"].alias("path"),
        ),
    )
    return F.filter(
        rows,
        lambda r: r["path"].isNotNull() & r["value"].isNotNull() & (r["value"] != "") & r["field"].isNotNull(),
    )


def with_sidebar_fields(details: DataFrame, icons: IconDictionary) -> DataFrame:
    """Add ``fields``, a map from each sidebar field of the page to the value of its last labelled row.

    This works on each page's own row array, so the sidebar is never exploded
    and joined back, and each row is labelled once.
    """
    labelled = details.withColumn("_rows", _labelled_array(F.col("sidebar"), icons))
    names = F.array_distinct(F.transform("_rows", lambda r: r["field"]))
    last = F.transform(names, lambda name: F.element_at(F.filter("_rows", lambda r: r["field"] == name), -1)["value"])
    return labelled.withColumn("fields", F.map_from_arrays(names, last)).drop("_rows")


def pivot_sidebar(details: DataFrame, icons: IconDictionary, fields=SIDEBAR_FIELDS) -> DataFrame:
    """One row per page with at least one labelled row, one column per field."""
    labelled = with_sidebar_fields(details, icons).where(F.size("fields") > 0)
    return labelled.select("page_id", *[F.col("fields")[f].alias(f) for f in fields])


# ---------------------------------------------------------------------------
# Offers
# ---------------------------------------------------------------------------


def failure(details: DataFrame) -> Column:
    """Why a page gives no offer: its parsing failed, or the site answered with an error such as 404."""
    if "status" not in details.columns:
        return F.col("error")
    refused = F.when(F.col("status") >= 400, F.concat(F.lit("HTTP status "), F.col("status")))
    return F.coalesce("error", refused)


def offers_from_details(details: DataFrame, icons: IconDictionary, context: DataFrame | None = None) -> DataFrame:
    """The sixteen-field raw offer of every successfully parsed page.

    Scalar texts are stripped; sidebar texts other than pay also have U+00A0
    turned into spaces.  The wallet row is split into yearly and daily pay.
    Missing texts are ``""`` and missing lists ``[]``.  ``context`` (from
    ``attach_search_context``) supplies the search category; without it the
    category is NULL.
    """
    ok = with_sidebar_fields(details.where(failure(details).isNull()), icons)
    side = {f: F.col("fields")[f] for f in SIDEBAR_FIELDS}
    salary_text = side["salary"]
    salary, daily = split_pay(salary_text)
    empty = F.lit("")

    def text(c: Column) -> Column:
        return F.coalesce(strip_ws(c), empty)

    offers = ok.select(
        "page_id",
        *[c for c in ("crawl_id", "fetched_at") if c in ok.columns],
        text(F.col("title")).alias("job_title"),
        F.col("url").alias("job_url"),
        text(F.col("company")).alias("company_name"),
        clean_list("contracts").alias("contract_types"),
        F.coalesce(F.col("description"), F.array().cast("array<string>")).alias("description"),
        F.coalesce(F.col("company_description"), F.array().cast("array<string>")).alias("company_description"),
        text(F.col("publication")).alias("publication_date"),
        clean_list("skills").alias("skills"),
        normalize_text(side["start_date"]).alias("start_date"),
        normalize_text(side["duration"]).alias("duration"),
        F.when(salary_text.isNull(), empty).otherwise(F.coalesce(strip_ws(salary), empty)).alias("salary"),
        F.when(salary_text.isNull(), empty).otherwise(F.coalesce(strip_ws(daily), empty)).alias("daily_rate"),
        normalize_text(side["experience"]).alias("experience"),
        normalize_text(side["remote_work"]).alias("remote_work"),
        normalize_text(side["location"]).alias("location"),
    )
    if context is not None:
        offers = offers.join(
            context.select("job_url", "job_category"), "job_url", "left"
        )
    else:
        offers = offers.withColumn("job_category", F.lit(None).cast("string"))
    extra = [c for c in ("page_id", "crawl_id", "fetched_at") if c in offers.columns]
    return offers.select(*extra, *OFFER_FIELDS)


def rejects_from_details(details: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """Pages whose extraction failed: ``ad_title, job_url, job_category, error``."""
    bad = details.withColumn("error", failure(details)).where(F.col("error").isNotNull())
    out = bad.select("page_id", F.col("title").alias("ad_title"), F.col("url").alias("job_url"), "error")
    if context is not None:
        out = out.join(context.select("job_url", "job_category"), "job_url", "left")
    else:
        out = out.withColumn("job_category", F.lit(None).cast("string"))
    return out.select("page_id", "ad_title", "job_url", "job_category", "error")


def latest_usable_fetch(details_pages: DataFrame) -> DataFrame:
    """Per URL: fetch count, failed fetches, and the latest successful fetch.

    Successful means status 200 with HTML; the latest has the greatest
    ``fetched_at``, then the larger ``page_id``.  Rows sharing a ``page_id``
    are copies of one fetch.
    """
    fetches = details_pages.select("page_id", "url", "status", "fetched_at", F.col("html").isNotNull().alias("has_html"))
    fetches = fetches.dropDuplicates(["page_id"])
    ok = (F.col("status") == 200) & F.col("has_html")
    agg = fetches.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("long").alias("failed"),
        F.max(F.when(ok, F.struct("fetched_at", "page_id"))).alias("_best"),
    )
    return agg.select(
        "url",
        F.col("_best.page_id").alias("page_id"),
        F.col("_best.fetched_at").alias("fetched_at"),
        "fetches",
        "failed",
    )


# ---------------------------------------------------------------------------
# Search context
# ---------------------------------------------------------------------------

def distinct_searches(searches: DataFrame) -> DataFrame:
    """One row per search URL (a value listed twice gives the same search twice)."""
    best = searches.groupBy("url").agg(F.min(F.struct("job_category", "location_filter", "contract_filter")).alias("_s"))
    return best.select(F.col("url").alias("search_url"), "_s.job_category", "_s.location_filter", "_s.contract_filter")


def links_with_search(searches: DataFrame, links: DataFrame) -> DataFrame:
    """Links whose result page belongs to a configured search, with that search's values."""
    keyed = links.withColumn("search_url", search_url_of("url"))
    return keyed.join(distinct_searches(searches), "search_url")


def attach_search_context(searches: DataFrame, links: DataFrame, detail_urls: DataFrame) -> DataFrame:
    """Search of the result page that first linked to each fetched offer URL.

    ``links`` come from usable result pages (``offer_links``).  The first
    link is the one with the earliest page fetch, then the smallest page id,
    then the card position.  URLs no search links to get NULLs.
    """
    matched = links_with_search(searches, links)
    first = matched.groupBy("job_url").agg(
        F.min(
            F.struct("fetched_at", "page_id", "card", "job_category", "location_filter", "contract_filter")
        ).alias("_f")
    )
    urls = detail_urls.select(F.col("url").alias("job_url")).distinct()
    return urls.join(first, "job_url", "left").select(
        "job_url",
        F.col("_f.job_category").alias("job_category"),
        F.col("_f.location_filter").alias("location_filter"),
        F.col("_f.contract_filter").alias("contract_filter"),
        F.col("_f.page_id").alias("listing_page_id"),
    )
