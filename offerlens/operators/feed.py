"""Analytics over the exported offer feed: lifetimes, reposts, trends and mixes.

The feed holds one line per export, keyed by ``offer_seq``; lines delivered
twice share it.  An offer is identified by ``job_url``.  Every operator here
is a grouping with a map-side partial aggregate, or a window over an already
reduced table, so a hot recruiter or category is combined before it is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.fields import pay_bounds
from offerlens.functions.keys import content_key
from offerlens.functions.numeric import epoch_micros, round_half_even
from offerlens.functions.text import blank_to_null, clean_list, collapse_key, fold_key, normalize_text, tokens
from offerlens.session import store_for_run
from offerlens.schemas import FEED_COLUMNS, OFFER_FIELDS

CATEGORY = "job_category"


def _dtype(df: DataFrame, name: str):
    for f in df.schema.fields:
        if f.name == name:
            return f.dataType
    return None


def week_start(ts: Column | str) -> Column:
    """Monday of the timestamp's calendar date."""
    return F.to_date(F.date_trunc("week", F.col(ts) if isinstance(ts, str) else ts))


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month."""
    return F.trunc(F.to_date(F.col(ts) if isinstance(ts, str) else ts), "month")


def unique_lines(raw: DataFrame, *columns: str) -> DataFrame:
    """One row per ``offer_seq`` (re-delivered lines are identical copies)."""
    cols = ["offer_seq"] + [c for c in columns if c != "offer_seq"]
    return raw.select(*cols).distinct()


def latest_per_url(raw: DataFrame, columns=None, partition: list[str] | None = None) -> DataFrame:
    """The line with the latest ``crawled_at`` per ``job_url`` (ties: larger ``offer_seq``).

    A ``max`` over a struct led by the ordering keys is a plain aggregate, so
    Spark combines map-side and never sorts a whole URL's history.
    ``partition`` adds grouping keys, such as a month.
    """
    keep = [c for c in (columns or raw.columns) if c not in ("job_url", "crawled_at", "offer_seq")]
    keep = [c for c in keep if c not in (partition or [])]
    keys = (partition or []) + ["job_url"]
    best = F.max(F.struct("crawled_at", "offer_seq", *keep)).alias("_best")
    out = raw.groupBy(*keys).agg(best)
    return out.select(
        *keys,
        F.col("_best.offer_seq").alias("offer_seq"),
        F.col("_best.crawled_at").alias("crawled_at"),
        *[F.col(f"_best.{c}").alias(c) for c in keep],
    )


def current_offers(raw: DataFrame) -> DataFrame:
    """Current version of every offer URL, all feed columns copied from its latest line."""
    return latest_per_url(raw).select("job_url", "offer_seq", "crawled_at", *[c for c in OFFER_FIELDS if c != "job_url"])


def weekly_new_offers(raw: DataFrame) -> DataFrame:
    """URLs first seen per week and category (the category of the first line, NULL kept)."""
    first = raw.groupBy("job_url").agg(F.min(F.struct("crawled_at", "offer_seq", CATEGORY)).alias("_f"))
    return (
        first.select(week_start("_f.crawled_at").alias("week_start"), F.col(f"_f.{CATEGORY}").alias(CATEGORY))
        .groupBy("week_start", CATEGORY)
        .agg(F.count(F.lit(1)).alias("new_offers"))
    )


def offer_lifetime(raw: DataFrame) -> DataFrame:
    """First and last sighting, distinct lines and categories, and whole days listed per URL."""
    out = raw.groupBy("job_url").agg(
        F.min("crawled_at").alias("first_seen"),
        F.max("crawled_at").alias("last_seen"),
        F.count_distinct("offer_seq").alias("lines"),
        F.count_distinct(CATEGORY).alias("categories"),
    )
    micros = epoch_micros("last_seen") - epoch_micros("first_seen")
    return out.withColumn("days_listed", F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def url_categories(raw: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL categories per URL (bounded by the number of categories)."""
    return raw.groupBy("job_url").agg(F.array_sort(F.collect_set(CATEGORY)).alias("categories"))


def multi_category_offers(raw: DataFrame) -> DataFrame:
    """URLs found under two or more categories, with those categories."""
    cats = url_categories(raw).withColumn("n_categories", F.size("categories"))
    return cats.where(F.col("n_categories") >= 2)


def _pairs(arr: Column, left: str, right: str) -> Column:
    """All (a, b) with a before b in a sorted array, as an array of structs."""
    n = F.size(arr)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: F.transform(
                F.slice(arr, i + 1, F.greatest(n - i, F.lit(0))),
                lambda b: F.struct(F.element_at(arr, i).alias(left), b.alias(right)),
            ),
        )
    )


def category_overlap(raw: DataFrame) -> DataFrame:
    """URLs shared by each pair of categories; a URL with k categories adds to k(k-1)/2 pairs."""
    cats = url_categories(raw).where(F.size("categories") >= 2)
    pairs = cats.select(F.explode(_pairs(F.col("categories"), "category_a", "category_b")).alias("p"))
    return pairs.groupBy("p.category_a", "p.category_b").agg(F.count(F.lit(1)).alias("shared_urls"))


def company_keys(raw: DataFrame) -> DataFrame:
    return raw.select(fold_key("company_name").alias("company_key"), "job_url").where(
        F.col("company_key").isNotNull()
    )


def top_recruiters(raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` companies with most distinct URLs, their share of all URLs, and rank.

    Counting distinct URLs per company first groups by (company, URL), so a
    recruiter holding a large share of the lines is spread over many tasks.
    """
    total = raw.agg(F.count_distinct("job_url")).first()[0] or 0
    counts = company_keys(raw).groupBy("company_key").agg(F.count_distinct("job_url").alias("offers"))
    order = [F.col("offers").desc(), F.col("company_key").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        "company_key",
        "offers",
        (F.col("offers") / F.lit(float(total) if total else None)).alias("share"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def repost_detection(raw: DataFrame) -> DataFrame:
    """(company, title) keys that appear under two or more distinct offer URLs."""
    keyed = raw.select(
        collapse_key("company_name").alias("company_key"),
        collapse_key("job_title").alias("title_key"),
        "job_url",
        "crawled_at",
    ).where(F.col("company_key").isNotNull() & F.col("title_key").isNotNull())
    out = keyed.groupBy("company_key", "title_key").agg(
        F.count_distinct("job_url").alias("urls"),
        F.min("crawled_at").alias("first_seen"),
        F.max("crawled_at").alias("last_seen"),
    )
    return out.where(F.col("urls") >= 2)


def skill_cooccurrence(raw: DataFrame) -> DataFrame:
    """Current offers holding each unordered pair of distinct skills.

    Pairs are formed inside one offer, so their number is bounded by the
    skills of an offer, never by the size of a group.
    """
    cur = latest_per_url(raw, ["skills"])
    skills = F.array_sort(F.array_distinct(clean_list("skills")))
    pairs = cur.select(F.explode(_pairs(skills, "skill_a", "skill_b")).alias("p"))
    return pairs.groupBy("p.skill_a", "p.skill_b").agg(F.count(F.lit(1)).alias("offers"))


def skill_demand_weekly(raw: DataFrame) -> DataFrame:
    """Distinct URLs mentioning each skill per week (a URL counts once per week and skill)."""
    mentions = raw.select(
        week_start("crawled_at").alias("week_start"),
        "job_url",
        F.explode(F.array_distinct(clean_list("skills"))).alias("skill"),
    )
    return (
        mentions.distinct()
        .groupBy("week_start", "skill")
        .agg(F.count(F.lit(1)).alias("urls"))
    )


def remote_share_monthly(raw: DataFrame) -> DataFrame:
    """Share of each remote-work mode (stripped, lower-cased) among a month's lines."""
    lines = unique_lines(raw, "crawled_at", "remote_work").select(
        month_start("crawled_at").alias("month"), fold_key("remote_work").alias("mode")
    )
    counts = lines.where(F.col("mode").isNotNull()).groupBy("month", "mode").agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy("month"))
    return counts.select("month", "mode", "lines", (F.col("lines") / total).alias("share"))


def contract_mix_by_category(offers: DataFrame) -> DataFrame:
    """Offers per contract type within each category, and their share of the category's offers."""
    toks = F.array_distinct(tokens(F.col("contract_types"), _dtype(offers, "contract_types")))
    base = offers.where(F.col(CATEGORY).isNotNull()).select(CATEGORY, toks.alias("_t"))
    counts = base.select(CATEGORY, F.explode("_t").alias("contract_type")).groupBy(CATEGORY, "contract_type").agg(
        F.count(F.lit(1)).alias("offers")
    )
    totals = base.groupBy(CATEGORY).agg(F.count(F.lit(1)).alias("_all"))
    return counts.join(totals, CATEGORY).select(
        CATEGORY, "contract_type", "offers", (F.col("offers") / F.col("_all")).alias("share")
    )


def daily_rate_by_experience(offers: DataFrame) -> DataFrame:
    """Median and count of the lower daily rate per experience level (stripped, case kept)."""
    low, _ = pay_bounds(F.col("daily_rate"))
    base = offers.select(blank_to_null("experience").alias("experience"), low.alias("_v")).where(
        F.col("experience").isNotNull() & F.col("_v").isNotNull()
    )
    return base.groupBy("experience").agg(
        F.count(F.lit(1)).alias("offers"), round_half_even(F.median("_v"), 2).alias("median")
    )


def monthly_salary_median_by_category(raw: DataFrame) -> DataFrame:
    """Monthly median lower salary per category, each URL counted once per month (latest line)."""
    monthly = raw.withColumn("month", month_start("crawled_at"))
    latest = latest_per_url(monthly, [CATEGORY, "salary"], partition=["month"])
    low, _ = pay_bounds(F.col("salary"))
    base = latest.select("month", CATEGORY, low.alias("_v")).where(
        F.col(CATEGORY).isNotNull() & F.col("_v").isNotNull()
    )
    return base.groupBy("month", CATEGORY).agg(
        F.count(F.lit(1)).alias("offers"), round_half_even(F.median("_v"), 2).alias("median")
    )


def offers_by_location(raw: DataFrame) -> DataFrame:
    """Current offers per stated location, most offers first."""
    cur = latest_per_url(raw, ["location"])
    loc = normalize_text("location")
    return (
        cur.select(loc.alias("location"))
        .where(F.col("location") != "")
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("offers"))
        .orderBy(F.col("offers").desc(), F.col("location").asc())
    )


def offers_by_company_size(offers: DataFrame) -> DataFrame:
    """Offers per company size band read from the profile parts; NULL is its own band."""
    t = tokens(F.col("company_description"), _dtype(offers, "company_description"))
    n = F.size(t)
    size = F.when(n == 4, F.get(t, 2)).when(n == 3, F.get(t, 1)).when(n == 2, F.get(t, 0))
    return offers.select(size.alias("company_size")).groupBy("company_size").agg(F.count(F.lit(1)).alias("offers"))


def late_lines(raw: DataFrame) -> DataFrame:
    """Lines written earlier than some line before them in export order, and by how much.

    ``high`` is the running maximum of ``crawled_at`` over all smaller
    ``offer_seq``.  A global running window would put the whole feed in one
    task, so Spark first deals the lines into ranges of ``offer_seq`` with
    about equally many lines.  The running maximum is a window inside each
    range, plus the maximum of all earlier ranges, taken from a small table of
    one row per range.
    """
    ranges = unique_lines(raw, "crawled_at").repartitionByRange("offer_seq").withColumn("_range", F.spark_partition_id())
    ranges = store_for_run(ranges, "late-lines")
    highest = ranges.groupBy("_range").agg(F.max("crawled_at").alias("_high"))
    before = F.max("_high").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    earlier = highest.select("_range", before.alias("_prior"))
    inside = F.max("crawled_at").over(
        Window.partitionBy("_range").orderBy("offer_seq").rowsBetween(Window.unboundedPreceding, -1)
    )
    high = F.greatest("_inside", "_prior")
    micros = epoch_micros(high) - epoch_micros("crawled_at")
    out = ranges.withColumn("_inside", inside).join(earlier, "_range")
    return out.select("offer_seq", "crawled_at", (micros / F.lit(1e6)).alias("lateness_seconds")).where("lateness_seconds > 0")


def data_quality_profile(raw: DataFrame) -> DataFrame:
    """Rows, NULLs, blanks and exact distinct values for every column of the feed.

    Each row becomes one (column, value) pair per column; pairs are first
    reduced to distinct values with their counts (map-side combined), then
    summed per column.  Values are compared by their SHA-256, so the shuffle never carries whole descriptions.
    """
    def compact(text: Column) -> Column:
        return F.sha2(text, 256)

    items = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.ArrayType):
            key = compact(F.to_json(c))
            blank = F.size(c) == 0
        elif isinstance(f.dataType, T.StringType):
            key = compact(c)
            blank = c.rlike(r"^[\t-\r\x1c-\x1f\x85\p{Z}]*$")
        else:
            key = c.cast("string")
            blank = F.lit(False)
        items.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                key.alias("value"),
                F.coalesce(blank & c.isNotNull(), F.lit(False)).alias("blank"),
            )
        )
    pairs = raw.select(F.explode(F.array(*items)).alias("i")).select("i.*")
    per_value = pairs.groupBy("column_name", "value", "blank").agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )
    return out.select(
        "column_name",
        F.col("rows").cast("long"),
        F.col("nulls").cast("long"),
        F.col("blanks").cast("long"),
        F.col("distinct_values").cast("long"),
    )


def offer_version_history(raw: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Versions of each offer URL: a new one whenever any offer field changes.

    Lines of a URL are ordered by (crawled_at, offer_seq); a line starts a
    version when one of the other fifteen offer fields differs (NULL-safe)
    from the previous line.  A URL whose content returns to an earlier state
    gets a new version.

    No step puts a whole URL's history in one task: lines are windowed per
    (URL, time bucket of ``bucket_seconds``), and the links between buckets
    (the previous bucket's last line, the versions started before a bucket)
    come from a small table with one row per URL and bucket.  The end of a
    version is the start of version + 1, found with an equi-join.
    """
    fields = [c for c in OFFER_FIELDS if c != "job_url"]
    # Copies of a line share offer_seq and content, so the narrow projection
    # is deduplicated: the shuffle never carries the offer texts.
    lines = raw.select(
        "job_url",
        "offer_seq",
        "crawled_at",
        content_key(raw, fields).alias("_h"),
        F.floor(epoch_micros("crawled_at") / F.lit(bucket_seconds * 1_000_000)).alias("_b"),
    ).dropDuplicates(["offer_seq"])
    in_bucket = Window.partitionBy("job_url", "_b").orderBy("crawled_at", "offer_seq")
    lines = lines.withColumns(
        {"_prev": F.lag("_h").over(in_bucket), "_rn": F.row_number().over(in_bucket)}
    )
    buckets = lines.groupBy("job_url", "_b").agg(F.max(F.struct("crawled_at", "offer_seq", "_h")).alias("_last"))
    across = Window.partitionBy("job_url").orderBy("_b")
    buckets = buckets.select("job_url", "_b", F.lag("_last._h").over(across).alias("_prev_bucket"))
    marked = lines.join(buckets, ["job_url", "_b"]).withColumn(
        "_new",
        F.coalesce(
            (F.when(F.col("_rn") == 1, F.col("_prev_bucket")).otherwise(F.col("_prev")) != F.col("_h")),
            F.lit(True),
        ).cast("int"),
    )
    new_in_bucket = marked.groupBy("job_url", "_b").agg(F.sum("_new").alias("_n"))
    before = new_in_bucket.select(
        "job_url",
        "_b",
        F.coalesce(
            F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = marked.join(before, ["job_url", "_b"]).withColumn(
        "version",
        (F.col("_offset") + F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))).cast("int"),
    )
    versions = numbered.groupBy("job_url", "version").agg(
        F.min(F.struct("crawled_at", "offer_seq")).alias("_start"),
        F.count(F.lit(1)).alias("lines"),
    )
    nxt = versions.select(
        "job_url", (F.col("version") - 1).alias("version"), F.col("_start.crawled_at").alias("valid_to")
    )
    return versions.join(nxt, ["job_url", "version"], "left").select(
        "job_url",
        "version",
        F.col("_start.offer_seq").alias("first_offer_seq"),
        F.col("_start.crawled_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "lines",
    )


def salary_by_skill(offers: DataFrame) -> DataFrame:
    """Per skill: distinct offers mentioning it, those with a lower salary, and its median.

    ``offers`` holds one row per distinct offer.  A skill repeated in one
    offer counts once for it.
    """
    low, _ = pay_bounds(F.col("salary"))
    skills = F.array_distinct(tokens(F.col("skills"), _dtype(offers, "skills")))
    mentions = offers.select(F.explode(skills).alias("skill"), low.alias("_v"))
    return mentions.groupBy("skill").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count("_v").alias("salaried_offers"),
        round_half_even(F.median("_v"), 2).alias("median_salary_min"),
    )


def pay_by_remote_mode(offers: DataFrame) -> DataFrame:
    """Per remote-work mode (stripped, lower-cased): offers and median lower salary and daily rate."""
    salary, _ = pay_bounds(F.col("salary"))
    daily, _ = pay_bounds(F.col("daily_rate"))
    base = offers.select(fold_key("remote_work").alias("mode"), salary.alias("_s"), daily.alias("_d")).where(
        F.col("mode").isNotNull()
    )
    return base.groupBy("mode").agg(
        F.count(F.lit(1)).alias("offers"),
        round_half_even(F.median("_s"), 2).alias("median_salary_min"),
        round_half_even(F.median("_d"), 2).alias("median_daily_rate_min"),
    )


def pay_by_contract_type(offers: DataFrame) -> DataFrame:
    """Per contract type: distinct offers with it and their median lower salary and daily rate.

    A type repeated within one offer counts once for it.
    """
    salary, _ = pay_bounds(F.col("salary"))
    daily, _ = pay_bounds(F.col("daily_rate"))
    types = F.array_distinct(tokens(F.col("contract_types"), _dtype(offers, "contract_types")))
    rows = offers.select(F.explode(types).alias("contract_type"), salary.alias("_s"), daily.alias("_d"))
    return rows.groupBy("contract_type").agg(
        F.count(F.lit(1)).alias("offers"),
        round_half_even(F.median("_s"), 2).alias("median_salary_min"),
        round_half_even(F.median("_d"), 2).alias("median_daily_rate_min"),
    )
