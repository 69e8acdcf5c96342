"""Views of the whole job market: pay with all subtotals, running missions, skill profiles and shifts in demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions import fields as FX
from offerlens.functions.numeric import round_half_even
from offerlens.functions.text import clean_list, normalize_text
from offerlens.operators.feed import CATEGORY, latest_per_url, skill_demand_weekly, week_start
from offerlens.session import store_for_run

LAST_DAY = dt.date(9999, 12, 31)

#: Skills that one whole number holds as bits, so that it never turns negative.
WORD_BITS = 62


def market_cube(raw: DataFrame) -> DataFrame:
    """Offers and median pay by category, location and experience, with every subtotal and the grand total.

    Counts current offers.  A dimension that an offer does not state is ``''``; one that a total does not
    select is NULL.  All eight selections come from one grouping.
    """
    current = latest_per_url(raw, [CATEGORY, "location", "experience", "salary", "daily_rate"])
    offers = current.select(
        F.coalesce(CATEGORY, F.lit("")).alias(CATEGORY),
        normalize_text("location").alias("location"),
        normalize_text("experience").alias("experience"),
        FX.pay_bounds("salary")[0].alias("salary_min"),
        FX.pay_bounds("daily_rate")[0].alias("daily_rate_min"),
    )
    return offers.cube(CATEGORY, "location", "experience").agg(
        F.count("*").alias("offers"),
        *[round_half_even(F.median(pay), 2).alias(f"{pay}_median") for pay in ("salary_min", "daily_rate_min")],
    )


def missions_running_per_day(raw: DataFrame) -> DataFrame:
    """Missions under way on each day per category, for current offers with a start date and a duration.

    A mission adds one on its first day and takes one off after its last.  These changes are summed per
    category and day first, so the running total goes over days and not over missions.  Days after the
    year 9999 are left out.
    """
    current = latest_per_url(raw, [CATEGORY, "start_date", "duration"])
    start, _ = FX.start_date("start_date")
    missions = current.select(CATEGORY, F.unix_date(start).alias("first"), FX.duration_days("duration").alias("days"))
    missions = missions.where("first IS NOT NULL AND days > 0")
    after_last = F.unix_date(F.lit(LAST_DAY)) + 1
    end = F.least(F.col("first") + F.ceil(F.least("days", after_last.cast("double") - F.col("first"))), after_last)
    change = F.explode(F.array(F.struct(F.col("first").cast("long").alias("day"), F.lit(1).alias("by")), F.struct(end.alias("day"), F.lit(-1).alias("by"))))
    changes = missions.select(CATEGORY, change.alias("change")).groupBy(CATEGORY, "change.day").agg(F.sum("change.by").alias("by"))
    days = Window.partitionBy(CATEGORY).orderBy("day")
    spans = changes.select(CATEGORY, "day", F.sum("by").over(days).alias("missions"), F.lead("day").over(days).alias("until"))
    every = F.explode(F.sequence("day", F.col("until") - 1))
    return spans.where("missions > 0").select(every.alias("day"), CATEGORY, "missions").withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))


def skill_trend_breaks(raw: DataFrame) -> DataFrame:
    """The week in which each skill's share of the offers shifted most, with the shares before and after.

    The shares before and from a week on are compared as two proportions; the week with the largest score wins,
    the earliest of equal ones.  Skills that every offer asks for have no row.  The weeks of the feed, of
    which there are 52 a year, are read on the driver.
    """
    per_week = raw.select(week_start("crawled_at").alias("week_start"), "job_url").distinct().groupBy("week_start").count()
    weeks = sorted(map(tuple, per_week.collect()))
    demand = skill_demand_weekly(raw)
    if len(weeks) < 2:
        return demand.select("skill", F.col("week_start").alias("break_week"), *[F.lit(0.0).alias(c) for c in ("share_before", "share_after", "score")]).limit(0)
    calendar = F.explode(F.array(*[F.struct(F.lit(w).alias("week_start"), F.lit(n).alias("n")) for w, n in weeks]))
    counts = demand.select("skill").distinct().select("skill", calendar.alias("week")).select("skill", "week.*")
    counts = counts.join(demand, ["skill", "week_start"], "left")
    whole = Window.partitionBy("skill")
    earlier = whole.orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    k, k1 = F.sum("urls").over(whole), F.coalesce(F.sum("urls").over(earlier), F.lit(0))
    counts = counts.select("skill", "week_start", k.alias("k"), k1.alias("k1"), F.sum("n").over(earlier).alias("n1"))
    n = float(sum(n for _, n in weeks))
    before, after, share = F.col("k1") / F.col("n1"), (F.col("k") - F.col("k1")) / (n - F.col("n1")), F.col("k") / n
    score = F.abs(after - before) / F.sqrt(share * (1 - share) * (1 / F.col("n1") + 1 / (n - F.col("n1"))))
    scored = counts.where((F.col("n1") > 0) & (F.col("k") < n)).select(
        "skill", F.col("week_start").alias("break_week"), before.alias("share_before"), after.alias("share_after"), score.alias("score")
    )
    order = F.struct(F.round("score", 9), -F.unix_date("break_week"))
    best = F.max_by(F.struct("break_week", "share_before", "share_after", "score"), order)
    return scored.groupBy("skill").agg(best.alias("best")).select("skill", "best.*")


def frequent_skill_sets(raw: DataFrame, share: float = 0.01, smallest: int = 3) -> DataFrame:
    """Sets of at least ``smallest`` skills that a ``share`` of the current offers ask for together.

    Only closed sets are returned, that is those to which no skill can be added without losing an offer.
    They are found step by step: each set is extended by one skill, and takes in every other skill that all of its
    offers share.  An extension that takes in a skill of a lower number is dropped, as the same set is
    reached from that skill.  So each set is built once, and a long profile costs one set and not all its subsets.

    Skills of offers are bits of a few whole numbers, so shared skills are a bitwise AND.  Only skills that are
    frequent alone have a bit; there are at most (skills per offer / ``share``) of those, and they are read on the driver.
    """
    current = latest_per_url(raw, ["skills"]).select("job_url", F.array_distinct(clean_list("skills")).alias("skills"))
    current = store_for_run(current, "skill-sets")
    total = current.count()
    least = max(1, -(-int(round(share * 10_000)) * total // 10_000))
    single = current.select(F.explode("skills").alias("skill")).groupBy("skill").count().where(F.col("count") >= least)
    names = [r["skill"] for r in sorted(single.collect(), key=lambda r: (r["count"], r["skill"]))]
    words = [f"w{i}" for i in range(len(names) // WORD_BITS + 1)]

    def bits(columns: list[str], number: Column | int) -> Column:
        place = F.lit(number) if isinstance(number, int) else number
        return F.getbit(F.array(*columns)[F.floor(place / WORD_BITS).cast("int")], (place % WORD_BITS).cast("int")) == 1

    numbers = F.create_map(*[x for i, name in enumerate(names) for x in (F.lit(name), F.lit(i))]) if names else F.create_map().cast("map<string,int>")
    items = F.array_sort(F.filter(F.transform("skills", lambda s: F.try_element_at(numbers, s)), lambda i: i.isNotNull()))

    def word(i: int) -> Column:
        inside = F.filter("items", lambda x: F.floor(x / WORD_BITS) == i)
        return F.aggregate(inside, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), x % WORD_BITS)))

    offers = current.select(items.alias("items")).groupBy("items").agg(F.count("*").alias("offers"))
    offers = offers.select("items", "offers", *[word(i).alias(w) for i, w in enumerate(words)])

    have, core = [f"set_{w}" for w in words], F.col("core")
    rows = offers.select("*", *[F.lit(0).cast("long").alias(h) for h in have], F.lit(-1).alias("core"))
    found = None
    while True:
        added = F.explode(F.filter("items", lambda i: (i > core) & ~bits(have, i)))
        grown = store_for_run(rows.select("*", added.alias("added")), "skill-sets")
        sets = grown.groupBy(*have, "added").agg(F.sum("offers").alias("total"), *[F.bit_and(w).alias(w) for w in words])
        sets = sets.where(F.col("total") >= least)
        lower = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("added") % WORD_BITS) - 1
        for i, (w, h) in enumerate(zip(words, have)):
            new = F.col(w).bitwiseXOR(F.col(h))
            here = F.floor(F.col("added") / WORD_BITS)
            sets = sets.where(F.when(here > i, new == 0).when(here == i, new.bitwiseAND(lower) == 0).otherwise(True))
        sets = store_for_run(sets, "skill-sets")
        if sets.isEmpty():
            break
        closed = sets.select("total", *words)
        found = closed if found is None else found.union(closed)
        named = sets.select(*have, "added", *[F.col(w).alias(f"new_{w}") for w in words])
        rows = grown.join(named, [*have, "added"]).select(
            "items", "offers", *words, *[F.col(f"new_{w}").alias(h) for w, h in zip(words, have)], F.col("added").alias("core")
        )
    if found is None:
        return current.select("skills", F.lit(0).cast("long").alias("offers"), F.lit(0.0).alias("share")).limit(0)
    skills = F.array_sort(F.filter(F.array(*map(F.lit, names)), lambda _, i: bits(words, i)))
    large = found.select(skills.alias("skills"), F.col("total").alias("offers"), (F.col("total") / total).alias("share"))
    return large.where(F.size("skills") >= smallest)
