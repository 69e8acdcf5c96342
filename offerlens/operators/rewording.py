"""Offers that are probably one job posted several times with small differences in title or company."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.text import collapse_key
from offerlens.operators.components import connected_components
from offerlens.operators.feed import latest_per_url
from offerlens.session import store_for_run

#: Up to this length every text with one character left out is a key; longer texts are compared by their halves.
SHORT = 200


def plain_key(text: Column | str) -> Column:
    """Lower-cased letters, digits, '+' and '#', with single spaces for all else; empty becomes NULL."""
    key = F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}+#]+", " "))
    return F.when(key != "", key)


def edit_keys(text: str) -> Column:
    """Keys of which two texts share at least one if they are a single edit apart.

    Texts that differ by one edit become equal when the right character is left out of one or both.  Long ones
    share their first or last half, but for the edited characters.
    """
    t, n = F.col(text), F.length(text)
    without = F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(F.left(t, i - 1), F.substr(t, i + 1)))
    short = F.when(n <= SHORT, F.array_append(without, t))
    halves = F.when(n >= SHORT, F.flatten(F.transform(F.array(n, n - 1), lambda m: F.array(
        F.concat(F.lit("<"), F.left(t, F.floor((m - 1) / 2).cast("int"))), F.concat(F.lit(">"), F.right(t, F.floor((m - 1) / 2).cast("int")))
    ))))
    return F.array_distinct(F.transform(F.array_union(F.coalesce(short, F.array()), F.coalesce(halves, F.array())), lambda k: F.xxhash64(k)))


def one_edit_apart(a: str, b: str) -> Column:
    """Whether a character was inserted, removed or replaced, or two neighbours swapped."""
    x, y = F.col(a), F.col(b)
    steps = F.array(*[F.lit(1 << i) for i in range(30, -1, -1)])
    equal = lambda size: F.left(x, size) == F.left(y, size)
    shared = F.aggregate(steps, F.lit(0), lambda p, s: F.when((p + s <= F.least(F.length(x), F.length(y))) & equal(p + s), p + s).otherwise(p))

    def rest(text: Column, after: int) -> Column:
        return F.substr(text, shared + after + 1)

    swapped = (F.substr(x, shared + 1, F.lit(2)) == F.reverse(F.substr(y, shared + 1, F.lit(2)))) & (rest(x, 2) == rest(y, 2))
    return (x != y) & ((rest(x, 1) == rest(y, 1)) | (rest(x, 1) == rest(y, 0)) | (rest(x, 0) == rest(y, 1)) | swapped)


def same_offer_reworded(raw: DataFrame) -> DataFrame:
    """``job_url`` and ``group_url`` of current offers that belong to a group with different spellings.

    Two offers are linked if title and company are equal but for case, punctuation and white space, or if one
    of them also differs by a single edit.  ``group_url`` is the group's smallest URL.  Offers without a title
    or company are left out.

    Offers with equal keys are merged first.  The others meet under the equal key and a key of the edited one,
    so a recruiter with very many offers is never compared with itself as a whole.
    """
    current = latest_per_url(raw, ["job_title", "company_name"]).select(
        "job_url",
        plain_key("job_title").alias("title"),
        plain_key("company_name").alias("company"),
        F.struct(collapse_key("company_name"), collapse_key("job_title")).alias("spelling"),
    )
    current = store_for_run(current.where("title IS NOT NULL AND company IS NOT NULL"), "reworded")
    jobs = current.groupBy("title", "company").agg(
        F.min("job_url").alias("url"), F.min("spelling").alias("low"), F.max("spelling").alias("high")
    )
    jobs = store_for_run(jobs.withColumn("id", F.monotonically_increasing_id()), "reworded")

    links = None
    for same, edited in (("company", "title"), ("title", "company")):
        keyed = jobs.select("id", same, F.col(edited).alias("a"), F.explode(edit_keys(edited)).alias("key"))
        other = keyed.select(F.col("id").alias("id2"), same, F.col("a").alias("b"), "key")
        found = keyed.join(other.hint("merge"), [same, "key"]).where("id < id2").where(one_edit_apart("a", "b")).select("id", "id2")
        links = found if links is None else links.union(found)
    groups = connected_components(links)

    jobs = jobs.join(groups, jobs["id"] == groups["node"], "left").withColumn("component", F.coalesce("component", "id"))
    whole = jobs.groupBy("component").agg(F.min("url").alias("group_url"), F.min("low").alias("low"), F.max("high").alias("high"))
    named = jobs.select("title", "company", "component").join(whole.where("low != high"), "component")
    return current.join(named, ["title", "company"]).select("job_url", "group_url")
