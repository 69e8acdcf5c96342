"""Full-text search over the current offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.operators.feed import latest_per_url
from offerlens.session import store_for_run


def search_words(text: Column | str) -> Column:
    """The lower-cased runs of letters, digits, '+' and '#'."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}+#]+"), 0)


def search_offers(terms: DataFrame, raw: DataFrame, results: int = 16) -> DataFrame:
    """The ``results`` best current offers for each search term in ``terms.term``, by Okapi BM25.

    Titles, skills and descriptions are searched.  Texts are cut into words where they are stored, and only the words
    of the terms travel on, so no description is shuffled.  They are stored, so each text is cut once.  The terms are
    read on the driver.
    """
    terms = terms.select("term", F.explode(F.array_distinct(search_words("term"))).alias("word")).distinct()
    wanted = [r["word"] for r in terms.select("word").distinct().collect()]
    text = F.regexp_replace(F.concat_ws(" ", "job_title", "skills", "description"), "<[^>]*>", " ")
    lines = raw.select("job_url", "crawled_at", "offer_seq", search_words(text).alias("words")).select(
        "job_url", "crawled_at", "offer_seq", F.size("words").alias("length"), F.filter("words", lambda w: w.isin(wanted)).alias("hits")
    )
    offers = store_for_run(latest_per_url(lines, ["length", "hits"]), "search-words")
    size = offers.agg(F.count("*").alias("all_offers"), F.avg("length").alias("mean_length")).first()
    hits = offers.select("job_url", "length", F.explode("hits").alias("word")).groupBy("job_url", "length", "word").agg(F.count("*").alias("f"))
    rarity = hits.groupBy("word").agg(F.count("*").alias("n"))
    rarity = rarity.select("word", F.log(1 + (size["all_offers"] - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity"))
    weight = F.col("rarity") * 2.2 * F.col("f") / (F.col("f") + 1.2 * (0.25 + 0.75 * F.col("length") / (size["mean_length"] or 1.0)))
    scored = hits.join(F.broadcast(rarity), "word").join(F.broadcast(terms), "word").groupBy("term", "job_url").agg(F.sum(weight).alias("score"))
    best = Window.partitionBy("term").orderBy(F.round("score", 9).desc(), "job_url")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= results).select("term", "rank", "job_url", "score")
