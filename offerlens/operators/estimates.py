"""Estimates of pay that offers leave out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.fields import pay_bounds
from offerlens.functions.text import fold_key


def estimate_missing_salaries(offers: DataFrame, folds: int = 10, least: int = 30, default: float = 40_000.0) -> DataFrame:
    """The lower yearly salary of each offer: as ``stated``, and an ``estimate`` from comparable offers.

    ``offers`` has one row per ``job_url``.  The estimate is the median salary
    of the same category and experience level; of the category, if fewer than
    ``least`` such offers state one; then of all offers.

    Offers are dealt to ``folds`` by a hash of their URL, and medians for a fold
    come from the other folds only, so no salary affects its own estimate.
    Where no other fold states a salary, the estimate is ``default``.
    """
    low, _ = pay_bounds("salary")
    rows = offers.select(
        "job_url",
        F.coalesce(F.concat(F.lit("="), "job_category"), F.lit("")).alias("category"),
        F.coalesce(fold_key("experience"), F.lit("")).alias("level"),
        F.pmod(F.xxhash64("job_url"), F.lit(folds)).cast("int").alias("fold"),
        low.cast("double").alias("stated"),
    )
    counts = rows.where("stated > 0").groupBy("category", "level", "fold", "stated").agg(F.count("*").alias("n"))
    other_folds = F.array_remove(F.array(*map(F.lit, range(folds))), F.col("fold"))
    counts = counts.withColumn("fold", F.explode(other_folds))

    result = rows
    for name, keys in (("overall", []), ("by_category", ["category"]), ("by_level", ["category", "level"])):
        enough = F.sum("n") >= (least if keys else 1)
        median = F.percentile("stated", F.lit(0.5), F.col("n"))
        result = result.join(counts.groupBy("fold", *keys).agg(F.when(enough, median).alias(name)), ["fold", *keys], "left")
    estimate = F.coalesce("by_level", "by_category", "overall", F.lit(default))
    return result.select("job_url", "stated", estimate.alias("estimate"))
