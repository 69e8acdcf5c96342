"""Mix document sources to target weights, counted in words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.session import store_for_run

WORD = r"[^\x20\x09-\x0D]+"

#: Words that the first knapsack fills.  A larger one is needed only where short texts are too few.
SPAN = 1 << 16

#: Documents of one length are ranked in this many parts, so copies spread over tasks.
PARTS = 256


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Add ``target`` to a table of sources and their ``source_size``.

    Sources in code-point order take the weights in turn and share the total size by them.  No target exceeds ``max_repeats``
    times its source's size; what that leaves over is shared again by weight.

    Sources are capped from the lowest size per weight on, so one running sum
    over the sources (one narrow row each) finds who is capped.
    """
    place = F.row_number().over(Window.orderBy("source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    every = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_repeats)
    left_over = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    ranked = ranked.withColumn("level", left_over / F.sum("weight").over(later)).withColumn("rank", F.row_number().over(order))
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    level = F.min(F.when(fits, F.struct("rank", "level"))).over(every)["level"]
    target = F.least(F.col("cap").cast("double"), level * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, span: int) -> np.ndarray:
    """How many documents of each length to take so that their words fill ``budget`` without exceeding it.

    ``lengths`` ascend.  Every length first gives the budget's share of its
    documents, rounded down.  More documents, longest first, take the rest down
    to ``span`` words or less.  A bounded knapsack over the documents still left
    then fills that rest as fully as possible.
    """
    total = int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    take = np.array([int(c) * budget // total for c in counts], np.int64)
    rest = budget - int(lengths @ take)
    for i in np.flatnonzero(lengths)[::-1]:
        # Half of the span stays for the knapsack, which fills it more exactly.
        more = min(int(counts[i] - take[i]), max(0, rest - span // 2) // int(lengths[i]))
        take[i] += more
        rest -= more * int(lengths[i])
    if rest > span:  # only longer texts are left
        return take

    reached_by = np.full(rest + 1, -1, np.int32)  # the item that first reached each sum
    reached_by[0] = 0
    items = []
    for i in np.flatnonzero((counts > take) & (lengths > 0) & (lengths <= rest)):
        spare, size = int(min(counts[i] - take[i], rest // lengths[i])), 1
        while spare and reached_by[rest] < 0:
            size = min(size, spare)
            step = size * int(lengths[i])
            new = np.flatnonzero((reached_by[:-step] >= 0) & (reached_by[step:] < 0)) + step
            items.append((i, size, step))
            reached_by[new] = len(items)
            spare, size = spare - size, size * 2
    at = int(np.flatnonzero(reached_by >= 0)[-1])
    while at:
        i, size, step = items[reached_by[at] - 1]
        take[i] += size
        at -= step
    return take


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """The documents of each length whose words come nearest to ``budget``, from below or above."""
    total = int(lengths @ counts)
    tried = []
    for span in (SPAN, 2 * int(lengths[-1])):
        tried += [fill_budget(lengths, counts, budget, span), counts - fill_budget(lengths, counts, total - budget, span)]
        best = min(tried, key=lambda take: abs(int(lengths @ take) - min(budget, total)))
        if lengths @ best == min(budget, total):
            break
    return best


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    """Full passes and the documents of each length taken once more, for one source."""
    rows = rows.sort_values("size", ignore_index=True)
    total, target = int(rows["source_size"][0]), float(rows["target"][0])
    passes = int(target // total) if total else 0
    extra = fit_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), round(target - passes * total)) if total else 0
    return rows[["source", "size"]].assign(passes=passes, extra=extra)


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = 3,
    seed: int = 7,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (the
    source's, see ``source_targets``) and ``taken``, the words taken with
    repeats.  A source is taken whole as often as its target allows.  The rest
    of its target is fitted on its counts of documents by length, and a seeded
    hash order picks the documents of each length, so reruns agree.

    A missing source is a source of its own.  Documents without words have
    size 0 and take nothing.  Repeated rows count as documents each, and an
    empty table gives an empty result.
    """
    part = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(PARTS)).cast("int")
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("~"))  # never null, the missing one last
    rows = docs.select(
        F.col(id_col).alias("doc_id"), source.alias("source"), word_count(F.col(text_col)).alias("size"), part.alias("part")
    )
    rows = store_for_run(rows, "mix-rows")

    by_part = rows.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    by_length = by_part.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sources = by_length.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = store_for_run(source_targets(sources, weights, max_repeats), "mix-targets")

    lengths = by_length.join(targets, "source")
    plan = lengths.groupBy("source").applyInPandas(_fit_source, "source string, size long, passes long, extra long")
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = by_part.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    parts = parts.join(plan, ["source", "size"]).withColumn("quota", F.col("extra") - F.col("before"))

    order = Window.partitionBy("source", "size", "part").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id")
    ranked = rows.withColumn("place", F.row_number().over(order)).join(parts, ["source", "size", "part"])
    times = F.col("passes") + (F.col("place") <= F.col("quota")).cast("long")
    return (
        ranked.withColumn("taken", F.col("size") * times)
        .join(targets, "source")
        .select("doc_id", "size", "source_size", "target", "taken")
    )
