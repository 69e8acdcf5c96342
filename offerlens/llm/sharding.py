"""Shards of nearly equal size, cut from one order of the texts."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.session import store_for_run

#: Texts are put in order by this many hash ranges; equal texts share one.
GROUPS = 1 << 16

#: Rows of a group are numbered in pieces of about this many.
PIECE_ROWS = 500


def greedy_cuts(ends: list[int], capacity: int) -> list[int]:
    """Where to cut groups with running totals ``ends`` if no shard may exceed ``capacity``."""
    cuts, full = [], 0
    while full < ends[-1]:
        at = bisect_right(ends, full + capacity)
        cuts.append(at)
        full = ends[at - 1]
    return cuts


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """The end of each shard when the largest of ``shards`` contiguous shards is as small as can be.

    Binary search finds the smallest capacity at which filling shards one
    after the other needs no more than ``shards`` of them.  Of all cuts that
    keep to it, those with the least sum of squared sizes are taken, so one
    very large group leaves the other shards even.
    """
    if not any(sizes):
        return []
    ends = list(accumulate(sizes))
    low, high = max(sizes), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(ends, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return even_cuts(sizes, shards, low)


def even_cuts(sizes: list[int], shards: int, capacity: int) -> list[int]:
    """The ends of up to ``shards`` shards within ``capacity`` whose squared sizes have the least sum."""
    n = len(sizes)
    totals = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    # Each cut lies between where filling from the back and from the front would put it.
    latest, earliest = [0], [n]
    for _ in range(shards):
        latest.append(int(np.searchsorted(totals, totals[latest[-1]] + capacity, "right")) - 1)
        earliest.append(int(np.searchsorted(totals, totals[earliest[-1]] - capacity)))
    earliest = [0, *earliest[-2:0:-1], n]
    cost, choices = np.zeros(1), []
    for i in range(1, shards + 1):
        starts = totals[earliest[i - 1] : latest[i - 1] + 1]
        cost, best = _best_starts(cost, starts, totals[earliest[i] : latest[i] + 1], capacity)
        choices.append(best)
    cuts = [n]
    for i in range(shards, 1, -1):
        cuts.append(earliest[i - 1] + int(choices[i - 1][cuts[-1] - earliest[i]]))
    cuts.reverse()
    return [cut for before, cut in zip([0, *cuts], cuts) if totals[cut] > totals[before]]


def _best_starts(cost: np.ndarray, starts: np.ndarray, ends: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each end of a shard, the least cost up to there and the place in ``starts`` that gives it.

    The best start never moves back as the end moves on.  So every second end
    is searched only between the starts of its neighbours, found before it.
    """
    n = len(ends)
    best = np.zeros(n + 2, np.int64)
    best[n + 1] = len(starts) - 1
    least = np.zeros(n + 2)
    step = 1 << (n.bit_length() - 1)
    while step:
        rows = np.arange(step, n + 1, 2 * step)
        low = best[rows - step]
        counts = best[np.minimum(rows + step, n + 1)] - low + 1
        first = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) + np.repeat(low - first, counts)
        size = np.repeat(ends[rows - 1], counts) - starts[at]
        costs = np.where((size >= 0) & (size <= capacity), cost[at] + (size / capacity) ** 2, np.inf)
        least[rows] = np.minimum.reduceat(costs, first)
        hits = np.flatnonzero(costs == np.repeat(least[rows], counts))
        best[rows] = at[hits[np.searchsorted(hits, first)]]
        step //= 2
    return least[1:-1], best[1:-1]


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end."""
    return F.octet_length(text).cast("long") + 1


def text_group(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int")


def shard_number(docs: DataFrame, shards: int, text_col: str = "text") -> Column:
    """An expression that gives the shard of a text of ``docs``.

    Only the sizes of the 65,536 hash ranges come to the driver.
    """
    text = F.coalesce(text_col, F.lit(""))
    totals = docs.groupBy(text_group(text).alias("group")).agg(F.sum(text_size(text)).alias("size"))
    return _shard_of_group(totals, text_group(text), shards)


def _shard_of_group(totals: DataFrame, group: Column, shards: int) -> Column:
    sizes = [0] * GROUPS
    for g, size in totals.select("group", "size").collect():
        sizes[g] = size
    number = F.lit(0)
    for cut in minimax_cuts(sizes, shards)[:-1]:
        number = number + (group >= cut).cast("int")
    return number


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of each row.

    Equal texts always share a shard.  Slots number the rows of a shard from 0
    without gaps.  A missing text counts as an empty one, of size 1; repeated rows take a slot each; an empty table gives an empty result.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        text_size(text).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        text_group(text).alias("group"),
    )
    rows = store_for_run(rows, "shard-rows")

    totals = store_for_run(rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("n")), "shard-groups")

    def before(whole: str, order: str) -> Column:
        rows_before = Window.partitionBy(whole).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(rows_before), F.lit(0))

    groups = totals.withColumn("shard", _shard_of_group(totals, F.col("group"), shards)).select(
        "group",
        "shard",
        F.ceil(F.col("n") / PIECE_ROWS).alias("pieces"),
        before("shard", "group").alias("first"),
    )
    # 65,536 narrow rows at most
    rows = rows.join(F.broadcast(groups), "group").withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.col("pieces")))

    pieces = rows.groupBy("group", "piece").agg(F.count("*").alias("n"))
    pieces = pieces.select("group", "piece", before("group", "piece").alias("skipped"))
    place = F.row_number().over(Window.partitionBy("group", "piece").orderBy("doc_id", "text_crc32", "size")) - 1
    numbered = rows.withColumn("place", place).join(pieces, ["group", "piece"])
    slot = (F.col("first") + F.col("skipped") + F.col("place")).cast("long")
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))
