"""Connected components of a graph stored as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.session import store_for_run

#: The neighbours of a node are dealt to this many parts, as a node can be the centre of a large share of all edges.
PARTS = 256


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with ``low``, the smallest of a and all its neighbours b.

    Stored edges take few bytes, so Spark would broadcast millions of them through the driver; a merge join doesn't.
    """
    edges = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    smallest = edges.groupBy("a", "part").agg(F.min("b").alias("m"))
    smallest = smallest.withColumn("m", F.min("m").over(Window.partitionBy("a")))
    return edges.join(smallest.hint("merge"), ["a", "part"]).select("a", "b", F.least("a", "m").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    return _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    near = _with_smallest(edges)
    moved = near.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return near.select("a", F.col("low").alias("b")).union(moved).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node with an edge.

    ``edges`` has two long columns, in any order and with repeats; loops are
    ignored.  An empty edge table gives an empty result.  Alternating star
    steps (Kiveris et al., 2014) end after a number of rounds that grows with
    the logarithm of the longest path.  Each round is stored, and one row with
    its checksum goes to the driver.
    """
    x, y = edges.columns
    edges = edges.select(F.greatest(x, y).cast("long").alias("a"), F.least(x, y).cast("long").alias("b"))
    edges = store_for_run(edges.where("a > b").distinct(), "components")
    seen = None
    while True:
        sign = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if sign == seen or not sign[0]:
            break
        seen = sign
        edges = store_for_run(_small_star(_large_star(edges)), "components")
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
