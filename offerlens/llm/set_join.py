"""Groups of documents whose sets of word shingles are almost equal (Jaccard join)."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.components import connected_components
from offerlens.llm.words import WordHashes, gram_hashes, mixed, spaced_words
from offerlens.session import store_for_run

#: Shingles are counted in this many buckets, so the counts have a fixed size whatever the corpus.
BUCKETS = 1 << 18

#: Shared shingles among the rarest ones that make a pair worth comparing.
MATCHES = 3

#: Index lists with more entries than this are cut into blocks of positions.
SHORT_LIST = 64
BLOCKS = 4

#: Columns that hold the parity sketch of a set, 64 bits each.
SKETCH = ("s0", "s1", "s2", "s3")

#: Documents with one set are dealt to this many parts, so a large group of copies spreads over tasks.
PARTS = 256

#: Pairs that one task compares at a time, on average.
CELL_PAIRS = 4000


def shingle_set(text: bytes | None, words: WordHashes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of a text; a shorter text is one shingle."""
    found = words.of(spaced_words(text))
    return np.unique(gram_hashes(found, min(size, len(found)))) if len(found) else found


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, Iterator[np.ndarray]]]:
    words = WordHashes()
    for batch in batches:
        yield batch, (shingle_set(text.as_py(), words, size) for text in batch["text"])


def _bucket_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def _signed(values) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether the number of shingles in each of 256 groups is odd.

    Two sketches never differ in more bits than the sets differ in shingles.
    """
    odd = np.bincount((shingles & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _count_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for _, sets in _sets(batches, size):
        for shingles in sets:
            np.add.at(counts, _bucket_of(shingles), 1)
    used = counts.nonzero()[0]
    yield pa.record_batch({"bucket": pa.array(used.astype(np.int32)), "count": pa.array(counts[used])})


def shingle_ranks(texts: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each bucket are, as the power of two of their number in all texts."""
    counts = texts.select("text").mapInArrow(functools.partial(_count_batches, size=size), "bucket int, count long")
    total = counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    ranks = np.zeros(BUCKETS, np.uint8)
    ranks[total["bucket"].to_numpy()] = np.log2(total["count"].to_numpy()) + 1
    return ranks


def _index_batches(batches: Iterator[pa.RecordBatch], size: int, ranks: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The size and a hash of each document's set, and its rarest shingles in a common order."""
    for batch, sets in _sets(batches, size):
        sizes, hashes, rare, sketches = [], [], [], []
        for shingles in sets:
            n = len(shingles)
            sizes.append(n)
            sketches.append(parity_sketch(shingles))
            hashes.append(np.bitwise_xor.reduce(mixed(shingles + np.uint64(n)), initial=np.uint64(0)))
            keep = n - -(-percent * n // 100) + MATCHES if n * (100 - percent) >= percent else 0
            rare.append(shingles[np.lexsort((shingles, ranks[_bucket_of(shingles)]))[:keep]].view(np.int64))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": pa.array(np.array(sizes, np.int64)),
                "hash": _signed(hashes),
                "rare": pa.array(rare, pa.list_(pa.int64())),
                **{name: pa.array(bits) for name, bits in zip(SKETCH, np.array(sketches, np.int64).reshape(-1, 4).T)},
            }
        )


def _set_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch, sets in _sets(batches, size):
        yield pa.record_batch({"id": batch["doc_id"], "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})


def _compare_cell(pairs: pa.Table, sets: pa.Table, percent: int) -> pa.Table:
    """The pairs of one cell whose sets share at least ``percent`` of their union."""
    shingles = dict(zip(sets["id"].to_pylist(), (s.values.to_numpy() for s in sets["shingles"])))
    linked = []
    for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
        x, y = shingles[a], shingles[b]
        shared = len(np.intersect1d(x, y, assume_unique=True))
        linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
    return pairs.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def linked_pairs(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose whole sets are similar enough.

    The pairs are dealt to a grid of cells by both ids.  A set goes once to each cell that needs it, so one
    with very many partners is neither copied for each of them nor compared in a single task.
    """
    pairs = store_for_run(pairs.select("a", "b"), "candidate-pairs")
    side = math.ceil(math.sqrt(pairs.count() / CELL_PAIRS)) or 1
    cells = pairs.select("a", "b", *[F.pmod(F.xxhash64(c), F.lit(side)).alias(n) for c, n in (("a", "x"), ("b", "y"))])
    needed = cells.select(F.col("a").alias("id"), "x", "y").union(cells.select("b", "x", "y")).distinct()
    needed = store_for_run(needed, "needed-sets")
    some = texts.join(needed.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = some.mapInArrow(functools.partial(_set_batches, size=size), "id long, shingles array<long>").dropDuplicates(["id"])
    compare = functools.partial(_compare_cell, percent=percent)
    grouped = cells.groupBy("x", "y").cogroup(needed.join(sets, "id").groupBy("x", "y"))
    return store_for_run(grouped.applyInArrow(lambda p, s: compare(p, s), "a long, b long"), "linked-pairs")


def leader_pairs(lists: DataFrame) -> DataFrame:
    """For each document the one that leads most of its index lists, if it leads at least ``MATCHES``."""
    leaders = lists.groupBy("shingle").agg(F.min("id").alias("leader"))
    shared = lists.join(leaders, "shingle").where("id != leader").groupBy("id", "leader").count()
    best = shared.where(F.col("count") >= MATCHES).groupBy("id").agg(F.max(F.struct("count", "leader")).alias("best"))
    return best.select(F.col("best.leader").alias("a"), F.col("id").alias("b"))


def open_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents from different ``component``s that may still be similar enough.

    Two sets that share ``percent`` of their union differ in few shingles.  So their first shared shingles
    stand near the start of both, and their sketches differ in few bits.  Long lists are cut into blocks by
    position, and a set skips the blocks where the two positions would be too large together.  Within a long
    list the largest component is never joined with itself.
    """
    ratio = math.log(100 / percent)
    unlike = (100 - percent) / (100 + percent)

    def reach(group: Column) -> Column:
        """The largest sum of positions for a set of this group of sizes and a larger partner."""
        return F.floor(2 * unlike * F.exp((group + 2) * ratio)) + 2 * MATCHES

    def block(group: Column) -> Column:
        return F.floor(F.col("place") * F.col("blocks") / reach(group))

    counts = lists.groupBy("shingle", "component").count()
    main = counts.groupBy("shingle").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"),
        F.count("*").alias("components"),
        F.when(F.sum("count") > SHORT_LIST, BLOCKS).otherwise(1).alias("blocks"),
    )
    entries = lists.join(main.where("components > 1").drop("components"), "shingle")
    entries = entries.withColumn("in_main", (F.col("component") == F.col("main")) & (F.col("blocks") > 1)).drop("main")
    entries = entries.withColumn("group", F.floor(F.log("size") / ratio))

    own = F.col("group")
    either = ~F.col("in_main") & (F.col("blocks") > 1)
    partner_main = F.explode(F.when(either, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))
    smaller = entries.withColumn("partner_main", partner_main)
    smaller = smaller.withColumn("block", F.explode(F.sequence(F.lit(0), F.least(F.col("blocks") - 1, F.col("blocks") - block(own)))))
    larger = entries.select("*", F.explode(F.array(own, own - 1)).alias("met"))
    larger = larger.select(
        "shingle",
        F.col("met").alias("group"),
        F.col("in_main").alias("partner_main"),
        block(F.col("met")).alias("block"),
        *[F.col(c).alias(f"{c}2") for c in ("id", "size", "place", "component", *SKETCH)],
    )
    total = F.col("size") + F.col("size2")
    needed = F.ceil(percent * total / (100 + percent))
    apart = functools.reduce(Column.__add__, [F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}2"))) for c in SKETCH])
    match = (
        (F.struct("size", "id") < F.struct("size2", "id2"))
        & (F.col("component") != F.col("component2"))
        & (F.col("size") * 100 >= F.col("size2") * percent)
        & (F.col("place") + F.col("place2") <= total - 2 * needed + 2 * (MATCHES - 1))
        & (apart <= total - 2 * needed)
    )
    found = smaller.join(larger, ["shingle", "group", "partner_main", "block"]).where(match)
    found = found.groupBy(F.col("id").alias("a"), F.col("id2").alias("b")).count()
    return found.where(F.col("count") >= MATCHES)


def similar_sets(
    docs: DataFrame, shingle_words: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    Two documents are linked when their sets of distinct word shingles share at least ``percent`` of their
    union; ``component_id`` is the smallest id reachable over links.  A text with fewer words is one shingle.
    A missing or blank text has an empty set and is linked with nothing.  Repeated rows stay repeated; ids
    must not stand for different texts.  An empty table gives an empty result; other columns are ignored.

    Equal sets are merged first.  Each set enters the index lists of its rarest shingles only: similar sets
    share ``MATCHES`` of those.  Then each set is compared with the one that leads most of its lists.  If they are
    similar, the set takes over that one's component, so only pairs between different components are
    still searched, and none within a large group of near copies.  Shingles are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    index = functools.partial(_index_batches, size=shingle_words, ranks=shingle_ranks(texts, shingle_words), percent=percent)
    rows = store_for_run(texts.mapInArrow(index, f"doc_id long, size long, hash long, rare array<long>, {', '.join(f'{c} long' for c in SKETCH)}"), "shingle-sets")

    sketch = [F.max(c).alias(c) for c in SKETCH]  # equal sets have equal sketches
    names = rows.select("doc_id", "size", "hash", *SKETCH, F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"))
    parts = names.groupBy("size", "hash", "part").agg(F.min("doc_id").alias("id"), *sketch)
    classes = store_for_run(parts.groupBy("size", "hash").agg(F.min("id").alias("id"), *sketch), "set-classes")

    # A list of one entry links nothing, and most lists are such.
    entries = rows.select("size", "hash", F.posexplode("rare").alias("place", "shingle"))
    lengths = entries.groupBy("shingle").agg(F.min("hash").alias("low"), F.max("hash").alias("high"))
    shared = store_for_run(lengths.where("low != high").select("shingle"), "shared-shingles")
    lists = entries.join(shared, "shingle", "left_semi").distinct().join(classes, ["size", "hash"])
    lists = store_for_run(lists.select("shingle", "id", "size", "place", *SKETCH), "index-lists")

    first = linked_pairs(leader_pairs(lists), texts, shingle_words, percent)
    known = connected_components(first).withColumnRenamed("node", "id")
    placed = lists.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    second = linked_pairs(open_pairs(placed, percent), texts, shingle_words, percent)

    groups = connected_components(first.union(second))
    classes = classes.join(groups, classes["id"] == groups["node"], "left").select("size", "hash", F.coalesce("component", "id").alias("component"))
    named = parts.select("size", "hash", "part").join(classes, ["size", "hash"])
    component = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return names.join(named, ["size", "hash", "part"]).select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
