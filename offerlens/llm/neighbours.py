"""Approximate nearest neighbours by cosine over balanced posting lists."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.sampling import hashed_sample
from offerlens.session import store_for_run


@dataclass(frozen=True)
class ListIndex:
    """Centroids of the posting lists and the graph that leads to them."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    def distances(self, x: np.ndarray, ratio: float) -> np.ndarray:
        """Distances of unit vectors to the centroids that a best-first walk reaches; infinite for others.

        The walk starts at a few spread centroids and goes on from every
        centroid that is at most ``1 + ratio`` times as far as the nearest.
        """
        found = np.full((len(x), len(self.centroids)), np.inf, np.float32)
        found[:, self.entries] = _gap(x[:, None], self.centroids[self.entries])
        left = np.zeros(found.shape, bool)
        while (ahead := ~left & _within(found, ratio)).any():
            left |= ahead
            row, node = ahead.nonzero()
            pairs = np.unique(row[:, None] * len(self.centroids) + self.links[node])
            row, node = np.divmod(pairs[np.isinf(found.ravel()[pairs])], len(self.centroids))
            found[row, node] = _gap(x[row], self.centroids[node])
        return found

    def lists(self, x: np.ndarray, ratio: float) -> np.ndarray:
        """Which lists each unit vector goes to: the nearest and those at most ``1 + ratio`` times as far."""
        return np.concatenate([_within(self.distances(x[i : i + 128], ratio), ratio) for i in range(0, len(x), 128)])


def _gap(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (x * y).sum(-1)))


def _within(distance: np.ndarray, ratio: float) -> np.ndarray:
    return np.isfinite(distance) & (distance <= distance.min(1, keepdims=True) * (1 + ratio) + 1e-6)


def _halves(x: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Split points into two equal halves along the line between two means."""
    means = x[rng.choice(len(x), 2, replace=False)]
    for _ in range(8):
        side = (x @ (means[1] - means[0])) > np.median(x @ (means[1] - means[0]))
        if not side.any():
            break
        means = np.stack([x[~side].mean(0), x[side].mean(0)])
    order = np.argsort(x @ (means[1] - means[0]), kind="stable")
    return order[: len(x) // 2], order[len(x) // 2 :]


def fit_lists(sample: np.ndarray, lists: int, degree: int = 12) -> ListIndex:
    """Centroids of about ``lists`` equally large clusters of unit vectors, linked to their nearest."""
    rng = np.random.default_rng(0)
    clusters = [np.arange(len(sample))]
    while len(clusters) < lists and len(clusters[0]) > 1:
        clusters = [c[half] for c in clusters for half in _halves(sample[c], rng)]
    centroids = np.stack([sample[c].mean(0) for c in clusters]).astype(np.float32)
    centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    n = len(centroids)
    near = np.argsort(-(centroids @ centroids.T), axis=1)[:, : degree + 1]
    ring = (np.arange(n)[:, None] + [1, -1]) % n  # keeps the graph connected
    return ListIndex(centroids, np.hstack([near, ring]), np.arange(0, n, max(1, n // 8)))


def unit(x: np.ndarray) -> np.ndarray:
    """Vectors of length 1, scaled by a power of two first so that squares neither overflow nor vanish."""
    x = np.ldexp(x, -np.frexp(np.abs(x).max(-1, keepdims=True))[1])
    return x / np.sqrt((x * x).sum(-1, keepdims=True))


def cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Row-wise cosines in double precision."""
    x, y = (np.ldexp(v, -np.frexp(np.abs(v).max(-1, keepdims=True))[1]) for v in (x, y))
    return (x * y).sum(-1) / np.sqrt((x * x).sum(-1) * (y * y).sum(-1))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _list_batches(
    batches: Iterator[pa.RecordBatch], index: ListIndex, ratio: float, own: np.ndarray, other: np.ndarray, first: bool
) -> Iterator[pa.RecordBatch]:
    """Copy each vector to the lists within ``ratio`` of its nearest.

    A list is a grid of cells, ``own`` blocks of this side by ``other`` blocks
    of the other side.  A vector goes to one block of its own side, and so to
    every cell of that block.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, 128):
            part = batch.slice(start, 128)
            found = index.distances(unit(_matrix(part["vector"])).astype(np.float32), ratio)
            row, node = _within(found, ratio).nonzero()
            block = part["id"].to_numpy()[row] % own[node]
            copies = other[node]
            row, node, block = (np.repeat(v, copies) for v in (row, node, block))
            across = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
            cell = [block, across] if first else [across, block]
            keys = [pa.array(v.astype(np.int32)) for v in (node, *cell)]
            yield pa.RecordBatch.from_arrays([*keys, *part.take(pa.array(row)).columns], ["list", "x", "y", *part.schema.names])


def _nearest_batches(batches: Iterator[pa.RecordBatch], ids: np.ndarray, asked: np.ndarray, keep: int) -> Iterator[pa.RecordBatch]:
    """The ``keep`` nearest vectors of each batch for each of the ``asked`` unit vectors, those of its own id left out."""
    for batch in batches:
        if batch.num_rows:
            score = asked @ unit(_matrix(batch["vector"])).T
            score[ids[:, None] == batch["id"].to_numpy()] = -np.inf
            near = np.argsort(-score, axis=1)[:, :keep]
            row = np.repeat(np.arange(len(asked)), near.shape[1])
            columns = [pa.array(row), pa.array(score[row, near.ravel()]), batch["vector"].take(pa.array(near.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, ["asked", "score", "vector"])


def _ratio_for_recall(
    index: ListIndex, points: DataFrame, queries: DataFrame, k: int, copy_ratio: float, search_ratio: float, recall: float, tried: int = 200
) -> float:
    """``search_ratio``, raised until the searched lists hold ``recall`` of the true neighbours of about ``tried`` queries."""
    some = hashed_sample(queries, "id", tried).toArrow()
    if not some.num_rows:
        return search_ratio
    asked = unit(_matrix(some["vector"]))
    search = functools.partial(_nearest_batches, ids=some["id"].to_numpy(), asked=asked, keep=k)
    near = points.select("id", "vector").mapInArrow(search, "asked long, score double, vector array<double>")
    best = Window.partitionBy("asked").orderBy(F.desc("score"))
    near = near.where("score >= -2").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).toArrow()
    if not near.num_rows:
        return search_ratio
    kept = index.lists(unit(_matrix(near["vector"])).astype(np.float32), copy_ratio)
    for _ in range(60):
        searched = index.lists(asked.astype(np.float32), search_ratio)
        if (searched[near["asked"].to_numpy()] & kept).any(1).mean() >= recall:
            break
        search_ratio *= 1.25
    return search_ratio


def _search_cell(points: pa.Table, queries: pa.Table, keep: int) -> pa.Table:
    """The ``keep`` nearest points of one cell for each of its queries."""
    out = {"query": [], "ids": [], "score": []}
    if points.num_rows and queries.num_rows:
        x, y = _matrix(queries["vector"]), _matrix(points["vector"])
        rough = unit(x) @ unit(y).T
        keep = min(keep, len(y))
        # Equal scores may differ in the last digits here, so all that come close are scored again.
        floor = np.partition(rough, -keep, axis=1)[:, -keep]
        row, col = (rough >= floor[:, None] - 1e-12).nonzero()
        out = {"query": queries["id"].take(pa.array(row)), "ids": points["ids"].take(pa.array(col)), "score": cosines(x[row], y[col])}
    return pa.table(out, pa.schema({"query": pa.int64(), "ids": pa.list_(pa.int64()), "score": pa.float64()}))


def _valid(vector: Column) -> Column:
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda v: v != 0)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    list_rows: int = 512,
    sample_rows: int = 20_000,
    copy_ratio: float = 0.02,
    search_ratio: float = 0.32,
    recall: float = 0.97,
) -> DataFrame:
    """The ``k`` nearest rows by cosine for each row that ``is_query`` picks, the row itself left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal
    scores go by smaller id.  Null, empty and zero vectors, those holding null
    or non-finite components, and those of another length than most take no
    part.  With fewer rows than ``k`` all are returned.  Ids must be unique.

    Balanced clusters are fitted on about ``sample_rows`` vectors; every vector
    is put in the list of its nearest centroid and in those at most
    ``1 + copy_ratio`` times as far.  A query searches the lists within
    ``1 + search_ratio``.  How many neighbours these hold depends on how the
    vectors lie, so about 200 queries are compared with all vectors first, and
    the ratio is raised until the lists hold ``recall`` of their neighbours.
    Vectors without clusters may need all lists.  Equal vectors are one
    entry with their ``k + 1`` smallest ids, which are all that can be returned.
    Lists are searched in cells of bounded size.
    """
    vector = F.transform(vector_col, lambda v: v.cast("double"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("is_query"))
    rows = rows.where(_valid(F.col("vector")))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = store_for_run(rows.where(F.size("vector") == (width["width"] if width else 0)), "vectors")

    # Copies are thinned in 32 parts each, so that no task gets all copies of one vector.
    part = Window.partitionBy("vector", F.pmod("id", F.lit(32))).orderBy("id")
    few = rows.withColumn("place", F.row_number().over(part)).where(F.col("place") <= k + 1)
    ids = F.slice(F.array_sort(F.collect_list("id")), 1, k + 1)
    points = few.groupBy("vector").agg(ids.alias("ids")).select(F.col("ids")[0].alias("id"), "ids", "vector")
    points = store_for_run(points, "distinct-vectors")
    asked = rows.where("is_query")
    queries = asked.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector")

    n_points, n_queries = points.count(), queries.count()
    sample = hashed_sample(points.select("id", "vector"), "id", sample_rows).select("vector").toArrow()["vector"]
    if not len(sample):
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    sample = unit(_matrix(sample)).astype(np.float32)
    index = fit_lists(sample, min(math.ceil(n_points / list_rows), max(1, sample_rows // 16)))

    search_ratio = _ratio_for_recall(index, points, queries, k, copy_ratio, search_ratio, recall)

    def blocks(total: int, ratio: float) -> np.ndarray:
        """Blocks of about 4 * list_rows in each list, by the sample's share of the lists."""
        tried = sample[:2000]
        return np.maximum(1, np.ceil(index.lists(tried, ratio).mean(0) * total / (4 * list_rows))).astype(np.int64)

    across, down = blocks(n_points, copy_ratio), blocks(n_queries, search_ratio)
    cell = "list int, x int, y int, id long, "
    put = functools.partial(_list_batches, index=index, ratio=copy_ratio, own=across, other=down, first=True)
    ask = functools.partial(_list_batches, index=index, ratio=search_ratio, own=down, other=across, first=False)
    listed = points.mapInArrow(put, cell + "ids array<long>, vector array<double>").groupBy("list", "x", "y")
    asking = queries.mapInArrow(ask, cell + "vector array<double>").groupBy("list", "x", "y")
    search = functools.partial(_search_cell, keep=k + 1)
    found = listed.cogroup(asking).applyInArrow(lambda p, q: search(p, q), "query long, ids array<long>, score double")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.select("query", "score", F.explode("ids").alias("vec_id")).groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1).drop("rank")
    members = asked.join(queries.withColumnRenamed("id", "query"), "vector").select(F.col("id").alias("query_id"), "query")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        members.join(found, "query")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
