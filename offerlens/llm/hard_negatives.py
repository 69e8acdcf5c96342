"""Hard negatives: rows of another label that score almost as high as a row of the anchor's own label."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.integer_vectors import integer_vectors, matrix
from offerlens.session import store_for_run

#: Rows of each side in one tile of anchors and candidates.
TILE_ROWS = 4096

#: Labels are dealt to this many groups when anchors look for rows of their own label.
LABEL_GROUPS = 64

LOWEST = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = 32) -> np.ndarray:
    """The product of two int64 matrices with seven products of quarters instead of eight.

    Odd sides are padded with zeros.  Integer sums are exact, so the result is that of the plain product.
    """
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= leaf:
        return np.einsum("ik,km->im", a, b)
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = strassen(a11 + a22, b11 + b22, leaf)
    p2 = strassen(a21 + a22, b11, leaf)
    p3 = strassen(a11, b12 - b22, leaf)
    p4 = strassen(a22, b21 - b11, leaf)
    p5 = strassen(a11 + a12, b22, leaf)
    p6 = strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


def highest(scores: np.ndarray, allowed: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``keep`` highest allowed scores of each row, equal ones by smaller column."""
    left = np.where(allowed, scores, LOWEST)
    every = np.arange(len(left))
    rows, columns = [], []
    for _ in range(min(keep, left.shape[1])):
        column = left.argmax(1)
        found = left[every, column] > LOWEST
        rows.append(every[found])
        columns.append(column[found])
        left[every, column] = LOWEST
    return (np.concatenate(rows), np.concatenate(columns)) if rows else (every[:0], every[:0])


def _tile_scores(anchors: pa.Table, rows: pa.Table, height: int = 256):
    """Slices of the anchors with their scores against all rows of the tile."""
    if not anchors.num_rows or not rows.num_rows:
        return
    y = np.ascontiguousarray(matrix(rows["vector"]).T)
    for start in range(0, anchors.num_rows, height):
        part = anchors.slice(start, height)
        yield part, strassen(matrix(part["vector"]), y)


def _labels(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Equal numbers for equal labels of the two tables."""
    both = pa.chunked_array([*anchors["label"].chunks, *rows["label"].chunks]).combine_chunks()
    numbers = both.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    return numbers[: anchors.num_rows], numbers[anchors.num_rows :]


def _concatenated(found: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.concat_tables([schema.empty_table(), *(pa.table(part, schema) for part in found)])


POSITIVES = pa.schema({"anchor": pa.int64(), "positive": pa.int64(), "positive_score": pa.int64()})


def _tile_positives(anchors: pa.Table, rows: pa.Table, keep: int) -> pa.Table:
    """The best rows of an anchor's own label in one tile."""
    rows, found = rows.sort_by("id"), []
    ids, (own, other) = rows["id"].to_numpy(), _labels(anchors, rows)
    at = 0
    for part, scores in _tile_scores(anchors, rows):
        anchor = part["id"].to_numpy()
        same = (own[at : at + len(anchor), None] == other) & (anchor[:, None] != ids)
        row, column = highest(scores, same, keep)
        found.append({"anchor": anchor[row], "positive": ids[column], "positive_score": scores[row, column]})
        at += len(anchor)
    return _concatenated(found, POSITIVES)


NEGATIVES = pa.schema([*POSITIVES, pa.field("negative", pa.int64()), pa.field("negative_score", pa.int64())])


def _tile_negatives(anchors: pa.Table, rows: pa.Table, keep: int, low: int, high: int) -> pa.Table:
    """The best rows of other labels in one tile whose score lies in the window below each positive's score."""
    rows, found = rows.sort_by("id"), []
    ids, (own, other) = rows["id"].to_numpy(), _labels(anchors, rows)
    at = 0
    for part, scores in _tile_scores(anchors, rows):
        anchor, differs = part["id"].to_numpy(), own[at : at + part.num_rows, None] != other
        positives = part["positives"].to_pylist()
        for place in range(max(map(len, positives))):
            has = np.array([place < len(p) for p in positives])
            positive = np.array([(p[place]["positive"], p[place]["positive_score"]) if place < len(p) else (0, 0) for p in positives], np.int64)
            near = (low * positive[:, 1:] <= 100 * scores) & (100 * scores <= high * positive[:, 1:])
            row, column = highest(scores, differs & near & has[:, None], keep)
            found.append(
                {
                    "anchor": anchor[row],
                    "positive": positive[row, 0],
                    "positive_score": positive[row, 1],
                    "negative": ids[column],
                    "negative_score": scores[row, column],
                }
            )
        at += part.num_rows
    return _concatenated(found, NEGATIVES)


def _tiles(anchors: DataFrame, rows: DataFrame, group: Column, groups: int):
    """Both tables dealt to tiles of about ``TILE_ROWS`` by ``TILE_ROWS``, so that all of a group meet.

    Each row is copied once for every block of the other side.
    """
    def blocks(side: DataFrame) -> Column:
        counts = dict(side.groupBy(group.alias("group")).count().collect())
        return F.array(*[F.lit(-(-counts.get(g, 0) // TILE_ROWS)) for g in range(groups)])[F.col("group")]

    down, across = blocks(anchors), blocks(rows)

    def dealt(side: DataFrame, own: Column, other: Column, names: tuple[str, str]) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.greatest(own, F.lit(1))).cast("int")
        copies = F.explode(F.when(other > 0, F.sequence(F.lit(0), (other - 1).cast("int"))))
        return side.withColumn("group", group).select("*", block.alias(names[0]), copies.alias(names[1])).groupBy("group", "x", "y")

    return dealt(anchors, down, across, ("x", "y")), dealt(rows, across, down, ("y", "x"))


def _first(found: DataFrame, key: list[str], order: list, keep: int) -> DataFrame:
    """The best ``keep`` of the rows that the tiles kept for each key, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= keep)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    A row's score is its inner product with the anchor, in whole numbers after ``scale``.  The positives are
    the ``positives`` best other rows of the anchor's label.  For each, the ``negatives`` best rows of other
    labels are returned that score between the two percentages ``window`` of the positive's score.  Equal
    scores go by smaller id.  Where fewer rows qualify, all are returned, and none for a positive whose score
    is below zero.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.  ``is_anchor`` is a condition on ``id``.  Rows without a label and vectors that
    ``integer_vectors`` leaves out take no part.  Of rows with the same id only one counts, that with the
    smallest label and vector.  An empty table gives an empty result; other columns are ignored.

    Anchors and rows meet in tiles of bounded size: once for the positives, where only rows of the same group
    of labels meet, and once for the negatives.  Each tile keeps the best few rows of an anchor, and these are
    merged over all tiles.
    """
    rows, _ = integer_vectors(vectors.where(F.col(label_col).isNotNull()), scale, id_col, vector_col, label_col, headroom=100)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rows = store_for_run(rows, "candidates")
    anchors = rows.where(is_anchor)

    by_label = _tiles(anchors, rows, F.pmod(F.xxhash64("label"), F.lit(LABEL_GROUPS)).cast("int"), LABEL_GROUPS)
    search = functools.partial(_tile_positives, keep=positives)
    found = by_label[0].cogroup(by_label[1]).applyInArrow(lambda a, b: search(a, b), "anchor long, positive long, positive_score long")
    best = _first(found, ["anchor"], [F.desc("positive_score"), "positive"], positives)
    best = best.groupBy("anchor").agg(F.collect_list(F.struct("positive", "positive_score")).alias("positives"))
    asking = store_for_run(anchors.join(best, anchors["id"] == best["anchor"]).drop("anchor"), "anchors")

    everywhere = _tiles(asking, rows, F.lit(0), 1)
    mine = functools.partial(_tile_negatives, keep=negatives, low=window[0], high=window[1])
    kept = "anchor long, positive long, positive_score long, negative long, negative_score long"
    found = everywhere[0].cogroup(everywhere[1]).applyInArrow(lambda a, b: mine(a, b), kept)
    best = _first(found, ["anchor", "positive"], [F.desc("negative_score"), "negative"], negatives)
    return best.select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("negative").alias("negative_id"),
        "positive_score",
        "negative_score",
    )
