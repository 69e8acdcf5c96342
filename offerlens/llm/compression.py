"""Vector codes: each part of a vector is replaced by the number of its nearest codebook entry."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.integer_vectors import integer_vectors, matrix
from offerlens.session import store_for_run

#: Rows of one label are dealt to this many parts when errors are summed, as a label can hold a large share of all rows.
PARTS = 64


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Parts of at most ``bits`` bits, lowest first, that add up to ``x`` when each is shifted back to its place."""
    found = []
    while x.size and np.abs(x).max() >= 1 << bits:
        found.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*found, x.astype(np.float64)]


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Dot products of the rows of two int64 matrices, exact as long as the results fit in 64 bits.

    BLAS multiplies only floating-point numbers, which are exact up to 2^53.  So the numbers are cut into
    limbs small enough for every sum of products to stay below that, and the products of limbs are put
    together again as integers.  Small numbers have a single limb and cost a single product.
    """
    bits = (53 - max(1, x.shape[1]).bit_length()) // 2
    total = np.zeros((len(x), len(y)), np.int64)
    for i, a in enumerate(limbs(x, bits)):
        for j, b in enumerate(limbs(y, bits)):
            if (i + j) * bits < 64:
                total += (a @ b.T).astype(np.int64) << ((i + j) * bits)
    return total


def nearest_entries(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest entry (the first of equally near ones) and its squared distance."""
    gaps = (entries * entries).sum(1) - 2 * exact_products(x, entries)
    nearest = gaps.argmin(1)
    return nearest, gaps[np.arange(len(x)), nearest] + (x * x).sum(1)


def _blocks(batches: Iterator[pa.RecordBatch], rows: int = 4096) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _part_sums(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Number and sum of the vector parts nearest to each entry, over all rows of a task."""
    sums = [np.zeros_like(book) for book in books]
    counts = [np.zeros(len(book), np.int64) for book in books]
    edges = np.cumsum([0, *(book.shape[1] for book in books)])
    for block in _blocks(batches):
        x = matrix(block["vector"])
        for part, (start, end) in enumerate(pairwise(edges)):
            nearest, _ = nearest_entries(x[:, start:end], books[part])
            np.add.at(sums[part], nearest, x[:, start:end])
            counts[part] += np.bincount(nearest, minlength=len(counts[part]))
    for part, count in enumerate(counts):
        used = count.nonzero()[0]
        yield pa.record_batch(
            {
                "part": pa.array(np.full(len(used), part, np.int32)),
                "entry": pa.array(used.astype(np.int32)),
                "rows": pa.array(count[used]),
                "sums": pa.array(list(sums[part][used]), pa.list_(pa.int64())),
            }
        )


def _code_batches(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    edges = np.cumsum([0, *(book.shape[1] for book in books)])
    for block in _blocks(batches):
        x = matrix(block["vector"])
        found = [nearest_entries(x[:, start:end], book) for book, (start, end) in zip(books, pairwise(edges))]
        codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.int32)
        error = sum(distance for _, distance in found)
        columns = [block["id"], block["label"], pa.array(list(codes), pa.list_(pa.int32())), pa.array(error)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "label", "codes", "error"])


def _moved(books: list[np.ndarray], rows: DataFrame) -> list[np.ndarray]:
    """The codebooks after each entry has moved to the mean of its parts; entries without any stay."""
    widest = max(book.shape[1] for book in books)
    partial = rows.select("vector").mapInArrow(functools.partial(_part_sums, books=books), "part int, entry int, rows long, sums array<long>")
    total = partial.groupBy("part", "entry").agg(
        F.sum("rows").alias("rows"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(widest)]).alias("sums")
    )
    books = [book.copy() for book in books]
    for row in total.collect():  # one row per codebook entry
        book = books[row["part"]]
        book[row["entry"]] = np.array(row["sums"][: book.shape[1]], np.int64) // row["rows"]
    return books


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, list[np.ndarray]]:
    """The code of each vector, and the codebook of each part.

    Returns ``id``, ``label``, ``codes`` (an entry number for each part) and ``error`` (the squared distances
    between the parts and their entries, summed), all in whole numbers after ``scale``.  The codebooks start
    as the vectors with the smallest ids and move to the means of their parts in each round.

    Vectors that ``integer_vectors`` leaves out get no code.  Repeated rows stay repeated and get equal codes;
    a missing label is kept; with fewer rows than ``entries`` the codebooks are as short; an empty table gives
    an empty result and no codebooks.  Other columns are ignored.
    """
    rows, length = integer_vectors(vectors, scale, id_col, vector_col, label_col, headroom=4)
    coded = f"id long, label {rows.schema['label'].dataType.simpleString()}, codes array<int>, error long"
    if not length:
        return rows.sparkSession.createDataFrame([], coded), []
    first = matrix(rows.orderBy("id", "vector").limit(entries).select("vector").toArrow()["vector"])
    edges = [length * i // parts for i in range(parts + 1)]
    books = [first[:, start:end] for start, end in pairwise(edges)]
    for _ in range(rounds):
        books = _moved(books, rows)
    return rows.mapInArrow(functools.partial(_code_batches, books=books), coded), books


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``, the ``error`` summed over all rows of the same label; rows without a label are one group."""
    coded = store_for_run(coded.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS))), "vector-codes")
    partial = coded.groupBy("label", "part").agg(F.sum("error").alias("label_error"))
    total = partial.groupBy("label").agg(F.sum("label_error").alias("label_error"))
    named = partial.select("label", "part").join(total.withColumnRenamed("label", "same"), F.col("label").eqNullSafe(F.col("same")))
    named = named.select(F.col("label").alias("same"), F.col("part").alias("same_part"), "label_error")
    match = F.col("label").eqNullSafe(F.col("same")) & (F.col("part") == F.col("same_part"))
    return coded.join(named, match).drop("same", "same_part", "part")
