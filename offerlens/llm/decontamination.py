"""Benchmark passages inside documents, found by winnowing fingerprints."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.words import WordHashes, alphanumeric_words, gram_hashes
from offerlens.session import store_for_run

#: The map of benchmark fingerprints has 2^26 bits, 8 MB, whatever the benchmark's size.
MAP_BITS = 1 << 26

PRINT_TYPE = "array<struct<window: int, hash: long, pos: int, before: array<string>, gram: array<string>, after: array<string>>>"


def winnow(hashes: np.ndarray, span: int) -> np.ndarray:
    """Positions of the smallest hash in each run of ``span`` hashes, the first of equals."""
    if len(hashes) < span:
        return np.empty(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(hashes, span)
    return np.unique(runs.argmin(1) + np.arange(len(runs)))


def _prints(words: list[bytes], hashes: np.ndarray, window: int, gram: int, known: np.ndarray | None) -> list[dict]:
    """The winnowed grams of one text for windows of ``window`` words, with the words around them."""
    grams = gram_hashes(hashes, gram)
    at = winnow(grams, window - gram + 1)
    if known is not None and len(at):
        slot = grams[at] & np.uint64(MAP_BITS - 1)
        at = at[(known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    reach = window - gram
    return [
        {
            "window": window,
            "hash": int(grams[i].view(np.int64)),
            "pos": int(i),
            "before": words[max(0, i - reach) : i][::-1],
            "gram": words[i : i + gram],
            "after": words[i + gram : i + gram + reach],
        }
        for i in at
    ]


def _print_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, windows: list[int] | None, window: int, gram: int, known: Broadcast | None
) -> Iterator[pa.RecordBatch]:
    """Word count and fingerprints of each text.

    ``windows`` lists the window lengths to look for; None means that each
    text is a benchmark item, whose own length decides.
    """
    memo = WordHashes()
    bits = known.value if known else None
    for batch in batches:
        counts, prints = [], []
        for text in batch["text"]:
            words = alphanumeric_words(text.as_py())
            lengths = windows if windows is not None else [min(window, len(words))] if words else []
            hashes = memo.of(words)
            counts.append(len(words))
            prints.append([p for n in lengths for p in _prints(words, hashes, n, min(gram, n), bits)])
        yield pa.record_batch([batch["id"], pa.array(counts, pa.int64()), pa.array(prints, schema.field(2).type)], schema)


def _fingerprints(texts: DataFrame, id_col: str, text_col: str, **how) -> DataFrame:
    word_list = pa.list_(pa.string())
    fields = {"window": pa.int32(), "hash": pa.int64(), "pos": pa.int32(), "before": word_list, "gram": word_list, "after": word_list}
    schema = pa.schema({"id": pa.int64(), "n_words": pa.int64(), "prints": pa.list_(pa.struct(list(fields.items())))})
    source = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return source.mapInArrow(
        functools.partial(_print_batches, schema=schema, **how), f"id long, n_words long, prints {PRINT_TYPE}"
    )


def _fingerprint_map(items: DataFrame) -> np.ndarray:
    """One bit for each benchmark fingerprint, by its lowest 26 bits.

    Spark builds it in pieces of 4 KB, so at most 8 MB reach the driver.
    """
    slot = F.col("hash").bitwiseAND(F.lit(MAP_BITS - 1))
    piece_bits = 8 * 4096
    pieces = (
        items.select(slot.alias("slot"))
        .groupBy(F.floor(F.col("slot") / piece_bits).alias("piece"))
        .agg(F.bitmap_construct_agg(F.col("slot") % piece_bits).alias("bits"))
    )
    known = np.zeros(MAP_BITS // 8, np.uint8)
    for piece, bits in pieces.toLocalIterator():
        known[piece * 4096 : piece * 4096 + len(bits)] = np.frombuffer(bits, np.uint8)
    return known


def _shared(x: str, y: str) -> Column:
    """How many words two lists share from their start on."""
    equal = F.zip_with(x, y, lambda a, b: F.coalesce(a == b, F.lit(False)))
    first = F.array_position(equal, False)
    return F.when(first == 0, F.size(equal)).otherwise(first - 1).cast("int")


def _covered(spans: Column) -> Column:
    """How many words the union of (start, end) spans covers."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))

    def add(acc: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], acc["end"]))
        return F.struct((acc["words"] + new).alias("words"), F.greatest(acc["end"], span["end"]).alias("end"))

    return F.aggregate(F.array_sort(spans), start, add)["words"]


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """What each document shares with the items of a benchmark.

    A document word is hit if it lies in an occurrence of ``window``
    consecutive words of an item, or of a whole shorter item.  Both sides keep
    the smallest hash of ``gram`` words in every window, so each occurrence has
    a fingerprint in common with its item.  Fingerprints are joined, and each
    match is extended word by word to the left and right.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``
    (of the sorted, comma-joined item ids) and ``contaminated``.  A missing or
    empty text has no words.  Repeated items count once by id.  An empty
    benchmark leaves all documents clean.  Ids must be unique among documents:
    rows that repeat an id are taken together, with the words of the longest.
    """
    how = {"window": window, "gram": gram}
    items = _fingerprints(benchmark, item_col, text_col, windows=None, known=None, **how)
    items = store_for_run(items.select("id", F.inline("prints")).withColumnRenamed("id", "item_id"), "benchmark")
    windows = sorted(r[0] for r in items.select("window").distinct().collect())
    known = docs.sparkSession.sparkContext.broadcast(_fingerprint_map(items))
    prints = _fingerprints(docs, id_col, text_col, windows=windows, known=known, **how)

    found = prints.select("id", "n_words", F.inline_outer("prints"))
    # A text without fingerprints gets a key that matches none, so such rows don't meet in one task.
    found = found.withColumns({"window": F.coalesce("window", F.lit(0)), "hash": F.coalesce("hash", "id")})
    theirs = items.select("item_id", "window", "hash", *[F.col(c).alias(f"item_{c}") for c in ("before", "gram", "after")])
    met = found.join(theirs, ["window", "hash"], "left")
    left, right = _shared("before", "item_before"), _shared("after", "item_after")
    real = (F.col("gram") == F.col("item_gram")) & (left + F.size("gram") + right >= F.col("window"))
    span = F.struct((F.col("pos") - left).alias("start"), (F.col("pos") + F.size("gram") + right).alias("end"))
    per_doc = (
        met.select("id", "n_words", F.when(real, span).alias("span"), F.when(real, F.col("item_id").cast("string")).alias("item"))
        .groupBy("id")
        .agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"), F.collect_set("item").alias("items"))
    )
    n_hit = _covered(F.col("spans")).cast("long")
    return per_doc.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
