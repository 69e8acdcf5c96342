"""Near-duplicate texts by SimHash fingerprints and shared blocks of bits."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.components import connected_components
from offerlens.llm.words import spaced_words
from offerlens.session import store_for_run

SEED = 42

#: The texts of one fingerprint are dealt to this many parts, so a large group of copies spreads over tasks.
PARTS = 256


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a text.

    A bit is set if it is set in over half of the hashes of the text's word
    shingles, repeats included.  A text with fewer words is one shingle, and a
    text without words has fingerprint 0.
    """
    words = spaced_words(text)
    if not words:
        return 0
    short = len(words) < shingle_words
    runs = iter([words]) if short else zip(*(words[i:] for i in range(shingle_words)))
    ones, total = np.zeros(64, np.int64), 0
    while block := [xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in itertools.islice(runs, 1 << 16)]:
        ones += np.unpackbits(np.array(block, ">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(ones * 2 > total).view(">i8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [simhash(text.as_py(), shingle_words) for text in batch["text"]]
        yield pa.record_batch({"doc_id": batch["doc_id"], "bits": pa.array(prints, pa.int64())})


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """Masks that keep all but ``max_bits`` of the blocks, as signed 64-bit numbers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    kept = [sum(c) for c in itertools.combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in kept]


def linked_pairs(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Pairs (a, b) of ``id`` whose distinct ``bits`` differ in at most ``max_bits`` places.

    So close a pair agrees on at least ``blocks - max_bits`` of the blocks, so
    it meets under one of the masks.  With 8 blocks and 2 bits a mask leaves 16
    bits free, so no join key can hold more than 65,536 fingerprints.

    Both sides hold a row for each fingerprint and mask.  Spark estimates them
    by the fingerprints alone and would broadcast one, so a merge join is asked for.
    """
    masks = F.array(*[F.lit(m) for m in block_masks(blocks, max_bits)])
    keyed = prints.select("id", "bits", F.posexplode(masks).alias("mask_no", "mask")).select(
        "id", "bits", "mask_no", F.col("bits").bitwiseAND(F.col("mask")).alias("kept")
    )
    other = keyed.select(F.col("id").alias("id2"), F.col("bits").alias("bits2"), "mask_no", "kept")
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("bits2"))) <= max_bits
    pairs = keyed.join(other.hint("merge"), ["mask_no", "kept"]).where((F.col("bits") < F.col("bits2")) & near)
    return pairs.select(F.col("id").alias("a"), F.col("id2").alias("b"))


def hex_digits(bits: Column) -> Column:
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, blocks: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each document.

    ``component_id`` is the smallest id reachable over links between
    fingerprints that differ in at most ``max_bits`` bits.  Equal fingerprints
    are merged first, so a group of copies costs one row.  A missing or empty
    text has fingerprint 0 and is linked like any other; repeated rows stay
    repeated; an empty table gives an empty result.  Other columns are ignored.

    The stored fingerprints are small files of many rows, which Spark would
    collect on the driver for a broadcast, so merge joins are asked for.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    prints = source.mapInArrow(
        functools.partial(_fingerprint_batches, shingle_words=shingle_words), "doc_id long, bits long"
    )
    prints = store_for_run(prints, "fingerprints").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    parts = prints.groupBy("bits", "part").agg(F.min("doc_id").alias("id"))
    classes = parts.groupBy("bits").agg(F.min("id").alias("id"))
    groups = connected_components(linked_pairs(classes, max_bits, blocks))
    classes = classes.join(groups.hint("merge"), classes["id"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "id").alias("component_id")
    )
    named = parts.select("bits", "part").join(classes.hint("merge"), "bits")
    return prints.join(named.hint("merge"), ["bits", "part"]).select("doc_id", hex_digits(F.col("bits")).alias("fingerprint"), "component_id")
