"""Approximate feed statistics with bounded error and bounded memory.

* distinct counts use HyperLogLog++ (``approx_count_distinct``);
* quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``);
* heavy hitters use Spark's frequent-items sketch (``approx_top_k``);
* near-duplicate descriptions use MinHash signatures and LSH banding, with
  the exact Jaccard similarity computed for the candidate pairs only.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.fields import pay_bounds
from offerlens.functions.text import clean_list, fold_key
from offerlens.session import store_for_run

# The MinHash helper below runs in Python workers; ship it with the
# tasks so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CATEGORY = "job_category"


def approx_distinct_companies_by_category(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct recruiting companies per category (HyperLogLog++, ~1% std error)."""
    keyed = raw.select(CATEGORY, fold_key("company_name").alias("k")).where(
        F.col(CATEGORY).isNotNull() & F.col("k").isNotNull()
    )
    return keyed.groupBy(CATEGORY).agg(F.approx_count_distinct("k", rsd).alias("companies"))


def approx_distinct_urls_by_day(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct offer URLs crawled per UTC day (HyperLogLog++, ~0.5% std error)."""
    return (
        raw.select(F.to_date("crawled_at").alias("day"), "job_url")
        .groupBy("day")
        .agg(F.approx_count_distinct("job_url", rsd).alias("urls"))
    )


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_salary_quantiles(offers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Deciles and quartiles of the lower yearly salary per category.

    ``percentile_approx`` returns stored values with a rank error of at most
    ``1 / accuracy`` of the group size, in memory bounded by ``accuracy``.
    """
    low, _ = pay_bounds(F.col("salary"))
    base = offers.select(CATEGORY, low.alias("v")).where(F.col(CATEGORY).isNotNull() & F.col("v").isNotNull())
    agg = base.groupBy(CATEGORY).agg(
        F.percentile_approx("v", list(QUANTILES), accuracy).alias("q"), F.count(F.lit(1)).alias("n")
    )
    names = ["p10", "p25", "p50", "p75", "p90"]
    return agg.select(CATEGORY, *[F.col("q")[i].alias(n) for i, n in enumerate(names)], "n")


def approx_top_skills(raw: DataFrame, n: int = 20, counters: int = 10_000) -> DataFrame:
    """Estimated ``n`` most mentioned skills in one pass with bounded memory.

    Spark's frequent-items sketch keeps about ``counters`` skills for each task and merges them.  An estimate
    is off by at most ``3.5 / counters`` of all mentions, and by nothing while all skills fit.
    """
    lines = raw.select("offer_seq", "skills").dropDuplicates(["offer_seq"])
    mentions = lines.select(F.explode(clean_list("skills")).alias("skill"))
    top = mentions.agg(F.call_function("approx_top_k", "skill", F.lit(n), F.lit(counters)).alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("skill"), F.col("count").alias("mentions"))


# ---------------------------------------------------------------------------
# Near-duplicate descriptions
# ---------------------------------------------------------------------------

def _minhash_params(num_hashes: int, seed: int = 20240611):
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63 - 1, size=num_hashes, dtype=np.int64).astype(np.uint64) | np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=num_hashes, dtype=np.int64).astype(np.uint64)
    return a, b


def _signature_udf(num_hashes: int, chunk_cells: int = 1 << 22):
    """Pandas UDF: array of 64-bit shingle hashes -> MinHash signature.

    Hash ``i`` of ``x`` is the top 32 bits of ``a_i * x + b_i`` in wrapping
    64-bit arithmetic (multiply-shift hashing).  Rows are processed in
    chunks of at most ``chunk_cells`` shingle-hash products, so memory stays
    bounded whatever the batch or description size.
    """
    a, b = _minhash_params(num_hashes)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def signature(hashes: pd.Series) -> pd.Series:
        arrays = [np.asarray(h if h is not None else [], dtype=np.int64).view(np.uint64) for h in hashes]
        out: list = [None] * len(arrays)
        start = 0
        while start < len(arrays):
            stop, cells = start, 0
            while stop < len(arrays) and (stop == start or cells + arrays[stop].size * num_hashes <= chunk_cells):
                cells += arrays[stop].size * num_hashes
                stop += 1
            sizes = np.array([x.size for x in arrays[start:stop]])
            nonempty = np.nonzero(sizes)[0]
            if nonempty.size:
                flat = np.concatenate([arrays[start + k] for k in nonempty])
                with np.errstate(over="ignore"):
                    hv = (flat[:, None] * a[None, :] + b[None, :]) >> np.uint64(32)
                offsets = np.concatenate(([0], np.cumsum(sizes[nonempty])[:-1]))
                mins = np.minimum.reduceat(hv, offsets, axis=0).astype(np.int64)
                for row, k in zip(mins, nonempty):
                    out[start + k] = row.tolist()
            start = stop
        return pd.Series(out, dtype=object)

    return signature


def description_shingles(current: DataFrame, k: int = 5) -> DataFrame:
    """(job_url, shingles) with the set of ``k``-word shingles of each description.

    Text: elements joined by a space, every ``<...>`` removed, lower-cased;
    words are maximal runs of letters or digits.  Offers with fewer than ``k``
    words are left out.
    """
    text = F.lower(F.regexp_replace(F.array_join("description", " "), "<[^>]*>", ""))
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
    with_words = current.select("job_url", words.alias("w")).where(F.size("w") >= k)
    shingles = F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), F.size("w") - k + 1),
            lambda i: F.array_join(F.slice("w", i, k), " "),
        )
    )
    return with_words.select("job_url", shingles.alias("shingles"))


def shingle_hashes(current: DataFrame, k: int = 5) -> DataFrame:
    """(job_url, hs): the sorted distinct 64-bit hashes of each description's ``k``-word shingles.

    Words are hashed once, and a shingle's hash is the hash of its ``k`` word
    hashes, so no shingle text is ever built.  Same text rules as
    ``description_shingles``.
    """
    text = F.lower(F.regexp_replace(F.array_join("description", " "), "<[^>]*>", ""))
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
    with_words = current.select("job_url", F.transform(words, lambda w: F.xxhash64(w)).alias("wh"))
    with_words = with_words.where(F.size("wh") >= k)
    hs = F.array_sort(
        F.array_distinct(
            F.transform(F.sequence(F.lit(1), F.size("wh") - k + 1), lambda i: F.xxhash64(F.slice("wh", i, k)))
        )
    )
    return with_words.select("job_url", hs.alias("hs"))


def _sketch(signature: Column, num_hashes: int) -> Column:
    """The last 4 bits of each MinHash value, 16 values to a number."""
    words = [F.slice(signature, i, 16) for i in range(1, num_hashes + 1, 16)]
    packed = lambda word, h: F.shiftleft(word, 4).bitwiseOR(h.bitwiseAND(F.lit(15)))
    return F.array(*[F.aggregate(w, F.lit(0).cast("long"), packed) for w in words])


def _differing(x: str, y: str, num_hashes: int) -> Column:
    """In how many MinHash values two sketches differ."""
    total = F.lit(0)
    for i in range(math.ceil(num_hashes / 16)):
        bits = F.get(x, F.lit(i)).bitwiseXOR(F.get(y, F.lit(i)))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        total += F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def _most_differing(threshold: float, num_hashes: int) -> int:
    """Values in which sets of similarity ``threshold`` differ, and 5 standard deviations more."""
    p = (1 - threshold) * 15 / 16
    return math.ceil(num_hashes * p + 5 * math.sqrt(num_hashes * p * (1 - p)))


def _group_pairs(rows: DataFrame, keys: list[str], member: str, part_rows: int, sketch: str | None = None) -> DataFrame:
    """Pairs ``a < b`` of different members of each group, with their sketches if these are named.

    A group of more than ``part_rows`` rows is dealt to several parts by one side, and the other side goes to all of
    them, so that no task pairs a whole large group.
    """
    parts = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
    parts = parts.select(*keys, F.ceil(F.col("n") / part_rows).cast("int").alias("parts"))
    rows = rows.join(parts, keys)
    extra = [[F.col(sketch).alias(f"sketch_{side}")] if sketch else [] for side in "ab"]
    left = rows.select(*keys, F.col(member).alias("a"), *extra[0], F.pmod(F.xxhash64(member), F.col("parts")).cast("int").alias("part"))
    right = rows.select(*keys, F.col(member).alias("b"), *extra[1], F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return left.join(right.hint("merge"), [*keys, "part"]).where("a < b").drop(*keys, "part")


def near_duplicate_descriptions(
    current: DataFrame,
    threshold: float = 0.8,
    bands: int = 16,
    rows_per_band: int = 4,
    k: int = 5,
    part_rows: int = 2000,
) -> DataFrame:
    """Pairs of different URLs whose descriptions are near copies.

    Identical shingle sets are grouped first, so a description copied under
    many URLs is compared once.  Each set gets a MinHash
    signature of ``bands * rows_per_band`` values; sets that agree on a whole
    band become candidates.  With 16 bands of 4 rows a pair with Jaccard
    similarity 0.9 is a candidate with probability above 0.99999 (and one
    at 0.7 with probability 0.99).

    Among many texts most candidates are unlike.  Sketches of their signatures
    refute these where they meet, and keep a pair at ``threshold`` with
    probability above 0.9999.  Only the others fetch their 64-bit shingle-hash
    sets; they are scored with the Jaccard similarity of these (exact unless
    two shingles collide) and kept at or above ``threshold``.  Groups of over
    ``part_rows`` equal texts or equal bands are paired by several tasks.

    ``job_url`` must be unique, as it is among current offers.
    """
    num_hashes = bands * rows_per_band
    signed = shingle_hashes(current, k).select("job_url", "hs", _signature_udf(num_hashes)("hs").alias("sig"))
    buckets = [F.xxhash64(F.slice("sig", i * rows_per_band + 1, rows_per_band)) for i in range(bands)]
    hashed = signed.select(
        "job_url", "hs", F.xxhash64("hs").alias("gid"), F.array(*buckets).alias("buckets"), _sketch(F.col("sig"), num_hashes).alias("sketch")
    )
    hashed = store_for_run(hashed, "description-shingles")
    # URL membership stays in rows; each distinct shingle set is compared once.
    members = hashed.select("gid", "job_url")
    sets = hashed.select("gid", "buckets", "sketch").dropDuplicates(["gid"])
    band_keys = sets.select("gid", "sketch", F.posexplode("buckets").alias("band", "bucket"))
    met = _group_pairs(band_keys, ["band", "bucket"], "gid", part_rows, "sketch")
    met = met.where(_differing("sketch_a", "sketch_b", num_hashes) <= _most_differing(threshold, num_hashes))
    candidates = store_for_run(met.select(F.col("a").alias("g1"), F.col("b").alias("g2")).distinct(), "description-pairs")
    needed = candidates.select(F.explode(F.array("g1", "g2")).alias("gid")).distinct()
    texts = hashed.select("gid", "hs").join(needed, "gid", "left_semi").dropDuplicates(["gid"])
    scored = (
        candidates.join(texts.select(F.col("gid").alias("g1"), F.col("hs").alias("h1")), "g1")
        .join(texts.select(F.col("gid").alias("g2"), F.col("hs").alias("h2")), "g2")
        .select(
            "g1",
            "g2",
            (F.size(F.array_intersect("h1", "h2")) / F.size(F.array_union("h1", "h2"))).alias("similarity"),
        )
        .where(F.col("similarity") >= threshold)
    )
    # Pairs across two similar sets, plus pairs inside one set of identical texts.
    across = (
        scored.join(members.withColumnRenamed("gid", "g1").withColumnRenamed("job_url", "x"), "g1")
        .join(members.withColumnRenamed("gid", "g2").withColumnRenamed("job_url", "y"), "g2")
        .select("x", "y", "similarity")
    )
    inside = _group_pairs(members, ["gid"], "job_url", part_rows)
    inside = inside.select(F.col("a").alias("x"), F.col("b").alias("y"), F.lit(1.0).alias("similarity"))
    pairs = across.unionByName(inside).where(F.col("x") != F.col("y"))
    return pairs.select(F.least("x", "y").alias("url_a"), F.greatest("x", "y").alias("url_b"), "similarity")
