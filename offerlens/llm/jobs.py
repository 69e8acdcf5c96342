"""Corpus jobs: each applies one operator to its whole table, with production settings.

The data folder holds ``documents``, ``embeddings``, ``pages``, ``benchmark``
and ``labels`` as Parquet tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import compression, decontamination, language, mixing, neighbours, personal_data, quality, rendering, set_join, sharding, simhash, url_rules
from offerlens.sources.tables import read_table

#: Language sections of the example hosts that the crawl takes or leaves.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
SHARDS = 8


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings for every fiftieth one."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources by weights 1, 2, 3 takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each web page, from its text, markup, host and address suffix."""
    profiles = language.fit_profiles(read_table(spark, folder, "documents"))
    unseen = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
    texts = read_table(spark, folder, "pages").select(
        F.col("page_id").alias("id"),
        F.regexp_replace("html", unseen, " ").alias("text"),
        F.regexp_extract("html", r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z-]+)""", 1).alias("declared"),
        url_rules.url_host_path(F.coalesce("url", F.lit("")))[0].alias("host"),
    )
    return language.identify_languages(texts, profiles).withColumnRenamed("id", "page_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of each web page."""
    return rendering.render_pages(read_table(spark, folder, "pages"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and digest of the exact matches, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_tagger(docs))
    counts = [personal_data.count_of("base", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    spans = personal_data.span_list
    return found.select("doc_id", *counts, F.sha2(spans("base"), 256).alias("base_sha256"), spans("spans").alias("spans"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark items, in runs of 10 words."""
    return decontamination.benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document in 8 shards of nearly equal bytes."""
    rows = sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a quarter of the documents is held out from training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    scores = quality.fit_quality(docs.join(labels, "doc_id"))
    return quality.score_quality(docs, scores).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl may keep each page, by its address."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), URL_RULES, url_rules.blocked_domains())


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of three-word shingles and group of similar sets of each document."""
    return set_join.similar_sets(read_table(spark, folder, "documents"), shingle_words=3, percent=90)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of the embeddings, with their errors and a digest of the codebooks."""
    coded, books = compression.compress_vectors(read_table(spark, folder, "embeddings"), parts=4, entries=256, rounds=4, scale=1024)
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    digits = F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0"))
    return compression.with_label_errors(coded).select(
        F.col("id").alias("vec_id"),
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
