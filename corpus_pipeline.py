"""Turns the documents table into training shards.

The stages run in order; each reads what the one before it wrote:

1. language: drop texts in none of the known languages;
2. near duplicates: keep the first document of each group;
3. benchmark: drop documents that hold passages of the benchmark;
4. mix: repeat or leave out documents so that the sources reach their weights;
5. shards: number the shard of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm import decontamination, language, mixing, sharding, simhash
from offerlens.session import store_for_run
from offerlens.sources.tables import read_table

SHARDS = 8


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; the declared language and the source count as evidence."""
    texts = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    found = language.identify_languages(texts, language.fit_profiles(docs))
    rejected = found.where(F.col("language") == language.UNKNOWN).select(F.col("id").alias("doc_id"))
    return docs.join(rejected, "doc_id", "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; repeated rows count once."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    spare = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").dropDuplicates()


def free_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no run of 10 words with a benchmark item."""
    overlap = decontamination.benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"), window=10)
    return docs.join(overlap.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, up to three times; rows that share an id are taken alike."""
    times = F.expr("max(taken div size)")
    mix = mixing.mix_sources(docs).where("taken > 0").groupBy("doc_id").agg(times.alias("times"))
    copies = mix.select(F.col("doc_id").alias("taken_id"), F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["taken_id"])).select(*[docs[c] for c in docs.columns])


def training_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the ``shard`` each belongs to."""
    return docs.withColumn("shard", sharding.shard_number(docs, SHARDS))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmark", free_of_benchmark),
    ("mix", weighted_sources),
    ("shards", training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_for_run(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
