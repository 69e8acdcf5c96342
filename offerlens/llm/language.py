"""Language of web texts from several kinds of evidence."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.sampling import hashed_sample_of_each
from offerlens.llm.words import byte_grams
from offerlens.session import store_for_run

#: The language of texts that look like none of the known ones.
UNKNOWN = "und"

GRAM, BUCKETS = 3, 1 << 14

#: A long text counts as this many independent letter groups, as neighbouring ones depend on each other.
MOST_GRAMS = 40

#: Lower-cases A-Z and turns all other ASCII characters into spaces.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())


@dataclass(frozen=True)
class Profiles:
    """Log-likelihood of each hashed letter group in each language; the last language is unknown."""

    languages: list[str]
    table: np.ndarray


def letter_groups(text: bytes | None) -> np.ndarray:
    """Counts of the byte triples of a text, words set apart by single spaces."""
    words = (text or b"").translate(LETTERS).split()
    return byte_grams(b" " + b" ".join(words) + b" ", GRAM, BUCKETS) if words else np.zeros(BUCKETS, np.int64)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            counts[lang] = counts.get(lang, 0) + letter_groups(text.as_py())
    for lang, n in counts.items():
        at = np.flatnonzero(n)
        yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "slot": at.astype(np.int32), "n": n[at]})


def fit_profiles(labelled: DataFrame, sample_rows: int = 4000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Profiles of the languages named in ``lang_col``, from about ``sample_rows`` rows of each."""
    rows = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("text")
    )
    sample = hashed_sample_of_each(rows, "lang", "id", sample_rows)
    counts = sample.select("lang", "text").mapInArrow(_count_batches, "lang string, slot int, n long")
    totals = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(totals["lang"].unique())
    table = np.zeros((BUCKETS, len(languages) + 1), np.float64)
    for i, lang in enumerate(languages):
        own = totals[totals["lang"] == lang]
        table[own["slot"], i] = own["n"]
    table += 0.5
    return Profiles([*languages, UNKNOWN], np.log(table / table.sum(0)).astype(np.float32))


def _read_batches(batches: Iterator[pa.RecordBatch], profiles: Profiles) -> Iterator[pa.RecordBatch]:
    """Log-likelihoods of each text, and what the text alone says about its language."""
    size = len(profiles.languages)
    for batch in batches:
        fit = np.zeros((batch.num_rows, size), np.float64)
        for i, text in enumerate(batch["text"]):
            counts = letter_groups(text.as_py())
            if total := int(counts.sum()):
                at = np.flatnonzero(counts)
                fit[i] = counts[at] @ profiles.table[at] * (min(total, MOST_GRAMS) / total)
        belief = np.exp(fit - fit.max(1, keepdims=True))
        belief /= belief.sum(1, keepdims=True)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(v.ravel()), size).cast(pa.list_(pa.float64())) for v in (fit, belief)]
        columns = [batch[c] for c in ("id", "declared", "host", "suffix")]
        yield pa.RecordBatch.from_arrays([*columns, *lists], ["id", "declared", "host", "suffix", "fit", "belief"])


def identify_languages(texts: DataFrame, profiles: Profiles, trust: float = 20.0) -> DataFrame:
    """``id``, ``language``, ``probability`` and ``text_language`` for each row of ``texts``.

    ``texts`` has ``id``, ``text``, ``declared`` (the language its markup
    names) and ``host``.  Bayes' rule joins three kinds of evidence:

    - the likelihood of the text's letter groups in each language;
    - how often texts of that language declare this one, counted over all rows;
    - the languages of the host's other texts.  ``trust`` texts' worth of the
      same counts over the host's address suffix smooths them, and those over all rows
      smooth the suffix's.

    ``text_language`` is what the text alone says.  A text without letters is
    ``und``, whatever else is known.  Null or empty evidence counts as missing
    and changes nothing.  Repeated rows stay; an empty table gives an empty result.
    """
    size = len(profiles.languages)
    code = F.nullif(F.regexp_extract(F.lower("declared"), "^[a-z]{2,3}", 0), F.lit(""))
    host = F.nullif(F.lower("host"), F.lit(""))
    rows = texts.select(
        "id",
        F.col("text").cast("binary").alias("text"),
        code.alias("declared"),
        host.alias("host"),
        F.coalesce(F.regexp_extract(host, r"[^.]*$", 0), F.lit("")).alias("suffix"),
    )
    columns = "id long, declared string, host string, suffix string, fit array<double>, belief array<double>"
    rows = rows.mapInArrow(functools.partial(_read_batches, profiles=profiles), columns)
    rows = store_for_run(rows, "language-fit")

    def counted(*keys: str) -> DataFrame:
        sums = [F.sum(F.col("belief")[i]) for i in range(size)]
        return rows.groupBy(*keys).agg(F.array(*sums).alias("n"))

    def smoothed(n: Column, wider: Column) -> Column:
        """Shares of the counts ``n`` with ``trust`` more texts that follow ``wider``."""
        total = F.aggregate(n, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(n, wider, lambda x, p: (F.greatest(x, F.lit(0.0)) + trust * p) / (total + trust))

    overall = counted().withColumn("all", smoothed(F.col("n"), F.array(*[F.lit(1.0 / size)] * size))).select("all", F.col("n").alias("all_n"))
    suffixes = counted("suffix").crossJoin(F.broadcast(overall)).select("suffix", smoothed(F.col("n"), F.col("all")).alias("by_suffix"))
    hosts = counted("host", "suffix").where("host is not null").join(suffixes, "suffix").select("host", F.col("n").alias("host_n"), "by_suffix")
    # Codes of up to three letters: 18,252 rows at most.
    declared = counted("declared").where("declared is not null").select("declared", F.col("n").alias("declared_n"))

    known = rows.join(hosts, "host", "left").join(F.broadcast(declared), "declared", "left").crossJoin(F.broadcast(overall))
    others = F.zip_with("host_n", "belief", lambda n, own: n - own)
    prior = F.coalesce(smoothed(others, F.col("by_suffix")), F.col("all"))
    scores = []
    for i, language in enumerate(profiles.languages):
        declares = F.coalesce((F.col("declared_n")[i] + 0.5) / (F.col("all_n")[i] + 50.0), F.lit(1.0))
        scores.append(F.struct((F.col("fit")[i] + F.log(F.col("prior")[i]) + F.log(declares)).alias("score"), F.lit(language).alias("language")))
    best = F.array_max("scores")
    odds = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.exp(s["score"] - best["score"]))
    silent = F.array_max(F.transform("fit", F.abs)) == 0
    by_text = F.element_at(F.array(*map(F.lit, profiles.languages)), F.array_position("belief", F.array_max("belief")).cast("int"))
    return (
        known.withColumn("prior", prior)
        .withColumn("scores", F.array(*scores))
        .select(
            "id",
            F.when(silent, UNKNOWN).otherwise(best["language"]).alias("language"),
            F.when(silent, 1.0).otherwise(1 / odds).alias("probability"),
            F.when(silent, UNKNOWN).otherwise(by_text).alias("text_language"),
        )
    )
