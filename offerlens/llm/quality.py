"""Text quality by supervised word and letter-group vectors."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.sampling import hashed_sample
from offerlens.llm.words import WordHashes, byte_grams

#: Slots for whole words and for each length of letter groups.
BUCKETS = 1 << 15
GRAMS = (3, 5)


def text_features(text: bytes | None, memo: WordHashes) -> np.ndarray:
    """Counts of the hashed words and letter groups of a whole text, in its own case.

    All words that repeat the word before them share slot 0, so repetition can be learnt as such.
    """
    text = text or b""
    words = memo.of(text.split())
    slots = (words & np.uint64(BUCKETS - 1)).astype(np.int64)
    slots[1:][words[1:] == words[:-1]] = 0
    counts = [np.bincount(slots, minlength=BUCKETS)]
    return np.concatenate(counts + [byte_grams(text, n, BUCKETS) for n in GRAMS])


def _sparse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memo = WordHashes()
    for batch in batches:
        slots, shares = [], []
        for text in batch["text"]:
            counts = text_features(text.as_py(), memo)
            slots.append(at := np.flatnonzero(counts).astype(np.int32))
            shares.append((counts[at] / max(1, counts.sum())).astype(np.float32))
        yield pa.record_batch(
            {"label": batch["label"], "slots": pa.array(slots, pa.list_(pa.int32())), "shares": pa.array(shares, pa.list_(pa.float32()))}
        )


def fit_slot_scores(rows: list[tuple[int, np.ndarray, np.ndarray]], width: int = 10, epochs: int = 12, rate: float = 0.5) -> np.ndarray:
    """Train slot vectors and a two-class softmax by stochastic gradient descent.

    A text's vector is the mean of its slots' vectors, so its log-odds are the
    mean of one number per slot.  These numbers are returned, the bias last.
    Rows of the rarer class are passed as often as those of the other.
    """
    rng = np.random.default_rng(0)
    slots = BUCKETS * (1 + len(GRAMS))
    vectors = rng.uniform(-1 / width, 1 / width, (slots, width)).astype(np.float32)
    out, bias = np.zeros((width, 2), np.float32), np.zeros(2, np.float32)
    labels = np.array([label for label, _, _ in rows], np.int64)
    counts = np.bincount(labels, minlength=2)
    if not counts.all():
        return np.append(np.zeros(slots, np.float32), np.float32(4.0 if counts[1] else -4.0) * (len(rows) > 0))
    chance = (1 / counts)[labels]
    order = rng.choice(len(rows), epochs * len(rows), p=chance / chance.sum())
    for step, i in enumerate(order):
        label, at, share = rows[i]
        if not len(at):
            continue
        pace = rate * (1 - step / len(order))
        mean = share @ vectors[at]
        odds = np.exp((z := mean @ out + bias) - z.max())
        error = odds / odds.sum()
        error[label] -= 1
        back = out @ error
        out -= pace * np.outer(mean, error)
        bias -= pace * 0.1 * error
        # Shares are tiny, so each slot moves by its share of the text's largest.
        vectors[at] -= pace * np.outer(share / share.max(), back)
    return np.append(vectors @ (out[:, 1] - out[:, 0]), bias[1] - bias[0]).astype(np.float32)


def fit_quality(labelled: DataFrame, sample_rows: int = 3000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> np.ndarray:
    """Slot scores learnt from about ``sample_rows`` rows with label 0 or 1; rows without a label are left out."""
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), F.col(text_col).cast("binary").alias("text")
    )
    sample = hashed_sample(rows, "id", sample_rows).select("label", "text")
    table = sample.mapInArrow(_sparse_batches, "label int, slots array<int>, shares array<float>").toArrow()
    return fit_slot_scores([(label, s.values.to_numpy(), w.values.to_numpy()) for label, s, w in zip(table["label"].to_pylist(), table["slots"], table["shares"])])


def _score_batches(batches: Iterator[pa.RecordBatch], scores: np.ndarray) -> Iterator[pa.RecordBatch]:
    memo, weights = WordHashes(), scores[:-1].astype(np.float64)
    for batch in batches:
        odds = np.empty(batch.num_rows)
        for i, text in enumerate(batch["text"]):
            counts = text_features(text.as_py(), memo)
            odds[i] = counts @ weights / max(1, counts.sum()) + scores[-1]
        yield pa.record_batch({"id": batch["id"], "score": pa.array(1 / (1 + np.exp(-odds)))})


def score_quality(docs: DataFrame, scores: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for each row; higher means that label 1 is likelier.

    Only the text counts.  An empty or missing text gets the score of the bias
    alone; repeated rows stay; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(functools.partial(_score_batches, scores=scores), "id long, score double").withColumnRenamed("id", "doc_id")
