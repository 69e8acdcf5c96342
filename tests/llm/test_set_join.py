"""Similar shingle sets against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from offerlens.llm.set_join import similar_sets


def plain_groups(texts, percent):
    sets = []
    for text in texts:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        n = min(3, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(i, len(sets[i]), group[i]) for i in range(len(texts))]


def texts_with_near_copies():
    """Made-up texts: families of near copies, some just below the threshold, that share a common passage."""
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    passage = [f"p{i}" for i in range(40)]
    texts = [None, "", "  \t", "one", "One", "one two", "a b c", "a b c d", "z " * 3000, "Z " * 5]
    for _ in range(40):
        base = list(rng.choice(words, rng.integers(8, 160))) + passage * int(rng.integers(0, 2))
        for _ in range(int(rng.integers(1, 12))):
            copy = list(base)
            for _ in range(int(rng.integers(0, 1 + len(base) // 25))):
                copy[int(rng.integers(len(copy)))] = str(rng.choice(words))
            texts.append(" ".join(copy))
    # A chain in which each text drops the first word of the one before.
    chain = [f"c{i}" for i in range(60)]
    return texts + [" ".join(chain[i:]) for i in range(0, 40, 2)] + texts[20:40]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    texts = texts_with_near_copies()
    order = np.random.default_rng(0).permutation(len(texts))
    texts = [texts[i] for i in order]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("size", F.lit("clash")).withColumn("id", F.lit(1))
    got = sorted(map(tuple, similar_sets(docs.repartition(6)).collect()))
    want = plain_groups(texts, 90)
    assert got == want
    assert len({g for _, _, g in want}) < len(texts) - 100


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (7, "a b c d"), (8, None)], "doc_id long, text string")
    assert sorted(map(tuple, similar_sets(docs).collect())) == [(4, 2, 4), (4, 2, 4), (7, 2, 4), (8, 0, 8)]
    assert similar_sets(docs.limit(0)).count() == 0
