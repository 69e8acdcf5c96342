"""Vector codes and hard negatives against plain versions with Python's whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlens.llm import compression, hard_negatives
from offerlens.llm.jobs import vector_codes

#: Rows that no operator on vectors may use.
UNUSABLE = [(9000, None, 1), (9001, [float("nan")] * 8, 1), (9002, [1.0, None] * 4, 1), (9003, [float("-inf")] * 8, 1), (9004, [], 1), (9005, [1.0], 1)]
SCHEMA = "vec_id long, embedding array<double>, label int"


def table_of(spark, x, labels, extra=UNUSABLE):
    rows = [(i, v.tolist(), labels[i]) for i, v in enumerate(x)]
    return spark.createDataFrame(rows + extra, SCHEMA).withColumn("id", F.lit("clash")).withColumn("vector", F.lit(1))


@pytest.mark.parametrize("size", [3, 2**20, 2**26, 2**29])
def test_products_of_limbs_are_exact(size):
    rng = np.random.default_rng(size)
    x, y = (rng.integers(-size, size, (n, 7)) for n in (20, 30))
    x[0], y[0] = -size, size - 1
    plain = [[sum(a * b for a, b in zip(p, q)) for q in y.tolist()] for p in x.tolist()]
    assert compression.exact_products(x, y).tolist() == plain


def plain_codes(vectors, parts, entries, rounds, scale):
    whole = [[math.floor(scale * c) for c in v] for v in vectors]
    edges = [len(whole[0]) * i // parts for i in range(parts + 1)]
    cut = [[v[a:b] for a, b in zip(edges, edges[1:])] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        gaps = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return gaps.index(min(gaps)), min(gaps)

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut:
                members.setdefault(nearest(v[p], book)[0], []).append(v[p])
            books[p] = [[sum(c) // len(members[e]) for c in zip(*members[e])] if e in members else entry for e, entry in enumerate(book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return [([e for e, _ in row], sum(d for _, d in row)) for row in found], books


def test_codes_equal_the_plain_version(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((300, 8))
    x[50:90] = x[50]
    coded, books = compression.compress_vectors(table_of(spark, x, [0] * 300).repartition(7), entries=20, rounds=3)
    want, want_books = plain_codes(x.tolist(), 4, 20, 3, 1024)
    got = {r.id: (r.codes, r.error) for r in coded.collect()}
    assert got == dict(enumerate(want))
    assert [book.tolist() for book in books] == want_books


def test_label_errors_keep_missing_labels_together(spark):
    coded = spark.createDataFrame([(1, "a", 5), (2, "a", 6), (3, None, 7), (4, None, 8), (4, None, 8), (5, "b", 0)], "id long, label string, error long")
    got = sorted((r.id, r.label_error) for r in compression.with_label_errors(coded).collect())
    assert got == [(1, 11), (2, 11), (3, 23), (4, 23), (4, 23), (5, 0)]


def test_codes_of_few_repeated_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0] * 4, None), (1, [1.0] * 4, None), (2, [0.5] * 4, 3)], SCHEMA)
    coded, books = compression.compress_vectors(table)
    assert sorted((r.id, r.error) for r in coded.collect()) == [(1, 0), (1, 0), (2, 0)] and len(books[0]) == 3
    coded, books = compression.compress_vectors(table.limit(0))
    assert compression.with_label_errors(coded).count() == 0 and books == []
    with pytest.raises(ValueError, match="too large"):
        compression.compress_vectors(spark.createDataFrame([(1, [1e12] * 4, 1)], SCHEMA))


def test_code_job_gives_two_digits_a_part(spark, sf0001):
    rows = vector_codes(spark, sf0001).collect()
    assert rows and all(len(r.code) == 8 and len(r.codebooks_sha256) == 64 for r in rows)
    assert sum({r.label_error for r in rows}) == sum(r.error for r in rows)


@pytest.mark.parametrize("n, k, m", [(1, 1, 1), (65, 33, 130), (100, 64, 257)])
def test_strassen_equals_the_plain_product(n, k, m):
    rng = np.random.default_rng(n)
    a, b = rng.integers(-(2**24), 2**24, (n, k)), rng.integers(-(2**24), 2**24, (k, m))
    assert (hard_negatives.strassen(a, b, leaf=8) == a @ b).all()


def plain_negatives(vectors, labels, anchors, scale=256):
    whole = [[math.floor(scale * c) for c in v] for v in vectors]
    out = []
    for a in anchors:
        score = {i: sum(p * q for p, q in zip(whole[a], v)) for i, v in enumerate(whole) if labels[i] is not None}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:3], 1)]
    return sorted(out)


def test_hard_negatives_equal_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 64)  # many tiles
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 8)) + 0.5
    x[100:160] = x[100]  # ties
    labels = [int(v) if v < 6 else None for v in rng.integers(0, 7, 400)]
    labels[:150] = [0] * 150
    labels[20] = 77  # the only row of its label
    found = hard_negatives.hard_negatives(table_of(spark, x, labels), F.col("id") % 20 == 0)
    want = plain_negatives(x.tolist(), labels, [i for i in range(0, 400, 20) if labels[i] is not None])
    assert sorted(map(tuple, found.collect())) == want and len(want) > 100


def test_hard_negatives_of_repeated_or_no_rows(spark):
    rows = [(0, [1.0], 1), (1, [1.0], 1), (1, [1.0], 1), (2, [0.75], 2), (2, [0.75], 2), (3, [0.25], 2), (4, [9.0], None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.hard_negatives(table, F.col("id") == 0)
    assert list(map(tuple, found.collect())) == [(0, 1, 1, 2, 65536, 49152)]
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0
