"""Ranked search, whitening and inner-product search against brute force on small rows made up for these tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pvforecast.llm import lexical_search, nearest, vectors, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
DOCUMENTS = "doc_id bigint, text string"
EMBEDDINGS = "vec_id bigint, embedding array<float>, x int"


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(documents, items, count):
    held = {k: Counter(terms(t)) for k, t in documents}
    size = {k: sum(c.values()) for k, c in held.items()}
    n, total = sum(s > 0 for s in size.values()), sum(size.values())
    holders = Counter(t for c in held.values() for t in c)
    for item, text in items:
        scores = Counter()
        for term in set(terms(text)):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1)))
            for k, c in held.items():
                scores[k] += weight * (1000000000 * c[term] // (1000 * c[term] + 8 * (10 + 90 * size[k] * n // total)))
        best = sorted(((-s, k) for k, s in scores.items() if s > 0))[:count]
        yield from ((item, rank, k, -s) for rank, (s, k) in enumerate(best, 1))


def test_ranked_search(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", 4)
    rng = np.random.default_rng(5)
    vocabulary = [f"w{k}" for k in range(60)] + ["Été", "straße", "X1"]

    def prose(n):
        return " ".join(rng.choice(vocabulary, n, p=np.arange(63, 0, -1) / 2016))

    documents = [(k, prose(int(rng.integers(1, 60)))) for k in range(300)]
    documents += [(300 + k, documents[7][1].upper()) for k in range(30)]  # copies, so equal scores
    documents += [(400, None), (401, ""), (402, " ,. \x7f"), (403, prose(20_000))]
    items = [(k, prose(8)) for k in range(20)] + [(20, documents[7][1]), (21, None), (22, "--"), (23, "unknown words only")]
    table = spark.createDataFrame(documents, DOCUMENTS).withColumn("score", F.lit(1)).repartition(3)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    got = lexical_search.best_matches(table, asked.union(asked.limit(3)), 10)
    assert sorted(map(tuple, got.collect())) == sorted(ranked(documents, items, 10))
    assert lexical_search.best_matches(table.limit(0), asked).count() == 0
    assert lexical_search.best_matches(table, asked.limit(0)).count() == 0


def test_balls_far_from_an_item_stay_closed():
    row = np.repeat(np.arange(2000), 5)
    term = row % 4 * 25 + np.tile(np.arange(5), 2000)  # four groups of documents with terms of their own
    ball = lexical_search.Ball(np.arange(2000), row, term, np.full(len(row), 1e6), 100)
    leaves = sum(not b.parts for b in ball.all())
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    assert lexical_search.search_ball(ball, [np.array([50, 51, 52])], 100, found, 10) <= leaves / 2
    assert found[0][0].tolist() == list(range(2, 42, 4))


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(400, 12)) * rng.choice([0.1, 1, 3], 400)[:, None] + np.eye(12)[rng.integers(0, 12, 400)]
    rows[100:150] = rows[100]  # one vector many times over
    good = [(k, [float(c) for c in v], 1) for k, v in enumerate(rows.astype(np.float32))]
    odd = [(900, None, 1), (901, [], 1), (902, [None] + [0.5] * 11, 1), (903, [float("nan")] * 12, 1),
           (904, [float("inf")] * 12, 1), (905, [1.0] * 11, 1)]
    return spark.createDataFrame(good + odd, EMBEDDINGS).repartition(3), good


def test_nearest_vectors(embeddings, monkeypatch):
    monkeypatch.setattr(nearest, "BUCKET_ROWS", 32)
    monkeypatch.setattr(nearest, "SEED_ROWS", 20)
    table, good = embeddings
    x = np.floor(256 * np.array([v for _, v, _ in good])).astype(int)
    expected = []
    for q in range(0, len(x), 10):
        best = sorted((-int(s), k) for k, s in enumerate(x @ x[q]) if k != q)[:5]
        expected += [(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    whole = vectors.integer_vectors(table.union(table.limit(50)), 256)
    got = nearest.largest_products(whole, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected
    few = nearest.largest_products(whole.where("vec_id < 3"), F.col("vec_id") == 0)
    assert sorted(r["vec_id"] for r in few.collect()) == [1, 2]
    assert nearest.largest_products(whole.limit(0), F.lit(True)).count() == 0


def test_products_beyond_double_precision_stay_exact():
    a, b = nearest.exact_numbers(np.array([[2**30 + 1]]), np.array([[2**30 + 3]]))
    assert int((a @ b.T)[0, 0]) == (2**30 + 1) * (2**30 + 3)


def test_whitening(embeddings):
    table, good = embeddings
    x = np.floor(64 * np.array([v for _, v, _ in good])).astype(int) + 1000000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - sums / n) @ components[:, ::-1] / np.sqrt(values[::-1])
    got = whitening.whiten(vectors.integer_vectors(table, 64, 1000000)).toPandas()
    assert len(got) == 12 * len(x)
    assert np.allclose(np.abs(got.pivot(index="vec_id", columns="component", values="whitened")), np.abs(expected), atol=1e-8)
    assert (got[got.component == 1].set_index("vec_id").sort_index().deviation == ((n * x - sums) ** 2).sum(axis=1)).all()
    assert np.allclose(got.groupby("component").explained.first(), values[::-1] / values.sum())
    assert got.identity_error.max() < 1e-9
    one = vectors.integer_vectors(table.where("vec_id between 100 and 149"), 64)
    assert whitening.whiten(one).count() == 0
    assert whitening.whiten(vectors.integer_vectors(table.limit(0), 64)).count() == 0


@pytest.mark.parametrize("spectrum", [[5, 5, 5, 5, 1, 1, 0, 0], [1e6, 1, 1 - 1e-13, 1e-3], [3], [2, 1]])
def test_components_of_repeated_eigenvalues(spectrum):
    size = len(spectrum)
    basis = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
    matrix = (basis * spectrum) @ basis.T
    values, components = whitening.principal_components((matrix + matrix.T) / 2, 16)
    positive = [v for v in spectrum if v > 0]
    assert np.allclose(values, positive, rtol=1e-9)
    assert np.allclose(components @ components.T, np.eye(len(positive)), atol=1e-10)
    assert np.allclose(matrix @ components.T, components.T * values, atol=1e-10 * max(spectrum))
