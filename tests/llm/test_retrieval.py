"""Vector search, clusters and text search against plain Python. All rows are made up for these tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from innkeep.llm import centroids, search, topk
from innkeep.llm.vectors import integer_vectors

RANDOM = random.Random(11)
VECTORS = "vec_id long, embedding array<double>, terms string, score int"


def near(base, spread):
    return [x + RANDOM.gauss(0, spread) for x in base]


@pytest.fixture(scope="module")
def embeddings():
    bases = [[RANDOM.gauss(0, 0.12) for _ in range(64)] for _ in range(6)]
    rows = [near(RANDOM.choice(bases), 0.05) for _ in range(400)]
    rows += [rows[3]] * 40 + [[0.0] * 64, None, [0.1, None] + [0.0] * 62, [math.nan] * 64, [math.inf] + [0.0] * 63, [-0.5, 0.25, 1.0], []]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def table(spark, embeddings):
    return spark.createDataFrame([(k, v, "clash", 1) for k, v in embeddings.items()], VECTORS).repartition(4)


def whole(vector):
    if vector is None or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(256 * x) for x in vector]


@pytest.fixture(params=["one shard", "many"])
def shards(request, monkeypatch):
    if request.param == "many":
        monkeypatch.setattr(topk, "SHARD", 60)
        monkeypatch.setattr(topk, "BLOCK", 5)


def test_best_matches_equal_all_inner_products(table, embeddings, shards):
    vectors = {k: w for k, v in embeddings.items() if (w := whole(v)) is not None}
    expected = []
    for query in (k for k in vectors if k % 9 == 0 or k > 438):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), k) for k, v in vectors.items() if k != query)
        expected += [(query, n + 1, k, -score) for n, (score, k) in enumerate(scores[:5])]
    rows = integer_vectors(table)
    got = topk.best_matches(rows, rows.where("vec_id % 9 = 0 or vec_id > 438")).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_few_and_no_vectors(spark):
    rows = integer_vectors(spark.createDataFrame([(0, [1.0, -1.0]), (1, [-1.0, 1.0])], "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in topk.best_matches(rows, rows.where("vec_id = 0")).collect()] == [(0, 1, 1, -2 * 65536)]
    none = rows.where("vec_id < 0")
    assert topk.best_matches(none, none).collect() == topk.best_matches(rows, none).collect() == centroids.cluster_vectors(none).collect() == []


def plain_clusters(vectors, clusters, rounds):
    order = sorted(vectors, key=lambda k: hashlib.sha256(f"2:{k}".encode()).hexdigest())
    marks = [vectors[k] for k in order[:clusters]]
    for step in range(rounds + 1):
        found = {}
        for k, v in vectors.items():
            found[k] = min((sum((a - b) ** 2 for a, b in zip(v, mark)), n) for n, mark in enumerate(marks))
        if step < rounds:
            for n in range(len(marks)):
                own = [vectors[k] for k, (_, near) in found.items() if near == n]
                marks[n] = [sum(c) // len(own) for c in zip(*own)] if own else marks[n]
    return {k: (n, apart, hashlib.sha256(",".join(map(str, marks[n])).encode()).hexdigest()) for k, (apart, n) in found.items()}


@pytest.mark.parametrize("scale", [256, 1 << 24])
def test_clusters_equal_plain_rounds(table, embeddings, scale):
    vectors = {k: [math.floor(scale * x) for x in v] for k, v in embeddings.items() if whole(v) is not None and len(v) == 64}
    expected = plain_clusters(vectors, 12, 3)
    got = centroids.cluster_vectors(integer_vectors(table, scale), clusters=12, rounds=3).collect()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in got} == expected
    assert {r.inertia for r in got} == {sum(apart for _, apart, _ in expected.values())}
    for r in got:
        assert r.cluster_inertia == sum(apart for n, apart, _ in expected.values() if n == r.cluster)


def test_transform_keeps_distances():
    a, b = np.random.default_rng(1).integers(-300, 300, (2, 50, 64))
    assert (((centroids.transform(a) - centroids.transform(b)) ** 2).sum(axis=1) == 64 * ((a - b) ** 2).sum(axis=1)).all()


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def test_search_equals_plain_scores(spark):
    vocabulary = [f"{c}{k}" for c in "abÉ語" for k in range(60)]
    texts = [" ".join(RANDOM.choices(vocabulary, k=RANDOM.randint(1, 60))) for _ in range(300)]
    texts += [texts[5]] * 30 + [None, "", " .,! ", "a1-A1_a1", "b2 " * 3000, "É1 é1"]
    items = [" ".join(RANDOM.choices(vocabulary, k=8)) for _ in range(12)] + ["a1 A1 É1", None, "", "unknown", texts[5]]
    held = [Counter(terms(t)) for t in texts]
    sizes = [sum(h.values()) for h in held]
    many, length = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(t for h in held for t in h)
    expected = []
    for item, text in enumerate(items):
        scores = []
        for k, h in enumerate(held):
            score = sum(math.floor(1000 * math.log((2 * many + 2) / (2 * df[t] + 1))) * (1000000000 * h[t] // (1000 * h[t] + 12 * (75 + 25 * sizes[k] * many // length)))
                        for t in terms(text) if t in h)
            scores += [(-score, k)] if score > 0 else []
        expected += [(item, n + 1, k, -score) for n, (score, k) in enumerate(sorted(scores)[:20])]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)
    got = search.search_texts(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == expected
    none = docs.where("doc_id < 0")
    assert search.search_texts(none, spark.createDataFrame([(1, "a1")], "item_id long, text string")).collect() == []
    assert search.search_texts(docs, spark.createDataFrame([], "item_id long, text string")).collect() == []
