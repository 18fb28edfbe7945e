"""Hard negatives, centroids and fingerprints against plain versions, on made-up
rows with missing, repeated and malformed values."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from leitura.llm.centroids import cluster_vectors
from leitura.llm.fingerprints import fingerprint_texts, likeness, match_documents
from leitura.llm.negatives import mine_hard_negatives
from tests.llm.brute import LOWER, WORD

#: Has columns named like ones that the operators make.
COLUMNS = "vec_id long, embedding array<float>, label int, v string, row string, cluster string, pack string"
SIZE = 6


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    draw = np.random.default_rng(5)
    made = [(i, [float(x) for x in draw.normal(size=SIZE).astype("float32")], int(draw.integers(4))) for i in range(400)]
    made += [(400 + i, made[3][1], i % 3) for i in range(40)]  # one vector under many ids
    made += [(900, None, 1), (901, [1.0] * (SIZE - 1), 1), (902, [None] + [1.0] * (SIZE - 1), 1), (903, [float("nan")] * SIZE, 1), (904, [float("inf")] * SIZE, 1), (905, [], 1)]
    return [(*row, "a", "b", "c", "d") for row in made]


def whole(vectors: list[tuple], scale: int) -> dict:
    good = {i: np.array(v, "float64") for i, v, *_ in vectors if v and len(v) == SIZE and None not in v and np.isfinite(v).all()}
    return {i: np.floor(v * scale).astype(int) for i, v in good.items()}


def test_hard_negatives(spark, vectors):
    unlabelled = [(950, vectors[0][1], None, "a", "b", "c", "d")]
    df = spark.createDataFrame(vectors + vectors[:9] + unlabelled, COLUMNS).repartition(3)
    found = mine_hard_negatives(df, F.col("vec_id") % 20 == 0, dimensions=SIZE)
    v, label = whole(vectors, 256), {i: lab for i, _, lab, *_ in vectors}
    want = []
    for a in (i for i in v if i % 20 == 0):
        score = {i: int(v[i] @ v[a]) for i in v}
        ranked = sorted(v, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if label[i] == label[a] and i != a][:5]:
            hard = [i for i in ranked if label[i] != label[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            want += [(a, p, n, i, score[p], score[i]) for n, i in enumerate(hard[:3], 1)]
    assert len(want) > 100
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_clusters(spark, vectors):
    found = cluster_vectors(spark.createDataFrame(vectors, COLUMNS).repartition(3), k=5, rounds=3, dimensions=SIZE)
    v = whole(vectors, 1024)
    first = sorted(v, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:5]
    centres = [v[i] for i in first]
    assign = lambda: {i: min((int(((x - c) ** 2).sum()), n) for n, c in enumerate(centres)) for i, x in v.items()}
    for _ in range(3):
        groups = assign()
        for n in range(5):
            mine = [v[i] for i in v if groups[i][1] == n]
            centres[n] = sum(mine) // len(mine) if mine else centres[n]
    assert {r.vec_id: (r.distance, r.cluster) for r in found.rows.collect()} == assign()
    assert found.centroids == [c.tolist() for c in centres]


def test_no_vectors(spark, vectors):
    none = spark.createDataFrame(vectors[-6:], COLUMNS)
    assert cluster_vectors(none, dimensions=SIZE).rows.collect() == []
    assert mine_hard_negatives(none, F.lit(True), dimensions=SIZE).collect() == []
    # One vector alone: its own centroid, and nothing to be told from.
    one = spark.createDataFrame(vectors[:1], COLUMNS)
    assert [tuple(r) for r in cluster_vectors(one, dimensions=SIZE).rows.collect()] == [(0, 0, 0)]
    assert mine_hard_negatives(one, F.lit(True), dimensions=SIZE).collect() == []


def grams(text: str | None) -> set:
    w = WORD.findall((text or "").translate(LOWER))
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


@pytest.fixture(scope="module")
def texts() -> dict:
    pick = random.Random(3)
    say = lambda n: " ".join(pick.choice(["tide", "Ñu", "boat", "日本", "sea,", "of"]) + str(pick.randrange(40)) for _ in range(n))
    base = say(300)
    made = [None, "", " \n", "one two", "ONE  two", base, base.upper(), base + " " + say(12), say(20) + " " + base, base[: len(base) // 2], say(9_000)]
    return dict(enumerate(made + [base + f" end{i}" for i in range(30)]))


def test_fingerprints(spark, texts):
    pairs = [(i, t, texts[(i + 1) % len(texts)], "x") for i, t in texts.items()]
    df = spark.createDataFrame(pairs, "doc_id long, text string, other string, fingerprint string")
    found = fingerprint_texts(df, ["text", "other"]).withColumn("near", likeness("text", "other")).collect()
    prints = {r.doc_id: r.text for r in found}
    assert prints[0] == prints[1] == prints[2] != prints[3] == prints[4] and prints[5] == prints[6]
    assert {(len(r.text), r.fingerprint) for r in found} == {(1024, "x")}
    assert [r.other for r in found] == [prints[(r.doc_id + 1) % len(texts)] for r in found]
    for r in found:
        a, b = grams(texts[r.doc_id]), grams(texts[(r.doc_id + 1) % len(texts)])
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1)) < 0.2


def test_matches(spark, texts):
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, texts[5], "x"), (7, texts[7], "x")]
    found = match_documents(spark.createDataFrame(rows, "doc_id long, text string, band string")).collect()
    sets = {i: grams(t) for i, t in texts.items()}
    like = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    copies = {b: min((a for a in sets if a < b and sets[a] and like(a, b) >= 0.8), default=None) for b in sets if sets[b]}
    assert {r.doc_id: r.original for r in found} == {b: a for b, a in copies.items() if a is not None}
    assert all(r.similarity == like(r.original, r.doc_id) for r in found)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert match_documents(empty).collect() == [] == fingerprint_texts(empty).collect()
