"""Resampling, periodic runs and vector links against plain versions, and on odd rows.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from factorflow.llm import caps, importance, periodic

SCHEMA = "doc_id bigint, text string"
TEXTS = [None, "", " \n", "!!! ---", "one", "É-ß 日本語 a1b2 \x7f x", "Alpha beta, GAMMA", "ab " * 30, "a b c " * 9 + "d", "x" * 5000 + " y" * 40]


def made_texts(seed: int, count: int, words: int) -> list:
    pick = random.Random(seed)
    known = ["w" + str(i) for i in range(words)] + ["été", "Don't", "end."]
    return [" ".join(pick.choice(known) for _ in range(pick.randint(0, 60))) for _ in range(count)]


def plain_resampling(docs, target):
    word = re.compile(importance.WORD)

    def features(text):
        words = word.findall((text or "").encode().lower().decode())
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 10000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]

    raw, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in docs], target))
    s_all, t_all = sum(raw.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((raw[b] + 1) * (t_all + 10000))))
    rows = {}
    for i, text in docs:
        n, found = features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(long[:5 * len(long) // 100], 1):
        rows[i][4] = rank
    return rows


def test_resampling_equals_plain_version(spark):
    docs = list(enumerate(TEXTS + made_texts(1, 400, 300)))
    target = [*made_texts(2, 20, 40), None, ""]
    got = importance.resample(spark.createDataFrame(docs, SCHEMA).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"))
    rows = {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r.rank] for r in got.collect()}
    assert rows == plain_resampling(docs, target)
    assert sum(r[4] is not None for r in rows.values()) > 5


def test_resampling_odd_rows(spark):
    text = "the same twenty words " * 6
    docs = spark.createDataFrame([(1, text)] * 30 + [(None, text)] * 30 + [(2, None)], SCHEMA).withColumn("rank", F.lit("taken")).withColumn("n", F.lit(1))
    target = spark.createDataFrame([(text,)], "text string")
    got = importance.resample(docs, target).collect()
    assert len(got) == 61 and sorted(r.rank for r in got if r.rank) == [1, 2, 3]
    assert importance.resample(docs.limit(0), target).collect() == []
    assert len(importance.resample(docs, target.limit(0)).collect()) == 61


def plain_runs(words: list) -> list:
    """Extends every pair of equal words one period apart, smallest periods first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((begin, end - begin, period) for (begin, end), period in found.items())


def repeating_texts(count: int) -> list:
    pick, texts = random.Random(3), []
    for _ in range(count):
        words = []
        while len(words) < pick.randint(0, 70):
            unit = [pick.choice("abcdeF") for _ in range(pick.randint(1, 4))]
            words += (unit * pick.choice([1, 1, 2, 5, 9]))[:pick.randint(1, 40)]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_plain_version(spark):
    docs = list(enumerate(TEXTS + repeating_texts(300) + ["a b " * 20000]))
    texts = dict(docs)
    got = periodic.collapse_runs(spark.createDataFrame(docs, SCHEMA).repartition(3)).collect()
    assert len(got) == len(docs)
    for row in got:
        words = (texts[row.doc_id] or "").split() if row.doc_id < len(docs) - 1 else ["a", "b"] * 20000
        runs = plain_runs(words) if len(words) < 1000 else [(0, 40000, 2)]
        gone = {i for begin, length, period in runs for i in range(begin + period, begin + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_run_report(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "c " * 8), (None, None), (1, "plain text")], SCHEMA).withColumn("runs", F.lit(0))
    first, *others = sorted(periodic.run_report(docs).collect(), key=lambda r: -r.n_runs)
    assert tuple(first)[:6] == (1, 2, 9, 8, 1, 8000)
    assert first.runs_sha256 == hashlib.sha256(b"1,8,2\n9,8,1\n").hexdigest() and first.collapsed_sha256 == hashlib.sha256(b"x a b c").hexdigest()
    assert all(r.n_runs == 0 and r.start is None and r.exponent_milli is None and r.runs_sha256 == hashlib.sha256(b"").hexdigest() for r in others)
    assert periodic.run_report(docs.limit(0)).collect() == []


def near(vector: np.ndarray, cosine: float, draw) -> np.ndarray:
    other = draw.standard_normal(len(vector))
    other -= other @ vector * vector
    return cosine * vector + math.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)


@pytest.fixture(scope="module")
def vectors():
    """Chance vectors, close pairs, a chain, a crowd around one vector that fills several blocks, and copies."""
    draw = np.random.default_rng(5)
    units = [v / np.linalg.norm(v) for v in draw.standard_normal((1500, 32))]
    units += [near(units[i], draw.uniform(0.9, 1), draw) for i in range(300)]
    for _ in range(6):
        units.append(near(units[-1], 0.93, draw))
    units += [near(units[7], draw.uniform(0.955, 1), draw) for _ in range(1500)] + [units[3]] * 50
    return np.array(units, np.float32)


def plain_links(vectors: np.ndarray):
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(units))
    while True:
        lower = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
        if (lower == label).all():
            return linked.sum(axis=1), label
        label = lower


def test_links_equal_plain_version(spark, vectors):
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, embedding array<float>")
    got = sorted(caps.link_vectors(rows).collect())
    links, component = plain_links(vectors)
    found = np.array([r.n_links for r in got])
    assert [r.id for r in got] == list(range(len(vectors)))
    assert (found <= links).all() and found.sum() >= 0.995 * links.sum()
    assert np.mean([r.component_id == c for r, c in zip(got, component, strict=True)]) >= 0.995
    assert all(r.kept == (r.id == r.component_id) for r in got)


def test_links_of_odd_vectors(spark):
    rows = [(5, [1.0, 0.0]), (2, [2.0, 0.0, 0.0]), (2, [1.0, 0.0]), (9, [0.0, 0.0]), (8, None), (7, []), (6, [1.0, None]), (4, [float("nan"), 1.0]),
            (3, [float("inf"), 1.0]), (None, [0.0, 1.0]), (None, None), (1, [1e300, 1e300]), (0, [1e-300, 1e-300])]
    table = spark.createDataFrame(rows, "id bigint, embedding array<double>").withColumn("row", F.lit("taken")).withColumn("n", F.lit(1))
    got = Counter(tuple(r) for r in caps.link_vectors(table).collect())
    alone = [(i, 0, i, True) for i in (9, 8, 7, 6, 4, 3, None, None)]
    assert got == Counter([(5, 2, 2, False), (2, 2, 2, True), (2, 2, 2, True), (1, 1, 0, False), (0, 1, 0, True), *alone])
    assert caps.link_vectors(table.limit(0)).collect() == []


def test_close_vectors_share_filters_among_many():
    draw, count = np.random.default_rng(6), 10 ** 8
    units = draw.standard_normal((200, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    others, shared = np.array([near(u, 0.9, draw) for u in units]), np.zeros(200, bool)
    for seed in range(caps.rotations(count)):
        code = caps.ProductCode(64, count, seed)
        mine, theirs = ({*zip(*(x.tolist() for x in code.filters(v)))} for v in (units, others))
        shared[[i for i, _ in mine & theirs]] = True
    assert shared.mean() >= 0.97
