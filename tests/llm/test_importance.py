"""Importance resampling against a plain computation."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from motorlake.llm import importance

COLUMNS = "doc_id long, text string, score int, key int"


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _expected(docs, target, percent):
    found = {i: _features(t) for i, t in docs}
    corpus, wanted = Counter(b for _, f in found.values() for b in f), Counter(b for t in target for b in _features(t)[1])
    s, t = corpus.total() + 10000, wanted.total() + 10000
    out = {}
    for i, (_, buckets) in found.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in found if found[i][0] >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


def test_weights_and_ranks(spark, monkeypatch):
    monkeypatch.setattr(importance, "FEW", 5)
    draw = random.Random(8)
    words = ["Brake", "OIL", "żółty", "disc2", "é", "the", "filter", "x"]
    docs = [(i, draw.choice([" ", "--", "\n"]).join(draw.choices(words, k=draw.randint(1, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " .,"), (303, "long " * 20000)]
    target = ["Oil filter, brake disc2", None, "", "oil filter"]
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], COLUMNS)
    found = importance.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == _expected(docs, target, 30)


def test_repeated_rows_and_empty_tables(spark):
    text = "word " * 30
    rows = spark.createDataFrame([(7, text, 0, 0)] * 10 + [(1, None, 0, 0)], COLUMNS)
    found = importance.resample(rows, rows.select("text").limit(0), percent=50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5] and len(found) == 11
    assert importance.resample(rows.limit(0), rows).isEmpty()


def test_selection_among_ties(spark, monkeypatch):
    monkeypatch.setattr(importance, "FEW", 3)
    rows = spark.range(0, 500, 1, 7).select((F.col("id") % 4).alias("a"), F.col("id").alias("b"))
    ordered = sorted(map(tuple, rows.collect()))
    for k in (1, 2, 126, 499, 500):
        assert importance.cutoff(rows, ("a", "b"), k) == ordered[k - 1]
    assert importance.cutoff(rows, ("a", "b"), 0) is None and importance.cutoff(rows, ("a", "b"), 501) is None
    assert [r.n for r in importance.number(rows, ("a", "b"), "n").orderBy("a", "b").collect()] == list(range(1, 501))
