"""Choosing documents that resemble a target text collection, by importance resampling.

Documents and target are described by hashed word n-grams.  A document's weight is the sum of its features'
gains, the logarithms of how much more frequent they are in the target, looked up in one array.  Seeded noise
turns weights into scores, and the highest scores are a sample without replacement.  The lowest score that still
counts is found by weighted median-of-medians selection, so only the winners are ever sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.groups import store

BUCKETS = 10_000
MAX_WORDS = 3
MIN_WORDS = 20
SEED = 42
# Selection ends on the driver once so few rows are left to choose from.
FEW = 10_000
# Letters A-Z to lower case, all that belongs to no word to a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def features(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of one to MAX_WORDS words."""
    words = text.translate(_FOLD).split()
    spaced = [b" " + w for w in words]
    runs = list(map(crc32, words))
    found = [runs]
    for k in range(1, MAX_WORDS):
        runs = list(map(crc32, spaced[k:], runs))  # a checksum goes on from that of the words before
        found.append(runs)
    return len(words), np.concatenate([np.array(r, np.int64) for r in found]) % BUCKETS


def count_features(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                counts += np.bincount(features(value.as_py())[1], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    known = texts.filter(F.col(text).isNotNull()).select(F.col(text).cast("binary"))
    for bucket, n in known.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of a nat that a feature of each bucket speaks for the target, one more counted everywhere."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def score(docs: DataFrame, gain: np.ndarray, key: str = "doc_id", text: str = "text", seed: int = SEED) -> DataFrame:
    """(key, n_words, n_features, weight, score) of every document; the noise depends on seed and key alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                n_words, found = features(value.as_py())
                rows.append((n_words, len(found), int(gain[found].sum())))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], [])))],
                                             [key, "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    weighed = (docs.select(key, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
               .mapInArrow(run, f"`{key}` {kind}, n_words long, n_features long, weight long"))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))).cast("long"))


def _middle(order: Sequence[np.ndarray], weights: np.ndarray) -> int:
    """Row at the weighted median in the order of these columns, the first being the most important."""
    rows = np.lexsort(order[::-1])
    reached = np.cumsum(weights[rows])
    return int(rows[np.searchsorted(reached, (reached[-1] + 1) // 2)])


def cutoff(rows: DataFrame, order: Sequence[str], k: int) -> tuple[int, ...] | None:
    """The ``k``-th row of ``rows`` in ascending order of the integer columns ``order``, which tell all rows apart.

    Every round takes the median of each partition and the median of these, weighted by the rows left in
    each.  At least a quarter of the rows lie on either side of it, so one side of it is discarded each time.
    None if there are fewer than ``k`` rows or ``k`` is 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(c) for c in zip(*([c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches))]
        if columns and len(columns[0]):
            at = _middle(columns, np.ones(len(columns[0]), np.int64))
            yield pa.RecordBatch.from_arrays([*(pa.array(c[at:at + 1], pa.int64()) for c in columns), pa.array([len(columns[0])], pa.int64())], [*order, "n"])

    left, n = rows.select(*order), rows.count()
    if not 0 < k <= n:
        return None
    row = F.struct(*order)
    while n > FEW:
        medians = left.mapInArrow(run, ", ".join(f"{c} long" for c in (*order, "n"))).collect()
        columns = [np.array(c, np.int64) for c in zip(*medians)]
        pivot = medians[_middle(columns[:-1], columns[-1])][:-1]
        at = F.struct(*(F.lit(int(v)).cast("long").alias(c) for c, v in zip(order, pivot)))
        upto = left.filter(row <= at).count()
        if k <= upto:
            left, n = left.filter(row <= at), upto
        else:
            left, n, k = left.filter(row > at), n - upto, k - upto
    return tuple(sorted(left.collect())[k - 1])


def number(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number the rows from 1 in ascending order of the columns ``order``, sorted in parallel."""
    place = F.monotonically_increasing_id()
    ordered = store(rows.orderBy(*order).select("*", F.shiftright(place, 33).alias("_part"), (place.bitwiseAND((1 << 33) - 1) + 1).alias("_at")), "ordered")
    before, offsets = 0, []
    for part, n in sorted(ordered.groupBy("_part").count().collect()):
        offsets.append((part, before))
        before += n
    starts = F.broadcast(rows.sparkSession.createDataFrame(offsets, "_part long, _before long"))
    return ordered.join(starts, "_part").withColumn(name, F.col("_before") + F.col("_at")).drop("_part", "_at", "_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, key: str = "doc_id", text: str = "text", seed: int = SEED,
             target_text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_features``, ``weight``, ``score`` and ``rank``, NULL if it was not drawn.

    ``percent`` of the documents with at least MIN_WORDS words are drawn, highest scores first, ties by the
    smaller key.  NULL and empty texts have no features, weigh 0 and are never drawn; repeated rows are judged
    each.  An empty target or corpus is allowed.  ``key`` is an integer; other columns are not read.
    """
    gain = gains(count_features(docs, text), count_features(target, target_text))
    scored = store(score(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), gain, "key", "text", seed)
                   .withColumns({"_down": -F.col("score"), "_row": F.monotonically_increasing_id()}), "scores")
    able = scored.filter(F.col("n_words") >= MIN_WORDS).withColumn("_key", F.coalesce(F.col("key").cast("long"), F.lit((1 << 63) - 1)))
    order = ("_down", "_key", "_row")
    last = cutoff(able, order, able.count() * percent // 100)
    if last is None:
        ranked = scored.withColumn("rank", F.lit(None).cast("long"))
    else:
        upto = F.struct(*order) <= F.struct(*(F.lit(int(v)).cast("long").alias(c) for c, v in zip(order, last)))
        winners = number(able.filter(upto).select(*order), order, "rank").select("_row", "rank")
        ranked = scored.join(winners, "_row", "left")
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
