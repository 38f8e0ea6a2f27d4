"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are folded to lower-case letters separated by spaces, so digits, punctuation and markup carry
no weight.  Every run of one to three characters is hashed to a bucket; a language is the vector of
its buckets' log-probabilities.  The matrix of those vectors is broadcast, and a batch of texts is
scored at once by gathering and summing its rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"
# Characters scored at once; longer texts are scored in several pieces and summed.
PIECE = 1 << 17
_PAD = "  "


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob[bucket, i]`` of the language ``labels[i]``, and the log share of each language."""

    labels: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray


@cache
def _fold_table() -> np.ndarray:
    """Lower-case form of every letter; a space for every other code point."""
    return np.fromiter((ord(chr(i).lower()[0]) if chr(i).isalpha() else 32 for i in range(0x110000)), np.uint32, 0x110000)


def _buckets(codes: np.ndarray, order: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each character, the text being padded by two spaces."""
    h = codes * np.uint32(0x9E3779B1) + np.uint32(order)
    for k in range(1, order):
        h[:-k] = (h[:-k] ^ (h[:-k] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[k:]
    h ^= h >> np.uint32(16)
    h *= np.uint32(0xC2B2AE35)
    return h >> np.uint32(32 - 16)


def _pieces(texts: Sequence[str]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Groups of padded text pieces: the owner of each piece, its start, and all characters."""
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text), 1), PIECE):
            part = text[at:at + PIECE]
            owners.append(i)
            parts.append(part)
            size += len(part)
            if size >= PIECE:
                yield _joined(owners, parts)
                owners, parts, size = [], [], 0
    if parts:
        yield _joined(owners, parts)


def _joined(owners: list[int], parts: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
    starts = np.cumsum([0] + [len(p) + 2 * len(_PAD) for p in parts[:-1]])
    text = "".join(f"{_PAD}{p}{_PAD}" for p in parts)
    return owners, starts, _fold_table()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts per language of one partition of ``(label, text)`` rows."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total = counts.setdefault(label, np.zeros(BUCKETS, np.int64))
            for _, _, codes in _pieces([text]):
                for order in ORDERS:
                    total += np.bincount(_buckets(codes, order), minlength=BUCKETS)
    for label, total in counts.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([label] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at], pa.int64())],
            ["label", "bucket", "n"])


def train(docs: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
          per_label: int = 5000, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on about ``per_label`` labelled rows of each language.

    The sample is the rows with the smallest hashes of ``key``, so it repeats exactly.  Rows with a
    NULL text or label teach nothing; without any labelled row the model knows no language.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).alias("label")).dropna(subset=["text", "label"])
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    labels = tuple(sorted(sizes))
    if not labels:
        return LanguageModel((), np.zeros(0), np.zeros((BUCKETS, 0), np.float32))
    share = F.lit(0.0)
    for name in labels:
        share = F.when(F.col("label") == name, F.lit(per_label / sizes[name])).otherwise(share)
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30)
    counted = (rows.filter(drawn).select("label", "text").mapInArrow(count_ngrams, "label string, bucket int, n long")
               .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros((BUCKETS, len(labels)))
    counts[counted["bucket"], [labels.index(x) for x in counted["label"]]] = counted["n"]
    log_prob = np.log((counts + smoothing) / (counts.sum(axis=0) + smoothing * BUCKETS))
    for order in ORDERS:  # runs of spaces are no evidence
        log_prob[_buckets(np.full(8, 32, np.uint32), order)[0]] = 0
    totals = np.array([sizes[x] for x in labels], float)
    return LanguageModel(labels, np.log(totals / totals.sum()), log_prob.astype(np.float32))


def score_texts(model: LanguageModel, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
    """Most likely language of each text and its posterior probability.

    N-grams of different length overlap, so their evidence is averaged over the lengths.
    """
    sums = np.zeros((len(texts), len(model.labels)))
    letters = np.zeros(len(texts), bool)
    for owners, starts, codes in _pieces(texts):
        np.logical_or.at(letters, owners, np.logical_or.reduceat(codes != 32, starts))
        for order in ORDERS:
            rows = model.log_prob[_buckets(codes, order)]
            np.add.at(sums, owners, np.add.reduceat(rows, starts, axis=0, dtype=np.float64))
    if not model.labels:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    posterior = sums / len(ORDERS) + model.log_prior
    posterior = np.exp(posterior - posterior.max(axis=1, keepdims=True))
    posterior /= posterior.sum(axis=1, keepdims=True)
    best = posterior.argmax(axis=1)
    return ([model.labels[b] if ok else UNKNOWN for b, ok in zip(best, letters)],
            np.where(letters, posterior[np.arange(len(texts)), best], 0.0))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", carry: Sequence[str] = ("doc_id",),
             names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The ``carry`` columns of every row with the predicted language and its score (0 to 1), under ``names``.

    A text that is NULL or holds no letter gets ``und`` and score 0, as does every text when the
    model knows no language.  Repeated rows are scored alike; other columns are not read.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*carry, F.coalesce(F.col(text), F.lit("")).alias("_scored_text"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())])
    columns = schema.names

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = score_texts(known.value, batch.column(batch.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(best, pa.string()), pa.array(scores, pa.float64())], columns)

    return rows.mapInArrow(score, schema)
