"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding.

Texts with the same set of word n-grams form one class and take part once.  Classes whose signatures agree
in a whole band are compared on their full n-gram sets, block by block, so that a band shared by very many texts
needs bounded memory and no pair is ever written out.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.groups import store, without_repeats
from motorlake.llm.similarity import classes_of_rows, link_items, overlaps
from motorlake.llm.words import mix, shingles

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.995
MAX_HASHES = 128
# Documents and n-grams of one block of a bucket; two blocks are compared in one task.
BLOCK_DOCS = 500
BLOCK_NGRAMS = 1_000_000


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most selective banding that finds pairs of ``similarity`` with ``recall``."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("no banding within max_hashes reaches this recall")
    return best


def band_hashes(ngrams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash signature of a set, folded to one 64-bit hash per band."""
    factors = np.random.default_rng(11).integers(1, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for at in range(0, len(ngrams), 2048):
        np.minimum(least, (ngrams[at:at + 2048, None] * factors).min(axis=0), out=least)
    folded = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(bands, rows).T:
        folded = mix(folded + row)
    return folded.view(np.int64)


def signatures(docs: DataFrame, key: str, text: str, n: int, bands: int, rows: int) -> DataFrame:
    """Per document: a hash of its text, digest and size of its n-gram set, and its band hashes (none for a text without words)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, hashes = [], [], []
            for value in batch.column(2):
                found = shingles(value.as_py(), n)
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                sizes.append(len(found))
                hashes.append(band_hashes(found, bands, rows) if len(found) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
                                              pa.array(hashes, pa.list_(pa.int64()))], ["key", "check", "digest", "size", "buckets"])

    return (docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("check"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .mapInArrow(sign, "key long, check long, digest binary, size long, buckets array<long>"))


def similar_sets(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets on the left and right have at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in left], float)[:, None] + np.array([len(s) for s in right])
    return overlaps(left, right) * (1 + similarity) >= similarity * sizes - 1e-6


def find_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = NGRAM,
                     similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: ``key``, ``class_id``, ``n_links`` and ``kept``.

    Two documents are linked when the Jaccard similarity of their sets of word n-grams is at least
    ``similarity``.  ``class_id`` is the smallest key reachable by links, ``n_links`` the number of other
    documents linked directly, and the document whose key is the class id is ``kept``.  Texts without words,
    NULL included, are linked with nothing.  Every row counts as a document: a repeated row is a copy linked to the
    other one, and different texts under one key are compared each but share a class.  Only ``key`` (an integer) and
    ``text`` are read.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = store(signatures(docs, key, text, n, bands, rows), "signatures")
    total = signed.count()
    classes = store(signed.filter("size > 0").groupBy("digest").agg(
        F.min(F.struct("key", "check")).alias("first"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("buckets").alias("buckets"))
        .select("digest", "first.*", "copies", "size", "buckets"), "classes")

    def compare(left: list[str], right: list[str]) -> np.ndarray:
        return similar_sets([shingles(t, n) for t in left], [shingles(t, n) for t in right], similarity)

    texts = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("check"), F.col(text).alias("value"))
    links = link_items(classes, texts, total, compare, BLOCK_DOCS, BLOCK_NGRAMS)
    found = classes_of_rows(signed, classes, links, total)
    return found.select(F.col("key").alias(key), F.col("class").alias("class_id"), "n_links", (F.col("class") == F.col("key")).alias("kept"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of every class of near copies, in all its columns: that with the smallest key.

    A class holds all that links reach, so a text may go that resembles the one that stays only by way of others.
    Rows that repeat a document with its key are one document.
    """
    docs = without_repeats(docs, key, text)
    return docs.join(find_near_copies(docs, key, text, **options).filter(~F.col("kept")).select(key), key, "left_anti").select(*docs.columns)
