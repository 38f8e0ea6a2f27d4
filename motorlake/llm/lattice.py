"""Near-duplicate embeddings: lattice hashing on E8.

A vector is projected at random to blocks of eight dimensions, and every block is decoded to the nearest
point of the E8 lattice; the points of all blocks name its cell.  Several tables with projections of their
own, and the cells next to a vector's own one, make it likely that close vectors meet.  Vectors that
meet in a cell are compared in full, block by block, so that memory stays bounded and no pair is written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.groups import store
from motorlake.llm.similarity import classes_of_rows, link_items
from motorlake.llm.words import mix

SIMILARITY = 0.98
# With these, vectors at the threshold meet with a probability of 0.998, and vectors of cosine 0.5 with 0.0002.
TABLES = 8
BLOCKS = 3
PROBES = 2
SCALE = 1.6
BLOCK_VECTORS = 500


def _halves_point(x: np.ndarray) -> np.ndarray:
    """Nearest point with whole coordinates of even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2 != 0)
    off = x[odd] - point[odd]
    worst = np.abs(off).argmax(axis=1)
    point[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_point(x: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point of every row: whole or half-whole coordinates, of even sum."""
    whole, half = _halves_point(x), _halves_point(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


@cache
def shortest_vectors() -> np.ndarray:
    """The 240 steps from a lattice point to its nearest neighbours."""
    steps = []
    for (i, j), (a, b) in product(combinations(range(8), 2), product((1, -1), repeat=2)):
        steps.append([a if k == i else b if k == j else 0 for k in range(8)])
    steps += [[s / 2 for s in signs] for signs in product((1, -1), repeat=8) if np.prod(signs) > 0]
    return np.array(steps, float)


def cells(vectors: np.ndarray, labels: np.ndarray, table: int, blocks: int, probes: int, scale: float) -> np.ndarray:
    """Hashes of each unit vector's own cell and of ``probes`` neighbouring cells; labels never share a cell."""
    directions = np.random.default_rng([5, table]).standard_normal((vectors.shape[1], 8 * blocks)) * (scale / np.sqrt(8))
    x = (vectors @ directions).reshape(-1, 8)
    own = nearest_point(x)
    towards = (x - own) @ shortest_vectors().T
    best = towards.argmax(axis=1)
    near = towards.max(axis=1).reshape(-1, blocks)
    turn = np.random.default_rng([6, table]).integers(1, 1 << 62, 8 * blocks).astype(np.uint64)

    def name(points: np.ndarray) -> np.ndarray:
        whole = (2 * points).astype(np.int64).astype(np.uint64).reshape(len(vectors), -1)
        return mix(mix((whole * turn).sum(axis=1, dtype=np.uint64) + np.uint64(table)) + labels.astype(np.uint64))

    out = [name(own)]
    for k in np.argsort(-near, axis=1)[:, :probes].T:
        at = np.arange(len(vectors)) * blocks + k
        moved = own.copy()
        moved[at] += shortest_vectors()[best[at]]
        out.append(name(moved))
    return np.stack(out, axis=1).view(np.int64)


def unit_vectors(values: list[list[float] | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows that can be compared, and their vectors scaled to length one.

    Vectors that are NULL, empty or zero, or hold NULL or non-finite components, cannot be compared.
    """
    rows, units = [], []
    for i, value in enumerate(values):
        vector = np.array(value if value is not None else [], float)
        largest = np.abs(vector).max(initial=0.0)
        if largest > 0 and np.isfinite(largest):
            vector = vector / largest
            rows.append(i)
            units.append(vector / np.sqrt(vector @ vector))
    return np.array(rows, int), units


def hash_vectors(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """Digest and lattice cells of every vector that can be compared; NULL for the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            rows, units = unit_vectors(batch.column(2).to_pylist())
            digests, buckets = [None] * len(labels), [None] * len(labels)
            for width in {len(u) for u in units}:
                own = [k for k, u in enumerate(units) if len(u) == width]
                block = np.stack([units[k] for k in own])
                found = np.hstack([cells(block, labels[rows[own]], t, BLOCKS, PROBES, SCALE) for t in range(TABLES)])
                for k, unit, buckets_of in zip(own, block, found):
                    digests[rows[k]] = hashlib.blake2b(unit.tobytes() + labels[rows[k]].tobytes(), digest_size=16).digest()
                    buckets[rows[k]] = np.unique(buckets_of)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(3), pa.array(digests, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))], ["key", "check", "digest", "buckets"])

    rows = vectors.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(label).cast("long"), F.lit(0)).alias("label"),
                          F.when(F.col(label).isNotNull(), F.col(vector)).alias("vector"), F.xxhash64(label, vector).alias("check"))
    return rows.mapInArrow(run, "key long, check long, digest binary, buckets array<long>")


def find_near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                      similarity: float = SIMILARITY) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their labels are equal and their cosine, in double precision, is at least
    ``similarity``.  ``component_id`` is the smallest key reachable by links, and the vector of that key is
    ``kept``.  Vectors without label, and vectors that are NULL or zero or hold NULL or non-finite components,
    are linked with nothing.  Every row counts as a vector: a repeated row is linked to the other one, and different
    vectors under one key are compared each but share a component.  Only the three named columns are read.
    """
    hashed = store(hash_vectors(vectors, key, vector, label), "cells")
    total = hashed.count()
    classes = store(hashed.filter("digest is not null").groupBy("digest").agg(
        F.min(F.struct("key", "check")).alias("first"), F.count("*").alias("copies"), F.lit(1).alias("size"), F.first("buckets").alias("buckets"))
        .select("digest", "first.*", "copies", "size", "buckets"), "vectors")

    def compare(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        a, b = unit_vectors([v[1:] for v in left])[1], unit_vectors([v[1:] for v in right])[1]
        alike = np.equal.outer([v[0] for v in left], [v[0] for v in right])
        if len({len(u) for u in (*a, *b)}) == 1:
            return alike & (np.stack(a) @ np.stack(b).T >= similarity)
        return alike & np.array([[len(u) == len(v) and u @ v >= similarity for v in b] for u in a])

    labelled = F.concat(F.array(F.col(label).cast("double")), F.col(vector).cast("array<double>"))
    values = vectors.select(F.col(key).cast("long").alias("key"), F.xxhash64(label, vector).alias("check"), labelled.alias("value"))
    links = link_items(classes, values, total, compare, BLOCK_VECTORS, BLOCK_VECTORS)
    found = classes_of_rows(hashed, classes, links, total)
    return found.select(F.col("key").alias(key), "n_links", F.col("class").alias("component_id"), (F.col("class") == F.col("key")).alias("kept"))
