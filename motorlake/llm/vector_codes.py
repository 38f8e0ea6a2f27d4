"""Short codes for embeddings: product quantisation in whole numbers.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in the codebook of its
position.  Parts and entries are zero-padded and put through a Walsh-Hadamard transform, which keeps all
distances up to a constant factor and gathers most of a difference in the coefficients of low sequency.  Squared
differences are added up in that order, and an entry is out as soon as it is farther than one known to be near.
All of it is integer arithmetic, so results do not depend on the order or the spread of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.groups import attach, store

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Rows whose distances are held in memory at once.
_ROWS = 4096


@cache
def sequency_order(size: int) -> np.ndarray:
    """Positions of the transform's coefficients by the number of sign changes of their base function."""
    signs = np.ones((1, 1), int)
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    return (np.diff(signs, axis=1) != 0).sum(axis=1).argsort()


def transform(values: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the last axis, zero-padded to a power of two, in sequency order."""
    size = 1 << max(0, values.shape[-1] - 1).bit_length()
    out = np.zeros((*values.shape[:-1], size), np.int64)
    out[..., :values.shape[-1]] = values
    half = 1
    while half < size:
        pairs = out.reshape(*out.shape[:-1], size // (2 * half), 2, half)
        out = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], axis=-2).reshape(out.shape)
        half *= 2
    return out[..., sequency_order(size)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every transformed part the nearest transformed entry, the first of equals, and its squared distance."""
    likely = np.abs(parts[:, :1] - entries[:, 0]).argmin(axis=1)
    bound = ((parts - entries[likely]) ** 2).sum(axis=1)
    reached = (parts[:, :1] - entries[:, 0]) ** 2
    row, entry = np.nonzero(reached <= bound[:, None])
    reached = reached[row, entry]
    for k in range(1, parts.shape[1]):
        reached = reached + (parts[row, k] - entries[entry, k]) ** 2
        left = reached <= bound[row]
        row, entry, reached = row[left], entry[left], reached[left]
    first = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(reached, first)
    hits = np.flatnonzero(reached == least[row])
    return entry[hits[np.unique(row[hits], return_index=True)[1]]], least // parts.shape[1]


def whole_vectors(vectors: DataFrame, key: str, vector: str, carry: str, scale: int) -> DataFrame:
    """(key, carry, parts): the vectors that can be coded, components rounded down to ``1 / scale``."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
            .select(F.col(key).alias("key"), F.col(carry).alias("carry"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("values")))


def _parts(column: pa.Array, width: int) -> np.ndarray:
    """The batch's vectors as (rows, PARTS, width), zeros behind the end of the last part."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    out = np.zeros((len(column), PARTS * width), np.int64)
    out[:, :flat.shape[1]] = flat
    return out.reshape(len(column), PARTS, width)


def _assign(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every part: two arrays of (rows, PARTS)."""
    known = transform(codebooks)
    found = [[nearest_entries(block, known[p]) for p, block in enumerate(transform(parts[at:at + _ROWS]).swapaxes(0, 1))]
             for at in range(0, len(parts), _ROWS)]
    return tuple(np.concatenate([np.stack([part[k] for part in block], axis=1) for block in found]) for k in (0, 1))


def _next_codebooks(whole: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry becomes the mean, rounded down, of the parts nearest to it; an entry without parts stays."""
    width = codebooks.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*codebooks.shape[:2], width + 1), np.int64)  # the last component counts the parts
        for batch in batches:
            if len(batch):
                parts = _parts(batch.column(0), width)
                counted = np.concatenate([parts, np.ones((*parts.shape[:2], 1), np.int64)], axis=2)
                np.add.at(sums, (np.arange(PARTS), _assign(parts, codebooks)[0]), counted)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["cell", "total"])

    totals = np.zeros((*codebooks.shape[:2], width + 1), np.int64)
    for cell, total in whole.select("values").mapInArrow(run, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        totals.ravel()[cell] = total
    count = totals[:, :, -1:]
    return np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), codebooks)


def learn_codebooks(whole: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (PARTS, entries, width) from all ``whole`` vectors, started from those of the smallest keys."""
    start = [r["values"] for r in whole.orderBy(F.col("key").asc_nulls_last(), "values").limit(ENTRIES).collect()]
    if not start:
        return np.zeros((PARTS, 0, 0), np.int64)
    width = -(-len(start[0]) // PARTS)
    codebooks = _parts(pa.array(start, pa.list_(pa.int64())), width).swapaxes(0, 1)
    for _ in range(rounds):
        codebooks = _next_codebooks(whole, codebooks)
    return codebooks


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """One row per coded vector, ``key``, ``label``, ``code`` and ``error``, and the codebooks.

    ``code`` has two hex digits per part, ``error`` is the squared distance between the vector and what its code
    stands for, in units of ``1 / SCALE`` squared.  Vectors that are NULL or empty or hold NULL or non-finite
    components have no row; those of an empty table leave the codebooks empty.  Repeated rows are coded each.
    All vectors must be equally long, and their length times the largest component at most 2**20, so that squared
    distances fit 64 bits.  Only the three named columns are read.
    """
    whole = store(whole_vectors(vectors, key, vector, label, SCALE), "whole-vectors")
    length, shortest, high, low = whole.agg(F.max(F.size("values")), F.min(F.size("values")), F.max(F.array_max("values")), F.min(F.array_min("values"))).first()
    if length != shortest:
        raise ValueError(f"vectors have between {shortest} and {length} components")
    if length and max(high, -low) * length > SCALE << 20:
        raise ValueError("components are too large for distances of 64 bits")
    codebooks = learn_codebooks(whole, rounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                entries, distances = _assign(_parts(batch.column(2), codebooks.shape[2]), codebooks)
                codes = [row.tobytes().hex() for row in entries.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes), pa.array(distances.sum(axis=1))], ["key", "carry", "code", "error"])

    types = {f.name: f.dataType.simpleString() for f in whole.schema}
    coded = whole.mapInArrow(run, f"key {types['key']}, carry {types['carry']}, code string, error long")
    return coded.select(F.col("key").alias(key), F.col("carry").alias(label), "code", "error"), codebooks


def with_group_error(coded: DataFrame, key: str = "vec_id", group: str = "label") -> DataFrame:
    """Add ``<group>_error``: the sum of ``error`` over the rows of the same group, NULL being one."""
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = store(coded.withColumn("_group", name), "codes")
    sums = store(rows.groupBy("_group").agg(F.sum("error").alias(f"{group}_error"), F.count("*").alias("_n")), "group-errors")
    return attach(rows, sums, "_group", "_n", rows.count(), key).drop("_group", "_n")
