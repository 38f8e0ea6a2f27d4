"""Hashes of words and of word n-grams, computed on whole byte arrays at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, and a random value for each byte."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(BLOCK + 1, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return *out, np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word: a run of bytes other than ASCII white space."""
    edges = np.diff(_SPACE[data].astype(np.int8), prepend=1, append=1)
    return np.flatnonzero(edges < 0), np.flatnonzero(edges > 0)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of ``data``; equal words have equal hashes wherever they stand."""
    power, inverse, values = _powers()
    out, at = [], 0
    while at < len(starts):
        low = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        high = ends[upto - 1]
        if high - low > BLOCK:  # one word longer than a block
            parts = [values[data[i:min(i + BLOCK, high)]] * power[:min(BLOCK, high - i)] for i in range(low, high, BLOCK)]
            h = np.uint64(0)
            for part in parts:
                h = mix(np.array([h ^ part.sum(dtype=np.uint64)]))[0]
            out.append(np.array([h], np.uint64))
        else:
            piece = data[low:high]
            terms = values[piece] * power[:len(piece)]
            terms[_SPACE[piece]] = 0
            first = starts[at:upto] - low
            out.append(mix(np.add.reduceat(terms, first) * inverse[first]))
        at = upto
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n-gram that starts at each word; fewer than ``n`` words form one n-gram, no word none."""
    if not len(words):
        return words
    n = min(n, len(words))
    h = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        h = mix(h + words[k:len(words) - n + 1 + k])
    return h


def shingles(text: str, n: int) -> np.ndarray:
    """The sorted set of hashed word n-grams of a text, upper and lower case being the same."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    return np.unique(ngram_hashes(word_hashes(data, *spans(data)), n))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each word on, where there are as many; the cost does not depend on ``n``."""
    power, inverse, _ = _powers()
    out = [np.zeros(0, np.uint64)]
    for at in range(0, len(words) - n + 1, BLOCK - n):
        piece = words[at:at + BLOCK - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(piece * power[:len(piece)], dtype=np.uint64)])
        starts = np.arange(min(len(piece) - n + 1, BLOCK - n))
        out.append(mix((sums[starts + n] - sums[starts]) * inverse[starts]))
    return np.concatenate(out)


def record_batches(rows: Iterator[tuple[np.ndarray, ...]], names: list[str], size: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """Join the arrays of many documents to batches of moderate size."""
    waiting, held = [], 0
    for row in rows:
        waiting.append(row)
        held += len(row[0])
        if held >= size:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting)], names)
            waiting, held = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting)], names)
