"""Removing text that an earlier document holds too, by fixed-block anchors.

Every document is cut into non-overlapping blocks of a few words, and these are indexed.  Every run of as many
words, wherever it starts, then looks itself up.  Any repeat of twice a block's length covers a whole block of the
earlier document, so no repeat is missed although only a fraction of the positions is indexed.  Around the hits,
text is compared in windows of the full length; windows that follow one another make up the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlake.llm.groups import store
from motorlake.llm.words import mix, record_batches, spans, window_hashes, word_hashes

WINDOW = 13
# Anchors are told apart by so many bits, which makes their rows shorter; what they lead to is compared in full.
ANCHOR_BITS = (1 << 48) - 1


def _runs(text: pa.Scalar, n: int) -> np.ndarray:
    """Hashes of the ``n`` words from each word on."""
    data = np.frombuffer(text.as_py(), np.uint8)
    return window_hashes(word_hashes(data, *spans(data)), n).view(np.int64)


def word_runs(texts: DataFrame, n: int, step: int) -> DataFrame:
    """(words, doc): a hash of the ``n`` words from every ``step``-th word on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    found = _runs(text, n)[::step] & ANCHOR_BITS
                    yield found, np.full(len(found), key)
        return record_batches(rows(), ["words", "doc"])

    return texts.select("doc", "text").mapInArrow(run, "words long, doc long")


def _windows(runs: np.ndarray, block: int, window: int) -> np.ndarray:
    """Hashes of the ``window`` words from each word on: those of the first and the last ``block`` words, which together cover them."""
    n = max(0, len(runs) - window + block)
    return mix(mix(runs[:n].view(np.uint64)) + runs[len(runs) - n:].view(np.uint64)).view(np.int64)


def windows_around(texts: DataFrame, block: int, window: int) -> DataFrame:
    """(words, doc): a hash of every different window of a text that covers one of the blocks whose hashes are in ``anchors``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for key, text, anchors in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                    if not anchors.is_valid:
                        continue
                    found = _runs(text, block)
                    before = np.concatenate([[0], np.cumsum(np.isin(found & ANCHOR_BITS, anchors.values.to_numpy()))])
                    inside = window - block + 1  # blocks in a window
                    words = np.unique(_windows(found, block, window)[before[inside:] > before[:-inside]])
                    yield words, np.full(len(words), key)
        return record_batches(rows(), ["words", "doc"])

    return texts.select("doc", "text", "anchors").mapInArrow(run, "words long, doc long")


def _without_repeats(texts: DataFrame, block: int, window: int) -> DataFrame:
    """(doc, n_words, n_removed, kept): texts without the words of the windows whose hashes are in ``repeats``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, kept = [], [], []
            for text, repeats in zip(batch.column(1), batch.column(2)):
                words = text.as_py().split()
                sizes.append(len(words))
                if repeats.is_valid:
                    starts = np.flatnonzero(np.isin(_windows(_runs(text, block), block, window), repeats.values.to_numpy()))
                    covered = np.zeros(len(words) + 1, np.int32)
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, starts + window, -1)
                    words = list(compress(words, np.cumsum(covered)[:-1] == 0))
                gone.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary())],
                                             ["doc", "n_words", "n_removed", "kept"])

    return texts.select("doc", "text", "repeats").mapInArrow(run, "doc long, n_words long, n_removed long, kept binary")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_removed`` and ``kept``, the text that is left.

    A word is removed if some ``window`` consecutive words around it also stand, one after the other, in a document
    with a smaller key.  Documents are compared as they were, not as they are left.  Words are runs of characters
    other than ASCII white space and are joined by one space again.  NULL and empty texts have no words; texts of
    fewer than ``window`` words are left alone.  Rows that share a key never remove each other's words.  ``key`` is an
    integer, and other columns are not read.
    """
    block = (window + 1) // 2
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    index = store(word_runs(texts, block, block).groupBy("words").agg(F.min("doc").alias("first")), "block-index")
    hits = store(word_runs(texts, block, 1).join(index.hint("shuffle_hash"), "words").filter("doc > first"), "hits")
    # The first document with a block must show its windows too; all later ones with that block have hit it themselves.
    anchors = hits.select("words", "doc").union(hits.select("words", "first").distinct()).groupBy("doc").agg(F.collect_set("words").alias("anchors"))

    # Both joins keep every text, so that texts are dealt out by document once for the two.
    windows = windows_around(texts.join(anchors, "doc", "left"), block, window)
    repeated = windows.withColumn("first", F.min("doc").over(Window.partitionBy("words"))).filter("doc > first")
    repeats = repeated.groupBy("doc").agg(F.collect_list("words").alias("repeats"))
    left = _without_repeats(texts.join(repeats, "doc", "left"), block, window)
    return left.select(F.col("doc").alias(key), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))
