"""Passages that repeat across documents, by a sparse suffix array.

Of all suffixes only those at minimisers are retained: the positions of the least word n-gram in some window.
Equal passages select equal positions.  The retained suffixes are sorted over the whole cluster by a hash of their
first words, and each is compared with its neighbours in that order.  Matches are then extended to the left and
right: all runs of ``min_words`` words that reach over a match are sorted and compared in the same way, which finds
exactly the text that another document holds too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlake.llm.groups import store
from motorlake.llm.words import record_batches, spans, window_hashes, word_hashes

MIN_WORDS = 50
# Words of the n-grams that select positions, and n-grams in a window that must hold a selected one.
SEED_WORDS = 8
WINDOW = 20
_ROWS = 1 << 17


def selected_positions(words: np.ndarray) -> np.ndarray:
    """Positions of the least n-gram of every window (the leftmost of equals)."""
    seeds = window_hashes(words, SEED_WORDS)
    if len(seeds) < WINDOW:
        return np.zeros(0, np.int64)
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(seeds) - WINDOW + 1, _ROWS):
        windows = np.lib.stride_tricks.sliding_window_view(seeds[at:at + _ROWS + WINDOW - 1], WINDOW)
        found.append(at + np.arange(len(windows)) + windows.argmin(axis=1))
    return np.unique(np.concatenate(found))


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends = spans(data)
    return data, starts, ends, word_hashes(data, starts, ends)


def retained_suffixes(docs: DataFrame, prefix: int) -> DataFrame:
    """(prefix, doc, at): a hash of the first ``prefix`` words of every retained suffix, and where it starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    words = _words(text.as_py())[3]
                    first = window_hashes(words, prefix)
                    at = selected_positions(words)
                    at = at[at < len(first)]
                    yield first[at].view(np.int64), np.full(len(at), key), at.astype(np.int32)
        return record_batches(rows(), ["prefix", "doc", "at"])

    return docs.mapInArrow(run, "prefix long, doc long, at int")


def extended_windows(docs: DataFrame, prefix: int, min_words: int) -> DataFrame:
    """(words, doc, at, start, end): every run of ``min_words`` words that reaches over a matched suffix's prefix.

    ``docs`` holds ``doc``, ``text`` and the word positions ``matches``; start and end count characters.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for key, text, matches in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                    data, starts, ends, words = _words(text.as_py())
                    runs = window_hashes(words, min_words)
                    at = np.unique(np.array(matches.as_py())[:, None] - np.arange(min_words - prefix + 1))
                    at = at[(at >= 0) & (at < len(runs))]
                    chars = np.cumsum((data & 0xC0) != 0x80)  # characters up to and with each byte
                    yield runs[at].view(np.int64), np.full(len(at), key), at.astype(np.int32), chars[starts[at]] - 1, chars[ends[at + min_words - 1] - 1]
        return record_batches(rows(), ["words", "doc", "at", "start", "end"])

    return docs.mapInArrow(run, "words long, doc long, at int, start long, end long")


def mark_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare sorted rows (hash, doc, at, ...) with their neighbours; rows alone in their document's hash go.

    What remains gets a column ``first``, the least document with that hash.  Rows before or after this sorted range may
    continue its outermost hashes: their ``first`` stays NULL, and if rows of the last hash have left already, two rows
    with ``at`` = -1 stand for their least and greatest document.
    """
    held, opening, last_key, least, latest, names = None, None, None, 0, 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        names = [*batch.schema.names, "first"]
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        keys, docs = columns[:2]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        ends = np.append(starts[1:], len(keys))
        if opening is None:
            opening = keys[0]
        first = docs[starts]
        if keys[0] == last_key:
            first[0] = least
        last_key, least, latest = keys[-1], first[-1], docs[-1]
        is_open = keys[starts] == opening
        keep = (first != docs[ends - 1]) | is_open
        # The last hash may yet turn up in another document.
        wait = starts[-1] if not keep[-1] else len(keys)
        held = [c[wait:] for c in columns] if wait < len(keys) else None
        rows = np.repeat(keep, ends - starts)
        firsts = pa.array(np.repeat(first, ends - starts)[rows], mask=np.repeat(is_open, ends - starts)[rows])
        yield pa.RecordBatch.from_arrays([*(pa.array(c[rows]) for c in columns), firsts], names)
    if held is not None:
        yield pa.RecordBatch.from_arrays([*map(pa.array, held), pa.nulls(len(held[0]), pa.int64())], names)
    elif last_key is not None and last_key != opening:
        ends = [np.array([last_key] * 2), np.array([least, latest]), np.array([-1, -1], np.int32), *(np.zeros(2, c.dtype) for c in columns[3:])]
        yield pa.RecordBatch.from_arrays([*map(pa.array, ends), pa.nulls(2, pa.int64())], names)


def in_other_documents(rows: DataFrame) -> DataFrame:
    """Rows (hash, doc, at, ...) whose hash stands in at least two documents, with the ``first`` of these.

    The rows are sorted in ranges of about equal size, whatever their hashes: a hash that very many rows share takes
    several ranges.  Only the first and last hash of a range can go on in another one, so the table that settles
    these has at most two rows for each range and is broadcast.
    """
    key = rows.columns[0]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", first long"
    marked = store(rows.repartitionByRange(key, "doc", "at").sortWithinPartitions(key, "doc").mapInArrow(mark_neighbours, schema), "neighbours")
    outer = marked.filter("first is null").groupBy(key).agg(F.min("doc").alias("least"), F.max("doc").alias("greatest"))
    settled = marked.join(F.broadcast(outer.filter("least < greatest")), key, "left").withColumn("first", F.coalesce("first", "least"))
    return settled.filter("at >= 0 and first is not null").select(*marked.columns)


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per repeated passage: ``key``, ``start`` and ``end`` (characters), ``n_words`` and ``first_id``.

    A passage is the union of all runs of ``min_words`` words that some other document holds word for word;
    ``first_id`` is the smallest key of a document that shares a part of it.  Words are runs of characters other
    than ASCII white space.  Documents without repeats, NULL and short ones included, have no row.  Rows that
    share a key count as one document, and only ``key`` (an integer) and ``text`` are read.
    """
    prefix = min_words - WINDOW + 1
    if prefix < SEED_WORDS:
        raise ValueError(f"min_words must be at least {WINDOW + SEED_WORDS - 1}")
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    suffixes = store(retained_suffixes(texts, prefix), "suffixes")
    matched = in_other_documents(suffixes)
    places = store(matched.groupBy("doc").agg(F.collect_set("at").alias("matches")), "matches")
    windows = store(extended_windows(texts.join(places, "doc"), prefix, min_words), "windows")
    repeated = in_other_documents(windows).drop("words")

    order = Window.partitionBy("doc").orderBy("at")
    gap = F.col("at") - F.lag("at").over(order) > min_words
    passages = repeated.withColumn("gap", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("passage", F.sum("gap").over(order))
    return (passages.groupBy("doc", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                                   (F.max("at") - F.min("at") + min_words).cast("long").alias("n_words"), F.min("first").alias("first_id"))
            .select(F.col("doc").alias(key), "start", "end", "n_words", "first_id"))
