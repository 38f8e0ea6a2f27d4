"""Removal of text that earlier documents hold too, against a search over all windows."""

from __future__ import annotations

import random
import re

from motorlake.llm.substrings import remove_repeats

COLUMNS = "doc_id long, text string, words int, at string"


def _expected(rows, window):
    words = {(d, t): re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first = {}
    for (d, _), w in sorted(words.items(), key=lambda x: x[0][0]):
        for i in range(len(w) - window + 1):
            first.setdefault(tuple(w[i:i + window]), d)
    out = []
    for d, t in rows:
        w = words[d, t]
        gone = {k for i in range(len(w) - window + 1) if first[tuple(w[i:i + window])] < d for k in range(i, i + window)}
        out.append((d, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def _made_up_rows():
    draw = random.Random(4)
    passages = [" ".join(draw.choices("abcdefgh", k=draw.randint(10, 40))) for _ in range(12)]
    texts = ["\n ".join(draw.choices(passages, k=draw.randint(1, 5))) + " end" * draw.randint(0, 3) for _ in range(80)]
    odd = [None, "", " \n\t", "one", "same word " * 300, "a b ż " * 9, texts[0], texts[0].replace(" ", "\t"), passages[0] * 50]
    # Rows that repeat a key: once with the same text, once with another.
    return [*enumerate([*texts, *odd]), (3, texts[3]), (5, texts[9])]


def test_words_of_earlier_documents_go(spark):
    rows = _made_up_rows()
    table = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], COLUMNS)
    for window in (13, 6):
        assert sorted(map(tuple, remove_repeats(table, window=window).collect())) == _expected(rows, window)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], COLUMNS)).isEmpty()


def test_rows_without_a_key_keep_their_words(spark):
    text = " ".join(map(str, range(30)))
    left = remove_repeats(spark.createDataFrame([(1, text, 1, "x"), (None, text, 1, "x"), (2, text, 1, "x"), (None, None, 1, "x")], COLUMNS))
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in left.collect()) == [(0, 0, 0), (0, 30, 0), (1, 30, 0), (2, 30, 30)]


def test_texts_are_shuffled_once(spark):
    table = spark.createDataFrame([(d, t, 1, "x") for d, t in _made_up_rows()], COLUMNS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables that are too large to broadcast
    try:
        left = remove_repeats(table)
        left.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ReusedExchange" in left._jdf.queryExecution().executedPlan().toString()
