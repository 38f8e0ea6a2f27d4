"""BPE against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from motorlake.llm import bpe


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


ODD = ["", " ", "\n\n  x\t", "it's we'll 'S", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "naïve — 漢字 🙂🙂", "a" * 20_000, "word " * 300_000, "\x00\x1c\x85  　."]


def test_same_ids_as_the_library(vocabulary, library):
    ours = bpe.Bpe(vocabulary).encode(ODD)
    assert [np.frombuffer(x, "<u4").tolist() for x in ours] == [e.ids for e in library.encode_batch(ODD, add_special_tokens=False)]


def test_random_texts(vocabulary, library):
    coder = bpe.Bpe(vocabulary)

    @settings(max_examples=150, deadline=None)
    @given(st.text(max_size=60))
    def check(text):
        ids = coder.encode([text])[0]
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert coder.decode(ids) == text

    check()


def test_columns(spark, vocabulary):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, None])], "doc_id long, text string")
    coded = bpe.encode(rows, vocabulary)
    assert {r.doc_id: r.text for r in bpe.decode(coded, vocabulary).collect()} == dict(enumerate([*ODD, ""]))
    assert {r.doc_id: r.n_tokens for r in coded.collect()}[len(ODD)] == 0
    assert bpe.encode(rows.limit(0), vocabulary).isEmpty()


def test_other_vocabularies_are_refused(vocabulary):
    with pytest.raises(ValueError):
        bpe.Bpe(vocabulary.replace('"ByteLevel"', '"Whitespace"'))
