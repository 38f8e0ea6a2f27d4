"""Byte-level BPE encoding and decoding of whole documents.

A word is encoded by a segment tree over the merge ranks of its adjacent symbol pairs.  The root is
the leftmost pair of lowest rank; merging it changes three leaves, each updated in logarithmic
time, until no pair can be merged.  Long words therefore stay cheap.  The trees of many words are
kept side by side in arrays and merged together, and frequent words are encoded once per worker.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How byte-level vocabularies of this family cut text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A single space between two other characters always starts a word, so long texts are cut there.
_CUT = re.compile(r"(?<=\S)(?= \S)")
BLOCK = 1 << 20
_TREE_CELLS = 1 << 17
_CACHED_WORDS = 400_000
_CACHED_LENGTH = 64
_BATCH_BYTES = 4 << 20


def _byte_symbols() -> list[str]:
    """The visible character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for the code points from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class Bpe:
    """Encoder and decoder of one vocabulary file in the JSON format of byte-level BPE tokenizers."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model, cutter = parsed["model"], parsed.get("pre_tokenizer") or {}
        if model.get("type") != "BPE" or cutter.get("type") != "ByteLevel" or cutter.get("add_prefix_space") or parsed.get("normalizer"):
            raise ValueError("only byte-level BPE vocabularies without normaliser and prefix space are supported")
        symbols = _byte_symbols()
        byte_of = {s: b for b, s in enumerate(symbols)}
        ids = model["vocab"]
        special = {t["content"]: t["id"] for t in parsed.get("added_tokens") or []}
        spelled = {i: bytes(byte_of[c] for c in token) for token, i in ids.items() if token not in special}
        spelled |= {i: token.encode() for token, i in special.items()}
        self.size = max(spelled) + 1
        self.length = np.array([len(spelled.get(i, b"")) for i in range(self.size)])
        self.start = np.cumsum(self.length) - self.length
        self.spelling = np.frombuffer(b"".join(spelled.get(i, b"") for i in range(self.size)), np.uint8)
        self.special = {token: np.array([i], "<u4").tobytes() for token, i in special.items()}
        self.split = regex.compile("|".join(regex.escape(t) for t in sorted(special, key=len, reverse=True))) if special else None
        self.first = np.array([ids[s] for s in symbols])
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merged = np.array([ids[a + b] for a, b in merges])
        codes = np.array([ids[a] * self.size + ids[b] for a, b in merges])
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        self.words: dict[str, bytes] = {}

    def _keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, leaves: int) -> np.ndarray:
        """rank * leaves + position of symbol pairs, so that the least is the leftmost of the lowest rank."""
        code = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        found = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[found] == code, self.order[found] * leaves + at, len(self.codes) * leaves)

    def merge(self, words: list[bytes], leaves: int) -> list[bytes]:
        """Token ids of words of at most ``leaves`` bytes, a power of two, one segment tree each."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.full((len(words), leaves + 1), -1)  # the last column stands for the end of the word
        ids[:, :-1][np.arange(leaves) < lengths[:, None]] = self.first[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.arange(1, leaves + 2), (len(words), 1))
        before = np.tile(np.arange(-1, leaves), (len(words), 1))
        none = len(self.codes) * leaves
        tree = [self._keys(ids[:, :-1], ids[:, 1:], np.arange(leaves), leaves)]
        while tree[-1].shape[1] > 1:
            tree.append(np.minimum(tree[-1][:, ::2], tree[-1][:, 1::2]))
        live = np.arange(len(words))
        while len(live := live[tree[-1][live, 0] < none]):
            rank, at = np.divmod(tree[-1][live, 0], leaves)
            gone = after[live, at]
            following = after[live, gone]
            after[live, at], before[live, following] = following, at
            ids[live, at], ids[live, gone] = self.merged[rank], -1
            # Leaves to renew: the merged pair's, the vanished symbol's, and the pair on the left.
            previous = before[live, at]
            left = np.where(previous < 0, leaves, previous)
            rows, leaf = np.concatenate([live, live, live]), np.concatenate([gone, at, np.maximum(previous, 0)])
            keys = np.concatenate([
                np.full(len(live), none), self._keys(ids[live, at], ids[live, following], at, leaves),
                np.where(previous < 0, 0, self._keys(ids[live, left], ids[live, at], previous, leaves))])
            there = np.concatenate([np.ones(2 * len(live), bool), previous >= 0])
            rows, leaf = rows[there], leaf[there]
            tree[0][rows, leaf] = keys[there]
            for low, high in zip(tree, tree[1:]):
                leaf = leaf >> 1
                high[rows, leaf] = np.minimum(low[rows, 2 * leaf], low[rows, 2 * leaf + 1])
        kept = ids >= 0
        ends = np.cumsum(kept.sum(axis=1)) * 4
        flat = ids[kept].astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _learn(self, words: set[str]) -> None:
        """Encode words not met before, those of similar length together."""
        by_size = defaultdict(list)
        for word in words:
            by_size[1 << (len(word.encode()) - 1).bit_length()].append(word)
        for leaves, group in by_size.items():
            step = max(1, _TREE_CELLS // leaves)
            for at in range(0, len(group), step):
                part = group[at:at + step]
                self.words.update(zip(part, self.merge([w.encode() for w in part], leaves)))

    def _blocks(self, text: str) -> Iterator[str]:
        """The text in blocks that can be encoded on their own; special tokens are blocks of their own."""
        at = 0
        for found in [*(self.split.finditer(text) if self.split else ()), None]:
            end = found.start() if found else len(text)
            while at < end:
                cut = _CUT.search(text, at + BLOCK, end) if end - at > BLOCK else None
                upto = cut.start() if cut else end
                yield text[at:upto]
                at = upto
            if found:
                yield found[0]
                at = found.end()

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; special tokens are recognised."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []

        def flush() -> None:
            met = set().union(*(words for _, words in waiting))
            if len(self.words) > _CACHED_WORDS:
                self.words = {w: self.words[w] for w in met if w in self.words}
            self._learn(met - self.words.keys())
            for i, words in waiting:
                out[i].append(b"".join(map(self.words.__getitem__, words)))
            for word in met:
                if len(word) > _CACHED_LENGTH:
                    del self.words[word]
            waiting.clear()

        size = 0
        for i, text in enumerate(texts):
            for block in self._blocks(text):
                if block in self.special:
                    flush()
                    out[i].append(self.special[block])
                    continue
                waiting.append((i, WORDS.findall(block)))
                size += len(block)
                if size >= BLOCK:
                    flush()
                    size = 0
        flush()
        return [b"".join(parts) for parts in out]

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        tokens = np.frombuffer(ids, "<u4")
        length = self.length[tokens]
        shift = self.start[tokens] - (np.cumsum(length) - length)
        return self.spelling[np.repeat(shift, length) + np.arange(length.sum())].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _loaded(spec: str) -> Bpe:
    return Bpe(spec)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default the 50k byte-level file in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _transcode(rows: DataFrame, vocabulary: str, fields: list[T.StructField], columns) -> DataFrame:
    """Replace the last column by ``columns(bpe, values)``, in output batches of bounded size."""
    spec = rows.sparkSession.sparkContext.broadcast(vocabulary)
    schema = T.StructType([*rows.schema.fields[:-1], *fields])
    kinds = {T.BinaryType(): pa.binary(), T.StringType(): pa.string(), T.LongType(): pa.int64()}
    arrow = [kinds[f.dataType] for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(spec.value)
        for batch in batches:
            values = batch.column(batch.num_columns - 1)
            sizes = pc.cumulative_sum(pc.binary_length(values)).to_numpy()
            start = 0
            while start < len(values):
                limit = (sizes[start - 1] if start else 0) + _BATCH_BYTES
                end = max(start + 1, int(np.searchsorted(sizes, limit)))
                made = columns(bpe, values.slice(start, end - start).to_pylist())
                kept = [c.slice(start, end - start) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, made, arrow)], schema.names)
                start = end

    return rows.mapInArrow(run, schema)


def _encoded(bpe: Bpe, texts: list[str]) -> tuple[list[int], list[bytes]]:
    ids = bpe.encode(texts)
    return [len(x) // 4 for x in ids], ids


def _round_trip(bpe: Bpe, texts: list[str]) -> tuple[list[int], list[bytes], list[str]]:
    sizes, ids = _encoded(bpe, texts)
    return sizes, ids, [bpe.decode(x) for x in ids]


_IDS = [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())]


def encode(docs: DataFrame, vocabulary: str, text: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns with ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    The whole text is encoded; a NULL or empty text has no tokens.  Other columns are not read.
    """
    rows = docs.select(*carry, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    return _transcode(rows, vocabulary, _IDS, _encoded)


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns with the ``text`` that the ids stand for; NULL ids give an empty text."""
    rows = encoded.select(*carry, F.coalesce(F.col(ids), F.lit(b"")).alias("_ids"))
    return _transcode(rows, vocabulary, [T.StructField("text", T.StringType())], lambda bpe, ids: ([bpe.decode(x) for x in ids],))


def round_trip(docs: DataFrame, vocabulary: str, text: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``encode`` with the text ``decoded`` from the ids beside them, in one pass."""
    rows = docs.select(*carry, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    return _transcode(rows, vocabulary, [*_IDS, T.StructField("decoded", T.StringType())], _round_trip)
