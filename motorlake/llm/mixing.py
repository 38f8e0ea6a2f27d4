"""Mixing sources to target weights by a min-cost flow.

Documents that belong to the same set of sources are interchangeable, so only the number of words per
set enters the flow.  Words flow from the sets to the quotas of their sources; each further repetition
of a text costs more, which spreads repetition evenly.  The flow fixes how often each set is repeated,
and a seeded draw picks the documents that are taken once more than the others.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.llm.groups import store

MAX_REPEATS = 3
# Cost steps per repetition; more steps spread repetition more evenly between sets that share a source.
STEPS = 4
# Documents of a set and size class are drawn in so many portions.
PORTIONS = 1024
WORD = "[^\\x20\\x09-\\x0D]+"


def cyclic_weights(sources: Iterable[str | None], cycle: Sequence[int] = (5, 2, 1)) -> dict[str | None, int]:
    """Weights dealt in turn to the sources in code-point order, NULL last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def share_out(total: int, weights: Mapping[str | None, float], sizes: Mapping[str | None, int]) -> dict[str | None, float]:
    """Split ``total`` by weight; a source stops at MAX_REPEATS times its size and the others share the excess."""
    targets: dict[str | None, Fraction] = {}
    rest, open_ = Fraction(total), {s: Fraction(w) for s, w in weights.items()}
    while open_:
        unit = rest / sum(open_.values()) if sum(open_.values()) else Fraction(0)
        full = [s for s, w in open_.items() if unit * w > MAX_REPEATS * sizes[s]]
        if not full:
            targets |= {s: unit * w for s, w in open_.items()}
            break
        for s in full:
            targets[s] = Fraction(MAX_REPEATS * sizes[s])
            rest -= targets[s]
            del open_[s]
    return {s: float(t) for s, t in targets.items()}


class _Network:
    """Flow from sets of documents (from node 2 on) over their sources to the end; nodes 0 and 1 are start and end."""

    def __init__(self, nodes: int) -> None:
        self.out: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.left: list[int] = []  # capacity left; edge i ^ 1 is the reverse of edge i

    def edge(self, a: int, b: int, capacity: int) -> int:
        for x, y, c in ((a, b, capacity), (b, a, 0)):
            self.out[x].append(len(self.to))
            self.to.append(y)
            self.left.append(c)
        return len(self.to) - 2

    def _levels(self) -> list[int]:
        """Steps from the start to every node that can still be reached, -1 for the others."""
        level = [-1] * len(self.out)
        level[0], queue = 0, deque([0])
        while queue:
            at = queue.popleft()
            for e in self.out[at]:
                if self.left[e] and level[self.to[e]] < 0:
                    level[self.to[e]] = level[at] + 1
                    queue.append(self.to[e])
        return level

    def fill(self) -> None:
        """Add flow until no path from start to end has capacity left, along all shortest paths at a time."""
        while (level := self._levels())[1] >= 0:
            tried, path, at = [0] * len(self.out), [], 0
            while True:
                if at == 1:
                    amount = min(self.left[e] for e in path)
                    for e in path:
                        self.left[e] -= amount
                        self.left[e ^ 1] += amount
                    full = next(i for i, e in enumerate(path) if not self.left[e])
                    at = self.to[path[full] ^ 1]
                    del path[full:]
                elif tried[at] < len(self.out[at]):
                    e = self.out[at][tried[at]]
                    if self.left[e] and level[self.to[e]] == level[at] + 1:
                        path.append(e)
                        at = self.to[e]
                    else:
                        tried[at] += 1
                elif path:
                    at = self.to[path.pop() ^ 1]
                    tried[at] += 1
                else:
                    break


def route(supplies: Sequence[tuple[Sequence[str | None], int]], quotas: Mapping[str | None, float]) -> list[int]:
    """Words taken from each set of sources by a min-cost flow that fills the quotas.

    ``supplies`` holds the sources and the words of each set.  A set can give MAX_REPEATS times its words, at a
    marginal cost that rises in steps.  Only what leaves the start has a cost, and more flow never takes back what a set
    gives already; so filling the network at the lowest cost first, then opening one step after the other, is optimal.
    """
    source = {s: 2 + len(supplies) + i for i, s in enumerate(quotas)}
    network = _Network(2 + len(supplies) + len(source))
    given = [network.edge(0, 2 + i, 0) for i in range(len(supplies))]
    for i, (members, words) in enumerate(supplies):
        for s in members:
            network.edge(2 + i, source[s], MAX_REPEATS * words)
    for s, quota in quotas.items():
        network.edge(source[s], 1, round(quota))
    for step in range(MAX_REPEATS * STEPS):
        for e, (_, words) in zip(given, supplies):
            network.left[e] += words * (step + 1) // STEPS - words * step // STEPS
        network.fill()
    return [network.left[e ^ 1] for e in given]


def _cuts(portions: pd.DataFrame) -> pd.DataFrame:
    """Per size class of one set, the number of portions that are taken once more.

    Classes are visited from large to small documents, and what the large ones miss or exceed is made up
    by the smaller ones.
    """
    rate = portions["rate"].iloc[0]
    part = rate - int(rate)
    owed, rows = 0.0, []
    for size_class, own in sorted(portions.groupby("size_class"), reverse=True):
        own = own.sort_values("portion")
        owed += part * own["words"].sum()
        reached = own["words"].cumsum()
        below = int((reached <= owed).sum()) if part else 0  # texts without words would all fit
        taken = float(reached.iloc[below - 1]) if below else 0.0
        if below < len(own) and reached.iloc[below] - owed < owed - taken:
            taken, below = float(reached.iloc[below]), below + 1
        owed -= taken
        rows.append((own["members"].iloc[0], size_class, int(rate), int(own["portion"].iloc[below - 1]) + 1 if below else 0))
    return pd.DataFrame(rows, columns=["members", "size_class", "repeats", "cut"])


def _drawn_by(docs: DataFrame, key: str, text: str, sources: str, seed: int) -> dict[str, Column]:
    """What decides how often a row is taken: its set of sources, its size and the portion that it belongs to."""
    members = F.array_sort(F.array_distinct(sources)) if docs.schema[sources].dataType.typeName() == "array" else F.array(sources)
    size = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")
    return {"members": F.to_json(F.struct(members.alias("s")), {"ignoreNullFields": "false"}), "sources": members, "size": size,
            "portion": F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(PORTIONS)).cast("int")}


def _plan(docs: DataFrame, weigh: Callable[[Iterable[str | None]], Mapping[str | None, float]] = cyclic_weights, key: str = "doc_id",
          text: str = "text", sources: str = "source", seed: int = 0) -> tuple[DataFrame, DataFrame, dict, dict]:
    """The rows with what decides their draw, the cut of every set and size class, targets and source sizes."""
    spark = docs.sparkSession
    sized = store(docs.select(F.col(key).alias("key"), *(c.alias(n) for n, c in _drawn_by(docs, key, text, sources, seed).items()))
                  .withColumn("size_class", F.length(F.bin("size"))), "sizes")
    portions = store(sized.groupBy("members", "size_class", "portion").agg(F.first("sources").alias("sources"), F.sum("size").alias("words")), "portions")
    sets = portions.groupBy("members").agg(F.first("sources").alias("sources"), F.sum("words").alias("words")).orderBy("members").collect()
    sizes: dict[str | None, int] = defaultdict(int)
    for s in sets:
        for source in s["sources"]:
            sizes[source] += s["words"]
    targets = share_out(sum(s["words"] for s in sets), weigh(sizes), sizes)
    taken = route([(s["sources"], s["words"]) for s in sets], targets)
    rates = spark.createDataFrame(pa.table({"members": pa.array([s["members"] for s in sets], pa.string()),
                                            "rate": pa.array([t / s["words"] if s["words"] else 1.0 for s, t in zip(sets, taken)], pa.float64())}))
    cuts = (portions.drop("sources").join(rates, "members").groupBy("members")
            .applyInPandas(_cuts, "members string, size_class int, repeats int, cut int"))
    return sized, cuts, targets, dict(sizes)


def mix(docs: DataFrame, weigh: Callable[[Iterable[str | None]], Mapping[str | None, float]] = cyclic_weights,
        key: str = "doc_id", text: str = "text", sources: str = "source", seed: int = 0) -> tuple[DataFrame, dict, dict]:
    """How often the mix takes each document: ``(key, members, size, copies)``, targets and source sizes.

    ``sources`` is a string column, or an array of strings for documents that belong to several sources.
    A document's size is its number of words; NULL and empty texts have none and are taken as their set is.
    NULL is a source like any other.  The draw depends on ``key`` and ``seed`` alone, so reruns agree.
    """
    sized, cuts, targets, sizes = _plan(docs, weigh, key, text, sources, seed)
    copies = F.col("repeats") + (F.col("portion") < F.col("cut")).cast("int")
    drawn = sized.join(cuts, ["members", "size_class"]).select(F.col("key").alias(key), "sources", "size", copies.alias("copies"))
    return drawn, targets, sizes


def take(docs: DataFrame, key: str = "doc_id", text: str = "text", sources: str = "source", seed: int = 0, **options) -> DataFrame:
    """The mixed corpus: every row as often as the mix takes it, in the columns of ``docs``.

    The cuts, a few for each set of sources, are brought to the rows, so repeated keys do not multiply.
    """
    cuts = _plan(docs, key=key, text=text, sources=sources, seed=seed, **options)[1]
    cuts = cuts.select(*(F.col(c).alias(f"_{c}") for c in cuts.columns))
    by = _drawn_by(docs, key, text, sources, seed)
    rows = docs.withColumns({"_set": by["members"], "_class": F.length(F.bin(by["size"])), "_portion": by["portion"]})
    drawn = rows.join(F.broadcast(cuts), (F.col("_set") == F.col("_members")) & (F.col("_class") == F.col("_size_class")))
    copies = F.col("_repeats") + (F.col("_portion") < F.col("_cut")).cast("int")
    return drawn.withColumn("_copies", copies).filter("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
