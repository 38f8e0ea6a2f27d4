"""Mixing: targets, the flow between overlapping sources, and the draw of documents."""

from __future__ import annotations

import random
from collections import Counter
from itertools import chain, combinations, product

from motorlake.llm import mixing


def test_targets_stop_at_three_times_the_source():
    sizes = {"a": 10, "b": 1000, "c": 1000, None: 500}
    weights = mixing.cyclic_weights(sizes)
    assert weights == {"a": 5, "b": 2, "c": 1, None: 5}
    targets = mixing.share_out(2510, weights, sizes)
    assert targets["a"] == 30 and abs(sum(targets.values()) - 2510) < 1e-6
    assert targets[None] == 1500 and abs(targets["b"] - 2 * targets["c"]) < 1e-6
    assert mixing.share_out(0, {"a": 1}, {"a": 0}) == {"a": 0}


def test_flow_uses_shared_documents_for_the_short_source():
    taken = mixing.route([(["a"], 100), (["a", "b"], 100), (["b"], 20)], {"a": 100.0, "b": 120.0})
    assert sum(taken) == 220 and all(t <= 3 * w for t, w in zip(taken, (100, 100, 20)))
    assert taken[0] >= 75 and taken[2] <= 40


def test_flow_costs_no_more_than_any_other():
    """Every amount that each set could give, against the flow: it fills as much as possible at the least cost."""
    rng = random.Random(5)
    for _ in range(25):
        names = ["a", "b", None]
        supplies = [(rng.sample(names, rng.randint(1, 3)), rng.choice([0, 4, 8])) for _ in range(3)]
        quotas = {s: float(rng.randint(0, 20)) for s in names}
        steps = [[k for k in range(12) for _ in range(words // 4)] for _, words in supplies]

        def cost(taken):
            return -sum(taken), sum(sum(s[:t]) for s, t in zip(steps, taken))

        def fits(taken):
            groups = chain.from_iterable(combinations(range(3), n) for n in (1, 2, 3))
            return all(sum(taken[i] for i in g) <= sum(quotas[s] for s in set().union(*(supplies[i][0] for i in g))) for g in groups)

        best = min(cost(t) for t in product(*(range(len(s) + 1) for s in steps)) if fits(t))
        taken = mixing.route(supplies, quotas)
        assert fits(taken) and cost(taken) == best


def test_flow_over_many_sources():
    rng = random.Random(6)
    names = [f"host{i}" for i in range(10_000)]
    supplies = [([s], rng.randint(1, 10**6)) for s in names] + [(rng.sample(names, 2), rng.randint(1, 10**6)) for _ in range(5_000)]
    quotas = {s: float(rng.randint(1, 10**6)) for s in names}
    taken = mixing.route(supplies, quotas)
    assert all(0 <= t <= 3 * words for t, (_, words) in zip(taken, supplies))
    assert 0.9 * sum(quotas.values()) < sum(taken) <= sum(quotas.values())


def test_draw_meets_targets_and_repeats(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id = 7, null, repeat('word ', cast(1 + pmod(xxhash64(id), 90) as int))) as text",
                                        "case when id % 3 = 0 then 'hot' when id % 97 = 1 then null else concat('s', id % 5) end as source", "'x' as copies")
    drawn, targets, sizes = mixing.mix(docs)
    rows = drawn.collect()
    got = Counter()
    for r in rows:
        assert 0 <= r.copies <= 3
        got[r.sources[0]] += r["size"] * r.copies
    assert len(rows) == 3000 and all(abs(got[s] - targets[s]) <= 0.01 * targets[s] + 5 for s in sizes)
    assert sorted(map(str, mixing.mix(docs)[0].collect())) == sorted(map(str, rows))
    assert mixing.take(docs).columns == docs.columns
    assert mixing.take(docs.limit(0)).isEmpty()
    taken = Counter(r.doc_id for r in mixing.take(docs).collect())
    assert taken == Counter({r.doc_id: r.copies for r in rows if r.copies})


def test_repeated_rows_do_not_multiply(spark):
    docs = spark.range(40).selectExpr("id % 10 as doc_id", "'some words' as text", "'a' as source")
    assert mixing.take(docs).count() == 40


def test_texts_without_words_stop_at_the_cap_too(spark):
    docs = spark.range(1200).selectExpr("id as doc_id", "if(id % 6 = 0, '', 'some words') as text", "if(id < 12, 'a', 'b') as source")
    drawn, targets, sizes = mixing.mix(docs)
    assert targets["a"] == 3 * sizes["a"]
    assert {r.copies for r in drawn.collect() if r.sources == ["a"]} == {3}
