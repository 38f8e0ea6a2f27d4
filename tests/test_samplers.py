"""Laws of the seeded samplers: repeatability, independence and distribution shares."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from motorlake.config import SEASONAL_MONTH_WEIGHTS
from motorlake.functions import identity as idn
from motorlake.functions.rules import nip_valid, pesel_valid
from motorlake.functions.sampling import (
    clipped_lognormal_cents, sample_positions, seasonal_date, seeded_uniform, uniform_int, weighted_choice,
)
from motorlake.plans.audits import expected_month_shares

N = 200_000


def _within(observed: int, n: int, p: float, k: float = 5.0) -> bool:
    return abs(observed - n * p) <= k * math.sqrt(n * p * (1 - p)) + 1


def test_uniform_is_the_same_under_any_partitioning(spark):
    a = spark.range(1, 5001, 1, 1).select("id", seeded_uniform("id", "t").alias("u"))
    b = spark.range(1, 5001, 1, 7).orderBy(F.desc("id")).select("id", seeded_uniform("id", "t").alias("u"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_uniform_depends_on_seed_and_tag(spark):
    df = spark.range(1, 1001).select(
        seeded_uniform("id", "t", 42).alias("a"), seeded_uniform("id", "t", 43).alias("b"),
        seeded_uniform("id", "u", 42).alias("c"),
    )
    r = df.agg(F.count_if(F.col("a") == F.col("b")).alias("ab"), F.count_if(F.col("a") == F.col("c")).alias("ac")).first()
    assert r["ab"] == 0 and r["ac"] == 0


def test_uniform_shares_and_correlation(spark):
    df = spark.range(1, N + 1).select(seeded_uniform("id", "a").alias("a"), seeded_uniform("id", "b").alias("b"))
    r = df.agg(F.min("a"), F.max("a"), F.corr("a", "b"), *[F.count_if(F.col("a") < x).alias(f"s{i}")
                                                           for i, x in enumerate((0.1, 0.5, 0.9))]).first()
    assert 0 < r[0] and r[1] < 1
    assert abs(r[2]) < 0.01
    for i, x in enumerate((0.1, 0.5, 0.9)):
        assert _within(r[f"s{i}"], N, x)


def test_uniform_int_covers_both_ends(spark):
    vals = {r[0] for r in spark.range(1, 2001).select(uniform_int("id", 3, 7, "t")).distinct().collect()}
    assert vals == {3, 4, 5, 6, 7}


def test_weighted_choice_shares_zero_weight_and_repeats(spark):
    values, weights = ["x", "y", "z", "x", "never"], [50, 30, 10, 10, 0]
    counts = dict(
        spark.range(1, N + 1).select(weighted_choice("id", values, weights, "w").alias("v"))
        .groupBy("v").count().collect()
    )
    assert "never" not in counts
    assert _within(counts["x"], N, 0.6) and _within(counts["y"], N, 0.3) and _within(counts["z"], N, 0.1)


def test_seasonal_dates_follow_month_weights(spark):
    start, end = dt.date(2020, 1, 1), dt.date(2024, 12, 31)
    df = spark.range(1, N + 1).select(seasonal_date("id", start, end, SEASONAL_MONTH_WEIGHTS, "s").alias("d"))
    r = df.agg(F.min("d"), F.max("d"), F.count_distinct("d")).first()
    assert r[0] >= start and r[1] < end and r[2] == 1826
    months = dict(df.groupBy(F.month("d")).count().collect())
    for m, share in expected_month_shares().items():
        assert _within(months[m], N, share), (m, months[m], share)


def test_clipped_lognormal_bounds_median_and_tail(spark):
    df = spark.range(1, N + 1).select((clipped_lognormal_cents("id", 4.5, 1.0, 10, 50_000, "l") / 100).alias("k"))
    r = df.agg(F.min("k"), F.max("k"), F.percentile_approx("k", 0.5, 10000), F.count_if(F.col("k") == 10.0)).first()
    assert r[0] >= 10 and r[1] <= 50_000
    assert abs(r[2] - math.exp(4.5)) < 2.0
    p_low = 0.5 * (1 + math.erf((math.log(10.005) - 4.5) / math.sqrt(2)))
    assert _within(r[3], N, p_low)


def test_sample_positions_are_distinct_and_uniform(spark):
    n, k, sites = 40, 5, 20_000
    df = spark.range(1, sites + 1).select(sample_positions("id", n, k, "p").alias("p"))
    rows = df.collect()
    assert all(len(set(r.p)) == k and all(0 <= x < n for x in r.p) for r in rows)
    per_pos = [0] * n
    for r in rows:
        for x in r.p:
            per_pos[x] += 1
    for c in per_pos:
        assert _within(c, sites, k / n)
    small = spark.range(1, 11).select(sample_positions("id", 3, k, "p").alias("p")).collect()
    assert all(sorted(r.p) == [0, 1, 2] for r in small)


def test_generated_identity_numbers_pass_their_check_digits(spark):
    df = spark.range(1, 20_001).select(idn.pesel("id", "p").alias("pesel"), idn.nip("id", "n").alias("nip"),
                                       idn.vin("id", "v").alias("vin"))
    r = df.agg(F.count_if(~pesel_valid("pesel")), F.count_if(~nip_valid("nip")),
               F.count_if(F.length("vin") != 18), F.count_if(~F.col("vin").rlike("^[A-Z]{3}[0-9]{9}[A-Z]{6}$"))).first()
    assert tuple(r) == (0, 0, 0, 0)


def test_check_digit_rules_reject_bad_shapes(spark):
    # made-up id values for the test: one valid pair, then wrong digits, spaces and lengths
    rows = [("44051401458", "1234563218"), ("44051401459", "1234563219"), (" 4405140145", "123456321 "),
            ("4405140145", "123456321"), ("", "")]
    df = spark.createDataFrame(rows, "p string, n string")
    got = [(r[0], r[1]) for r in df.select(pesel_valid("p"), nip_valid("n")).collect()]
    assert got[0] == (True, True)
    assert all(g == (False, False) for g in got[1:])
