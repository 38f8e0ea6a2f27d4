"""Seeded column samplers.

Every sampler is a native Spark column expression (no Python UDF): a value is a pure
function of ``(seed, tag, key)``, so output does not depend on partitioning, retries,
row order or which other rows exist.  ``tag`` names the draw (``table.column``, with a
suffix when a column needs several draws) so that different columns are independent.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import math
from fractions import Fraction
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_52 = float(2**52)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_salt(seed: int, tag: str) -> int:
    """A signed 64-bit constant derived from (seed, tag); folded into the per-row hash."""
    d = hashlib.blake2b(f"{seed}:{tag}".encode("utf-8"), digest_size=8).digest()
    return int.from_bytes(d, "little", signed=True)


def hash52(key, tag: str, seed: int = 42) -> Column:
    """Non-negative 52-bit hash of (seed, tag, key); the root of every sampler."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(tag_salt(seed, tag)), _col(key)), 12)


def seeded_uniform(key, tag: str, seed: int = 42) -> Column:
    """Uniform real strictly inside (0, 1)."""
    return (hash52(key, tag, seed).cast("double") + F.lit(0.5)) / F.lit(TWO_52)


def uniform_int(key, lo: int, hi: int, tag: str, seed: int = 42) -> Column:
    """Integer uniform over ``lo..hi``, both ends included."""
    if hi < lo:
        raise ValueError(f"empty range {lo}..{hi}")
    return F.lit(lo).cast("long") + F.pmod(hash52(key, tag, seed), F.lit(hi - lo + 1))


def uniform_index(key, n, tag: str, seed: int = 42) -> Column:
    """Integer uniform over ``0..n-1`` where ``n`` may be a column (a pool size); NULL when ``n`` is 0."""
    n = (F.lit(n) if isinstance(n, int) else _col(n)).cast("long")
    return F.when(n > 0, F.pmod(hash52(key, tag, seed), F.greatest(n, F.lit(1))))


def uniform_real(key, lo: float, hi: float, tag: str, seed: int = 42) -> Column:
    """Real uniform over ``[lo, hi)``, unrounded."""
    return F.lit(float(lo)) + seeded_uniform(key, tag, seed) * F.lit(float(hi - lo))


def uniform_cents(key, lo: float, hi: float, tag: str, seed: int = 42) -> Column:
    """``U(lo, hi)`` rounded half up to whole cents, as a long number of cents."""
    return F.floor(uniform_real(key, lo * 100.0, hi * 100.0, tag, seed) + F.lit(0.5)).cast("long")


def bernoulli(key, p: float, tag: str, seed: int = 42) -> Column:
    """True with probability ``p``."""
    return seeded_uniform(key, tag, seed) < F.lit(float(p))


def uniform_choice(key, values: Sequence, tag: str, seed: int = 42) -> Column:
    """One slot of ``values``; repeated entries act as weights."""
    if not values:
        raise ValueError("uniform_choice needs at least one value")
    arr = F.array(*[F.lit(v) for v in values])
    idx = (F.pmod(hash52(key, tag, seed), F.lit(len(values))) + 1).cast("int")
    return F.element_at(arr, idx)


def integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale weights to the smallest integers with the same ratios (exact for decimals)."""
    fr = [Fraction(str(w)) for w in weights]
    if any(f < 0 for f in fr) or sum(fr) <= 0:
        raise ValueError(f"weights must be non-negative with a positive sum: {weights}")
    lcm = 1
    for f in fr:
        lcm = lcm * f.denominator // math.gcd(lcm, f.denominator)
    ints = [int(f * lcm) for f in fr]
    g = 0
    for i in ints:
        g = math.gcd(g, i)
    return [i // g for i in ints]


@functools.lru_cache(maxsize=64)
def _int_array_expr(values: tuple) -> Column:
    return F.expr("array(" + ",".join(str(v) for v in values) + ")")


def literal_array(values: list) -> Column:
    """An array literal; long integer tables are passed as one SQL expression (one call, folded once)."""
    if len(values) > 256 and all(isinstance(v, int) and not isinstance(v, bool) for v in values):
        return _int_array_expr(tuple(values))
    return F.array(*[F.lit(v) for v in values])


def alias_table(weights: Sequence[float]) -> tuple[list[int], list[int], int]:
    """Walker's alias table: slot ``i`` yields ``i`` below ``limits[i]`` of ``total`` tickets, else ``others[i]``."""
    ints = integer_weights(weights)
    total, n = sum(ints), len(ints)
    share = [w * n for w in ints]
    limits, others = [total] * n, list(range(n))
    low = [i for i, x in enumerate(share) if x < total]
    high = [i for i, x in enumerate(share) if x >= total]
    while low and high:
        i, j = low.pop(), high[-1]
        limits[i], others[i] = share[i], j
        share[j] -= total - share[i]
        if share[j] < total:
            low.append(high.pop())
    return limits, others, total


def weighted_choice(key, values: Sequence, weights: Sequence[float], tag: str, seed: int = 42) -> Column:
    """Categorical draw; weights are normalised, a repeated value adds its weights, weight 0 never occurs.

    One hash picks a slot of the alias table and decides between the slot's two values, so the cost and the
    table's size do not depend on how fine the weights are.
    """
    if len(values) != len(weights) or not values:
        raise ValueError("values and weights must be non-empty and of equal length")
    limits, others, total = alias_table(weights)
    n = len(values)
    h = hash52(key, tag, seed)
    slot = F.pmod(h, F.lit(n))
    ticket = F.pmod(F.floor(h / F.lit(n)), F.lit(total))
    other = ticket >= F.element_at(literal_array(limits), (slot + 1).cast("int"))
    return F.element_at(literal_array([*values, *(values[i] for i in others)]), (slot + 1 + other.cast("int") * n).cast("int"))


def normal(key, tag: str, seed: int = 42) -> Column:
    """Standard normal draw by Box-Muller over two independent uniforms."""
    u1 = seeded_uniform(key, tag + "#1", seed)
    u2 = seeded_uniform(key, tag + "#2", seed)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def clipped_lognormal_cents(key, mu: float, sigma: float, lo: float, hi: float, tag: str, seed: int = 42) -> Column:
    """``exp(mu + sigma * Z)`` rounded half up to cents, then clamped to ``[lo, hi]``; long cents.

    Clamping the real value first is the same as clamping the rounded one (the bounds lie on
    the cent grid) and keeps the cast safe from overflow.
    """
    x = F.exp(F.lit(float(mu)) + F.lit(float(sigma)) * normal(key, tag, seed))
    x = F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi)))
    return F.floor(x * F.lit(100.0) + F.lit(0.5)).cast("long")


def uniform_date(key, start: dt.date, end: dt.date, tag: str, seed: int = 42) -> Column:
    """Day uniform over ``[start, end)``."""
    n = (end - start).days
    if n <= 0:
        raise ValueError("empty date range")
    return F.date_add(F.lit(start), F.pmod(hash52(key, tag, seed), F.lit(n)).cast("int"))


def seasonal_segments(start: dt.date, end: dt.date, month_weights: Sequence[float]):
    """Calendar-month segments of ``[start, end)`` with integer tickets per day.

    Returns ``(segments, total)`` where each segment is
    ``(first_day_offset, days, tickets_per_day, cumulative_tickets_before)``.
    """
    ints = integer_weights(month_weights)
    segs = []
    cum = 0
    d = start
    while d < end:
        nxt = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
        seg_end = min(nxt, end)
        days = (seg_end - d).days
        w = ints[d.month - 1]
        segs.append(((d - start).days, days, w, cum))
        cum += days * w
        d = seg_end
    if cum == 0:
        raise ValueError("all month weights are zero in the period")
    return segs, cum


def seasonal_date(key, start: dt.date, end: dt.date, month_weights: Sequence[float], tag: str, seed: int = 42) -> Column:
    """Day in ``[start, end)`` with each day's probability proportional to its month's weight.

    A calendar month of the period is drawn by the weight of all its days, then a day uniform within it.
    """
    segments, _ = seasonal_segments(start, end, month_weights)
    # first day and number of days of a month, in one integer
    month = weighted_choice(key, [first * 32 + days for first, days, _, _ in segments], [days * w for _, days, w, _ in segments], tag, seed)
    day = F.pmod(hash52(key, tag + "#day", seed), month % 32)
    return F.date_add(F.lit(start), (F.floor(month / 32) + day).cast("int"))


def date_between(key, lo, hi, tag: str, seed: int = 42) -> Column:
    """Day uniform over ``lo..hi`` (per-row date columns, both ends included; ``lo`` if hi < lo)."""
    lo, hi = _col(lo), _col(hi)
    span = F.greatest(F.datediff(hi, lo), F.lit(0)) + 1
    return F.date_add(lo, F.pmod(hash52(key, tag, seed), span.cast("long")).cast("int"))


def date_offset(day, days: Column) -> Column:
    """Move a date by a (possibly negative) whole number of days."""
    return F.date_add(_col(day), days.cast("int"))


def time_of_day(key, day, hours: Sequence[int], weights: Sequence[float] | None, tag: str,
                seed: int = 42, minutes: bool = True) -> Column:
    """A ``timestamp_ntz`` on ``day`` at a weighted (or uniform) hour and, optionally, a uniform minute."""
    if weights is None:
        hour = uniform_choice(key, list(hours), tag + "#h", seed)
    else:
        hour = weighted_choice(key, list(hours), list(weights), tag + "#h", seed)
    mins = hour.cast("long") * 60
    if minutes:
        mins = mins + uniform_int(key, 0, 59, tag + "#m", seed)
    return F.timestamp_add("MINUTE", mins, _col(day).cast("timestamp_ntz"))


def sample_positions(key, n, k: int, tag: str, seed: int = 42) -> Column:
    """``min(k, n)`` distinct positions in ``0..n-1`` drawn without replacement (Floyd's algorithm).

    ``n`` is an integer or a column of the row (not a subquery); ``k`` is a small constant.
    Returns ``array<long>`` in ascending order; each k-subset is equally likely.  The k steps
    run as one ``aggregate`` over ``0..k-1`` with the chosen positions as accumulator, so each
    step is evaluated once.
    """
    n = (F.lit(n) if isinstance(n, int) else _col(n)).cast("long")
    kk = F.least(n, F.lit(k))
    salt = F.lit(tag_salt(seed, tag + "#floyd"))
    keycol = _col(key)

    def step(chosen: Column, j: Column) -> Column:
        # step j draws from 0..n-k+j; a position already taken is replaced by n-k+j
        top = n - kk + j
        h = F.shiftrightunsigned(F.xxhash64(salt, keycol, j), 12)
        r = F.pmod(h, top + 1)
        pick = F.when(F.array_contains(chosen, r), top).otherwise(r)
        return F.when(j < kk, F.array_union(chosen, F.array(pick))).otherwise(chosen)

    steps = F.sequence(F.lit(0).cast("long"), F.lit(k - 1).cast("long"))
    return F.sort_array(F.aggregate(steps, F.array().cast("array<long>"), step))


def shuffled(values, key, tag: str, seed: int = 42) -> Column:
    """The distinct integers of the array ``values`` in a random order of the row's own; every order is equally likely."""
    salt = F.lit(tag_salt(seed, tag + "#order"))
    ranked = F.transform(_col(values), lambda v: F.struct(F.xxhash64(salt, _col(key), v).alias("rank"), v.alias("value")))
    return F.transform(F.array_sort(ranked), lambda x: x["value"])


def optional_value(present: Column, value: Column, absent) -> Column:
    """The value where ``present``, else the absent marker (NULL, '' or 0)."""
    return F.when(present, value).otherwise(F.lit(absent))
