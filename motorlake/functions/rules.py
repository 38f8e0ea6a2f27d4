"""Scalar business rules as column expressions: money in cents, codes, keyword rules, VAT."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---- money -------------------------------------------------------------------------------

def to_cents(amount) -> Column:
    """A stored two-decimal amount as a long number of cents (exact for cent values)."""
    return F.round(_col(amount) * F.lit(100.0)).cast("long")


def from_cents(cents) -> Column:
    """Long cents back to a double amount."""
    return _col(cents).cast("double") / F.lit(100.0)


def sum_money(amount) -> Column:
    """Exact sum of cent amounts, independent of summation order."""
    return from_cents(F.sum(to_cents(amount)))


def idiv(a, b) -> Column:
    """Exact floor division of longs (``b > 0``); the remainder is removed before dividing."""
    a, b = _col(a).cast("long"), _col(b).cast("long")
    return ((a - F.pmod(a, b)) / b).cast("long")


def div_half_up(num, den) -> Column:
    """``num / den`` rounded half up to an integer, for non-negative longs."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    return idiv(num * 2 + den, den * 2)


def ratio_half_up(num, den, digits: int) -> Column:
    """``num / den`` rounded half up to ``digits`` decimals, exactly, as a double (NULL if den is 0)."""
    scale = 10 ** digits
    num, den = _col(num).cast("long"), _col(den).cast("long")
    safe_den = F.when(den > 0, den).otherwise(F.lit(1))
    q = idiv(num * (2 * scale) + safe_den, safe_den * 2)
    return F.when(den > 0, q.cast("double") / F.lit(float(scale)))


def line_net_cents(price_cents, qty, discount_pct=None) -> Column:
    """Net line value in cents; with a discount, ``price * qty * (100 - d) / 100`` rounded half up."""
    base = _col(price_cents) * _col(qty)
    if discount_pct is None:
        return base
    return div_half_up(base * (F.lit(100) - _col(discount_pct)), F.lit(100))


def gross_cents(net_cents, vat_pct: int = 23) -> Column:
    """``net * (100 + vat) / 100`` rounded half up, in cents."""
    return div_half_up(_col(net_cents) * F.lit(100 + vat_pct), F.lit(100))


def vat_cents(net_cents, vat_pct: int = 23) -> Column:
    """VAT amount ``net * vat / 100`` rounded half up, in cents."""
    return div_half_up(_col(net_cents) * F.lit(vat_pct), F.lit(100))


def markup_price_cents(cost_cents, markup_percent) -> Column:
    """Sale price from a cost and a two-decimal multiplier given in percent (115 = 1.15)."""
    return div_half_up(_col(cost_cents) * _col(markup_percent), F.lit(100))


def signed_quantity(kind, qty, outbound: Sequence[str]) -> Column:
    """Negates the quantity for outbound movement types."""
    return F.when(_col(kind).isin(*outbound), -_col(qty)).otherwise(_col(qty))


def bounded_add(value, delta, lo: int, hi: int) -> Column:
    """``value + delta`` clamped to ``lo..hi``."""
    return F.greatest(F.lit(lo), F.least(F.lit(hi), _col(value) + _col(delta)))


# ---- codes and texts -----------------------------------------------------------------------

def format_code(prefix: str, key, width: int) -> Column:
    """``prefix`` + key zero-padded to ``width`` digits; a wider key is written in full (never cut)."""
    return F.format_string(f"{prefix}%0{width}d", _col(key))


def document_number(prefix: str, middle, key, middle_width: int = 0, key_width: int = 8) -> Column:
    """Three-part number ``prefix/middle/key`` with a year or a padded random block in the middle."""
    mid = f"%0{middle_width}d" if middle_width else "%d"
    return F.format_string(f"{prefix}/{mid}/%0{key_width}d", _col(middle), _col(key))


def slug(text) -> Column:
    """Lower-cased text without spaces or hyphens; diacritics stay."""
    return F.translate(F.lower(_col(text)), " -", "")


def keyword_rule(text, rules: Sequence[tuple[str, object]], default) -> Column:
    """Value of the first rule whose keyword occurs in ``text`` (case-sensitive substring)."""
    expr = None
    for word, value in rules:
        cond = F.instr(_col(text), word) > 0
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def base_name(name) -> Column:
    """A product name without its last space-separated word (the maker)."""
    n = _col(name)
    return F.when(F.instr(n, " ") > 0, F.regexp_replace(n, r" [^ ]*$", "")).otherwise(F.lit(""))


def date_parts(day) -> list[Column]:
    """``rok`` and ``miesiac`` of a date or timestamp."""
    return [F.year(_col(day)).alias("rok"), F.month(_col(day)).alias("miesiac")]


# ---- check digits --------------------------------------------------------------------------

PESEL_WEIGHTS = (1, 3, 7, 9, 1, 3, 7, 9, 1, 3)  # national personal-id weights, digits 1-10
NIP_WEIGHTS = (6, 5, 7, 2, 3, 4, 5, 6, 7)  # national tax-id weights, digits 1-9


def _digit(s: Column, i: int) -> Column:
    return F.substring(s, i, 1).try_cast("int")


def pesel_valid(value) -> Column:
    """True when the text is exactly 11 ASCII digits with a correct check digit."""
    s = _col(value)
    total = sum(_digit(s, i + 1) * w for i, w in enumerate(PESEL_WEIGHTS))
    check = F.pmod(F.lit(10) - F.pmod(total, F.lit(10)), F.lit(10))
    shape = s.rlike(r"^[0-9]{11}\z")
    return F.when(shape, check == _digit(s, 11)).otherwise(F.lit(False))


def nip_valid(value) -> Column:
    """True when the text is exactly 10 ASCII digits and the weighted sum mod 11 equals the last."""
    s = _col(value)
    total = sum(_digit(s, i + 1) * w for i, w in enumerate(NIP_WEIGHTS))
    shape = s.rlike(r"^[0-9]{10}\z")
    return F.when(shape, F.pmod(total, F.lit(11)) == _digit(s, 10)).otherwise(F.lit(False))
