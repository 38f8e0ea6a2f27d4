"""Synthetic identity columns as native expressions: names, addresses, contacts, ids, VINs, plates.

Each function is a pure function of ``(seed, tag, key)``, so whole tables fill on executors
with no per-row Python.  Personal and tax ids carry valid check digits; tax ids start with
``000`` and e-mail hosts are reserved example domains, so no value matches a real person.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from motorlake.functions import vocab
from motorlake.functions.rules import NIP_WEIGHTS, PESEL_WEIGHTS
from motorlake.functions.sampling import bernoulli, hash52, uniform_choice, uniform_int

ASCII_FOLD_FROM = "ąćęłńóśźżĄĆĘŁŃÓŚŹŻ"
ASCII_FOLD_TO = "acelnoszzACELNOSZZ"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def first_name(key, tag: str, seed: int = 42, male_share: float = 0.5) -> Column:
    male = bernoulli(key, male_share, tag + "#male", seed)
    return F.when(male, uniform_choice(key, vocab.MALE_FIRST, tag + "#m", seed)).otherwise(
        uniform_choice(key, vocab.FEMALE_FIRST, tag + "#f", seed)
    )


def last_name(key, tag: str, seed: int = 42) -> Column:
    return uniform_choice(key, vocab.LAST_NAMES, tag, seed)


def full_name(key, tag: str, seed: int = 42) -> Column:
    return F.concat_ws(" ", first_name(key, tag + "#first", seed), last_name(key, tag + "#last", seed))


def company_name(key, tag: str, seed: int = 42) -> Column:
    """A stem, an ending and a legal form, e.g. ``Autopol sp. z o.o.``."""
    return F.concat(
        uniform_choice(key, vocab.COMPANY_STEMS, tag + "#stem", seed),
        uniform_choice(key, vocab.COMPANY_ENDINGS, tag + "#end", seed),
        F.lit(" "),
        uniform_choice(key, vocab.LEGAL_FORMS, tag + "#form", seed),
    )


def street_address(key, tag: str, seed: int = 42) -> Column:
    """``ul. <street> <n>``, sometimes with a flat number."""
    n = uniform_int(key, 1, 199, tag + "#n", seed)
    flat = uniform_int(key, 1, 40, tag + "#flat", seed)
    base = F.format_string("ul. %s %d", uniform_choice(key, vocab.STREETS, tag + "#street", seed), n)
    return F.when(bernoulli(key, 0.3, tag + "#hasflat", seed), F.format_string("%s/%d", base, flat)).otherwise(base)


def postcode(key, tag: str, seed: int = 42) -> Column:
    return F.format_string("%02d-%03d", uniform_int(key, 0, 99, tag + "#a", seed), uniform_int(key, 0, 999, tag + "#b", seed))


def phone_number(key, tag: str, seed: int = 42) -> Column:
    return F.format_string(
        "+48 %03d %03d %03d",
        uniform_int(key, 0, 999, tag + "#a", seed), uniform_int(key, 0, 999, tag + "#b", seed),
        uniform_int(key, 0, 999, tag + "#c", seed),
    )


def ascii_fold(text: Column) -> Column:
    return F.translate(text, ASCII_FOLD_FROM, ASCII_FOLD_TO)


def email_address(key, tag: str, seed: int = 42, company: bool = False) -> Column:
    """A personal or company e-mail on a reserved example host, unrelated to the row's name."""
    word = uniform_choice(key, vocab.COMPANY_STEMS if company else vocab.LAST_NAMES, tag + "#w", seed)
    local = F.lower(ascii_fold(word))
    prefix = F.lit("biuro.") if company else F.lit("")
    return F.concat(
        prefix, local, F.lit("."), uniform_int(key, 1, 9999, tag + "#n", seed).cast("string"), F.lit("@"),
        uniform_choice(key, vocab.MAIL_HOSTS, tag + "#host", seed),
    )


def _digits_with_check(body: Column, weights, modulus: int, tens_complement: bool) -> Column:
    total = sum(F.substring(body, i + 1, 1).cast("int") * w for i, w in enumerate(weights))
    if tens_complement:
        return F.pmod(F.lit(10) - F.pmod(total, F.lit(10)), F.lit(10))
    return F.pmod(total, F.lit(modulus))


def pesel(key, tag: str, seed: int = 42) -> Column:
    """11-digit personal id: birth date (1950-2004, century in the month), serial, check digit."""
    day = F.date_add(F.lit("1950-01-01").cast("date"), uniform_int(key, 0, 20088, tag + "#birth", seed).cast("int"))
    month = F.month(day) + F.when(F.year(day) >= 2000, F.lit(20)).otherwise(F.lit(0))
    body = F.format_string(
        "%02d%02d%02d%04d", F.pmod(F.year(day), F.lit(100)), month, F.dayofmonth(day),
        uniform_int(key, 0, 9999, tag + "#serial", seed),
    )
    return F.concat(body, _digits_with_check(body, PESEL_WEIGHTS, 10, True).cast("string"))


def nip(key, tag: str, seed: int = 42) -> Column:
    """10-digit tax id ``000dddddd`` + check digit; a ninth digit giving remainder 10 is stepped by one."""
    six = uniform_int(key, 0, 999_999, tag + "#body", seed)
    body8 = F.format_string("000%05d", F.floor(six / 10).cast("long"))
    d9 = F.pmod(six, F.lit(10))
    s8 = sum(F.substring(body8, i + 1, 1).cast("int") * w for i, w in enumerate(NIP_WEIGHTS[:8]))
    r = F.pmod(s8 + d9 * NIP_WEIGHTS[8], F.lit(11))
    d9 = F.when(r == 10, F.pmod(d9 + 1, F.lit(10))).otherwise(d9)
    check = F.pmod(s8 + d9 * NIP_WEIGHTS[8], F.lit(11))
    return F.concat(body8, d9.cast("string"), check.cast("string"))


def letters(key, count: int, tag: str, seed: int = 42) -> Column:
    """``count`` (at most 11) upper-case letters taken from one 52-bit hash, base 26."""
    if count > 11:
        raise ValueError("at most 11 letters per hash")
    h = hash52(key, tag, seed)
    parts = [
        F.substring(F.lit(LETTERS), (F.pmod(F.floor(h / (26 ** i)).cast("long"), F.lit(26)) + 1).cast("int"), 1)
        for i in range(count)
    ]
    return F.concat(*parts)


def pattern_string(key, mask: str, tag: str, seed: int = 42) -> Column:
    """Fill ``?`` with a letter and ``#`` with a digit; other characters are kept."""
    parts = []
    for i, ch in enumerate(mask):
        if ch == "?":
            parts.append(letters(key, 1, f"{tag}#{i}", seed))
        elif ch == "#":
            parts.append(uniform_int(key, 0, 9, f"{tag}#{i}", seed).cast("string"))
        else:
            parts.append(F.lit(ch))
    return F.concat(*parts)


def vin(key, tag: str, seed: int = 42) -> Column:
    """18 characters: 3 letters, 9 digits, 6 letters."""
    return F.concat(
        letters(key, 3, tag + "#a", seed),
        F.format_string("%09d", uniform_int(key, 0, 999_999_999, tag + "#d", seed)),
        letters(key, 6, tag + "#b", seed),
    )


def license_plate(key, tag: str, seed: int = 42) -> Column:
    """District prefix, a space, three digits and two letters."""
    return F.concat(
        uniform_choice(key, vocab.PLATE_DISTRICTS, tag + "#district", seed), F.lit(" "),
        F.format_string("%03d", uniform_int(key, 0, 999, tag + "#n", seed)), letters(key, 2, tag + "#l", seed),
    )


def hex_token(key, prefix: str, length: int, tag: str, seed: int = 42) -> Column:
    """``prefix`` plus ``length`` upper-case hex digits derived from the seed (repeatable)."""
    src = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), F.col(key).cast("string") if isinstance(key, str) else key.cast("string"))
    return F.concat(F.lit(prefix), F.upper(F.substring(F.md5(src), 1, length)))
