"""Numeric rules: lenient integers, bounded metrics, money amounts and the popularity
column-shift guard. Every cast is guarded by a pattern so that junk becomes NULL without
relying on the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import SENTINELS, apply_once, trim_spaces

_INT_TEXT = "^[+-]?\\d+$"
_LENIENT_INT_TEXT = "^[+-]?\\d+(\\.\\d*)?$"
_DECIMAL_TEXT = "^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, "^\\s+|\\s+$", "")


def lenient_int(c: Column | str) -> Column:
    """Read text as a 32-bit integer the lenient way: trim whitespace, accept an optional
    sign, digits and an optional fraction, truncate toward zero; junk or overflow is NULL."""
    return apply_once(_trim_ws(_col(c)), lambda t: F.when(
        t.rlike(_LENIENT_INT_TEXT), F.regexp_extract(t, "^([+-]?\\d+)", 1).try_cast("int")))


def _decimal_text(c: Column | str, comma_is_dot: bool) -> Column:
    t = _trim_ws(_col(c))
    if comma_is_dot:
        t = F.translate(t, ",", ".")
    return t


def read_plain_double(c: Column | str, comma_is_dot: bool = False) -> Column:
    """A plain decimal number (sign, digits, fraction, exponent) as a double, else NULL."""
    return apply_once(_decimal_text(c, comma_is_dot), lambda t: F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double")))


def read_rating(c: Column | str, low: float | None = 0.0, high: float | None = 10.0,
                comma_is_dot: bool = True) -> Column:
    """A metric as a double kept only inside the inclusive bounds (out of range is NULL,
    never clamped). By default every comma is read as a decimal point."""
    def bounded(v: Column) -> Column:
        keep = F.lit(True)
        if low is not None:
            keep = keep & (v >= F.lit(low))
        if high is not None:
            keep = keep & (v <= F.lit(high))
        return F.when(keep, v)

    return apply_once(read_plain_double(c, comma_is_dot), bounded)


def read_count(c: Column | str, low: int | None = 0, comma_is_dot: bool = True) -> Column:
    """A count as a 32-bit integer: only a sign and digits that fit, kept when >= ``low``."""
    v = apply_once(_decimal_text(c, comma_is_dot), lambda t: F.when(t.rlike(_INT_TEXT), t.try_cast("int")))
    return v if low is None else apply_once(v, lambda n: F.when(n >= F.lit(low), n))


def popularity_unless_shifted(popularity: Column | str, vote_count: Column | str,
                              average_rating: Column | str, num_votes: Column | str,
                              min_votes: int = 30) -> Column:
    """Popularity as a non-negative double, or NULL when the row's columns slid.

    A row is shifted when a letter appears in ``average_rating``, ``num_votes`` or
    ``popularity``, or when popularity looks like a year (exactly four digits, 1800-2099)
    while the vote count is below ``min_votes``. An undecidable test counts as not shifted.
    """
    letters = "[A-Za-z]"
    pop_text = _decimal_text(popularity, True)
    votes = F.when(_trim_ws(_col(vote_count)).rlike(_INT_TEXT),
                   _trim_ws(_col(vote_count)).try_cast("int"))
    year_like = (pop_text.rlike("^\\d{4}$")
                 & pop_text.try_cast("int").between(1800, 2099)
                 & (votes < F.lit(min_votes)))
    shifted = (F.coalesce(_col(average_rating).rlike(letters), F.lit(False))
               | F.coalesce(_col(num_votes).rlike(letters), F.lit(False))
               | F.coalesce(_col(popularity).rlike(letters), F.lit(False))
               | F.coalesce(year_like, F.lit(False)))
    return F.when(~shifted, read_rating(popularity, low=0.0, high=None))


# Multipliers of the money suffixes.
MONEY_SUFFIXES = {"K": 1_000, "M": 1_000_000, "B": 1_000_000_000}


def parse_money(c: Column | str, sentinels=SENTINELS) -> Column:
    """Parse a dollar amount: strip ``$``, whitespace, ``USD`` and every comma (a comma is
    never a decimal mark), expand a K/M/B suffix, keep values above zero and round half-up
    to two places as ``decimal(18,2)``."""
    def plain(cleaned: Column) -> Column:
        return F.when(cleaned.rlike("^-?[0-9.]+$"), cleaned.try_cast("decimal(38,12)"))

    def scaled(cleaned: Column) -> Column:
        suffix = F.regexp_extract(cleaned, "^([0-9.]+)([KMB])$", 2)
        multiplier = (F.when(suffix == "K", F.lit(MONEY_SUFFIXES["K"]))
                      .when(suffix == "M", F.lit(MONEY_SUFFIXES["M"]))
                      .when(suffix == "B", F.lit(MONEY_SUFFIXES["B"])))
        mantissa = F.regexp_extract(cleaned, "^([0-9.]+)([KMB])$", 1)
        return F.try_multiply(mantissa.try_cast("decimal(38,12)"), multiplier.cast("decimal(10,0)"))

    def amount(up: Column) -> Column:
        value = apply_once(F.regexp_replace(up, "\\$|\\s|USD|,", ""), lambda cleaned: F.when(
            cleaned.rlike("^([0-9.]+)([KMB])$"), scaled(cleaned)).otherwise(plain(cleaned)))
        return F.when(~up.isin(list(sentinels)), value)

    return apply_once(apply_once(F.upper(trim_spaces(c)), amount),
                      lambda value: F.when(value > 0, F.round(value, 2).try_cast("decimal(18,2)")))
