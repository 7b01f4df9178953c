"""Strict text-to-value conversions built from Spark expressions.

Two grammars live here:

* The *typed load* grammar used when landed text becomes the Bronze/Silver
  schema. It never trims: a padded number is not a number.
  ``to_int32``, ``to_double`` and ``to_date`` implement it.
* The *quality check* grammar, applied to trimmed text: ISO calendar and week
  dates (``iso_date``) and decimal numbers with digit separators and
  ``inf``/``nan`` (``quality_number``).

Every conversion is guarded by an anchored ASCII regex before a ``try_``
cast, because Spark's own casts trim whitespace and accept Java literals such
as ``1d`` or ``0x1p3``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from custlake.functions.text import col_of, strip_ws

INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|-?Infinity)\z"
DASHED_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"
# ISO week dates: yyyy-Www-d and yyyyWwwd; without the day, the Monday of the week.
WEEK_DATE_PATTERN = r"^[0-9]{4}(?:-W[0-9]{2}(?:-[1-7])?|W[0-9]{2}[1-7]?)\z"
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"
# Decimal or scientific number where one underscore may separate two digits,
# or inf / infinity / nan in any case, each with an optional sign.
_DIGITS = r"[0-9](?:_?[0-9])*+"
QUALITY_NUMBER_PATTERN = (
    r"^[+-]?(?:(?:" + _DIGITS + r"(?:\.(?:" + _DIGITS + r")?)?|\." + _DIGITS + r")"
    r"(?:[eE][+-]?" + _DIGITS + r")?|(?i:inf|infinity|nan))\z"
)


def to_int32(c: Column | str) -> Column:
    """Optional sign and ASCII digits within the 32-bit range, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def to_double(c: Column | str) -> Column:
    """Decimal or scientific number, NaN, Infinity or -Infinity, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def to_date(c: Column | str) -> Column:
    """Exactly yyyy-MM-dd naming a real day in years 1 to 9999, else NULL.

    Once the text has the exact ASCII shape, Spark's own string-to-date cast
    (a hand-written parser, much cheaper than a formatter) decides whether
    the day is real.
    """
    c = col_of(c)
    year_ok = F.substring(c, 1, 4) != F.lit("0000")
    return F.when(c.rlike(DASHED_DATE_PATTERN) & year_ok, c.try_cast("date"))


def _week_date(t: Column) -> Column:
    """An ISO week date, a Monday where the day is left out, as a date; the regex gates it."""
    dashed = F.substring(t, 5, 1) == "-"
    year = F.substring(t, 1, 4).try_cast("int")
    week = F.when(dashed, F.substring(t, 7, 2)).otherwise(F.substring(t, 6, 2)).try_cast("int")
    day = (
        F.when(dashed & (F.length(t) == 10), F.substring(t, 10, 1))
        .when(~dashed & (F.length(t) == 8), F.substring(t, 8, 1))
        .otherwise(F.lit("1"))
        .try_cast("int")
    )
    # Week 1 is the week holding 4 January; step back to its Monday.
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    monday = F.date_sub(jan4, (F.dayofweek(jan4) + 5) % 7)
    d = F.date_add(monday, (week - 1) * 7 + day - 1)
    valid = week.between(1, 53) & (F.weekofyear(d) == week) & (F.year(d) <= 9999)
    return F.when(t.rlike(WEEK_DATE_PATTERN) & (year >= 1), F.when(valid, d))


def iso_date(c: Column | str, trim: bool = True) -> Column:
    """ISO date grammar of the quality check, on trimmed text.

    Accepts yyyy-MM-dd and yyyyMMdd naming a real calendar day and the ISO
    week forms yyyy-Www-d and yyyyWwwd, each also without its day, for years 1 to 9999.
    Anything else, blank included, is NULL. The calendar forms are tried
    first (an anchored ASCII regex, then a strict parse); week dates are
    computed from fixed positions only for the remaining values.
    """
    t = strip_ws(c) if trim else col_of(c)
    year_ok = F.substring(t, 1, 4) != F.lit("0000")
    dashed = F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2))
    return (
        F.when(t.rlike(DASHED_DATE_PATTERN), F.when(year_ok, t.try_cast("date")))
        .when(t.rlike(COMPACT_DATE_PATTERN), F.when(year_ok, dashed.try_cast("date")))
        .otherwise(_week_date(t))
    )


def quality_number(c: Column | str, trim: bool = True) -> Column:
    """Value of a trimmed number text under the quality grammar, else NULL.

    Plain decimals, the common case, are recognised by a short pattern and
    cast directly; only the rest go through the full grammar with digit
    separators and inf/nan.
    """
    t = strip_ws(c) if trim else col_of(c)
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double")).when(
        t.rlike(QUALITY_NUMBER_PATTERN),
        F.regexp_replace(t, "_", "").try_cast("double"),
    )


def yyyymmdd(d: Column | str) -> Column:
    """Format a date as yyyyMMdd (NULL stays NULL)."""
    return F.date_format(col_of(d), "yyyyMMdd")
