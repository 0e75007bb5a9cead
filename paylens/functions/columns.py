"""Column expressions shared by the analyses.

Each rule that the analyses must apply the same way everywhere lives here
once: how labels compare, what counts as a success or a promotion, how weeks
are numbered, how amounts are summed exactly and how ratios become
percentage text.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type of every exact money total: charged_amount is a whole number, so a
# decimal sum never rounds and cannot overflow the way a long sum can.
AMOUNT_TYPE = "decimal(38,2)"
SUCCESS_STATUS = 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Labels ------------------------------------------------------------------

def label_key(c: str | Column) -> Column:
    """Comparison key of a lookup label: letter case and trailing spaces do
    not matter, anything else (leading spaces included) does."""
    return F.lower(F.rtrim(_col(c)))


def normalise_label(value: str) -> str:
    """The comparison key of a literal label, computed in Python."""
    return value.rstrip(" ").lower()


def label_is(c: str | Column, value: str) -> Column:
    """True when the label equals ``value`` ignoring case and trailing spaces."""
    return label_key(c) == F.lit(normalise_label(value))


# Outcomes and flags ------------------------------------------------------

def is_success(c: str | Column = "status_id") -> Column:
    """status_id 1 is a success. NULL is neither a success nor a failure."""
    return _col(c) == SUCCESS_STATUS


def is_failure(c: str | Column = "status_id") -> Column:
    """Any known status other than 1; false for NULL."""
    s = _col(c)
    return s.isNotNull() & (s != SUCCESS_STATUS)


def is_promotional(c: str | Column = "promotion_id") -> Column:
    """A promotion code other than '0' (trailing spaces ignored). NULL is not
    promotional; the empty code is."""
    return F.coalesce(F.rtrim(_col(c)) != F.lit("0"), F.lit(False))


# Calendar ----------------------------------------------------------------

def year_of(c: str | Column = "transaction_time") -> Column:
    return F.year(_col(c)).cast("int")


def month_of(c: str | Column = "transaction_time") -> Column:
    return F.month(_col(c)).cast("int")


def sunday_week(c: str | Column = "transaction_time") -> Column:
    """Week of the year where week 1 holds 1 January and each Sunday starts a
    new week (1 to 54); not the ISO week."""
    d = F.to_date(_col(c))
    first_weekday = F.dayofweek(F.trunc(d, "year"))  # Sunday is 1
    return (F.floor((F.dayofyear(d) + first_weekday - 2) / 7) + 1).cast("int")


def month_index(c: str | Column = "transaction_time", base_year: int = 2019) -> Column:
    """Months since January of ``base_year``: 0 for that January."""
    return (12 * (year_of(c) - base_year) + month_of(c) - 1).cast("int")


def index_year(index: str | Column, base_year: int = 2019) -> Column:
    """Calendar year of a month index counted from January of ``base_year``."""
    return (F.floor(_col(index) / 12) + base_year).cast("int")


def index_month(index: str | Column) -> Column:
    """Calendar month (1-12) of a month index, also before the base year."""
    return (F.pmod(_col(index), F.lit(12)) + 1).cast("int")


def midnights_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from ``start`` to ``end``: 23:59 to 00:01 next day is 1."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def as_date(value: str | datetime.date) -> Column:
    if isinstance(value, str):
        value = datetime.date.fromisoformat(value)
    return F.lit(value)


# Amounts -----------------------------------------------------------------

def exact_sum(c: str | Column = "charged_amount") -> Column:
    """Exact total of a whole-number column; NULLs ignored, NULL if none."""
    return F.sum(_col(c).cast("decimal(20,0)")).cast(AMOUNT_TYPE)


# Percentages -------------------------------------------------------------

def percent_text(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as percentage text such as ``1,234.50%``.

    The ratio is multiplied by 100 and rounded to two decimals with halves
    away from zero, using exact integer arithmetic: with n = |numerator| and
    d = |denominator|, the hundredths are (20000 n + d) div 2d. Thousands are
    separated by commas and a negative ratio that does not round to zero
    carries a leading '-'. NULL when either side is NULL or the denominator
    is 0. Both sides must hold whole numbers (counts or money totals).
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    abs_d = F.nullif(F.abs(d), F.lit(0).cast("decimal(38,0)"))
    den = abs_d * 2
    num = F.abs(n) * 20000 + abs_d
    # Exact floor division of non-negative decimals, kept in decimal so that
    # no intermediate can overflow a long.
    hundredths = ((num - num % den) / den).cast("decimal(38,0)")
    whole = ((hundredths - hundredths % 100) / 100).cast("decimal(38,0)")
    cents = (hundredths % 100).cast("int")
    negative = (hundredths > 0) & ((n < 0) != (d < 0))
    return F.concat(
        F.when(negative, F.lit("-")).otherwise(F.lit("")),
        F.format_number(whole, 0),
        F.lit("."),
        F.lpad(cents.cast("string"), 2, "0"),
        F.lit("%"),
    )
