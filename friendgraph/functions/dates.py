"""Birth dates and whole-year ages as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year with a one- or two-digit month and day and a four-digit year.
_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def parse_mdy(text: Column) -> Column:
    """``M/d/yyyy`` text as a DATE; null unless it names a real calendar date.

    ``try_to_date`` resolves strictly, so ``2/30/1970`` and ``13/5/1980`` give
    null instead of rolling over; the pattern check rejects ISO dates,
    two-digit years and empty text before the parser sees them.
    """
    return F.when(text.rlike(_MDY), F.try_to_date(text, "M/d/yyyy"))


def _before(m1: Column | int, d1: Column | int, m2: Column | int, d2: Column | int) -> Column:
    """(m1, d1) < (m2, d2), compared as pairs."""
    m1, d1, m2, d2 = (x if isinstance(x, Column) else F.lit(x) for x in (m1, d1, m2, d2))
    return (m1 < m2) | ((m1 == m2) & (d1 < d2))


def age_on(dob: Column, as_of: dt.date) -> Column:
    """Whole years from ``dob`` to ``as_of``; negative for later birth dates.

    The year difference, less one when the (month, day) of ``as_of`` comes
    before that of ``dob``. Someone born on 29 February is a year older on
    1 March of a common year, not on 28 February.
    """
    years = F.lit(as_of.year) - F.year(dob)
    not_yet = _before(as_of.month, as_of.day, F.month(dob), F.dayofmonth(dob))
    return (years - F.when(not_yet, 1).otherwise(0)).cast("int")


def legacy_age_on(dob: Column, as_of: dt.date) -> Column:
    """Age by the legacy report's rule, where birthdays count a month late.

    ``year(as_of) - year(dob) - 1``, plus one when (month(dob), day(dob)) is
    at or before (month(as_of) - 1, day(as_of)). The legacy rule compared a
    one-based birth month with a zero-based calendar month.
    """
    years = F.lit(as_of.year) - F.year(dob) - 1
    reached = ~_before(as_of.month - 1, as_of.day, F.month(dob), F.dayofmonth(dob))
    return (years + F.when(reached, 1).otherwise(0)).cast("int")
