"""Date and duration expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def micros_between(start, end) -> Column:
    """``end - start`` in whole microseconds (negative when end precedes start)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def _month_day(d: Column) -> Column:
    return F.month(d) * 100 + F.dayofmonth(d)


def completed_years(start, end) -> Column:
    """Whole calendar years from ``start`` to ``end``, counted like birthdays.

    2024-02-29 to 2025-02-28 is 0. When ``end`` precedes ``start`` the count is negative,
    truncated toward zero.
    """
    s, e = _c(start), _c(end)
    forward = F.year(e) - F.year(s) - F.when(_month_day(e) < _month_day(s), 1).otherwise(0)
    backward = -(F.year(s) - F.year(e) - F.when(_month_day(s) < _month_day(e), 1).otherwise(0))
    return F.when(e >= s, forward).otherwise(backward)


def duration_label(start, end) -> Column:
    """``[-]HH:MM:SS[.f]`` for ``end - start``; the fraction has no trailing zeros.

    NULL when either end is NULL.
    """
    us = micros_between(start, end)
    a = F.abs(us)
    hours = (a / F.lit(3_600_000_000)).cast("long")
    minutes = ((a % 3_600_000_000) / F.lit(60_000_000)).cast("long")
    seconds = ((a % 60_000_000) / F.lit(1_000_000)).cast("long")
    frac = a % 1_000_000
    frac_text = F.when(
        frac > 0,
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")),
    ).otherwise(F.lit(""))
    body = F.concat(F.format_string("%02d:%02d:%02d", hours, minutes, seconds), frac_text)
    return F.when(us.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(us < 0, F.lit("-")).otherwise(F.lit("")), body)
    )


def as_of_date(as_of: str) -> Column:
    return F.to_date(F.lit(as_of[:10]))


def as_of_ts(as_of: str) -> Column:
    return F.to_timestamp_ntz(F.lit(as_of))
