"""Exact averages and rounding as column expressions.

Spark averages integers as doubles and truncates on cast; reports here need means that
are exact and rounded half away from zero, the same on any partitioning. Sums and counts
are integers, so rounding is done in integer arithmetic on them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_ratio(num, den, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    Both arguments are integer columns; NULL when ``den`` is NULL or 0.
    """
    n = _c(num).cast("decimal(38,0)")
    d = _c(den).cast("decimal(38,0)")
    scaled = F.abs(n) * F.lit(10**places)
    q = F.call_function("div", scaled * 2 + d, F.when(d != 0, d * 2))
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(
        (signed.cast("double") / F.lit(float(10**places)))
    )


def round_ratio_int(num, den) -> Column:
    """``num / den`` rounded half away from zero to an integer."""
    n = _c(num).cast("long")
    d = _c(den).cast("long")
    q = F.call_function("div", F.abs(n) * 2 + d, F.when(d != 0, d * 2))
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(
        F.when(n < 0, -q).otherwise(q).cast("int")
    )


def exact_ratio(num, den) -> Column:
    """``num / den`` as decimal(38,18): a fixed-scale mean that sums without drift."""
    return _c(num).cast("decimal(20,0)") / _c(den).cast("decimal(20,0)")


def round_decimal(col, places: int = 2) -> Column:
    """Round a decimal column half away from zero and return a double."""
    return F.round(_c(col), places).cast("double")


def tenths(col) -> Column:
    """A one-place decimal as a whole number of tenths (exact integer arithmetic)."""
    return (_c(col) * 10).cast("long")


def mean_of_tenths(sum_tenths, count) -> Column:
    """Mean of one-place decimals from their summed tenths, as the nearest double."""
    return _c(sum_tenths).cast("double") / (_c(count).cast("double") * 10.0)
