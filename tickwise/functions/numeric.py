"""Rounding and division that behave the same on every engine."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def round_half_away(col: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    Spark's ``round`` applies HALF_UP to the shortest decimal text of the
    double, which is "halves away from zero" on the value as printed.
    """
    return F.round(F.col(col) if isinstance(col, str) else col, places)


def round_div_half_away(num: Column, den: Column) -> Column:
    """``round(num / den)`` for exact integers, halves away from zero.

    Both sides are cast to ``decimal(38,0)`` so the result is exact; the
    sign is handled outside so truncating integer division stays correct.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    sign = (F.signum(n) * F.signum(d)).cast("decimal(38,0)")
    a = F.abs(n) * 2 + F.abs(d)
    b = F.abs(d) * 2
    # (a - a % b) / b is an exact integer, so the decimal division cannot round.
    quotient = ((a - a % b) / b).cast("decimal(38,0)")
    return quotient * sign


def safe_div(num: Column, den: Column, default: float | None = None) -> Column:
    """``num / den``, or ``default`` when the denominator is zero or null."""
    out = F.try_divide(num, den)
    return out if default is None else F.coalesce(out, F.lit(default))


def finite(col: Column) -> Column:
    """True when ``col`` is a real number: not null, NaN or infinite."""
    return (col.isNotNull() & ~F.isnan(col)
            & (col != F.lit(float("inf"))) & (col != F.lit(float("-inf"))))
