"""Exact numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that it fails every comparison as a missing value does."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def round_ratio(num: Column, den: Column, places: int, scale: int = 1) -> Column:
    """(num * scale / den) rounded half away from zero to ``places`` decimals, exactly.

    ``num`` and ``den`` are integer columns.  The rounding happens on integers,
    ``sign(n) * floor((2*|n|*10^p + d) / (2*d)) / 10^p`` with ``n = num*scale``, so no
    binary fraction ever decides a tie (1 of 16 is 6.25 %, which gives 6.3).  A zero
    or NULL denominator gives NULL.  The result is a DOUBLE.
    """
    p = 10**places
    n = num.cast("bigint") * F.lit(scale)
    d = den.cast("bigint")
    t = F.abs(n) * F.lit(2 * p) + d
    two_d = d * F.lit(2)
    q = F.call_function("div", t, two_d)
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed / F.lit(float(p)))


def completion_score(rating: Column, cap: float = 0.9, divisor: float = 10.0, base: float = 0.2) -> Column:
    """min(cap, rating / divisor + base); a missing rating scores the cap."""
    return F.least(F.lit(cap), nan_to_null(rating) / F.lit(divisor) + F.lit(base))
