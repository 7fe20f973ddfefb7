"""Exact rounding and exact means with built-in double arithmetic.

Spark's ``round`` rounds the shortest decimal text of a double, so a value such as 56.65
(stored as 56.649999...) rounds up. The retention rules round the *exact binary value* with
true halves away from zero. ``round_half_away`` does that with a handful of double
operations that stay inside whole-stage codegen.

Means compare against thresholds, and a double sum depends on row order. ``exact_mean``
sums values as scaled integers (exact and order independent) and divides once, which gives
the double nearest the exact mean of the values read as ``digits``-decimal numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _odd_part(m: int) -> tuple[int, int]:
    power = 0
    while m % 2 == 0:
        m //= 2
        power += 1
    return m, power


def round_half_away(x: Column | str, digits: int = 1) -> Column:
    """Round the exact binary value of ``x`` to ``digits`` decimals, halves away from zero.

    ``10**digits = o * 2**p`` with ``o`` odd. ``b = |x| * 2**p`` is exact and ``t = b * o``
    is rounded once. Only when ``t`` lands exactly on a half is the rounding error of the
    product needed: ``b`` is split (Veltkamp) into a high part that multiplies by ``o``
    exactly and a low remainder, so ``b * o = hi + lo`` exactly and the tie is decided
    without error. The result never is ``-0.0``; NULL stays NULL.
    """
    x = F.col(x) if isinstance(x, str) else x
    x = x.cast("double")
    o, p = _odd_part(10**digits)
    bits = o.bit_length()
    a = F.abs(x)
    b = a * float(2**p)
    t = b * float(o)
    f = F.floor(t).cast("double")
    frac = t - f
    gamma = b * float(2**bits + 1)
    hi_b = gamma - (gamma - b)
    lo_b = b - hi_b
    hi = hi_b * float(o)
    lo = lo_b * float(o)
    half_up = (hi - (f + F.lit(0.5))) >= -lo
    up = (frac > 0.5) | ((frac == 0.5) & half_up)
    rounded = f + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))
    return F.signum(x) * rounded / float(10**digits) + F.lit(0.0)


def r1(x: Column | str) -> Column:
    """One-decimal rounding of the exact binary value, halves away from zero."""
    return round_half_away(x, 1)


def scaled_long(x: Column | str, digits: int) -> Column:
    """``x`` read as a ``digits``-decimal number, as a BIGINT count of 10**-digits units."""
    x = F.col(x) if isinstance(x, str) else x
    return F.round(x.cast("double") * float(10**digits)).cast("long")


def exact_mean(scaled_sum: Column, count: Column, digits: int) -> Column:
    """Double nearest ``scaled_sum / (count * 10**digits)``; NULL when ``count`` is 0.

    Both operands are exact doubles (sums stay far below 2**53 per group), so one IEEE
    division yields the correctly rounded mean.
    """
    denom = F.when(count > 0, count.cast("double") * float(10**digits))
    return scaled_sum.cast("double") / denom


def mean_aggs(x: Column | str, digits: int, name: str) -> list[Column]:
    """Aggregate parts of an exact mean: scaled sum and count of non-NULL values.

    Both are plain sums/counts, so Spark combines them map-side before any shuffle.
    """
    x = F.col(x) if isinstance(x, str) else x
    return [
        F.sum(scaled_long(x, digits)).alias(f"_{name}_sum"),
        F.count(x).alias(f"_{name}_n"),
    ]


def finish_mean(name: str, digits: int) -> Column:
    """The exact mean from the parts that ``mean_aggs`` produced."""
    return exact_mean(F.col(f"_{name}_sum"), F.col(f"_{name}_n"), digits)
