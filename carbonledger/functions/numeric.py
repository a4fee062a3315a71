"""Exact sums and deterministic rounding.

Emission figures are rounded at several stages (rows to 6 places, project
totals to 4, region totals to 2) and the rounded values feed later steps, so
the arithmetic must not depend on how Spark happens to partition a sum:

* :func:`exact_sum` adds values as decimals, which is associative, so the
  result is the same for every partitioning and every task order.
* :func:`round_decimal` rounds such a sum while it is still exact (halves
  away from zero) and only then turns it into a double.
* :func:`round_half_away` rounds a double by its binary value, halves away
  from zero, with plain double arithmetic that any SQL engine reproduces.
* :func:`micro_sum` adds values that are already rounded to 6 places as
  whole micro-units in a ``long``: exact like a decimal sum, but with a
  primitive aggregation buffer. A long holds 9.2e12 kg in micro-kg, far above
  any emission total; ANSI mode raises on overflow rather than wrap.
  :func:`round_micros` then rounds such a sum in integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used for amounts that are already rounded to 6 places (allocations).
ALLOCATION_SCALE = 6
# Scale used for raw bill amounts, whose precision is not under our control.
BILL_SCALE = 12
_PRECISION = 28


def as_decimal(col: Column | str, scale: int = ALLOCATION_SCALE) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({_PRECISION},{scale})")


def exact_sum(col: Column | str, scale: int = ALLOCATION_SCALE) -> Column:
    """Order-independent sum: a decimal(38, scale) aggregate."""
    return F.sum(as_decimal(col, scale))


def round_decimal(dec: Column, places: int) -> Column:
    """Round an exact decimal (halves away from zero) and return a double."""
    return F.round(dec, places).cast("double")


def to_double(dec: Column) -> Column:
    return dec.cast("double")


def round_half_away(col: Column | str, places: int) -> Column:
    """``sign(x) * floor(|x| * 10^p + 0.5) / 10^p`` on doubles.

    Spark's ``round`` rounds the shortest decimal text of a double, other
    engines its binary value; this form is the same everywhere.
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    scale = F.lit(float(10**places))
    return F.signum(c) * F.floor(F.abs(c) * scale + F.lit(0.5)) / scale


MICRO = 1_000_000


def micros(col: Column | str) -> Column:
    """A value with at most 6 decimals as a whole number of micro-units."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    return F.rint(c * F.lit(float(MICRO))).cast("long")


def micro_sum(col: Column | str) -> Column:
    """Exact, order-independent sum of 6-place values, in micro-units (long)."""
    return F.sum(micros(col))


def round_micros(total: Column, places: int = ALLOCATION_SCALE) -> Column:
    """A micro-unit sum rounded to ``places`` decimals (halves away from zero), as a double."""
    step = 10 ** (ALLOCATION_SCALE - places)
    if step == 1:
        return total.cast("double") / F.lit(float(MICRO))
    a = F.abs(total) + F.lit(step // 2)
    return F.signum(total) * (a - a % F.lit(step)).cast("double") / F.lit(float(MICRO))


def micros_to_double(total: Column) -> Column:
    """The unrounded value of a micro-unit sum."""
    return total.cast("double") / F.lit(float(MICRO))
