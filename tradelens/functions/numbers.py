"""Numeric helpers.

Every rounded figure in the reports rounds half to even on the scaled value:
multiply by 10^d, round to the nearest integer with ties to even, divide by
10^d. ``F.round`` rounds half up and ``F.bround`` rounds the decimal value of
the double, so both disagree with that rule on some inputs; ``rint`` on the
scaled double matches it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round ``col`` to ``digits`` decimals, ties to even; null stays null.

    Adding 0.0 turns a negative zero (``rint(-0.4)``) into 0.0.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is 0 or null.

    ANSI mode raises on division by zero; ``try_divide`` returns null instead.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_sum(col: Column | str) -> Column:
    """Sum of a column of doubles, added as decimals so that neither the order
    nor the number of rows changes it; null without values."""
    return F.sum(_decimal(col)).cast("double")


def exact_mean(col: Column | str, digits: int) -> Column:
    """Mean of a column of doubles, added and divided as decimals and rounded
    once, ties to even; null without values."""
    value = _decimal(col)
    return F.bround(F.try_divide(F.sum(value), F.count(value)), digits).cast("double")


def _decimal(col: Column | str) -> Column:
    """The value with more places than the extracts carry; raises beyond 10^18."""
    return (F.col(col) if isinstance(col, str) else col).cast("decimal(28,10)")
