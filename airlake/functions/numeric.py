"""Numeric helpers: rounding half away from zero and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A mean computed in floating point can land a hair below a decimal tie
# (15.004999999 for 15.005).  Nudging by this much before rounding makes such
# ties round away from zero, as the exact value would.
TIE_NUDGE = 1e-9


def round_half_up(col: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, ties away from zero, tolerant of float error at ties."""
    return F.round(col + F.signum(col) * F.lit(TIE_NUDGE), digits)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, whole: Column, digits: int) -> Column:
    """100 * part / whole rounded half away from zero; NULL when whole is 0."""
    return round_half_up(ratio(part, whole) * F.lit(100.0), digits)
