"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places with halves away from zero.

    ``round(x, 2)`` on a double rounds the decimal text of ``x`` and so turns
    1.005 into 1.01; scaling first rounds the binary value, matching the
    warehouse's float rounding.  ``rint`` takes halves to the even neighbour and
    is exact, as is the distance to it, so only halves are moved on; ``round``
    gives the same but makes a decimal number of each value.
    """
    scale = 10.0 ** digits
    scaled = col * F.lit(scale)
    near = F.rint(scaled)
    whole = F.when(F.abs(scaled - near) == 0.5, scaled + F.signum(scaled) * 0.5).otherwise(near)
    # Adding 0 turns -0.0 into 0.0.
    return (whole + F.lit(0.0)) / F.lit(scale)


def safe_divide(num: Column, den: Column) -> Column:
    """Division that yields NULL instead of failing on a zero divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))
