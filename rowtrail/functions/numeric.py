"""Numeric helpers for the example jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int) -> Column:
    """Round a double half away from zero at ``digits`` decimals, in double arithmetic.

    The value is scaled, rounded to a whole number and scaled back, so a double
    such as 2.675 (stored just below 2.675) rounds to 2.67 as its binary value
    says, instead of rounding its decimal text. NaN and infinities pass through.
    """
    scale = F.lit(float(10**digits))
    return F.round(x * scale, 0) / scale
