"""Exact integer arithmetic with no intermediate floating-point conversion."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def ceil_fraction(value: Column, fraction: Fraction) -> Column:
    """Return the ceiling of ``value * fraction``."""
    return -floor_div(-value * fraction.numerator, fraction.denominator)
