"""Numeric helpers for measured values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

STORED_DECIMALS = 2


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null input."""
    return (value > -math.inf) & (value < math.inf)


def stored_precision(value: Column | str) -> Column:
    """Round to two decimals using HALF_UP on the decimal representation, so 2.675 becomes 2.68."""
    return F.round(value, STORED_DECIMALS)


def ratio_to_positive(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is zero or negative."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))
