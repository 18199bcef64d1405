"""Numeric helpers that behave the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as floats, returning signed infinity for a zero divisor and null where undefined."""
    quotient = F.when(divisor == 0, dividend * F.pow(divisor, -1.0)).otherwise(
        F.try_divide(dividend, divisor)
    )
    return F.nanvl(quotient, F.lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Check whether a value is finite and greater than zero."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is finite and greater than zero, otherwise null."""
    return F.when(is_positive(value), value)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning zero instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def is_not_true(condition: Column) -> Column:
    """Check whether a condition is false or null."""
    return ~condition.eqNullSafe(True)
