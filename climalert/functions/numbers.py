"""Number parsing and arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, var_pop, when

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"

EPSILON = 1e-9

# The rank error of an approximate quantile is at most the value count divided by this accuracy.
QUANTILE_ACCURACY = 2000


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer, returning null for any other input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal as a double. Other input, such as ``NaN`` or ``36,5``, yields null."""
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return when(F.abs(number) < float("inf"), number)


def floor_to(number: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, towards negative infinity."""
    return number - pmod(number, lit(step))


def integer_divide(number: Column, divisor: Column | int) -> Column:
    """Divide a non-negative integer, truncating the result without casting to double."""
    return call_function("div", number, lit(divisor))


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a number to the range ``[low, high]``, preserving nulls."""
    return when(number < low, low).when(number > high, high).otherwise(number)


def zero_if_negligible(number: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with 0 to remove floating-point noise."""
    return when(F.abs(number) < EPSILON, 0.0).otherwise(number)


def variance(column: str) -> Column:
    """Compute the population variance, returning exactly 0 if all values are equal.

    Spark's ``var_pop`` can leave a positive rounding error when it merges partial aggregates.
    """
    return when(F.min(column) == F.max(column), 0.0).otherwise(var_pop(column))
