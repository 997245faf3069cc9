"""Expressions for numeric values that may be NaN, infinite or out of range."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, when


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return nanvl(value, lit(None))


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def null_outside_range(value: Column, low: float, high: float) -> Column:
    """Return the value if it is between `low` and `high` inclusive, otherwise null."""
    return when(value.between(low, high), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range from `low` to `high`, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def cents(dollars: Column) -> Column:
    """Convert dollars to integer cents, rounding half away from zero. Avoids the decimal conversion in `round`."""
    unrounded = dollars * 100
    truncated = unrounded.try_cast("bigint")
    return truncated + ((unrounded - truncated) * 2).try_cast("bigint")
