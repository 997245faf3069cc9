"""Lenient casts: a value that cannot be converted to the target type becomes null instead of failing the load."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_extract, unix_micros, when
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tripmill.functions.numbers import nan_to_null
from tripmill.functions.times import timestamp_ntz_literal

# Decimal notation only. A plain cast would also parse "12d", "0x1p3" and "Infinity" as numbers.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_PART_PATTERN = r"^\s*([+-]?\d+)(\.\d*)?\s*$"
TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

FLOATING_TYPES = (FloatType, DoubleType)
TIME_TYPES = (DateType, TimestampNTZType, TimestampType)


def parse_number(text: Column, target_type: NumericType) -> Column:
    """Parse a numeric string. Integral types truncate the fraction and keep digits that a double would lose."""
    number = when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    if not isinstance(target_type, IntegralType):
        return number.try_cast(target_type)
    integer_part = regexp_extract(text, INTEGER_PART_PATTERN, 1)
    return when(integer_part != "", integer_part.try_cast(target_type)).otherwise(
        number.try_cast(target_type)
    )


def parse_time(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string as `timestamp_ntz`, returning null if it is invalid."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value from `source_type` to `target_type`, returning null if it is NaN or cannot be converted."""
    if isinstance(source_type, FLOATING_TYPES):
        value = nan_to_null(value)
        source_type = DoubleType()
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType) and isinstance(target_type, NumericType):
        return parse_number(value, target_type)
    if isinstance(source_type, TimestampType) and isinstance(
        target_type, TimestampNTZType
    ):
        # Use the stored UTC value of time-zone-aware timestamps, regardless of the session time zone.
        return timestamp_ntz_literal(datetime(1970, 1, 1)) + expr(
            "INTERVAL 1 MICROSECOND"
        ) * unix_micros(value)
    return (
        value.try_cast(target_type)
        if _is_castable(source_type, target_type)
        else lit(None).cast(target_type)
    )


def _is_castable(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(target_type, StringType):
        return True
    if not all(
        isinstance(dtype, AtomicType) and dtype != BinaryType()
        for dtype in (source_type, target_type)
    ):
        return False
    return isinstance(source_type, StringType) or isinstance(
        source_type, TIME_TYPES
    ) == isinstance(target_type, TIME_TYPES)
