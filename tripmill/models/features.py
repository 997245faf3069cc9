"""Trip features shared by the models. Implausible values become null, which every model treats as missing."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    equal_null,
    floor,
    greatest,
    hour,
    least,
    log2,
    when,
)

from tripmill.functions.keys import key_hash
from tripmill.functions.numbers import null_outside_range
from tripmill.functions.times import is_weekend, seconds_between, timestamp_ntz_literal
from tripmill.schemas import ROUTE_KEY

PLAUSIBLE_MILES = (0.01, 200)
PLAUSIBLE_SECONDS = (1, 10_800)
PLAUSIBLE_FARE = (0, 10_000)


class EmptyTrainingSetError(ValueError):
    """Raised when there are no trips to train on."""


def split_at(trips: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split `trips` by pickup time into a training set (before `cutoff`) and a test set (at or after it)."""
    is_before_cutoff = col("pickup_datetime") < timestamp_ntz_literal(cutoff)
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def miles() -> Column:
    """Return the metered distance, or null if it is out of range."""
    return null_outside_range(col("trip_distance"), *PLAUSIBLE_MILES)


def duration_seconds() -> Column:
    """Return the trip duration in whole seconds, or null if it is out of range."""
    return null_outside_range(
        seconds_between("pickup_datetime", "dropoff_datetime"), *PLAUSIBLE_SECONDS
    )


def fare() -> Column:
    """Return the base fare, or null if it is out of range."""
    return null_outside_range(col("fare_amount"), *PLAUSIBLE_FARE)


def hour_cell() -> Column:
    """Encode the pickup hour as 0 to 23 on weekdays and 24 to 47 on weekends."""
    return hour("pickup_datetime") + when(is_weekend("pickup_datetime"), 24).otherwise(
        0
    )


def log2_bucket(value: Column) -> Column:
    """Assign a non-negative value to a bucket, each twice as wide as the previous one."""
    return floor(log2(value + 1))


def encode_category(*cols: Column | str) -> Column:
    """Hash `cols` into a single non-null key, so that null is treated as its own category."""
    return key_hash(cols)


def zone_pair() -> Column:
    """Encode the pickup and dropoff zones as a single category, ignoring direction."""
    return encode_category(
        least(*ROUTE_KEY), greatest(*ROUTE_KEY), equal_null(*ROUTE_KEY)
    )
