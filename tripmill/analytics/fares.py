"""Exact fare percentiles and outlier detection that scale to skewed zones and distance bands."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, floor, when

from tripmill.functions.numbers import cents
from tripmill.operators.joins import join_null_safe
from tripmill.operators.ranks import exact_percentiles, values_at_ranks
from tripmill.schemas import TRIP_KEY

MAX_DISTANCE_MILES = 1000
MAX_FARE = 1e9
MIN_TRIPS_PER_BAND = 20
OUTLIER_IQR_MULTIPLIER = 3


def fare_percentiles(staged: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile fare per pickup zone and taxi type."""
    percent_by_column = {f"p{percent}_fare": percent for percent in (50, 90, 99)}
    percentiles = exact_percentiles(
        staged, ["pickup_location_id", "taxi_type"], "fare_amount", percent_by_column
    )
    return percentiles.withColumnRenamed("group_size", "trip_count")


def fare_outliers(staged: DataFrame) -> DataFrame:
    """Return trips whose fare is more than three IQRs below Q1 or above Q3 of their one-mile distance band."""
    miles = col("trip_distance")
    fare = col("fare_amount")
    trips = staged.filter(
        (miles > 0) & (miles < MAX_DISTANCE_MILES) & (fare < MAX_FARE)
    ).select(*TRIP_KEY, floor(miles).alias("mile_band"), cents(fare).alias("cents"))
    quartiles = {
        "q1_cents": lambda size: ceil(size / 4),
        "q3_cents": lambda size: ceil(size * 3 / 4),
    }
    bands = values_at_ranks(trips, ["mile_band"], "cents", quartiles).filter(
        col("group_size") >= MIN_TRIPS_PER_BAND
    )

    margin = OUTLIER_IQR_MULTIPLIER * (col("q3_cents") - col("q1_cents"))
    is_high = col("cents") > col("q3_cents") + margin
    is_low = col("cents") < col("q1_cents") - margin
    # Safe to broadcast: there are at most `MAX_DISTANCE_MILES` bands.
    return (
        join_null_safe(trips, broadcast(bands), ["mile_band"])
        .filter(is_high | is_low)
        .select(
            *TRIP_KEY,
            "mile_band",
            *quartiles,
            when(is_high, "high").otherwise("low").alias("side"),
        )
    )
