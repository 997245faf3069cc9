"""Peak trip concurrency and minimum fleet size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tripmill.functions.times import date_of, seconds
from tripmill.operators.matching import count_max_matches
from tripmill.operators.timelines import daily_peak_concurrency

DAY_SECONDS = 24 * 60 * 60
MAX_WAIT_SECONDS = 15 * 60


def peak_trips(staged: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per taxi type and day, and when it was first reached."""
    duration = col("dropoff_datetime") - col("pickup_datetime")
    valid_trips = staged.filter(
        (duration > seconds(0)) & (duration <= seconds(DAY_SECONDS))
    )
    peaks = daily_peak_concurrency(
        valid_trips, ["taxi_type"], "pickup_datetime", "dropoff_datetime"
    )
    return peaks.withColumnsRenamed({"day": "service_date", "peak": "peak_trips"})


def minimum_fleet(
    staged: DataFrame, max_wait_seconds: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Compute the minimum fleet that serves all trips without driving empty, per taxi type and pickup date.

    Each pickup matched to a taxi waiting in the same zone reduces the fleet size by one. Zones do not
    compete for taxis, so the maximum matching is computed independently per zone.
    """

    def build_event(event_type: str) -> Column:
        zone = col(f"{event_type}_location_id")
        time = col(f"{event_type}_datetime")
        return struct(
            zone.alias("zone"),
            time.alias("time"),
            lit(event_type == "dropoff").alias("frees_taxi"),
        )

    events = (
        staged.dropna(subset=["pickup_location_id", "dropoff_location_id"])
        .filter(col("dropoff_datetime") > col("pickup_datetime"))
        .select(
            "taxi_type",
            date_of("pickup_datetime").alias("pickup_date"),
            inline(array(build_event("pickup"), build_event("dropoff"))),
        )
    )
    return (
        count_max_matches(
            events,
            ["taxi_type", "pickup_date", "zone"],
            "time",
            "frees_taxi",
            max_wait_seconds,
        )
        .groupBy("taxi_type", "pickup_date")
        .agg(
            F.sum("requests").alias("trip_count"),
            F.sum(col("requests") - col("served")).alias("min_taxis"),
        )
    )
