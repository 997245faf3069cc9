"""Revenue over time and by payment type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    ifnull,
    isnull,
    lead,
    lit,
    month,
    row_number,
    try_divide,
    when,
    year,
)

from tripmill.functions.times import date_of, month_of
from tripmill.operators.joins import enrich_lookup
from tripmill.operators.timelines import fill_missing_days
from tripmill.sources.lookups import deduplicate_edits

# Keyed by `grouping_id()`, which sets one bit for each rolled-up dimension.
ROLLUP_GRAINS = {0b000: "payment", 0b001: "taxi", 0b011: "month", 0b111: "all"}


def top_payment_types(report: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` payment types by trip count, ranked from 1 with ties broken by name."""
    order = (desc("trip_count"), "payment_type_name")
    top = (
        report.groupBy("payment_type_name")
        .agg(F.sum("trip_count").alias("trip_count"))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        row_number().over(Window.orderBy(*order)).cast("bigint").alias("place"), "*"
    )


def monthly_rollup(staged: DataFrame) -> DataFrame:
    """Aggregate metrics by month, taxi type and payment type, with subtotals and a grand total.

    Trips are pre-aggregated by day, so the rollup expands daily rows rather than individual trips. Sums and
    counts are kept separately so that averages are still per trip.
    """
    dimensions = ("pickup_month", "taxi_type", "payment_type_name")
    daily_totals = staged.groupBy(
        date_of("pickup_datetime").alias("day"), *dimensions[1:]
    ).agg(
        count("*").alias("trips"),
        count("trip_distance").alias("measured_trips"),
        *[
            F.sum(name).alias(name)
            for name in (
                "passenger_count",
                "total_amount",
                "trip_distance",
                "fare_amount",
            )
        ],
    )
    grain = coalesce(
        *[when(col("level") == level, name) for level, name in ROLLUP_GRAINS.items()]
    )
    return (
        daily_totals.withColumn("pickup_month", month_of("day"))
        .rollup(*dimensions)
        .agg(
            grouping_id().alias("level"),
            F.sum("trips").alias("trip_count"),
            count_distinct("day").alias("active_days"),
            F.sum("passenger_count").alias("total_passengers"),
            F.sum("total_amount").alias("total_amount"),
            try_divide(F.sum("trip_distance"), F.sum("measured_trips")).alias(
                "avg_trip_distance"
            ),
            (F.sum("fare_amount") / F.sum("trips")).alias("avg_fare_amount"),
        )
        .select(grain.alias("grain"), "*")
        .drop("level")
    )


def payment_mix(report: DataFrame) -> DataFrame:
    """Compute each payment type's trip share, previous-month share and tip rate per month and taxi type."""
    monthly_metrics = report.groupBy(
        month_of("pickup_date").alias("pickup_month"), "taxi_type", "payment_type_name"
    ).agg(
        F.sum("trip_count").alias("trip_count"),
        try_divide(F.sum("total_tip_amount"), F.sum("total_fare_amount")).alias(
            "tip_rate"
        ),
    )
    month_number = year("pickup_month") * 12 + month("pickup_month")
    taxi_window = Window.partitionBy("taxi_type").orderBy(month_number)
    payment_window = Window.partitionBy("taxi_type", "payment_type_name").orderBy(
        month_number
    )
    total_trips = F.sum("trip_count")
    previous_month_trips = ifnull(
        total_trips.over(payment_window.rangeBetween(-1, -1)), lit(0)
    )
    return monthly_metrics.select(
        "pickup_month",
        "taxi_type",
        "payment_type_name",
        "trip_count",
        (col("trip_count") / total_trips.over(taxi_window.rangeBetween(0, 0))).alias(
            "trip_share"
        ),
        (
            previous_month_trips / total_trips.over(taxi_window.rangeBetween(-1, -1))
        ).alias("previous_share"),
        "tip_rate",
    )


def rolling_revenue(report: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per taxi type with rolling seven-day and month-to-date totals."""
    daily_totals = report.groupBy("taxi_type", "pickup_date").agg(
        F.sum("trip_count").alias("trip_count"),
        ifnull(F.sum("total_amount"), lit(0.0)).alias("revenue"),
    )
    seven_day_window = (
        Window.partitionBy("taxi_type").orderBy("pickup_date").rowsBetween(-6, 0)
    )
    month_to_date_window = Window.partitionBy(
        "taxi_type", month_of("pickup_date")
    ).orderBy("pickup_date")
    return fill_missing_days(daily_totals, ["taxi_type"], "pickup_date").withColumns(
        {
            "trips_7d": F.sum("trip_count").over(seven_day_window),
            "revenue_7d": F.sum("revenue").over(seven_day_window),
            "revenue_month_to_date": F.sum("revenue").over(month_to_date_window),
        }
    )


def revenue_by_payment_name_as_of_pickup(
    staged: DataFrame, edits: DataFrame
) -> DataFrame:
    """Aggregate monthly trip counts and revenue by the payment type name in effect at pickup time.

    Edits become non-overlapping validity intervals, so each trip matches at most one and trips need no sort.
    """
    valid_to = lead("edited_at").over(
        Window.partitionBy("payment_type_id").orderBy("edited_at")
    )
    intervals = (
        deduplicate_edits(edits)
        .withColumn("until", valid_to)
        .withColumnRenamed("payment_type_name", "edited_name")
    )
    pickup = col("pickup_datetime")
    is_valid_at_pickup = (col("edited_at") <= pickup) & (
        isnull("until") | (pickup < col("until"))
    )
    return (
        enrich_lookup(
            staged,
            intervals,
            {"payment_type": "payment_type_id"},
            where=is_valid_at_pickup,
        )
        .groupBy(
            month_of("pickup_datetime").alias("pickup_month"),
            "payment_type",
            coalesce("edited_name", "payment_type_name").alias("name_at_pickup"),
        )
        .agg(
            count("*").alias("trip_count"), F.sum("total_amount").alias("total_amount")
        )
    )
