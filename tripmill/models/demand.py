"""Forecast daily pickups per zone as the zone's recent level multiplied by its weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    datediff,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    ln,
    percentile,
    when,
)

from tripmill.functions.times import date_of, is_on_days
from tripmill.runtime import materialize

HALF_LIFE_DAYS = 56

# Trip count per weekday at which a zone's own seasonality and the citywide prior get equal weight.
CITY_PRIOR_TRIPS = 50.0

# Each day is compared with the rolling median of its weekday over NEARBY_WEEKS on either side. It is an
# outlier if its deviation exceeds OUTLIER_DAY_FACTOR times the 75th percentile of the deviations.
NEARBY_WEEKS = 3
OUTLIER_DAY_FACTOR = 3

# A day below this fraction of its weekday's recent volume is a data gap: never loaded, with only spurious rows.
GAP_SHARE = 0.02


def daily_pickups(trips: DataFrame) -> DataFrame:
    """Count `trips` per `pickup_location_id` and `pickup_date`. Days without trips are omitted."""
    return (
        trips.filter(isnotnull("pickup_location_id"))
        .groupBy("pickup_location_id", date_of("pickup_datetime").alias("pickup_date"))
        .agg(count("*").alias("trips"))
    )


def forecast(daily_counts: DataFrame, start_date: date, days: int) -> DataFrame:
    """Return `forecast_trips` for `days` days from `start_date`, for every zone with earlier `daily_pickups`.

    A zone's days without trips count as 0. Citywide outlier days get zero weight, so that special
    events, outages and data gaps do not carry into the forecast.
    """
    age_days = datediff(lit(start_date), "pickup_date")
    history = daily_counts.filter(age_days > 0).withColumns(
        {
            "weekday": F.weekday("pickup_date"),
            "weight": F.pow(0.5, age_days / HALF_LIFE_DAYS),
        }
    )
    # Safe to collect: at most seven rows, with date lists bounded by the number of days in the history.
    city_stats = (
        _filter_outlier_days(history)
        .groupBy("weekday")
        .agg(
            *map(
                expr,
                (
                    "sum(weight) days",
                    "sum(weight * trips) trips",
                    "collect_list(pickup_date) dates",
                ),
            )
        )
        .collect()
    )
    is_inlier = is_on_days(
        "pickup_date", [day for row in city_stats for day in row.dates]
    )
    history = history.withColumn("weight", when(is_inlier, col("weight")).otherwise(0))
    total_days = sum(row.days for row in city_stats)
    total_trips = sum(row.trips for row in city_stats)
    weighted_days, city_factor = [0.0] * 7, [1.0] * 7
    for row in city_stats:
        weighted_days[row.weekday], city_factor[row.weekday] = (
            row.days,
            row.trips / row.days * total_days / total_trips,
        )

    by_weekday = [
        F.sum(expr(f"if(weekday = {weekday}, weight * trips, 0)"))
        for weekday in range(7)
    ]
    horizon = lit([start_date + timedelta(days=offset) for offset in range(days)])
    weekday = F.weekday("pickup_date")
    level = col("level")
    observed = get("by_weekday", weekday) + CITY_PRIOR_TRIPS * get(
        lit(city_factor), weekday
    )
    expected = level * get(lit(weighted_days), weekday) + CITY_PRIOR_TRIPS
    return (
        history.groupBy("pickup_location_id")
        .agg(
            (expr("sum(weight * trips)") / total_days).alias("level"),
            array(*by_weekday).alias("by_weekday"),
        )
        .withColumn("pickup_date", explode(horizon))
        .select(
            "pickup_location_id",
            "pickup_date",
            (level * observed / expected).alias("forecast_trips"),
        )
    )


def backtest(daily_counts: DataFrame, start_date: date, days: int) -> DataFrame:
    """Join the output of `forecast` with the `actual_trips` from `daily_counts` for the same days."""
    daily_counts = materialize(daily_counts)
    return (
        forecast(daily_counts, start_date, days)
        .join(daily_counts, ["pickup_location_id", "pickup_date"], "left")
        .selectExpr(
            "pickup_location_id",
            "pickup_date",
            "ifnull(trips, 0) AS actual_trips",
            "forecast_trips",
        )
    )


def _filter_outlier_days(history: DataFrame) -> DataFrame:
    """Return citywide daily trip counts, excluding data gaps and outliers. Sustained level shifts are kept."""
    weekday_window = Window.partitionBy("weekday")
    rolling_window = weekday_window.orderBy("pickup_date").rowsBetween(
        -NEARBY_WEEKS, NEARBY_WEEKS
    )

    def weighted_percentile(column: str, fraction: float) -> Column:
        return percentile(column, fraction, ceil(col("weight") * 1000)).over(
            weekday_window
        )

    return (
        history.groupBy("pickup_date", "weekday", "weight")
        .agg(F.sum("trips").alias("trips"))
        .withColumn(
            "is_gap", col("trips") < GAP_SHARE * weighted_percentile("trips", 0.5)
        )
        .filter("NOT is_gap")
        .withColumn(
            "stray",
            F.abs(ln(col("trips") / percentile("trips", 0.5).over(rolling_window))),
        )
        .withColumn(
            "is_odd",
            col("stray") > OUTLIER_DAY_FACTOR * weighted_percentile("stray", 0.75),
        )
        .filter("NOT is_odd")
    )
