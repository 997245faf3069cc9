"""Data quality monitors for the warehouse layers: reconciliation, referential integrity, fare drift and volume anomalies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    ln,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tripmill.functions.keys import key_hash, quoted
from tripmill.functions.times import date_of, month_of
from tripmill.operators.columns import union_by_name
from tripmill.operators.joins import join_null_safe
from tripmill.operators.timelines import fill_missing_days
from tripmill.plans.staging import distinct_trip_keys, is_valid
from tripmill.windows import OPEN_ENDED_WINDOW, TimeWindow

FARE_BUCKET_DOLLARS = 5
FARE_BUCKETS = 21

BASELINE_WEEKS = 4
LOW_VOLUME, HIGH_VOLUME = 0.5, 1.5


def reconcile(
    raw_df: DataFrame,
    staged_df: DataFrame,
    report_df: DataFrame,
    window: TimeWindow = OPEN_ENDED_WINDOW,
) -> DataFrame:
    """Reconcile raw row counts against rejected, duplicate, staged and reported counts per pickup month.

    Each metric is computed from its own layer, so a stale or corrupt layer shows up as a mismatch.
    """
    month = month_of("pickup_datetime").alias("pickup_month")
    layer_dfs = [
        raw_df.groupBy(month).agg(
            count("*").alias("raw"), count_if(is_valid(window)).alias("valid")
        ),
        distinct_trip_keys(raw_df, window)
        .groupBy(month)
        .agg(count("*").alias("trips")),
        staged_df.groupBy(month).agg(
            count("*").alias("staged"), F.sum("total_amount").alias("staged_amount")
        ),
        report_df.select(
            month_of("pickup_date").alias("pickup_month"), "trip_count", "total_amount"
        ),
    ]
    totals = {
        name: ifnull(F.sum(name), lit(0))
        for name in ("raw", "valid", "trips", "staged", "trip_count")
    }
    return (
        union_by_name(layer_dfs)
        .groupBy("pickup_month")
        .agg(
            totals["raw"].alias("raw_rows"),
            (totals["raw"] - totals["valid"]).alias("rejected_rows"),
            (totals["valid"] - totals["trips"]).alias("duplicate_rows"),
            totals["staged"].alias("staged_rows"),
            totals["trip_count"].alias("report_trips"),
            F.sum("staged_amount").alias("staged_amount"),
            F.sum("total_amount").alias("report_amount"),
        )
    )


def find_mismatched_days(
    stored_df: DataFrame, expected_df: DataFrame, time_column: str = "pickup_datetime"
) -> DataFrame:
    """The days on which a table is not what it should be, such as a rebuild or its twin in another environment.

    A day is `missing` from `stored`, `surplus` in it, or `different`. Each side is reduced to a count and a sum
    of row hashes per day, over the columns of `expected`, so no row is shuffled or joined.
    """
    row_hash = key_hash([quoted(name) for name in expected_df.columns])
    checksum_dfs = [
        df.groupBy(date_of(time_column).alias("day")).agg(
            count("*").alias(f"{side}_rows"),
            F.sum(row_hash.cast("decimal(20)")).alias(f"{side}_checksum"),
        )
        for side, df in (("stored", stored_df), ("expected", expected_df))
    ]
    mismatch_type = when(isnull("stored_rows"), "missing").when(
        isnull("expected_rows"), "surplus"
    )
    return (
        join_null_safe(*checksum_dfs, ["day"], "full")
        .filter(
            "NOT (stored_rows <=> expected_rows AND stored_checksum <=> expected_checksum)"
        )
        .select(
            "day",
            mismatch_type.otherwise("different").alias("finding"),
            "stored_rows",
            "expected_rows",
        )
        .fillna(0)
    )


def find_unmatched_codes(
    staged_df: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the codes with no lookup match, including null, with their trip counts and total amounts.

    `lookups` maps each code column to a single-column DataFrame of its valid codes. Trips are aggregated by
    code first, so the join processes one row per code instead of one per trip.
    """
    code_map = create_map(
        *[expr for name in lookups for expr in (lit(name), col(name))]
    )
    valid_codes_df = union_by_name(
        [
            lookup_df.toDF("code").withColumn("column_name", lit(name))
            for name, lookup_df in lookups.items()
        ]
    )
    return (
        staged_df.select(
            explode(code_map).alias("column_name", "code"),
            "pickup_datetime",
            "total_amount",
        )
        .groupBy("column_name", "code")
        .agg(
            count("*").alias("trip_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            F.sum("total_amount").alias("total_amount"),
        )
        .join(
            valid_codes_df.withColumn("_known", lit(True)),
            ["column_name", "code"],
            "left",
        )
        .filter(isnull("_known"))
        .drop("_known")
    )


def fare_drift(staged_df: DataFrame) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of fares for each taxi type."""
    bucket = least(
        floor(col("fare_amount") / FARE_BUCKET_DOLLARS), lit(FARE_BUCKETS - 1)
    )
    month_window = Window.partitionBy("taxi_type").orderBy("pickup_month")
    is_consecutive_month = lag("pickup_month").over(month_window) == add_months(
        "pickup_month", -1
    )
    # Apply add-one (Laplace) smoothing so the logarithm is defined for empty buckets.
    bucket_shares = transform(
        sequence(lit(0), lit(FARE_BUCKETS - 1).cast("bigint")),
        lambda i: (ifnull(try_element_at("histogram", i), lit(0)) + 1)
        / (col("trip_count") + FARE_BUCKETS),
    )
    psi_terms = zip_with("shares", "earlier_shares", lambda p, q: (p - q) * ln(p / q))
    return (
        staged_df.groupBy(
            "taxi_type",
            month_of("pickup_datetime").alias("pickup_month"),
            bucket.alias("bucket"),
        )
        .agg(count("*").alias("trips"))
        .groupBy("taxi_type", "pickup_month")
        .agg(
            F.sum("trips").alias("trip_count"),
            map_from_entries(collect_list(struct("bucket", "trips"))).alias(
                "histogram"
            ),
        )
        .withColumn("shares", bucket_shares)
        .withColumn(
            "earlier_shares",
            when(is_consecutive_month, lag("shares").over(month_window)),
        )
        .withColumn(
            "stability_index",
            aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term),
        )
        .select("taxi_type", "pickup_month", "trip_count", "stability_index")
    )


def volume_anomalies(staged_df: DataFrame) -> DataFrame:
    """Return the days whose trip count is zero or far from the same-weekday median of the previous four weeks."""
    day_window = Window.partitionBy("taxi_type").orderBy("pickup_date")
    lagged_counts = [
        lag("trip_count", 7 * weeks).over(day_window)
        for weeks in range(1, BASELINE_WEEKS + 1)
    ]
    # Average the middle two of four values. Unlike `least` and `greatest`, the sum is null until all four weeks exist.
    median = (sum(lagged_counts) - least(*lagged_counts) - greatest(*lagged_counts)) / 2
    trip_count = col("trip_count")
    baseline = col("baseline")
    anomaly_type = (
        when(trip_count == 0, "missing")
        .when(trip_count < LOW_VOLUME * baseline, "low")
        .when(trip_count > HIGH_VOLUME * baseline, "high")
    )
    pickup_date = date_of("pickup_datetime").alias("pickup_date")
    daily_counts_df = staged_df.groupBy("taxi_type", pickup_date).agg(
        count("*").alias("trip_count")
    )
    return (
        fill_missing_days(daily_counts_df, ["taxi_type"], "pickup_date")
        .withColumn("baseline", median)
        .withColumn("finding", anomaly_type)
        .filter((baseline > 0) & isnotnull("finding"))
    )
