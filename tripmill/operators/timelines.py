"""Time series and interval operators. Each works on time buckets so no task processes all of a group's events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    ifnull,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from tripmill.functions.times import date_of, seconds, time_bucket


def fill_missing_days(
    days: DataFrame, group_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Fill gaps between each group's first and last date, setting all measure columns to 0 in the new rows.

    `days` must have one row per group and day, so each group's size is bounded by its date range.
    """
    fill_end = ifnull(
        date_sub(
            lead(date_col).over(Window.partitionBy(*group_cols).orderBy(date_col)), 1
        ),
        col(date_col),
    )
    measures = [name for name in days.columns if name not in (*group_cols, date_col)]
    return (
        days.withColumn("_until", fill_end)
        .withColumn("_day", explode(sequence(unix_date(date_col), unix_date("_until"))))
        .select(
            *group_cols,
            date_from_unix_date("_day").alias(date_col),
            *[
                when(col("_day") == unix_date(date_col), col(name))
                .otherwise(0)
                .alias(name)
                for name in measures
            ],
        )
    )


def daily_peak_concurrency(
    intervals: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the maximum concurrent intervals (`peak`) per group and `day`, and when it is first reached (`peak_at`).

    Intervals are half-open, [`start_col`, `end_col`), and must have a positive duration of at most 24 hours.
    Intervals that cross midnight are split there, so each day is computed independently.
    """
    midnight = date_of(end_col).cast("timestamp_ntz")
    ends_after_midnight = col(end_col) > midnight

    def make_event(timestamp: Column, delta: int) -> Column:
        return struct(timestamp.alias("_at"), lit(delta).alias("_step"))

    events = array(
        make_event(col(start_col), 1),
        make_event(
            when(ends_after_midnight & (col(start_col) < midnight), midnight), 1
        ),
        make_event(when(ends_after_midnight, col(end_col)), -1),
    )
    minute_keys = [*group_cols, "day", "_minute"]
    day_window = Window.partitionBy(*group_cols, "day").orderBy("_minute")
    # Negate the concurrency so a single min() finds the peak and breaks ties by earliest timestamp.
    return (
        intervals.select(*group_cols, inline(events))
        .filter(isnotnull("_at"))
        .groupBy(*group_cols, "_at")
        .agg(F.sum("_step").alias("_step"))
        .withColumns({"day": date_of("_at"), "_minute": time_bucket(col("_at"), 60)})
        .withColumn(
            "_depth",
            -F.sum("_step").over(Window.partitionBy(*minute_keys).orderBy("_at")),
        )
        .groupBy(*minute_keys)
        .agg(
            F.sum("_step").alias("_net"), F.min(struct("_depth", "_at")).alias("_best")
        )
        .withColumn(
            "_depth",
            col("_best._depth") - (F.sum("_net").over(day_window) - col("_net")),
        )
        .groupBy(*group_cols, "day")
        .agg(F.min(struct("_depth", "_best._at")).alias("_best"))
        .select(
            *group_cols,
            "day",
            (-col("_best._depth")).alias("peak"),
            col("_best._at").alias("peak_at"),
        )
    )


def merge_intervals(
    intervals: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_seconds: int,
) -> DataFrame:
    """Merge consecutive intervals in a group that are at most `max_gap_seconds` apart, summing all other columns.

    A group's intervals must not overlap and must be few enough to sort in one task, e.g. one per time bucket.
    """
    window = Window.partitionBy(*group_cols).orderBy(start_col)
    is_after_gap = col(start_col) > lag(end_col).over(window) + seconds(max_gap_seconds)
    sums = [
        F.sum(name).alias(name)
        for name in intervals.columns
        if name not in (*group_cols, start_col, end_col)
    ]
    return (
        intervals.withColumn("_after_gap", is_after_gap)
        .withColumn("_run", count_if("_after_gap").over(window))
        .groupBy(*group_cols, "_run")
        .agg(F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *sums)
        .drop("_run")
    )
