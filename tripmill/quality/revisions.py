"""Change tracking for trips and published report metrics across repeated loads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    isnull,
    lag,
    last_day,
    lead,
    row_number,
    struct,
    when,
)

from tripmill.functions.keys import key_hash, concat_matching_names
from tripmill.functions.times import date_of, month_of, timestamp_ntz_literal
from tripmill.operators.dedup import deduplicate
from tripmill.operators.joins import broadcast_if_small, join_null_safe
from tripmill.plans.report import daily_report
from tripmill.plans.staging import (
    filter_valid_trips,
    is_valid,
    dedup_order,
    stage_trips,
)
from tripmill.runtime import materialize
from tripmill.schemas import (
    LOAD_KEY,
    METER_SCHEMA,
    REPORT_KEY,
    TRIP_KEY,
    TRIP_VALUE_COLUMNS,
)
from tripmill.warehouse.spec import TableSpec
from tripmill.windows import OPEN_ENDED_WINDOW, TimeWindow

TRIP_HISTORY = TableSpec("staging.trip_history", "pickup_datetime")

AMOUNT_TOLERANCE = 0.005


def conflicting_copies(
    raw: DataFrame, window: TimeWindow = OPEN_ENDED_WINDOW
) -> DataFrame:
    """Summarize conflicting valid duplicates per trip key: differing columns, load count and ties in the latest load.

    One aggregation over keys and row hashes finds the conflicts. Only that small subset is then reduced to one
    row per variant and one per load. Every step is a hash aggregate, so duplicates are never sorted.
    """
    valid_df = filter_valid_trips(raw, window)
    conflict_keys_df = materialize(
        valid_df.select(
            *TRIP_KEY, "extracted_at", key_hash(TRIP_VALUE_COLUMNS).alias("fingerprint")
        )
        .groupBy(*TRIP_KEY)
        .agg(
            F.max("extracted_at").alias("latest"),
            expr("min(fingerprint) != max(fingerprint) AS disagree"),
        )
        .filter("disagree")
    )
    variants_and_loads_df = (
        join_null_safe(valid_df, broadcast_if_small(conflict_keys_df), TRIP_KEY)
        .withColumn("is_latest", expr("extracted_at = latest"))
        .groupingSets(
            [TRIP_KEY + TRIP_VALUE_COLUMNS, TRIP_KEY + LOAD_KEY],
            *TRIP_KEY,
            *TRIP_VALUE_COLUMNS,
            "extracted_at",
        )
        .agg(count("*").alias("rows"), bool_or("is_latest").alias("is_latest"))
        .withColumn("is_variant", isnull("extracted_at"))
    )

    def has_conflicting_values(name: str) -> Column:
        value_hash = when(col("is_variant"), key_hash([name]))
        return F.min(value_hash) != F.max(value_hash)

    return variants_and_loads_df.groupBy(*TRIP_KEY).agg(
        expr("sum(if(is_variant, rows, 0)) AS copies"),
        expr("count_if(is_variant) AS variants"),
        expr("count_if(NOT is_variant) AS loads"),
        concat_matching_names(
            {name: has_conflicting_values(name) for name in TRIP_VALUE_COLUMNS}
        ).alias("differing_columns"),
        expr("count_if(is_variant AND is_latest) > 1 AS tied"),
    )


def diff_trips(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the trips added, withdrawn or changed between two snapshots, each unique on the trip key."""
    snapshot_dfs = [
        df.select(*TRIP_KEY, struct(*TRIP_VALUE_COLUMNS).alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    ]
    changed_columns = concat_matching_names(
        {name: expr(f"NOT old.{name} <=> new.{name}") for name in TRIP_VALUE_COLUMNS}
    )
    change_kind = (
        when(isnull("old"), "added")
        .when(isnull("new"), "withdrawn")
        .otherwise("changed")
    )
    return (
        join_null_safe(*snapshot_dfs, TRIP_KEY, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            *TRIP_KEY,
            change_kind.alias("change_kind"),
            when(change_kind == "changed", changed_columns).alias("changed_columns"),
            col("old.total_amount").alias("old_total_amount"),
            col("new.total_amount").alias("new_total_amount"),
        )
    )


def version_history(
    raw: DataFrame, window: TimeWindow = OPEN_ENDED_WINDOW
) -> DataFrame:
    """Build the SCD Type 2 history of each trip, with `valid_from` and `valid_to` based on load time.

    Rows are deduplicated per trip and load time before the first shuffle, so no trip has more rows than there are loads.
    """
    version_window = Window.partitionBy(*TRIP_KEY).orderBy("extracted_at")
    value_struct = struct(*TRIP_VALUE_COLUMNS)
    return (
        deduplicate(
            filter_valid_trips(raw, window), [*TRIP_KEY, "extracted_at"], dedup_order()
        )
        .withColumn(
            "_unchanged",
            value_struct.eqNullSafe(lag(value_struct).over(version_window)),
        )
        .filter(~col("_unchanged"))
        .select(
            *METER_SCHEMA.names,
            "taxi_type",
            row_number().over(version_window).cast("bigint").alias("version_number"),
            col("extracted_at").alias("valid_from"),
            lead("extracted_at").over(version_window).alias("valid_to"),
        )
    )


def completeness(raw: DataFrame, window: TimeWindow = OPEN_ENDED_WINDOW) -> DataFrame:
    """Compute the new trip count and the cumulative share of the month's trips, per pickup month and load date.

    `days_after_month` is measured from the month's last day and indicates how long to wait before closing a month.
    """
    month_window = Window.partitionBy("pickup_month")
    return (
        raw.filter(is_valid(window))
        .groupBy(*TRIP_KEY)
        .agg(F.min("extracted_at").alias("first_seen"))
        .groupBy(
            month_of("pickup_datetime").alias("pickup_month"),
            date_of("first_seen").alias("load_date"),
        )
        .agg(count("*").alias("new_trips"))
        .withColumn(
            "days_after_month",
            datediff("load_date", last_day("pickup_month")).cast("bigint"),
        )
        .withColumn(
            "known_trips", F.sum("new_trips").over(month_window.orderBy("load_date"))
        )
        .withColumn(
            "known_share", col("known_trips") / F.sum("new_trips").over(month_window)
        )
    )


def find_restatements(
    raw: DataFrame,
    lookup_df: DataFrame,
    published_at: datetime,
    window: TimeWindow = OPEN_ENDED_WINDOW,
) -> DataFrame:
    """Return the rows that differ between the current report and one built from loads before `published_at`.

    Only days with a later load can differ, so only those days are staged, once for each report.
    """
    loaded_before_publish = col("extracted_at") < timestamp_ntz_literal(published_at)
    pickup_date = date_of("pickup_datetime")
    # Safe to broadcast: at most one row per calendar day.
    affected_days_df = broadcast(
        raw.filter(is_valid(window) & ~loaded_before_publish)
        .select(pickup_date.alias("_day"))
        .distinct()
    )
    affected_trips_df = raw.join(
        affected_days_df, pickup_date == col("_day"), "left_semi"
    )
    old_report_df, new_report_df = (
        daily_report(stage_trips(df, lookup_df, window)).selectExpr(
            *REPORT_KEY,
            f"trip_count AS {side}_trip_count",
            f"total_amount AS {side}_total_amount",
        )
        for side, df in (
            ("old", affected_trips_df.filter(loaded_before_publish)),
            ("new", affected_trips_df),
        )
    )
    old_total = col("old_total_amount")
    new_total = col("new_total_amount")
    totals_match = old_total.eqNullSafe(new_total) | (
        F.abs(old_total - new_total) <= AMOUNT_TOLERANCE
    )
    change_kind = (
        when(isnull("old_trip_count"), "appeared")
        .when(isnull("new_trip_count"), "vanished")
        .when((col("old_trip_count") == col("new_trip_count")) & totals_match, None)
        .otherwise("restated")
    )
    count_columns = ["old_trip_count", "new_trip_count"]
    return (
        old_report_df.join(new_report_df, list(REPORT_KEY), "full")
        .select(
            *REPORT_KEY,
            change_kind.alias("change_kind"),
            *count_columns,
            old_total,
            new_total,
        )
        .filter(isnotnull("change_kind"))
        .fillna(0, count_columns)
    )
