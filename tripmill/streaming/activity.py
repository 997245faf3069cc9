"""Compute zone activity and refund matches from streams with duplicate and arbitrarily late trips.

With unbounded lateness, a watermark cannot evict state, so a state store would hold every trip key on the
executors indefinitely. These jobs store the keys in a narrow warehouse table (a ledger) instead. Each micro-batch
appends its new keys and recomputes results only for the affected days. Ledgers and results are partitioned
by day, so the cost of a batch depends on the partitions it touches rather than on the total history.
"""

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, isnotnull, when
from pyspark.sql.types import StructType

from tripmill.functions.numbers import nan_to_null
from tripmill.functions.times import (
    date_of,
    collect_distinct_dates,
    floor_time,
    is_on_days,
    seconds,
    time_bucket,
)
from tripmill.operators.joins import join_null_safe, prefilter_by_keys
from tripmill.operators.timelines import merge_intervals
from tripmill.plans.staging import is_valid
from tripmill.runtime import snapshot
from tripmill.schemas import (
    BIGINT,
    DECLARED_SCHEMA,
    DOUBLE,
    TIMESTAMP,
    TRIP_KEY,
    schema_of,
)
from tripmill.streaming.runner import MicroBatch, StreamJob
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.spec import TableSpec
from tripmill.warehouse.table import Table
from tripmill.warehouse.writers import replace_days
from tripmill.windows import OPEN_ENDED_WINDOW, TimeWindow

ZONE_COLUMN = "pickup_location_id"
HALF_HOUR_SECONDS = 30 * 60
SESSION_GAP_SECONDS = 10 * 60
REFUND_WINDOW_SECONDS = 45 * 24 * 60 * 60

ZONE_DEMAND = TableSpec(
    "reports.zone_demand",
    "window_start",
    schema_of(
        window_start=TIMESTAMP,
        pickup_location_id=BIGINT,
        trip_count=BIGINT,
        total_fare_amount=DOUBLE,
    ),
    grain="day",
)
BUSY_SESSIONS = TableSpec(
    "reports.zone_busy_spells",
    "spell_start",
    schema_of(
        pickup_location_id=BIGINT,
        spell_start=TIMESTAMP,
        spell_end=TIMESTAMP,
        trip_count=BIGINT,
        total_fare_amount=DOUBLE,
    ),
    grain="day",
)
REFUND_MATCHES = TableSpec(
    "reports.refund_matches",
    "pickup_datetime",
    StructType(
        [
            *(DECLARED_SCHEMA[name] for name in TRIP_KEY),
            *schema_of(charged_at=TIMESTAMP, refunded_at=TIMESTAMP),
        ]
    ),
    grain="day",
)

DEMAND_LEDGER = TableSpec("ledgers.zone_demand", "pickup_datetime", grain="day")
SESSION_LEDGER = TableSpec("ledgers.zone_busy_spells", "pickup_datetime", grain="day")
SESSIONS_BY_DAY = TableSpec("ledgers.zone_spells_by_day", "spell_start", grain="day")
REFUND_LEDGER = TableSpec("ledgers.refund_matches", "pickup_datetime", grain="day")


def zone_demand(
    warehouse: Warehouse, raw: DataFrame, window: TimeWindow = OPEN_ENDED_WINDOW
) -> StreamJob:
    """Maintain distinct trip counts and fare totals per pickup zone, in one-hour windows sliding every 30 minutes."""

    def process_batch(batch: MicroBatch) -> None:
        ledger = warehouse.table(DEMAND_LEDGER)
        # The last window of each day extends into the next day.
        days = _shift_days(_append_to_ledger(batch, ledger), (-1, 0))
        demand = compute_sliding_demand(ledger.read_days(_shift_days(days, (0, 1))))
        replace_days(
            demand.filter(is_on_days("window_start", days)),
            warehouse.table(ZONE_DEMAND),
            days,
        )

    return StreamJob(
        warehouse,
        "zone_demand",
        _select_trip_keys_with_zone(raw, window),
        process_batch,
        [DEMAND_LEDGER, ZONE_DEMAND],
    )


def compute_sliding_demand(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and fares per zone and sliding window. Each trip falls in two overlapping windows."""
    half_hour = col("half_hour")
    return (
        trips.withColumn(
            "half_hour", floor_time(col("pickup_datetime"), HALF_HOUR_SECONDS)
        )
        .withColumn(
            "window_start",
            explode(array(half_hour, half_hour - seconds(HALF_HOUR_SECONDS))),
        )
        .groupBy("window_start", ZONE_COLUMN)
        .agg(
            count("*").alias("trip_count"),
            F.sum("fare_amount").alias("total_fare_amount"),
        )
    )


def busy_spells(
    warehouse: Warehouse, raw: DataFrame, window: TimeWindow = OPEN_ENDED_WINDOW
) -> StreamJob:
    """Maintain each zone's sessions of two or more pickups with no gap over ten minutes.

    Late trips can extend or merge sessions. Sessions are stored per day and then merged across midnight, so a
    continuously active zone does not force a batch to scan its entire trip history.
    """
    table_specs = (SESSION_LEDGER, SESSIONS_BY_DAY, BUSY_SESSIONS)

    def process_batch(batch: MicroBatch) -> None:
        ledger, daily_table, sessions_table = map(warehouse.table, table_specs)
        if days := _append_to_ledger(batch, ledger):
            replace_days(sessionize_by_day(ledger.read_days(days)), daily_table, days)
            _merge_sessions_across_days(daily_table, sessions_table, days)

    return StreamJob(
        warehouse,
        "busy_spells",
        _select_trip_keys_with_zone(raw, window),
        process_batch,
        table_specs,
    )


def sessionize_by_day(trips: DataFrame) -> DataFrame:
    """Group each zone's trips into sessions split at midnight, including single-trip sessions.

    Pickups in the same gap-length time bucket always share a session, so they are pre-aggregated to at most
    144 rows per zone and day.
    """
    buckets = (
        trips.groupBy(
            ZONE_COLUMN,
            date_of("pickup_datetime").alias("day"),
            time_bucket(col("pickup_datetime"), SESSION_GAP_SECONDS).alias("slot"),
        )
        .agg(
            F.min("pickup_datetime").alias("spell_start"),
            F.max("pickup_datetime").alias("spell_end"),
            count("*").alias("trip_count"),
            F.sum("fare_amount").alias("total_fare_amount"),
        )
        .drop("slot")
    )
    return merge_intervals(
        buckets, [ZONE_COLUMN, "day"], "spell_start", "spell_end", SESSION_GAP_SECONDS
    ).drop("day")


def refund_matches(
    warehouse: Warehouse, charges: DataFrame, refunds: DataFrame
) -> StreamJob:
    """Match charges to refunds loaded up to 45 days later, regardless of which is processed first."""

    def process_batch(batch: MicroBatch) -> None:
        ledger = warehouse.table(REFUND_LEDGER)
        days = _append_to_ledger(batch, ledger)
        entries = ledger.read_days(days)
        with snapshot(
            entries.filter("is_refund").select(*TRIP_KEY).distinct()
        ) as refund_keys:
            replace_days(
                match_first_refunds(prefilter_by_keys(entries, refund_keys)),
                warehouse.table(REFUND_MATCHES),
                days,
            )

    fare = nan_to_null(col("fare_amount"))
    transactions = (
        charges.filter(fare > 0)
        .unionByName(refunds.filter(fare < 0))
        .dropna(subset=["pickup_datetime", "dropoff_datetime"])
        .withColumns({"is_refund": fare < 0, "fare_amount": F.abs(fare)})
        .select(*TRIP_KEY, "extracted_at", "is_refund")
    )
    return StreamJob(
        warehouse,
        "refund_matches",
        transactions,
        process_batch,
        [REFUND_LEDGER, REFUND_MATCHES],
    )


def match_first_refunds(entries: DataFrame) -> DataFrame:
    """Return each trip's earliest charge refunded within the refund window, and the first refund at or after it.

    `entries` holds charges and refunds under the charge's key, distinguished by `is_refund`. A charge matches
    if and only if its next refund is within the window, so no join between charges and refunds is needed.
    """
    latest_first = Window.partitionBy(*TRIP_KEY).orderBy(desc("extracted_at"))
    return (
        entries.distinct()
        .withColumn(
            "next_refund",
            F.min(when(col("is_refund"), col("extracted_at"))).over(latest_first),
        )
        .filter(
            ~col("is_refund")
            & (
                col("next_refund")
                <= col("extracted_at") + seconds(REFUND_WINDOW_SECONDS)
            )
        )
        .groupBy(*TRIP_KEY)
        .agg(
            F.min("extracted_at").alias("charged_at"),
            F.min("next_refund").alias("refunded_at"),
        )
    )


def _select_trip_keys_with_zone(raw: DataFrame, window: TimeWindow) -> DataFrame:
    return raw.filter(is_valid(window) & isnotnull(ZONE_COLUMN)).select(*TRIP_KEY)


def _append_to_ledger(batch: MicroBatch, ledger: Table) -> set[date]:
    """Append the batch's rows that are not yet in the ledger, and return the days whose results may have changed."""
    ledger.create(batch.rows.schema)
    days = collect_distinct_dates(batch.rows, ledger.time_column)
    existing = ledger.read_days(days)
    changed_periods = ledger.append_to_periods(
        join_null_safe(batch.rows.distinct(), existing, existing.columns, "left_anti")
    )
    # A previous attempt may have appended the rows but stopped before updating the results.
    return days if batch.may_be_retry else days & ledger.days_in(changed_periods)


def _merge_sessions_across_days(
    daily_table: Table, sessions_table: Table, days: set[date]
) -> None:
    """Merge and write the sessions that overlap `days` or start on the day after one of them.

    The scanned date range is widened only while a session could extend beyond it.
    """
    target_days = _shift_days(days, (0, 1))
    padding_days = 2
    while True:
        scan_days = _shift_days(days, range(-padding_days, padding_days + 1))
        daily_sessions = daily_table.read_days(scan_days).withColumn(
            "_changed", is_on_days("spell_start", days).cast("int")
        )
        merged = merge_intervals(
            daily_sessions,
            [ZONE_COLUMN],
            "spell_start",
            "spell_end",
            SESSION_GAP_SECONDS,
        )
        with snapshot(
            merged.filter(
                (col("_changed") > 0) | is_on_days("spell_start", target_days)
            ).drop("_changed")
        ) as updated:
            if _sessions_end_within(updated, scan_days):
                earlier_days = (
                    collect_distinct_dates(updated, "spell_start") - target_days
                )
                unchanged = sessions_table.read_days(earlier_days).join(
                    updated, [ZONE_COLUMN, "spell_start"], "left_anti"
                )
                with snapshot(unchanged) as retained:
                    replace_days(
                        updated.filter("trip_count > 1").unionByName(retained),
                        sessions_table,
                        target_days | earlier_days,
                    )
                return
        padding_days *= 4


def _sessions_end_within(sessions: DataFrame, days: Collection[date]) -> bool:
    """Return True if no pickup outside `days` could extend any of the sessions."""
    gap = seconds(SESSION_GAP_SECONDS)
    bounds = sessions.select(
        explode(array(col("spell_start") - gap, col("spell_end") + gap)).alias("time")
    )
    return bounds.filter(~is_on_days("time", days)).isEmpty()


def _shift_days(days: Collection[date], offsets: Iterable[int]) -> set[date]:
    return {day + timedelta(days=offset) for offset in offsets for day in days}
