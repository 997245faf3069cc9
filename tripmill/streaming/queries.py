"""Streaming jobs exposed as named queries over a dataset folder.

Each query replays full tables through its job in chunks, restarting the job between chunks, and
returns the final stored result.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmill.dataset import Dataset
from tripmill.plans import repairs
from tripmill.plans.drills import run_until
from tripmill.plans.report import daily_report
from tripmill.plans.staging import stage_warehouse_trips
from tripmill.plans.tables import LOOKUP, RAW, REPORT, RERUN_QUEUE, STAGED
from tripmill.runtime import materialize
from tripmill.schemas import DECLARED_SCHEMA, LOAD_KEY, OPTIONAL_SCHEMA, TRIP_KEY
from tripmill.sources.monthly import list_published_files
from tripmill.streaming import activity, intake, layers
from tripmill.streaming.replay import ReplayFeed, replay
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.writers import create_replace
from tripmill.windows import HISTORY_WINDOW


def stream_ingest_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the January files, restart, ingest the remaining files, and return the raw table."""
    warehouse = Warehouse.scratch(spark)
    files = list_published_files(spark, folder)
    january_files = [file for file in files if file.month == date(2023, 1, 1)]
    feed = ReplayFeed.of_files(
        spark, [january_files, [file for file in files if file not in january_files]]
    )
    replay(intake.file_intake(warehouse, feed.landing.path), feed)
    return (
        warehouse.table(RAW)
        .read()
        .select(
            *DECLARED_SCHEMA.names,
            *OPTIONAL_SCHEMA.names,
            "congestion_fee",
            "source_file"
        )
    )


def stream_stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw rows and corrections out of order and return the staged table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse(LOOKUP)
    raw = ReplayFeed.of_rows(dataset.raw().select(DECLARED_SCHEMA.names))
    corrections = ReplayFeed.of_rows(dataset.corrections())
    stream_df = raw.stream().unionByName(corrections.stream())
    replay(
        layers.live_layers(
            warehouse, stream_df, with_report=False, window=HISTORY_WINDOW
        ),
        raw,
        corrections,
    )
    return warehouse.table(STAGED).read()


def stream_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw rows and return the daily report, retracting trips that later versions supersede."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse(LOOKUP)
    feed = ReplayFeed.of_rows(dataset.raw().select(DECLARED_SCHEMA.names))
    replay(layers.live_layers(warehouse, feed.stream(), window=HISTORY_WINDOW), feed)
    return warehouse.table(REPORT).read()


def stream_record_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of received, malformed, resent and accepted JSON records."""
    warehouse = Warehouse.scratch(spark)
    feed = ReplayFeed.of_rows(Dataset(spark, folder).records())
    replay(intake.record_intake(warehouse, feed.stream()), feed)
    return intake.summarize_hourly_intake(warehouse)


def stream_load_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all rows and return the cumulative data quality check results for each load."""
    input_df = (
        Dataset(spark, folder)
        .raw()
        .select(*LOAD_KEY, *[check.column for check in intake.LOAD_CHECKS])
    )
    warehouse = Warehouse.scratch(spark)
    feed = ReplayFeed.of_rows(input_df)
    replay(intake.load_checks(warehouse, feed.stream()), feed)
    return warehouse.table(intake.LOAD_CHECK_RESULTS).read()


def stream_late_row_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Replay rows in arrival order and count, per pickup date, on-time rows and late rows queued for a rerun."""
    warehouse = Warehouse.scratch(spark)
    feed = ReplayFeed.of_days(Dataset(spark, folder).raw(), "extracted_at")
    replay(layers.late_row_routing(warehouse, feed.stream()), feed)
    return layers.summarize_lateness_by_day(warehouse)


def drain_rerun_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the rerun queue with one interruption and compare queue counts and report totals per affected date."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse(LOOKUP, RAW)
    feed = ReplayFeed.of_days(dataset.raw(), "extracted_at")
    replay(layers.late_row_routing(warehouse, feed.stream()), feed)
    # Lateness depends only on these two columns, so they are sufficient as the join key.
    on_time_df = dataset.raw().join(
        warehouse.table(RERUN_QUEUE).read(),
        ["pickup_datetime", "extracted_at"],
        "left_anti",
    )
    create_replace(
        stage_warehouse_trips(warehouse, on_time_df), warehouse.table(STAGED)
    )
    create_replace(
        daily_report(warehouse.table(STAGED).read()), warehouse.table(REPORT)
    )

    def snapshot_queue_counts(count_column: str) -> DataFrame:
        return materialize(
            repairs.count_queued_rows_by_day(warehouse).toDF(
                "pickup_date", count_column
            )
        )

    drain = partial(repairs.drain_rerun_queue, window=HISTORY_WINDOW)
    summary_df = snapshot_queue_counts("queued_rows")
    totals_before_df = materialize(repairs.get_daily_totals(warehouse, "before"))
    was_interrupted = run_until(warehouse, drain, STAGED, "replaced")
    at_stop_df = (
        snapshot_queue_counts("queued_at_stop")
        if was_interrupted
        else summary_df.toDF("pickup_date", "queued_at_stop")
    )
    drain(warehouse.reopened())
    for metrics_df in (
        at_stop_df,
        snapshot_queue_counts("queued_after"),
        totals_before_df,
        repairs.get_daily_totals(warehouse, "after"),
    ):
        summary_df = summary_df.join(metrics_df, "pickup_date", "left")
    count_columns = [
        "queued_rows",
        "queued_at_stop",
        "queued_after",
        "trips_before",
        "trips_after",
    ]
    return summary_df.fillna(0, count_columns).select(
        "pickup_date", *count_columns, "amount_before", "amount_after"
    )


def stream_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct trip counts and fare totals per pickup zone over sliding one-hour windows."""
    warehouse = Warehouse.scratch(spark)
    feed = ReplayFeed.of_rows(Dataset(spark, folder).raw().select(*TRIP_KEY))
    replay(activity.zone_demand(warehouse, feed.stream(), HISTORY_WINDOW), feed)
    return warehouse.table(activity.ZONE_DEMAND).read()


def stream_zone_busy_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return pickup sessions per zone, merging sessions that late-arriving trips connect."""
    warehouse = Warehouse.scratch(spark)
    feed = ReplayFeed.of_rows(Dataset(spark, folder).raw().select(*TRIP_KEY))
    replay(activity.busy_spells(warehouse, feed.stream(), HISTORY_WINDOW), feed)
    return warehouse.table(activity.BUSY_SESSIONS).read()


def stream_refund_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return charges that were refunded within 45 days, measured by load time."""
    transactions_df = Dataset(spark, folder).raw().select(*TRIP_KEY, "extracted_at")
    warehouse = Warehouse.scratch(spark)
    feed = ReplayFeed.of_rows(transactions_df)
    replay(
        activity.refund_matches(
            warehouse, charges=feed.stream(), refunds=feed.stream()
        ),
        feed,
    )
    return warehouse.table(activity.REFUND_MATCHES).read()
