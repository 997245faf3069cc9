"""Incrementally update the staged table and report from a stream of raw rows, and route late-arriving rows."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    when,
)

from tripmill.functions.keys import key_hash, quoted
from tripmill.functions.times import date_of, collect_distinct_dates
from tripmill.operators.columns import conform_schema, replace_nan_with_null
from tripmill.operators.dedup import deduplicate
from tripmill.operators.joins import enrich_lookup, is_small, prefilter_by_keys
from tripmill.plans.report import build_warehouse_report
from tripmill.plans.staging import (
    get_backfilled_columns,
    dedup_latest,
    filter_valid_trips,
    dedup_order,
    project_staging,
)
from tripmill.plans.tables import LOOKUP, RAW, REPORT, RERUN_QUEUE, STAGED
from tripmill.runtime import (
    SORTED_BYTES_PER_TASK,
    run_concurrently,
    estimate_input_bytes,
    create_small_dataframe,
    snapshot,
)
from tripmill.schemas import (
    BIGINT,
    DATE,
    DECLARED_SCHEMA,
    TIMESTAMP,
    TRIP_KEY,
    TRIP_VALUE_COLUMNS,
    schema_of,
)
from tripmill.streaming.runner import MicroBatch, StreamJob
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.spec import TableSpec
from tripmill.warehouse.writers import (
    is_bulk,
    is_bulk_size,
    bulk_upsert,
    merge_upsert,
    replace_days,
    write_append,
)
from tripmill.windows import OPEN_ENDED_WINDOW, TimeWindow

ON_TIME = TableSpec("ingestion.on_time_trips", "pickup_datetime", DECLARED_SCHEMA)
DELIVERY_MARKS = TableSpec("operations.delivery_marks")

# Load time of each streamed version of a trip. The `copy` column identifies a version by a hash of all its columns.
LOAD_TIMES = TableSpec(
    "ledgers.load_times",
    "pickup_date",
    schema_of(pickup_date=DATE, copy=BIGINT, extracted_at=TIMESTAMP, lane=BIGINT),
)

# Trips are hash-bucketed by key so that many tasks can process one day. Ledgers store the bucket ID in `lane`.
LANES = 1024

# Each bulk merge task sorts its rows three times.
MERGED_BYTES_PER_TASK = SORTED_BYTES_PER_TASK // 3

# Approximate on-disk size of a trip. Not every source reports batch size, so it is estimated from the row count.
TRIP_BYTES = 24

# Skew threshold: all versions of a trip go to one task. A bucket more than this many rows above the mean has a hot key.
MOST_SURPLUS_ROWS = 100_000

OPEN_DAYS = 7


def live_layers(
    warehouse: Warehouse,
    raw: DataFrame,
    with_report: bool = True,
    window: TimeWindow = OPEN_ENDED_WINDOW,
) -> StreamJob:
    """Update the staged table and report so that, after each micro-batch, they match a full recomputation.

    A streamed version replaces a staged trip only if it was loaded later, whether a batch run or the stream staged
    that trip. The staged table has no load times, so they are looked up in the raw table and the stream's ledger.
    Lateness is unbounded. The report is recomputed for the days that changed, so a trip that moves to another
    group is retracted from the old one.

    If the stream creates the two tables, it partitions them by day, so a batch rewrites only the days it touches.
    Tables that a batch run partitioned by month should first be converted with `plans.maintenance.change_grain`.

    A small batch looks up the matching staged rows and skips days with nothing to upsert. A large batch is
    shuffled once, together with the staged trips and earlier load times for its days, and is deduplicated in the
    same shuffle. It is deduplicated beforehand if duplicates of one trip would cause skew.
    """
    table_specs = [
        replace(STAGED, grain="day"),
        replace(REPORT, grain="day"),
        LOAD_TIMES,
    ]

    def process_batch(batch: MicroBatch) -> None:
        staged, report, load_times = map(warehouse.table, table_specs)
        extra_columns = get_backfilled_columns(warehouse, batch.rows)
        valid_trips = filter_valid_trips(batch.rows, window, extra_columns)
        lookup = warehouse.built(LOOKUP).read()
        days, bucket_counts = _collect_days_and_bucket_counts(valid_trips)
        batch_bytes = sum(bucket_counts) * TRIP_BYTES

        def bulk_merge(
            incoming: DataFrame,
            new_bytes: int,
            tiebreakers: Sequence[Column] | None = None,
        ) -> set[date]:
            trips = project_staging(incoming, lookup, *extra_columns, "extracted_at")
            repartition = partial(
                _repartition_with_load_times, warehouse, days, new_bytes
            )
            changed_days = bulk_upsert(
                trips,
                staged,
                days,
                "extracted_at",
                repartition,
                dedup_order(),
                tiebreakers,
            )
            # Incoming rows carry their own load times, even on a retry, so the ledger is updated after the merge.
            write_append(_select_load_times(incoming), load_times)
            return changed_days

        # Join fan-out from duplicate lookup keys must be rejected, but this path would treat it as duplicate trips.
        if (
            is_bulk_size(batch_bytes, staged.read_days(days))
            and _is_balanced(bucket_counts)
            and _has_unique_codes(lookup)
        ):
            changed_days = bulk_merge(
                valid_trips,
                batch_bytes,
                [asc_nulls_last(quoted(name)) for name in extra_columns],
            )
        else:
            with snapshot(
                dedup_latest(valid_trips, extra_columns), warehouse.spark
            ) as deduped:
                if is_bulk(deduped, staged.read_days(days)) or not is_small(
                    deduped.select(*TRIP_KEY)
                ):
                    changed_days = bulk_merge(deduped, estimate_input_bytes(deduped))
                else:
                    write_append(_select_load_times(deduped), load_times)
                    with snapshot(
                        _select_rows_to_upsert(warehouse, deduped, days)
                    ) as upserts:
                        merge_upsert(
                            project_staging(upserts, lookup, *extra_columns), staged
                        )
                        changed_days = collect_distinct_dates(
                            upserts, "pickup_datetime"
                        )
        if with_report:
            # A previous attempt may have updated the staged table but stopped before updating the report.
            days = days if batch.may_be_retry else changed_days
            replace_days(
                build_warehouse_report(warehouse, staged.read_days(days)), report, days
            )

    return StreamJob(warehouse, "live_layers", raw, process_batch, table_specs)


def late_row_routing(
    warehouse: Warehouse, raw: DataFrame, allowed_lateness_days: int = OPEN_DAYS
) -> StreamJob:
    """Route on-time rows to the on-time table and late rows to the rerun queue.

    A delivery is all rows loaded on one date. It advances the watermark for later deliveries to
    `allowed_lateness_days` before its latest pickup date, and pickups before the watermark are late. Rows whose
    pickup time is null or after their load time are ignored, so a wrong clock cannot advance the watermark.
    Deliveries must arrive in order, but may share or span batches.
    """

    def process_batch(batch: MicroBatch) -> None:
        df = batch.rows.withColumn("_delivery", date_of("extracted_at"))
        with_watermark = enrich_lookup(
            df,
            _update_watermarks(warehouse, df, allowed_lateness_days),
            {"_delivery": "delivery"},
        )
        is_late = (date_of("pickup_datetime") < col("first_open_day")).eqNullSafe(True)
        writes = [
            partial(
                batch.append_once,
                with_watermark.filter(condition).select(raw.columns),
                warehouse.table(spec),
            )
            for spec, condition in ((ON_TIME, ~is_late), (RERUN_QUEUE, is_late))
        ]
        run_concurrently(warehouse.spark, writes)

    valid_pickups = raw.filter(col("pickup_datetime") <= col("extracted_at"))
    return StreamJob(
        warehouse,
        "late_row_routing",
        valid_pickups,
        process_batch,
        [ON_TIME, RERUN_QUEUE],
    )


def summarize_lateness_by_day(warehouse: Warehouse) -> DataFrame:
    """Count the on-time and late rows from `late_row_routing` per pickup date and taxi type."""
    on_time = (
        warehouse.table(ON_TIME)
        .read()
        .selectExpr("pickup_datetime", "taxi_type", "NULL AS late_at")
    )
    late = (
        warehouse.table(RERUN_QUEUE)
        .read()
        .selectExpr("pickup_datetime", "taxi_type", "extracted_at AS late_at")
    )
    return (
        on_time.union(late)
        .groupBy(date_of("pickup_datetime").alias("pickup_date"), "taxi_type")
        .agg(
            count_if(isnull("late_at")).alias("on_time_rows"),
            count("late_at").alias("late_rows"),
            F.min("late_at").alias("first_late_at"),
        )
    )


def _with_day_and_bucket(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_day": date_of("pickup_datetime"),
            "_lane": pmod(key_hash(TRIP_KEY), lit(LANES)),
        }
    )


def _collect_days_and_bucket_counts(trips: DataFrame) -> tuple[set[date], list[int]]:
    """Collect the pickup dates of valid `trips` and the row count of each non-empty bucket in a single pass."""
    counts = (
        _with_day_and_bucket(trips)
        .groupingSets([["_day"], ["_lane"]], "_day", "_lane")
        .count()
        .collect()
    )
    return {day for day, _, _ in counts if day}, [
        row_count for day, _, row_count in counts if not day
    ]


def _is_balanced(bucket_counts: Sequence[int]) -> bool:
    return max(bucket_counts) - sum(bucket_counts) / LANES <= MOST_SURPLUS_ROWS


def _has_unique_codes(lookup: DataFrame) -> bool:
    return lookup.groupBy("payment_type_id").count().filter("count > 1").isEmpty()


def _select_load_times(df: DataFrame) -> DataFrame:
    row_hash = key_hash(TRIP_KEY + TRIP_VALUE_COLUMNS)
    return (
        _with_day_and_bucket(df)
        .select("_day", row_hash, "extracted_at", "_lane")
        .toDF(*LOAD_TIMES.schema.names)
    )


def _repartition_with_load_times(
    warehouse: Warehouse, days: set[date], new_bytes: int, trips: DataFrame
) -> DataFrame:
    """Range-partition new and staged `trips` by day and bucket, adding load times to staged rows where known.

    Load times are unioned in as extra rows so they share the same shuffle. A join would shuffle the trips again.
    """
    staged = warehouse.built(STAGED)
    existing_periods = staged.periods()
    days = {day for day in days if staged.periods_on([day]) <= existing_periods}
    ledger = conform_schema(
        warehouse.table(LOAD_TIMES).read_days(days), LOAD_TIMES.schema
    )
    total_bytes = (
        new_bytes
        + estimate_input_bytes(staged.read_days(days))
        + estimate_input_bytes(ledger)
    )
    if not (unbucketed := ledger.filter("lane IS NULL").drop("lane")).isEmpty():
        bucket_lookup = _select_load_times(trips.filter("NOT _is_new")).select(
            "copy", "lane"
        )
        ledger = ledger.filter("lane IS NOT NULL").unionByName(
            unbucketed.join(bucket_lookup, "copy")
        )
    raw_load_times = _select_load_times(
        replace_nan_with_null(warehouse.table(RAW).read_days(days))
    )
    latest_loads = raw_load_times.groupBy("pickup_date", "lane", "copy").agg(
        F.max("extracted_at").alias("extracted_at")
    )
    load_times = ledger.unionByName(latest_loads).withColumnsRenamed(
        {"pickup_date": "_day", "lane": "_lane", "copy": "_copy"}
    )
    num_partitions = max(
        warehouse.spark.sparkContext.defaultParallelism,
        total_bytes // MERGED_BYTES_PER_TASK + 1,
    )
    latest_load_time = F.max("extracted_at").over(
        Window.partitionBy("_copy", "_day", "_lane")
    )
    return (
        _with_day_and_bucket(trips)
        .unionByName(load_times, allowMissingColumns=True)
        .repartitionByRange(num_partitions, "_day", "_lane")
        .withColumn("_copy", coalesce("_copy", key_hash(TRIP_KEY + TRIP_VALUE_COLUMNS)))
        .withColumn(
            "extracted_at",
            when(col("_is_new"), col("extracted_at")).otherwise(latest_load_time),
        )
        .filter("_is_new IS NOT NULL")
        .drop("_copy")
    )


def _select_rows_to_upsert(
    warehouse: Warehouse, incoming: DataFrame, days: set[date]
) -> DataFrame:
    """Return the `incoming` rows, one per trip, that are new or supersede the staged version.

    A staged row with an unknown load time has the lowest precedence.
    """
    keys = incoming.select(*TRIP_KEY)
    existing = prefilter_by_keys(warehouse.table(STAGED).read_days(days), keys).select(
        *TRIP_KEY, *TRIP_VALUE_COLUMNS
    )
    raw_matches = replace_nan_with_null(
        prefilter_by_keys(warehouse.table(RAW).read_days(days), keys)
    )
    load_times = (
        warehouse.table(LOAD_TIMES)
        .read_days(days)
        .unionByName(_select_load_times(raw_matches))
    )
    latest_loads = load_times.groupBy("copy").agg(
        F.max("extracted_at").alias("extracted_at")
    )
    existing_with_times = existing.withColumn(
        "copy", key_hash(TRIP_KEY + TRIP_VALUE_COLUMNS)
    ).join(latest_loads, "copy", "left")
    candidates = incoming.unionByName(existing_with_times, allowMissingColumns=True)
    return (
        deduplicate(candidates, TRIP_KEY, [*dedup_order(), isnull("copy")])
        .filter(isnull("copy"))
        .drop("copy")
    )


def _update_watermarks(
    warehouse: Warehouse, df: DataFrame, allowed_lateness_days: int
) -> DataFrame:
    """Record the latest pickup date of each delivery in `df`, and return the watermark (`first_open_day`) per delivery.

    Only the maximum recorded date per delivery is used, so replaying a batch is idempotent. There is at most
    one delivery per calendar day, so they are safe to collect to the driver.
    """
    watermark_table = warehouse.table(DELIVERY_MARKS)
    latest_pickup = F.max(date_of("pickup_datetime")).alias("latest_pickup")
    write_append(
        df.groupBy(col("_delivery").alias("delivery")).agg(latest_pickup),
        watermark_table,
    )
    deliveries: list[tuple[date, date]] = sorted(
        watermark_table.read().groupBy("delivery").agg(F.max("latest_pickup")).collect()
    )
    running_max = accumulate((pickup for _, pickup in deliveries), max)
    watermarks = [
        (delivery, pickup - timedelta(days=allowed_lateness_days))
        for (delivery, _), pickup in zip(deliveries[1:], running_max)
    ]
    return create_small_dataframe(
        warehouse.spark, watermarks, schema_of(delivery=DATE, first_open_day=DATE)
    )
