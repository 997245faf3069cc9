"""Repair jobs that rebuild individual days of the staged table and the report, leaving other days unchanged.

Each job first finds the affected days with one aggregation. The result is bounded by the number of calendar days,
regardless of trip volume.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, struct
from pyspark.sql.types import ArrayType

from tripmill.functions.times import (
    date_of,
    collect_distinct_dates,
    is_on_days,
    timestamp_ntz_literal,
)
from tripmill.operators.checks import count_violations
from tripmill.operators.joins import (
    broadcast_if_small,
    enrich_lookup,
    join_null_safe,
    prefilter_by_keys,
)
from tripmill.plans.checking import evaluate_checks, record_checks
from tripmill.plans.report import DIMENSIONS, build_warehouse_report
from tripmill.plans.staging import (
    get_backfilled_columns,
    filter_valid_trips,
    is_valid,
    stage_warehouse_trips,
)
from tripmill.plans.tables import (
    CORE_TABLES,
    LOAD_LOG,
    RAW,
    REPORT,
    RERUN_QUEUE,
    STAGED,
)
from tripmill.runtime import create_small_dataframe, materialize, snapshot
from tripmill.schemas import (
    BIGINT,
    DATE,
    LOAD_KEY,
    REPORT_KEY,
    STRING,
    TIMESTAMP,
    TRIP_KEY,
    TRIP_VALUE_COLUMNS,
    schema_of,
)
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.spec import TableSpec
from tripmill.warehouse.writers import delete_where, replace_days, write_append
from tripmill.windows import OPEN_ENDED_WINDOW, TimeWindow

LOAD_WATERMARKS = TableSpec(
    "operations.load_marks",
    schema=schema_of(loaded_through=TIMESTAMP, searched=ArrayType(STRING)),
)
GATED_DAYS = TableSpec("operations.gated_days", schema=schema_of(pickup_date=DATE))
ROLLED_BACK = TableSpec("quarantine.rolled_back_trips", "extracted_at")

UNBOUNDED_WINDOW = TimeWindow(datetime.min, datetime.max)


def set_load_watermark(
    warehouse: Warehouse,
    loaded_through: datetime,
    scanned_fingerprints: Collection[str] = (),
) -> None:
    """Record that the staged table and the report reflect all loads up to and including `loaded_through`.

    `scanned_fingerprints` identifies the raw partitions that are known to contain no later load.
    """
    watermark_df = create_small_dataframe(
        warehouse.spark,
        [(loaded_through, list(scanned_fingerprints))],
        LOAD_WATERMARKS.schema,
    )
    write_append(watermark_df, warehouse.table(LOAD_WATERMARKS))


def refresh_stale_days(
    warehouse: Warehouse, window: TimeWindow = OPEN_ENDED_WINDOW
) -> DataFrame:
    """Rebuild the days that have valid rows loaded after the stored watermark, then advance the watermark.

    `window` spans the days that the warehouse covers. Rows outside it are treated as having bad timestamps, and the
    watermark can advance past them. Raw partitions whose files are unchanged since the last refresh are not rescanned.
    Returns one row per stale day, with its `new_rows` and the report totals before and after.
    """
    warehouse.recover(CORE_TABLES)
    raw_table = warehouse.built(RAW)
    fingerprints = raw_table.fingerprints()
    new_rows_df = raw_table.read()
    if (
        watermark := warehouse.table(LOAD_WATERMARKS)
        .read()
        .orderBy(desc("loaded_through"))
        .first()
    ):
        if scanned := set(watermark.searched):
            new_rows_df = raw_table.read(
                [
                    period
                    for period, fingerprint in fingerprints.items()
                    if fingerprint not in scanned
                ]
            )
        new_rows_df = new_rows_df.filter(
            col("extracted_at") > timestamp_ntz_literal(watermark.loaded_through)
        )

    stale_days = _collect_valid_days(new_rows_df, window.whole_days())
    row_counts_by_day = {row.day: row.rows for row in stale_days}
    changes_df = _publish_and_compare(
        warehouse,
        _restage_days(warehouse, row_counts_by_day, window),
        row_counts_by_day,
        "new_rows",
    )
    if stale_days:
        set_load_watermark(
            warehouse, max(row.latest_load for row in stale_days), fingerprints.values()
        )
    return changes_df


def roll_back_load(
    warehouse: Warehouse, taxi_type: str, extracted_at: datetime
) -> DataFrame:
    """Roll back a bad load: restore the trip versions it superseded and remove trips found only in that load.

    Only staged trips that match the load's versions change, so no pending or withheld data is published.
    On days validated by `publish_checked_days`, versions that fail the checks are not restored.
    Checks are run and recorded for the affected days.

    The load's rows are moved from the raw table to quarantine last, so an interrupted job is safe to rerun.
    Returns one row per published day of the load, with its `removed_rows` and the report totals before and after.
    """
    warehouse.recover(CORE_TABLES)
    raw_table = warehouse.built(RAW)
    is_in_load = (col("taxi_type") == taxi_type) & (
        col("extracted_at") == timestamp_ntz_literal(extracted_at)
    )
    periods = raw_table.periods_of(raw_table.read().filter(is_in_load))
    load_df = raw_table.read(periods).filter(is_in_load)
    if (
        "first_extracted_at" in load_df.columns
        and not load_df.filter("first_extracted_at < extracted_at").isEmpty()
    ):
        raise ValueError(
            "This load cannot be rolled back: compaction has folded earlier loads into its rows"
        )

    load_counts = {
        row.day: row.rows for row in _collect_valid_days(load_df, UNBOUNDED_WINDOW)
    }
    published_day_sets = (
        collect_distinct_dates(
            warehouse.table(spec).read_days(load_counts), spec.time_column
        )
        for spec in (STAGED, REPORT)
    )
    affected_days = {day: load_counts[day] for day in set.union(*published_day_sets)}
    trips_df = _revert_load_rows(
        warehouse,
        warehouse.table(STAGED).read_days(affected_days),
        load_df,
        raw_table.read_days(affected_days).filter(~is_in_load),
    )
    with snapshot(trips_df) as restored_df:
        changes_df = _publish_and_compare(
            warehouse, restored_df, affected_days, "removed_rows"
        )
    if affected_days:
        check_window = TimeWindow.of(
            min(affected_days), max(affected_days) + timedelta(days=1)
        )
        results = [
            result
            for spec in (STAGED, REPORT)
            for result in evaluate_checks(warehouse, spec, within=check_window)
        ]
        record_checks(warehouse, results, window=check_window)
    if periods:
        delete_where(warehouse.table(ROLLED_BACK), is_in_load)
        write_append(load_df, warehouse.table(ROLLED_BACK))
        delete_where(raw_table, is_in_load, periods)
    return changes_df


def publish_checked_days(
    warehouse: Warehouse, window: TimeWindow = OPEN_ENDED_WINDOW
) -> DataFrame:
    """Stage the days of `window` in a snapshot and publish only those that pass the declared staging checks.

    Unlike a regular run, which checks a table after writing it, this uses write-audit-publish: a failing day keeps
    its existing rows and does not block other days. Returns one row per day, with its trip count, its number of
    failed checks and whether it was `published`.
    """
    warehouse.recover(CORE_TABLES)
    window = window.whole_days()
    with snapshot(
        stage_warehouse_trips(
            warehouse, warehouse.built(RAW).read_window(window), window
        )
    ) as candidates_df:
        dated_df = candidates_df.withColumn("pickup_date", date_of("pickup_datetime"))
        audit_df = materialize(
            count_violations(dated_df, STAGED.checks, by=["pickup_date"])
            .groupBy("pickup_date", col("row_count").alias("trip_count"))
            .agg(
                expr("count_if(observed > 0) AS failed_checks"),
                F.sum("observed").alias("violations"),
            )
            .withColumn("published", col("failed_checks") == 0)
        )
        write_append(audit_df.select("pickup_date"), warehouse.table(GATED_DAYS))
        passing_days = [
            row.pickup_date for row in audit_df.filter("published").collect()
        ]
        _publish_days(
            warehouse,
            candidates_df.filter(is_on_days("pickup_datetime", passing_days)),
            passing_days,
        )
    return audit_df


def drain_rerun_queue(
    warehouse: Warehouse, window: TimeWindow = OPEN_ENDED_WINDOW
) -> DataFrame:
    """Rebuild each day with queued late-arriving rows from all its raw rows, then dequeue the late rows.

    Dequeuing happens last, so an interrupted job is safe to rerun. Days outside `window` are dequeued but not staged.
    Returns one row per queued day, with its `queued_rows` and the report totals before and after.
    """
    warehouse.recover([*CORE_TABLES, RERUN_QUEUE])
    queue_table = warehouse.table(RERUN_QUEUE)
    queued_counts = dict(count_queued_rows_by_day(warehouse).collect())
    days = [
        day for day in queued_counts if window.whole_days().covers(TimeWindow.day(day))
    ]
    changes_df = _publish_and_compare(
        warehouse,
        _restage_days(warehouse, days, window),
        queued_counts,
        "queued_rows",
        days,
    )
    delete_where(queue_table, is_on_days(RERUN_QUEUE.time_column, queued_counts))
    return changes_df


def count_queued_rows_by_day(warehouse: Warehouse) -> DataFrame:
    """Return the `count` of rows in the rerun queue for each `pickup_date`."""
    return (
        warehouse.table(RERUN_QUEUE)
        .read()
        .groupBy(date_of("pickup_datetime").alias("pickup_date"))
        .count()
    )


def find_superseded_loads(warehouse: Warehouse) -> DataFrame:
    """Return loads superseded by a later non-empty load of the same source file, ignoring those with no file name."""
    nonempty_loads_df = warehouse.built(RAW).read().select(*LOAD_KEY).distinct()
    file_loads_df = (
        warehouse.table(LOAD_LOG)
        .read()
        .dropna(subset="source_file")
        .join(nonempty_loads_df, list(LOAD_KEY), "left_semi")
    )
    latest_load_time = F.max("extracted_at").over(Window.partitionBy("source_file"))
    return (
        file_loads_df.withColumn("latest", latest_load_time)
        .filter("extracted_at < latest")
        .select(*LOAD_KEY)
        .distinct()
    )


def retire_withdrawn_trips(
    warehouse: Warehouse, window: TimeWindow = OPEN_ENDED_WINDOW
) -> DataFrame:
    """Rebuild the days of `window` that have trips from superseded loads, excluding those loads.

    A trip is removed if it is missing from the latest version of its source file and no other load contains it.
    Raw rows are retained and a later run restages all of them, so schedule this job after each run. Returns every
    report row that existed before or after, with its `retired_trips` and its current totals.
    """
    warehouse.recover([*CORE_TABLES, LOAD_LOG])
    raw_table = warehouse.built(RAW)
    report_table = warehouse.table(REPORT)
    window = window.whole_days()
    superseded_df = materialize(
        find_superseded_loads(warehouse).withColumn("_outdated", lit(True))
    )

    def flag_superseded(df: DataFrame) -> DataFrame:
        return enrich_lookup(
            df, superseded_df, dict(zip(LOAD_KEY, LOAD_KEY)), {"_outdated": False}
        )

    days = collect_distinct_dates(
        flag_superseded(raw_table.read_window(window)).filter(
            col("_outdated") & is_valid(window)
        ),
        "pickup_datetime",
    )
    with snapshot(
        stage_warehouse_trips(
            warehouse,
            flag_superseded(raw_table.read_days(days)).filter("NOT _outdated"),
            window,
        )
    ) as trips_df:
        retired_df = join_null_safe(
            warehouse.table(STAGED).read_days(days),
            trips_df.select(*TRIP_KEY),
            TRIP_KEY,
            "left_anti",
        )
        counts_df = retired_df.selectExpr(*DIMENSIONS, "1 AS retired").union(
            report_table.read().select(*REPORT_KEY, lit(0))
        )
        before_df = materialize(
            counts_df.groupBy(*REPORT_KEY).agg(F.sum("retired").alias("retired_trips"))
        )
        _publish_days(warehouse, trips_df, days)
    after_df = report_table.read().select(*REPORT_KEY, "trip_count", "total_amount")
    return join_null_safe(before_df, after_df, REPORT_KEY, "full").fillna(
        0, ["retired_trips", "trip_count"]
    )


def get_daily_totals(
    warehouse: Warehouse, suffix: str, days: Collection[date] | None = None
) -> DataFrame:
    """Return the report's daily totals as `trips_<suffix>` and `amount_<suffix>`, optionally limited to `days`."""
    report_table = warehouse.table(REPORT)
    totals = F.sum("trip_count").alias(f"trips_{suffix}"), F.sum("total_amount").alias(
        f"amount_{suffix}"
    )
    return (
        (report_table.read() if days is None else report_table.read_days(days))
        .groupBy("pickup_date")
        .agg(*totals)
    )


def _collect_valid_days(raw_df: DataFrame, window: TimeWindow) -> list[Row]:
    """Collect the valid row count (`rows`) and latest load time (`latest_load`) for each pickup `day`."""
    return (
        raw_df.filter(is_valid(window))
        .groupBy(date_of("pickup_datetime").alias("day"))
        .agg(count("*").alias("rows"), F.max("extracted_at").alias("latest_load"))
        .collect()
    )


def _restage_days(
    warehouse: Warehouse, days: Collection[date], window: TimeWindow
) -> DataFrame:
    return stage_warehouse_trips(
        warehouse, warehouse.built(RAW).read_days(days), window.whole_days()
    )


def _revert_load_rows(
    warehouse: Warehouse,
    staged_df: DataFrame,
    load_df: DataFrame,
    other_loads_df: DataFrame,
) -> DataFrame:
    """Replace each staged row from `load_df` with its top-ranked version in `other_loads_df`, or drop it if none qualifies.

    A replacement must be no newer than the reverted row or have identical values. On gated days it must also pass
    the staging checks.
    """
    version_key = (*TRIP_KEY, *TRIP_VALUE_COLUMNS)
    published_df = join_null_safe(
        filter_valid_trips(load_df, UNBOUNDED_WINDOW),
        staged_df.select(*version_key),
        version_key,
        "left_semi",
    )
    reverted_df = published_df.select(
        *TRIP_KEY,
        struct(*TRIP_VALUE_COLUMNS).alias("_values"),
        col("extracted_at").alias("_at"),
    )
    reverted_df = materialize(reverted_df.distinct())
    keys_df = reverted_df.select(*TRIP_KEY)

    candidates_df = prefilter_by_keys(
        filter_valid_trips(
            other_loads_df,
            UNBOUNDED_WINDOW,
            get_backfilled_columns(warehouse, other_loads_df),
        ),
        keys_df,
    )
    is_restorable = (col("extracted_at") <= col("_at")) | struct(
        *TRIP_VALUE_COLUMNS
    ).eqNullSafe(col("_values"))
    candidates_df = join_null_safe(
        candidates_df, broadcast_if_small(reverted_df), TRIP_KEY
    ).filter(is_restorable)
    is_gated = is_on_days(
        "pickup_datetime",
        collect_distinct_dates(warehouse.table(GATED_DAYS).read(), "pickup_date"),
    )
    fails_checks = expr(
        " OR ".join(check.broken for check in STAGED.checks)
    ).eqNullSafe(True)
    restored_df = stage_warehouse_trips(
        warehouse, candidates_df, UNBOUNDED_WINDOW
    ).filter(~(is_gated & fails_checks))
    unchanged_df = join_null_safe(
        staged_df, broadcast_if_small(keys_df), TRIP_KEY, "left_anti"
    )
    return unchanged_df.unionByName(restored_df, allowMissingColumns=True)


def _publish_and_compare(
    warehouse: Warehouse,
    trips_df: DataFrame,
    row_counts_by_day: dict[date, int],
    count_column: str,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Publish `trips_df` for `days` and return the report totals before and after for each day in `row_counts_by_day`.

    `days` defaults to all days in `row_counts_by_day`.
    """
    counts_df = create_small_dataframe(
        warehouse.spark,
        row_counts_by_day.items(),
        schema_of(pickup_date=DATE, **{count_column: BIGINT}),
    )
    before_df = materialize(get_daily_totals(warehouse, "before", row_counts_by_day))
    _publish_days(
        warehouse, trips_df, list(row_counts_by_day) if days is None else days
    )
    return (
        counts_df.join(before_df, "pickup_date", "left")
        .join(
            get_daily_totals(warehouse, "after", row_counts_by_day),
            "pickup_date",
            "left",
        )
        .fillna(0, ["trips_before", "trips_after"])
        .select(
            "pickup_date",
            count_column,
            "trips_before",
            "trips_after",
            "amount_before",
            "amount_after",
        )
    )


def _publish_days(
    warehouse: Warehouse, trips_df: DataFrame, days: Collection[date]
) -> None:
    if days:
        staged_table = warehouse.table(STAGED)
        replace_days(trips_df, staged_table, days)
        replace_days(
            build_warehouse_report(warehouse, staged_table.read_days(days)),
            warehouse.table(REPORT),
            days,
        )
