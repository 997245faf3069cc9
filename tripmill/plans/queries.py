"""Warehouse jobs exposed as named queries over a dataset folder.

Each query populates a scratch warehouse with the tables it needs, runs its job and returns the stored result.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, struct

from tripmill.dataset import Dataset
from tripmill.folders import create_scratch_folder
from tripmill.functions.numbers import nan_to_null
from tripmill.functions.times import date_of, month_of, timestamp_ntz_literal
from tripmill.operators import checks
from tripmill.operators.columns import replace_nan_with_null
from tripmill.plans import maintenance, repairs, staging
from tripmill.plans.backfill import backfill_column
from tripmill.plans.catch_up import catch_up, rebuild_with_blocking_checks
from tripmill.plans.checking import CHECK_LOG, CHECK_RESULT_SCHEMA, write_checked
from tripmill.plans.drills import run_until
from tripmill.plans.ingestion import ingest_records, ingest_trips, ingested_records
from tripmill.plans.promotion import promote
from tripmill.plans.run import RunRequest, Sources, run
from tripmill.plans.tables import CORE_TABLES, LOAD_LOG, LOOKUP, RAW, REPORT, STAGED
from tripmill.plans.user_tables import SqlTable, run_sql_table
from tripmill.runtime import run_concurrently, create_small_dataframe, materialize
from tripmill.schemas import BIGINT, DATE, DOUBLE, LOAD_KEY, STRING, schema_of
from tripmill.sources.lookups import apply_edits
from tripmill.sources.monthly import TAXI_TYPES, scan_monthly
from tripmill.warehouse import writers
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.dictionary import describe_tables
from tripmill.warehouse.spec import TableSpec
from tripmill.windows import HISTORY_WINDOW, TimeWindow

RUN_TIME = datetime(2023, 5, 1)
NEW_YEAR = datetime(2023, 1, 1)

# Overlaps every month that has files pending ingestion.
PENDING_FILES_WINDOW = TimeWindow.of("2023-01-15", "2023-03-01")

HOURLY_REVENUE_SQL = """
    SELECT taxi_type, payment_type_name, bigint(hour(pickup_datetime)) AS pickup_hour,
           count(*) AS trip_count, sum(total_amount) AS total_amount, avg(tip_amount) AS avg_tip_amount
    FROM staging.trips
    WHERE pickup_datetime >= :start AND pickup_datetime < :end AND array_contains(:taxi_types, taxi_type)
    GROUP BY ALL
"""

ZONE_REVENUE = SqlTable(
    TableSpec(
        "reports.zone_revenue",
        "pickup_date",
        schema_of(
            pickup_date=DATE,
            taxi_type=STRING,
            pickup_location_id=BIGINT,
            trip_count=BIGINT,
            total_amount=DOUBLE,
        ),
        primary_key=("pickup_date", "taxi_type", "pickup_location_id"),
    ),
    """
    SELECT date(pickup_datetime) AS pickup_date, taxi_type, pickup_location_id,
           count(*) AS trip_count, sum(total_amount) AS total_amount
    FROM staging.trips
    WHERE pickup_datetime >= :start AND pickup_datetime < :end AND array_contains(:taxi_types, taxi_type)
    GROUP BY ALL
    """,
    strategy="merge",
    variables={"taxi_types": TAXI_TYPES},
    window_only=True,
)

CHECKED_ZONES = TableSpec(
    "ingestion.zones",
    checks=(checks.check_not_null("district"), checks.check_unique("zone_name")),
)
UNKNOWN_ZONES_SQL = """
    SELECT count(pickup_location_id)
    FROM ingestion.corrections LEFT ANTI JOIN ingestion.zones ON pickup_location_id = zones.location_id
"""
CHECKED_CORRECTIONS = TableSpec(
    "ingestion.corrections",
    "pickup_datetime",
    checks=(
        checks.check_not_null("dropoff_datetime"),
        checks.check_non_negative("fare_amount"),
        checks.check_positive("trip_distance"),
        checks.check_accepted_values("taxi_type", TAXI_TYPES),
        checks.SqlCheck("known_zone", UNKNOWN_ZONES_SQL, column="pickup_location_id"),
    ),
)


def ingest_monthly_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Append the January to March 2023 files, which have schema drift, to a new raw table and return it."""
    warehouse = Warehouse.scratch(spark)
    ingest_trips(warehouse, folder, PENDING_FILES_WINDOW, RUN_TIME)
    return warehouse.table(RAW).read()


def load_trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the JSON records and return each one as a typed raw row or flagged as malformed."""
    warehouse = Warehouse.scratch(spark)
    ingest_records(warehouse, Dataset(spark, folder).records())
    return ingested_records(warehouse)


def stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Run initial staging and its checks over the full history and return the staged table."""
    warehouse = Dataset(spark, folder).warehouse(LOOKUP, RAW)
    run(warehouse, RunRequest(start_from="staging", downstream=False))
    return warehouse.table(STAGED).read()


def daily_trips_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily report from the staged table, run its checks and return the stored report."""
    warehouse = Dataset(spark, folder).warehouse(STAGED)
    run(warehouse, RunRequest(start_from="report"))
    return warehouse.table(REPORT).read()


def run_incremental_window(spark: SparkSession, folder: str) -> DataFrame:
    """Run January 2023 end to end on a populated warehouse and return the report."""
    return _run_and_read_table(
        Dataset(spark, folder),
        RunRequest(TimeWindow.month(NEW_YEAR), run_time=RUN_TIME),
        REPORT,
    )


def run_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild a populated warehouse from only the source files still available and return the report."""
    return _run_and_read_table(
        Dataset(spark, folder), RunRequest(run_time=RUN_TIME, full_refresh=True), REPORT
    )


def run_single_taxi_type(spark: SparkSession, folder: str) -> DataFrame:
    """Run 1 to 30 January 2023, ingesting only the yellow taxi file, and return the staged table."""
    window = TimeWindow.of("2023-01-01", "2023-01-31")
    request = RunRequest(
        window, taxi_types=["yellow"], run_time=RUN_TIME, start_from="ingestion"
    )
    return _run_and_read_table(Dataset(spark, folder), request, STAGED)


def run_downstream_from_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess October to add late-arriving data to a report last built in 2022, and return the report."""
    dataset = Dataset(spark, folder)
    processed_df = dataset.raw().filter(
        col("extracted_at") < timestamp_ntz_literal(NEW_YEAR)
    )
    warehouse = dataset.warehouse(*CORE_TABLES, staged_from=processed_df)
    run(warehouse, RunRequest(TimeWindow.month("2022-10-01"), start_from="staging"))
    return warehouse.table(REPORT).read()


def run_downstream_from_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Load the edited payment lookup, rebuild December and January with it and return the report."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse(*CORE_TABLES)
    sources = Sources(
        payment_lookup=apply_edits(dataset.lookup(), dataset.lookup_edits())
    )
    run(
        warehouse,
        RunRequest(TimeWindow.of("2022-12-01", "2023-02-01"), start_from="lookup"),
        sources,
    )
    return warehouse.table(REPORT).read()


def run_monthly_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill January to March 2023 in a new warehouse, one month per daily run, and return the run log."""
    return catch_up(
        Warehouse.scratch(spark),
        Sources(folder, Dataset(spark, folder).lookup()),
        first_month="2023-01-01",
        last_month="2023-03-01",
        run_time_of=lambda month: RUN_TIME + timedelta(days=month.month - 1),
    )


def restart_interrupted_run(spark: SparkSession, folder: str) -> DataFrame:
    """Test crash recovery by interrupting and restarting a run twice, and return the staged table.

    Failures are injected after the raw append and at the worst point of overwriting the staged window: after
    the old partitions are removed and before the new ones are in place.
    """
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse(*CORE_TABLES)
    request = RunRequest(TimeWindow.of("2023-01-15", "2023-04-01"), run_time=RUN_TIME)
    job = partial(run, request=request, sources=Sources(folder, dataset.lookup()))
    if not (
        run_until(warehouse, job, RAW, "appended")
        and run_until(warehouse, job, STAGED, "cleared")
    ):
        raise RuntimeError(
            "The run never came to a point at which the drill was to stop it"
        )
    job(warehouse.reopened())
    return warehouse.table(STAGED).read()


def run_declared_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the declared checks on the lookup, staged and report tables and return the results."""
    warehouse = Dataset(spark, folder).warehouse(LOOKUP, STAGED, REPORT)
    return create_small_dataframe(
        spark, run(warehouse, RunRequest(checks_only=True)).checks, CHECK_RESULT_SCHEMA
    )


def run_with_blocking_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome for each month from August 2022 to January 2023 when failed checks block the report."""
    return rebuild_with_blocking_checks(
        Dataset(spark, folder).warehouse(LOOKUP, RAW), "2022-08-01", "2023-01-01"
    )


def adhoc_window_query(spark: SparkSession, folder: str) -> DataFrame:
    """Query trip counts, revenue and tips by hour of day, using SQL parameterized by window and taxi types."""
    window = TimeWindow.of("2022-10-01 06:00", "2023-01-15 18:00")
    variables = {"taxi_types": ["yellow", "green", "o'range"]}
    return (
        Dataset(spark, folder)
        .warehouse(STAGED)
        .sql(HOURLY_REVENUE_SQL, variables, window)
    )


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of each table in a populated warehouse."""
    return Dataset(spark, folder).warehouse(*CORE_TABLES).row_counts()


def append_with_new_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Append batches with new or missing columns and return each load's non-null counts for the optional columns."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse(RAW)
    ingest_trips(warehouse, folder, TimeWindow.of("2023-03-01", "2023-03-31"), RUN_TIME)
    raw_table = warehouse.table(RAW)
    for _ in range(2):
        writers.write_append(dataset.corrections(), raw_table)
    congestion_fee = nan_to_null(col("congestion_fee"))
    return (
        raw_table.read()
        .groupBy(*LOAD_KEY)
        .agg(
            count("*").alias("row_count"),
            count("rate_code_id").alias("with_rate_code"),
            count(nan_to_null(col("airport_fee"))).alias("with_airport_fee"),
            count("trip_type").alias("with_trip_type"),
            count(congestion_fee).alias("with_congestion_fee"),
            F.sum(congestion_fee).alias("congestion_total"),
        )
    )


def create_replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the daily report table with a monthly summary by pickup zone and return it."""
    warehouse = Dataset(spark, folder).warehouse(STAGED, REPORT)
    summary_df = (
        warehouse.table(STAGED)
        .read()
        .groupBy(
            month_of("pickup_datetime").alias("pickup_month"), "pickup_location_id"
        )
        .agg(
            count("*").alias("trip_count"), F.sum("total_amount").alias("total_amount")
        )
    )
    table = warehouse.table(TableSpec(REPORT.name, "pickup_month"))
    writers.create_replace(summary_df, table)
    return table.read()


def truncate_insert_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate the staged table, reload it from the pending files with the input columns reversed, and return it."""
    dataset = Dataset(spark, folder)
    staged_table = dataset.warehouse(STAGED).table(STAGED)
    batch_df = staging.stage_trips(
        scan_monthly(spark, folder, PENDING_FILES_WINDOW, RUN_TIME), dataset.lookup()
    )
    writers.truncate_insert(batch_df.select(batch_df.columns[::-1]), staged_table)
    return staged_table.read()


def delete_insert_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the corrections by delete+insert on `pickup_date` and return the staged trips with that column."""
    dataset = Dataset(spark, folder)
    table = Warehouse.scratch(spark).table(
        TableSpec("staging.dated_trips", "pickup_date")
    )
    pickup_date = date_of("pickup_datetime").alias("pickup_date")
    writers.create_replace(dataset.staged().select("*", pickup_date), table)
    writers.delete_insert(
        _staged_corrections(dataset).select("*", pickup_date), table, ["pickup_date"]
    )
    return table.read()


def merge_trip_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert corrected and missing trips by trip key and return the staged table."""
    dataset = Dataset(spark, folder)
    staged_table = dataset.warehouse(STAGED).table(STAGED)
    writers.merge_upsert(_staged_corrections(dataset), staged_table)
    return staged_table.read()


def replace_part_day_window(spark: SparkSession, folder: str) -> DataFrame:
    """Load the corrections, rerun a window that starts and ends partway through a day, and return the report."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse(*CORE_TABLES)
    writers.write_append(dataset.corrections(), warehouse.table(RAW))
    run(
        warehouse,
        RunRequest(
            TimeWindow.of("2022-11-15 10:30", "2022-12-02 18:00"), start_from="staging"
        ),
    )
    return warehouse.table(REPORT).read()


def purge_time_window(spark: SparkSession, folder: str) -> DataFrame:
    """Delete staged trips from noon on 20 August to 1 October 2022 and summarize the remaining days."""
    staged_table = Dataset(spark, folder).warehouse(STAGED).table(STAGED)
    maintenance.purge_window(
        staged_table, TimeWindow.of("2022-08-20 12:00", "2022-10-01")
    )
    return (
        staged_table.read()
        .groupBy(date_of("pickup_datetime").alias("pickup_date"), "taxi_type")
        .agg(
            count("*").alias("trip_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )


def live_report_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report view's rows before and after the corrections are merged into the staged table."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse(STAGED)
    view = maintenance.define_live_report(warehouse)
    before_df = materialize(view.read().select(lit("before").alias("phase"), "*"))
    writers.merge_upsert(_staged_corrections(dataset), warehouse.table(STAGED))
    return before_df.unionByName(view.read().withColumn("phase", lit("after")))


def quarantine_rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the raw rows that staging rejects and return them with their rejection reasons."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    maintenance.stage_with_quarantine(warehouse, dataset.raw(), dataset.lookup())
    return warehouse.table(maintenance.REJECTED).read()


def refresh_stale_days(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the days affected by loads after 10 February 2023 and return their report metrics before and after."""
    dataset = Dataset(spark, folder)
    watermark = datetime(2023, 2, 10)
    processed_df = dataset.raw_and_corrections().filter(
        col("extracted_at") <= timestamp_ntz_literal(watermark)
    )
    warehouse = dataset.warehouse(
        *CORE_TABLES, with_corrections=True, staged_from=processed_df
    )
    repairs.set_load_watermark(warehouse, watermark)
    return repairs.refresh_stale_days(warehouse, HISTORY_WINDOW)


def roll_back_latest_load(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back the latest load and return the affected days with their report metrics before and after."""
    warehouse = Dataset(spark, folder).warehouse(*CORE_TABLES)
    latest_load = (
        warehouse.table(RAW)
        .read()
        .agg(F.max(struct("extracted_at", "taxi_type")))
        .first()[0]
    )
    # An empty raw table has no loads, and rolling back a nonexistent load affects no days.
    extracted_at, taxi_type = latest_load or (RUN_TIME, TAXI_TYPES[0])
    return repairs.roll_back_load(warehouse, taxi_type, extracted_at)


def publish_checked_days(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each day before publishing and return which days are published to the staged table and report."""
    return repairs.publish_checked_days(
        Dataset(spark, folder).warehouse(LOOKUP, RAW), HISTORY_WINDOW
    )


def compact_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate rows that differ only in load time and return the raw table."""
    warehouse = Dataset(spark, folder).warehouse(RAW)
    maintenance.compact_raw(warehouse)
    return warehouse.table(RAW).read()


def export_staged_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Export the staged trips as CSV and return a manifest computed by reading the export back."""
    return maintenance.export_staged(
        Dataset(spark, folder).staged(), create_scratch_folder(spark, "export").path
    )


def run_user_sql_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return a user-defined table of daily zone revenue after an initial run, corrections and a yellow-only run."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse(STAGED)
    run_sql_table(warehouse, ZONE_REVENUE, TimeWindow.of("2022-08-01", "2022-12-01"))
    writers.merge_upsert(_staged_corrections(dataset), warehouse.table(STAGED))
    run_sql_table(
        warehouse,
        ZONE_REVENUE,
        TimeWindow.of("2022-11-01", "2023-02-01"),
        {"taxi_types": ["yellow"]},
    )
    return warehouse.table(ZONE_REVENUE.spec).read()


def record_user_table_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the check log after three writes to two user-defined tables on consecutive days."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    corrections_df = replace_nan_with_null(dataset.corrections())
    is_early = col("extracted_at") < timestamp_ntz_literal(datetime(2023, 3, 1))
    writes = (
        (CHECKED_ZONES, writers.create_replace, dataset.zones()),
        (CHECKED_CORRECTIONS, writers.write_append, corrections_df.filter(is_early)),
        (CHECKED_CORRECTIONS, writers.write_append, corrections_df.filter(~is_early)),
    )
    for day_offset, write_args in enumerate(writes, 1):
        write_checked(
            warehouse, *write_args, run_time=RUN_TIME + timedelta(days=day_offset)
        )
    write_number = datediff(date_of("run_time"), lit(RUN_TIME.date())).cast("bigint")
    return (
        warehouse.table(CHECK_LOG)
        .read()
        .select(write_number.alias("write_number"), *CHECK_RESULT_SCHEMA.names)
    )


def describe_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data dictionary of a populated warehouse, reopened under a catalog name with no registered tables."""
    warehouse = Dataset(spark, folder).warehouse(*CORE_TABLES)
    return describe_tables(
        Warehouse(spark, warehouse.root.path, f"{warehouse.environment}_anew")
    )


def retire_withdrawn_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Remove trips absent from each file's latest version and return the report with the removed count per row."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse(LOOKUP, RAW, with_corrections=True)
    writers.write_append(dataset.loads(), warehouse.table(LOAD_LOG))
    ingest_trips(warehouse, folder, PENDING_FILES_WINDOW, RUN_TIME)
    run(warehouse, RunRequest(start_from="staging"))
    return repairs.retire_withdrawn_trips(warehouse, HISTORY_WINDOW)


def promote_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Promote development to production and return each day's diff with the resulting production totals."""
    dataset = Dataset(spark, folder)
    build_tasks = (
        partial(
            dataset.warehouse,
            STAGED,
            REPORT,
            staged_from=raw_df,
            window=TimeWindow.of(start, end),
        )
        for raw_df, start, end in (
            (dataset.raw_and_corrections(), "2022-09-03", HISTORY_WINDOW.end),
            (dataset.raw(), HISTORY_WINDOW.start, "2023-01-25"),
        )
    )
    development, production = run_concurrently(spark, build_tasks)
    diff_df = promote(
        development, production, TimeWindow.of("2022-09-01", "2023-01-31")
    )
    staged_counts_df = (
        production.table(STAGED)
        .read()
        .groupBy(date_of("pickup_datetime").alias("pickup_date"))
        .count()
    )
    count_columns = [
        "production_only",
        "development_only",
        "staged_rows",
        "report_trips",
    ]
    return (
        diff_df.join(staged_counts_df, "pickup_date", "left")
        .join(repairs.get_daily_totals(production, "now"), "pickup_date", "left")
        .toDF("pickup_date", "action", *count_columns, "report_amount")
        .fillna(0, count_columns)
    )


def backfill_added_column(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill airport fees into a report last built in 2022, leaving other metrics unchanged, and return it."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse(
        *CORE_TABLES,
        staged_from=dataset.raw().filter(
            col("extracted_at") < timestamp_ntz_literal(NEW_YEAR)
        ),
    )
    backfill_column(warehouse, "airport_fee")
    return warehouse.table(REPORT).read()


def _run_and_read_table(
    dataset: Dataset, request: RunRequest, output_spec: TableSpec
) -> DataFrame:
    warehouse = dataset.warehouse(*CORE_TABLES)
    run(warehouse, request, Sources(dataset.path, dataset.lookup()))
    return warehouse.table(output_spec).read()


def _staged_corrections(dataset: Dataset) -> DataFrame:
    return staging.stage_trips(dataset.corrections(), dataset.lookup())
