"""Data quality checks and audits, exposed as named queries over a dataset folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmill.dataset import Dataset
from tripmill.operators import checks
from tripmill.operators.checks import (
    SqlCheck,
    check_positive,
    check_unique,
    run_checks,
    run_sql_checks,
)
from tripmill.operators.columns import union_by_name
from tripmill.plans.staging import dedup_latest, filter_valid_trips, stage_trips
from tripmill.plans.tables import RAW, REPORT, STAGED
from tripmill.quality import loads, monitors, revisions
from tripmill.schemas import REPORT_KEY, ROUTE_KEY, TRIP_KEY
from tripmill.sources.monthly import TAXI_TYPES, scan_monthly
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.writers import create_replace
from tripmill.windows import HISTORY_WINDOW, TimeWindow

ACCEPTED_VALUES = {
    "taxi_type": TAXI_TYPES,
    "store_and_fwd_flag": ("Y", "N"),
    "passenger_count": range(1, 7),
    "trip_type": (1, 2),
}

INVARIANTS = (
    SqlCheck(
        "dropoff_not_before_pickup",
        "SELECT count_if(dropoff_datetime < pickup_datetime) FROM staging_trips",
    ),
    SqlCheck(
        "at_most_one_day",
        "SELECT count_if(dropoff_datetime - pickup_datetime > INTERVAL '24' HOUR) FROM staging_trips",
    ),
    SqlCheck(
        "total_covers_fare",
        "SELECT count_if(total_amount < fare_amount) FROM staging_trips",
    ),
    SqlCheck(
        "report_covers_staging",
        "SELECT (SELECT ifnull(sum(trip_count), 0) FROM reports_trips_report) - (SELECT count(*) FROM staging_trips)",
    ),
    SqlCheck(
        "two_taxi_types",
        "SELECT count(DISTINCT taxi_type) FROM staging_trips",
        expected=2,
    ),
)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicated key values in each table."""
    dataset = Dataset(spark, folder)
    trip_key_check = check_unique(*TRIP_KEY, label="trip_key")
    table_checks = (
        (RAW.name, dataset.raw(), trip_key_check),
        ("trip_corrections", dataset.corrections(), trip_key_check),
        (STAGED.name, dataset.staged(), trip_key_check),
        (REPORT.name, dataset.report(), check_unique(*REPORT_KEY, label="report_key")),
        ("taxi_zones", dataset.zones(), check_unique("zone_name")),
    )
    return union_by_name(
        [run_checks(df, name, [check]) for name, df, check in table_checks]
    )


def check_positive_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the zero or negative values in the main measures of the staging and report tables."""
    dataset = Dataset(spark, folder)
    table_measures = (
        (
            STAGED.name,
            dataset.staged(),
            ("passenger_count", "trip_distance", "fare_amount", "total_amount"),
        ),
        (REPORT.name, dataset.report(), ("trip_count", "total_passengers")),
    )
    return union_by_name(
        [
            run_checks(df, name, [*map(check_positive, columns)])
            for name, df, columns in table_measures
        ]
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows with a value outside the accepted set, for each column in `ACCEPTED_VALUES`."""
    accepted_value_checks = [
        checks.check_accepted_values(column, values)
        for column, values in ACCEPTED_VALUES.items()
    ]
    return run_checks(Dataset(spark, folder).raw(), RAW.name, accepted_value_checks)


def check_custom_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Run the single-table and cross-table SQL checks on the stored staging and report tables."""
    return run_sql_checks(
        Dataset(spark, folder).warehouse(STAGED, REPORT).sql, INVARIANTS
    )


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly row counts across the stored raw, staging and report layers."""
    layers = (RAW, STAGED, REPORT)
    warehouse = Dataset(spark, folder).warehouse(*layers)
    return monitors.reconcile(
        *[warehouse.table(spec).read() for spec in layers], HISTORY_WINDOW
    )


def profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each measure column per load."""
    return loads.profile_columns(Dataset(spark, folder).raw())


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report added columns, dropped columns and type changes between monthly files."""
    return loads.schema_drift(spark, folder)


def unmatched_lookup_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payment type and zone IDs of staged trips that have no match in the lookup tables."""
    dataset = Dataset(spark, folder)
    zone_lookups = dict.fromkeys(ROUTE_KEY, dataset.zones().select("location_id"))
    return monitors.find_unmatched_codes(
        dataset.staged(),
        {"payment_type": dataset.lookup().select("payment_type_id"), **zone_lookups},
    )


def find_total_amount_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize mismatches between the total amount and the sum of the charges, per vendor and load."""
    return loads.total_mismatches(Dataset(spark, folder).raw())


def compute_fare_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the month-over-month drift in the fare distribution."""
    return monitors.fare_drift(Dataset(spark, folder).staged())


def detect_daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days with no trips, or with a trip count far below or above the weekday baseline."""
    return monitors.volume_anomalies(Dataset(spark, folder).staged())


def duplicate_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trip keys whose duplicate records have conflicting values."""
    return revisions.conflicting_copies(Dataset(spark, folder).raw(), HISTORY_WINDOW)


def diff_republished_month(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the republished January 2023 files against the trips already loaded for that month."""
    january = TimeWindow.month("2023-01-01")
    republished_df = scan_monthly(
        spark, folder, TimeWindow.day(january.start), run_time=datetime(2023, 5, 1)
    )
    old_df, new_df = (
        dedup_latest(filter_valid_trips(raw_df, january))
        for raw_df in (Dataset(spark, folder).raw(), republished_df)
    )
    return revisions.diff_trips(old_df, new_df)


def build_trip_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build, store and return the version history of every trip from the raw table and the corrections."""
    history_table = Warehouse.scratch(spark).table(revisions.TRIP_HISTORY)
    create_replace(
        revisions.version_history(
            Dataset(spark, folder).raw_and_corrections(), HISTORY_WINDOW
        ),
        history_table,
    )
    return history_table.read()


def report_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report rows changed by late-arriving data and corrections since the end of 2022."""
    dataset = Dataset(spark, folder)
    return revisions.find_restatements(
        dataset.raw_and_corrections(),
        dataset.lookup(),
        datetime(2023, 1, 1),
        HISTORY_WINDOW,
    )


def count_late_rows_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows outside each load's month, which indicates the lookback period that reruns need."""
    return loads.measure_lateness(Dataset(spark, folder).raw())


def compute_load_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which months are loaded, pending or missing for each taxi type."""
    return loads.measure_coverage(Dataset(spark, folder).raw(), folder)


def compute_month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative share of each month's trips received by each load date."""
    return revisions.completeness(Dataset(spark, folder).raw(), HISTORY_WINDOW)


def audit_staged_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which the stored staging table differs from a rebuild that includes the corrections."""
    dataset = Dataset(spark, folder)
    rebuilt_df = stage_trips(dataset.raw_and_corrections(), dataset.lookup())
    return monitors.find_mismatched_days(
        dataset.warehouse(STAGED).table(STAGED).read(), rebuilt_df
    )
