"""Warehouse table specs: primary keys, data quality checks and column descriptions."""

from pyspark.sql.types import StructType

from tripmill import schemas
from tripmill.operators.checks import (
    RowCheck,
    check_non_negative,
    check_not_null,
    check_unique,
)
from tripmill.warehouse.spec import TableSpec

COLUMN_DESCRIPTIONS = {
    "vendor_id": "The maker of the meter.",
    "pickup_datetime": "When the trip began, in wall-clock time.",
    "dropoff_datetime": "When the trip ended, in wall-clock time.",
    "passenger_count": "The number of passengers, as keyed in.",
    "trip_distance": "The metered miles.",
    "pickup_location_id": "The zone in which the trip began.",
    "dropoff_location_id": "The zone in which the trip ended.",
    "payment_type": "The code of the way in which the trip was paid.",
    "payment_type_id": "The code by which trips refer to this way of paying.",
    "payment_type_name": "The name of the way of paying.",
    "fare_amount": "The base fare, in dollars.",
    "extra": "Surcharges, in dollars.",
    "mta_tax": "The transit tax, in dollars.",
    "tip_amount": "The recorded tip, in dollars.",
    "tolls_amount": "Tolls, in dollars.",
    "total_amount": "All that was charged, in dollars.",
    "taxi_type": "The kind of taxi, taken from the name of the source file.",
    "extracted_at": "When the row was loaded. The latest copy of a trip wins.",
    "row_number": "The place of this copy among those of its trip, which must be 1.",
    "pickup_date": "The day on which the trips began.",
    "trip_count": "The number of trips.",
    "total_passengers": "The passengers of all trips that have a count.",
    "total_distance": "The metered miles of all trips.",
    "total_fare_amount": "The base fares of all trips, in dollars.",
    "total_tip_amount": "The recorded tips of all trips, in dollars.",
    "avg_trip_distance": "The mean miles of the trips that have a distance.",
    "avg_fare_amount": "The mean base fare, in dollars.",
}


def _build_table_spec(
    name: str, time_column: str | None, schema: StructType, **spec_kwargs: tuple
) -> TableSpec:
    descriptions = {column: COLUMN_DESCRIPTIONS[column] for column in schema.names}
    return TableSpec(
        name, time_column, schema, descriptions=descriptions, **spec_kwargs
    )


LOOKUP = _build_table_spec(
    "ingestion.payment_lookup",
    None,
    schemas.PAYMENT_LOOKUP_SCHEMA,
    primary_key=("payment_type_id",),
    checks=(
        *map(check_not_null, schemas.PAYMENT_LOOKUP_SCHEMA.names),
        check_unique("payment_type_id"),
    ),
)
RAW = _build_table_spec("ingestion.trips", "pickup_datetime", schemas.DECLARED_SCHEMA)
STAGED = _build_table_spec(
    "staging.trips",
    "pickup_datetime",
    schemas.STAGED_SCHEMA,
    primary_key=schemas.TRIP_KEY,
    checks=(
        *map(check_not_null, ("pickup_datetime", "dropoff_datetime", "taxi_type")),
        *map(check_non_negative, ("fare_amount", "trip_distance")),
        RowCheck("no_duplicates", "row_number", "row_number != 1"),
    ),
)
REPORT = _build_table_spec(
    "reports.trips_report",
    "pickup_date",
    schemas.REPORT_SCHEMA,
    primary_key=schemas.REPORT_KEY,
    checks=(
        *map(check_not_null, schemas.REPORT_KEY),
        *map(check_non_negative, ("trip_count", "total_passengers", "total_distance")),
        *map(check_non_negative, ("avg_trip_distance", "avg_fare_amount")),
    ),
)

# Listed in build order.
CORE_TABLES = (LOOKUP, RAW, STAGED, REPORT)

# Track the source file of each load, and late-arriving raw rows for days that are already closed.
LOAD_LOG = TableSpec("operations.loads", schema=schemas.LOADS_SCHEMA)
RERUN_QUEUE = TableSpec(
    "ingestion.late_trips", "pickup_datetime", schemas.DECLARED_SCHEMA
)
