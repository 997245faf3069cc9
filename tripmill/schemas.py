"""Schemas and key columns for the trip tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Trip fields reported by the taxi meter.
METER_SCHEMA = schema_of(
    vendor_id=BIGINT,
    pickup_datetime=TIMESTAMP,
    dropoff_datetime=TIMESTAMP,
    passenger_count=BIGINT,
    trip_distance=DOUBLE,
    pickup_location_id=BIGINT,
    dropoff_location_id=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    total_amount=DOUBLE,
)

# Columns added at ingestion. Together they identify a load.
PROVENANCE_SCHEMA = schema_of(taxi_type=STRING, extracted_at=TIMESTAMP)

# Columns present in only some source files, with their target types.
OPTIONAL_SCHEMA = schema_of(
    rate_code_id=BIGINT, store_and_fwd_flag=STRING, airport_fee=DOUBLE, trip_type=BIGINT
)

DECLARED_SCHEMA = StructType(METER_SCHEMA.fields + PROVENANCE_SCHEMA.fields)
RAW_SCHEMA = StructType(DECLARED_SCHEMA.fields + OPTIONAL_SCHEMA.fields)

STAGED_SCHEMA = schema_of(
    vendor_id=BIGINT,
    pickup_datetime=TIMESTAMP,
    dropoff_datetime=TIMESTAMP,
    passenger_count=BIGINT,
    trip_distance=DOUBLE,
    pickup_location_id=BIGINT,
    dropoff_location_id=BIGINT,
    payment_type=BIGINT,
    payment_type_name=STRING,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    total_amount=DOUBLE,
    taxi_type=STRING,
    row_number=BIGINT,
)

REPORT_SCHEMA = schema_of(
    pickup_date=DATE,
    taxi_type=STRING,
    payment_type_name=STRING,
    trip_count=BIGINT,
    total_passengers=BIGINT,
    total_distance=DOUBLE,
    total_fare_amount=DOUBLE,
    total_tip_amount=DOUBLE,
    total_amount=DOUBLE,
    avg_trip_distance=DOUBLE,
    avg_fare_amount=DOUBLE,
)

PAYMENT_LOOKUP_SCHEMA = schema_of(payment_type_id=BIGINT, payment_type_name=STRING)
LOOKUP_EDITS_SCHEMA = schema_of(
    payment_type_id=BIGINT, payment_type_name=STRING, edited_at=TIMESTAMP
)
ZONES_SCHEMA = schema_of(location_id=BIGINT, zone_name=STRING, district=STRING)
RECORDS_SCHEMA = schema_of(
    record_id=BIGINT, received_at=TIMESTAMP, taxi_type=STRING, payload=STRING
)
LOADS_SCHEMA = schema_of(taxi_type=STRING, extracted_at=TIMESTAMP, source_file=STRING)

# Internal columns added by streaming and compaction jobs.
METADATA_COLUMNS = ("stream_batch", "payload_digest", "first_extracted_at", "copies")

LOAD_KEY = ("taxi_type", "extracted_at")
ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")
REPORT_KEY = ("pickup_date", "taxi_type", "payment_type_name")

# Trips have no ID. Rows that match on this natural key (using null-safe equality) are duplicates.
TRIP_KEY = ("pickup_datetime", "dropoff_datetime", *ROUTE_KEY, "fare_amount")

# Non-key columns that may differ between duplicates, in tie-breaking order.
TRIP_VALUE_COLUMNS = tuple(
    name for name in DECLARED_SCHEMA.names if name not in (*TRIP_KEY, "extracted_at")
)
