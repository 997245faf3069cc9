"""Helpers for building small synthetic trip records, DataFrames and source files for tests."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmill.runtime import create_small_dataframe
from tripmill.schemas import DECLARED_SCHEMA, STAGED_SCHEMA
from tripmill.windows import TimeLike, as_datetime

NAN = float("nan")
INFINITY = float("inf")
FIRST_LOAD_TIME = datetime(2023, 6, 1)

at = as_datetime


def trip(
    pickup: TimeLike | None, minutes: float | None = 10, load: int = 0, **columns
) -> dict:
    """Build a trip record loaded `load` days after the first load, with `columns` overriding the defaults."""
    pickup_time = pickup and at(pickup)
    defaults = {
        "vendor_id": 1,
        "pickup_datetime": pickup_time,
        "dropoff_datetime": (
            None
            if minutes is None
            else (pickup_time or FIRST_LOAD_TIME) + timedelta(minutes=minutes)
        ),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pickup_location_id": 1,
        "dropoff_location_id": 2,
        "payment_type": 1,
        "payment_type_name": "credit_card",
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.0,
        "tip_amount": 0.0,
        "tolls_amount": 0.0,
        "total_amount": 10.0,
        "taxi_type": "yellow",
        "extracted_at": FIRST_LOAD_TIME + timedelta(days=load),
        "row_number": 1,
    }
    return defaults | columns


def create_df(spark: SparkSession, schema: str | StructType, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_small_dataframe(
        spark,
        [list(map(r.get, schema.names)) if isinstance(r, dict) else r for r in rows],
        schema,
    )


def raw(spark: SparkSession, trips) -> DataFrame:
    """Create a DataFrame of trips with the raw schema."""
    return create_df(spark, DECLARED_SCHEMA, trips)


def staged(spark: SparkSession, trips) -> DataFrame:
    """Create a DataFrame of trips with the staged schema."""
    return create_df(spark, STAGED_SCHEMA, trips)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row as a tuple, selecting only `columns` if given."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def values(df: DataFrame, column: str) -> list:
    """Return the sorted values of a column, nulls last."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is None, value),
    )


def publish(folder: Path, name: str, pickups: list[TimeLike], **columns) -> Path:
    """Write a monthly Parquet file with the source column names and one default trip per pickup time."""
    prefix = "lpep" if name.startswith("green") else "tpep"
    pickup_times = [at(pickup) for pickup in pickups]
    defaults = {
        "VendorID": pa.array([1] * len(pickup_times), pa.int64()),
        f"{prefix}_pickup_datetime": pa.array(pickup_times, pa.timestamp("us")),
        f"{prefix}_dropoff_datetime": pa.array(
            [start + timedelta(minutes=10) for start in pickup_times],
            pa.timestamp("us"),
        ),
        "PULocationID": pa.array([1] * len(pickup_times), pa.int32()),
        "DOLocationID": pa.array([2] * len(pickup_times), pa.int32()),
        "payment_type": pa.array([1] * len(pickup_times), pa.int64()),
        "fare_amount": pa.array([10.0] * len(pickup_times), pa.float64()),
    }
    path = folder / f"{name}.parquet"
    pq.write_table(pa.table(defaults | columns), path)
    return path
