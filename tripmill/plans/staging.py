"""Staging transformations: validate raw trips, deduplicate them and add the payment type name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    when,
)

from tripmill.functions.keys import quoted
from tripmill.operators.columns import replace_nan_with_null
from tripmill.operators.dedup import deduplicate, mark_first
from tripmill.operators.joins import enrich_lookup
from tripmill.plans import tables
from tripmill.schemas import (
    DECLARED_SCHEMA,
    STAGED_SCHEMA,
    TRIP_KEY,
    TRIP_VALUE_COLUMNS,
)
from tripmill.warehouse.catalog import Warehouse
from tripmill.windows import HISTORY_WINDOW, TimeWindow

UNKNOWN = "unknown"


def has_valid_timestamps(window: TimeWindow = HISTORY_WINDOW) -> Column:
    """Return a predicate for rows with a pickup time in `window` and a non-null dropoff time."""
    return window.contains("pickup_datetime") & isnotnull("dropoff_datetime")


def is_valid(window: TimeWindow = HISTORY_WINDOW) -> Column:
    """Return a predicate for rows with valid timestamps and a non-negative, non-NaN fare."""
    return has_valid_timestamps(window) & expr(
        "fare_amount >= 0 AND NOT isnan(fare_amount)"
    )


def filter_valid_trips(
    raw_df: DataFrame, window: TimeWindow = HISTORY_WINDOW, also: Sequence[str] = ()
) -> DataFrame:
    """Select the declared and `also` columns of valid rows, replacing NaN with null. Duplicates are kept."""
    return replace_nan_with_null(
        raw_df.filter(is_valid(window)).selectExpr(
            *DECLARED_SCHEMA.names, *map(quoted, also)
        )
    )


def dedup_order() -> list[Column]:
    """Return the deduplication sort order: latest load first, with value columns as deterministic tiebreakers."""
    return [desc("extracted_at"), *map(asc_nulls_last, TRIP_VALUE_COLUMNS)]


def dedup_latest(trips_df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return the latest record for each trip, using the columns in `also` as final tiebreakers."""
    return deduplicate(
        trips_df,
        TRIP_KEY,
        [*dedup_order(), *(asc_nulls_last(quoted(name)) for name in also)],
    )


def distinct_trip_keys(
    raw_df: DataFrame, window: TimeWindow = HISTORY_WINDOW
) -> DataFrame:
    """Return the distinct keys of valid trips. No ranking is needed, so a hash aggregate replaces two sorts."""
    return raw_df.filter(is_valid(window)).select(*TRIP_KEY).distinct()


def project_staging(
    deduped_df: DataFrame, lookup_df: DataFrame, *also: str
) -> DataFrame:
    """Add payment type names to deduplicated trips and select the staging columns, followed by those in `also`."""
    enriched_df = enrich_lookup(
        deduped_df,
        lookup_df,
        {"payment_type": "payment_type_id"},
        {"payment_type_name": UNKNOWN},
    )
    return enriched_df.withColumn("row_number", expr("1L")).selectExpr(
        *STAGED_SCHEMA.names, *map(quoted, also)
    )


def stage_trips(
    raw_df: DataFrame,
    lookup_df: DataFrame,
    window: TimeWindow = HISTORY_WINDOW,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return one row per valid trip with a pickup in `window`, using one shuffle. `also` lists extra raw columns to keep.

    The pickup time is part of the trip key, so staging adjacent windows is equivalent to staging their union.
    """
    return project_staging(
        dedup_latest(filter_valid_trips(raw_df, window, also), also), lookup_df, *also
    )


def get_backfilled_columns(warehouse: Warehouse, raw_df: DataFrame) -> list[str]:
    """Return the undeclared columns of `raw_df` that a backfill has added to the staging table."""
    staged_table = warehouse.table(tables.STAGED)
    stored_columns = staged_table.schema.names if staged_table.exists() else []
    return [
        name
        for name in stored_columns
        if name in raw_df.columns
        and name not in (*DECLARED_SCHEMA.names, *STAGED_SCHEMA.names)
    ]


def stage_warehouse_trips(
    warehouse: Warehouse, raw_df: DataFrame, window: TimeWindow = HISTORY_WINDOW
) -> DataFrame:
    """Run `stage_trips` with the warehouse's lookup table, keeping the columns from `get_backfilled_columns`."""
    return stage_trips(
        raw_df,
        warehouse.built(tables.LOOKUP).read(),
        window,
        get_backfilled_columns(warehouse, raw_df),
    )


def add_rejection_reason(
    raw_df: DataFrame, window: TimeWindow = HISTORY_WINDOW
) -> DataFrame:
    """Add a `reason` column stating why staging rejects each raw row, or null if the row is accepted."""
    cleaned_df = replace_nan_with_null(raw_df.select(DECLARED_SCHEMA.names))
    reason = (
        when(isnull("pickup_datetime"), "no_pickup")
        .when(~window.contains("pickup_datetime"), "outside_window")
        .when(isnull("dropoff_datetime"), "no_dropoff")
        .when(isnull("fare_amount"), "no_fare")
        .when(col("fare_amount") < 0, "negative_fare")
        .when(~col("_wins"), "superseded")
    )
    # Validity depends only on the trip key, so an invalid row can never supersede a valid one.
    return (
        mark_first(cleaned_df, TRIP_KEY, dedup_order(), "_wins")
        .withColumn("reason", reason)
        .drop("_wins")
    )
