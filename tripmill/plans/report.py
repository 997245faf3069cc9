"""The daily report: staged trips aggregated by pickup date, taxi type and payment type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tripmill.functions.keys import quoted
from tripmill.plans.tables import REPORT
from tripmill.warehouse.catalog import Warehouse

# Defined as shared SQL expressions to keep the stored report and the live view consistent.
DIMENSIONS = ("date(pickup_datetime) AS pickup_date", "taxi_type", "payment_type_name")
SUMS = {
    "total_passengers": "passenger_count",
    "total_distance": "trip_distance",
    "total_fare_amount": "fare_amount",
    "total_tip_amount": "tip_amount",
    "total_amount": "total_amount",
}
MEASURES = (
    "count(*) AS trip_count",
    *(f"sum({column}) AS {name}" for name, column in SUMS.items()),
    *(f"avg({column}) AS avg_{column}" for column in ("trip_distance", "fare_amount")),
)


def total_column_name(column: str) -> str:
    """Return the report column name for the sum of a column added to the staged table."""
    return f"total_{column}"


def daily_report(
    staged_df: DataFrame, extra_sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate trips by day, taxi type and payment type, also summing `extra_sum_columns`. Null measures are ignored."""
    extra_totals = [
        F.sum(quoted(column)).alias(total_column_name(column))
        for column in extra_sum_columns
    ]
    return staged_df.groupBy(*map(expr, DIMENSIONS)).agg(
        *map(expr, MEASURES), *extra_totals
    )


def build_warehouse_report(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Build `daily_report`, including any totals that a backfill has added to the stored report."""
    report_table = warehouse.table(REPORT)
    added_columns = (
        set(report_table.schema.names) - set(REPORT.schema.names)
        if report_table.exists()
        else set()
    )
    return daily_report(
        staged_df,
        [
            column
            for column in staged_df.columns
            if total_column_name(column) in added_columns
        ],
    )


def daily_report_query(staged_table: str) -> str:
    """Return the SQL equivalent of `daily_report`, for defining a view over a catalog table."""
    return f"SELECT {', '.join(DIMENSIONS + MEASURES)} FROM {staged_table} GROUP BY ALL"
