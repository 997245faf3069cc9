"""Backfill a raw column dropped by staging into the staged and report tables, without restating existing metrics."""

from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, expr
from pyspark.sql.types import NumericType

from tripmill import schemas
from tripmill.functions.keys import quoted
from tripmill.operators.columns import replace_nan_with_null
from tripmill.operators.dedup import deduplicate
from tripmill.operators.joins import join_null_safe
from tripmill.plans.report import DIMENSIONS, total_column_name
from tripmill.plans.tables import CORE_TABLES, RAW, REPORT, STAGED
from tripmill.warehouse.catalog import Warehouse

TRIP_VERSION_KEY = (*schemas.TRIP_KEY, *schemas.TRIP_VALUE_COLUMNS)


def backfill_column(warehouse: Warehouse, column: str) -> None:
    """Add `column` to the staged table and, if it is numeric, add its sum to the report as `total_<column>`.

    No rows are restaged, so unpublished loads stay unpublished. Each trip is matched to raw rows on
    `TRIP_VERSION_KEY` and takes the value from the latest load, breaking ties by smallest value. Subsequent
    runs keep both columns populated. The job is idempotent and can be interrupted at any point without data loss.
    """
    warehouse.recover(CORE_TABLES)
    raw, staged, report = map(warehouse.built, (RAW, STAGED, REPORT))
    has_name_conflict = (
        column in schemas.STAGED_SCHEMA.names
        or total_column_name(column) in schemas.REPORT_SCHEMA.names
    )
    if has_name_conflict or column not in set(raw.schema.names) - set(
        schemas.DECLARED_SCHEMA.names
    ):
        raise ValueError(
            f"{column} is not a column of {RAW.name} that could be added to the later tables"
        )

    raw_df = replace_nan_with_null(
        raw.read(staged.periods() if raw.grain == staged.grain else None)
    )
    latest = deduplicate(
        raw_df, TRIP_VERSION_KEY, [desc("extracted_at"), asc_nulls_last(quoted(column))]
    )
    staged_df = join_null_safe(
        staged.read().drop(column),
        latest.select(*TRIP_VERSION_KEY, quoted(column)),
        TRIP_VERSION_KEY,
        "left",
    )
    staged.redefine(staged_df, keep_grain=True)

    if isinstance(raw.schema[column].dataType, NumericType):
        totals = (
            staged.read()
            .groupBy(*map(expr, DIMENSIONS))
            .agg(F.sum(quoted(column)).alias(total_column_name(column)))
        )
        report_df = join_null_safe(
            report.read().drop(total_column_name(column)),
            totals,
            schemas.REPORT_KEY,
            "left",
        )
        report.redefine(report_df, keep_grain=True)
