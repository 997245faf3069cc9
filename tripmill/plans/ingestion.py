"""Jobs that ingest trips into the raw layer from monthly files and JSON records."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tripmill import schemas
from tripmill.plans.tables import LOAD_LOG, RAW
from tripmill.runtime import run_concurrently, create_small_dataframe, snapshot
from tripmill.sources import monthly, records
from tripmill.sources.monthly import TAXI_TYPES, MonthlyFile
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.spec import TableSpec
from tripmill.warehouse.table import Table
from tripmill.warehouse.writers import create_replace, write_append
from tripmill.windows import TimeWindow

MALFORMED_RECORDS = TableSpec(
    "quarantine.trip_records", "received_at", schemas.RECORDS_SCHEMA
)


def ingest_trips(
    warehouse: Warehouse,
    source_folder: str,
    window: TimeWindow,
    run_time: datetime,
    taxi_types: Sequence[str] = TAXI_TYPES,
    overwrite: bool = False,
) -> list[MonthlyFile]:
    """Append the window's monthly files to the raw table, or `overwrite` the table with them.

    Missing and unreadable files are skipped entirely, with a warning. If none remain, nothing is written
    and `NoReadableFilesError` is raised. Returns each requested file with its final status.
    """
    files = monthly.list_requested_files(
        warehouse.spark, source_folder, window, taxi_types
    )
    return load_files(
        warehouse, files, run_time, create_replace if overwrite else write_append
    )


def load_files(
    warehouse: Warehouse,
    files: list[MonthlyFile],
    run_time: datetime,
    write_fn: Callable[[DataFrame, Table], None],
    name_column: str | None = None,
) -> list[MonthlyFile]:
    """Write the readable `files` to the raw table in one job, then their names to the load log, using `write_fn`.

    Returns the files with their final status. An undeclared column whose new values do not fit its stored type
    is widened to avoid data loss.

    Corruption inside a file is detected only when the job reads it. The write is then retried without that
    file, so that valid batches avoid the cost of a validation scan.
    """
    table = warehouse.table(RAW)
    table.recover()
    existing_schema = (
        table.schema if write_fn is not create_replace and table.exists() else None
    )
    try:
        write_fn(
            monthly.scan_files(
                table.spark, files, run_time, name_column, existing_schema
            ),
            table,
        )
    except Exception as error:
        if not monthly.is_file_read_error(error):
            raise
        files = monthly.verify_files(table.spark, files)
        write_fn(
            monthly.scan_files(
                table.spark, files, run_time, name_column, existing_schema
            ),
            table,
        )
    loaded = [
        (position, file)
        for position, file in enumerate(files)
        if file.status == monthly.LOADED
    ]
    log_rows = [
        (file.taxi_type, monthly.get_load_time(run_time, position), file.name)
        for position, file in loaded
    ]
    write_fn(
        create_small_dataframe(table.spark, log_rows, LOAD_LOG.schema),
        warehouse.table(LOAD_LOG),
    )
    return files


def ingest_records(warehouse: Warehouse, records_df: DataFrame) -> None:
    """Parse JSON trip records, append the valid ones to the raw table and quarantine the malformed ones."""
    is_malformed = col("status") == records.MALFORMED
    with snapshot(records.parse_records(records_df)) as parsed_df:
        batches = {
            RAW: parsed_df.filter(~is_malformed).select(
                *records.TRIP_COLUMNS, "record_id"
            ),
            MALFORMED_RECORDS: parsed_df.filter(is_malformed).select(
                schemas.RECORDS_SCHEMA.names
            ),
        }
        write_tasks = [
            partial(write_append, df, warehouse.table(spec))
            for spec, df in batches.items()
        ]
        run_concurrently(warehouse.spark, write_tasks)


def ingested_records(warehouse: Warehouse) -> DataFrame:
    """Return all ingested records from the raw and quarantine tables, each with its `status`."""
    loaded_df = warehouse.table(RAW).read().filter(isnotnull("record_id"))
    malformed_df = (
        warehouse.table(MALFORMED_RECORDS)
        .read()
        .withColumnRenamed("received_at", "extracted_at")
    )
    return (
        loaded_df.withColumn("status", lit(records.LOADED))
        .unionByName(
            malformed_df.withColumn("status", lit(records.MALFORMED)),
            allowMissingColumns=True,
        )
        .select("record_id", "status", *records.TRIP_COLUMNS)
    )
