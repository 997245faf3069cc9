"""Streaming ingestion of files and JSON records into the raw layer, with data quality checks."""

import logging
from collections import defaultdict
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    ifnull,
    isnotnull,
    lit,
    sha2,
    unhex,
)
from pyspark.sql.types import StructType

from tripmill import schemas
from tripmill.functions.times import floor_time
from tripmill.operators.checks import (
    check_non_negative,
    check_not_null,
    count_violations,
)
from tripmill.plans.ingestion import MALFORMED_RECORDS, load_files
from tripmill.plans.tables import LOAD_LOG, RAW
from tripmill.runtime import run_concurrently, snapshot
from tripmill.schemas import (
    BIGINT,
    BOOLEAN,
    LOAD_KEY,
    PROVENANCE_SCHEMA,
    STRING,
    TIMESTAMP,
    schema_of,
)
from tripmill.sources.monthly import (
    MonthlyFile,
    NoReadableFilesError,
    read_file_schemas,
)
from tripmill.sources.records import MALFORMED, TRIP_COLUMNS, parse_records
from tripmill.streaming.runner import MicroBatch, StreamJob
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.spec import TableSpec
from tripmill.warehouse.writers import merge_by_precedence, merge_upsert

log = logging.getLogger(__name__)

FILES_PER_BATCH = 2000
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
HOUR_SECONDS = 3600

RECORD_ARRIVALS = TableSpec(
    "operations.record_arrivals",
    "received_hour",
    schema_of(
        received_hour=TIMESTAMP,
        taxi_type=STRING,
        received_count=BIGINT,
        malformed_count=BIGINT,
    ),
)

CHECK_METRICS_SCHEMA = schema_of(
    column_name=STRING,
    check_name=STRING,
    row_count=BIGINT,
    observed=BIGINT,
    passed=BOOLEAN,
)
LOAD_CHECK_RESULTS = TableSpec(
    "operations.load_checks",
    schema=StructType(PROVENANCE_SCHEMA.fields + CHECK_METRICS_SCHEMA.fields),
)
LOAD_CHECKS = (
    *map(check_not_null, ("pickup_datetime", "dropoff_datetime")),
    *map(check_non_negative, ("fare_amount", "trip_distance")),
)


def file_intake(warehouse: Warehouse, landing_folder: str) -> StreamJob:
    """Append each new monthly file to the raw table exactly once, recording its name in `source_file`.

    The stream contains only the paths of new files. Each file is read with its own schema, so schema changes
    need no restart. Unreadable files are skipped with a warning, so files must land atomically.
    """
    spark = warehouse.spark
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": FILES_PER_BATCH,
        "maxFileAge": "36500d",
    }
    path_stream = spark.readStream.load(
        landing_folder, "binaryFile", FILE_LISTING_SCHEMA, **options
    ).select("path")

    def process_batch(batch: MicroBatch) -> None:
        paths_by_file = defaultdict(list)
        for path in sorted(row.path for row in batch.rows.collect()):
            paths_by_file[MonthlyFile.named_in(path)].append(path)
        files = [
            replace(file, paths=tuple(paths))
            for file, paths in paths_by_file.items()
            if file
        ]
        files = read_file_schemas(spark, sorted(files, key=MonthlyFile.load_order))
        try:
            load_files(
                warehouse,
                files,
                datetime.now(),
                batch.append_once,
                name_column="source_file",
            )
        except NoReadableFilesError:
            log.warning("No readable trip file has landed in %s", landing_folder)

    return StreamJob(
        warehouse, "file_intake", path_stream, process_batch, [RAW, LOAD_LOG]
    )


def record_intake(warehouse: Warehouse, records: DataFrame) -> StreamJob:
    """Ingest a stream of JSON trip records into the raw table, excluding duplicate and malformed records.

    Records are deduplicated by taxi type and payload, keeping the earliest received regardless of its age or
    the processing order. Identical payloads have the same pickup time, so only the partitions a batch touches
    are searched for duplicates, and the stream is stateless.
    """

    def process_batch(batch: MicroBatch) -> None:
        hashed_records = batch.rows.withColumn(
            "payload_digest", unhex(sha2("payload", 256))
        )
        with snapshot(parse_records(hashed_records), warehouse.spark) as parsed:
            is_malformed = col("status") == MALFORMED
            trips = parsed.filter(~is_malformed).select(
                *TRIP_COLUMNS, "record_id", "payload_digest"
            )
            malformed = parsed.filter(is_malformed).select(schemas.RECORDS_SCHEMA.names)
            received_hour = floor_time(parsed.received_at, HOUR_SECONDS).alias(
                "received_hour"
            )
            hourly_counts = parsed.groupBy(received_hour, "taxi_type").agg(
                count("*").alias("received_count"),
                count_if(is_malformed).alias("malformed_count"),
            )
            dedup_keys = ["pickup_datetime", "taxi_type", "payload_digest"]
            order_columns = ["extracted_at", "record_id"]
            writes = [
                partial(
                    merge_by_precedence,
                    trips,
                    warehouse.table(RAW),
                    dedup_keys,
                    order_columns,
                ),
                partial(
                    batch.append_once, malformed, warehouse.table(MALFORMED_RECORDS)
                ),
                partial(
                    batch.append_once, hourly_counts, warehouse.table(RECORD_ARRIVALS)
                ),
            ]
            run_concurrently(warehouse.spark, writes)

    return StreamJob(
        warehouse,
        "record_intake",
        records,
        process_batch,
        [RAW, MALFORMED_RECORDS, RECORD_ARRIVALS],
    )


def summarize_hourly_intake(warehouse: Warehouse) -> DataFrame:
    """Count the received, malformed, resent and accepted `record_intake` records per hour and taxi type."""
    raw = warehouse.table(RAW).read()
    accepted = raw.filter(
        isnotnull("payload_digest") if "payload_digest" in raw.columns else lit(False)
    ).select(
        floor_time(raw.extracted_at, HOUR_SECONDS).alias("received_hour"),
        "taxi_type",
        lit(1).alias("accepted_count"),
    )
    received_count, malformed_count, accepted_count = (
        ifnull(F.sum(name), lit(0))
        for name in ("received_count", "malformed_count", "accepted_count")
    )
    return (
        warehouse.table(RECORD_ARRIVALS)
        .read()
        .unionByName(accepted, allowMissingColumns=True)
        .groupBy("received_hour", "taxi_type")
        .agg(
            received_count.alias("received_count"),
            malformed_count.alias("malformed_count"),
            (received_count - malformed_count - accepted_count).alias("resent_count"),
            accepted_count.alias("accepted_count"),
        )
    )


def load_checks(warehouse: Warehouse, raw: DataFrame) -> StreamJob:
    """Maintain running data quality results for each load. State is one row per load, so no watermark is needed."""
    results = count_violations(raw, LOAD_CHECKS, by=LOAD_KEY).withColumn(
        "passed", col("observed") == 0
    )

    def process_batch(batch: MicroBatch) -> None:
        merge_upsert(
            batch.rows,
            warehouse.table(LOAD_CHECK_RESULTS),
            [*LOAD_KEY, "column_name", "check_name"],
        )

    return StreamJob(
        warehouse,
        "load_checks",
        results,
        process_batch,
        [LOAD_CHECK_RESULTS],
        output_mode="update",
    )
