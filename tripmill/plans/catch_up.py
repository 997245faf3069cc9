"""Multi-month jobs: catch up on missed runs and rebuild months with blocking data quality checks."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tripmill.plans.run import SKIPPED, RunRequest, RunResult, Sources, run
from tripmill.plans.tables import RAW, REPORT, STAGED
from tripmill.runtime import create_small_dataframe
from tripmill.schemas import BIGINT, DATE, DOUBLE, STRING, schema_of
from tripmill.sources.monthly import LOADED, audit_files
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.spec import TableSpec
from tripmill.warehouse.writers import write_append
from tripmill.windows import TimeLike, TimeWindow

RUN_LOG = TableSpec(
    "operations.monthly_runs",
    schema=schema_of(
        window_start=DATE,
        files_loaded=BIGINT,
        files_skipped=BIGINT,
        rows_appended=BIGINT,
        raw_rows=BIGINT,
        staged_rows=BIGINT,
        report_rows=BIGINT,
        total_amount=DOUBLE,
    ),
)

TABLE_OUTCOME_SCHEMA = schema_of(
    window_start=DATE,
    table_name=STRING,
    status=STRING,
    failed_checks=BIGINT,
    violations=BIGINT,
    table_rows=BIGINT,
)


def catch_up(
    warehouse: Warehouse,
    sources: Sources,
    first_month: TimeLike,
    last_month: TimeLike,
    template: RunRequest | None = None,
    run_time_of: Callable[[date], datetime] = lambda month: datetime.now(),
) -> DataFrame:
    """Run the pipeline for each month in the inclusive range, based on `template`, and return the run log.

    A month is logged only after all its tables are built, and logged months are skipped. Rerunning after
    an interruption therefore resumes from the first incomplete month.
    """
    _partition_raw_table(warehouse)
    run_log = warehouse.table(RUN_LOG)
    completed_months = {
        row.window_start for row in run_log.read().select("window_start").collect()
    }
    for month in TimeWindow.of(first_month, last_month).months():
        if month in completed_months:
            continue
        request = replace(
            template or RunRequest(),
            window=TimeWindow.month(month),
            run_time=run_time_of(month),
        )
        result = run(warehouse, request, sources)
        if SKIPPED in result.statuses.values():
            break
        write_append(_build_log_entry(warehouse, month, result), run_log)
    return run_log.read()


def rebuild_with_blocking_checks(
    warehouse: Warehouse, first_month: TimeLike, last_month: TimeLike
) -> DataFrame:
    """Restage each month in order, publishing it to the report only if the staged table passes its checks.

    Return one row per month and table with its status, failure counts and row count after that month's run.
    """
    _partition_raw_table(warehouse)
    outcomes = []
    for month in TimeWindow.of(first_month, last_month).months():
        request = RunRequest(
            TimeWindow.month(month), start_from="staging", stop_on_failed_checks=True
        )
        result = run(warehouse, request)
        row_counts = dict(warehouse.row_counts(request.tables).collect())
        for name, status in result.statuses.items():
            violation_counts = [
                check.observed
                for check in result.failed_checks
                if check.table_name == name
            ]
            check_metrics = (
                (None, None)
                if status == SKIPPED
                else (len(violation_counts), sum(violation_counts))
            )
            outcomes.append((month, name, status, *check_metrics, row_counts[name]))
    return create_small_dataframe(warehouse.spark, outcomes, TABLE_OUTCOME_SCHEMA)


def _partition_raw_table(warehouse: Warehouse) -> None:
    """Partition adopted raw data once up front to avoid a full scan in every monthly run."""
    warehouse.recover([RAW])
    warehouse.table(RAW).take_in_adopted()


def _build_log_entry(warehouse: Warehouse, month: date, result: RunResult) -> DataFrame:
    files_loaded = sum(file.status == LOADED for file in result.files)
    values = (
        lit(month),
        lit(files_loaded),
        lit(len(result.files) - files_loaded),
        (
            audit_files(warehouse.spark, result.files)
            .agg(F.sum("row_count"))
            .first()[0]
            if files_loaded
            else 0
        ),
        *(
            warehouse.table(spec).read().agg(count("*")).scalar()
            for spec in (RAW, STAGED, REPORT)
        ),
        warehouse.table(REPORT).read().agg(F.sum("total_amount")).scalar(),
    )
    columns = [
        lit(value).cast(field.dataType).alias(field.name)
        for value, field in zip(values, RUN_LOG.schema)
    ]
    return warehouse.spark.range(1, numPartitions=1).select(columns)
