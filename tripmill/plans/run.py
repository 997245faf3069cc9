"""Pipeline orchestration: build and check the lookup and raw trips, then the staged trips, then the report."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from itertools import chain, groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row

from tripmill.operators.checks import Check, SqlCheck
from tripmill.plans.checking import evaluate_checks, record_checks
from tripmill.plans.ingestion import ingest_trips
from tripmill.plans.report import daily_report, build_warehouse_report
from tripmill.plans.staging import stage_warehouse_trips, stage_trips
from tripmill.plans.tables import CORE_TABLES, LOOKUP, RAW, REPORT, STAGED
from tripmill.runtime import background, run_concurrently
from tripmill.sources.lookups import load_seed, build_default_lookup
from tripmill.sources.monthly import TAXI_TYPES, MonthlyFile
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.spec import TableSpec
from tripmill.warehouse.table import Table
from tripmill.warehouse.writers import (
    create_replace,
    replace_date_window,
    replace_time_window,
)
from tripmill.windows import HISTORY_WINDOW, TimeWindow

log = logging.getLogger(__name__)

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

# The tables to build, keyed by starting layer.
STARTING_POINTS = {
    "sources": CORE_TABLES,
    "lookup": (LOOKUP, STAGED, REPORT),
    "ingestion": (RAW, STAGED, REPORT),
    "staging": (STAGED, REPORT),
    "report": (REPORT,),
}


@dataclass(frozen=True)
class Sources:
    """External inputs for a pipeline run.

    `payment_lookup` is a CSV file path or a DataFrame. If omitted, the stored lookup is retained, and a
    new warehouse is seeded with the default codes.
    """

    trips_folder: str | None = None
    payment_lookup: str | DataFrame | None = None


@dataclass(frozen=True)
class RunRequest:
    """Configuration for a pipeline run.

    Attributes:
        window: The pickup time range to replace. Files are loaded for each of its months, including the end month.
        taxi_types: The taxi types to ingest. Downstream layers always process all types.
        run_time: The load timestamp assigned to new raw rows. Determines precedence when deduplicating trips.
        start_from: The first layer to build; one of `STARTING_POINTS`.
        downstream: Whether to build the tables that depend on that layer as well.
        full_refresh: Rebuild the tables from scratch, including their definitions.
        checks_only: Recheck all rows of the stored tables without writing anything.
        stop_on_failed_checks: Skip the remaining tables once a check fails. Completed writes are not rolled back.
        check_window_only: Check only rows in the window, so that older violations do not fail the run.
        extra_checks: User-defined checks, keyed by table name. They are treated the same as declared checks.
    """

    window: TimeWindow = HISTORY_WINDOW
    taxi_types: Sequence[str] = TAXI_TYPES
    run_time: datetime = field(default_factory=datetime.now)
    start_from: str = "sources"
    downstream: bool = True
    full_refresh: bool = False
    checks_only: bool = False
    stop_on_failed_checks: bool = False
    check_window_only: bool = False
    extra_checks: Mapping[str, Sequence[Check | SqlCheck]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.start_from not in STARTING_POINTS:
            raise ValueError(
                f"A run starts from one of {', '.join(STARTING_POINTS)}, not {self.start_from!r}"
            )
        if unknown_tables := self.extra_checks.keys() - {
            spec.name for spec in CORE_TABLES
        }:
            raise ValueError(
                f"A run does not check {', '.join(sorted(unknown_tables))}"
            )

    @property
    def tables(self) -> tuple[TableSpec, ...]:
        """The tables to build or check, in order."""
        tables = STARTING_POINTS[self.start_from]
        if self.downstream:
            return tables
        return (LOOKUP, RAW) if self.start_from == "sources" else tables[:1]


@dataclass(frozen=True)
class RunResult:
    """The outcome of a run for each requested file, check and table."""

    files: list[MonthlyFile]
    checks: list[Row]
    statuses: dict[str, str]

    @property
    def failed_checks(self) -> list[Row]:
        """The results of the checks that failed."""
        return [check for check in self.checks if not check.passed]


def run(
    warehouse: Warehouse, request: RunRequest, sources: Sources | None = None
) -> RunResult:
    """Build the requested tables layer by layer, running and recording each table's checks after it is written.

    Tables in the same layer are built concurrently. Unless `stop_on_failed_checks` is set, their checks run
    while the next layer is being built.

    A run interrupted at any point can be retried with the same arguments. The retry may append its files
    to the raw table again, but the duplicates do not affect downstream tables.
    """
    if not request.checks_only:
        warehouse.recover(CORE_TABLES)
    files, check_futures = [], {}
    with background(warehouse.spark) as submit:
        for layer, layer_specs in groupby(request.tables, attrgetter("layer")):
            if request.stop_on_failed_checks and any(
                _status(future.result()) == FAILED for future in check_futures.values()
            ):
                log.warning("Stopping before the %s layer after a failed check", layer)
                break
            specs = list(layer_specs)
            if not request.checks_only:
                build_tasks = [
                    partial(
                        _build_table, warehouse, spec, request, sources or Sources()
                    )
                    for spec in specs
                ]
                files += chain(*run_concurrently(warehouse.spark, build_tasks))
            check_futures |= {
                spec: submit(_run_table_checks, warehouse, spec, request)
                for spec in specs
            }
    return RunResult(
        files,
        [result for future in check_futures.values() for result in future.result()],
        {
            spec.name: (
                _status(check_futures[spec].result())
                if spec in check_futures
                else SKIPPED
            )
            for spec in request.tables
        },
    )


def _status(results: list[Row]) -> str:
    return PASSED if all(result.passed for result in results) else FAILED


def _build_table(
    warehouse: Warehouse, spec: TableSpec, request: RunRequest, sources: Sources
) -> list[MonthlyFile]:
    """Build one table and return the source files requested for it, if any."""
    log.info("Building %s for %s", spec.name, request.window)
    table = warehouse.table(spec)
    window = request.window
    if spec == RAW:
        if sources.trips_folder is None:
            raise ValueError("Ingestion needs the folder of the trip files")
        return ingest_trips(
            warehouse,
            sources.trips_folder,
            window,
            request.run_time,
            request.taxi_types,
            request.full_refresh,
        )
    if spec == LOOKUP:
        _load_lookup(table, sources.payment_lookup)
        return []

    if spec == STAGED:
        raw_df = warehouse.built(RAW).read_window(window)
        if request.full_refresh:
            create_replace(
                stage_trips(raw_df, warehouse.built(LOOKUP).read(), window), table
            )
        else:
            replace_time_window(
                stage_warehouse_trips(warehouse, raw_df, window), table, window
            )
        return []

    staged_df = warehouse.built(STAGED).read_window(window.whole_days())
    if request.full_refresh:
        create_replace(daily_report(staged_df), table)
    else:
        replace_date_window(build_warehouse_report(warehouse, staged_df), table, window)
    return []


def _load_lookup(table: Table, source: str | DataFrame | None) -> None:
    if isinstance(source, DataFrame):
        create_replace(source, table)
    elif source is not None:
        create_replace(load_seed(table.spark, source), table)
    elif not table.exists():
        create_replace(build_default_lookup(table.spark), table)


def _run_table_checks(
    warehouse: Warehouse, spec: TableSpec, request: RunRequest
) -> list[Row]:
    check_window = request.window.whole_days() if request.check_window_only else None
    extra_checks = request.extra_checks.get(spec.name, ())
    results = evaluate_checks(
        warehouse, spec, extra_checks, check_window, afresh=request.checks_only
    )
    if not request.checks_only:
        record_checks(warehouse, results, request.run_time, request.window)
    return results
