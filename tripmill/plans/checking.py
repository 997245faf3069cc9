"""Run a table's declared data quality checks against its stored rows and log the results."""

import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import repeat

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, count_if, expr, lit
from pyspark.sql.types import StructType

from tripmill.operators.checks import (
    Check,
    RowCheck,
    SqlCheck,
    run_checks,
    run_sql_checks,
)
from tripmill.operators.columns import union_by_name
from tripmill.runtime import create_small_dataframe
from tripmill.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, schema_of
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.spec import TableSpec
from tripmill.warehouse.table import Table
from tripmill.warehouse.writers import write_append
from tripmill.windows import TimeWindow

log = logging.getLogger(__name__)

COUNTS_FOLDER = "_check_counts"

CHECK_RESULT_SCHEMA = schema_of(
    table_name=STRING,
    column_name=STRING,
    check_name=STRING,
    observed=BIGINT,
    expected=BIGINT,
    passed=BOOLEAN,
)
RUN_METADATA_SCHEMA = schema_of(
    run_time=TIMESTAMP, window_start=TIMESTAMP, window_end=TIMESTAMP
)
CHECK_LOG = TableSpec(
    "operations.check_results",
    schema=StructType(RUN_METADATA_SCHEMA.fields + CHECK_RESULT_SCHEMA.fields),
)


def evaluate_checks(
    warehouse: Warehouse,
    spec: TableSpec,
    extra_checks: Sequence[Check | SqlCheck] = (),
    within: TimeWindow | None = None,
    afresh: bool = False,
) -> list[Row]:
    """Run a table's checks and any `extra_checks`, log failures, and return rows of `CHECK_RESULT_SCHEMA`.

    Row-level checks cover the whole table but scan only the partitions that changed since their last run, unless
    `afresh` forces a full scan. `within` restricts column checks to a time window. Raises an error if the table
    does not exist, so that a missing table cannot pass its checks.
    """
    if not (checks := [*spec.checks, *extra_checks]):
        return []
    table, results, result_dfs = warehouse.built(spec), [], []
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    if (
        row_checks
        and table.grain
        and not (afresh or within or table.has_adopted_files())
    ):
        results = _evaluate_checks_incrementally(warehouse, table, row_checks)
        checks = [check for check in checks if check not in row_checks]
    if column_checks := [check for check in checks if not isinstance(check, SqlCheck)]:
        df = table.read_window(within) if within and spec.time_column else table.read()
        result_dfs.append(run_checks(df, spec.name, column_checks))
    for check in (check for check in checks if isinstance(check, SqlCheck)):
        label_columns = (
            lit(spec.name).alias("table_name"),
            lit(check.column).alias("column_name"),
        )
        result_dfs.append(
            run_sql_checks(warehouse.sql, [check]).select(*label_columns, "*")
        )
    results += union_by_name(result_dfs).collect() if result_dfs else []
    for failed in (result for result in results if not result.passed):
        log.warning(
            "%s.%s fails %s: %s found",
            spec.name,
            failed.column_name,
            failed.check_name,
            failed.observed,
        )
    return results


def record_checks(
    warehouse: Warehouse,
    results: Sequence[Row],
    run_time: datetime | None = None,
    window: TimeWindow | None = None,
) -> None:
    """Append results to the check log with their run time (defaults to now) and optional window."""
    if results:
        run_metadata = (
            run_time or datetime.now(),
            window and window.start,
            window and window.end,
        )
        log_df = create_small_dataframe(
            warehouse.spark,
            [(*run_metadata, *row) for row in results],
            CHECK_LOG.schema,
        )
        write_append(log_df, warehouse.table(CHECK_LOG))


def write_checked(
    warehouse: Warehouse,
    spec: TableSpec,
    write_fn: Callable[[DataFrame, Table], None],
    df: DataFrame,
    run_time: datetime | None = None,
    window: TimeWindow | None = None,
) -> list[Row]:
    """Write `df` with `write_fn`, then run and record checks on the whole table. Failures do not trigger a rollback."""
    write_fn(df, warehouse.table(spec))
    results = evaluate_checks(warehouse, spec)
    record_checks(warehouse, results, run_time, window)
    return results


def _evaluate_checks_incrementally(
    warehouse: Warehouse, table: Table, checks: Sequence[RowCheck]
) -> list[Row]:
    """Sum violation counts cached by partition fingerprint, scanning only the partitions with a cache miss."""
    cache_folder = warehouse.root.child(COUNTS_FOLDER)
    predicates = [check.broken for check in checks]
    cached_counts = json.loads(cache_folder.read_text(table.name) or "{}")
    fingerprints = table.fingerprints()
    counts = {
        period: cached_counts.get(fingerprint, {})
        for period, fingerprint in fingerprints.items()
    }
    if stale_periods := [
        period for period in counts if not counts[period].keys() >= set(predicates)
    ]:
        violations = array(*(count_if(expr(pred)) for pred in predicates))
        new_counts = dict(
            table.read(stale_periods).groupBy(table.period()).agg(violations).collect()
        )
        counts |= {
            period: dict(zip(predicates, new_counts.get(period, repeat(0))))
            for period in stale_periods
        }
        cache_folder.update_text(
            table.name,
            json.dumps({fingerprints[period]: counts[period] for period in counts}),
        )
    make_row = Row(*CHECK_RESULT_SCHEMA.names)
    totals = [sum(c[pred] for c in counts.values()) for pred in predicates]
    return [
        make_row(table.name, check.column, check.name, total, 0, not total)
        for check, total in zip(checks, totals)
    ]
