"""Strategies for writing a batch to a warehouse table.

Every strategy creates the table on first use and matches columns by name. All except `write_append`
are idempotent, so a failed write can simply be retried.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    first,
    isnotnull,
    lead,
    lit,
    raise_error,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from tripmill.functions.keys import quoted
from tripmill.functions.times import date_of, is_on_days
from tripmill.operators.dedup import deduplicate
from tripmill.operators.joins import broadcast_if_small, join_null_safe
from tripmill.runtime import estimate_input_bytes, materialize, snapshot
from tripmill.warehouse.periods import Period, PeriodObserver
from tripmill.warehouse.table import BatchRefused, Table, align_to_schema
from tripmill.windows import TimeWindow

# A batch is a bulk load if it reaches both this size and this fraction of the size of its target partitions.
BULK_BYTES = 2**17
BULK_SHARE = 0.1

MAX_SMALL_FILES = 64
SMALL_FILE_BYTES = 4 * 2**20


def write_append(rows: DataFrame, table: Table) -> None:
    """Append `rows` with schema evolution: add new columns and widen undeclared ones as needed."""
    table.recover()
    table.create(rows.schema)
    table.widen_columns(rows.schema)
    table.add_columns(rows.schema)
    table.append(rows)


def create_replace(rows: DataFrame, table: Table) -> None:
    """Create or replace the table with the data and schema of `rows`."""
    table.recover()
    if table.exists():
        table.redefine(rows)
    else:
        write_append(rows, table)


def truncate_insert(rows: DataFrame, table: Table) -> None:
    """Replace all data in the table with `rows`, preserving the table schema."""
    rows = _prepare_write(table, rows)
    table.overwrite(rows, table.periods())


def replace_time_window(rows: DataFrame, table: Table, window: TimeWindow) -> None:
    """Replace the existing rows in `window` with `rows`, which must all fall within it.

    An empty batch clears the window. Existing rows with a null time are preserved.
    """
    in_window = window.contains(table.time_column)
    full_days = [day for day in window.days() if window.covers(TimeWindow.day(day))]
    _replace_where(
        rows, table, in_window, window.days(), full_days, f"the window {window}"
    )


def replace_date_window(rows: DataFrame, table: Table, window: TimeWindow) -> None:
    """Like `replace_time_window`, but for daily tables: fully replace every day that overlaps `window`."""
    replace_time_window(rows, table, window.whole_days())


def replace_days(rows: DataFrame, table: Table, days: Collection[date]) -> None:
    """Like `replace_time_window`, but for days that need not be contiguous."""
    condition = is_on_days(table.time_column, days)
    _replace_where(rows, table, condition, days, days, "the days to replace")


def delete_where(
    table: Table, condition: Column, periods: Collection[Period] | None = None
) -> None:
    """Delete the rows where `condition` is true, optionally only in `periods`.

    Only periods that contain matching rows are rewritten.
    """
    table.recover()
    matched_periods = (
        table.periods_of(table.read(periods).filter(condition))
        if table.exists()
        else set()
    )
    keep_condition = ~condition.eqNullSafe(True)
    if matched_periods and table.has_adopted_files():
        table.redefine(table.read().filter(keep_condition), keep_grain=True)
    elif matched_periods:
        table.rewrite(
            table.read(matched_periods).filter(keep_condition), matched_periods
        )


def delete_insert(rows: DataFrame, table: Table, key: Sequence[str] = ()) -> None:
    """Delete existing rows that match `rows` on `key` (null-safe, default: the time column), then insert `rows`."""
    key = key or [table.time_column]
    rows = _prepare_write(table, rows)
    observer = PeriodObserver(table.align(rows), table.period())
    # Materialize the distinct keys separately so their size estimate allows a broadcast even for a large batch.
    with snapshot(observer.rows, table.spark) as batch_df, snapshot(
        batch_df.select(*key).distinct()
    ) as keys_df:
        _replace_matches(batch_df, table, keys_df, observer.periods())


def merge_upsert(
    rows: DataFrame, table: Table, primary_key: Sequence[str] = ()
) -> None:
    """Upsert `rows` on `primary_key` (default: the table's primary key), replacing matched rows in full.

    Key matching is null-safe. A batch with duplicate keys is rejected because the update would be ambiguous.
    """
    primary_key = (
        primary_key or table.spec.primary_key or table.stored_spec().primary_key
    )
    if not primary_key:
        raise ValueError(f"{table.name} declares no primary key to merge by")
    rows = _prepare_write(table, rows)
    value_columns = [
        quoted(name) for name in table.schema.names if name not in primary_key
    ]
    agg_exprs = [
        "count(*) AS _rows",
        *(f"first({name}) AS {name}" for name in value_columns),
    ]
    aggregated_df = table.align(rows).groupBy(*primary_key).agg(*map(expr, agg_exprs))
    observer = PeriodObserver(aggregated_df, table.period(), repeated=expr("_rows > 1"))
    with snapshot(observer.rows.drop("_rows"), table.spark) as batch_df:
        if observer.periods("repeated"):
            raise BatchRefused(_format_duplicate_key_error(table, primary_key))
        _replace_matches(
            batch_df, table, batch_df.select(*primary_key), observer.periods()
        )


def merge_by_precedence(
    rows: DataFrame, table: Table, key: Sequence[str], order_by: Sequence[Column | str]
) -> set[Period]:
    """Merge `rows`, keeping the first existing or new row per `key` by `order_by`. Return the periods in `rows`.

    The result is independent of batch boundaries, arrival order and replays. The key must include the
    table's time column, and `rows` must be deterministic.

    A bulk load is deduplicated together with its target partitions in a single shuffle. For smaller batches,
    a partition is rewritten only if one of its rows is superseded.
    """
    if table.time_column not in key:
        raise ValueError(f"The key must include {table.time_column}")
    rows = _prepare_write(table, rows)
    table.add_columns(rows.schema)
    rows = table.align(rows)
    batch_periods = table.periods_of(rows)
    overlapping_periods = batch_periods & table.periods()
    existing_df = table.read(overlapping_periods)
    if not overlapping_periods:
        table.append(deduplicate(rows, key, order_by))
    elif is_bulk(rows, existing_df):
        table.rewrite(
            deduplicate(existing_df.union(rows), key, order_by), overlapping_periods
        )
    else:
        with snapshot(deduplicate(rows, key, order_by), table.spark) as batch_df:
            _upsert_by_precedence(batch_df, existing_df, table, key, order_by)
    return batch_periods


def bulk_upsert(
    rows: DataFrame,
    table: Table,
    days: Collection[date],
    version_column: str,
    prepare_merge: Callable[[DataFrame], DataFrame],
    order_by: Sequence[Column | str],
    tiebreakers: Sequence[Column | str] | None = None,
) -> set[date]:
    """Upsert the `rows` that are new or rank ahead of the existing row by `order_by`, in a single shuffle.

    The rows must fall on `days`, whose periods are rewritten, and include `version_column`, which is not persisted.
    `prepare_merge` receives them, flagged by `_is_new`, unioned with the existing rows, whose version it fills in.
    It also performs the shuffle, repartitioning in time order on columns that it derives from the primary key.

    Duplicate keys in the batch are allowed only if `tiebreakers` is given, even if empty. They are then
    deduplicated in the same shuffle, ordered by `order_by` and then `tiebreakers`.

    Return the days that changed.
    """
    _prepare_write(table, rows.drop(version_column).limit(0))
    key = table.spec.primary_key
    overlapping_periods = table.periods_on(days) & table.periods()
    batch_df = align_to_schema(
        rows, StructType([*table.schema, rows.schema[version_column]]), table.name
    )
    existing_df = table.read(overlapping_periods).withColumn("_is_new", lit(False))
    combined_df = existing_df.unionByName(
        batch_df.withColumn("_is_new", lit(True)), allowMissingColumns=True
    )
    prepared_df = prepare_merge(combined_df)
    shuffle_keys = [
        name for name in prepared_df.columns if name not in combined_df.columns
    ]
    sort_keys = [*order_by, "_is_new", *(tiebreakers or ())]
    key_window = (
        Window.partitionBy(*key, *shuffle_keys)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    window_columns = {
        "_new_wins": first("_is_new").over(key_window),
        "_new": count_if("_is_new").over(key_window),
    }
    error_message = _format_duplicate_key_error(table, key)
    on_duplicate = raise_error(error_message) if tiebreakers is None else lit(False)
    keep_condition = when(expr("_new_wins AND _new > 1"), on_duplicate).otherwise(
        expr("_is_new = _new_wins")
    )
    merged_df = prepared_df.withColumns(window_columns).filter(keep_condition)
    observer = PeriodObserver(
        merged_df, date_of(table.time_column), changed=col("_is_new")
    )
    with _translate_batch_error(error_message):
        table.rewrite(
            observer.rows.select(*map(quoted, table.schema.names)),
            overlapping_periods,
            gather=False,
        )
    return observer.periods("changed")


def is_bulk(rows: DataFrame, existing_df: DataFrame) -> bool:
    """Return whether `rows` is large enough to justify rewriting `existing_df` without first checking for matches."""
    return is_bulk_size(estimate_input_bytes(rows), existing_df)


def is_bulk_size(size_bytes: int, existing_df: DataFrame) -> bool:
    """Like `is_bulk`, but for a batch with an on-disk size of `size_bytes`."""
    return size_bytes >= max(BULK_BYTES, BULK_SHARE * estimate_input_bytes(existing_df))


def compact_small_files(table: Table, most_files: int = MAX_SMALL_FILES) -> None:
    """Compact the partitions where appends have accumulated more than `most_files` small files."""
    table.recover()
    if not table.exists() or table.has_adopted_files():
        return
    fragmented_periods = {
        period
        for period, files in table.files().items()
        if len(files) > most_files
        and estimate_input_bytes(table.read([period])) < len(files) * SMALL_FILE_BYTES
    }
    if fragmented_periods:
        df = table.read(fragmented_periods).withColumn("_period", table.period())
        table.rewrite(
            df.hint("rebalance", "_period").drop("_period"), fragmented_periods
        )


def create_view(view: Table, query: str) -> None:
    """Create or replace a view. It is not materialized, so it reflects its source tables at query time."""
    view.spark.sql(f"CREATE OR REPLACE VIEW {view.sql_name} AS {query}")


def _prepare_write(table: Table, rows: DataFrame) -> DataFrame:
    """Ensure that the table exists and all its data is in its own partitions, then return the batch.

    The batch is materialized before adopted files are copied in. Otherwise, a batch read from the same
    table would contain the adopted rows twice.
    """
    table.recover()
    table.create(rows.schema)
    if table.has_adopted_files():
        rows = materialize(rows)
        table.take_in_adopted()
    return rows


def _replace_where(
    rows: DataFrame,
    table: Table,
    condition: Column,
    days: Collection[date],
    full_days: Collection[date],
    scope: str,
) -> None:
    """Replace the rows matching `condition`, which must match only rows on `days` and all rows on `full_days`.

    The batch is validated within the write job, which avoids an extra scan and fails before anything is committed.
    """
    rows = _prepare_write(table, rows)
    target_periods = table.periods_on(days)
    overlapping_periods = target_periods & table.periods()
    partial_periods = table.periods_on(
        table.days_in(overlapping_periods) - set(full_days)
    )
    error_message = f"The batch for {table.name} has rows outside {scope}"
    time_col = table.time_column
    batch_df = table.align(rows).withColumn(
        time_col, when(condition, col(time_col)).otherwise(raise_error(error_message))
    )
    with _translate_batch_error(error_message):
        if partial_periods:
            table.rewrite(
                table.read(partial_periods).filter(~condition).union(batch_df),
                overlapping_periods,
            )
        else:
            table.overwrite(
                batch_df, overlapping_periods, gather=len(target_periods) > 1
            )


def _format_duplicate_key_error(table: Table, key: Sequence[str]) -> str:
    return f"The batch for {table.name} repeats a value of ({', '.join(key)})"


@contextmanager
def _translate_batch_error(refusal: str) -> Iterator[None]:
    """Re-raise a Spark error as `BatchRefused` if its message contains `refusal`."""
    try:
        yield
    except PySparkException as error:
        if refusal in str(error):
            raise BatchRefused(refusal) from error
        raise


def _replace_matches(
    batch_df: DataFrame, table: Table, keys_df: DataFrame, batch_periods: set[Period]
) -> None:
    """Replace the rows matching `keys_df` with the batch, scanning only key columns to find the periods to rewrite."""
    if not batch_periods:
        return
    candidate_periods = (
        table.periods() & batch_periods
        if table.spec.time_column in keys_df.columns
        else table.periods()
    )
    matched_df = join_null_safe(
        table.read(candidate_periods),
        broadcast_if_small(keys_df),
        keys_df.columns,
        "left_semi",
    )
    _delete_and_insert(
        batch_df,
        table,
        keys_df,
        table.periods_of(matched_df) if candidate_periods else set(),
    )


def _upsert_by_precedence(
    batch_df: DataFrame,
    existing_df: DataFrame,
    table: Table,
    key: Sequence[str],
    order_by: Sequence[Column | str],
) -> None:
    """Upsert the rows of `batch_df` that have no match in `existing_df` or rank ahead of their match."""
    matched_df = join_null_safe(
        existing_df, broadcast_if_small(batch_df.select(*key)), key, "left_semi"
    )
    key_window = Window.partitionBy(*key).orderBy(*order_by, "_is_new")
    top_ranked_df = (
        matched_df.withColumn("_is_new", lit(False))
        .union(batch_df.withColumn("_is_new", lit(True)))
        .withColumns(
            {
                "_place": row_number().over(key_window),
                "_beaten": lead("_is_new").over(key_window),
            }
        )
        .filter("_is_new AND _place = 1")
    )
    observer = PeriodObserver(
        top_ranked_df, table.period(), displacing=isnotnull("_beaten")
    )
    with snapshot(observer.rows.drop("_is_new", "_place", "_beaten")) as upserts_df:
        if observer.periods():
            _delete_and_insert(
                upserts_df,
                table,
                upserts_df.select(*key),
                observer.periods("displacing"),
            )


def _delete_and_insert(
    batch_df: DataFrame, table: Table, keys_df: DataFrame, matched_periods: set[Period]
) -> None:
    """Delete the rows matching `keys_df` from `matched_periods` and insert the batch."""
    if matched_periods:
        unmatched_df = join_null_safe(
            table.read(matched_periods),
            broadcast_if_small(keys_df),
            keys_df.columns,
            "left_anti",
        )
        table.rewrite(unmatched_df.unionByName(batch_df), matched_periods)
    else:
        table.append(batch_df)
