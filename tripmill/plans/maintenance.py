"""Warehouse maintenance and export jobs for use between scheduled runs."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, isnull, lit

from tripmill.functions.keys import quoted
from tripmill.functions.times import month_of
from tripmill.operators.columns import replace_nan_with_null
from tripmill.plans.report import daily_report_query
from tripmill.plans.staging import add_rejection_reason, project_staging
from tripmill.plans.tables import RAW, STAGED
from tripmill.runtime import run_concurrently, snapshot
from tripmill.sources.csv_files import read_csv
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.export import MANIFEST_FOLDER, write_csv
from tripmill.warehouse.periods import GRAINS
from tripmill.warehouse.spec import TableSpec
from tripmill.warehouse.table import Table
from tripmill.warehouse.writers import create_replace, create_view, replace_time_window
from tripmill.windows import HISTORY_WINDOW, TimeWindow

LIVE_REPORT = TableSpec("reports.live_trips_report")
REJECTED = TableSpec("quarantine.trips", "pickup_datetime")


def define_live_report(warehouse: Warehouse) -> Table:
    """Create a view of the daily report that always reflects the current staged table."""
    view = warehouse.table(LIVE_REPORT)
    create_view(view, daily_report_query(warehouse.table(STAGED).sql_name))
    return view


def purge_window(table: Table, window: TimeWindow) -> None:
    """Delete the rows whose time column falls within `window`."""
    replace_time_window(table.read().limit(0), table, window)


def stage_with_quarantine(
    warehouse: Warehouse,
    raw_df: DataFrame,
    lookup_df: DataFrame,
    window: TimeWindow = HISTORY_WINDOW,
) -> None:
    """Stage `window` from `raw_df` and overwrite the quarantine table with all other rows and their reasons."""
    with snapshot(add_rejection_reason(raw_df, window)) as df:
        valid_df = project_staging(df.filter(isnull("reason")), lookup_df)
        invalid_df = df.filter(isnotnull("reason"))
        write_tasks = [
            partial(replace_time_window, valid_df, warehouse.table(STAGED), window),
            partial(create_replace, invalid_df, warehouse.table(REJECTED)),
        ]
        run_concurrently(warehouse.spark, write_tasks)


def collapse_duplicates(raw_df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in load time, recording the first and last load times and a `copies` count.

    Previously deduplicated rows contribute their existing counts, so the operation is idempotent.
    """
    first_load_time = col("extracted_at")
    copies = lit(1)
    if "copies" in raw_df.columns:
        first_load_time = coalesce("first_extracted_at", first_load_time)
        copies = coalesce("copies", copies)
    columns = [
        quoted(name)
        for name in raw_df.columns
        if name not in ("first_extracted_at", "copies")
    ]
    return (
        replace_nan_with_null(raw_df)
        .groupBy([name for name in columns if name != quoted("extracted_at")])
        .agg(
            F.max("extracted_at").alias("extracted_at"),
            F.min(first_load_time).alias("first_extracted_at"),
            F.sum(copies).alias("copies"),
        )
        .select(*columns, "first_extracted_at", "copies")
    )


def compact_raw(warehouse: Warehouse, window: TimeWindow | None = None) -> None:
    """Deduplicate rows reloaded by reruns, in the whole raw table or in the partitions of `window`.

    Staging produces the same trips afterwards, and an interruption at any point loses no data. A table with
    adopted files is always compacted in full, which also partitions the rows from those files.
    """
    raw_table = warehouse.table(RAW)
    raw_table.recover()
    if not raw_table.exists():
        return
    if window is None or raw_table.has_adopted_files():
        raw_table.redefine(collapse_duplicates(raw_table.read()), keep_grain=True)
    else:
        periods = raw_table.periods(window)
        deduplicated_df = collapse_duplicates(raw_table.read(periods))
        raw_table.add_columns(deduplicated_df.schema)
        raw_table.rewrite(deduplicated_df, periods)


def change_grain(warehouse: Warehouse, name: str, grain: str) -> None:
    """Repartition a stored table by `day` or `month`, preserving its rows and definition.

    Writes overwrite whole partitions, so a daily grain suits tables with oversized monthly partitions or streaming
    updates. The table is rewritten once, unless it already has that grain, and an interruption loses no data.
    """
    if grain not in GRAINS:
        raise ValueError(f"The grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    spec = replace(warehouse.definition(name), grain=grain)
    warehouse.recover([spec])
    table = warehouse.built(spec)
    if not spec.time_column:
        raise ValueError(f"{name} has no time column to be partitioned by")
    if table.grain != GRAINS[grain]:
        table.redefine(table.read())


def export_staged(staged_df: DataFrame, path: str) -> DataFrame:
    """Export staged trips to `path` as compressed CSV, partitioned by month, and return the manifest.

    The manifest is computed by reading the exported files back and is stored alongside them.
    """
    spark = staged_df.sparkSession
    write_csv(
        staged_df.withColumn("pickup_month", month_of("pickup_datetime")),
        path,
        folder_by="pickup_month",
    )
    manifest_df = (
        read_csv(spark, path, staged_df.schema)
        .groupBy(
            month_of("pickup_datetime").alias("pickup_month"),
            "taxi_type",
            "payment_type_name",
        )
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("trip_distance")).alias("null_distance_rows"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    manifest_df.write.parquet(f"{path}/{MANIFEST_FOLDER}/parts")
    return spark.read.schema(manifest_df.schema).parquet(
        f"{path}/{MANIFEST_FOLDER}/parts"
    )
