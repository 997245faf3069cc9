"""A Parquet table in the Spark catalog, partitioned by the month or day of its time column."""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Collection
from contextlib import AbstractContextManager, nullcontext
from datetime import date
from functools import partial
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, ifnull, lit
from pyspark.sql.types import StructField, StructType

from tripmill.folders import Folder, TempFolder
from tripmill.functions.keys import quoted
from tripmill.functions.times import date_of, is_on_days
from tripmill.operators.columns import common_type, conform_schema, can_safely_cast
from tripmill.runtime import (
    BYTES_PER_TASK,
    PARQUET_OPTIONS,
    run_concurrently,
    estimate_input_bytes,
    create_small_dataframe,
    small_splits,
)
from tripmill.warehouse.periods import Grain, Period, PeriodObserver, detect_grain
from tripmill.warehouse.spec import TableSpec
from tripmill.windows import TimeWindow

log = logging.getLogger(__name__)

# Called with the table name and the stage a write has reached: "appended", "prepared", "cleared" or "replaced".
WriteListener = Callable[[str, str], None]

ADOPTED_FILE = "_adopted.json"
ADOPTED_PERIODS_FILE = "_adopted_periods.json"
DEFINITIONS_FOLDER = "_definitions"

# Each rewrite has its own staging directory and writes one of these marker files there after each step.
REWRITES_FOLDER = "_rewrites"
PREPARED_FILE = "prepared.json"
CLEARED_FILE = "cleared"
FINISHED_FILE = "finished"

# Up to this many partitions are cleared with one small job each.
FEW_PARTITIONS = 2


class BatchRefused(ValueError):
    """Raised when a batch violates a constraint of the table or write strategy. The table is left unchanged."""


class Table:
    """Reads and partition-level writes for a single table. Concurrent writers are not supported.

    Jobs should write through the strategies in `writers` instead of using this class directly.
    """

    def __init__(
        self,
        spec: TableSpec,
        root: Folder,
        prefix: str,
        grain: Grain,
        listener: WriteListener,
    ) -> None:
        layer, short_name = spec.name.split(".")
        self.spark = root.spark
        self.spec = spec
        self.name = spec.name
        self.sql_name = f"{quoted(prefix + layer)}.{quoted(short_name)}"
        self.folder = root.child(f"{layer}/{short_name}")
        self._rewrites = root.child(f"{REWRITES_FOLDER}/{spec.name}")
        self._definitions = root.child(DEFINITIONS_FOLDER)
        self._new_grain = grain if spec.time_column else None
        self._notify = listener
        self._looked_up: DataFrame | None = None

    def exists(self) -> bool:
        """Return whether the table exists, registering it first if it is in storage but not in the catalog.

        Every read and write calls this first, so it also invalidates the cached catalog lookup.
        """
        self._looked_up = None
        if self.spark.catalog.tableExists(self.sql_name):
            return True
        layout = self._stored_layout()
        if layout:
            self._register(*layout)
        return layout is not None

    @property
    def schema(self) -> StructType:
        """The table schema, excluding the partition column."""
        return _drop_hidden_fields(self._partitions.schema)

    @property
    def grain(self) -> Grain | None:
        """The grain of the stored partitions, or None if the table is not partitioned."""
        return detect_grain(self._partitions.columns)

    @property
    def time_column(self) -> str:
        """The time column that partition values are derived from."""
        if column := self.spec.time_column or self.stored_spec().time_column:
            return column
        raise ValueError(f"The spec of {self.name} names no time column")

    def has_adopted_files(self) -> bool:
        """Return whether the table still references external files registered by `adopt`."""
        return self._adoption() is not None

    def period(self) -> Column:
        """Return an expression for each row's partition period."""
        grain = self.grain
        return grain.period_of(self.time_column) if grain else expr("date(NULL)")

    def periods(self, window: TimeWindow | None = None) -> set[Period]:
        """Return the periods that have a partition, optionally only those overlapping `window`. Opens no files."""
        grain = self.grain
        if not grain:
            return {None}
        existing_periods = grain.periods_among(self.folder.names())
        return (
            grain.overlapping(existing_periods, window) if window else existing_periods
        )

    def files(self) -> dict[Period, list[str]]:
        """Return the sorted file paths for each period that has files, excluding adopted files."""
        files_by_period = defaultdict(list)
        grain = self.grain
        for path in sorted(self._partitions.inputFiles()):
            files_by_period[
                grain.period_named(path.split("/")[-2]) if grain else None
            ].append(path)
        return dict(files_by_period)

    def fingerprints(self) -> dict[Period, str]:
        """Return a hash of each period's file paths, which changes whenever a file is added or replaced."""
        return {
            period: sha256(" ".join(paths).encode()).hexdigest()
            for period, paths in self.files().items()
        }

    def periods_of(self, df: DataFrame) -> set[Period]:
        """Return the distinct periods in `df`. Safe to collect, as there is at most one per day or month."""
        return {row[0] for row in df.select(self.period()).distinct().collect()}

    def periods_on(self, days: Collection[date]) -> set[Period]:
        """Return the periods that contain the given days."""
        grain = self.grain
        return {grain.period_on(day) if grain else None for day in days}

    def days_in(self, periods: Collection[Period]) -> set[date]:
        """Return all days in the given periods."""
        return {
            day for period in periods if period for day in self.grain.days_of(period)
        }

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read the table, optionally filtered to `periods`. A missing table with a declared schema reads as empty."""
        if not self.exists():
            return self._no_rows()
        df = self._scan(periods)
        return (
            self._belonging_in(df, periods)
            if periods is not None and self.has_adopted_files()
            else df
        )

    def read_around(self, window: TimeWindow | None) -> DataFrame:
        """Read the table, pruning partitions and adopted files entirely outside `window`. Applies no row filter."""
        if not self.exists():
            return self._no_rows()
        grain = window and self.grain
        return self._scan(
            grain
            and grain.overlapping(
                {*self.periods(), *(self._adopted_files() or ())}, window
            )
        )

    def read_window(self, window: TimeWindow) -> DataFrame:
        """Read the rows whose time falls in `window`, with partition pruning."""
        return self.read_around(window).filter(window.contains(self.time_column))

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the rows whose time falls on one of `days`, with partition pruning."""
        df = self._scan(self.periods_on(days)) if self.exists() else self._no_rows()
        return df.filter(is_on_days(self.time_column, days))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist, and persist its spec."""
        if not self.exists():
            self._register(schema, self._new_grain)
        self._store_definition()

    def stored_spec(self) -> TableSpec:
        """Return the most recently persisted spec, or a name-only spec if there is none."""
        spec_json = self._definitions.read_text(f"{self.name}.json")
        return (
            TableSpec.from_json(json.loads(spec_json))
            if spec_json
            else TableSpec(self.name)
        )

    def adopt(self, *paths: str, schema: StructType | None = None) -> None:
        """Create the table over external Parquet files without copying or modifying them.

        Appends go to the table's own partitions. The first write that replaces rows also copies the adopted rows
        there. Until then, SQL queries see them only through `Warehouse.sql`. The time column is scanned once here
        to index the periods in each file, so that window reads can skip irrelevant files.
        """
        if self.exists():
            raise ValueError(f"{self.name} exists already")
        sources = [Folder(self.spark, path) for path in paths]
        if any(source.overlaps(self.folder) for source in sources):
            raise ValueError(
                f"{self.name} can only adopt files that lie apart from its own"
            )
        schema = schema or self.spark.read.parquet(*paths).schema
        source_types = {field.name: field.dataType for field in schema}
        if missing_fields := [
            field
            for field in self.spec.schema or ()
            if source_types.get(field.name) != field.dataType
        ]:
            raise ValueError(
                f"The files lack these columns of {self.name}: {_to_ddl(missing_fields)}"
            )
        manifest = {
            "paths": [source.path for source in sources],
            **_serialize_layout(schema, self._new_grain),
        }
        if self._new_grain:
            self._note_adopted_files(
                self.spark.read.schema(schema).parquet(*paths), self._new_grain
            )
        self.folder.write_text(ADOPTED_FILE, json.dumps(manifest))
        self._register(schema, self._new_grain)
        self._store_definition()

    def take_in_adopted(self) -> None:
        """Copy any adopted rows into the table's own partitions."""
        if self.has_adopted_files() and self.exists():
            self.redefine(self.read(), keep_grain=True)

    def add_columns(self, schema: StructType) -> None:
        """Add the columns in `schema` that are missing from the table. They are null for existing rows."""
        existing_names = {name.lower() for name in self.schema.names}
        new_fields = [
            field for field in schema if field.name.lower() not in existing_names
        ]
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD COLUMNS ({_to_ddl(new_fields)})"
            )
            self._looked_up = None

    def widen_columns(self, schema: StructType) -> None:
        """Widen undeclared columns to fit their types in `schema`. Rewrites the table if any type changes."""
        declared_names = {
            field.name.lower()
            for field in self.spec.schema or self.stored_spec().schema or ()
        }
        source_types = {
            field.name.lower(): field.dataType
            for field in schema
            if field.name.lower() not in declared_names
        }
        widened_fields = [
            StructField(field.name, common_type([field.dataType, source_type]))
            for field in self.schema
            if not can_safely_cast(
                source_type := source_types.get(field.name.lower(), field.dataType),
                field.dataType,
            )
        ]
        if widened_fields:
            log.warning("Rewriting %s to widen %s", self.name, _to_ddl(widened_fields))
            columns = map(quoted, self.schema.names)
            self.redefine(
                conform_schema(self.read(), StructType(widened_fields)).select(
                    *columns
                ),
                keep_grain=True,
            )

    def align(self, df: DataFrame) -> DataFrame:
        """Align `df` to the table schema. See `align_to_schema`."""
        return align_to_schema(df, self.schema, self.name)

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files. If the job fails, none of them become visible."""
        self._insert(self._laid_out(self.align(df), self.grain), overwrite=False)
        self._notify(self.name, "appended")

    def append_to_periods(self, df: DataFrame) -> set[Period]:
        """Append `df` to a partitioned table and return the periods written, without an extra scan."""
        observer = PeriodObserver(
            self._laid_out(self.align(df), self.grain), col(self.grain.column)
        )
        self._insert(observer.rows, overwrite=False)
        self._notify(self.name, "appended")
        return observer.periods()

    def overwrite(
        self, df: DataFrame, periods: Collection[Period], gather: bool = True
    ) -> None:
        """Overwrite `periods`, and any other period present in `df`, with the rows of `df`.

        Spark commits the partitions only after all are written, so a failed job changes nothing. If the
        commit itself is interrupted, the write must be retried, so `df` must not be derived from the
        partitions it replaces. Use `rewrite` in that case.

        Pass `gather=False` to avoid a shuffle when all rows fall in a single period.
        """
        grain = self.grain
        if not grain:
            self.rewrite(df, periods)
            return
        observer = PeriodObserver(
            self._laid_out(self.align(df), grain, gather), col(grain.column)
        )
        self._insert(observer.rows, overwrite=True)
        self._notify(self.name, "cleared")
        # Dynamic partition overwrite skips partitions with no incoming rows, so clear those explicitly.
        self._clear(set(periods) - observer.periods())
        self._notify(self.name, "replaced")

    def rewrite(
        self, df: DataFrame, periods: Collection[Period], gather: bool = True
    ) -> None:
        """Clear `periods` and insert `df`, which may be derived from them. An interrupted write loses no data.

        The rows are written once to a staging directory, followed by a manifest of what they replace. After that,
        files are only moved, apart from one small copy per partition, and `recover` can complete the write.

        Pass `gather=False` to avoid a shuffle when `df` is already partitioned by time.
        """
        is_full_rewrite = self.grain and self.periods() <= set(periods)
        self._exchange(
            self.align(df), self.grain, None if is_full_rewrite else periods, gather
        )

    def redefine(self, df: DataFrame, keep_grain: bool = False) -> None:
        """Rewrite the whole table with the data and schema of `df`, dropping references to adopted files."""
        self._exchange(df, self.grain if keep_grain else self._new_grain, None)
        self._store_definition(even_if_bare=not keep_grain)

    def recover(self) -> None:
        """Complete any rewrite that an earlier run staged but did not finish."""
        for name in self._rewrites.names():
            staging_dir = self._rewrites.child(name)
            markers = staging_dir.names()
            if PREPARED_FILE in markers and FINISHED_FILE not in markers:
                log.warning(
                    "Finishing the interrupted rewrite of %s from %s",
                    self.name,
                    staging_dir.path,
                )
                self._finish(staging_dir)

    @property
    def _partitions(self) -> DataFrame:
        """The catalog table, including its partition column."""
        if self._looked_up is None:
            self._looked_up = self.spark.table(self.sql_name)
        return self._looked_up

    def _adoption(self) -> dict | None:
        manifest_json = self.folder.read_text(ADOPTED_FILE)
        return json.loads(manifest_json) if manifest_json else None

    def _note_adopted_files(self, df: DataFrame, grain: Grain) -> None:
        """Index the periods in each adopted file. Collects one entry per file, like Spark's own file index."""
        period = ifnull(grain.period_of(self.time_column).cast("string"), lit(""))
        entries = (
            df.groupBy(col("_metadata.file_path")).agg(collect_set(period)).collect()
        )
        self.folder.update_text(
            ADOPTED_PERIODS_FILE,
            json.dumps({unquote(path): periods for path, periods in entries}),
        )

    def _adopted_files(self) -> dict[Period, list[str]] | None:
        """Return the adopted file paths for each period, or None if they were not indexed."""
        index_json = self.folder.read_text(ADOPTED_PERIODS_FILE)
        if not index_json:
            return None
        files_by_period = defaultdict(list)
        for path, periods in json.loads(index_json).items():
            for period in periods:
                files_by_period[date.fromisoformat(period) if period else None].append(
                    path
                )
        return files_by_period

    def _store_definition(self, even_if_bare: bool = False) -> None:
        """Persist the spec. Name-only specs are skipped by default, so writing by name keeps the stored spec."""
        if even_if_bare or self.spec != TableSpec(self.name):
            self._note(f"{self.name}.json", self.spec.to_json())

    def _note(self, name: str, content: dict) -> None:
        if self._definitions.read_text(name) != (text := json.dumps(content)):
            self._definitions.update_text(name, text)

    def _stored_layout(self) -> tuple[StructType, Grain | None] | None:
        """Infer the schema and grain from data files, falling back to metadata. Return None for a missing table."""
        if (
            self.folder.names()
            and self.spark.read.schema("id int").parquet(self.folder.path).inputFiles()
        ):
            file_schema = (
                self.spark.read.option("mergeSchema", True)
                .parquet(self.folder.path)
                .schema
            )
            return _drop_hidden_fields(file_schema), detect_grain(file_schema.names)
        layout_json = (
            self._definitions.read_text(f"{self.name}.layout")
            if self.folder.exists()
            else None
        )
        layout = json.loads(layout_json) if layout_json else self._adoption()
        return layout and (
            StructType.fromJson(layout["schema"]),
            detect_grain(layout["partitioning"]),
        )

    def _scan(self, periods: Collection[Period] | None) -> DataFrame:
        """Read the partitions for `periods`, plus every adopted file that has rows in those periods."""
        df = self._partitions
        grain = self.grain
        manifest = self._adoption()
        if grain:
            # The planner looks up the actual size only if there is a partition filter, even an always-true one.
            match_all = f"{grain.column} IS NULL OR {grain.column} IS NOT NULL"
            df = df.filter(match_all if periods is None else grain.is_in(periods)).drop(
                grain.column
            )
        paths = manifest["paths"] if manifest else []
        if (
            paths
            and periods is not None
            and (files_by_period := self._adopted_files()) is not None
        ):
            paths = sorted(
                {path for period in periods for path in files_by_period[period]}
            )
        return (
            df.union(self.spark.read.schema(self.schema).parquet(*paths))
            if paths
            else df
        )

    def _belonging_in(self, df: DataFrame, periods: Collection[Period]) -> DataFrame:
        """Filter `df` to the rows whose partition period is in `periods`."""
        grain = self.grain
        if not grain:
            return df.filter(lit(None in periods))
        return (
            df.withColumn(grain.column, self.period())
            .filter(grain.is_in(periods))
            .drop(grain.column)
        )

    def _no_rows(self) -> DataFrame:
        if self.spec.schema is None:
            raise LookupError(f"The table {self.name} does not exist")
        return create_small_dataframe(self.spark, [], self.spec.schema)

    def _exchange(
        self,
        df: DataFrame,
        grain: Grain | None,
        periods: Collection[Period] | None,
        gather: bool = True,
    ) -> None:
        """Stage `df` and commit it in place of `periods`, or of the whole table if `periods` is None."""
        staging_dir = TempFolder(self._rewrites, "rewrite")
        try:
            writer = self._laid_out(df, grain, gather).write.options(**PARQUET_OPTIONS)
            with _limit_split_size_for_sort(df, grain):
                writer.parquet(
                    f"{staging_dir.path}/rows",
                    partitionBy=_get_partition_columns(grain),
                )
            if grain and len(periods or ()) > FEW_PARTITIONS:
                _move_smallest_files(staging_dir, grain, periods)
        except Exception:
            staging_dir.discard()
            raise
        iso_periods = (
            None
            if periods is None
            else [period and period.isoformat() for period in periods]
        )
        staging_dir.write_text(
            PREPARED_FILE,
            json.dumps({"periods": iso_periods, **_serialize_layout(df.schema, grain)}),
        )
        self._notify(self.name, "prepared")
        self._finish(staging_dir)
        staging_dir.discard()

    def _finish(self, staging_dir: Folder) -> None:
        manifest = json.loads(staging_dir.read_text(PREPARED_FILE))
        schema = StructType.fromJson(manifest["schema"])
        grain = detect_grain(manifest["partitioning"])
        is_full_rewrite = manifest["periods"] is None
        if is_full_rewrite:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")
        if not self.spark.catalog.tableExists(self.sql_name):
            self._register(schema, grain, with_partitions=not is_full_rewrite)

        if staging_dir.read_text(CLEARED_FILE) is None:
            periods = (
                None
                if is_full_rewrite
                else {text and date.fromisoformat(text) for text in manifest["periods"]}
            )
            self._clear(
                periods
                and periods
                - self._overwrite_with_first_files(staging_dir.child("first"), grain)
            )
            staging_dir.write_text(CLEARED_FILE, "")
            self._notify(self.name, "cleared")
        data_dir = staging_dir.child("rows")
        run_concurrently(
            self.spark,
            [
                partial(data_dir.move_data_files, self.folder, name)
                for name in data_dir.names()
            ],
        )
        self._register_partitions(grain, data_dir)
        self._notify(self.name, "replaced")
        staging_dir.write_text(FINISHED_FILE, "")

    def _overwrite_with_first_files(
        self, source_dir: Folder, grain: Grain | None
    ) -> set[Period]:
        """Clear many partitions in one job by overwriting each with one of its staged files. Return their periods."""
        periods = grain.periods_among(source_dir.names()) if grain else set()
        if periods:
            self._insert(
                self.spark.read.schema(self._partitions.schema).parquet(
                    source_dir.path
                ),
                overwrite=True,
            )
        return periods

    def _clear(self, periods: Collection[Period] | None) -> None:
        """Truncate the partitions for `periods`, or the whole table if `periods` is None."""
        grain = self.grain
        if periods is None:
            writer = (
                self._partitions.limit(0)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
            )
            writer.parquet(self.folder.path, partitionBy=_get_partition_columns(grain))
            return
        nulls = ", ".join("NULL" for _ in self.schema)
        for period in periods:
            partition_spec = grain.partition(period) if grain else ""
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.sql_name} {partition_spec} SELECT {nulls} WHERE false"
            )
        if grain and periods:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} DROP IF EXISTS {', '.join(map(grain.partition, periods))}"
            )

    def _laid_out(
        self, df: DataFrame, grain: Grain | None, gather: bool = True
    ) -> DataFrame:
        """Add the partition column and, above a size threshold, repartition by day to avoid small files.

        Rebalancing coalesces small days and splits large ones, producing evenly sized files. It would send a small
        write to a single task that opens its files sequentially, so those are repartitioned across all cores instead.
        """
        if not grain:
            return df
        if (
            gather
            and (size_bytes := estimate_input_bytes(df)) >= grain.gather_from_bytes
        ):
            dated_df = df.withColumn("_day", date_of(self.time_column))
            is_small = size_bytes < BYTES_PER_TASK
            cores = self.spark.sparkContext.defaultParallelism
            df = (
                dated_df.repartition(cores, "_day")
                if is_small
                else dated_df.hint("rebalance", "_day")
            ).drop("_day")
        return df.withColumn(grain.column, grain.period_of(self.time_column))

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        # Micro-batches and case-sensitive scans use separate sessions, each with its own metadata cache.
        is_other_session = df.sparkSession is not self.spark
        if is_other_session:
            df.sparkSession.catalog.refreshTable(self.sql_name)
        with _limit_split_size_for_sort(df, detect_grain(df.columns)):
            df.write.insertInto(self.sql_name, overwrite=overwrite)
        if is_other_session:
            self.spark.catalog.refreshTable(self.sql_name)

    def _register(
        self, schema: StructType, grain: Grain | None, with_partitions: bool = True
    ) -> None:
        partition_clause = f"PARTITIONED BY ({grain.column} date)" if grain else ""
        options = ", ".join(
            f"'{name}' '{value}'" for name, value in PARQUET_OPTIONS.items()
        )
        self.spark.sql(
            f"CREATE TABLE {self.sql_name} ({_to_ddl(schema)}) USING parquet {partition_clause} "
            f"OPTIONS (partitionOverwriteMode 'dynamic', {options}) LOCATION :path",
            args={"path": self.folder.create().path},
        )
        self._looked_up = None
        self._note(f"{self.name}.layout", _serialize_layout(schema, grain))
        if with_partitions and grain and grain.periods_among(self.folder.names()):
            self._register_partitions(grain, self.folder)

    def _register_partitions(self, grain: Grain | None, source_dir: Folder) -> None:
        """Register the partitions listed in `source_dir`, so files written outside the catalog become visible."""
        periods = grain.periods_among(source_dir.names()) if grain else ()
        if periods:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD IF NOT EXISTS {' '.join(map(grain.partition, periods))}"
            )
        else:
            self.spark.catalog.refreshTable(self.sql_name)


def align_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Reorder and cast `df` to `schema`, filling missing columns with null. Reject extra columns and lossy casts."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    source, target = (
        {field.name.lower(): field for field in fields}
        for fields in (df.schema, schema)
    )
    if unknown_columns := sorted(source.keys() - target.keys()):
        raise BatchRefused(f"{table_name} has no column {', '.join(unknown_columns)}")
    if incompatible := [
        field
        for name, field in source.items()
        if not can_safely_cast(field.dataType, target[name].dataType)
    ]:
        raise BatchRefused(
            f"The types of {table_name} cannot hold {_to_ddl(incompatible)}"
        )
    return df.select(
        [_cast_to_field(source.get(name), field) for name, field in target.items()]
    )


def _limit_split_size_for_sort(
    df: DataFrame, grain: Grain | None
) -> AbstractContextManager:
    """Limit the input split size for partitioned writes, since each task first sorts all its rows by period."""
    return small_splits(df.sparkSession) if grain else nullcontext()


def _move_smallest_files(
    staging_dir: Folder, grain: Grain, periods: Collection[Period]
) -> None:
    """Move the smallest staged file of each period being replaced from `rows/` to `first/`."""
    data_dir = staging_dir.child("rows")
    for name in data_dir.names():
        if not grain.periods_among([name]).isdisjoint(periods):
            partition_dir = data_dir.child(name)
            partition_dir.move_data_files(
                staging_dir.child(f"first/{name}"), partition_dir.smallest_data_file()
            )


def _cast_to_field(source: StructField | None, target: StructField) -> Column:
    value = expr(quoted(source.name) if source else "NULL")
    is_exact_match = source and (source.name, source.dataType) == (
        target.name,
        target.dataType,
    )
    return value if is_exact_match else value.cast(target.dataType).alias(target.name)


def _serialize_layout(schema: StructType, grain: Grain | None) -> dict:
    return {
        "schema": schema.toNullable().jsonValue(),
        "partitioning": _get_partition_columns(grain),
    }


def _get_partition_columns(grain: Grain | None) -> list[str]:
    return [grain.column] if grain else []


def _drop_hidden_fields(schema: StructType) -> StructType:
    partition_columns = _get_partition_columns(detect_grain(schema.names))
    return StructType(
        [field for field in schema if field.name not in partition_columns]
    )


def _to_ddl(fields: Collection[StructField]) -> str:
    return StructType(list(fields)).toNullable().toDDL()
