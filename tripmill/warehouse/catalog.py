"""A warehouse of layered tables under one root folder, registered in the Spark catalog and queryable with SQL."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import datetime
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, lit

from tripmill.folders import Folder, create_scratch_folder
from tripmill.functions.keys import quoted
from tripmill.functions.times import timestamp_ntz_literal
from tripmill.operators.columns import union_by_name
from tripmill.warehouse.periods import GRAINS
from tripmill.warehouse.spec import TableSpec
from tripmill.warehouse.table import Table, WriteListener
from tripmill.windows import TimeWindow

LAYERS = (
    "ingestion",
    "staging",
    "reports",
    "operations",
    "quarantine",
    "ledgers",
    "summaries",
)
GLOBAL_TEMP_DATABASE = "global_temp"

# Captures an identifier's first two parts. Strings, comments, parameter markers and later parts match but stay unchanged.
_SQL_TOKEN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|--[^\n]*|/\*.*?\*/|[:.]\w+"""
    r"|(\w+|`[^`]*`)(?:\s*\.\s*(\w+|`[^`]*`))?",
    re.DOTALL,
)

# All warehouses in an application share the same temporary view names during query analysis.
_TEMP_VIEW_LOCK = Lock()


class Warehouse:
    """A collection of tables under `root`. For example, `staging.trips` is stored in `<root>/staging/trips`.

    Each layer is a catalog database. An `environment` such as `dev` prefixes the database names
    (`dev_staging`), so several warehouses can share a catalog. `grain` sets whether new tables are
    partitioned by `month` or by `day`; daily partitions suit large volumes and runs that touch few days.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str = "",
        grain: str = "month",
        on_write: WriteListener | None = None,
    ) -> None:
        if grain not in GRAINS:
            raise ValueError(
                f"The grain must be one of {', '.join(GRAINS)}, not {grain!r}"
            )
        self.spark = spark
        self.root = Folder(spark, root)
        self.environment = environment
        self._prefix = f"{environment}_" if environment else ""
        self._grain = grain
        self._on_write = on_write or (lambda table, event: None)
        self._open_layers: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession, grain: str = "month") -> Warehouse:
        """Create an empty warehouse in the shared folder for the lifetime of the Spark application."""
        folder = create_scratch_folder(spark, "warehouse")
        return cls(spark, folder.path, environment=folder.name, grain=grain)

    def reopened(self, on_write: WriteListener | None = None) -> Warehouse:
        """Return a new instance for the same warehouse with a different write listener."""
        return Warehouse(
            self.spark, self.root.path, self.environment, self._grain, on_write
        )

    def definition(self, name: str) -> TableSpec:
        """Return a table's stored spec, including its primary key, checks and column descriptions."""
        return self.table(name).stored_spec()

    def table(self, spec: TableSpec | str) -> Table:
        """Return a handle to a table or view, which need not exist yet. A name alone is sufficient for reads."""
        spec = TableSpec(spec) if isinstance(spec, str) else spec
        self._open_layer(spec.layer)
        return Table(
            spec,
            self.root,
            self._prefix,
            GRAINS[spec.grain or self._grain],
            self._on_write,
        )

    def built(self, spec: TableSpec) -> Table:
        """Return an existing table or raise. Treating a mistyped warehouse as empty would clear downstream layers."""
        table = self.table(spec)
        if not table.exists():
            raise LookupError(
                f"{spec.name} has not been built yet; start a run from an earlier layer"
            )
        return table

    def recover(self, specs: Iterable[TableSpec]) -> None:
        """Complete any interrupted writes to these tables. Jobs call this before reading."""
        for spec in specs:
            self.table(spec).recover()

    def names(self) -> list[str]:
        """List the `layer.table` names of all tables and views."""
        names = set()
        for layer in self._open_layers | set(
            filter(_is_public_identifier, self.root.names())
        ):
            self._open_layer(layer)
            catalog_tables = self.spark.sql(
                f"SHOW TABLES IN {quoted(self._prefix + layer)}"
            ).collect()
            names |= {
                f"{layer}.{row.tableName}"
                for row in catalog_tables
                if not row.isTemporary
            }
            names_on_disk = {
                f"{layer}.{name}"
                for name in filter(
                    _is_public_identifier, self.root.child(layer).names()
                )
            }
            names |= {
                name for name in names_on_disk - names if self.table(name).exists()
            }
        return sorted(names)

    def sql(
        self,
        query: str,
        parameters: Mapping[str, object] | None = None,
        window: TimeWindow | None = None,
        prune: bool = True,
    ) -> DataFrame:
        """Run a SQL query on the stored tables, binding `:name` markers to `parameters`.

        In any environment, `staging.trips` and `staging_trips` resolve to this warehouse's table, including any
        adopted rows. A missing table is an error and never falls back to another warehouse. Parameters are bound
        as values, not interpolated; a datetime becomes a TIMESTAMP_NTZ and a list becomes an array.

        If `window` is given, its bounds are available as `:start` and `:end` and, unless `prune` is false,
        partitions that do not overlap it are pruned.
        """
        bindings = (
            {"start": window.start, "end": window.end} if window else {}
        ) | dict(parameters or {})
        table_names = {name.lower(): name for name in self.names()}
        views = {}
        aliases = {name.replace(".", "_"): name for name in table_names}

        def resolve_identifier(token: re.Match) -> str:
            name = ".".join(filter(None, token.groups())).replace("`", "").lower()
            if name in aliases:
                views[name] = aliases[name]
            elif name in table_names:
                # A global temporary view keeps the unqualified table name and cannot be shadowed by a CTE.
                candidates = (
                    f"{GLOBAL_TEMP_DATABASE}.{view}"
                    for view in (name.partition(".")[2], name.replace(".", "_"))
                )
                return next(
                    view for view in candidates if views.setdefault(view, name) == name
                )
            elif token[2] and name.partition(".")[0] in {*LAYERS, *self._open_layers}:
                if self.spark.catalog.tableExists(name):
                    raise LookupError(
                        f"{name} is a table of another warehouse, and has not been built in this one"
                    )
            return token[0]

        resolved_query = _SQL_TOKEN.sub(resolve_identifier, query)
        with _TEMP_VIEW_LOCK, ExitStack() as stack:
            for view, name in views.items():
                df = self.table(table_names[name]).read_around(
                    window if prune else None
                )
                stack.enter_context(_temporary_view(df, view))
            return self.spark.sql(
                resolved_query,
                args={name: _to_literal(value) for name, value in bindings.items()},
            )

    def row_counts(self, specs: Iterable[TableSpec | str] | None = None) -> DataFrame:
        """Return `table_name` and `row_count` for the given tables (all by default). Only file footers are read."""
        tables = map(self.table, self.names() if specs is None else specs)
        row_count = count("*").alias("row_count")
        return union_by_name(
            [
                table.read().agg(lit(table.name).alias("table_name"), row_count)
                for table in tables
            ]
        )

    def _open_layer(self, layer: str) -> None:
        if layer in self._open_layers:
            return
        database = quoted(self._prefix + layer)
        path = self.root.child(layer).path
        if self.spark.catalog.databaseExists(database):
            location = self.spark.catalog.getDatabase(database).locationUri
            if Folder(self.spark, unquote(location)).path != path:
                raise ValueError(
                    f"The database {database} lies in {location}; choose another environment"
                )
        else:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :path",
                args={"path": path},
            )
        self._open_layers.add(layer)


@contextmanager
def _temporary_view(rows: DataFrame, view: str) -> Iterator[None]:
    catalog, (database, _, name) = rows.sparkSession.catalog, view.rpartition(".")
    (rows.createGlobalTempView if database else rows.createTempView)(name)
    try:
        yield
    finally:
        (catalog.dropGlobalTempView if database else catalog.dropTempView)(name)


def _is_public_identifier(name: str) -> bool:
    return name.isidentifier() and not name.startswith("_")


def _to_literal(value: object) -> Column:
    if isinstance(value, list | tuple):
        return array(*map(_to_literal, value))
    return timestamp_ntz_literal(value) if isinstance(value, datetime) else lit(value)
