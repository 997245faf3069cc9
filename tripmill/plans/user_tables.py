"""User-defined tables, materialized from SQL queries over the warehouse and refreshed on each run."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import DataType, StructField, StructType

from tripmill.functions.keys import quoted
from tripmill.operators import checks
from tripmill.plans.checking import write_checked
from tripmill.warehouse import writers
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.spec import TableSpec
from tripmill.warehouse.table import BatchRefused, Table, align_to_schema
from tripmill.windows import TimeWindow

WRITE_STRATEGIES = {
    "append": writers.write_append,
    "create_replace": writers.create_replace,
    "truncate_insert": writers.truncate_insert,
    "delete_insert": writers.delete_insert,
    "merge": writers.merge_upsert,
    "time_window": writers.replace_time_window,
}

COLUMN_CHECKS = {
    "not_null": checks.check_not_null,
    "non_negative": checks.check_non_negative,
    "positive": checks.check_positive,
    "unique": checks.check_unique,
}


@dataclass(frozen=True)
class SqlTable:
    """A table whose declared columns are populated by `sql` and written using one of the `WRITE_STRATEGIES`.

    The SQL may use `:start`, `:end` and a named parameter for each variable; `variables` holds their defaults.
    `window_only` enables partition pruning, so set it only if the query needs no rows outside the window.
    """

    spec: TableSpec
    sql: str
    strategy: str = "create_replace"
    variables: Mapping[str, object] = field(default_factory=dict)
    window_only: bool = False

    def __post_init__(self) -> None:
        if self.strategy not in WRITE_STRATEGIES:
            raise ValueError(
                f"The strategy must be one of {', '.join(WRITE_STRATEGIES)}, not {self.strategy!r}"
            )
        if not self.spec.schema:
            raise ValueError(f"{self.spec.name} declares no columns")

    @classmethod
    def from_settings(cls, settings: Mapping) -> SqlTable:
        """Build a table definition from a config mapping, such as parsed TOML. See the README for the format."""
        options = dict(settings)
        columns = options.pop("columns")
        column_checks = [
            check
            for name, column_config in columns.items()
            for check in _build_column_checks(name, column_config)
        ]
        spec = TableSpec(
            options.pop("name"),
            options.pop("time_column", None),
            StructType(
                [
                    StructField(name, DataType.fromDDL(column_config["type"]))
                    for name, column_config in columns.items()
                ]
            ),
            tuple(options.pop("primary_key", ())),
            (
                *column_checks,
                *(
                    checks.SqlCheck(**check_config)
                    for check_config in options.pop("checks", ())
                ),
            ),
            {
                name: column_config["description"]
                for name, column_config in columns.items()
                if "description" in column_config
            },
        )
        return cls(spec, **options)


def run_sql_table(
    warehouse: Warehouse,
    table: SqlTable,
    window: TimeWindow | None = None,
    variables: Mapping[str, object] | None = None,
    run_time: datetime | None = None,
) -> list[Row]:
    """Write the full result of a table's query, then run and record its checks and return their results.

    The first run creates the table. A missing declared column, an incompatible type or a duplicate merge key
    raises `BatchRefused` and leaves the table unchanged. Undeclared columns are dropped.
    """
    spec = table.spec
    parameters = {**table.variables, **(variables or {})}
    result_df = warehouse.sql(table.sql, parameters, window, prune=table.window_only)
    result_columns = {name.lower() for name in result_df.columns}
    if missing_columns := [
        name for name in spec.schema.names if name.lower() not in result_columns
    ]:
        raise BatchRefused(
            f"The query of {spec.name} gives no column {', '.join(missing_columns)}"
        )
    aligned_df = align_to_schema(
        result_df.select(*map(quoted, spec.schema.names)), spec.schema, spec.name
    )
    return write_checked(
        warehouse, spec, _get_writer(table, window), aligned_df, run_time, window
    )


def _get_writer(
    table: SqlTable, window: TimeWindow | None
) -> Callable[[DataFrame, Table], None]:
    if table.strategy != "time_window":
        return WRITE_STRATEGIES[table.strategy]
    if window is None:
        raise ValueError(
            f"{table.spec.name} is replaced window by window, so a run needs one"
        )
    return partial(WRITE_STRATEGIES[table.strategy], window=window)


def _build_column_checks(name: str, column_config: Mapping) -> list[checks.Check]:
    accepted_value_checks = (
        [checks.check_accepted_values(name, column_config["accepted_values"])]
        if "accepted_values" in column_config
        else []
    )
    return [
        *(
            COLUMN_CHECKS[check_type](name)
            for check_type in column_config.get("checks", ())
        ),
        *accepted_value_checks,
    ]
