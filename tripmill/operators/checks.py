"""Declarative data quality checks, evaluated in as few scans as possible.

A check never raises. It returns a row of `column_name`, `check_name`, `observed`, `expected` and `passed`.
Only `check_not_null` counts nulls as violations, and every check passes on an empty table.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from numbers import Number

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, lit

from tripmill.functions.keys import quoted, text_literal
from tripmill.operators.columns import union_by_name, replace_nan_with_null


@dataclass(frozen=True)
class RowCheck:
    """A row-level check on `column` that counts rows matching the SQL predicate `broken` as violations."""

    name: str
    column: str
    broken: str


@dataclass(frozen=True)
class UniqueCheck:
    """A uniqueness check that counts the `key` values occurring more than once, reported under `column`."""

    column: str
    key: tuple[str, ...]
    name: str = "unique"


@dataclass(frozen=True)
class SqlCheck:
    """A custom check whose scalar SQL query must return `expected`, reported under `column`."""

    name: str
    sql: str
    expected: int = 0
    column: str = "*"


Check = RowCheck | UniqueCheck


def check_not_null(column: str) -> RowCheck:
    """Build a check that `column` has no nulls."""
    return RowCheck("not_null", column, f"{quoted(column)} IS NULL")


def check_non_negative(column: str) -> RowCheck:
    """Build a check that `column` has no negative values."""
    return RowCheck("non_negative", column, f"{quoted(column)} < 0")


def check_positive(column: str) -> RowCheck:
    """Build a check that every value in `column` is greater than zero."""
    return RowCheck("positive", column, f"{quoted(column)} <= 0")


def check_accepted_values(column: str, accepted: Collection[object]) -> RowCheck:
    """Build a check that every value in `column` exactly matches one of `accepted`."""
    in_list = ", ".join(
        sorted(_to_sql_literal(value) for value in accepted if value is not None)
    )
    predicate = f"NOT IN ({in_list})" if in_list else "IS NOT NULL"
    return RowCheck("accepted_values", column, f"{quoted(column)} {predicate}")


def check_unique(*columns: str, label: str | None = None) -> UniqueCheck:
    """Build a uniqueness check. Nulls are ignored in a single-column key and compare equal in a composite key."""
    return UniqueCheck(label or ",".join(columns), columns)


def check_to_json(check: Check | SqlCheck) -> dict:
    """Serialize a check to a JSON-compatible dict."""
    return asdict(check)


def check_from_json(data: Mapping) -> Check | SqlCheck:
    """Deserialize the output of `check_to_json`. Each check type is identified by a field unique to it."""
    if "key" in data:
        return UniqueCheck(data["column"], tuple(data["key"]), data["name"])
    return SqlCheck(**data) if "sql" in data else RowCheck(**data)


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check, labelled with `table_name`. All row checks share a single scan."""
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    counts = [count_violations(df, row_checks).drop("row_count")] if row_checks else []
    counts += [
        _count_duplicate_keys(df, check)
        for check in checks
        if isinstance(check, UniqueCheck)
    ]
    return union_by_name(counts).select(
        lit(table_name).alias("table_name"),
        "column_name",
        "check_name",
        *_check_result_columns("observed", 0),
    )


def count_violations(
    df: DataFrame, checks: Sequence[RowCheck], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count` and `observed` per group and check in one aggregation. Supports streaming DataFrames."""
    violation_counts = array(*[count_if(expr(check.broken)) for check in checks])
    stack_args = ", ".join(
        f"{text_literal(check.column)}, {text_literal(check.name)}, row_count, _broken[{index}]"
        for index, check in enumerate(checks)
    )
    counts = df.groupBy(*by).agg(
        count("*").alias("row_count"), violation_counts.alias("_broken")
    )
    return counts.selectExpr(
        *by,
        f"stack({len(checks)}, {stack_args}) AS (column_name, check_name, row_count, observed)",
    )


def run_sql_checks(
    run_sql: Callable[[str], DataFrame], checks: Sequence[SqlCheck]
) -> DataFrame:
    """Return one result row per custom SQL check. A query that returns no rows or null fails its check."""
    results = []
    for check in checks:
        query_df = run_sql(check.sql)
        if len(query_df.columns) != 1:
            raise ValueError(f"The query of check {check.name} must return one column")
        scalar_df = query_df.sparkSession.range(1, numPartitions=1).select(
            query_df.scalar().alias("value")
        )
        results.append(
            scalar_df.select(
                lit(check.name).alias("check_name"),
                *_check_result_columns("value", check.expected),
            )
        )
    return union_by_name(results)


def _to_sql_literal(value: object) -> str:
    """Format `value` as a SQL literal. Dates and timestamps become strings, which Spark casts on comparison."""
    return str(value) if isinstance(value, Number) else text_literal(str(value))


def _count_duplicate_keys(df: DataFrame, check: UniqueCheck) -> DataFrame:
    keys = replace_nan_with_null(df.select(*check.key))
    if len(check.key) == 1:
        keys = keys.dropna()
    return (
        keys.groupBy(*check.key)
        .agg(count("*").alias("_rows"))
        .agg(
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            count_if(col("_rows") > 1).alias("observed"),
        )
    )


def _check_result_columns(observed: str, expected: int) -> list[Column]:
    return [
        expr(f"try_cast({observed} AS bigint) AS observed"),
        expr(f"{expected:d}L AS expected"),
        expr(f"{observed} <=> {expected:d} AS passed"),
    ]
