"""Build a warehouse's data dictionary using only its stored table specs and data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, isnan, lit, struct

from tripmill.functions.casts import FLOATING_TYPES
from tripmill.functions.keys import quoted
from tripmill.operators.columns import union_by_name
from tripmill.runtime import create_small_dataframe
from tripmill.schemas import BIGINT, METADATA_COLUMNS, BOOLEAN, STRING, schema_of
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.table import Table

DICTIONARY_SCHEMA = schema_of(
    table_name=STRING,
    column_name=STRING,
    data_type=STRING,
    declared=BOOLEAN,
    description=STRING,
    primary_key=BOOLEAN,
    check_names=STRING,
    missing_count=BIGINT,
)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per table column with its type, description, primary key flag, checks and null/NaN count.

    Each table is scanned once and nothing is written. Metadata columns are excluded.
    """
    tables = [warehouse.table(warehouse.definition(name)) for name in warehouse.names()]
    return union_by_name(
        [
            create_small_dataframe(warehouse.spark, [], DICTIONARY_SCHEMA),
            *map(_describe_table, tables),
        ]
    )


def _describe_table(table: Table) -> DataFrame:
    df, spec, entries = table.read(), table.spec, []
    for field in (field for field in df.schema if field.name not in METADATA_COLUMNS):
        column = col(quoted(field.name))
        is_missing = (
            column.isNull() | isnan(column)
            if isinstance(field.dataType, FLOATING_TYPES)
            else column.isNull()
        )
        entry_values = (
            table.name,
            field.name,
            field.dataType.simpleString(),
            bool(spec.schema) and field.name in spec.schema.names,
            spec.descriptions.get(field.name),
            field.name in spec.primary_key,
            ",".join(
                sorted(
                    check.name for check in spec.checks if check.column == field.name
                )
            )
            or None,
            count_if(is_missing),
        )
        entries.append(struct(*map(lit, entry_values)).cast(DICTIONARY_SCHEMA))
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))
