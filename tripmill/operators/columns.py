"""Handle schema drift by normalizing column names and types across DataFrames."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripmill.functions.casts import FLOATING_TYPES, TIME_TYPES, safe_cast
from tripmill.functions.keys import quoted

_INTEGER_TYPES_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    columns = {
        quoted(field.name): field.dataType == DoubleType() for field in df.schema
    }
    return df.selectExpr(
        *[
            f"nanvl({name}, NULL) AS {name}" if is_double else name
            for name, is_double in columns.items()
        ]
    )


def common_type(dtypes: Iterable[DataType]) -> DataType:
    """Return a common type for `dtypes`: the widest in their family, to fit future values, or else string."""
    distinct = {dtype for dtype in dtypes if dtype != NullType()}
    if len(distinct) == 1 and not isinstance(
        single_type := next(iter(distinct)), (IntegralType, *FLOATING_TYPES)
    ):
        return single_type
    families = (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
        (TIME_TYPES, TimestampNTZType()),
    )
    for family, widest in families:
        if distinct and all(isinstance(dtype, family) for dtype in distinct):
            return widest
    return StringType()


def can_safely_cast(source: DataType, target: DataType) -> bool:
    """Return whether `source` can be cast to `target` without truncating digits or time components."""
    if source.simpleString() == target.simpleString() or source == NullType():
        return True
    if source in _INTEGER_TYPES_BY_WIDTH and target in _INTEGER_TYPES_BY_WIDTH:
        return _INTEGER_TYPES_BY_WIDTH.index(source) < _INTEGER_TYPES_BY_WIDTH.index(
            target
        )
    if isinstance(target, DecimalType):
        return (
            isinstance(source, IntegralType)
            or isinstance(source, DecimalType)
            and source.scale <= target.scale
        )
    return common_type([source, target]) == target


def rename_columns(
    df: DataFrame, rename_fn: Callable[[str], str] = str.lower
) -> DataFrame:
    """Rename every column, to lowercase by default, and coalesce columns whose new names collide.

    A coalesced column takes the first value that is neither null nor NaN, with the original names in
    descending code point order, which puts lowercase first. NullType columns hold no values and are
    dropped, so that they do not determine the type of a column that other data populates.
    """
    fields_by_name = defaultdict(list)
    for field in df.schema:
        if field.dataType != NullType():
            fields_by_name[rename_fn(field.name)].append(field)
    if len(fields_by_name) == len(df.schema):
        return df.toDF(*fields_by_name)

    columns = []
    for name, fields in fields_by_name.items():
        fields.sort(key=lambda field: field.name, reverse=True)
        value = col(quoted(fields[0].name))
        if len(fields) > 1:
            dtype = common_type(field.dataType for field in fields)
            value = coalesce(
                *[
                    safe_cast(col(quoted(source.name)), source.dataType, dtype)
                    for source in fields
                ]
            )
        columns.append(value.alias(name))
    return df.select(columns)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder the columns of `df` to match `schema`, keeping any extra columns at the end.

    Missing columns are added as null. NaN and values that cannot be cast become null.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    target_types = {field.name: field.dataType for field in schema}
    target_types |= {
        name: dtype for name, dtype in source_types.items() if name not in target_types
    }
    casts = {}
    for name, dtype in target_types.items():
        if name not in source_types:
            casts[name] = lit(None).cast(dtype)
        elif source_types[name] != dtype or isinstance(dtype, FLOATING_TYPES):
            casts[name] = safe_cast(expr(quoted(name)), source_types[name], dtype)
    return df.withColumns(casts).selectExpr(*map(quoted, target_types))


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge `schemas`, ordering columns by first appearance and widening each to a common type."""
    types_by_name = defaultdict(list)
    for schema in schemas:
        for field in schema:
            types_by_name[field.name].append(field.dataType)
    return StructType(
        [
            StructField(name, common_type(dtypes))
            for name, dtypes in types_by_name.items()
        ]
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null.

    A balanced union tree keeps planning time low when a backfill involves hundreds of DataFrames.
    """
    if not dfs:
        raise ValueError("There is nothing to unite")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    left = union_by_name(dfs[:mid])
    right = union_by_name(dfs[mid:])
    return (
        left.union(right)
        if left.columns == right.columns
        else left.unionByName(right, True)
    )
