"""Null-safe expressions for composite keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, isnull, lit, when, xxhash64


def key_hash(columns: Sequence[Column | str], seed: int = 0) -> Column:
    """Return a 64-bit hash of a key. Spark's hash functions skip nulls, so each column's null flag is hashed too."""
    return xxhash64(lit(seed), *columns, *[isnull(column) for column in columns])


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in input order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Format text as a SQL string literal, escaping quotes and backslashes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
