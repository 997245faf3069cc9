"""Strict CSV reader that enforces the declared schema and preserves string values exactly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting, with whitespace preserved and microsecond-precision timestamps.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with a header. An empty field is null, while `""` is an empty string.

    Reading fails if the header does not match the schema, a row has the wrong number of fields, or a value
    cannot be parsed as its declared type.
    """
    # Spark reads both empty fields and `nullValue` as null, so use a sentinel that cannot appear in the data.
    return (
        spark.read.schema(schema)
        .options(
            **CSV_OPTIONS,
            multiLine=True,
            mode="FAILFAST",
            enforceSchema=False,
            nullValue=uuid.uuid4().hex
        )
        .csv(path)
        .select(schema.names)
    )
