"""Parse individual trips from loosely typed JSON records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_entries,
    sort_array,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from tripmill.functions.casts import parse_number, parse_time
from tripmill.runtime import repartition_if_small
from tripmill.schemas import DECLARED_SCHEMA, METER_SCHEMA, OPTIONAL_SCHEMA, TIMESTAMP
from tripmill.sources.naming import to_raw_names

LOADED, MALFORMED = "loaded", "malformed"

PARSED_FIELDS = (*METER_SCHEMA, OPTIONAL_SCHEMA["airport_fee"])
TRIP_COLUMNS = (*DECLARED_SCHEMA.names, "airport_fee")

JSON_OBJECT_START_PATTERN = r"^[ \t\r\n]*\{"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record's `payload` into trip columns and add a `status` column.

    A payload that is not exactly one JSON object is malformed and parses to all nulls. Only malformed records
    retain their `payload`. In valid records, a value that cannot be cast becomes null without affecting other
    fields. Keys are matched case-insensitively; if several map to one column, the greatest key by code point
    with a non-null value is used.
    """
    non_null_entries = F.filter(
        map_entries("_object"), lambda entry: isnotnull(entry["value"])
    )
    parsed = (
        _with_parsed_payload(repartition_if_small(records))
        .withColumns(
            {
                "status": when(isnull("_object"), MALFORMED).otherwise(LOADED),
                "payload": when(isnull("_object"), col("payload")),
                "extracted_at": col("received_at"),
                "_members": sort_array(non_null_entries, asc=False),
            }
        )
        .withColumn("_names", to_raw_names(col("_members.key")))
    )
    # Cast once per data type. Casting per column makes the generated code too large for the JVM to compile.
    for data_type in dict.fromkeys(field.dataType for field in PARSED_FIELDS):
        column_names = [
            field.name for field in PARSED_FIELDS if field.dataType == data_type
        ]
        columns = {
            name: get("_values", index) for index, name in enumerate(column_names)
        }
        parsed = parsed.withColumn(
            "_values", _extract_values(column_names, data_type)
        ).withColumns(columns)
    return parsed.drop("_object", "_members", "_names", "_values")


def _with_parsed_payload(records: DataFrame) -> DataFrame:
    """Add `_object`: a string map of the payload's top-level fields, or null if it is not exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that content, the payload
    is wrapped in an array and followed by a sentinel, derived from the payload's hash so it cannot be forged.
    The sentinel is the second element only if nothing follows the payload's object.
    """
    sentinel = xxhash64("payload").cast("string")
    wrapped_payload = concat(
        lit("["), col("payload"), lit(',{"end":"'), sentinel, lit('"}]')
    )
    items = from_json(wrapped_payload, "array<map<string,string>>", STRICT_JSON_OPTIONS)
    is_single_object = try_element_at(get("_items", 1), lit("end")) == sentinel
    return (
        records.withColumn(
            "_items", when(col("payload").rlike(JSON_OBJECT_START_PATTERN), items)
        )
        .withColumn("_object", when(is_single_object, get("_items", 0)))
        .drop("_items")
    )


def _extract_values(column_names: list[str], data_type: DataType) -> Column:
    """Return an array of the values for `column_names`, each parsed as `data_type`."""
    indices = transform(
        lit(column_names), lambda name: (array_position("_names", name) - 1).cast("int")
    )
    raw_values = transform(indices, lambda index: get("_members", index)["value"])
    return transform(
        raw_values,
        lambda text: (
            parse_time(text)
            if data_type == TIMESTAMP
            else parse_number(text, data_type)
        ),
    )
