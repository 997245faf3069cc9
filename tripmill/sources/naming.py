"""Map source column names, from files and JSON records, to the raw table's column names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lower,
    regexp_replace,
    transform,
    try_element_at,
)

# Prefixes on the timestamp columns of yellow (tpep) and green (lpep) taxi data.
METER_PREFIX_PATTERN = "^(tpep|lpep)_"

# Lowercase source column name -> raw table column name, where the two differ.
COLUMN_RENAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}


def raw_name(source_name: str) -> str:
    """Return the raw table's name for a source column."""
    name = re.sub(METER_PREFIX_PATTERN, "", source_name.lower())
    return COLUMN_RENAMES.get(name, name)


def to_raw_names(source_names: Column) -> Column:
    """Apply the `raw_name` mapping to an array column of names, such as the keys of a JSON record."""
    names = transform(
        source_names, lambda name: regexp_replace(lower(name), METER_PREFIX_PATTERN, "")
    )
    rename_map = create_map(
        *[lit(column_name) for pair in COLUMN_RENAMES.items() for column_name in pair]
    )
    return transform(
        names, lambda name: coalesce(try_element_at(rename_map, name), name)
    )
