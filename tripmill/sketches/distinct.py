"""Approximate distinct trip counts using HyperLogLog sketches, stored per load and merged at query time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from tripmill.functions.keys import key_hash
from tripmill.functions.times import month_of
from tripmill.plans.staging import is_valid
from tripmill.schemas import LOAD_KEY, TRIP_KEY
from tripmill.warehouse.spec import TableSpec
from tripmill.windows import OPEN_ENDED_WINDOW, TimeWindow

TRIP_SKETCHES = TableSpec("summaries.trip_sketches")

# 2^14 registers: at most 16 KB per sketch, and a standard error below 1%.
LOG2_REGISTERS = 14


def sketch_loads(raw: DataFrame, window: TimeWindow = OPEN_ENDED_WINDOW) -> DataFrame:
    """Build one sketch of valid trip keys per load, pickup zone and month. New loads only append rows."""
    return (
        raw.filter(is_valid(window))
        .groupBy(
            *LOAD_KEY,
            "pickup_location_id",
            month_of("pickup_datetime").alias("pickup_month")
        )
        .agg(
            count("*").alias("raw_rows"),
            hll_sketch_agg(key_hash(TRIP_KEY), LOG2_REGISTERS).alias("sketch"),
        )
    )


def estimate_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct trips per zone and month, plus zone subtotals (null month)."""
    zone_col = "pickup_location_id"
    month_col = "pickup_month"
    return sketches.groupingSets(
        [[zone_col, month_col], [zone_col]], zone_col, month_col
    ).agg(
        F.sum("raw_rows").alias("raw_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_trips"),
    )
