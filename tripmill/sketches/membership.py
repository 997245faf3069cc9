"""A Bloom filter of trip keys, stored as a table so Spark can build and probe it at any scale.

This is a blocked Bloom filter: each key sets a few bits in one 64-bit word for its pickup month. It is built
with a `bit_or` aggregation and probed with an equi-join on month and word. It uses about three bytes per
trip and has a false positive rate of about 0.5%.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    floor,
    pmod,
)

from tripmill.functions.keys import key_hash
from tripmill.functions.times import month_of
from tripmill.operators.joins import broadcast_if_small
from tripmill.plans.staging import is_valid
from tripmill.schemas import TRIP_KEY
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.spec import TableSpec
from tripmill.warehouse.writers import create_replace
from tripmill.windows import OPEN_ENDED_WINDOW, TimeWindow

KEY_FILTER = TableSpec("summaries.trip_key_filter")

KEYS_PER_WORD = 4
BITS_PER_KEY = 6


def build_key_filter(
    warehouse: Warehouse, raw: DataFrame, window: TimeWindow = OPEN_ENDED_WINDOW
) -> None:
    """Write a Bloom filter of the valid trip keys in `raw`, sized per month by approximate distinct key count."""
    keys = raw.filter(is_valid(window)).select(*TRIP_KEY)
    num_words = floor(approx_count_distinct(key_hash(TRIP_KEY)) / KEYS_PER_WORD) + 1
    filter_sizes = keys.groupBy(month_of("pickup_datetime").alias("month")).agg(
        num_words.alias("words")
    )
    bloom_filter = (
        _with_filter_positions(keys, filter_sizes)
        .groupBy("month", "words", "word")
        .agg(bit_or("mask").alias("bits"))
    )
    create_replace(bloom_filter, warehouse.table(KEY_FILTER))


def probe_key_filter(
    warehouse: Warehouse, batch: DataFrame, window: TimeWindow = OPEN_ENDED_WINDOW
) -> DataFrame:
    """Return each valid trip key in `batch` with its row count and `maybe_seen`, which is false only for new keys."""
    bloom_filter = warehouse.table(KEY_FILTER).read()
    keys = (
        batch.filter(is_valid(window))
        .groupBy(*TRIP_KEY)
        .agg(count("*").alias("batch_rows"))
    )
    all_bits_set = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return (
        _with_filter_positions(keys, bloom_filter.select("month", "words").distinct())
        .join(broadcast_if_small(bloom_filter.drop("words")), ["month", "word"], "left")
        .select(*TRIP_KEY, "batch_rows", all_bits_set.alias("maybe_seen"))
    )


def _with_filter_positions(keys: DataFrame, filter_sizes: DataFrame) -> DataFrame:
    """Add the `month`, `word` index and bit `mask` that locate each key in the Bloom filter."""
    # Shifts use only the low six bits of the shift count, so each 6-bit slice of the hash selects one bit position.
    bit_masks = [
        expr(f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))")
        for i in range(BITS_PER_KEY)
    ]
    # `filter_sizes` has at most one row per calendar month, so it is safe to broadcast.
    return (
        keys.withColumns(
            {"month": month_of("pickup_datetime"), "_hash": key_hash(TRIP_KEY, seed=1)}
        )
        .join(broadcast(filter_sizes), "month", "left")
        .withColumns(
            {
                "word": pmod(key_hash(TRIP_KEY, seed=2), "words"),
                "mask": reduce(Column.bitwiseOR, bit_masks),
            }
        )
    )
