"""Deterministic stratified sampling with an exact sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, shiftright

from tripmill.functions.keys import key_hash
from tripmill.functions.times import month_of
from tripmill.operators.ranks import rows_at_ranks
from tripmill.schemas import TRIP_KEY
from tripmill.warehouse.spec import TableSpec

DEV_SAMPLE = TableSpec("samples.trips", "pickup_datetime")

# The high-order bits of the hash split each stratum into 4,096 evenly sized buckets.
BUCKET_BITS = 12


def sample_strata(
    df: DataFrame,
    strata: Sequence[str],
    key: Sequence[str],
    downsample_factor: int,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly `ceil(n / downsample_factor)` rows per stratum of size `n`, adding `group_size` and `weight`.

    Rows with the lowest hashes of the unique `key` are selected, so row order and retries do not affect the result.
    """
    sample_size = expr(
        f"(group_size + {downsample_factor - 1:d}) div {downsample_factor:d}"
    )
    hashed = df.withColumn("_lot", key_hash(key, seed))
    bucket = shiftright("_lot", 64 - BUCKET_BITS)
    sample = rows_at_ranks(
        hashed, strata, bucket, ["_lot", *key], wanted=col("first_rank") <= sample_size
    )
    return sample.select(
        *df.columns, "group_size", (col("group_size") / sample_size).alias("weight")
    )


def build_dev_sample(
    staged: DataFrame, downsample_factor: int = 100, seed: int = 0
) -> DataFrame:
    """Sample staged trips, stratified so that every month, taxi type and payment type is represented."""
    trips_with_month = staged.withColumn("_month", month_of("pickup_datetime"))
    sample = sample_strata(
        trips_with_month,
        ["_month", "taxi_type", "payment_type_name"],
        TRIP_KEY,
        downsample_factor,
        seed,
    )
    return sample.drop("_month").withColumnRenamed("group_size", "stratum_trips")
