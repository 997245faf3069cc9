"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tripmill.functions.keys import quoted
from tripmill.llm.spreading import get_shuffle_partitions, unique_column_name
from tripmill.operators.joins import broadcast_if_small
from tripmill.runtime import materialize

# The multiplier of the 64-bit linear congruential generator in the published algorithm.
LCG_MULTIPLIER = 2862933555777941757

# A key jumps about ln(num_shards) times. Even with 2**31 shards, the chance of exceeding this limit is below 1e-50.
MAX_JUMPS = 128

SLICES_PER_TASK = 8
MAX_REPEATS = 100_000


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Map a 64-bit integer to a shard in [0, `num_shards`), matching the reference implementation.

    The generator uses decimal arithmetic because Spark raises an error when long multiplication overflows.
    """
    if not 1 <= num_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer")
    modulus, shift_divisor = (
        lit(str(2**bits)).cast("decimal(20)") for bits in (64, 33)
    )

    def advance_lcg(state: Column) -> Column:
        return pmod(state * lit(LCG_MULTIPLIER).cast("decimal(19)") + 1, modulus).cast(
            "decimal(20)"
        )

    def make_acc(state: Column, shard: Column) -> Column:
        return struct(state.alias("state"), shard.cast("long").alias("shard"))

    def jump(acc: Column, _: Column) -> Column:
        high_bits = ((acc.state - acc.state % shift_divisor) / shift_divisor).cast(
            "double"
        )
        next_shard = floor((acc.shard + 1) * (2.0**31 / (high_bits + 1)))
        next_acc = when(
            next_shard < num_shards, make_acc(advance_lcg(acc.state), next_shard)
        )
        return when(acc.state.isNull(), acc).otherwise(
            next_acc.otherwise(make_acc(lit(None), acc.shard))
        )

    initial = make_acc(advance_lcg(seed.cast("decimal(20)")), lit(0)).cast(
        "struct<state: decimal(20), shard: long>"
    )
    return aggregate(
        sequence(lit(1), lit(min(num_shards, MAX_JUMPS))), initial, jump
    ).shard.cast("int")


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings, so widening an integer type moves no rows.

    Adding a shard moves about 1 / (`num_shards` + 1) of the keys, all to the new shard. Null is a valid key.
    """
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Add a `shard` column based on `key`, and a `slot` column with a contiguous zero-based index within the shard.

    To avoid numbering a whole shard in one task, each shard is bucketed by a hash of the full row, which also splits
    hot keys. A first pass counts the rows per bucket, then each bucket is numbered independently. Slots are ordered
    by that hash, giving a pseudorandom order that does not depend on input order or the number of tasks.

    Null keys share one shard. Duplicate rows get consecutive slots; a row with more than `max_repeats` copies is
    spread round-robin over dedicated buckets at the end of its shard. Existing `shard` and `slot` columns are
    replaced and all others are preserved. Empty input returns an empty result.
    """
    hash_col, skew_col, bucket_col, offset_col = (
        unique_column_name(df, name) for name in ("order", "crowd", "cell", "before")
    )
    bucket_bits = max(
        1, SLICES_PER_TASK * get_shuffle_partitions(df) // num_shards
    ).bit_length()
    bucket_key = ["shard", skew_col, bucket_col]
    hash_buckets = {
        skew_col: lit(-1),
        bucket_col: shiftright(hash_col, 63 - bucket_bits),
    }
    row_hash = shiftrightunsigned(
        xxhash64(*(col(quoted(name)).cast("string") for name in df.columns)), 1
    )
    sharded = df.withColumns(
        {hash_col: row_hash, "shard": shard_for_key(col(quoted(key)), num_shards)}
    ).withColumns(hash_buckets)

    hash_counts = materialize(sharded.groupBy(*bucket_key, hash_col).count(), "tally")
    is_hot = col("count") > max_repeats
    bucket_counts = (
        hash_counts.filter(~is_hot)
        .groupBy(bucket_key)
        .agg(F.sum("count").alias("count"))
    )
    if not hash_counts.filter(is_hot).isEmpty():
        hot_keys = broadcast_if_small(
            materialize(hash_counts.filter(is_hot).select("shard", hash_col), "crowds")
        )
        round_robin = {
            skew_col: col(hash_col),
            bucket_col: monotonically_increasing_id() % get_shuffle_partitions(df),
        }
        # Materialize so that the counts and any retried task see the same bucket assignment.
        hot_rows = materialize(
            sharded.join(hot_keys, hot_keys.columns, "left_semi").withColumns(
                round_robin
            ),
            "repeats",
        )
        sharded = sharded.join(hot_keys, hot_keys.columns, "left_anti").unionByName(
            hot_rows
        )
        bucket_counts = bucket_counts.union(hot_rows.groupBy(bucket_key).count())

    running_total = F.sum("count").over(
        Window.partitionBy("shard").orderBy(skew_col, bucket_col)
    )
    offsets = materialize(
        bucket_counts.select(
            *bucket_key, (running_total - col("count")).alias(offset_col)
        ),
        "slices",
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(bucket_key).orderBy(hash_col)) - 1
    )
    numbered = sharded.withColumn("slot", index_in_bucket).join(
        broadcast_if_small(offsets), bucket_key
    )
    passthrough_cols = [
        quoted(name) for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return numbered.select(
        *passthrough_cols, "shard", (col("slot") + col(offset_col)).alias("slot")
    )


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when shards are added, with their current `shard` and new `grown_shard`."""
    key_col = col(quoted(key))
    sharded = df.withColumns(
        {
            "shard": shard_for_key(key_col, num_shards),
            "grown_shard": shard_for_key(key_col, new_num_shards),
        }
    )
    return sharded.filter(col("shard") != col("grown_shard"))


def write_shards(
    df: DataFrame, folder: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write `df` as Parquet to a new `folder`, partitioned by `shard`. Large shards are split across tasks."""
    sharded = df.withColumn("shard", shard_for_key(col(quoted(key)), num_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
