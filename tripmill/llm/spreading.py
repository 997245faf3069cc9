"""Query planning helpers: size-based task counts, skew-aware joins, and collision-free temporary column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from tripmill.operators.joins import is_small
from tripmill.runtime import estimate_input_bytes

BYTES_PER_TASK = 128 * 2**20
LEAST_BYTES_PER_TASK = 4 * 2**20
UNKNOWN_SIZE = 2**62


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, bytes_per_task: int = BYTES_PER_TASK) -> int:
    """Estimate the task count for a stage that benefits from large partitions.

    Targets `bytes_per_task` of input files per task, or as little as `LEAST_BYTES_PER_TASK` to avoid idle cores.
    Falls back to the shuffle partition count when the input size is unknown.
    """
    input_bytes = estimate_input_bytes(df)
    if input_bytes >= UNKNOWN_SIZE:
        return get_shuffle_partitions(df)
    min_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        input_bytes // LEAST_BYTES_PER_TASK,
    )
    return max(input_bytes // bytes_per_task + 1, min_tasks)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of `df`, regardless of their case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Left-join `df`, which may be heavily skewed on `key`, to a `lookup` table with one row per key.

    The lookup is broadcast if it is known to be small. Otherwise `df` is salted by `salt_by`, and each lookup row
    is replicated only for the salts that occur with its key, which avoids inflating rare keys.
    """
    if is_small(lookup):
        return df.join(broadcast(lookup), key, "left")
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(
        salt_col, pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df)))
    )
    salted_lookup = salted.select(key, salt_col).distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, salt_col], "left").drop(salt_col)
