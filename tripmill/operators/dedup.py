"""Skew-tolerant deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id, when


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to `order_by`. Null keys compare as equal.

    Spark rewrites the rank filter as a window group limit before and after the shuffle, so each input
    task emits at most one row per key and hot keys do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def mark_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that is true only for the row `deduplicate` would keep for each key.

    No rows can be dropped, so ranking runs in two stages to avoid skew: first within each input partition,
    then across the first rows of those partitions. The remaining duplicates stay distributed in both stages.
    """
    is_first = (
        row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*order_by)) == 1
    )
    return (
        df.withColumn("_heat", spark_partition_id())
        .withColumn(flag_col, is_first)
        .withColumn("_heat", when(~col(flag_col), col("_heat")))
        .withColumn(flag_col, col(flag_col) & is_first)
        .drop("_heat")
    )
