"""Exact ranks within groups of any size, without sorting a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from tripmill.operators.joins import join_null_safe

# Values in the same bucket have a relative difference below roughly 1 / BUCKET_RESOLUTION.
BUCKET_RESOLUTION = 8192


def value_bucket(value_col: str) -> Column:
    """Build a monotonic, log-scale `bucket` expression for `rows_at_ranks` from a numeric column of any magnitude."""
    return floor(signum(value_col) * log1p(F.abs(value_col)) * BUCKET_RESOLUTION)


def rows_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    wanted: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Return the rows at the requested ranks in each group, with `first_rank`, `last_rank` and `group_size`.

    `wanted` is a predicate on those three columns that is true if the rank range contains a requested rank.

    Ranks are 1-based, and each row spans `weight` ranks. `bucket` must split the sort order into ranges
    small enough to sort in one task. Per-bucket counts determine each bucket's rank range, so only buckets
    containing a requested rank are sorted, each independently.
    """
    weight = lit(1) if weight is None else weight
    df = df.withColumns({"_bucket": bucket, "_weight": weight})
    group_window = Window.partitionBy(*group_cols)
    buckets = (
        df.groupBy(*group_cols, "_bucket")
        .agg(F.sum("_weight").alias("_size"))
        .withColumn("last_rank", F.sum("_size").over(group_window.orderBy("_bucket")))
        .withColumns(
            {
                "first_rank": expr("last_rank - _size + 1"),
                "group_size": F.sum("_size").over(group_window),
            }
        )
        .filter(wanted)
        .selectExpr(*group_cols, "_bucket", "first_rank - 1 AS _before", "group_size")
    )
    cumulative_window = (
        Window.partitionBy(*group_cols, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(df, buckets, [*group_cols, "_bucket"])
        .withColumn(
            "last_rank", col("_before") + F.sum("_weight").over(cumulative_window)
        )
        .withColumn("first_rank", expr("last_rank - _weight + 1"))
        .filter(wanted)
        .drop("_bucket", "_weight", "_before")
    )


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each group's `group_size` and one column per entry in `ranks` with the value at that ascending rank.

    Each rank function maps the group size to a 1-based position. `value_col` must be numeric and non-null.
    Duplicate values are pre-aggregated before the shuffle, so even a heavily skewed value becomes one row.
    """
    positions = {name: rank_fn(col("group_size")) for name, rank_fn in ranks.items()}
    conditions = {
        name: position.between(col("first_rank"), col("last_rank"))
        for name, position in positions.items()
    }

    counts = df.groupBy(*group_cols, value_col).agg(count("*").alias("_repeats"))
    ranked = rows_at_ranks(
        counts,
        group_cols,
        value_bucket(value_col),
        [value_col],
        reduce(or_, conditions.values()),
        col("_repeats"),
    )
    agg_exprs = [
        F.max(when(condition, col(value_col))).alias(name)
        for name, condition in conditions.items()
    ]
    return ranked.groupBy(*group_cols, "group_size").agg(*agg_exprs)


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's `group_size` and named percentiles, interpolating linearly between adjacent values."""

    def make_rank_fn(percent: int, round_up: bool) -> Callable[[Column], Column]:
        return (
            lambda size: call_function(
                "div", (size - 1) * percent + (99 if round_up else 0), lit(100)
            )
            + 1
        )

    def interpolate(name: str, percent: int) -> Column:
        low = col(f"{name}_low")
        high = col(f"{name}_high")
        fraction = (col("group_size") - 1) * percent % 100 / 100
        return (
            when(low == high, low).otherwise(low + fraction * (high - low)).alias(name)
        )

    ranks = {
        f"{name}_{bound}": make_rank_fn(p, bound == "high")
        for name, p in percentiles.items()
        for bound in ("low", "high")
    }
    bounds = values_at_ranks(df, group_cols, value_col, ranks)
    return bounds.select(
        *group_cols,
        "group_size",
        *[interpolate(name, p) for name, p in percentiles.items()],
    )
