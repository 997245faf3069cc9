"""Approximate quantiles and heavy hitters using mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    split,
    struct,
)

from tripmill.functions.times import month_of
from tripmill.schemas import ROUTE_KEY

MEASURES = ("fare_amount", "total_amount", "trip_distance")
PERCENTILES = (1, 25, 50, 75, 95, 99)

# Partial sketches are first merged in this many groups so that no single task has to merge them all.
MERGE_GROUPS = 256


def estimate_amount_quantiles(
    staged: DataFrame,
    measures: Sequence[str] = MEASURES,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per month, taxi type and measure, with a relative rank error of at most `rank_error`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            percentile_approx(name, probabilities, math.ceil(1 / rank_error)).alias(
                "estimates"
            ),
        )
        for name in measures
    ]
    percentile_col = (
        get(lit(list(percentiles)), "position").cast("bigint").alias("percent_point")
    )
    return (
        staged.groupBy(month_of("pickup_datetime").alias("pickup_month"), "taxi_type")
        .agg(array(*summaries).alias("summaries"))
        .select("pickup_month", "taxi_type", inline("summaries"))
        .select("*", posexplode("estimates").alias("position", "estimate"))
        .select(
            "pickup_month",
            "taxi_type",
            "measure",
            percentile_col,
            "value_count",
            "estimate",
        )
    )


def find_frequent_routes(raw: DataFrame, support: float = 0.001) -> DataFrame:
    """Return every route with a relative frequency of at least `support`, and none below `support / 2`.

    A frequent-items sketch with `n` entries has an error of at most `3.5 / n` of the row count. The sketch is
    sized for an error of `support / 4`, and routes estimated at `0.75 * support` or more are returned.
    """
    max_items_tracked = math.ceil(4 * 3.5 / support)
    max_routes = math.ceil(2 / support)
    route_parts = split("item", " ")
    return (
        raw.dropna(subset=list(ROUTE_KEY))
        .select(
            concat_ws(" ", *ROUTE_KEY).alias("route"),
            (spark_partition_id() % MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(route, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        # Group by a constant because `approx_top_k_combine` fails on empty partitions in a global aggregate.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
        .selectExpr(
            "total_rows", f"inline(approx_top_k_estimate(sketch, {max_routes}))"
        )
        .filter(col("count") >= 0.75 * support * col("total_rows"))
        .select(
            *[
                route_parts[index].cast("bigint").alias(name)
                for index, name in enumerate(ROUTE_KEY)
            ],
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
