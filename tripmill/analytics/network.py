"""Graph analytics on taxi zones. Trips are first aggregated to one edge per pair of zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, least

from tripmill.functions.times import month_of, seconds_between
from tripmill.operators.communities import find_communities
from tripmill.operators.pagerank import pagerank
from tripmill.operators.paths import shortest_paths
from tripmill.operators.ranks import values_at_ranks
from tripmill.runtime import materialize
from tripmill.schemas import ROUTE_KEY

# Durations outside this range are more likely meter errors than real travel times.
LEG_SECONDS_RANGE = (60, 10_800)


def rank_zones_by_flow(trips: DataFrame) -> DataFrame:
    """Compute each zone's monthly PageRank, with edges weighted by trip count."""
    edges = materialize(
        trips.dropna(subset=list(ROUTE_KEY))
        .groupBy(month_of("pickup_datetime"), *ROUTE_KEY)
        .count()
        .toDF("pickup_month", "source", "target", "weight")
    )
    unpivot_expr = (
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, arriving)"
    )
    totals = (
        edges.selectExpr("pickup_month", unpivot_expr)
        .groupBy("pickup_month", "node")
        .agg(F.sum("leaving").alias("trips_out"), F.sum("arriving").alias("trips_in"))
    )
    scores = pagerank(edges, graph="pickup_month")
    return scores.join(totals, ["pickup_month", "node"]).withColumnRenamed(
        "node", "location_id"
    )


def find_fastest_paths(trips: DataFrame) -> DataFrame:
    """Compute the shortest travel time between all connected zones, weighting edges by median trip duration."""
    durations = (
        trips.select(*ROUTE_KEY, seconds_between("pickup_datetime", "dropoff_datetime"))
        .toDF("source", "target", "seconds")
        .filter(
            (col("source") != col("target"))
            & col("seconds").between(*LEG_SECONDS_RANGE)
        )
    )
    lower_median = {"cost": lambda size: ceil(size / 2)}
    edges = materialize(
        values_at_ranks(durations, ["source", "target"], "seconds", lower_median).drop(
            "group_size"
        )
    )
    return (
        shortest_paths(edges)
        .join(
            edges.withColumnRenamed("cost", "direct_seconds"),
            ["source", "target"],
            "left",
        )
        .toDF(
            "from_location_id",
            "to_location_id",
            "travel_seconds",
            "legs",
            "direct_seconds",
        )
    )


def detect_zone_communities(trips: DataFrame) -> DataFrame:
    """Group zones into communities so that most trips start and end in the same community."""
    edges = materialize(
        trips.filter(col("pickup_location_id") != col("dropoff_location_id"))
        .groupBy(least(*ROUTE_KEY).alias("one"), greatest(*ROUTE_KEY).alias("other"))
        .agg(count("*").alias("weight"))
    )
    return find_communities(edges).toDF("location_id", "trip_ends", "community_id")
