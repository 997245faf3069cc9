"""Pickup and dropoff zone analytics. Trips are aggregated before they are joined to the zone lookup."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    hour,
    ifnull,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from tripmill.functions.times import is_weekend, month_of, iso_weekday
from tripmill.operators.joins import enrich_lookup
from tripmill.operators.kmeans import kmeans
from tripmill.plans.staging import UNKNOWN
from tripmill.runtime import materialize
from tripmill.schemas import ROUTE_KEY

HOURS_PER_WEEK = 7 * 24

# 24 weekday hours followed by 24 weekend hours.
PROFILE_DIMENSIONS = 2 * 24


def district_flows(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate monthly trips between districts, with each flow's share of its pickup district's trips."""
    flows = staged.groupBy(
        month_of("pickup_datetime").alias("pickup_month"), *ROUTE_KEY
    ).agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("amount"),
        F.sum("trip_distance").alias("miles"),
        count("trip_distance").alias("measured_trips"),
    )
    for event in ("pickup", "dropoff"):
        districts = zones.select(
            "location_id", col("district").alias(f"{event}_district")
        )
        flows = enrich_lookup(
            flows,
            districts,
            {f"{event}_location_id": "location_id"},
            {f"{event}_district": UNKNOWN},
        )
    origin_total = F.sum("trip_count").over(
        Window.partitionBy("pickup_month", "pickup_district")
    )
    return (
        flows.groupBy("pickup_month", "pickup_district", "dropoff_district")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("amount").alias("total_amount"),
            try_divide(F.sum("miles"), F.sum("measured_trips")).alias(
                "avg_trip_distance"
            ),
        )
        .withColumn("origin_share", col("trip_count") / origin_total)
    )


def top_routes(trips: DataFrame, zones: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` destinations by trip count per pickup zone and month. Ties go to the lower zone id."""
    rank_window = Window.partitionBy("pickup_month", "pickup_location_id").orderBy(
        desc("trip_count"), "dropoff_location_id"
    )
    routes = (
        trips.dropna(subset=list(ROUTE_KEY))
        .groupBy(month_of("pickup_datetime").alias("pickup_month"), *ROUTE_KEY)
        .agg(
            count("*").alias("trip_count"), avg("fare_amount").alias("avg_fare_amount")
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
    )
    zone_names = zones.select(
        "location_id", col("zone_name").alias("dropoff_zone_name")
    )
    return enrich_lookup(
        routes, zone_names, {"dropoff_location_id": "location_id"}
    ).select(
        "pickup_month",
        "pickup_location_id",
        col("place").cast("bigint"),
        "dropoff_location_id",
        "dropoff_zone_name",
        "trip_count",
        "avg_fare_amount",
    )


def weekly_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per zone and hour of the week, with cumulative net dropoffs since Monday."""

    def build_event_struct(event: str) -> Column:
        hour_of_week = (iso_weekday(f"{event}_datetime") - 1) * 24 + hour(
            f"{event}_datetime"
        )
        zone = col(f"{event}_location_id")
        return struct(
            zone.alias("location_id"),
            hour_of_week.alias("hour"),
            lit(event).alias("end"),
        )

    counts = (
        trips.select(
            inline(array(build_event_struct("pickup"), build_event_struct("dropoff")))
        )
        .groupBy("location_id", "hour")
        .agg(
            *[
                count_if(col("end") == event).alias(f"{event}s")
                for event in ("pickup", "dropoff")
            ]
        )
    )
    grid = zones.select(
        "location_id", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))).alias("hour")
    )
    surplus = F.sum(col("dropoffs") - col("pickups")).over(
        Window.partitionBy("location_id").orderBy("hour")
    )
    return (
        grid.join(counts, ["location_id", "hour"], "left")
        .fillna(0, ["pickups", "dropoffs"])
        .select(
            "location_id",
            expr("hour div 24 + 1").alias("day_of_week"),
            expr("hour % 24L").alias("hour_of_day"),
            "pickups",
            "dropoffs",
            surplus.alias("running_surplus"),
        )
    )


def cluster_by_hourly_demand(
    trips: DataFrame, num_clusters: int = 4, min_trips: int = 20
) -> DataFrame:
    """Run k-means on the hourly pickup distributions of zones with at least `min_trips` trips."""
    hour_bucket = hour("pickup_datetime") + when(
        is_weekend("pickup_datetime"), 24
    ).otherwise(0)
    profile = transform(
        sequence(lit(0), lit(PROFILE_DIMENSIONS - 1)),
        lambda i: ifnull(try_element_at("cells", i), lit(0)) / col("trip_count"),
    )
    profiles = (
        trips.filter(isnotnull("pickup_location_id"))
        .groupBy(col("pickup_location_id").alias("id"), hour_bucket.alias("cell"))
        .agg(count("*").alias("trips"))
        .groupBy("id")
        .agg(
            F.sum("trips").alias("trip_count"),
            map_from_entries(collect_list(struct("cell", "trips"))).alias("cells"),
        )
        .filter(col("trip_count") >= min_trips)
        .select("id", "trip_count", profile.alias("position"))
    )
    assignments = kmeans(materialize(profiles), num_clusters)
    cluster_ids = assignments.groupBy("cluster").agg(F.min("id").alias("cluster_id"))
    return assignments.join(broadcast(cluster_ids), "cluster").selectExpr(
        "id AS pickup_location_id",
        "trip_count",
        "cluster_id",
        "distance AS centre_distance",
    )
