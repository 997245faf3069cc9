"""Named queries that run the staged-trip reports against a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.analytics import (
    fares,
    fleet,
    near_duplicates,
    network,
    refunds,
    revenue,
    zones,
)
from tripmill.dataset import Dataset
from tripmill.windows import HISTORY_WINDOW


def top_payment_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten payment types by trip count."""
    return revenue.top_payment_types(Dataset(spark, folder).report())


def monthly_report_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly metrics with subtotals by taxi type and payment type."""
    return revenue.monthly_rollup(Dataset(spark, folder).staged())


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each payment type's monthly trip share and tip rate."""
    return revenue.payment_mix(Dataset(spark, folder).report())


def rolling_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily trip counts and revenue with rolling seven-day and month-to-date totals."""
    return revenue.rolling_revenue(Dataset(spark, folder).report())


def payment_name_as_of_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue by the payment type name in effect at pickup time."""
    dataset = Dataset(spark, folder)
    return revenue.revenue_by_payment_name_as_of_pickup(
        dataset.staged(), dataset.lookup_edits()
    )


def match_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Match refunds dropped during staging to their original trips and compute the net amount."""
    return refunds.match_refunds(Dataset(spark, folder).raw(), HISTORY_WINDOW)


def net_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue net of refunds, which the report excludes."""
    dataset = Dataset(spark, folder)
    return refunds.net_revenue(
        dataset.report(), refunds.match_refunds(dataset.raw(), HISTORY_WINDOW)
    )


def district_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly trip flows between districts."""
    dataset = Dataset(spark, folder)
    return zones.district_flows(dataset.staged(), dataset.zones())


def top_routes_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three destinations by trip count per pickup zone and month."""
    dataset = Dataset(spark, folder)
    return zones.top_routes(dataset.trip_keys(), dataset.zones())


def zone_weekly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return pickups, dropoffs and the resulting taxi surplus per zone and hour of the week."""
    dataset = Dataset(spark, folder)
    return zones.weekly_demand(dataset.trip_keys(), dataset.zones())


def cluster_zone_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return zones.cluster_by_hourly_demand(Dataset(spark, folder).trip_keys())


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's monthly PageRank in the trip flow graph."""
    return network.rank_zones_by_flow(Dataset(spark, folder).trip_keys())


def fastest_zone_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortest travel time between all connected zones, including pairs with no direct trip."""
    return network.find_fastest_paths(Dataset(spark, folder).trip_keys())


def zone_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Group zones into service areas so that most trips start and end in the same area."""
    return network.detect_zone_communities(Dataset(spark, folder).trip_keys())


def fare_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact median, 90th and 99th percentile fare per pickup zone and taxi type."""
    return fares.fare_percentiles(Dataset(spark, folder).staged())


def fare_outliers_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips whose fare is an outlier within their distance band."""
    return fares.fare_outliers(Dataset(spark, folder).staged())


def peak_trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily peak number of concurrent trips and when it was first reached."""
    return fleet.peak_trips(Dataset(spark, folder).staged())


def minimum_fleet_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum fleet size needed to serve each day's trips without driving empty between zones."""
    return fleet.minimum_fleet(Dataset(spark, folder).staged())


def near_duplicate_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of staged trips with the same route and fare whose timestamps differ by a few seconds."""
    return near_duplicates.find_near_duplicate_pairs(Dataset(spark, folder).staged())


def near_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return clusters of near-duplicate trips, flagging the trip to keep in each."""
    return near_duplicates.find_near_duplicate_clusters(
        Dataset(spark, folder).trip_keys()
    )
