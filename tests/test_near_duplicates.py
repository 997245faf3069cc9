import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.build import at, count_rows, staged, trip
from tripmill.analytics.near_duplicates import (
    MATCH_COLUMNS,
    TIME_COLUMNS,
    find_near_duplicate_clusters,
    find_near_duplicate_pairs,
)

# Start near midnight so that matching pairs span grid cell, block and day boundaries.
START = at("2023-01-01 23:57")


def make_shifted_trip(pickup_seconds, dropoff_seconds, **columns):
    dropoff = START + timedelta(hours=1, seconds=dropoff_seconds)
    return trip(
        START + timedelta(seconds=pickup_seconds), dropoff_datetime=dropoff, **columns
    )


def key(row, columns):
    return tuple(row[column] for column in columns)


@pytest.fixture(scope="module")
def trips():
    rng = random.Random(4)
    random_trips = [
        make_shifted_trip(
            rng.randrange(360) + rng.choice([0, 0, 1e-6]),
            rng.randrange(360) + rng.choice([0, 0, 0.5]),
            fare_amount=rng.choice([5.0, 6.0, 7.0]),
            pickup_location_id=rng.choice([1] * 9 + [None]),
            vendor_id=rng.choice([1, 2, None]),
        )
        for _ in range(450)
    ]
    chained_trips = [
        make_shifted_trip(15 * n, 15 * abs(n - 150), fare_amount=9.0)
        for n in range(300)
    ]
    dense_trips = [
        make_shifted_trip(600 + n / 10, 600 - n / 10, fare_amount=(0.0, -0.0)[n % 2])
        for n in range(60)
    ]
    outside_tolerance = [
        make_shifted_trip(1000, 1000),
        make_shifted_trip(1015.000001, 1000),
        make_shifted_trip(1000, 1015.000001),
    ]
    return list(
        {
            key(row, TIME_COLUMNS + MATCH_COLUMNS): row
            for row in random_trips + chained_trips + dense_trips + outside_tolerance
        }.values()
    )


@pytest.fixture(scope="module")
def links(trips):
    trips_with_location = sorted(
        (row for row in trips if row["pickup_location_id"]),
        key=lambda row: key(row, TIME_COLUMNS),
    )
    return [
        (a, b)
        for a, b in combinations(trips_with_location, 2)
        if key(a, MATCH_COLUMNS) == key(b, MATCH_COLUMNS)
        and all(abs(a[t] - b[t]) <= timedelta(seconds=15) for t in TIME_COLUMNS)
    ]


def test_pairs_match_brute_force_comparison(spark, trips, links):
    expected = Counter(
        (
            *key(a, MATCH_COLUMNS),
            *key(a, TIME_COLUMNS),
            *key(b, TIME_COLUMNS),
            a["vendor_id"] == b["vendor_id"] is not None,
        )
        for a, b in links
    )
    assert count_rows(find_near_duplicate_pairs(staged(spark, trips))) == expected


def test_clusters_match_transitive_closure_of_pairs(spark, trips, links):
    clusters = {}
    for pair in links:
        nodes = [key(row, TIME_COLUMNS + MATCH_COLUMNS) for row in pair]
        merged = set().union(*(clusters.get(node, {node}) for node in nodes))
        clusters.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (*node, *min(cluster)[:2], len(cluster), node == min(cluster))
        for node, cluster in clusters.items()
    )
    assert count_rows(find_near_duplicate_clusters(staged(spark, trips))) == expected


def test_unmatched_trips_produce_no_clusters(spark):
    assert find_near_duplicate_clusters(
        staged(spark, [make_shifted_trip(0, 0), make_shifted_trip(16, 0)])
    ).isEmpty()


def test_pairs_in_skewed_cell_are_spread_across_partitions(spark, trips):
    skewed_df = staged(spark, [make_shifted_trip(n / 100, n / 100) for n in range(600)])
    pairs_per_task = count_rows(
        find_near_duplicate_pairs(skewed_df, part_size=20).select(spark_partition_id())
    )
    assert (
        pairs_per_task.total() == 600 * 599 // 2
        and max(pairs_per_task.values()) < pairs_per_task.total() / 3
    )
    assert count_rows(
        find_near_duplicate_pairs(staged(spark, trips), part_size=2)
    ) == count_rows(find_near_duplicate_pairs(staged(spark, trips)))
