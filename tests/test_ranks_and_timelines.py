"""Compare operators that split groups into buckets with reference implementations over whole groups."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.build import INFINITY, at, count_rows, create_df, staged, trip
from tripmill.analytics import fleet, queries
from tripmill.operators.ranks import exact_percentiles, values_at_ranks

START = at("2023-03-11 22:00")


def random_trips(seed, count, minutes, durations):
    rng = random.Random(seed)
    return [
        trip(
            START
            + timedelta(
                minutes=rng.randrange(minutes), microseconds=rng.choice([0, 0, 0, 1])
            ),
            rng.choice(durations),
            pickup_location_id=rng.choice([1, 1, 1, 2, None]),
            dropoff_location_id=rng.choice([1, 1, 2]),
            taxi_type=rng.choice(["yellow", "yellow", "green"]),
        )
        for _ in range(count)
    ]


def reference_minimum_fleet(trips):
    """Return the trip count and minimum fleet size per taxi type and day.

    The fleet size is the trip count minus the size of a maximum bipartite matching, found with augmenting paths.
    """
    groups = defaultdict(list)
    for row in trips:
        if row["dropoff_datetime"] > row["pickup_datetime"]:
            groups[row["taxi_type"], row["pickup_datetime"].date()].append(row)

    def can_follow(a, b):
        same_zone = a["dropoff_location_id"] == b["pickup_location_id"]
        return same_zone and timedelta(0) <= b["pickup_datetime"] - a[
            "dropoff_datetime"
        ] <= timedelta(minutes=15)

    def augment(a, successors, matching, visited):
        for b in successors[a]:
            if b not in visited:
                visited.add(b)
                if b not in matching or augment(
                    matching[b], successors, matching, visited
                ):
                    matching[b] = a
                    return True
        return False

    result = Counter()
    for group_key, rows in groups.items():
        successors, matching = [
            [n for n, b in enumerate(rows) if can_follow(a, b)] for a in rows
        ], {}
        result[
            *group_key,
            len(rows),
            sum(not augment(a, successors, matching, set()) for a in range(len(rows))),
        ] = 1
    return result


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.normal(0, 1e6, 500),
        "one bucket": 100 + rng.random(500) * 1e-6,
        "hot value": np.r_[np.full(900, 7.5), rng.integers(-3, 20, 101)],
        "single": np.array([3.0]),
        None: np.array([0.0, -0.0, -1.0, 1e300]),
    }
    df = create_df(
        spark,
        "name string, x double",
        [(name, x) for name, xs in groups.items() for x in xs.tolist()],
    )
    percentiles = {"low": 0, "p33": 33, "p50": 50, "p99": 99, "high": 100}
    actual = {
        row[0]: row[1:]
        for row in exact_percentiles(
            df.repartition(3), ["name"], "x", percentiles
        ).collect()
    }
    assert actual == {
        name: pytest.approx(
            (len(xs), *np.percentile(xs, list(percentiles.values()))), rel=1e-12
        )
        for name, xs in groups.items()
    }


def test_values_at_ranks_handles_infinity(spark):
    df = create_df(
        spark, "name string, x double", [("a", x) for x in (INFINITY, 1.0, -INFINITY)]
    )
    ranks = {"first": lambda size: lit(1), "last": lambda size: size}
    assert set(count_rows(values_at_ranks(df, ["name"], "x", ranks))) == {
        ("a", 3, -INFINITY, INFINITY)
    }


def test_peak_concurrency_matches_brute_force_count(spark):
    trips = random_trips(
        2, 200, minutes=300, durations=[-5, 0, 1, 30, 60, 120, 24 * 60, 24 * 60 + 1]
    )
    trips += [
        trip("2023-04-01 23:00", 60),
        trip("2023-04-05 00:00", 24 * 60),
        trip("2023-04-08 23:59", 2),
    ]
    intervals = [
        (row["taxi_type"], row["pickup_datetime"], row["dropoff_datetime"])
        for row in trips
        if timedelta(0)
        < row["dropoff_datetime"] - row["pickup_datetime"]
        <= timedelta(days=1)
    ]
    peaks = {}
    for taxi_type, timestamp in sorted(
        {
            (taxi_type, t)
            for taxi_type, start, end in intervals
            for t in (start, at(end.date()))
        }
    ):
        concurrency = sum(
            other_type == taxi_type and start <= timestamp < end
            for other_type, start, end in intervals
        )
        if concurrency > peaks.get((taxi_type, timestamp.date()), (0,))[0]:
            peaks[taxi_type, timestamp.date()] = (concurrency, timestamp)
    assert set(count_rows(fleet.peak_trips(staged(spark, trips)))) == {
        (*key, *peak) for key, peak in peaks.items()
    }


@pytest.mark.parametrize(
    ("count", "minutes"), [(400, 180), (900, 6000)], ids=["dense", "sparse"]
)
def test_minimum_fleet_matches_reference(spark, count, minutes):
    trips = random_trips(3, count, minutes, durations=[-1, 0, 1, 5, 10, 15, 40])
    trips_with_location = [row for row in trips if row["pickup_location_id"]]
    assert count_rows(
        fleet.minimum_fleet(staged(spark, trips))
    ) == reference_minimum_fleet(trips_with_location)


def test_minimum_fleet_matches_reference_on_full_table(spark, tables, staged_trips):
    trips_with_location = staged_trips.dropna(
        subset=["pickup_location_id", "dropoff_location_id"]
    ).to_dict("records")
    assert count_rows(
        queries.minimum_fleet_size(spark, tables)
    ) == reference_minimum_fleet(trips_with_location)
