"""Check each approximate result against the exact answer, within its stated error bound."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.build import count_rows, raw, trip
from tripmill.plans.staging import filter_valid_trips
from tripmill.schemas import LOAD_KEY, ROUTE_KEY, TRIP_KEY
from tripmill.sketches import distinct, frequencies, membership, overlap, queries
from tripmill.sketches.sampling import build_dev_sample

NULL_ZONE_ID = -1


def valid_trips_with_key(df):
    """Return valid trips as a pandas DataFrame, with a sentinel for null zones and the trip key as a tuple column."""
    trips = (
        filter_valid_trips(df)
        .fillna(NULL_ZONE_ID, list(ROUTE_KEY))
        .toArrow()
        .to_pandas()
    )
    return trips.assign(
        key=list(trips[list(TRIP_KEY)].itertuples(index=False, name=None))
    )


def get_pickup_month(trips):
    return trips.pickup_datetime.dt.to_period("M").dt.start_time.dt.date.rename(
        "pickup_month"
    )


@pytest.fixture(scope="module")
def valid_rows(data):
    return valid_trips_with_key(data.raw())


def test_distinct_trip_estimates_are_within_five_percent(spark, tables, valid_rows):
    groups = dict(
        list(
            valid_rows.groupby(["pickup_location_id", get_pickup_month(valid_rows)]).key
        )
    )
    groups |= {
        (zone, None): keys
        for zone, keys in valid_rows.groupby("pickup_location_id").key
    }
    estimates = (
        queries.approx_distinct_trips(spark, tables).fillna(NULL_ZONE_ID).collect()
    )
    assert {row[:2]: row.raw_rows for row in estimates} == {
        group: len(keys) for group, keys in groups.items()
    }
    for row in estimates:
        assert row.distinct_trips == pytest.approx(
            groups[row[:2]].nunique(), rel=0.05, abs=2
        )


def test_quantiles_are_observed_values_within_rank_error(spark, tables, staged_trips):
    groups = {
        (*group, measure): np.sort(trips[measure].dropna())
        for group, trips in staged_trips.groupby(
            [get_pickup_month(staged_trips), "taxi_type"]
        )
        for measure in frequencies.MEASURES
        if trips[measure].count()
    }
    estimates = queries.approx_amount_quantiles(spark, tables).collect()
    assert len(estimates) == len(groups) * len(frequencies.PERCENTILES)
    for row in estimates:
        sorted_values = groups[row[:3]]
        ranks = np.flatnonzero(sorted_values == row.estimate) + 1
        assert row.value_count == len(sorted_values)
        assert (
            np.abs(ranks - len(sorted_values) * row.percent_point / 100).min()
            <= 0.005 * len(sorted_values) + 1
        )


@pytest.mark.parametrize(
    "share", [0.001, 0.01], ids=["roomy sketch", "overflowing sketch"]
)
def test_finds_all_frequent_routes_and_excludes_rare_routes(data, share):
    counts = (
        data.raw().select(*ROUTE_KEY).toArrow().to_pandas().value_counts().to_dict()
    )
    total = sum(counts.values())
    estimates = frequencies.find_frequent_routes(
        data.raw().repartition(3), share
    ).collect()
    assert {route for route, n in counts.items() if n >= share * total} <= {
        row[:2] for row in estimates
    }
    for row in estimates:
        assert row.total_rows == total
        assert (
            abs(row.estimated_rows - counts[row[:2]])
            <= share / 2 * total
            <= counts[row[:2]]
        )


def test_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, tables, data, valid_rows
):
    loaded_keys = set(valid_rows.key)
    results = queries.approx_seen_before(spark, tables).fillna(NULL_ZONE_ID).collect()
    assert {row[:5]: row.batch_rows for row in results} == valid_trips_with_key(
        data.corrections()
    ).key.value_counts().to_dict()
    assert all(row.maybe_seen for row in results if row[:5] in loaded_keys)
    false_positive_flags = [
        row.maybe_seen for row in results if row[:5] not in loaded_keys
    ]
    assert (
        false_positive_flags
        and sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3
    )


def test_keys_are_unseen_when_month_has_no_filter(spark, warehouse):
    membership.build_key_filter(
        warehouse, raw(spark, [trip("2023-01-05", pickup_location_id=None)])
    )
    batch_df = raw(
        spark, [trip("2023-01-05", pickup_location_id=None, load=1), trip("2023-02-05")]
    )
    probed_df = membership.probe_key_filter(warehouse, batch_df)
    assert set(count_rows(probed_df, "pickup_location_id", "maybe_seen")) == {
        (None, True),
        (1, False),
    }


def test_load_overlap_approximates_jaccard_similarity(spark, tables, valid_rows):
    load_keys = {
        load: set(keys) for load, keys in valid_rows.groupby(list(LOAD_KEY)).key
    }
    pairs = combinations(sorted(load_keys, key=lambda load: load[::-1]), 2)
    expected = {
        (*a, *b): len(load_keys[a] & load_keys[b]) / len(load_keys[a] | load_keys[b])
        for a, b in pairs
    }
    actual = {
        row[:4]: row.overlap
        for row in queries.approx_load_overlap(spark, tables).collect()
    }
    assert actual == pytest.approx(expected, abs=0.05)


def test_overlap_is_exact_for_small_loads(spark):
    days = {0: (1, 2), 1: (2, 1, 1), 2: (2, 3, 4), 3: (9,)}
    raw_df = raw(
        spark,
        [trip(f"2023-01-0{day}", load=load) for load in days for day in days[load]],
    )
    overlap_df = overlap.build_overlap_matrix(overlap.sign_loads(raw_df)).orderBy(
        "first_extracted_at", "second_extracted_at"
    )
    assert [row.overlap for row in overlap_df.collect()] == [
        1.0,
        0.25,
        0.0,
        0.25,
        0.0,
        0.0,
    ]


def test_empty_input_returns_no_estimates(spark):
    empty_df = raw(spark, [])
    assert frequencies.find_frequent_routes(empty_df).isEmpty()
    assert distinct.estimate_distinct_trips(distinct.sketch_loads(empty_df)).isEmpty()


def test_stratified_sample_is_exact_size_unbiased_and_deterministic(
    spark, tables, data, staged_trips
):
    sample_df = queries.stratified_dev_sample(spark, tables)
    sample = sample_df.toArrow().to_pandas()
    stratum_sizes = staged_trips.groupby(
        [get_pickup_month(staged_trips), "taxi_type", "payment_type_name"]
    ).size()
    strata = sample.groupby(
        [get_pickup_month(sample), "taxi_type", "payment_type_name"]
    )
    assert strata.size().equals(
        -(-stratum_sizes // 100)
    ) and strata.stratum_trips.max().equals(stratum_sizes)
    assert sample.weight.sum() == pytest.approx(len(staged_trips))

    tolerance = 3 * np.linalg.norm(sample.weight) / sample.weight.sum()
    for fare in (8, 12, 20, 40):
        share = np.average(sample.fare_amount <= fare, weights=sample.weight)
        assert share == pytest.approx(
            (staged_trips.fare_amount <= fare).mean(), abs=tolerance
        )
    assert count_rows(
        build_dev_sample(data.staged().repartition(5)), *TRIP_KEY
    ) == count_rows(sample_df, *TRIP_KEY)


@pytest.mark.parametrize("count", [15, 70])
def test_pairs_per_task_stay_bounded_as_load_count_grows(spark, count):
    loads_df = raw(spark, [trip("2023-01-01", load=i) for i in range(count)]).select(
        *LOAD_KEY
    )
    pairs_per_task = count_rows(
        overlap.generate_load_pairs(loads_df, loads_per_tile=10).select(
            spark_partition_id()
        )
    )
    assert (
        pairs_per_task.total() == count * (count - 1) // 2
        and max(pairs_per_task.values()) < 400
    )
