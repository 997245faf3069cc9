import random
from collections import Counter
from datetime import date

import pytest

from tests.build import NAN, at, count_rows, create_df, raw, trip, values
from tripmill import TimeWindow
from tripmill.operators.joins import enrich_lookup
from tripmill.plans.report import daily_report
from tripmill.plans.staging import distinct_trip_keys, add_rejection_reason, stage_trips
from tripmill.schemas import LOOKUP_EDITS_SCHEMA, TRIP_KEY, TRIP_VALUE_COLUMNS
from tripmill.sources.lookups import apply_edits, build_default_lookup

WINDOW = TimeWindow.of("2023-01-01", "2023-01-03")
ZERO_FARE_FIELDS = {
    "fare_amount": 0.0,
    "total_amount": 0.0,
    "pickup_location_id": None,
    "payment_type": 2,
}

EDGE_CASES = [
    (trip("2023-01-01 00:00", tip_amount=1.0), "superseded"),
    (trip("2023-01-01 00:00", tip_amount=2.0, total_amount=12.0, load=1), None),
    (
        trip(
            "2023-01-01 08:00",
            fare_amount=20.0,
            passenger_count=None,
            trip_distance=NAN,
        ),
        None,
    ),
    (trip("2023-01-01 09:00", **ZERO_FARE_FIELDS), "superseded"),
    (trip("2023-01-01 09:00", **ZERO_FARE_FIELDS, taxi_type="green", load=1), None),
    (trip("2023-01-02 10:00", payment_type=5), None),
    (trip("2023-01-02 11:00", payment_type=99, tip_amount=-1.0), None),
    (trip("2023-01-02 23:59:59.999999", payment_type=None), None),
    (
        trip(
            "2023-01-02 12:00",
            -60,
            payment_type=0,
            trip_distance=-1.5,
            passenger_count=None,
        ),
        None,
    ),
    (trip("2023-01-03 00:00"), "outside_window"),
    (trip("2022-12-31 23:59:59"), "outside_window"),
    (trip(None), "no_pickup"),
    (trip("2023-01-01 05:00", minutes=None, fare_amount=-1.0), "no_dropoff"),
    (trip("2023-01-01 06:00", fare_amount=-5.0), "negative_fare"),
    (trip("2023-01-01 07:00", fare_amount=None), "no_fare"),
    (trip("2023-01-01 07:30", fare_amount=NAN), "no_fare"),
]


@pytest.fixture
def lookup(spark):
    return build_default_lookup(spark)


def make_duplicate_trips(seed):
    choice = random.Random(seed).choice
    return [
        trip(
            choice(["2023-01-01 10:00", "2023-01-02 00:00", "2023-01-02 12:00"]),
            load=choice([0, 1]),
            pickup_location_id=choice([1, None]),
            fare_amount=choice([0.0, -0.0, 5.0]),
            vendor_id=choice([1, 2, None]),
            tip_amount=choice([0.0, 1.0, None, NAN]),
            taxi_type=choice(["yellow", "green", "Yellow"]),
        )
        for _ in range(150)
    ]


def test_daily_report_handles_edge_cases(spark, lookup):
    report_df = daily_report(
        stage_trips(raw(spark, [row for row, _ in EDGE_CASES]), lookup, WINDOW)
    )
    assert set(count_rows(report_df)) == {
        (date(2023, 1, 1), "green", "cash", 1, 1, 2.0, 0.0, 0.0, 0.0, 2.0, 0.0),
        (
            date(2023, 1, 1),
            "yellow",
            "credit_card",
            2,
            1,
            2.0,
            30.0,
            2.0,
            22.0,
            2.0,
            15.0,
        ),
        (
            date(2023, 1, 2),
            "yellow",
            "flex_fare",
            1,
            None,
            -1.5,
            10.0,
            0.0,
            10.0,
            -1.5,
            10.0,
        ),
        (date(2023, 1, 2), "yellow", "unknown", 3, 3, 6.0, 30.0, -1.0, 30.0, 2.0, 10.0),
    }


def test_rejected_rows_get_first_matching_reason(spark):
    labeled_df = add_rejection_reason(
        raw(spark, [row for row, _ in EDGE_CASES]), WINDOW
    )
    expected = Counter(
        (row["pickup_datetime"], row["extracted_at"], reason)
        for row, reason in EDGE_CASES
    )
    assert (
        count_rows(labeled_df, "pickup_datetime", "extracted_at", "reason") == expected
    )


def test_deduplication_uses_every_trip_key_column(spark, lookup):
    changed_values = [at("2023-01-01 10:01"), at("2023-01-01 10:11"), 7, 7, 11.0]
    variants = [
        trip("2023-01-01 10:00", **{name: value})
        for name, value in zip(TRIP_KEY, changed_values)
    ]
    assert (
        stage_trips(raw(spark, [trip("2023-01-01 10:00"), *variants]), lookup).count()
        == 6
    )


def test_deduplication_matches_reference_sort_regardless_of_partitioning(spark, lookup):
    duplicates = make_duplicate_trips(seed=1)
    normalized = [
        {name: None if value != value else value for name, value in row.items()}
        for row in duplicates
    ]
    normalized.sort(
        key=lambda row: [(row[name] is None, row[name]) for name in TRIP_VALUE_COLUMNS]
    )
    normalized.sort(key=lambda row: row["extracted_at"], reverse=True)
    latest_by_key = {
        tuple(row[name] for name in TRIP_KEY): row for row in reversed(normalized)
    }
    expected = Counter(
        tuple(row[name] for name in TRIP_KEY + TRIP_VALUE_COLUMNS)
        for row in latest_by_key.values()
    )

    raw_df = raw(spark, duplicates + duplicates[::-1]).repartition(5)
    assert (
        count_rows(stage_trips(raw_df, lookup), *TRIP_KEY, *TRIP_VALUE_COLUMNS)
        == expected
    )
    assert (
        count_rows(
            add_rejection_reason(raw_df).filter("reason IS NULL"),
            *TRIP_KEY,
            *TRIP_VALUE_COLUMNS
        )
        == expected
    )
    assert count_rows(distinct_trip_keys(raw_df)) == Counter(list(latest_by_key))


def test_staging_adjacent_windows_equals_staging_their_union(spark, lookup):
    raw_df = raw(spark, make_duplicate_trips(seed=2))
    midpoint = at("2023-01-02")
    halves = [TimeWindow(WINDOW.start, midpoint), TimeWindow(midpoint, WINDOW.end)]
    first, second, combined = (
        count_rows(stage_trips(raw_df, lookup, window)) for window in (*halves, WINDOW)
    )
    assert first + second == combined


def test_salted_join_matches_broadcast_join(spark, lookup):
    facts_df = create_df(
        spark,
        "id bigint, code bigint",
        [(n, [1, 1, 2, 99, None][n % 5]) for n in range(100)],
    )
    args = (
        facts_df,
        lookup,
        {"code": "payment_type_id"},
        {"payment_type_name": "unknown"},
    )
    salted_counts = count_rows(enrich_lookup(*args, max_broadcast_bytes=0))
    assert (
        salted_counts == count_rows(enrich_lookup(*args))
        and salted_counts.total() == 100
    )


def test_applies_latest_complete_edit_per_id(spark):
    lookup = create_df(
        spark,
        "payment_type_id bigint, payment_type_name string",
        [(1, "card"), (2, "cash")],
    )
    early, late = at("2023-01-01"), at("2023-02-01")
    edits = [
        (1, "z", early),
        (1, "B", late),
        (1, "a", late),
        (2, None, late),
        (None, "x", late),
        (3, "new", early),
    ]
    assert values(
        apply_edits(lookup, create_df(spark, LOOKUP_EDITS_SCHEMA, edits)),
        "payment_type_name",
    ) == ["a", "cash", "new"]
