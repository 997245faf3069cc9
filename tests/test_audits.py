from datetime import date

from tests.build import NAN, count_rows, publish, raw, staged, trip
from tripmill.quality.loads import measure_coverage
from tripmill.quality.monitors import find_mismatched_days
from tripmill.quality.revisions import conflicting_copies


def test_reports_only_days_with_mismatched_rows(spark):
    matching = [trip("2023-01-01"), trip("2023-01-01", vendor_id=None)]
    stored = [
        *matching,
        trip("2023-01-02"),
        *[trip("2023-01-04", extra=None)] * 2,
        trip(None),
    ]
    expected = [
        *matching[::-1],
        trip("2023-01-03"),
        *[trip("2023-01-04", mta_tax=None)] * 2,
        trip(None),
        trip(None),
    ]
    assert set(
        count_rows(find_mismatched_days(staged(spark, stored), staged(spark, expected)))
    ) == {
        (date(2023, 1, 2), "surplus", 1, 0),
        (date(2023, 1, 3), "missing", 0, 1),
        (date(2023, 1, 4), "different", 2, 2),
        (None, "different", 1, 2),
    }


def test_coverage_distinguishes_gaps_from_pending_months(spark, tmp_path):
    for month in ("2022-11", "2023-02"):
        publish(tmp_path, f"yellow_tripdata_{month}", [])
    raw_df = raw(
        spark,
        [trip("2022-11-05"), trip("2022-11-05", load=1), trip(None, taxi_type="green")],
    )
    assert set(
        count_rows(
            measure_coverage(raw_df, str(tmp_path)),
            "file_month",
            "status",
            "loads",
            "on_offer",
        )
    ) == {
        (date(2022, 11, 1), "loaded", 2, True),
        (date(2022, 12, 1), "gap", 0, False),
        (date(2023, 1, 1), "gap", 0, False),
        (date(2023, 2, 1), "waiting", 0, True),
    }


def test_duplicates_conflict_only_when_values_differ(spark):
    equivalent = [
        trip("2023-01-01", extra=NAN, mta_tax=-0.0),
        trip("2023-01-01", extra=None, load=1),
    ]
    swapped_nulls = [trip("2023-01-02", extra=None), trip("2023-01-02", mta_tax=None)]
    revised = [trip("2023-01-03"), *[trip("2023-01-03", taxi_type="green", load=1)] * 2]
    conflicts_df = conflicting_copies(raw(spark, equivalent + swapped_nulls + revised))
    assert count_rows(
        conflicts_df, "copies", "variants", "loads", "differing_columns", "tied"
    ) == {
        (2, 2, 1, "extra,mta_tax", True): 1,
        (3, 2, 2, "taxi_type", False): 1,
    }
