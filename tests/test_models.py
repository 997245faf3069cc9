"""Test each model on held-out trips, against a naive baseline, and on edge cases."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.build import INFINITY, at, create_df, staged, trip, values
from tripmill.models import demand, payments, queries
from tripmill.models.anomalies import TripAnomalyModel
from tripmill.models.duration import DurationModel
from tripmill.models.fare import FareModel
from tripmill.models.features import EmptyTrainingSetError
from tripmill.models.queries import CUTOFF
from tripmill.schemas import TRIP_KEY

NULL_FEATURES = dict.fromkeys(
    (
        "vendor_id",
        "passenger_count",
        "trip_distance",
        "pickup_location_id",
        "dropoff_location_id",
        "payment_type",
    )
)
EDGE_CASE_TRIPS = [
    trip("2023-02-01", **NULL_FEATURES, tip_amount=None),
    trip(
        "2023-02-02",
        -600,
        trip_distance=-5.0,
        pickup_location_id=999,
        taxi_type="blue",
        fare_amount=0.0,
    ),
    trip(
        "2023-02-03",
        1e6,
        trip_distance=INFINITY,
        fare_amount=INFINITY,
        tip_amount=INFINITY,
        passenger_count=2**62,
    ),
]


def make_linear_fare_trips(count=240):
    """Build synthetic trips priced at $3 plus $2 per mile and $0.50 per minute."""
    trips = []
    for n in range(count):
        miles, minutes = 2 + n % 7 / 10, 10 + n % 5
        fare = 3 + 2 * miles + minutes / 2
        pickup = at("2022-12-20 10:00") + timedelta(seconds=n)
        trips.append(
            trip(
                pickup,
                minutes,
                trip_distance=miles,
                fare_amount=fare,
                total_amount=fare,
            )
        )
    return trips


def split_at_cutoff(trips):
    return trips[trips.pickup_datetime < CUTOFF], trips[trips.pickup_datetime >= CUTOFF]


def test_fare_model_beats_median_baseline(spark, tables, staged_trips):
    train, holdout = split_at_cutoff(staged_trips)
    predictions = queries.predict_fare(spark, tables).toArrow().to_pandas()
    assert (
        len(predictions) == len(holdout)
        and predictions.predicted_fare.between(0, 1e4).all()
    )
    mae = (predictions.predicted_fare - predictions.fare_amount).abs().mean()
    assert mae <= 0.2 * (holdout.fare_amount - train.fare_amount.median()).abs().mean()


def test_fare_model_learns_metered_and_flat_fares(spark, tmp_path):
    airport_trips = [
        trip(f"2022-12-2{n}", 30 + n, pickup_location_id=9, fare_amount=52.0)
        for n in range(4)
    ]
    model = FareModel.fit(
        staged(spark, make_linear_fare_trips() + airport_trips),
        CUTOFF,
        str(tmp_path / "model"),
    )
    holdout = [
        trip("2023-01-05", 12, trip_distance=2.5),
        trip("2023-01-06", pickup_location_id=2, dropoff_location_id=9),
    ]
    fares = [
        row.predicted_fare
        for row in model.predict(staged(spark, holdout + EDGE_CASE_TRIPS)).collect()
    ]
    assert fares[:2] == pytest.approx([14.0, 52.0], abs=0.1)
    assert all(0 <= fare < math.inf for fare in fares)


def test_duration_model_beats_median_baseline(spark, tables, staged_trips):
    seconds = (
        staged_trips.dropoff_datetime - staged_trips.pickup_datetime
    ) // pd.Timedelta(seconds=1)
    train, holdout = split_at_cutoff(
        staged_trips.assign(seconds=seconds).query("1 <= seconds <= 10800")
    )
    predictions = queries.predict_trip_duration(spark, tables).toArrow().to_pandas()
    assert list(predictions) == [*TRIP_KEY, "duration_seconds", "predicted_seconds"]
    assert sorted(predictions.duration_seconds) == sorted(holdout.seconds)
    mae = (predictions.predicted_seconds - predictions.duration_seconds).abs().mean()
    assert mae <= 0.6 * (holdout.seconds - train.seconds.median()).abs().mean()


def test_unseen_routes_fall_back_to_typical_duration(spark, tmp_path):
    model = DurationModel.fit(
        staged(spark, make_linear_fare_trips()), str(tmp_path / "model")
    )
    assert values(
        model.predict(staged(spark, EDGE_CASE_TRIPS)), "predicted_seconds"
    ) == pytest.approx([720] * 3, rel=0.05)


def test_tip_probabilities_have_high_auc_and_match_tip_rate(
    spark, tables, staged_trips
):
    predictions = queries.predict_tipping(spark, tables).toArrow().to_pandas()
    assert len(predictions) == split_at_cutoff(staged_trips)[1].tip_amount.count()
    num_positive = predictions.tipped.sum()
    num_negative = (~predictions.tipped).sum()
    auc = (
        predictions.tip_probability.rank()[predictions.tipped].mean()
        - (num_positive + 1) / 2
    ) / num_negative
    assert auc >= 0.85
    assert predictions.tip_probability.mean() == pytest.approx(
        predictions.tipped.mean(), abs=0.05
    )


def test_payment_model_beats_majority_class_baseline(spark, tables, staged_trips):
    labels = (
        split_at_cutoff(staged_trips)[0]
        .query("payment_type_name != 'unknown'")
        .payment_type_name
    )
    predictions = queries.infer_unknown_payments(spark, tables).toArrow().to_pandas()
    assert len(predictions) == len(staged_trips) - len(labels)
    assert (
        set(predictions.predicted_name) <= set(labels)
        and predictions.confidence.between(0, 1).all()
    )
    labeled = predictions.query("payment_type_name != 'unknown'")
    accuracy = (labeled.predicted_name == labeled.payment_type_name).mean()
    assert accuracy >= (labeled.payment_type_name == labels.mode()[0]).mean() + 0.05


def test_single_class_model_always_predicts_that_class(spark, tmp_path):
    model = payments.fit_payment_type(
        staged(spark, make_linear_fare_trips()), str(tmp_path / "model")
    )
    predictions = payments.predict_payment_type(
        model, staged(spark, EDGE_CASE_TRIPS)
    ).collect()
    assert [(row.predicted_name, row.confidence) for row in predictions] == [
        ("credit_card", 1.0)
    ] * 3


@pytest.mark.parametrize(
    "fit",
    [
        lambda trips, path: FareModel.fit(trips, CUTOFF, path),
        DurationModel.fit,
        payments.fit_tipping,
    ],
)
def test_fit_raises_on_empty_training_set(spark, tmp_path, fit):
    with pytest.raises(EmptyTrainingSetError):
        fit(staged(spark, []), str(tmp_path / "model"))


def test_forecast_beats_seasonal_naive_baseline(spark, tables, staged_trips):
    daily_counts = (
        staged_trips.groupby(
            ["pickup_location_id", staged_trips.pickup_datetime.dt.date]
        )
        .size()
        .to_dict()
    )
    forecasts = queries.forecast_zone_demand(spark, tables).collect()
    assert (
        len(forecasts)
        == 28 * split_at_cutoff(staged_trips)[0].pickup_location_id.nunique()
    )
    assert all(row.actual_trips == daily_counts.get(row[:2], 0) for row in forecasts)

    def seasonal_naive(zone, day):
        return daily_counts.get(
            (zone, date(2022, 12, 25) + timedelta(days=(day.day - 1) % 7)), 0
        )

    errors = [
        (
            row.forecast_trips - row.actual_trips,
            seasonal_naive(*row[:2]) - row.actual_trips,
        )
        for row in forecasts
    ]
    model_error, baseline_error = np.linalg.norm(errors, axis=0)
    assert model_error <= 0.9 * baseline_error


def test_forecast_learns_weekly_seasonality_and_ignores_future_data(spark):
    start_date = CUTOFF.date()
    history = [
        (1, day, 10 + day.weekday())
        for day in (start_date - timedelta(days=n) for n in range(1, 29))
    ]
    daily_df = create_df(
        spark,
        "pickup_location_id bigint, pickup_date date, trips bigint",
        [*history, (2, start_date, 999)],
    )
    forecasts = {
        row[:2]: row.forecast_trips
        for row in demand.forecast(daily_df, start_date, 7).collect()
    }
    forecast_dates = [start_date + timedelta(days=n) for n in range(7)]
    assert forecasts == pytest.approx(
        {(1, day): 10 + day.weekday() for day in forecast_dates}
    )


def test_high_volume_forecast_is_robust_to_outlier_days(spark):
    start_date = CUTOFF.date()
    rng = np.random.default_rng(1)
    outlier_scale = {
        date(2022, 10, 15): 2.0,
        date(2022, 11, 9): 0.84,
        date(2022, 12, 8): 0.25,
    }
    means = {
        (zone, weekday): 20_000 * zone * (10 + weekday)
        for zone in (1, 2, 3)
        for weekday in range(7)
    }
    days = [start_date - timedelta(days=n) for n in range(1, 150)]
    history = [
        (z, d, int(rng.poisson(means[z, d.weekday()] * outlier_scale.get(d, 1))))
        for z in (1, 2, 3)
        for d in days
    ]
    misdated_rows = [(1, date(2019, 1, 1) + timedelta(days=n), 1) for n in range(1000)]
    daily_df = create_df(
        spark,
        "pickup_location_id bigint, pickup_date date, trips bigint",
        history + misdated_rows,
    )
    forecasts = {
        (zone, day.weekday()): trips
        for zone, day, trips in demand.forecast(daily_df, start_date, 7).collect()
    }
    assert forecasts == pytest.approx(means, rel=0.003)


def test_injected_anomalies_rank_first_in_review_queue(spark, tmp_path):
    defaults = {
        "minutes": 12,
        "trip_distance": 2.3,
        "fare_amount": 13.6,
        "total_amount": 13.6,
    }
    overrides_by_reason = {
        "fare_for_distance": {"fare_amount": 136.0, "total_amount": 136.0},
        "tip_for_payment": {"tip_amount": 90.0, "total_amount": 103.6},
        "total_for_charges": {"total_amount": 70.0},
        "distance_for_route": {"trip_distance": 5000.0},
    }
    invalid_trip = trip("2022-12-20 10:30", minutes=-5, trip_distance=9000.0)
    anomalies = [
        trip(f"2022-12-20 10:4{n}", **defaults | overrides)
        for n, overrides in enumerate(overrides_by_reason.values())
    ]
    trips_df = staged(
        spark, [*make_linear_fare_trips(), *anomalies, invalid_trip, *EDGE_CASE_TRIPS]
    )

    queue = (
        TripAnomalyModel.fit(trips_df, str(tmp_path / "model"))
        .review_queue(trips_df, size=5)
        .collect()
    )
    assert {row.reason: row.pickup_datetime for row in queue[:4]} == {
        reason: row["pickup_datetime"]
        for reason, row in zip(overrides_by_reason, anomalies)
    }
    assert [row.place for row in queue] == [1, 2, 3, 4, 5] and queue[
        3
    ].score > 4 * queue[4].score


def test_rare_route_is_scored_against_pickup_zone_baseline(spark, tmp_path):
    def make_scaled_trip(minute, scale, **zones):
        metrics = {
            "minutes": 8 * scale,
            "trip_distance": 1.0 * scale,
            "fare_amount": 4.0 * scale + 3,
        }
        return trip(
            datetime(2022, 12, 20, 10, minute),
            **metrics,
            total_amount=metrics["fare_amount"],
            **zones,
        )

    # Long trips are normal from zone 7, so the last trip is an outlier only relative to its own pickup zone.
    normal_trips = [
        make_scaled_trip(minute, scale, pickup_location_id=zone)
        for minute in range(50)
        for zone, scale in ((1, 1), (7, 20))
    ]
    trips_df = staged(
        spark, [*normal_trips, make_scaled_trip(55, 20, dropoff_location_id=99)]
    )
    queue = (
        TripAnomalyModel.fit(trips_df, str(tmp_path / "model"))
        .review_queue(trips_df)
        .collect()
    )
    assert [
        (row.dropoff_location_id, row.reason) for row in queue if row.needs_review
    ] == [(99, "distance_for_route")]
    assert len(queue) == 101


def test_review_queue_ranks_by_score_and_flags_small_fraction(
    spark, tables, staged_trips
):
    queue = queries.score_unusual_trips(spark, tables).toArrow().to_pandas()
    assert 0 < queue.needs_review.sum() < 0.1 * len(staged_trips) and len(
        queue
    ) > 0.9 * len(staged_trips)
    assert (
        queue.place.tolist() == list(range(1, len(queue) + 1))
        and queue.score.is_monotonic_decreasing
    )
