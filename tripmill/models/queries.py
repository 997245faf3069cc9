"""Named queries that run the models on a dataset folder, training on 2022 and predicting on later data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tripmill.dataset import Dataset
from tripmill.folders import create_scratch_folder
from tripmill.models import demand, payments
from tripmill.models.anomalies import TripAnomalyModel
from tripmill.models.duration import DurationModel
from tripmill.models.fare import FareModel
from tripmill.models.features import duration_seconds, split_at
from tripmill.plans.staging import UNKNOWN
from tripmill.schemas import TRIP_KEY

CUTOFF = datetime(2023, 1, 1)


def predict_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the fare of each trip in the test set."""
    train_df, test_df = split_at(Dataset(spark, folder).staged(), CUTOFF)
    return (
        FareModel.fit(train_df, CUTOFF, _model_path(spark))
        .predict(test_df)
        .select(*TRIP_KEY, "predicted_fare")
    )


def predict_trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual duration and the prediction at pickup for each test set trip of at most three hours."""
    trips = (
        Dataset(spark, folder)
        .trip_keys()
        .withColumn("duration_seconds", duration_seconds())
    )
    train_df, test_df = split_at(trips.filter(isnotnull("duration_seconds")), CUTOFF)
    return DurationModel.fit(train_df, _model_path(spark)).predict(test_df)


def predict_tipping(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `tipped` label and predicted probability for each test set trip with a non-null tip amount."""
    train_df, test_df = split_at(
        Dataset(spark, folder).staged().filter(isnotnull("tip_amount")), CUTOFF
    )
    scored = payments.predict_tipping(
        payments.fit_tipping(train_df, _model_path(spark)), test_df
    )
    return scored.select(
        *TRIP_KEY, (col("tip_amount") > 0).alias("tipped"), "tip_probability"
    )


def infer_unknown_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the payment type for all unlabelled trips and, for evaluation, for the whole test set."""
    train_df, test_df = split_at(Dataset(spark, folder).staged(), CUTOFF)
    model = payments.fit_payment_type(train_df, _model_path(spark))
    unseen_df = train_df.filter(col("payment_type_name") == UNKNOWN).union(test_df)
    scored = payments.predict_payment_type(model, unseen_df)
    return scored.select(*TRIP_KEY, "payment_type_name", "predicted_name", "confidence")


def forecast_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return four weeks of forecast and actual pickups for every zone."""
    return demand.backtest(
        demand.daily_pickups(Dataset(spark, folder).trip_keys()), CUTOFF.date(), days=28
    )


def score_unusual_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all trips that pass the rule-based checks by descending anomaly score, flagging outliers for review.

    The model is unsupervised, so there are no labels to hold out: it trains on and scores all trips.
    """
    staged = Dataset(spark, folder).staged()
    queue = TripAnomalyModel.fit(staged, _model_path(spark)).review_queue(staged)
    detail_cols = ("taxi_type", "trip_distance", "tip_amount", "total_amount")
    return queue.select(
        "place", *TRIP_KEY, *detail_cols, "score", "reason", "deviation", "needs_review"
    )


def _model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'models').path}/model"
