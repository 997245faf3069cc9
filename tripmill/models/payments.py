"""Classifiers that predict whether a tip is recorded and infer the payment type of unlabelled trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    ceil,
    col,
    element_at,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
)

from tripmill.functions.numbers import clamp
from tripmill.models import features
from tripmill.models.classifier import Classifier
from tripmill.plans.staging import UNKNOWN


def fit_tipping(staged: DataFrame, path: str) -> Classifier:
    """Fit a classifier for `tip_amount > 0` on trips with a non-null tip amount."""
    return Classifier.fit(
        staged.filter(isnotnull("tip_amount")),
        _tipping_features(),
        col("tip_amount") > 0,
        path,
    )


def predict_tipping(model: Classifier, staged: DataFrame) -> DataFrame:
    """Add each trip's `tip_probability`. The tip and total amounts are not used as features."""
    probability = (
        get("chances", list(model.shares).index("true"))
        if "true" in model.shares
        else lit(0.0)
    )
    return model.predict(staged, _tipping_features()).select(
        *staged.columns, probability.alias("tip_probability")
    )


def fit_payment_type(staged: DataFrame, path: str) -> Classifier:
    """Fit a classifier for `payment_type_name` on trips with a known payment type."""
    label = col("payment_type_name")
    return Classifier.fit(
        staged.filter(label != UNKNOWN), _payment_features(), label, path
    )


def predict_payment_type(model: Classifier, staged: DataFrame) -> DataFrame:
    """Add each trip's most likely payment type and its probability. The recorded payment type is not used."""
    argmax = array_position("chances", col("confidence")).cast("int")
    return (
        model.predict(staged, _payment_features())
        .withColumn("confidence", array_max("chances"))
        .select(
            *staged.columns,
            element_at(lit(list(model.shares)), argmax).alias("predicted_name"),
            "confidence"
        )
    )


def _tipping_features() -> list[Column]:
    part_of_day = floor(features.hour_cell() / 6)
    return [
        col("payment_type"),
        features.log2_bucket(features.fare()),
        col("taxi_type"),
        part_of_day,
    ]


def _payment_features() -> list[Column]:
    tip_rate_bucket = ceil(
        clamp(col("tip_amount") / greatest("fare_amount", lit(1.0)), -0.1, 0.4) * 10
    )
    passengers = clamp(col("passenger_count"), 0, 3)
    return [
        tip_rate_bucket,
        passengers,
        features.log2_bucket(features.fare()),
        col("taxi_type"),
    ]
