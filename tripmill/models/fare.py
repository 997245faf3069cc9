"""Predict fares from a metered tariff, using a flat fare on routes that have one."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    lit,
    struct,
)

from tripmill.folders import Folder
from tripmill.functions.times import date_of
from tripmill.models import features
from tripmill.operators.joins import enrich_lookup
from tripmill.runtime import background, snapshot

# Components of the metered fare. If distance or duration is missing, the other acts as a proxy with an extra rate.
REGRESSION_TERMS = {
    "flag_fall": "1D",
    "per_mile": "ifnull(_miles, 0)",
    "per_minute": "ifnull(_minutes, 0)",
    "per_minute_without_miles": "if(_miles IS NULL, ifnull(_minutes, 0), 0)",
    "per_mile_without_minutes": "if(_minutes IS NULL, ifnull(_miles, 0), 0)",
    "without_readings": "double(_miles IS NULL AND _minutes IS NULL)",
}

# Tariffs can change overnight, so recent trips must outweigh old ones.
HALF_LIFE_DAYS = 7

# Iteratively reweighted least squares: each refit weights a trip by its inverse absolute error. This
# approximates least absolute deviations, making the fit robust to zero, inflated and flat fares.
REFITS = 2
NEGLIGIBLE_DOLLARS = 0.1

MIN_FLAT_FARE_TRIPS = 3
MIN_FLAT_FARE_SHARE = 0.75

TARIFF_FILE = "tariff.json"


@dataclass(frozen=True)
class FareModel:
    """A saved fare model: dollar coefficients for `REGRESSION_TERMS`, plus flat fares. Amounts are never features."""

    tariff: dict[str, float]
    flat_fares: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame, as_of: datetime, path: str) -> FareModel:
        """Fit the fares in effect at `as_of` on earlier `trips`, save the model and return the reloaded model."""
        recency = F.pow(
            0.5,
            datediff(lit(as_of.date()), date_of("pickup_datetime")) / HALF_LIFE_DAYS,
        )
        train_df = _add_fare_features(trips.filter(features.fare().isNotNull())).select(
            "fare_amount", "_miles", "_minutes", "_route", recency.alias("recency")
        )
        with snapshot(train_df) as train_df, background(trips.sparkSession) as submit:
            flat_fares_future = submit(
                _find_flat_fares(train_df).write.parquet, f"{path}/flat_fares"
            )
            tariff = _fit_tariff(train_df)
            flat_fares_future.result()
        Folder(trips.sparkSession, path).write_text(TARIFF_FILE, json.dumps(tariff))
        return cls.load(trips.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FareModel:
        """Load the model that `fit` saved to `path`."""
        tariff_json = Folder(spark, path).read_text(TARIFF_FILE)
        if tariff_json is None:
            raise FileNotFoundError(f"There is no fare model at {path}")
        flat_fares = spark.read.schema("_route bigint, flat_fare double").parquet(
            f"{path}/flat_fares"
        )
        return cls(json.loads(tariff_json), flat_fares)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add a `predicted_fare` column that is finite and non-negative, even for missing or invalid inputs."""
        joined = enrich_lookup(
            _add_fare_features(trips), self.flat_fares, {"_route": "_route"}
        )
        fare = coalesce("flat_fare", greatest(_metered_fare(self.tariff), lit(0.0)))
        return joined.select(*trips.columns, fare.alias("predicted_fare"))


def _add_fare_features(trips: DataFrame) -> DataFrame:
    meter_cols = {
        "_miles": features.miles(),
        "_minutes": features.duration_seconds() / 60,
    }
    return trips.withColumns({**meter_cols, "_route": features.zone_pair()})


def _metered_fare(tariff: dict[str, float]) -> Column:
    return expr(
        " + ".join(
            f"{REGRESSION_TERMS[name]} * {coefficient!r}D"
            for name, coefficient in tariff.items()
        )
    )


def _fit_tariff(train_df: DataFrame) -> dict[str, float]:
    tariff = _fit_least_squares(train_df, col("recency"))
    for _ in range(REFITS):
        abs_error = greatest(
            F.abs(col("fare_amount") - _metered_fare(tariff)), lit(NEGLIGIBLE_DOLLARS)
        )
        tariff = _fit_least_squares(train_df, col("recency") / abs_error)
    return tariff


def _fit_least_squares(train_df: DataFrame, weight: Column) -> dict[str, float]:
    """Build the weighted normal equations (one per regression term) in one aggregation and solve on the driver."""
    terms = [expr(f"{sql} AS {name}") for name, sql in REGRESSION_TERMS.items()]
    products = [
        f"sum(weight * {left} * {right})"
        for left in REGRESSION_TERMS
        for right in (*REGRESSION_TERMS, "fare_amount")
    ]
    sums = (
        train_df.select(*terms, "fare_amount", weight.alias("weight"))
        .selectExpr(*products)
        .first()
    )
    if sums[0] is None:
        raise features.EmptyTrainingSetError(
            "There are no trips from which to learn fares"
        )
    equations = np.reshape(sums, (len(REGRESSION_TERMS), -1))
    return dict(
        zip(
            REGRESSION_TERMS,
            np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-12)[
                0
            ].tolist(),
        )
    )


def _find_flat_fares(train_df: DataFrame) -> DataFrame:
    """Return the flat fare for each route on which most recent trips paid the same amount."""
    return (
        train_df.groupBy("_route", "fare_amount")
        .agg(F.sum("recency").alias("weight"), count("*").alias("trips"))
        .groupBy("_route")
        .agg(
            F.sum("weight").alias("total"),
            F.max(struct("weight", "fare_amount", "trips")).alias("usual"),
        )
        .filter(col("usual.trips") >= MIN_FLAT_FARE_TRIPS)
        .filter(col("usual.weight") >= MIN_FLAT_FARE_SHARE * col("total"))
        .select("_route", col("usual.fare_amount").alias("flat_fare"))
    )
