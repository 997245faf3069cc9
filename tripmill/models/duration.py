"""Predict trip duration from the features known at pickup.

Log duration is modelled as the sum of hour, origin, destination and route effects. Each effect is the
mean residual of the preceding ones, shrunk towards the factor's default effect when there are few trips.
An unseen route therefore still gets its hour, origin and destination effects.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, ifnull, lit, ln

from tripmill.folders import Folder
from tripmill.functions.numbers import clamp
from tripmill.models import features
from tripmill.operators.joins import enrich_lookup
from tripmill.runtime import snapshot

# Factors in fitting order, each with the trip count at which an effect is shrunk halfway to the default.
SHRINKAGE = {"hour": 10.0, "origin": 10.0, "destination": 10.0, "route": 0.3}

EFFECT_SCHEMA = "level bigint, level_trips bigint, level_sum double"
DEFAULT_EFFECTS_FILE = "usual_effects.json"


@dataclass(frozen=True)
class DurationModel:
    """A saved duration model with an effects table and a default effect (`usual_effects`) per factor."""

    path: str
    usual_effects: dict[str, float]

    @classmethod
    def fit(cls, trips: DataFrame, path: str) -> DurationModel:
        """Fit on `trips` in a single pass, save the model to `path` and return the reloaded model."""
        cells = (
            trips.filter(features.duration_seconds().isNotNull())
            .groupBy([level.alias(name) for name, level in _levels().items()])
            .agg(
                count("*").alias("trips"),
                F.sum(ln(features.duration_seconds())).alias("log_sum"),
            )
        )
        default_effects: dict[str, float] = {}
        with snapshot(cells) as cells:
            for factor in SHRINKAGE:
                residual = col("log_sum") - col("trips") * col("_log_seconds")
                effects = (
                    cls(path, default_effects)
                    ._with_log_seconds(cells)
                    .groupBy(col(f"_{factor}").alias("level"))
                    .agg(
                        F.sum("trips").alias("level_trips"),
                        F.sum(residual).alias("level_sum"),
                    )
                )
                obs = Observation()
                effects.observe(
                    obs, expr("avg(level_sum / level_trips) AS usual")
                ).write.parquet(f"{path}/{factor}")
                if obs.get["usual"] is None:
                    raise features.EmptyTrainingSetError(
                        "There are no trips from which to learn durations"
                    )
                default_effects[factor] = obs.get["usual"]
        Folder(trips.sparkSession, path).write_text(
            DEFAULT_EFFECTS_FILE, json.dumps(default_effects)
        )
        return cls.load(trips.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DurationModel:
        """Load the model that `fit` saved to `path`."""
        effects_json = Folder(spark, path).read_text(DEFAULT_EFFECTS_FILE)
        if effects_json is None:
            raise FileNotFoundError(f"There is no duration model at {path}")
        return cls(path, json.loads(effects_json))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add a `predicted_seconds` column that is always finite and positive."""
        log_bounds = [math.log(bound) for bound in features.PLAUSIBLE_SECONDS]
        seconds = exp(clamp(col("_log_seconds"), *log_bounds)).alias(
            "predicted_seconds"
        )
        return self._with_log_seconds(trips.withColumns(_levels())).select(
            *trips.columns, seconds
        )

    def _with_log_seconds(self, df: DataFrame) -> DataFrame:
        columns = df.columns
        df = df.withColumn("_log_seconds", lit(0.0))
        for factor, default in self.usual_effects.items():
            effects = df.sparkSession.read.schema(EFFECT_SCHEMA).parquet(
                f"{self.path}/{factor}"
            )
            shrunk = (col("level_sum") + SHRINKAGE[factor] * default) / (
                col("level_trips") + SHRINKAGE[factor]
            )
            total = col("_log_seconds") + ifnull(shrunk, lit(default))
            df = enrich_lookup(df, effects, {f"_{factor}": "level"}).select(
                *columns, total.alias("_log_seconds")
            )
        return df


def _levels() -> dict[str, Column]:
    is_same_zone = col("pickup_location_id") == col("dropoff_location_id")
    return {
        "_hour": features.encode_category(features.hour_cell(), is_same_zone),
        "_origin": features.encode_category("pickup_location_id"),
        "_destination": features.encode_category("dropoff_location_id"),
        "_route": features.zone_pair(),
    }
