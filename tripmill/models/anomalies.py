"""Anomaly detection for trips that pass the rule-based checks but deviate from their peer group.

For each feature, such as speed, the model stores the median and spread (normalized IQR) per peer group,
such as trips in the same hour. A trip's score is the Euclidean norm of its robust z-scores, and its
reason is the feature that contributes the most.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    equal_null,
    expr,
    greatest,
    ifnull,
    isnotnull,
    lit,
    percentile,
    sqrt,
    struct,
)

from tripmill.functions.numbers import clamp
from tripmill.functions.times import month_of, seconds, seconds_between
from tripmill.models import features
from tripmill.operators.joins import enrich_lookup
from tripmill.operators.ranks import rows_at_ranks, value_bucket
from tripmill.runtime import materialize
from tripmill.schemas import ROUTE_KEY, TRIP_KEY

# All features are log-scaled. Clamping and quantizing them bounds the number of distinct values per peer group.
MAX_ABS_LOG = 20
STEPS_PER_UNIT = 50

# Smaller peer groups fall back to the next broader grouping, if the feature has one.
MIN_PEER_GROUP_SIZE = 20

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Floor on the spread, so that a difference of a few percent does not look extreme in a low-variance group.
MIN_SPREAD = 0.1

# Minimum score to flag a trip for review. In a low-variance group, this takes a value more than twice the median.
REVIEW_THRESHOLD = 8.0

# Feature name -> (SQL expression, peer group columns from narrowest to broadest).
# Both use the columns from `_add_base_features`. A null feature does not contribute to the score.
ANOMALY_FEATURES = {
    "distance_for_route": ("ln(_miles)", ("_route", "_zone", "_is_local")),
    "duration_for_route": ("ln(_minutes)", ("_route", "_zone", "_is_local")),
    "speed_for_hour": ("ln(_miles / _minutes)", ("_hour_and_length",)),
    "fare_for_distance": ("ln(_fare / (_miles + 1))", ("_month_and_length",)),
    "tip_for_payment": ("log1p(abs(tip_amount) / _fare)", ("_payment",)),
    "total_for_charges": (
        "ln(try_divide(total_amount + 1, _fare + _extras))",
        ("_vendor",),
    ),
}


def passes_fixed_checks() -> Column:
    """Return a predicate for trips that pass the rule-based checks on duration, distance and total amount."""
    duration = col("dropoff_datetime") - col("pickup_datetime")
    is_invalid = (col("trip_distance") < 0) | (col("total_amount") < col("fare_amount"))
    return duration.between(seconds(0), seconds(24 * 60 * 60)) & ~is_invalid.eqNullSafe(
        True
    )


@dataclass(frozen=True)
class TripAnomalyModel:
    """A saved anomaly model holding the median and spread of each feature per peer group."""

    norms: DataFrame

    @classmethod
    def fit(cls, staged: DataFrame, path: str) -> TripAnomalyModel:
        """Fit on `staged` in a single pass, save the model to `path` and return the reloaded model."""
        stack_args = [
            f"'{name}', {level}, {peer_col}, rint({name} * {STEPS_PER_UNIT})"
            for name, (_, peer_cols) in ANOMALY_FEATURES.items()
            for level, peer_col in enumerate(peer_cols)
        ]
        quartiles = percentile(
            col("step") / STEPS_PER_UNIT, [0.25, 0.5, 0.75], col("count")
        )
        norms = (
            _add_anomaly_features(staged.filter(passes_fixed_checks()))
            .selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (aspect, level, peers, step)"
            )
            .filter(isnotnull("step"))
            .groupBy("aspect", "level", "peers", "step")
            .count()
            .groupBy("aspect", "level", "peers")
            .agg(F.sum("count").alias("trips"), quartiles.alias("q"))
            .filter(col("trips") >= MIN_PEER_GROUP_SIZE)
            .selectExpr(
                "aspect",
                "level",
                "peers",
                "q[1] AS median",
                f"(q[2] - q[0]) / {NORMAL_IQR} AS spread",
            )
        )
        norms.write.parquet(path)
        return cls.load(staged.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TripAnomalyModel:
        """Load the model that `fit` saved to `path`."""
        schema = "aspect string, level int, peers bigint, median double, spread double"
        return cls(spark.read.schema(schema).parquet(path))

    def score(self, staged: DataFrame) -> DataFrame:
        """Add each trip's `score`, top contributing feature (`reason`) and that feature's signed `deviation`."""
        df = _add_anomaly_features(staged)
        for name, (_, peer_cols) in ANOMALY_FEATURES.items():
            norm_cols = [f"_norm_{level}" for level in range(len(peer_cols))]
            for level, peer_col in enumerate(peer_cols):
                norms = self.norms.filter(
                    (col("aspect") == name) & (col("level") == level)
                )
                norms = norms.select(
                    "peers", struct("median", "spread").alias(norm_cols[level])
                )
                df = enrich_lookup(df, norms, {peer_col: "peers"})
            norm = coalesce(*norm_cols)
            deviation = (col(name) - norm["median"]) / greatest(
                norm["spread"], lit(MIN_SPREAD)
            )
            df = df.withColumn(name, ifnull(deviation, lit(0.0))).drop(*norm_cols)
        score = sqrt(expr(" + ".join(f"{name} * {name}" for name in ANOMALY_FEATURES)))
        deviations = [
            expr(f"(abs({name}) AS size, '{name}' AS reason, {name} AS deviation)")
            for name in ANOMALY_FEATURES
        ]
        df = df.withColumns({"score": score, "_worst": greatest(*deviations)})
        return df.select(*staged.columns, "score", "_worst.reason", "_worst.deviation")

    def review_queue(
        self,
        staged: DataFrame,
        threshold: float = REVIEW_THRESHOLD,
        size: int | None = None,
    ) -> DataFrame:
        """Rank trips that pass the rule-based checks, setting `needs_review` for scores of at least `threshold`.

        `place` is 1 for the highest score and is computed without a single-partition sort. `size` limits the result.
        """
        scored = self.score(staged.filter(passes_fixed_checks()))
        scored = materialize(
            scored.withColumn("needs_review", col("score") >= threshold)
        )
        rank_filter = lit(True) if size is None else col("first_rank") <= size
        ranked = rows_at_ranks(
            scored, [], -value_bucket("score"), [desc("score"), *TRIP_KEY], rank_filter
        )
        return ranked.select(col("first_rank").alias("place"), *scored.columns).orderBy(
            "place"
        )


def _add_base_features(staged: DataFrame) -> DataFrame:
    """Add the base measures and peer group keys. Small offsets on the measures avoid taking the log of zero."""
    distance_bucket = features.log2_bucket(features.miles())
    extra_charge_cols = ("extra", "mta_tax", "tip_amount", "tolls_amount")
    return staged.withColumns(
        {
            "_miles": expr("if(trip_distance >= 0, trip_distance + 0.1D, NULL)"),
            "_minutes": greatest(
                seconds_between("pickup_datetime", "dropoff_datetime"), lit(0)
            )
            / 60
            + 1,
            "_fare": expr("fare_amount + 1"),
            "_extras": expr(
                " + ".join(f"ifnull({name}, 0)" for name in extra_charge_cols)
            ),
            "_route": features.zone_pair(),
            "_zone": features.encode_category(
                "pickup_location_id", equal_null(*ROUTE_KEY)
            ),
            "_is_local": features.encode_category(equal_null(*ROUTE_KEY)),
            "_hour_and_length": features.encode_category(
                features.hour_cell(), distance_bucket
            ),
            # Group by month to control for tariff changes.
            "_month_and_length": features.encode_category(
                month_of("pickup_datetime"), distance_bucket
            ),
            "_payment": features.encode_category("payment_type"),
            "_vendor": features.encode_category("vendor_id"),
        }
    )


def _add_anomaly_features(staged: DataFrame) -> DataFrame:
    df = _add_base_features(staged).withColumns(
        {name: expr(sql) for name, (sql, _) in ANOMALY_FEATURES.items()}
    )
    return df.withColumns(
        {name: clamp(col(name), -MAX_ABS_LOG, MAX_ABS_LOG) for name in ANOMALY_FEATURES}
    )
