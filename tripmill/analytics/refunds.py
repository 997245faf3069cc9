"""Reconcile refunds: rows with a trip's timestamps and zones but a negative fare, which staging drops."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, negative

from tripmill.functions.times import date_of
from tripmill.operators.columns import replace_nan_with_null
from tripmill.operators.joins import join_null_safe, prefilter_by_keys
from tripmill.plans.staging import (
    dedup_latest,
    filter_valid_trips,
    has_valid_timestamps,
)
from tripmill.runtime import materialize
from tripmill.schemas import DECLARED_SCHEMA, TRIP_KEY
from tripmill.windows import OPEN_ENDED_WINDOW, TimeWindow


def match_refunds(raw: DataFrame, window: TimeWindow = OPEN_ENDED_WINDOW) -> DataFrame:
    """Match each refund in `raw` to the staged trip it reverses, if any, and compute the net amount."""
    negative_fares = replace_nan_with_null(
        raw.filter(has_valid_timestamps(window))
        .filter("fare_amount < 0")
        .select(DECLARED_SCHEMA.names)
    )
    refunds = materialize(
        dedup_latest(negative_fares).selectExpr(
            *TRIP_KEY, "total_amount AS refund_total"
        )
    )
    negated_trips = filter_valid_trips(raw, window).withColumn(
        "fare_amount", negative("fare_amount")
    )
    trips = dedup_latest(
        prefilter_by_keys(negated_trips, refunds.select(*TRIP_KEY))
    ).selectExpr(*TRIP_KEY, "true AS matched", "total_amount AS trip_total")
    return join_null_safe(refunds, trips, TRIP_KEY, "left").selectExpr(
        *TRIP_KEY,
        "matched IS NOT NULL AS matched",
        "refund_total",
        "trip_total",
        "refund_total + trip_total AS net_amount",
    )


def net_revenue(report: DataFrame, refunds: DataFrame) -> DataFrame:
    """Compute revenue per pickup date, net of refunds matched by `match_refunds`. Metrics are never null.

    The report overstates revenue because it counts refunded trips in full. Unmatched refunds have no
    corresponding revenue in the report, so they are listed separately and not deducted.
    """
    dated_refunds = refunds.select(
        date_of("pickup_datetime").alias("pickup_date"), "matched", "refund_total"
    )
    agg_exprs = (
        "ifnull(sum(trip_count), 0) AS trip_count",
        "ifnull(sum(total_amount), 0) AS gross_amount",
        "count_if(matched) AS refunded_trips",
        "ifnull(sum(refund_total) FILTER (WHERE matched), 0) AS refund_amount",
        "count_if(NOT matched) AS unmatched_refunds",
        "ifnull(sum(refund_total) FILTER (WHERE NOT matched), 0) AS unmatched_amount",
    )
    return (
        report.unionByName(dated_refunds, allowMissingColumns=True)
        .groupBy("pickup_date")
        .agg(*map(expr, agg_exprs))
        .withColumn("net_amount", expr("gross_amount + refund_amount"))
    )
