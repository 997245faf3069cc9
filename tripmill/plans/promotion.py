"""Promote changed days from one warehouse to another, such as from development to production."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tripmill.functions.keys import key_hash, quoted
from tripmill.functions.times import date_of, is_on_days
from tripmill.plans.tables import REPORT, STAGED
from tripmill.runtime import create_small_dataframe, materialize
from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.writers import replace_days
from tripmill.windows import TimeWindow

OUTSIDE = "outside"
SAME = "same"
ADDED = "added"
REMOVED = "removed"
REPLACED = "replaced"


def compare_environments(
    source: Warehouse, target: Warehouse, window: TimeWindow
) -> DataFrame:
    """Return the unmatched row counts and promotion `action` for each day staged in either warehouse.

    A single scan computes daily checksums for both sides. Only days with mismatched checksums are shuffled for a
    row-level comparison across all columns. Days that do not overlap `window` are marked `outside`.
    """
    tables = source.built(STAGED), target.table(STAGED)
    combined_df = _union_source_and_target(*(table.read() for table in tables))
    value_columns = [quoted(name) for name in combined_df.columns if name != "_side"]
    checksum_df = combined_df.groupBy("pickup_date").agg(
        F.sum(key_hash(value_columns).cast("decimal(28)") * col("_side")).alias(
            "checksum"
        ),
        expr("max(_side) = 1 AS in_source"),
        expr("min(_side) = -1 AS in_target"),
    )
    checksums = checksum_df.collect()
    changed_days = [row.pickup_date for row in checksums if row.checksum]
    counts_df = (
        _union_source_and_target(*(table.read_days(changed_days) for table in tables))
        .groupBy(value_columns)
        .agg(F.sum("_side").alias("_surplus"))
        .groupBy("pickup_date")
        .agg(
            expr("sum(greatest(-_surplus, 0)) AS target_only"),
            expr("sum(greatest(_surplus, 0)) AS source_only"),
        )
    )
    action = (
        when(~window.whole_days().contains("pickup_date"), OUTSIDE)
        .when(~is_on_days("pickup_date", changed_days), SAME)
        .when(~col("in_target"), ADDED)
        .when(~col("in_source"), REMOVED)
        .otherwise(REPLACED)
    )
    diff_df = create_small_dataframe(source.spark, checksums, checksum_df.schema).join(
        counts_df, "pickup_date", "left"
    )
    return diff_df.select(
        "pickup_date", action.alias("action"), "target_only", "source_only"
    ).fillna(0)


def promote(source: Warehouse, target: Warehouse, window: TimeWindow) -> DataFrame:
    """Copy staged and report rows for the window's changed days and return the prior `compare_environments` result.

    Nothing is recomputed, and `source` is not modified. The staged table is written last, so retrying an
    interrupted promotion detects the same days.
    """
    target.recover([STAGED, REPORT])
    diff_df = materialize(compare_environments(source, target, window))
    changed_days = [
        row.pickup_date
        for row in diff_df.filter(~col("action").isin(OUTSIDE, SAME)).collect()
    ]
    for spec in (REPORT, STAGED) if changed_days else ():
        source_df = source.built(spec).read_days(changed_days)
        target_table = target.table(spec)
        target_table.create(source_df.schema)
        target_table.add_columns(source_df.schema)
        replace_days(source_df, target_table, changed_days)
    return diff_df


def _union_source_and_target(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union both sets of trips, adding `pickup_date` and a `_side` of 1 for the source and -1 for the target."""
    source = source.withColumn("_side", lit(1))
    target = target.withColumn("_side", lit(-1))
    return source.unionByName(target, allowMissingColumns=True).withColumn(
        "pickup_date", date_of("pickup_datetime")
    )
