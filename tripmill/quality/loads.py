"""Per-load audits: column profiles, late-arriving data, coverage, total amount mismatches and schema drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    first,
    get,
    ifnull,
    isnotnull,
    isnull,
    lead,
    lit,
    months_between,
    sqrt,
    try_divide,
    when,
)

from tripmill.functions.casts import FLOATING_TYPES
from tripmill.functions.keys import quoted
from tripmill.functions.numbers import cents, is_finite, null_outside_range
from tripmill.functions.times import month_of
from tripmill.operators.columns import union_by_name
from tripmill.runtime import create_small_dataframe
from tripmill.schemas import BIGINT, BOOLEAN, DATE, LOAD_KEY, STRING, schema_of
from tripmill.sources.monthly import read_file_schemas, list_published_files, read_files

CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "airport_fee",
)
PROFILED_COLUMNS = ("passenger_count", "trip_distance", "total_amount", *CHARGE_COLUMNS)
MAX_AMOUNT = 1e9

AVAILABLE_FILES_SCHEMA = schema_of(taxi_type=STRING, load_month=DATE, on_offer=BOOLEAN)
COLUMN_DRIFT_SCHEMA = schema_of(
    file_name=STRING,
    column_name=STRING,
    source_type=STRING,
    drift=STRING,
    position=BIGINT,
)


def profile_columns(
    raw_df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute null, non-finite, negative and zero counts and summary statistics per load and column.

    Rows are pre-aggregated by value, so the exact distinct count needs no extra pass.
    """
    value_map = create_map(
        *[expr for name in columns for expr in (lit(name), col(name).cast("double"))]
    )
    value_counts_df = (
        raw_df.select(*LOAD_KEY, explode(value_map).alias("column_name", "value"))
        .groupBy(*LOAD_KEY, "column_name", "value")
        .agg(count("*").alias("rows"))
    )
    group_keys = [*LOAD_KEY, "column_name"]
    value = col("value")
    row_count = col("rows")
    finite_value = when(is_finite(value), value)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    # Center on the mean to keep the standard deviation numerically stable for large values with low variance.
    means_df = value_counts_df.groupBy(*group_keys).agg(
        try_divide(
            F.sum(finite_value * row_count), count_rows_where(is_finite(value))
        ).alias("mean")
    )
    sum_squared_deviations = F.sum(F.pow(finite_value - col("mean"), 2) * row_count)
    return (
        value_counts_df.join(means_df, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum(row_count).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(~is_finite(value)).alias("not_finite_count"),
            count_rows_where(finite_value < 0).alias("negative_count"),
            count_rows_where(finite_value == 0).alias("zero_count"),
            count(finite_value).alias("distinct_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.max("mean").alias("mean_value"),
            sqrt(
                try_divide(
                    sum_squared_deviations, count_rows_where(is_finite(value)) - 1
                )
            ).alias("stddev_value"),
        )
    )


def measure_lateness(raw_df: DataFrame) -> DataFrame:
    """Count each load's rows, bucketed by their offset from the load's most frequent pickup month."""
    frequency_window = Window.partitionBy(*LOAD_KEY).orderBy(
        isnull("month"), desc("rows"), "month"
    )
    months_late = months_between("load_month", "month")
    lateness_buckets = {
        "in_month_rows": months_late == 0,
        "late_1_rows": months_late == 1,
        "late_2_3_rows": months_late.between(2, 3),
        "older_rows": months_late > 3,
        "ahead_rows": months_late < 0,
        "undated_rows": isnull("month"),
    }
    return (
        raw_df.groupBy(*LOAD_KEY, month_of("pickup_datetime").alias("month"))
        .agg(count("*").alias("rows"))
        .withColumn("load_month", first("month").over(frequency_window))
        .groupBy(*LOAD_KEY, "load_month")
        .agg(
            *[
                F.sum(when(condition, col("rows")).otherwise(0)).alias(name)
                for name, condition in lateness_buckets.items()
            ]
        )
    )


def measure_coverage(raw_df: DataFrame, folder: str) -> DataFrame:
    """Report load counts and file availability for every month from each taxi type's first to its last.

    A month is `loaded`, `waiting` (available but not loaded) or a `gap` that cannot be backfilled from `folder`.
    Each load is attributed to its most frequent pickup month.
    """
    spark = raw_df.sparkSession
    available_files = [
        (file.taxi_type, file.month, True)
        for file in list_published_files(spark, folder)
    ]
    month_window = Window.partitionBy("taxi_type").orderBy("known_month")
    month_sequence_sql = "sequence(known_month, ifnull(add_months(next_month, -1), known_month), INTERVAL 1 MONTH)"
    return (
        measure_lateness(raw_df)
        .filter(isnotnull("load_month"))
        .unionByName(
            create_small_dataframe(spark, available_files, AVAILABLE_FILES_SCHEMA),
            allowMissingColumns=True,
        )
        .groupBy("taxi_type", col("load_month").alias("known_month"))
        .agg(
            count("extracted_at").alias("loads"),
            F.max("extracted_at").alias("last_loaded_at"),
            F.expr("count(on_offer) > 0 AS on_offer"),
        )
        .withColumn("next_month", lead("known_month").over(month_window))
        .selectExpr("*", f"posexplode({month_sequence_sql}) AS (ahead, file_month)")
        .selectExpr(
            "taxi_type",
            "file_month",
            "CASE WHEN ahead > 0 THEN 'gap' WHEN loads > 0 THEN 'loaded' ELSE 'waiting' END AS status",
            "if(ahead = 0, loads, 0) AS loads",
            "if(ahead = 0, last_loaded_at, NULL) AS last_loaded_at",
            "ahead = 0 AND on_offer AS on_offer",
        )
    )


def total_mismatches(raw_df: DataFrame) -> DataFrame:
    """Report how often and by how many cents the total differs from the sum of the charges, per vendor and load."""
    amount_columns = ("total_amount", *CHARGE_COLUMNS)
    diff_cents = col("gap")
    return (
        raw_df.withColumns(
            {
                name: null_outside_range(col(name), -MAX_AMOUNT, MAX_AMOUNT)
                for name in amount_columns
            }
        )
        .filter(isnotnull("total_amount"))
        .withColumns(
            {name: ifnull(cents(col(name)), lit(0)) for name in amount_columns}
        )
        .withColumn("gap", col("total_amount") - sum(map(col, CHARGE_COLUMNS)))
        .groupBy("vendor_id", *LOAD_KEY)
        .agg(
            count("*").alias("checked_rows"),
            count_if(diff_cents > 0).alias("over_rows"),
            count_if(diff_cents < 0).alias("under_rows"),
            F.sum(diff_cents).alias("net_gap_cents"),
            F.max(F.abs(diff_cents)).alias("max_gap_cents"),
        )
    )


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing-value counts and schema changes since the taxi type's previous file, per monthly file and column."""
    files = read_file_schemas(spark, list_published_files(spark, folder))
    dtypes_by_taxi_type: dict[str, dict[str, str]] = {}
    drift_rows, count_dfs = [], []
    for file_index, df in read_files(spark, files).items():
        file, dtypes = files[file_index], dict(df.dtypes)
        previous_dtypes = dtypes_by_taxi_type.get(file.taxi_type)
        dtypes_by_taxi_type[file.taxi_type] = dtypes
        for position, name in enumerate(dtypes | (previous_dtypes or {})):
            drift_rows.append(
                (
                    file.name,
                    name,
                    dtypes.get(name),
                    _classify_drift(name, dtypes, previous_dtypes),
                    position,
                )
            )
        count_dfs.append(
            df.agg(
                lit(file.name).alias("file_name"),
                count("*").alias("row_count"),
                _count_non_missing(df),
            )
        )

    file_counts_df = union_by_name(count_dfs)
    non_missing_count = ifnull(get("filled", col("position").cast("int")), lit(0))
    return file_counts_df.join(
        create_small_dataframe(
            file_counts_df.sparkSession, drift_rows, COLUMN_DRIFT_SCHEMA
        ),
        "file_name",
    ).select(
        *COLUMN_DRIFT_SCHEMA.names[:-1],
        "row_count",
        (col("row_count") - non_missing_count).alias("missing_count"),
    )


def _classify_drift(
    name: str, dtypes: dict[str, str], previous_dtypes: dict[str, str] | None
) -> str:
    if previous_dtypes is None:
        return "first"
    if name not in previous_dtypes:
        return "added"
    if name not in dtypes:
        return "dropped"
    return "same" if dtypes[name] == previous_dtypes[name] else "retyped"


def _count_non_missing(df: DataFrame) -> Column:
    """Return an array expression counting each column's non-null, non-NaN values, in schema order."""
    value_exprs = [
        (
            f"nanvl({quoted(field.name)}, NULL)"
            if isinstance(field.dataType, FLOATING_TYPES)
            else quoted(field.name)
        )
        for field in df.schema
    ]
    return F.expr(
        f"array({', '.join(f'count({expr})' for expr in value_exprs)}) AS filled"
    )
