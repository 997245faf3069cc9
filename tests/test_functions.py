from datetime import UTC, datetime

from pyspark.sql.functions import col
from pyspark.sql.types import TimestampType

from tests.build import INFINITY, NAN, at, create_df
from tripmill.functions.casts import safe_cast
from tripmill.functions.keys import key_hash
from tripmill.functions.numbers import cents
from tripmill.functions.times import floor_time, seconds_between
from tripmill.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP


def apply(spark, data_type, inputs, column_fn):
    return [
        row[0]
        for row in create_df(spark, f"x {data_type}", [(x,) for x in inputs])
        .select(column_fn(col("x")))
        .collect()
    ]


def test_cents_rounds_half_away_from_zero(spark):
    dollars = [0.125, -0.125, 0.124, 19.99, 0.0049999999999999994, None, NAN, INFINITY]
    assert apply(spark, "double", dollars, cents) == [
        13,
        -13,
        12,
        1999,
        0,
        None,
        None,
        None,
    ]


def test_time_functions_ignore_session_timezone_dst(spark):
    dst_gap_df = create_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(at("2023-03-12 02:30"), at("2023-03-12 03:10"))],
    )
    row = dst_gap_df.select(
        seconds_between("a", "b"), floor_time(col("a"), 3600)
    ).first()
    assert tuple(row) == (2400, at("2023-03-12 02:00"))


def test_floor_time_rounds_pre_epoch_timestamps_down(spark):
    floored = apply(
        spark,
        "timestamp_ntz",
        [at("1969-12-31 23:59:59.5")],
        lambda x: floor_time(x, 60),
    )
    assert floored == [at("1969-12-31 23:59")]


def test_safe_cast_returns_null_for_non_finite_or_overflowing_doubles(spark):
    actual = apply(
        spark,
        "double",
        [2.9, -2.9, NAN, INFINITY, 1e19],
        lambda x: safe_cast(x, DOUBLE, BIGINT),
    )
    assert actual == [2, -2, None, None, None]


def test_safe_cast_parses_only_decimal_strings(spark):
    texts = [
        "7",
        " 7.9 ",
        "1e2",
        "9007199254740993",
        "1,5",
        "12d",
        "0x10",
        "NaN",
        "",
        "1e30",
    ]
    actual = apply(spark, "string", texts, lambda x: safe_cast(x, STRING, BIGINT))
    assert actual == [7, 7, 100, 9007199254740993, None, None, None, None, None, None]


def test_safe_cast_converts_timezone_aware_timestamps_to_utc(spark):
    instant = datetime(2023, 11, 5, 5, 30, tzinfo=UTC)
    assert apply(
        spark,
        "timestamp",
        [instant],
        lambda x: safe_cast(x, TimestampType(), TIMESTAMP),
    ) == [at("2023-11-05 05:30")]


def test_key_hash_distinguishes_null_positions(spark):
    keys_df = create_df(spark, "a bigint, b bigint", [(None, 5), (5, None)])
    assert keys_df.select(key_hash(["a", "b"])).distinct().count() == 2
