"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tripmill import TimeWindow
from tripmill.analytics import queries as analytics
from tripmill.plans.tables import RAW
from tripmill.quality import queries as quality
from tripmill.warehouse.writers import write_append


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_partially_deduplicates_before_single_shuffle(data):
    operators = re.findall(
        r"Exchange hashpartitioning|WindowGroupLimit|\w+Join",
        get_physical_plan(data.staged()),
    )
    assert operators == [
        "BroadcastHashJoin",
        "WindowGroupLimit",
        "Exchange hashpartitioning",
        "WindowGroupLimit",
    ]


def appended_raw_table(data):
    table = data.warehouse().table(RAW)
    write_append(data.raw(), table)
    return table


def taken_in_raw_table(data):
    table = data.warehouse(RAW).table(RAW)
    table.take_in_adopted()
    return table


@pytest.mark.parametrize("raw_table", [appended_raw_table, taken_in_raw_table])
def test_read_window_prunes_partitions(data, raw_table):
    df = raw_table(data).read_window(TimeWindow.of("2022-10-20", "2022-12-01"))
    scanned_files = df.inputFiles()
    assert {re.search(r"part_month=([\d-]+)", file)[1] for file in scanned_files} == {
        "2022-10-01",
        "2022-11-01",
    }


@pytest.mark.parametrize(
    "query",
    [
        analytics.fare_outliers_by_distance,
        analytics.match_refunds,
        analytics.minimum_fleet_size,
        analytics.near_duplicate_trips,
        analytics.payment_name_as_of_pickup,
        analytics.peak_trips_in_progress,
        analytics.zone_weekly_demand,
        quality.duplicate_key_conflicts,
        quality.profile_raw_columns,
        quality.report_restatement,
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, tables, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas",
        get_physical_plan(query(spark, tables)),
    )
