"""Tests for trip retirement, rerun queue draining, environment promotion, backfills and partition grain changes."""

from datetime import date, timedelta
from functools import partial

import pytest

from tests.build import (
    FIRST_LOAD_TIME,
    NAN,
    count_rows,
    create_df,
    publish,
    raw,
    trip,
    values,
)
from tests.test_runs import JANUARY, snapshot_tables
from tripmill import RunRequest, Sources, TimeWindow, Warehouse, cli, run, schemas
from tripmill.plans import repairs
from tripmill.plans.backfill import backfill_column
from tripmill.plans.drills import run_until
from tripmill.plans.maintenance import change_grain
from tripmill.plans.promotion import promote
from tripmill.plans.tables import RAW, REPORT, RERUN_QUEUE, STAGED
from tripmill.warehouse.writers import write_append


def built(spark, trips):
    warehouse = Warehouse.scratch(spark)
    write_append(create_df(spark, schemas.RAW_SCHEMA, trips), warehouse.table(RAW))
    run(warehouse, RunRequest(start_from="lookup"))
    return warehouse


def command(warehouse, *args):
    return cli.main(
        [
            "--warehouse",
            warehouse.root.path,
            "--environment",
            warehouse.environment,
            *args,
        ]
    )


def test_trip_is_retired_when_absent_from_all_current_loads(spark, tmp_path):
    def republish(days_later, pickups):
        publish(tmp_path, "yellow_tripdata_2023-01", pickups)
        run(
            warehouse,
            RunRequest(run_time=FIRST_LOAD_TIME + timedelta(days=days_later)),
            Sources(str(tmp_path)),
        )

    warehouse = built(spark, [trip("2023-01-06")])
    for days_later in (1, 2):
        republish(days_later, ["2022-11-30", "2023-01-05", "2023-01-06"])
    assert values(repairs.retire_withdrawn_trips(warehouse), "retired_trips") == [
        0,
        0,
        0,
    ]

    republish(3, ["2023-01-05"])
    republish(4, [])
    raw_snapshot = snapshot_tables(warehouse, RAW)
    changes_df = repairs.retire_withdrawn_trips(warehouse)
    assert count_rows(changes_df, "retired_trips", "trip_count") == {
        (1, 0): 1,
        (0, 1): 2,
    }
    after_retirement = snapshot_tables(warehouse, STAGED, REPORT)
    assert (
        command(warehouse, "retire") == 0
        and snapshot_tables(warehouse, STAGED, REPORT, RAW)
        == after_retirement + raw_snapshot
    )
    assert values(warehouse.table(REPORT).read(), "pickup_date") == [
        date(2023, 1, 5),
        date(2023, 1, 6),
    ]


@pytest.mark.parametrize("stop_after", [STAGED, REPORT], ids=lambda spec: spec.name)
def test_rerun_queue_is_cleared_only_after_both_writes(spark, stop_after):
    late_trips = [trip("2023-01-05 12:00", load=1), trip("2009-01-01", load=1)]
    unqueued_trip = trip("2023-01-06 12:00", load=1)
    warehouse = built(spark, [trip("2023-01-05"), trip("2023-01-06")])
    write_append(raw(spark, [*late_trips, unqueued_trip]), warehouse.table(RAW))
    write_append(raw(spark, late_trips), warehouse.table(RERUN_QUEUE))

    assert run_until(warehouse, repairs.drain_rerun_queue, stop_after, "replaced")
    assert warehouse.table(RERUN_QUEUE).read().count() == 2
    assert (
        command(warehouse, "drain") == 0
        and repairs.drain_rerun_queue(warehouse).isEmpty()
    )
    report_rows = count_rows(
        warehouse.table(REPORT).read(), "pickup_date", "trip_count"
    )
    assert set(report_rows) == {(date(2023, 1, 5), 2), (date(2023, 1, 6), 1)}


def test_promotes_only_changed_days_within_window(spark):
    def trip_on(day, **columns):
        return trip(f"2023-01-0{day}", **columns)

    production = built(
        spark,
        [
            trip_on(1),
            trip_on(2, extra=None),
            trip_on(4),
            trip_on(5, extra=None),
            trip_on(6),
        ],
    )
    development = built(
        spark,
        [
            trip_on(1, tip_amount=1.0),
            trip_on(2, extra=None),
            trip_on(3),
            trip_on(5, mta_tax=None),
            trip_on(7),
        ],
    )
    expected = built(
        spark,
        [
            trip_on(1),
            trip_on(2, extra=None),
            trip_on(3),
            trip_on(5, mta_tax=None),
            trip_on(6),
        ],
    )
    before = snapshot_tables(development, STAGED, REPORT)
    job = partial(
        promote, development, window=TimeWindow.of("2023-01-02", "2023-01-06")
    )

    assert run_until(production, job, REPORT, "replaced")
    assert [tuple(row)[1:] for row in sorted(job(production).collect())] == [
        ("outside", 1, 1),
        ("same", 0, 0),
        ("added", 0, 1),
        ("removed", 1, 0),
        ("replaced", 1, 1),
        ("outside", 1, 0),
        ("outside", 0, 1),
    ]
    assert snapshot_tables(production, STAGED, REPORT) == snapshot_tables(
        expected, STAGED, REPORT
    )
    assert not run_until(production, job, REPORT, "replaced")

    assert (
        command(
            production,
            "promote",
            development.root.path,
            "--source-environment",
            development.environment,
        )
        == 0
    )
    assert (
        snapshot_tables(production, STAGED, REPORT)
        == snapshot_tables(development, STAGED, REPORT)
        == before
    )


def test_backfill_preserves_existing_values_and_later_runs_keep_new_columns(spark):
    fees = {"2023-01-05": [2.0, 1.0, None], "2023-01-06": [3.0], "2023-01-07": [4.0]}
    warehouse = built(
        spark, [trip(day, airport_fee=fee) for day in fees for fee in fees[day]]
    )
    corrections = [
        trip("2023-01-06", load=1, airport_fee=NAN),
        trip("2023-01-07", load=1, tip_amount=1.0, airport_fee=9.0),
    ]
    write_append(
        create_df(spark, schemas.RAW_SCHEMA, corrections), warehouse.table(RAW)
    )
    before = [warehouse.built(RAW).files(), *snapshot_tables(warehouse, STAGED, REPORT)]

    for _ in range(2):
        assert command(warehouse, "backfill", "airport_fee") == 0
        staged_df = warehouse.table(STAGED).read()
        report_df = warehouse.table(REPORT).read()
        assert (
            values(staged_df, "airport_fee")
            == values(report_df, "total_airport_fee")
            == [1.0, 4.0, None]
        )
        unchanged = [
            count_rows(staged_df.drop("airport_fee")),
            count_rows(report_df.drop("total_airport_fee")),
        ]
        assert [warehouse.built(RAW).files(), *unchanged] == before

    run(warehouse, RunRequest(JANUARY.window, start_from="staging"))
    assert values(warehouse.table(REPORT).read(), "total_airport_fee") == [
        1.0,
        9.0,
        None,
    ]
    with pytest.raises(ValueError):
        backfill_column(warehouse, "tip_amount")


@pytest.mark.parametrize("stop", ["prepared", "cleared"])
def test_interrupted_grain_change_preserves_rows_and_definition(spark, stop):
    warehouse = built(
        spark, [trip("2023-01-05"), trip("2023-01-06"), trip("2023-02-07")]
    )
    before = snapshot_tables(warehouse, STAGED), warehouse.definition(STAGED.name)
    assert run_until(
        warehouse, partial(change_grain, name=STAGED.name, grain="day"), STAGED, stop
    )
    assert command(warehouse, "partition", STAGED.name, "--by", "day") == 0
    files = warehouse.table(STAGED).files()
    assert set(files) == {date(2023, 1, 5), date(2023, 1, 6), date(2023, 2, 7)}

    change_grain(warehouse, STAGED.name, "day")
    assert warehouse.table(STAGED).files() == files
    change_grain(warehouse, STAGED.name, "month")
    assert set(warehouse.table(STAGED).files()) == {date(2023, 1, 1), date(2023, 2, 1)}
    assert (
        snapshot_tables(warehouse, STAGED),
        warehouse.definition(STAGED.name),
    ) == before


def test_grain_change_requires_existing_table_with_time_column(spark, warehouse):
    with pytest.raises(LookupError):
        change_grain(warehouse, STAGED.name, "day")
    write_append(spark.range(1), warehouse.table("reports.numbers"))
    with pytest.raises(ValueError, match="no time column"):
        change_grain(warehouse, "reports.numbers", "day")
