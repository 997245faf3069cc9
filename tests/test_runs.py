from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.build import FIRST_LOAD_TIME, count_rows, publish, raw, trip, values
from tripmill import RunRequest, Sources, TimeWindow, Warehouse, cli, run
from tripmill.operators.checks import SqlCheck, check_positive
from tripmill.plans import maintenance, queries, repairs
from tripmill.plans.catch_up import catch_up
from tripmill.plans.checking import CHECK_LOG
from tripmill.plans.drills import run_until
from tripmill.plans.tables import CORE_TABLES, RAW, REPORT, STAGED
from tripmill.sources.lookups import build_default_lookup
from tripmill.sources.monthly import NoReadableFilesError
from tripmill.warehouse.writers import write_append

JANUARY = RunRequest(TimeWindow.month("2023-01-01"), run_time=FIRST_LOAD_TIME)


@pytest.fixture
def sources(tmp_path):
    publish(
        tmp_path, "yellow_tripdata_2023-01", ["2023-01-05", "2023-01-20", "2022-12-31"]
    )
    publish(tmp_path, "green_tripdata_2023-01", ["2023-01-05"])
    return Sources(str(tmp_path))


def snapshot_tables(warehouse, *specs):
    return [count_rows(warehouse.table(spec).read()) for spec in specs]


def test_rerun_appends_to_raw_and_is_idempotent_downstream(warehouse, sources):
    result = run(warehouse, JANUARY, sources)
    before = snapshot_tables(warehouse, STAGED, REPORT)
    run(warehouse, JANUARY, sources)

    assert set(result.statuses.values()) == {"passed"}
    assert values(warehouse.table(STAGED).read(), "taxi_type") == ["green", "yellow"]
    assert snapshot_tables(warehouse, STAGED, REPORT) == before
    assert set(count_rows(warehouse.row_counts([RAW, CHECK_LOG]))) == {
        (RAW.name, 8),
        (CHECK_LOG.name, 34),
    }


def test_full_refresh_without_files_preserves_existing_tables(warehouse, sources):
    refresh_request = RunRequest(run_time=FIRST_LOAD_TIME, full_refresh=True)
    run(warehouse, refresh_request, sources)
    before = snapshot_tables(warehouse, *CORE_TABLES)
    with pytest.raises(NoReadableFilesError):
        run(
            warehouse,
            replace(refresh_request, window=TimeWindow.month("2020-01-01")),
            sources,
        )
    assert snapshot_tables(warehouse, *CORE_TABLES) == before and [
        len(rows) for rows in before
    ] == [7, 4, 3, 3]


def test_failed_check_blocks_report_only_when_configured(spark, warehouse):
    write_append(
        raw(spark, [trip("2023-01-05", trip_distance=-1.0), trip("2023-02-05")]),
        warehouse.table(RAW),
    )
    blocking_request = replace(JANUARY, start_from="lookup", stop_on_failed_checks=True)
    assert list(run(warehouse, blocking_request).statuses.values()) == [
        "passed",
        "failed",
        "skipped",
    ]
    assert not warehouse.table(REPORT).exists()

    february_request = replace(
        blocking_request,
        window=TimeWindow.month("2023-02-01"),
        start_from="staging",
        check_window_only=True,
    )
    assert not run(warehouse, february_request).failed_checks

    failed_checks = run(warehouse, replace(JANUARY, start_from="staging")).failed_checks
    assert [check.column_name for check in failed_checks] == [
        "trip_distance",
        "total_distance",
        "avg_trip_distance",
    ]


def test_checks_cover_full_table_but_scan_only_changed_partitions(spark, warehouse):
    months = ("2023-01-01", "2023-02-01")
    write_append(
        raw(spark, [trip(month, trip_distance=-1.0) for month in months]),
        warehouse.table(RAW),
    )
    run(warehouse, replace(JANUARY, start_from="lookup"))
    # Corrupt January's staged file so that any attempt to read it fails.
    Path(
        urlparse(warehouse.built(STAGED).files()[date(2023, 1, 1)][0]).path
    ).write_text("damaged")
    for _ in range(2):
        february_result = run(
            warehouse, RunRequest(TimeWindow.month(months[1]), start_from="staging")
        )
        assert [check.observed for check in february_result.failed_checks] == [2, 2, 2]


def test_custom_checks_are_logged_and_can_block_run(warehouse, sources):
    custom_checks = [
        check_positive("fare_amount"),
        SqlCheck("three_trips", "SELECT count(*) FROM staging_trips", expected=3),
    ]
    result = run(
        warehouse,
        replace(
            JANUARY,
            extra_checks={STAGED.name: custom_checks},
            stop_on_failed_checks=True,
        ),
        sources,
    )
    assert list(result.statuses.values()) == ["passed", "passed", "failed", "skipped"]
    logged_checks = set(
        count_rows(
            warehouse.table(CHECK_LOG).read(), "check_name", "observed", "passed"
        )
    )
    assert {("positive", 0, True), ("three_trips", 2, False)} < logged_checks


def test_run_raises_on_missing_upstream_layer(warehouse):
    with pytest.raises(LookupError):
        run(warehouse, replace(JANUARY, start_from="report"))


def test_checks_raise_on_missing_tables_and_pass_on_empty_tables(spark, warehouse):
    with pytest.raises(LookupError):
        run(warehouse, RunRequest(checks_only=True))
    write_append(raw(spark, []), warehouse.table(RAW))
    run(warehouse, RunRequest(start_from="lookup"))
    result = run(
        Warehouse(spark, warehouse.root.path, f"{warehouse.environment}_anew"),
        RunRequest(checks_only=True),
    )
    assert len(result.checks) == 17 and not result.failed_checks


@pytest.mark.parametrize(
    "start", ["2023-01-01", "2023-01-15"], ids=["whole month", "part of a month"]
)
def test_retry_after_two_interruptions_matches_uninterrupted_run(spark, sources, start):
    interrupted = Warehouse.scratch(spark)
    baseline = Warehouse.scratch(spark)
    for warehouse in (interrupted, baseline):
        write_append(
            raw(spark, [trip("2022-12-05"), trip("2023-01-02"), trip("2023-01-25")]),
            warehouse.table(RAW),
        )
        run(warehouse, RunRequest(start_from="lookup"))
    job = partial(
        run,
        request=replace(JANUARY, window=TimeWindow.of(start, "2023-02-01")),
        sources=sources,
    )

    assert run_until(interrupted, job, RAW, "appended") and run_until(
        interrupted, job, STAGED, "cleared"
    )
    job(baseline)
    assert snapshot_tables(interrupted, REPORT) != snapshot_tables(baseline, REPORT)
    assert not run_until(interrupted, job, STAGED, "no such event")
    assert snapshot_tables(interrupted, STAGED, REPORT) == snapshot_tables(
        baseline, STAGED, REPORT
    )
    logs = [
        set(count_rows(wh.table(CHECK_LOG).read().filter("year(run_time) = 2023")))
        for wh in (interrupted, baseline)
    ]
    assert logs[0] == logs[1] and len(logs[0]) == 17


def test_initial_run_can_be_interrupted_after_staging_is_cleared(warehouse, sources):
    assert run_until(
        warehouse, partial(run, request=JANUARY, sources=sources), STAGED, "cleared"
    )


def test_catch_up_resumes_from_first_incomplete_month(warehouse, sources, tmp_path):
    with pytest.raises(NoReadableFilesError):
        catch_up(warehouse, sources, "2023-01-01", "2023-02-01")
    publish(tmp_path, "yellow_tripdata_2023-02", ["2023-02-05"])
    log_df = catch_up(warehouse, sources, "2023-01-01", "2023-02-01")
    assert set(
        count_rows(log_df, "window_start", "rows_appended", "raw_rows", "staged_rows")
    ) == {
        (date(2023, 1, 1), 4, 4, 2),
        (date(2023, 2, 1), 1, 5, 3),
    }


def test_load_watermark_advances_only_after_staging_and_report_writes(spark, warehouse):
    def fail_on_report_write(table_name, event):
        if table_name == REPORT.name:
            raise InterruptedError

    write_append(
        raw(spark, [trip("2023-01-05"), trip("2023-01-06")]), warehouse.table(RAW)
    )
    run(warehouse, RunRequest(start_from="lookup"))
    repairs.set_load_watermark(warehouse, FIRST_LOAD_TIME)
    write_append(
        raw(spark, [trip("2023-01-05", total_amount=12.0, load=1)]),
        warehouse.table(RAW),
    )

    failing_warehouse = Warehouse(
        spark, warehouse.root.path, warehouse.environment, on_write=fail_on_report_write
    )
    with pytest.raises(InterruptedError):
        repairs.refresh_stale_days(failing_warehouse)
    assert values(repairs.refresh_stale_days(warehouse), "pickup_date") == [
        date(2023, 1, 5)
    ]
    assert values(warehouse.table(REPORT).read(), "total_amount") == [10.0, 12.0]
    assert repairs.refresh_stale_days(warehouse).isEmpty()


def test_refresh_skips_unchanged_partitions(spark, warehouse):
    table = warehouse.table(RAW)
    run(warehouse, RunRequest(start_from="lookup", downstream=False))
    write_append(raw(spark, [trip("2023-01-05"), trip("2023-02-05")]), table)
    assert repairs.refresh_stale_days(warehouse).count() == 2

    # Corrupt January's file so that any attempt to read it fails.
    Path(urlparse(table.files()[date(2023, 1, 1)][0]).path).write_text("damaged")
    write_append(
        raw(spark, [trip("2023-02-06", load=1), trip("2023-03-01", load=1)]), table
    )
    assert values(repairs.refresh_stale_days(warehouse), "pickup_date") == [
        date(2023, 2, 6),
        date(2023, 3, 1),
    ]


def test_rollback_restores_all_three_layers(spark, warehouse):
    write_append(
        raw(spark, [trip("2023-01-05"), trip("2023-01-06")]), warehouse.table(RAW)
    )
    run(warehouse, RunRequest(start_from="lookup"))
    before = snapshot_tables(warehouse, RAW, STAGED, REPORT)
    bad_load = [
        trip(pickup, load=1, payment_type=2)
        for pickup in ("2023-01-05", "2023-02-01", None)
    ]
    write_append(raw(spark, bad_load), warehouse.table(RAW))
    run(warehouse, RunRequest(start_from="staging"))

    changes_df = repairs.roll_back_load(
        warehouse, "yellow", bad_load[0]["extracted_at"]
    )
    assert set(count_rows(changes_df, "pickup_date", "trips_after")) == {
        (date(2023, 1, 5), 1),
        (date(2023, 2, 1), 0),
    }
    assert repairs.roll_back_load(
        warehouse, "yellow", bad_load[0]["extracted_at"]
    ).isEmpty()
    assert snapshot_tables(warehouse, RAW, STAGED, REPORT, repairs.ROLLED_BACK) == [
        *before,
        count_rows(raw(spark, bad_load)),
    ]


def test_repairs_include_trips_dated_after_published_history(spark, warehouse):
    run(warehouse, RunRequest(start_from="lookup", downstream=False))
    write_append(
        raw(spark, [trip("2025-11-30 08:00"), trip("2026-03-01"), trip("2071-01-01")]),
        warehouse.table(RAW),
    )
    assert (
        repairs.refresh_stale_days(
            warehouse, TimeWindow.of("2019-01-01", "2027-01-01")
        ).count()
        == 2
    )
    assert values(warehouse.table(REPORT).read(), "pickup_date") == [
        date(2025, 11, 30),
        date(2026, 3, 1),
    ]
    repairs.roll_back_load(warehouse, "yellow", FIRST_LOAD_TIME)
    assert not any(snapshot_tables(warehouse, RAW, STAGED, REPORT))


def test_rollback_does_not_publish_blocked_or_pending_trips(spark, warehouse):
    run(warehouse, RunRequest(start_from="lookup", downstream=False))
    blocked = [
        trip("2023-01-05", trip_distance=-1.0),
        trip("2023-01-05 09:00"),
        trip("2023-01-05 10:00", load=1),
    ]
    corrected = [trip("2023-01-06", trip_distance=-1.0), trip("2023-01-06", load=1)]
    revised = [
        trip("2023-01-07", tip_amount=1.0),
        trip("2023-01-07", tip_amount=2.0, load=1),
    ]
    write_append(raw(spark, blocked + corrected + revised), warehouse.table(RAW))
    repairs.publish_checked_days(warehouse)
    pending = [
        trip("2023-01-07", tip_amount=3.0, load=2),
        trip("2023-01-07 12:00", load=2),
    ]
    write_append(raw(spark, pending), warehouse.table(RAW))

    repairs.roll_back_load(warehouse, "yellow", revised[1]["extracted_at"])
    assert values(warehouse.table(STAGED).read(), "tip_amount") == [1.0]
    assert values(warehouse.table(REPORT).read(), "pickup_date") == [date(2023, 1, 7)]
    assert values(warehouse.table(CHECK_LOG).read(), "passed") == [True] * (3 + 14)


def test_rollback_of_empty_raw_table_is_noop(spark, tmp_path):
    raw(spark, []).write.parquet(str(tmp_path / "raw_trips.parquet"))
    build_default_lookup(spark).write.parquet(str(tmp_path / "payment_lookup.parquet"))
    assert queries.roll_back_latest_load(spark, str(tmp_path)).collect() == []


def test_rollback_rejects_compacted_load(spark, warehouse):
    duplicates = [trip("2023-01-05"), trip("2023-01-05", load=1)]
    write_append(raw(spark, duplicates), warehouse.table(RAW))
    maintenance.compact_raw(warehouse, JANUARY.window)
    with pytest.raises(ValueError, match="compaction"):
        repairs.roll_back_load(warehouse, "yellow", duplicates[1]["extracted_at"])


def test_day_failing_checks_keeps_previously_published_rows(spark, warehouse):
    write_append(raw(spark, [trip("2023-01-05")]), warehouse.table(RAW))
    run(warehouse, RunRequest(start_from="lookup"))
    write_append(
        raw(spark, [trip("2023-01-05 12:00", trip_distance=-1.0), trip("2023-01-06")]),
        warehouse.table(RAW),
    )

    audit_df = repairs.publish_checked_days(warehouse, JANUARY.window)
    assert set(count_rows(audit_df)) == {
        (date(2023, 1, 5), 2, 1, 1, False),
        (date(2023, 1, 6), 1, 0, 0, True),
    }
    assert values(warehouse.table(STAGED).read(), "trip_distance") == [2.0, 2.0]
    assert values(warehouse.table(REPORT).read(), "trip_count") == [1, 1]


def test_repeated_compaction_accumulates_duplicate_counts(spark, warehouse):
    table = warehouse.table(RAW)
    for loads in ([0, 1], [2]):
        write_append(
            raw(
                spark,
                [
                    trip(pickup, load=n)
                    for pickup in ("2023-01-05", None)
                    for n in loads
                ],
            ),
            table,
        )
        maintenance.compact_raw(warehouse)
    last_load_time = trip(None, load=2)["extracted_at"]
    assert count_rows(table.read(), "first_extracted_at", "extracted_at", "copies") == {
        (FIRST_LOAD_TIME, last_load_time, 3): 2
    }


def test_cli_runs_pipeline_for_month_and_executes_sql(spark, sources, tmp_path, capsys):
    command = ["--warehouse", str(tmp_path / "my warehouse")]
    window_args = ["--start", "2023-01-01", "--end", "2023-01-31"]
    assert (
        cli.main(
            [
                *command,
                "run",
                "--trips",
                sources.trips_folder,
                "--taxi-types",
                "yellow",
                *window_args,
            ]
        )
        == 0
    )
    query = "SELECT 'trips: ' || count(*) FROM staging.trips WHERE taxi_type = :type"
    assert cli.main([*command, "sql", query, "--parameter", "type=yellow"]) == 0
    stdout = capsys.readouterr().out
    assert "17 of 17 checks passed" in stdout and "trips: 2" in stdout


def test_cli_writes_named_query_result(spark, tables, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "check_accepted_values",
                tables,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


def test_cli_binds_window_and_list_parameters_and_writes_full_result(
    spark, data, tmp_path
):
    warehouse = data.warehouse(STAGED)
    output = str(tmp_path / "answer")
    command = [
        "--warehouse",
        warehouse.root.path,
        "--environment",
        warehouse.environment,
        "sql",
        "--output",
        output,
    ]
    command += [
        "--start",
        "2022-10-01 06:00",
        "--end",
        "2023-01-15 18:00",
        queries.HOURLY_REVENUE_SQL,
    ]
    assert (
        cli.main([*command, "--var", """taxi_types=["yellow", "green", "o'range"]"""])
        == 0
    )
    columns = ("taxi_type", "payment_type_name", "pickup_hour", "trip_count")
    actual = count_rows(spark.read.parquet(output), *columns)
    assert (
        actual == count_rows(queries.adhoc_window_query(spark, data.path), *columns)
        and len(actual) > cli.MAX_DISPLAY_ROWS
    )
