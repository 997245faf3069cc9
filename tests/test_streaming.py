"""Streaming tests for recovery from crashes between a write and its checkpoint, and for out-of-order data."""

import re
from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.build import NAN, at, count_rows, create_df, publish, raw, trip, values
from tests.compare import assert_matches_sql
from tripmill import RunRequest, Warehouse, run
from tripmill.plans.ingestion import MALFORMED_RECORDS
from tripmill.plans.maintenance import change_grain
from tripmill.plans.report import daily_report
from tripmill.plans.sql import INGEST_MONTHLY_TRIPS
from tripmill.plans.staging import stage_trips
from tripmill.plans.tables import LOOKUP, RAW, REPORT, STAGED
from tripmill.schemas import DECLARED_SCHEMA, RECORDS_SCHEMA
from tripmill.sources.lookups import build_default_lookup
from tripmill.streaming import activity, intake, layers, queries
from tripmill.streaming.replay import read_landing_stream
from tripmill.warehouse.writers import create_replace


class StreamingHarness:
    """A landing directory and a warehouse that can inject a one-time failure on a write to a given table."""

    def __init__(self, warehouse, landing_dir):
        self.landing = str(landing_dir)
        self.crash_at = None
        self.warehouse = Warehouse(
            warehouse.spark,
            warehouse.root.path,
            warehouse.environment,
            on_write=self._listen,
        )

    def stream(self, schema=DECLARED_SCHEMA):
        return read_landing_stream(self.warehouse.spark, self.landing, schema)

    def deliver(self, job, df=None, crash_at=None):
        if df is not None:
            df.write.mode("append").parquet(self.landing)
        if crash_at:
            self.crash_at = crash_at.name
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job.catch_up()
        job.catch_up()

    def _listen(self, name, event):
        if name == self.crash_at:
            self.crash_at = None
            raise InterruptedError


@pytest.fixture
def rig(warehouse, tmp_path):
    return StreamingHarness(warehouse, tmp_path)


@pytest.fixture
def bulk_rig(rig, monkeypatch):
    """Return a harness that forces every batch, even a single row, through the bulk merge path."""
    monkeypatch.setattr(layers, "is_bulk", lambda rows, stored: True)
    create_replace(
        build_default_lookup(rig.warehouse.spark), rig.warehouse.table(LOOKUP)
    )
    return rig


def many_trips(spark, numbers, **columns):
    """Generate one synthetic trip per value in the range, spaced ten seconds apart."""
    offset = expr("INTERVAL 10 SECONDS") * col("id")
    shifted_times = {
        name: col(name) + offset for name in ("pickup_datetime", "dropoff_datetime")
    }
    numbered_df = spark.range(numbers.start, numbers.stop).crossJoin(
        raw(spark, [trip("2023-01-05", **columns)])
    )
    return numbered_df.withColumns(shifted_times).drop("id")


def capture_write_plans(monkeypatch):
    """Return a list that collects the physical plan of each subsequent write."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **options):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return write(writer, *args, **options)

        return wrapper

    for name in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


def count_shuffles_in_staging_plans(plans):
    return [
        len(re.findall(r"\bExchange ", plan))
        for plan in plans
        if "staging.trips[" in plan
    ]


def test_each_landed_file_is_loaded_exactly_once(rig, tmp_path):
    job = intake.file_intake(rig.warehouse, rig.landing)
    (tmp_path / "readme.txt").write_text("no trip file")
    rig.deliver(job)
    publish(
        tmp_path,
        "yellow_tripdata_2023-01",
        ["2023-01-05"] * 2,
        passenger_count=[1.0, 1.0],
    )
    rig.deliver(job)
    publish(
        tmp_path,
        "green_tripdata_2023-02",
        ["2023-01-31"],
        passenger_count=[2],
        congestion_fee=[0.75],
    )
    rig.deliver(job, crash_at=RAW)
    assert count_rows(
        rig.warehouse.table(RAW).read(),
        "source_file",
        "passenger_count",
        "congestion_fee",
    ) == {
        ("yellow_tripdata_2023_01", 1, None): 2,
        ("green_tripdata_2023_02", 2, 0.75): 1,
    }


def test_newer_version_removes_trip_from_old_report_group(spark, rig):
    create_replace(build_default_lookup(spark), rig.warehouse.table(LOOKUP))
    job = layers.live_layers(rig.warehouse, rig.stream())
    rig.deliver(job, raw(spark, [trip("2023-01-05", load=1), trip("2023-01-06")]))
    rig.deliver(
        job,
        raw(spark, [trip("2023-01-05", load=2, taxi_type="green", payment_type=2)]),
        crash_at=STAGED,
    )
    rig.deliver(job, raw(spark, [trip("2023-01-05", load=0, payment_type=3)]))
    rig.deliver(job, raw(spark, [trip(None)]))
    assert count_rows(
        rig.warehouse.table(REPORT).read(),
        "pickup_date",
        "taxi_type",
        "payment_type_name",
        "trip_count",
    ) == {
        (date(2023, 1, 5), "green", "cash", 1): 1,
        (date(2023, 1, 6), "yellow", "credit_card", 1): 1,
    }


def test_stream_does_not_overwrite_newer_version_from_batch_run(spark, rig):
    create_replace(build_default_lookup(spark), rig.warehouse.table(LOOKUP))
    create_replace(
        raw(spark, [trip("2023-01-05", load=2, tip_amount=2.0)]),
        rig.warehouse.table(RAW),
    )
    job = layers.live_layers(rig.warehouse, rig.stream())
    rig.deliver(job, raw(spark, [trip("2023-01-05")]))
    run(rig.warehouse, RunRequest(start_from="staging"))
    rig.deliver(job, raw(spark, [trip("2023-01-05", load=1, tip_amount=1.0)]))
    assert values(rig.warehouse.table(STAGED).read(), "tip_amount") == [2.0]


def test_record_intake_keeps_earliest_duplicate(spark, rig):
    def make_records(*records):
        return create_df(
            spark,
            RECORDS_SCHEMA,
            [
                (n, at(f"2023-03-12 {time}"), "yellow", payload)
                for n, time, payload in records
            ],
        )

    # Synthetic payloads, one of them deliberately truncated.
    job = intake.record_intake(rig.warehouse, rig.stream(RECORDS_SCHEMA))
    rig.deliver(
        job,
        make_records((3, "03:10", '{"extra":1}'), (4, "03:20", "{cut")),
        crash_at=MALFORMED_RECORDS,
    )
    rig.deliver(
        job,
        make_records(
            (1, "02:30", '{"extra":1}'),
            (5, "03:30", '{"extra": 1}'),
            (6, "03:40", "{cut"),
        ),
    )
    assert values(rig.warehouse.table(RAW).read(), "record_id") == [1, 5]
    assert values(rig.warehouse.table(MALFORMED_RECORDS).read(), "record_id") == [4, 6]
    assert set(count_rows(intake.summarize_hourly_intake(rig.warehouse))) == {
        (at("2023-03-12 02:00"), "yellow", 1, 0, 0, 1),
        (at("2023-03-12 03:00"), "yellow", 4, 2, 1, 1),
    }


def test_load_checks_count_retried_batch_once(spark, rig):
    job = intake.load_checks(rig.warehouse, rig.stream())
    rig.deliver(job, raw(spark, [trip("2023-01-05", fare_amount=NAN)]))
    rig.deliver(
        job,
        raw(spark, [trip("2023-01-05", fare_amount=-1.0)]),
        crash_at=intake.LOAD_CHECK_RESULTS,
    )
    results_df = rig.warehouse.table(intake.LOAD_CHECK_RESULTS).read()
    assert count_rows(results_df, "row_count", "observed", "passed") == {
        (2, 0, True): 3,
        (2, 1, False): 1,
    }


def test_lateness_watermark_depends_only_on_previous_batches(spark, rig):
    job = layers.late_row_routing(rig.warehouse, rig.stream())
    rig.deliver(job, raw(spark, [trip("2023-01-20"), trip("2071-01-01"), trip(None)]))
    second_batch = [
        trip("2023-01-01"),
        trip("2023-01-12 23:59", load=1),
        trip("2023-01-13", load=1),
    ]
    rig.deliver(job, raw(spark, second_batch), crash_at=layers.RERUN_QUEUE)
    actual = count_rows(
        layers.summarize_lateness_by_day(rig.warehouse),
        "pickup_date",
        "on_time_rows",
        "late_rows",
    )
    assert {(day.day, on_time, late) for day, on_time, late in actual} == {
        (20, 1, 0),
        (1, 1, 0),
        (12, 0, 1),
        (13, 1, 0),
    }


def test_window_spanning_two_months_counts_each_trip_once(spark, rig):
    job = activity.zone_demand(rig.warehouse, rig.stream())
    rig.deliver(job, raw(spark, [trip("2023-01-31 23:40")]))
    rig.deliver(
        job,
        raw(spark, [trip("2023-02-01 00:00"), trip("2023-02-01", load=1)]),
        crash_at=activity.ZONE_DEMAND,
    )
    assert set(
        count_rows(
            rig.warehouse.table(activity.ZONE_DEMAND).read(),
            "window_start",
            "trip_count",
        )
    ) == {
        (at("2023-01-31 23:00"), 1),
        (at("2023-01-31 23:30"), 2),
        (at("2023-02-01 00:00"), 1),
    }


def test_late_trip_extends_multi_day_session(spark, rig):
    every_ten_minutes = [
        f"{hour:02d}:{tens}0" for hour in range(24) for tens in range(6)
    ]
    long_session = [
        trip(f"2023-01-{day} {time}")
        for day in (29, 30, 31)
        for time in every_ten_minutes
    ]
    new_year_session = [
        trip(pickup, pickup_location_id=7)
        for pickup in ("2022-12-31 23:55", "2023-01-01", "2023-01-01 00:05")
    ]
    job = activity.busy_spells(rig.warehouse, rig.stream())
    rig.deliver(
        job,
        raw(
            spark,
            [
                *long_session,
                *new_year_session,
                trip("2023-02-01 00:10"),
                trip("2023-02-01 00:20"),
            ],
        ),
    )
    late_trips = [trip("2023-02-01 00:00"), trip("2023-02-01 00:30:00.000001")]
    rig.deliver(job, raw(spark, late_trips), crash_at=activity.SESSIONS_BY_DAY)
    assert count_rows(
        rig.warehouse.table(activity.BUSY_SESSIONS).read(),
        "spell_start",
        "spell_end",
        "trip_count",
    ) == {
        (at("2023-01-29"), at("2023-02-01 00:20"), 3 * 144 + 3): 1,
        (at("2022-12-31 23:55"), at("2023-01-01 00:05"), 3): 1,
    }


def test_refunds_match_late_arriving_charges(spark, rig):
    def make_trips(fare, loads_by_day):
        rows = [
            (f"2023-01-0{day}", load)
            for day, loads in loads_by_day.items()
            for load in loads
        ]
        return raw(
            spark,
            [
                trip(day, load=load, fare_amount=fare, pickup_location_id=None)
                for day, load in rows
            ],
        )

    job = activity.refund_matches(rig.warehouse, rig.stream(), rig.stream())
    rig.deliver(job, make_trips(-10.0, {1: [45], 2: [46], 3: [0, 60, 61], 4: [5]}))
    rig.deliver(
        job,
        make_trips(10.0, {1: [0], 2: [0], 3: [1, 20, 30], 4: [5, 5]}),
        crash_at=activity.REFUND_LEDGER,
    )
    matches = count_rows(
        rig.warehouse.table(activity.REFUND_MATCHES).read(),
        "pickup_datetime",
        "charged_at",
        "refunded_at",
    )
    assert sorted(
        (pickup.day, (refunded - charged).days)
        for pickup, charged, refunded in matches.elements()
    ) == [
        (1, 45),
        (3, 40),
        (4, 0),
    ]


def test_long_running_stream_compacts_small_files(spark, rig):
    job = replace(activity.zone_demand(rig.warehouse, rig.stream()), tidy_every=2)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    try:
        rig.deliver(
            job, raw(spark, [trip("2023-01-05", minutes) for minutes in range(159)])
        )
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert len(rig.warehouse.table(activity.DEMAND_LEDGER).read().inputFiles()) == 80
    rig.deliver(job, raw(spark, [trip("2023-01-05 12:00")]))
    ledger_df = rig.warehouse.table(activity.DEMAND_LEDGER).read()
    assert (len(ledger_df.inputFiles()), ledger_df.count()) == (1, 160)


@pytest.mark.parametrize(
    "make_job",
    [
        activity.zone_demand,
        activity.busy_spells,
        pytest.param(
            lambda warehouse, df: activity.refund_matches(warehouse, df, df),
            id="refund_matches",
        ),
        layers.live_layers,
    ],
)
def test_single_row_changes_only_same_and_adjacent_day_partitions(spark, rig, make_job):
    def list_files():
        tables = [
            rig.warehouse.table(spec)
            for spec in job.tables
            if spec != layers.LOAD_TIMES
        ]
        return {
            (day, path)
            for table in tables
            for day, paths in table.files().items()
            for path in paths
        }

    create_replace(build_default_lookup(spark), rig.warehouse.table(LOOKUP))
    job = make_job(rig.warehouse, rig.stream())
    pickups = [
        f"2026-01-{day} 12:0{minute}" for day in range(10, 20) for minute in (0, 5)
    ]
    rig.deliver(
        job,
        raw(
            spark,
            [
                trip(pickup, fare_amount=fare)
                for pickup in pickups
                for fare in (5.0, -5.0)
            ],
        ),
    )
    before = list_files()
    single_row_df = raw(spark, [trip("2026-01-15 12:07")])
    rig.deliver(job, single_row_df)
    after = list_files()
    assert {15} <= {day.day for day, _ in before ^ after} <= {14, 15, 16}
    rig.deliver(job, single_row_df)
    assert list_files() == after


def test_new_stream_keeps_latest_version_of_previously_staged_trips(spark, rig):
    batch_trips = [
        trip(day, load=5, tip_amount=5.0, extra=NAN)
        for day in ("2023-01-05", "2023-01-06")
    ]
    create_replace(raw(spark, batch_trips), rig.warehouse.table(RAW))
    run(rig.warehouse, RunRequest(start_from="lookup"))
    streamed_trips = [
        trip("2023-01-05", tip_amount=1.0),
        trip("2023-01-06", load=6, tip_amount=6.0),
    ]
    rig.deliver(
        layers.live_layers(rig.warehouse, rig.stream()), raw(spark, streamed_trips)
    )
    staged_df = rig.warehouse.table(STAGED).read()
    assert (
        values(staged_df, "tip_amount") == [5.0, 6.0]
        and staged_df.schema == STAGED.schema
    )


def test_upsert_rewrites_one_partition_after_batch_tables_change_to_day_grain(
    spark, rig
):
    def list_files():
        tables = map(rig.warehouse.table, (STAGED, REPORT))
        return {
            (day, path)
            for table in tables
            for day, paths in table.files().items()
            for path in paths
        }

    create_replace(
        raw(spark, [trip("2023-01-05"), trip("2023-01-06")]), rig.warehouse.table(RAW)
    )
    run(rig.warehouse, RunRequest(start_from="lookup"))
    for spec in (STAGED, REPORT):
        change_grain(rig.warehouse, spec.name, "day")
    before = list_files()
    correction_df = raw(spark, [trip("2023-01-06", load=1, tip_amount=6.0)])
    rig.deliver(layers.live_layers(rig.warehouse, rig.stream()), correction_df)
    assert {day for day, _ in before ^ list_files()} == {date(2023, 1, 6)}
    assert values(rig.warehouse.table(STAGED).read(), "tip_amount") == [0.0, 6.0]


def test_large_batch_shuffles_staged_trips_once(spark, rig, monkeypatch):
    create_replace(build_default_lookup(spark), rig.warehouse.table(LOOKUP))
    job = layers.live_layers(rig.warehouse, rig.stream(), with_report=False)
    initial_df = many_trips(spark, range(30_000), load=1)
    older_df = many_trips(spark, range(10_000), tip_amount=1.0)
    newer_df = many_trips(spark, range(20_000, 40_000), load=2, tip_amount=2.0)
    rig.deliver(job, initial_df)
    plans = capture_write_plans(monkeypatch)
    rig.deliver(job, older_df.union(newer_df))
    expected_df = stage_trips(
        initial_df.union(older_df).union(newer_df), build_default_lookup(spark)
    )
    assert count_rows(rig.warehouse.table(STAGED).read()) == count_rows(expected_df)
    assert count_shuffles_in_staging_plans(plans) == [1]


def test_large_batch_recomputes_report_only_for_changed_days(spark, rig, monkeypatch):
    def list_files():
        return {
            (day.day, path)
            for day, paths in rig.warehouse.table(REPORT).files().items()
            for path in paths
        }

    def report_matches(df):
        return count_rows(rig.warehouse.table(REPORT).read()) == count_rows(
            daily_report(stage_trips(df, build_default_lookup(spark)))
        )

    create_replace(build_default_lookup(spark), rig.warehouse.table(LOOKUP))
    job = layers.live_layers(rig.warehouse, rig.stream())
    trips_per_day = 8640
    initial_df = many_trips(spark, range(3 * trips_per_day), load=1)
    updates_df = many_trips(
        spark, range(trips_per_day), load=2, taxi_type="green", payment_type=2
    )
    rig.deliver(job, initial_df, crash_at=STAGED)
    assert report_matches(initial_df)
    before = list_files()
    plans = capture_write_plans(monkeypatch)
    rig.deliver(job, initial_df.union(updates_df))
    assert report_matches(initial_df.union(updates_df))
    assert {day for day, _ in before ^ list_files()} == {5}
    # One shuffle merges the trips. The other exchanges only their partial aggregates.
    assert count_shuffles_in_staging_plans(plans) == [1, 1]


def test_large_batch_is_deduplicated_within_merge_shuffle(spark, rig, monkeypatch):
    create_replace(build_default_lookup(spark), rig.warehouse.table(LOOKUP))
    job = layers.live_layers(rig.warehouse, rig.stream(), with_report=False)
    make_trips = partial(many_trips, spark, pickup_location_id=None)
    first_df = make_trips(range(6000), load=1, tip_amount=1.0)
    newer_df = make_trips(range(4000, 8000), load=2, tip_amount=3.0)
    second_df = (
        newer_df.union(newer_df)
        .union(make_trips(range(9000)))
        .union(make_trips(range(5000, 7000), load=2, tip_amount=2.0))
    )
    rig.deliver(job, first_df.union(first_df), crash_at=layers.LOAD_TIMES)
    second_df.write.mode("append").parquet(rig.landing)
    plans = capture_write_plans(monkeypatch)
    rig.deliver(job)
    assert count_rows(rig.warehouse.table(STAGED).read()) == count_rows(
        stage_trips(first_df.union(second_df), build_default_lookup(spark))
    )
    assert sum(len(re.findall(r"\bExchange ", plan)) for plan in plans) == 1


def test_crash_between_bulk_merge_and_ledger_write_preserves_load_times(
    spark, rig, monkeypatch
):
    def fail_write(rows, table):
        raise InterruptedError

    create_replace(build_default_lookup(spark), rig.warehouse.table(LOOKUP))
    job = layers.live_layers(rig.warehouse, rig.stream())
    oldest_df, older_df, newest_df = (
        many_trips(spark, range(6000), load=load, tip_amount=float(load))
        for load in range(3)
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(layers, "write_append", fail_write)
        rig.deliver(job, oldest_df.union(newest_df))
    rig.deliver(job)
    rig.deliver(job, older_df)
    assert count_rows(
        rig.warehouse.table(REPORT).read(), "trip_count", "total_tip_amount"
    ) == {(6000, 12_000.0): 1}


def test_added_column_is_final_tiebreaker_in_large_batch(spark, rig):
    batch_df = many_trips(spark, range(3000)).withColumn(
        "airport_fee", expr("explode(array(2D, NULL, 1D))")
    )
    create_replace(build_default_lookup(spark), rig.warehouse.table(LOOKUP))
    expected_df = stage_trips(
        batch_df, build_default_lookup(spark), also=["airport_fee"]
    )
    create_replace(expected_df.limit(0), rig.warehouse.table(STAGED))
    rig.deliver(
        layers.live_layers(
            rig.warehouse, rig.stream(batch_df.schema), with_report=False
        ),
        batch_df,
    )
    assert count_rows(rig.warehouse.table(STAGED).read()) == count_rows(expected_df)


def test_skewed_trip_key_is_deduplicated_before_merge(spark, rig):
    create_replace(build_default_lookup(spark), rig.warehouse.table(LOOKUP))
    duplicates_df = (
        spark.range(150_000).crossJoin(raw(spark, [trip("2023-01-05")])).drop("id")
    )
    job = layers.live_layers(rig.warehouse, rig.stream(), with_report=False)
    rig.deliver(job, many_trips(spark, range(20_000)).union(duplicates_df))
    assert [
        rig.warehouse.table(spec).read().count() for spec in (STAGED, layers.LOAD_TIMES)
    ] == [20_000, 20_000]


def test_large_batch_is_rejected_when_lookup_has_duplicate_keys(spark, rig):
    create_replace(
        build_default_lookup(spark).union(build_default_lookup(spark)),
        rig.warehouse.table(LOOKUP),
    )
    with pytest.raises(StreamingQueryException, match="BatchRefused.*repeats a value"):
        rig.deliver(
            layers.live_layers(rig.warehouse, rig.stream()),
            many_trips(spark, range(20_000)),
        )
    assert rig.warehouse.table(STAGED).read().isEmpty()


def test_bulk_merge_deduplicates_against_trips_from_batch_run(spark, bulk_rig):
    def make_trips(*versions, fare=0.0):
        edge_case_fields = {
            "pickup_location_id": None,
            "extra": NAN,
            "fare_amount": fare,
        }
        return raw(
            spark,
            [
                trip(f"2023-01-0{day}", load=load, tip_amount=tip, **edge_case_fields)
                for day, load, tip in versions
            ],
        )

    warehouse = bulk_rig.warehouse
    create_replace(
        make_trips(*[(day, 5, 5.0) for day in range(1, 6)]), warehouse.table(RAW)
    )
    run(warehouse, RunRequest(start_from="staging"))
    streamed_df = make_trips(
        (1, 4, 1.0), (2, 6, 6.0), (3, 5, 4.0), (4, 5, 7.0), (6, 0, 8.0), fare=-0.0
    )
    bulk_rig.deliver(
        layers.live_layers(warehouse, bulk_rig.stream()), streamed_df, crash_at=STAGED
    )
    tips = count_rows(
        warehouse.table(STAGED).read().select(F.day("pickup_datetime"), "tip_amount")
    )
    assert sorted(tips.elements()) == [
        (1, 5.0),
        (2, 6.0),
        (3, 4.0),
        (4, 5.0),
        (5, 5.0),
        (6, 8.0),
    ]


def test_bulk_merge_reads_load_times_recorded_without_lane_column(spark, bulk_rig):
    job = layers.live_layers(bulk_rig.warehouse, bulk_rig.stream())
    ledger = bulk_rig.warehouse.table(layers.LOAD_TIMES)
    bulk_rig.deliver(job, raw(spark, [trip("2023-01-05", load=2, tip_amount=2.0)]))
    create_replace(ledger.read().drop("lane"), ledger)
    bulk_rig.deliver(job, raw(spark, [trip("2023-01-05", load=1, tip_amount=1.0)]))
    assert values(bulk_rig.warehouse.table(STAGED).read(), "tip_amount") == [2.0]


def test_bulk_merge_is_rejected_when_lookup_has_duplicate_keys(spark, bulk_rig):
    create_replace(
        build_default_lookup(spark).union(build_default_lookup(spark)),
        bulk_rig.warehouse.table(LOOKUP),
    )
    with pytest.raises(StreamingQueryException, match="BatchRefused.*repeats a value"):
        bulk_rig.deliver(
            layers.live_layers(bulk_rig.warehouse, bulk_rig.stream()),
            raw(spark, [trip("2023-01-05")]),
        )
    assert bulk_rig.warehouse.table(STAGED).read().isEmpty()


def test_refunds_match_at_min_and_max_dates(spark, rig):
    trips = [
        trip(pickup, fare_amount=fare)
        for pickup in ("0001-01-01", "9999-12-31")
        for fare in (5.0, -5.0)
    ]
    rig.deliver(
        activity.refund_matches(rig.warehouse, rig.stream(), rig.stream()),
        raw(spark, trips),
    )
    assert rig.warehouse.table(activity.REFUND_MATCHES).read().count() == 2


def test_streaming_ingestion_matches_batch_load(spark, tables):
    ingested_df = queries.stream_ingest_new_files(spark, tables)
    expected_sql = f"SELECT * EXCLUDE (extracted_at) {INGEST_MONTHLY_TRIPS}"
    assert_matches_sql(
        ingested_df.drop("extracted_at", "source_file"), expected_sql, tables
    )
    assert len(count_rows(ingested_df, "source_file", "extracted_at")) == 5
