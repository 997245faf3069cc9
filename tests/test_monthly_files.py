from datetime import timedelta

import pyarrow as pa
import pytest

from tests.build import FIRST_LOAD_TIME, NAN, at, count_rows, publish, values
from tripmill import TimeWindow
from tripmill.plans.ingestion import ingest_trips
from tripmill.plans.tables import LOAD_LOG, RAW
from tripmill.quality.loads import schema_drift
from tripmill.schemas import DECLARED_SCHEMA, LOAD_KEY
from tripmill.sources.monthly import NoReadableFilesError, audit_files, scan_monthly
from tripmill.streaming.intake import file_intake

QUARTER = TimeWindow.of("2023-01-15", "2023-03-01")


@pytest.fixture
def drifting_files(tmp_path):
    publish(
        tmp_path,
        "yellow_tripdata_2023-01",
        ["2023-01-01"] * 2,
        passenger_count=[2.7, NAN],
        surcharge=[1, 2],
    )
    publish(
        tmp_path,
        "green_tripdata_2023-01",
        ["2023-01-02"],
        Trip_Type=[1.0],
        **{"Note.Text": [" é "]},
    )
    fees = {"airport_fee": [None, 0.0, NAN], "Airport_fee": [1.25, 9.0, 1.5]}
    publish(
        tmp_path,
        "yellow_tripdata_2023_02",
        ["2023-02-01"] * 3,
        **fees,
        ehail_fee=pa.nulls(3),
    )
    publish(
        tmp_path,
        "yellow_tripdata_2023-03",
        ["2023-03-31"],
        Airport_fee=[1.75],
        surcharge=[0.5],
        tip_amount=["2"],
    )
    # Simulate a corrupt download with non-Parquet content.
    (tmp_path / "green_tripdata_2023-03.parquet").write_text(
        "<html>Access denied</html>"
    )
    return str(tmp_path)


def test_ingestion_unifies_drifting_schemas(spark, warehouse, drifting_files, caplog):
    files = ingest_trips(warehouse, drifting_files, QUARTER, FIRST_LOAD_TIME)
    raw_df = warehouse.table(RAW).read()

    assert raw_df.schema[: len(DECLARED_SCHEMA)] == DECLARED_SCHEMA
    actual = count_rows(
        raw_df,
        "extracted_at",
        "passenger_count",
        "airport_fee",
        "trip_type",
        "surcharge",
        "`note.text`",
    )
    assert {
        ((extracted_at - FIRST_LOAD_TIME) // timedelta(microseconds=1), *rest)
        for extracted_at, *rest in actual
    } == {
        (0, 2, None, None, 1.0, None),
        (0, None, None, None, 2.0, None),
        (1, None, None, 1, None, " é "),
        (2, None, 1.25, None, None, None),
        (2, None, 0.0, None, None, None),
        (2, None, 1.5, None, None, None),
        (4, None, 1.75, None, 0.5, None),
    }
    assert values(raw_df, "tip_amount")[0] == 2.0
    assert set(count_rows(audit_files(spark, files))) == {
        ("yellow_tripdata_2023_01", "loaded", 2),
        ("green_tripdata_2023_01", "loaded", 1),
        ("yellow_tripdata_2023_02", "loaded", 3),
        ("green_tripdata_2023_02", "missing", None),
        ("yellow_tripdata_2023_03", "loaded", 1),
        ("green_tripdata_2023_03", "unreadable", None),
    }
    assert (
        "Skipping green_tripdata_2023_02" in caplog.text
        and "Skipping green_tripdata_2023_03" in caplog.text
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


@pytest.mark.parametrize("way", ["one run", "two runs", "stream"])
def test_undeclared_column_values_are_preserved_in_every_ingestion_mode(
    warehouse, tmp_path, way
):
    january = {
        "fee": pa.nulls(1),
        "toll": [2],
        "badge": pa.array([7], pa.int8()),
        "shared": pa.nulls(1),
        "tax": [0.5],
    }
    february = {
        "fee": [2.75],
        "toll": [2.75],
        "badge": ["n/a"],
        "shared": [True],
        "tax": [1],
    }
    for month, columns in (("2023-01", january), ("2023-02", february)):
        publish(tmp_path, f"yellow_tripdata_{month}", [f"{month}-01"], **columns)
        if way == "two runs":
            ingest_trips(
                warehouse,
                str(tmp_path),
                TimeWindow.day(f"{month}-01"),
                at(f"{month}-28"),
            )
        elif way == "stream":
            file_intake(warehouse, str(tmp_path)).catch_up()
    if way == "one run":
        ingest_trips(warehouse, str(tmp_path), QUARTER, FIRST_LOAD_TIME)
    raw_df = warehouse.table(RAW).read()
    assert count_rows(raw_df, *january) == {
        (None, 2.0, "7", None, 0.5): 1,
        (2.75, 2.75, "n/a", True, 1.0): 1,
    }
    assert raw_df.join(warehouse.table(LOAD_LOG).read(), list(LOAD_KEY)).count() == 2


def test_schema_drift_compares_with_previous_file_of_same_taxi_type(
    spark, drifting_files
):
    drift = count_rows(
        schema_drift(spark, drifting_files),
        "file_name",
        "column_name",
        "drift",
        "missing_count",
    )
    assert {
        ("yellow_tripdata_2023_01", "passenger_count", "first", 1),
        ("yellow_tripdata_2023_02", "passenger_count", "dropped", 3),
        ("yellow_tripdata_2023_02", "airport_fee", "added", 0),
        ("yellow_tripdata_2023_03", "airport_fee", "same", 0),
    } <= set(drift)


def test_file_with_corrupt_data_page_is_skipped_entirely(warehouse, tmp_path):
    publish(tmp_path, "yellow_tripdata_2023-01", ["2023-01-01"])
    corrupt_file = publish(tmp_path, "green_tripdata_2023-01", ["2023-01-02"] * 50)
    content = corrupt_file.read_bytes()
    # Corrupt the first data page, leaving the footer intact.
    corrupt_file.write_bytes(content[:4] + b"\xff" * 40 + content[44:])

    files = ingest_trips(
        warehouse, str(tmp_path), TimeWindow.day("2023-01-01"), FIRST_LOAD_TIME
    )
    assert [file.status for file in files] == ["loaded", "unreadable"]
    assert values(warehouse.table(RAW).read(), "taxi_type") == ["yellow"]


@pytest.mark.parametrize("taxi_types", [["green"], []])
def test_nothing_is_written_when_no_file_loads(warehouse, tmp_path, taxi_types):
    publish(tmp_path, "yellow_tripdata_2023-01", ["2023-01-01"])
    with pytest.raises(NoReadableFilesError):
        ingest_trips(warehouse, str(tmp_path), QUARTER, FIRST_LOAD_TIME, taxi_types)
    assert not warehouse.table(RAW).exists()


def test_empty_file_counts_as_loaded(spark, tmp_path):
    publish(tmp_path, "yellow_tripdata_2023-01", [])
    assert scan_monthly(spark, str(tmp_path), QUARTER, FIRST_LOAD_TIME).isEmpty()
