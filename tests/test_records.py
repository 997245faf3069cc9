"""Test JSON record parsing. All payloads are synthetic, and many are deliberately malformed."""

from tests.build import FIRST_LOAD_TIME, at, create_df
from tripmill.plans.ingestion import MALFORMED_RECORDS, ingest_records
from tripmill.schemas import RECORDS_SCHEMA
from tripmill.sources.records import PARSED_FIELDS, parse_records

MALFORMED = [
    None,
    "",
    "null",
    "[]",
    '[{"fare_amount": 1}]',
    '"text"',
    '{"fare_amount": 1',
    '{"fare_amount": 1,}',
    '{"fare_amount": 1} trailing',
    '{"fare_amount": 1}{"fare_amount": 2}',
    '{"fare_amount": 1},{"end": "0"}',
    '{"fare_amount": 1}]',
    '{"fare_amount": 1, "trace": [1',
    '{"fare_amount": 01}',
    *(
        f'{{"fare_amount": {literal}}}'
        for literal in ("NaN", "Infinity", "-Infinity", "+INF", "-INF")
    ),
    "{'fare_amount': 1}",
    "{fare_amount: 1}",
    '{"fare_amount": 1, "note": "line\nbreak"}',
    '{"fare_amount": 1, "trace": {"a": tru}}',
]

PARSED = {
    " {} \n": {},
    '{"VENDORID": "7", "PULocationID": 3.9, "dropoff_location_id": -2.5}': {
        "vendor_id": 7,
        "pickup_location_id": 3,
        "dropoff_location_id": -2,
    },
    '{"Airport_fee": 1.25, "airport_fee": 0}': {"airport_fee": 0.0},
    '{"airport_fee": null, "AIRPORT_FEE": 9, "Airport_fee": 1.25}': {
        "airport_fee": 1.25
    },
    '{"airport_fee": "free", "Airport_fee": 1.25}': {},
    '{"extra": 1, "extra": 1, "tip_amount": 1e1}': {"extra": 1.0, "tip_amount": 10.0},
    '{"fare_amount": "9,5", "extra": "NaN", "mta_tax": true, "tip_amount": [1], "total_amount": "9.5"}': {
        "total_amount": 9.5
    },
    '{"fare_amount": "NaN", "passenger_count": 1e40, "extra": 2}': {"extra": 2.0},
    '{"trace": {"fare_amount": 5}, "note": "}] \\"é🚕", "taxi_type": "blue"}': {},
    '{"LPEP_pickup_datetime": "2023-03-12 02:30:00", "tpep_dropoff_datetime": "2023-02-30 10:00:00"}': {
        "pickup_datetime": at("2023-03-12 02:30")
    },
    '{"pickup_datetime": "2023-04-01T10:00:00", "dropoff_datetime": "2023-04-01 24:00:00"}': {},
    '{"\\u0065xtra": 3}': {"extra": 3.0},
}


def records(spark, payloads):
    return create_df(
        spark,
        RECORDS_SCHEMA,
        [(n, FIRST_LOAD_TIME, "yellow", payload) for n, payload in enumerate(payloads)],
    )


def collect_parse_results(spark, payloads):
    rows = sorted(parse_records(records(spark, payloads)).collect())
    non_null_fields = [
        {
            field.name: row[field.name]
            for field in PARSED_FIELDS
            if row[field.name] is not None
        }
        for row in rows
    ]
    return {
        payload: (row.status, columns)
        for payload, row, columns in zip(payloads, rows, non_null_fields)
    }


def test_payload_is_malformed_unless_single_json_object(spark):
    assert collect_parse_results(spark, MALFORMED) == dict.fromkeys(
        MALFORMED, ("malformed", {})
    )


def test_invalid_value_does_not_affect_other_columns(spark):
    assert collect_parse_results(spark, list(PARSED)) == {
        payload: ("loaded", columns) for payload, columns in PARSED.items()
    }


def test_malformed_records_are_quarantined_with_payload(spark, warehouse):
    ingest_records(warehouse, records(spark, ["{}", "{cut"]))
    assert [
        tuple(row) for row in warehouse.table(MALFORMED_RECORDS).read().collect()
    ] == [(1, FIRST_LOAD_TIME, "yellow", "{cut")]
