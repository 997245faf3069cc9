"""Batch equivalents of the streaming jobs in DuckDB SQL, used to compute expected results in tests."""

from tripmill.plans.sql import (
    TRIP_KEY,
    RAW_AND_CORRECTIONS,
    RECORD_DOCUMENTS,
    REPORT,
    cleaned,
    keys_match,
    staged,
    valid,
)

ZONED_TRIPS = (
    f"(SELECT DISTINCT {TRIP_KEY} FROM {valid()} WHERE pickup_location_id NOT NULL)"
)

STREAM_STAGE_TRIPS = f"FROM {staged(RAW_AND_CORRECTIONS)}"

STREAM_DAILY_REPORT = f"FROM {REPORT}"

STREAM_RECORD_INTAKE = f"""
    SELECT date_trunc('hour', received_at) AS received_hour, taxi_type, count(*) AS received_count,
        count(*) FILTER (document IS NULL) AS malformed_count, count(document) FILTER (sending > 1) AS resent_count,
        count(document) FILTER (sending = 1) AS accepted_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY taxi_type, payload ORDER BY received_at, record_id) AS sending
        FROM {RECORD_DOCUMENTS})
    GROUP BY ALL"""

STREAM_LOAD_CHECKS = " UNION ALL ".join(
    f"""
    SELECT taxi_type, extracted_at, '{column}' AS column_name, '{check}' AS check_name, count(*) AS row_count,
        count(*) FILTER ({column} {failure_condition}) AS observed, observed = 0 AS passed
    FROM raw_trips GROUP BY taxi_type, extracted_at"""
    for column, check, failure_condition in (
        ("pickup_datetime", "not_null", "IS NULL"),
        ("dropoff_datetime", "not_null", "IS NULL"),
        ("fare_amount", "non_negative", "< 0"),
        ("trip_distance", "non_negative", "< 0"),
    )
)

ROUTED_ROWS = """(
    SELECT *, max(pickup_datetime::DATE) OVER earlier_deliveries - pickup_datetime::DATE > 7 AS is_late
    FROM raw_trips WHERE pickup_datetime <= extracted_at
    WINDOW earlier_deliveries AS (
        ORDER BY extracted_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))"""

STREAM_LATE_ROW_ROUTING = f"""
    SELECT pickup_datetime::DATE AS pickup_date, taxi_type, count(*) FILTER (is_late IS NOT TRUE) AS on_time_rows,
        count(*) FILTER (is_late) AS late_rows, min(extracted_at) FILTER (is_late) AS first_late_at
    FROM {ROUTED_ROWS} GROUP BY ALL"""

DRAIN_RERUN_QUEUE = f"""
    WITH queue AS (SELECT * EXCLUDE (is_late) FROM {ROUTED_ROWS} WHERE is_late)
    SELECT pickup_datetime::DATE AS pickup_date, count(queued) AS queued_rows, count(queued) AS queued_at_stop,
        0::BIGINT AS queued_after, count(old) AS trips_before, count(new) AS trips_after,
        sum(total_amount) FILTER (old) AS amount_before, sum(total_amount) FILTER (new) AS amount_after
    FROM (
        SELECT *, true AS queued FROM queue
        UNION ALL BY NAME SELECT *, true AS old FROM {staged("(FROM raw_trips EXCEPT ALL FROM queue)")}
        UNION ALL BY NAME SELECT *, true AS new FROM {staged()})
    GROUP BY ALL HAVING queued_rows > 0"""

STREAM_ZONE_DEMAND = f"""
    SELECT time_bucket(INTERVAL 30 MINUTE, pickup_datetime) - to_minutes(back) AS window_start, pickup_location_id,
        count(*) AS trip_count, sum(fare_amount) AS total_fare_amount
    FROM {ZONED_TRIPS}, (VALUES (0), (30)) offsets(back) GROUP BY ALL"""

STREAM_ZONE_BUSY_SPELLS = f"""
    SELECT pickup_location_id, min(pickup_datetime) AS spell_start, max(pickup_datetime) AS spell_end,
        count(*) AS trip_count, sum(fare_amount) AS total_fare_amount
    FROM (
        SELECT *, count(*) FILTER (gap > 600000000) OVER (PARTITION BY pickup_location_id ORDER BY instant) AS spell
        FROM (
            SELECT *, epoch_us(pickup_datetime) AS instant,
                instant - lag(instant) OVER (PARTITION BY pickup_location_id ORDER BY instant) AS gap
            FROM {ZONED_TRIPS}))
    GROUP BY pickup_location_id, spell HAVING trip_count > 1"""

STREAM_REFUND_MATCHES = f"""
    SELECT {", ".join(f"charge.{name}" for name in TRIP_KEY.split(", "))}, min(charge.extracted_at) AS charged_at,
        min(refund.extracted_at) AS refunded_at
    FROM {cleaned()} charge JOIN {cleaned()} refund USING (pickup_datetime, dropoff_datetime)
    WHERE {keys_match("charge", "refund", "pickup_location_id, dropoff_location_id")}
        AND charge.fare_amount > 0 AND refund.fare_amount = -charge.fare_amount
        AND refund.extracted_at BETWEEN charge.extracted_at AND charge.extracted_at + INTERVAL 45 DAY
    GROUP BY ALL"""
