"""Independent DuckDB SQL implementations of the checks and audits, used as expected results in tests."""

from tripmill.plans.sql import (
    DECLARED_COLUMNS,
    TRIP_KEY,
    MEASURES,
    PICKUP_MONTH,
    PUBLISHED_MONTHS,
    RAW_AND_CORRECTIONS,
    STAGED,
    VALUE_COLUMNS,
    dedup_rank,
    loaded,
    nan_to_null,
    repeats,
    report,
    keys_match,
    staged,
    valid,
    verdicts,
    violations,
)

JANUARY = ("2023-01-01", "2023-02-01")
VARIANT = f"row({', '.join(VALUE_COLUMNS)})"
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "airport_fee",
)


def _to_cents_sql(name: str) -> str:
    return f"CASE WHEN isfinite({name}) AND abs({name}) <= 1e9 THEN round({name} * 100)::BIGINT END"


def _file_columns_sql(taxi_type: str, month: int) -> str:
    name = f"{taxi_type}_tripdata_2023_{month:02d}"
    return f"""
        SELECT '{name}' AS file_name, '{taxi_type}' AS taxi_type, column_name, column_type,
            (SELECT count(*) FROM {name}) AS row_count, filled
        FROM (DESCRIBE {name}) JOIN (
            UNPIVOT (SELECT count(nullif(ltrim(COLUMNS(*)::VARCHAR, '-'), 'nan')) FROM {name})
            ON COLUMNS(*) INTO NAME column_name VALUE filled) USING (column_name)"""


CHECK_UNIQUE_KEYS = verdicts(
    repeats(
        "ingestion.trips",
        f"(SELECT {nan_to_null(MEASURES)} FROM raw_trips)",
        "trip_key",
        TRIP_KEY,
    ),
    repeats(
        "trip_corrections",
        f"(SELECT {nan_to_null(MEASURES)} FROM trip_corrections)",
        "trip_key",
        TRIP_KEY,
    ),
    repeats("staging.trips", "trips", "trip_key", TRIP_KEY),
    repeats(
        "reports.trips_report",
        "days",
        "report_key",
        "pickup_date, taxi_type, payment_type_name",
    ),
    repeats(
        "taxi_zones",
        "(FROM taxi_zones WHERE zone_name NOT NULL)",
        "zone_name",
        "zone_name",
    ),
)

CHECK_POSITIVE_VALUES = verdicts(
    *violations(
        "staging.trips",
        "trips",
        "positive",
        "<= 0",
        ("passenger_count", "trip_distance"),
    ),
    *violations(
        "staging.trips", "trips", "positive", "<= 0", ("fare_amount", "total_amount")
    ),
    *violations(
        "reports.trips_report",
        "days",
        "positive",
        "<= 0",
        ("trip_count", "total_passengers"),
    ),
)

CHECK_ACCEPTED_VALUES = verdicts(
    *violations(
        "ingestion.trips",
        "raw_trips",
        "accepted_values",
        "NOT IN ('yellow', 'green')",
        ["taxi_type"],
    ),
    *violations(
        "ingestion.trips",
        "raw_trips",
        "accepted_values",
        "NOT IN ('Y', 'N')",
        ["store_and_fwd_flag"],
    ),
    *violations(
        "ingestion.trips",
        "raw_trips",
        "accepted_values",
        "NOT BETWEEN 1 AND 6",
        ["passenger_count"],
    ),
    *violations(
        "ingestion.trips",
        "raw_trips",
        "accepted_values",
        "NOT IN (1, 2)",
        ["trip_type"],
    ),
)

CHECK_CUSTOM_INVARIANTS = f"""
    SELECT *, if(check_name = 'two_taxi_types', 2, 0)::BIGINT AS expected, observed = expected AS passed
    FROM (UNPIVOT (
        SELECT count(*) FILTER (dropoff_datetime < pickup_datetime) AS dropoff_not_before_pickup,
            count(*) FILTER (dropoff_datetime > pickup_datetime + INTERVAL 24 HOUR) AS at_most_one_day,
            count(*) FILTER (total_amount < fare_amount) AS total_covers_fare,
            0::BIGINT AS report_covers_staging, count(DISTINCT taxi_type) AS two_taxi_types
        FROM {STAGED}) ON COLUMNS(*) INTO NAME check_name VALUE observed)"""

RECONCILE_LAYERS = f"""
    WITH layers AS (
        SELECT 'raw' AS layer, pickup_datetime, NULL AS total_amount FROM raw_trips
        UNION ALL SELECT 'valid', pickup_datetime, NULL FROM {valid()}
        UNION ALL SELECT 'staged', pickup_datetime, total_amount FROM {STAGED})
    SELECT {PICKUP_MONTH} AS pickup_month, count(*) FILTER (layer = 'raw') AS raw_rows,
        raw_rows - count(*) FILTER (layer = 'valid') AS rejected_rows,
        count(*) FILTER (layer = 'valid') - count(*) FILTER (layer = 'staged') AS duplicate_rows,
        count(*) FILTER (layer = 'staged') AS staged_rows, staged_rows AS report_trips,
        sum(total_amount) AS staged_amount, staged_amount AS report_amount
    FROM layers GROUP BY 1"""

PROFILE_RAW_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT taxi_type, extracted_at, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count({name}) - count(finite) AS not_finite_count,
        count(*) FILTER (finite < 0) AS negative_count, count(*) FILTER (finite = 0) AS zero_count,
        count(DISTINCT finite) AS distinct_count, min(finite) AS min_value, max(finite) AS max_value,
        avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value
    FROM (SELECT *, if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS finite FROM raw_trips) GROUP BY ALL"""
    for name in ("passenger_count", *MEASURES, "airport_fee")
)

SCHEMA_DRIFT_REPORT = f"""
    WITH present AS (
        SELECT file_name, taxi_type, row_count, filled,
            CASE column_name WHEN 'vendorid' THEN 'vendor_id' WHEN 'ratecodeid' THEN 'rate_code_id'
                WHEN 'pulocationid' THEN 'pickup_location_id' WHEN 'dolocationid' THEN 'dropoff_location_id'
                ELSE regexp_replace(column_name, '^[tl]pep_', '') END AS column_name,
            CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS source_type
        FROM ({" UNION ALL ".join(_file_columns_sql(taxi_type, month) for taxi_type, months in PUBLISHED_MONTHS.items() for month in months)})),
    files AS (
        SELECT *, lag(file_name) OVER (PARTITION BY taxi_type ORDER BY file_name) AS predecessor
        FROM (SELECT DISTINCT file_name, taxi_type, row_count FROM present)),
    listed AS (
        SELECT DISTINCT files.*, column_name
        FROM files JOIN present ON present.file_name IN (files.file_name, predecessor))
    SELECT listed.file_name, listed.column_name, now.source_type,
        CASE WHEN predecessor IS NULL THEN 'first' WHEN old.source_type IS NULL THEN 'added'
            WHEN now.source_type IS NULL THEN 'dropped' WHEN old.source_type = now.source_type THEN 'same'
            ELSE 'retyped' END AS drift,
        listed.row_count, listed.row_count - coalesce(now.filled, 0) AS missing_count
    FROM listed
    LEFT JOIN present now ON now.file_name = listed.file_name AND now.column_name = listed.column_name
    LEFT JOIN present old ON old.file_name = predecessor AND old.column_name = listed.column_name"""

UNMATCHED_LOOKUP_CODES = f"WITH trips AS {STAGED} " + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS code, count(*) AS trip_count, min(pickup_datetime) AS first_pickup,
        max(pickup_datetime) AS last_pickup, sum(total_amount) AS total_amount
    FROM trips ANTI JOIN {lookup_table} ON {column} = {lookup_key} GROUP BY ALL"""
    for column, lookup_table, lookup_key in (
        ("payment_type", "payment_lookup", "payment_type_id"),
        ("pickup_location_id", "taxi_zones", "location_id"),
        ("dropoff_location_id", "taxi_zones", "location_id"),
    )
)

TOTAL_AMOUNT_MISMATCHES = f"""
    SELECT vendor_id, taxi_type, extracted_at, count(*) AS checked_rows, count(*) FILTER (gap > 0) AS over_rows,
        count(*) FILTER (gap < 0) AS under_rows, sum(gap)::BIGINT AS net_gap_cents, max(abs(gap)) AS max_gap_cents
    FROM (
        SELECT *, {_to_cents_sql("total_amount")} - {" - ".join(f"coalesce({_to_cents_sql(name)}, 0)" for name in CHARGES)} AS gap
        FROM raw_trips)
    WHERE gap NOT NULL GROUP BY ALL"""

FARE_DISTRIBUTION_DRIFT = f"""
    WITH trips AS (
        SELECT taxi_type, {PICKUP_MONTH} AS pickup_month, least(floor(fare_amount / 5), 20) AS bucket FROM {STAGED}),
    shares AS (
        SELECT taxi_type, pickup_month, range AS n, count(*) AS trip_count,
            (count(*) FILTER (bucket = range) + 1) / (count(*) + 21) AS share
        FROM trips, range(21) GROUP BY ALL)
    SELECT now.taxi_type, now.pickup_month, now.trip_count,
        sum((now.share - old.share) * ln(now.share / old.share)) AS stability_index
    FROM shares now LEFT JOIN shares old
        ON old.taxi_type = now.taxi_type AND old.n = now.n AND old.pickup_month = now.pickup_month - INTERVAL 1 MONTH
    GROUP BY ALL"""

GAPLESS_DAYS = f"""(
    WITH trips AS (SELECT taxi_type, pickup_datetime::DATE AS pickup_date, total_amount FROM {STAGED}),
    calendar AS (
        SELECT taxi_type,
            unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS pickup_date
        FROM trips GROUP BY taxi_type)
    SELECT taxi_type, pickup_date, count(trips.taxi_type) AS trip_count, coalesce(sum(total_amount), 0) AS revenue
    FROM calendar LEFT JOIN trips USING (taxi_type, pickup_date) GROUP BY ALL)"""

DAILY_VOLUME_ANOMALIES = f"""
    WITH days AS {GAPLESS_DAYS}, compared AS (
        SELECT now.taxi_type, now.pickup_date, now.trip_count, median(old.trip_count) AS baseline
        FROM days now JOIN days old
            ON old.taxi_type = now.taxi_type AND now.pickup_date - old.pickup_date IN (7, 14, 21, 28)
        GROUP BY ALL HAVING count(*) = 4)
    SELECT *, CASE WHEN trip_count = 0 THEN 'missing' WHEN trip_count < baseline / 2 THEN 'low'
        WHEN trip_count > baseline * 1.5 THEN 'high' END AS finding
    FROM compared WHERE baseline > 0 AND finding NOT NULL"""

DUPLICATE_KEY_CONFLICTS = f"""
    SELECT {TRIP_KEY}, count(*) AS copies, count(DISTINCT {VARIANT}) AS variants,
        count(DISTINCT row(taxi_type, extracted_at)) AS loads,
        concat_ws(',', {", ".join(f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in VALUE_COLUMNS)})
            AS differing_columns,
        count(DISTINCT {VARIANT}) FILTER (extracted_at = latest) > 1 AS tied
    FROM (SELECT *, max(extracted_at) OVER (PARTITION BY {TRIP_KEY}) AS latest FROM {valid()})
    GROUP BY {TRIP_KEY} HAVING variants > 1"""

REPUBLISHED_MONTH_DIFF = f"""
    FROM (
        SELECT {", ".join(f"coalesce(old.{name}, new.{name}) AS {name}" for name in TRIP_KEY.split(", "))},
            CASE WHEN old.row_number IS NULL THEN 'added' WHEN new.row_number IS NULL THEN 'withdrawn'
                ELSE 'changed' END AS change_kind,
            CASE WHEN change_kind = 'changed' THEN concat_ws(',',
                {", ".join(f"if(old.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)" for name in VALUE_COLUMNS)})
                END AS changed_columns,
            old.total_amount AS old_total_amount, new.total_amount AS new_total_amount
        FROM {staged(window=JANUARY)} old FULL JOIN {staged(loaded([1]), JANUARY)} new ON {keys_match("old", "new")})
    WHERE changed_columns IS DISTINCT FROM ''"""

TRIP_VERSION_HISTORY = f"""
    WITH loads AS (FROM {valid(RAW_AND_CORRECTIONS)} QUALIFY {dedup_rank(f"{TRIP_KEY}, extracted_at")} = 1),
    versions AS (
        FROM loads WINDOW w AS (PARTITION BY {TRIP_KEY} ORDER BY extracted_at)
        QUALIFY {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in VALUE_COLUMNS)})
    SELECT {DECLARED_COLUMNS.removesuffix(", extracted_at")}, row_number() OVER w AS version_number,
        extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to
    FROM versions WINDOW w AS (PARTITION BY {TRIP_KEY} ORDER BY extracted_at)"""

REPORT_RESTATEMENT = f"""
    SELECT pickup_date, taxi_type, payment_type_name,
        CASE WHEN old.trip_count IS NULL THEN 'appeared' WHEN new.trip_count IS NULL THEN 'vanished'
            WHEN old.trip_count <> new.trip_count
                OR (old.total_amount <> new.total_amount AND abs(old.total_amount - new.total_amount) > 0.005)
                OR (old.total_amount IS NULL) <> (new.total_amount IS NULL) THEN 'restated' END AS change_kind,
        coalesce(old.trip_count, 0) AS old_trip_count, coalesce(new.trip_count, 0) AS new_trip_count,
        old.total_amount AS old_total_amount, new.total_amount AS new_total_amount
    FROM {report(staged(f"(FROM {RAW_AND_CORRECTIONS} WHERE extracted_at < '2023-01-01')"))} old
    FULL JOIN {report(staged(RAW_AND_CORRECTIONS))} new USING (pickup_date, taxi_type, payment_type_name)
    WHERE change_kind NOT NULL"""

LATE_ROWS_BY_LOAD = f"""
    WITH dated AS (SELECT taxi_type, extracted_at, {PICKUP_MONTH} AS month FROM raw_trips),
    loads AS (
        SELECT taxi_type, extracted_at, first(month ORDER BY n DESC, month) FILTER (month NOT NULL) AS load_month
        FROM (SELECT *, count(*) AS n FROM dated GROUP BY ALL) GROUP BY ALL)
    SELECT taxi_type, extracted_at, load_month, count(*) FILTER (late = 0) AS in_month_rows,
        count(*) FILTER (late = 1) AS late_1_rows, count(*) FILTER (late IN (2, 3)) AS late_2_3_rows,
        count(*) FILTER (late > 3) AS older_rows, count(*) FILTER (late < 0) AS ahead_rows,
        count(*) FILTER (month IS NULL) AS undated_rows
    FROM (SELECT *, date_diff('month', month, load_month) AS late FROM dated NATURAL JOIN loads) GROUP BY ALL"""

PUBLISHED_MONTH_VALUES = ", ".join(
    f"('{taxi_type}', DATE '2023-{month:02d}-01')"
    for taxi_type in PUBLISHED_MONTHS
    for month in PUBLISHED_MONTHS[taxi_type]
)

LOAD_COVERAGE = f"""
    WITH offered(taxi_type, file_month) AS (VALUES {PUBLISHED_MONTH_VALUES}),
    loaded AS (
        SELECT taxi_type, load_month AS file_month, count(*) AS times, max(extracted_at) AS last_loaded_at
        FROM ({LATE_ROWS_BY_LOAD}) WHERE load_month NOT NULL GROUP BY ALL),
    months AS (
        SELECT taxi_type, unnest(generate_series(min(file_month), max(file_month), INTERVAL 1 MONTH))::DATE file_month
        FROM (FROM offered UNION ALL BY NAME FROM loaded) GROUP BY taxi_type)
    SELECT taxi_type, file_month, CASE WHEN times > 0 THEN 'loaded' WHEN listed THEN 'waiting' ELSE 'gap' END AS status,
        coalesce(times, 0) AS loads, last_loaded_at, listed NOT NULL AS on_offer
    FROM months NATURAL LEFT JOIN loaded NATURAL LEFT JOIN (SELECT *, true AS listed FROM offered)"""

MONTH_COMPLETENESS = f"""
    WITH trips AS (
        SELECT {PICKUP_MONTH} AS pickup_month, min(extracted_at)::DATE AS load_date FROM {valid()} GROUP BY {TRIP_KEY})
    SELECT DISTINCT pickup_month, load_date, count(*) OVER (PARTITION BY pickup_month, load_date) AS new_trips,
        load_date - last_day(pickup_month) AS days_after_month,
        count(*) OVER (PARTITION BY pickup_month ORDER BY load_date) AS known_trips,
        cume_dist() OVER (PARTITION BY pickup_month ORDER BY load_date) AS known_share
    FROM trips"""

AUDIT_STAGED_DAYS = f"""
    WITH kept AS (SELECT *, pickup_datetime::DATE AS day FROM {STAGED}),
    rebuilt AS (SELECT *, pickup_datetime::DATE AS day FROM {staged(RAW_AND_CORRECTIONS)})
    SELECT day, CASE WHEN had IS NULL THEN 'missing' WHEN due IS NULL THEN 'surplus' ELSE 'different' END AS finding,
        coalesce(had, 0) AS stored_rows, coalesce(due, 0) AS expected_rows
    FROM (SELECT DISTINCT day FROM ((FROM kept EXCEPT FROM rebuilt) UNION ALL (FROM rebuilt EXCEPT FROM kept)))
        NATURAL LEFT JOIN (SELECT day, count(*) AS had FROM kept GROUP BY day)
        NATURAL LEFT JOIN (SELECT day, count(*) AS due FROM rebuilt GROUP BY day)"""
