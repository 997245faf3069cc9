"""Independent DuckDB SQL reference queries that give the tests the expected output of each warehouse job.

Each query constant is named after a function in `queries`. The helpers build the SQL for the shared layers.
"""

from collections.abc import Sequence

TRIP_KEY = "pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount"
VALUE_COLUMNS = (
    "vendor_id",
    "passenger_count",
    "trip_distance",
    "payment_type",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "taxi_type",
)
MEASURES = (
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)
DECLARED_COLUMNS = """vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, pickup_location_id,
    dropoff_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount,
    taxi_type, extracted_at"""
PICKUP_MONTH = "date_trunc('month', pickup_datetime)::DATE"
HISTORY_WINDOW = ("2019-01-01", "2025-11-30")
PUBLISHED_MONTHS = {"yellow": (1, 2, 3), "green": (1, 3)}
RAW_AND_CORRECTIONS = "(FROM raw_trips UNION ALL BY NAME FROM trip_corrections)"

WindowBounds = tuple[str, str]


def in_window(window: WindowBounds, column: str = "pickup_datetime") -> str:
    """Return a predicate testing whether `column` is in the half-open interval `window`."""
    return (
        f"({column} >= TIMESTAMP '{window[0]}' AND {column} < TIMESTAMP '{window[1]}')"
    )


def keys_match(left: str, right: str, key: str = TRIP_KEY) -> str:
    """Return a null-safe join condition on the `key` columns."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in key.split(", ")
    )


def nan_to_null(columns: Sequence[str]) -> str:
    """Return a select list of all columns, replacing NaN with null in `columns`."""
    return (
        "* REPLACE ("
        + ", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns)
        + ")"
    )


def cleaned(source: str = "raw_trips") -> str:
    """Return a subquery selecting the declared columns, with NaN measures replaced by null."""
    return f"(SELECT {nan_to_null(MEASURES)} FROM (SELECT {DECLARED_COLUMNS} FROM {source}))"


def valid(
    source: str = "raw_trips", window: WindowBounds = HISTORY_WINDOW, fare: str = ">= 0"
) -> str:
    """Return a subquery selecting the rows that pass staging validation."""
    return f"(FROM {cleaned(source)} WHERE {in_window(window)} AND dropoff_datetime NOT NULL AND fare_amount {fare})"


def dedup_rank(partition_by: str = TRIP_KEY) -> str:
    """Return a window expression that ranks a trip's duplicates, latest load first."""
    tiebreakers = ", ".join(f"{name} NULLS LAST" for name in VALUE_COLUMNS)
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY extracted_at DESC, {tiebreakers})"


def staged(
    source: str = "raw_trips",
    window: WindowBounds = HISTORY_WINDOW,
    lookup: str = "payment_lookup",
    fare: str = ">= 0",
) -> str:
    """Return a subquery for the staged trips: validated, deduplicated and enriched with payment type names."""
    payment_name_expr = f"coalesce((SELECT payment_type_name FROM {lookup} WHERE payment_type_id = payment_type), 'unknown')"
    columns = DECLARED_COLUMNS.replace(
        "payment_type,", f"payment_type, {payment_name_expr} AS payment_type_name,"
    )
    columns = columns.replace("extracted_at", "1::BIGINT AS row_number")
    return f"(SELECT {columns} FROM (FROM {valid(source, window, fare)} QUALIFY {dedup_rank()} = 1))"


def report(trips: str) -> str:
    """Return a subquery that aggregates staged `trips` into the daily report."""
    return f"""(
        SELECT pickup_datetime::DATE AS pickup_date, taxi_type, payment_type_name, count(*) AS trip_count,
            sum(passenger_count)::BIGINT AS total_passengers, sum(trip_distance) AS total_distance,
            sum(fare_amount) AS total_fare_amount, sum(tip_amount) AS total_tip_amount,
            sum(total_amount) AS total_amount, avg(trip_distance) AS avg_trip_distance,
            avg(fare_amount) AS avg_fare_amount
        FROM {trips} GROUP BY ALL)"""


def restaged(
    window: WindowBounds,
    source: str,
    initial_source: str = "raw_trips",
    lookup: str = "payment_lookup",
) -> str:
    """Return a subquery for the trips staged from `initial_source`, with `window` restaged from `source`."""
    return f"(FROM {staged(initial_source)} WHERE NOT {in_window(window)} UNION ALL FROM {staged(source, window, lookup)})"


def loaded(
    months: Sequence[int],
    taxi_types: Sequence[str] = ("yellow", "green"),
    run_time: str = "2023-05-01",
) -> str:
    """Return a subquery for the raw rows ingested from the files for the given months of 2023."""
    requested_files = [
        (taxi_type, month) for month in months for taxi_type in taxi_types
    ]
    file_queries = [
        f"""SELECT * RENAME ({prefix}_pickup_datetime AS pickup_datetime,
                {prefix}_dropoff_datetime AS dropoff_datetime, vendorid AS vendor_id, ratecodeid AS rate_code_id,
                pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id),
            '{taxi_type}' AS taxi_type, TIMESTAMP '{run_time}' + to_microseconds({position}) AS extracted_at
        FROM {taxi_type}_tripdata_2023_{month:02d}"""
        for position, (taxi_type, month) in enumerate(requested_files)
        for prefix in ["tpep" if taxi_type == "yellow" else "lpep"]
        if month in PUBLISHED_MONTHS[taxi_type]
    ]
    optional_columns_query = (
        "SELECT NULL::DOUBLE AS trip_type, NULL::DOUBLE AS congestion_fee WHERE false"
    )
    integer_columns = ("passenger_count", "rate_code_id", "trip_type")
    return f"""(
        SELECT {nan_to_null((*MEASURES, "airport_fee", "congestion_fee"))} FROM (
            SELECT {DECLARED_COLUMNS}, rate_code_id, store_and_fwd_flag, airport_fee, trip_type, congestion_fee FROM (
                SELECT * REPLACE ({", ".join(f"try_cast(trunc({name}) AS BIGINT) AS {name}" for name in integer_columns)})
                FROM ({" UNION ALL BY NAME ".join([*file_queries, optional_columns_query])}))))"""


def violations(
    table: str,
    source: str,
    check_name: str,
    failure_condition: str,
    columns: Sequence[str],
) -> list[str]:
    """Return one query per column, counting the rows where that column meets `failure_condition`."""
    return [
        f"SELECT '{table}', '{name}', '{check_name}', count(*) FILTER ({name} {failure_condition}) FROM {source}"
        for name in columns
    ]


def repeats(table: str, source: str, label: str, key: str) -> str:
    """Return a query counting the `key` values that have duplicates."""
    return f"""SELECT '{table}', '{label}', 'unique', count(*)
        FROM (SELECT 1 FROM {source} GROUP BY {key} HAVING count(*) > 1)"""


def verdicts(*count_queries: str) -> str:
    """Combine violation count queries into check results. The queries may reference the `trips` and `days` CTEs."""
    return f"""
        WITH trips AS {staged()}, days AS {report("trips")}
        SELECT *, 0::BIGINT AS expected, observed = 0 AS passed
        FROM ({" UNION ALL ".join(count_queries)}) results(table_name, column_name, check_name, observed)"""


STAGED = staged()
REPORT = report(STAGED)
STAGED_CORRECTIONS = staged("trip_corrections")
MERGED = f"""(
    FROM {STAGED} old ANTI JOIN {STAGED_CORRECTIONS} batch ON {keys_match("old", "batch")}
    UNION ALL FROM {STAGED_CORRECTIONS})"""
EDITED_LOOKUP = """(
    FROM (FROM payment_lookup UNION ALL BY NAME FROM payment_lookup_edits)
    WHERE payment_type_id NOT NULL AND payment_type_name NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payment_type_id ORDER BY edited_at DESC NULLS LAST, payment_type_name DESC) = 1)"""
REPORT_MEASURES = (
    "trip_count",
    "total_passengers",
    "total_distance",
    "avg_trip_distance",
    "avg_fare_amount",
)


def _union_raw_with_files(files_query: str) -> str:
    return f"(FROM raw_trips UNION ALL BY NAME FROM {files_query})"


def _after_monthly_run(month: int) -> str:
    def build_raw_query(last_month: int) -> str:
        run_queries = [
            f"FROM {loaded((n, n + 1), run_time=f'2023-05-0{n}')}"
            for n in range(1, last_month + 1)
        ]
        return f"({' UNION ALL '.join(run_queries)})"

    staged_queries = [
        f"FROM {staged(build_raw_query(n), (f'2023-0{n}-01', f'2023-0{n + 1}-01'))}"
        for n in range(1, month + 1)
    ]
    file_count = sum(
        n in published
        for published in PUBLISHED_MONTHS.values()
        for n in (month, month + 1)
    )
    return f"""
        SELECT DATE '2023-0{month}-01' AS window_start, {file_count}::BIGINT AS files_loaded,
            {4 - file_count}::BIGINT AS files_skipped,
            (SELECT count(*) FROM {loaded((month, month + 1))}) AS rows_appended,
            (SELECT count(*) FROM {build_raw_query(month)}) AS raw_rows,
            coalesce(sum(trip_count), 0)::BIGINT AS staged_rows, count(*) AS report_rows,
            sum(total_amount) AS total_amount
        FROM {report(f"({' UNION ALL '.join(staged_queries)})")}"""


def _json_field(*aliases: str) -> str:
    return "coalesce(" + ", ".join(f"document ->> '{alias}'" for alias in aliases) + ")"


def _json_double(*aliases: str) -> str:
    return f"nullif(try_cast({_json_field(*aliases)} AS DOUBLE), 'NaN'::DOUBLE)"


def _json_bigint(*aliases: str) -> str:
    return f"try_cast(trunc({_json_double(*aliases)}) AS BIGINT)"


def _json_timestamp(name: str) -> str:
    return f"try_strptime({_json_field(f'tpep_{name}', f'lpep_{name}')}, '%Y-%m-%d %H:%M:%S') AS {name}"


RECORD_DOCUMENTS = """(
    SELECT *, CASE WHEN json_valid(payload) AND starts_with(ltrim(payload), '{') THEN payload END AS document
    FROM trip_records)"""

INGEST_MONTHLY_TRIPS = f"FROM {loaded((1, 2, 3))}"

LOAD_TRIP_RECORDS = f"""
    SELECT record_id, if(document IS NULL, 'malformed', 'loaded') AS status,
        {_json_bigint("vendorid", "VendorID")} AS vendor_id, {_json_timestamp("pickup_datetime")}, {_json_timestamp("dropoff_datetime")},
        {_json_bigint("passenger_count")} AS passenger_count, {_json_double("trip_distance")} AS trip_distance,
        {_json_bigint("pulocationid", "PULocationID")} AS pickup_location_id,
        {_json_bigint("dolocationid", "DOLocationID")} AS dropoff_location_id, {_json_bigint("payment_type")} AS payment_type,
        {", ".join(f"{_json_double(name)} AS {name}" for name in MEASURES[1:])},
        taxi_type, received_at AS extracted_at, {_json_double("airport_fee", "Airport_fee")} AS airport_fee
    FROM {RECORD_DOCUMENTS}"""

STAGE_TRIPS = f"FROM {STAGED}"

DAILY_TRIPS_REPORT = f"FROM {REPORT}"

RUN_INCREMENTAL_WINDOW = "FROM " + report(
    restaged(("2023-01-01", "2023-02-01"), _union_raw_with_files(loaded((1, 2))))
)

RUN_FULL_REFRESH = "FROM " + report(staged(loaded((1, 2, 3))))

RUN_SINGLE_TAXI_TYPE = "FROM " + restaged(
    ("2023-01-01", "2023-01-31"), _union_raw_with_files(loaded([1], ["yellow"]))
)

RUN_DOWNSTREAM_FROM_STAGING = "FROM " + report(
    restaged(
        ("2022-10-01", "2022-11-01"),
        "raw_trips",
        "(FROM raw_trips WHERE extracted_at < '2023-01-01')",
    )
)

RUN_DOWNSTREAM_FROM_LOOKUP = "FROM " + report(
    restaged(("2022-12-01", "2023-02-01"), "raw_trips", lookup=EDITED_LOOKUP)
)

RUN_MONTHLY_SCHEDULE = " UNION ALL ".join(map(_after_monthly_run, (1, 2, 3)))

RESTART_INTERRUPTED_RUN = "FROM " + restaged(
    ("2023-01-15", "2023-04-01"), _union_raw_with_files(loaded((1, 2, 3)))
)

RUN_DECLARED_CHECKS = verdicts(
    *violations(
        "ingestion.payment_lookup",
        "payment_lookup",
        "not_null",
        "IS NULL",
        ("payment_type_id", "payment_type_name"),
    ),
    repeats(
        "ingestion.payment_lookup",
        "payment_lookup",
        "payment_type_id",
        "payment_type_id",
    ),
    *violations(
        "staging.trips",
        "trips",
        "not_null",
        "IS NULL",
        ("pickup_datetime", "dropoff_datetime", "taxi_type"),
    ),
    *violations(
        "staging.trips",
        "trips",
        "non_negative",
        "< 0",
        ("fare_amount", "trip_distance"),
    ),
    *violations("staging.trips", "trips", "no_duplicates", "<> 1", ["row_number"]),
    *violations(
        "reports.trips_report",
        "days",
        "not_null",
        "IS NULL",
        ("pickup_date", "taxi_type", "payment_type_name"),
    ),
    *violations("reports.trips_report", "days", "non_negative", "< 0", REPORT_MEASURES),
)

# The distance check is the only staging check that can fail. Once it fails, it fails in every later month.
RUN_WITH_BLOCKING_CHECKS = f"""
    WITH trips AS {staged(window=("2022-08-01", "2023-02-01"))}, days AS {report("trips")},
    months AS (
        SELECT range::DATE AS window_start, range + INTERVAL 1 MONTH AS window_end
        FROM range(TIMESTAMP '2022-08-01', TIMESTAMP '2023-02-01', INTERVAL 1 MONTH)),
    staging AS (
        SELECT window_start, window_end, count(pickup_datetime) AS table_rows,
            [count(*) FILTER (trip_distance < 0)] AS found
        FROM months LEFT JOIN trips ON pickup_datetime < window_end GROUP BY ALL),
    gates AS (
        SELECT window_start, found[1] = 0 AS is_open,
            max(window_end) FILTER (found[1] = 0) OVER (ORDER BY window_start) AS reported_until
        FROM staging),
    outcomes AS (
        SELECT window_start, 'staging.trips' AS table_name, found, table_rows FROM staging
        UNION ALL
        SELECT window_start, 'reports.trips_report',
            if(is_open, [{", ".join(f"count(*) FILTER ({name} < 0)" for name in REPORT_MEASURES)}], NULL),
            count(pickup_date)
        FROM gates LEFT JOIN days ON pickup_date < reported_until GROUP BY window_start, is_open)
    SELECT window_start, table_name,
        CASE WHEN found IS NULL THEN 'skipped' WHEN list_sum(found) > 0 THEN 'failed' ELSE 'passed' END AS status,
        len([n FOR n IN found IF n > 0]) AS failed_checks, list_sum(found)::BIGINT AS violations, table_rows
    FROM outcomes"""

ADHOC_WINDOW_QUERY = f"""
    SELECT taxi_type, payment_type_name, hour(pickup_datetime) AS pickup_hour, count(*) AS trip_count,
        sum(total_amount) AS total_amount, avg(tip_amount) AS avg_tip_amount
    FROM {staged(window=("2022-10-01 06:00:00", "2023-01-15 18:00:00"))}
    WHERE taxi_type IN ('yellow', 'green', 'o''range') GROUP BY ALL"""

TABLE_ROW_COUNTS = f"""
    SELECT 'ingestion.trips' AS table_name, count(*) AS row_count FROM raw_trips
    UNION ALL SELECT 'ingestion.payment_lookup', count(*) FROM payment_lookup
    UNION ALL SELECT 'staging.trips', count(*) FROM {STAGED}
    UNION ALL SELECT 'reports.trips_report', count(*) FROM {REPORT}"""

APPEND_WITH_NEW_COLUMNS = f"""
    SELECT taxi_type, extracted_at, count(*) AS row_count, count(rate_code_id) AS with_rate_code,
        count(*) FILTER (NOT isnan(airport_fee)) AS with_airport_fee, count(trip_type) AS with_trip_type,
        count(congestion_fee) AS with_congestion_fee, sum(congestion_fee) AS congestion_total
    FROM (FROM {_union_raw_with_files(loaded([3]))}
        UNION ALL BY NAME FROM trip_corrections UNION ALL BY NAME FROM trip_corrections)
    GROUP BY ALL"""

CREATE_REPLACE_TABLE = f"""
    SELECT {PICKUP_MONTH} AS pickup_month, pickup_location_id, count(*) AS trip_count,
        sum(total_amount) AS total_amount
    FROM {STAGED} GROUP BY ALL"""

TRUNCATE_INSERT_RELOAD = f"FROM {staged(loaded((1, 2, 3)))}"

DELETE_INSERT_BY_DATE = f"""
    WITH old AS (SELECT *, pickup_datetime::DATE AS pickup_date FROM {STAGED}),
    batch AS (SELECT *, pickup_datetime::DATE AS pickup_date FROM {STAGED_CORRECTIONS})
    FROM old ANTI JOIN batch USING (pickup_date) UNION ALL FROM batch"""

MERGE_TRIP_CORRECTIONS = f"FROM {MERGED}"

REPLACE_PART_DAY_WINDOW = "FROM " + report(
    restaged(("2022-11-15 10:30:00", "2022-12-02 18:00:00"), RAW_AND_CORRECTIONS)
)

PURGE_TIME_WINDOW = f"""
    SELECT pickup_datetime::DATE AS pickup_date, taxi_type, count(*) AS trip_count,
        min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
    FROM {STAGED} WHERE NOT {in_window(("2022-08-20 12:00:00", "2022-10-01"))} GROUP BY ALL"""

LIVE_REPORT_VIEW = f"SELECT 'before' AS phase, * FROM {REPORT} UNION ALL SELECT 'after', * FROM {report(MERGED)}"

QUARANTINE_REJECTED_TRIPS = f"""
    SELECT *, CASE
        WHEN pickup_datetime IS NULL THEN 'no_pickup'
        WHEN NOT {in_window(HISTORY_WINDOW)} THEN 'outside_window'
        WHEN dropoff_datetime IS NULL THEN 'no_dropoff'
        WHEN fare_amount IS NULL THEN 'no_fare'
        WHEN fare_amount < 0 THEN 'negative_fare' END AS reason
    FROM {cleaned()} WHERE reason NOT NULL
    UNION ALL SELECT *, 'superseded' FROM {valid()} QUALIFY {dedup_rank()} > 1"""

REFRESH_STALE_DAYS = f"""
    WITH stale AS (
        SELECT pickup_datetime::DATE AS pickup_date, count(*) AS new_rows
        FROM {valid(RAW_AND_CORRECTIONS)} WHERE extracted_at > '2023-02-10' GROUP BY ALL),
    old AS (
        SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips, sum(total_amount) AS amount
        FROM {staged(f"(FROM {RAW_AND_CORRECTIONS} WHERE extracted_at <= '2023-02-10')")} GROUP BY ALL),
    new AS (
        SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips, sum(total_amount) AS amount
        FROM {staged(RAW_AND_CORRECTIONS)} GROUP BY ALL)
    SELECT pickup_date, new_rows, coalesce(old.trips, 0) AS trips_before, new.trips AS trips_after,
        old.amount AS amount_before, new.amount AS amount_after
    FROM stale LEFT JOIN old USING (pickup_date) JOIN new USING (pickup_date)"""

LATEST_LOAD = (
    "(extracted_at, taxi_type) = (SELECT max((extracted_at, taxi_type)) FROM raw_trips)"
)

ROLL_BACK_LATEST_LOAD = f"""
    WITH affected AS (
        SELECT pickup_datetime::DATE AS pickup_date, count(*) AS removed_rows
        FROM {valid()} WHERE {LATEST_LOAD} GROUP BY ALL),
    old AS (
        SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips, sum(total_amount) AS amount
        FROM {STAGED} GROUP BY ALL),
    new AS (
        SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips, sum(total_amount) AS amount
        FROM {staged(f"(FROM raw_trips WHERE NOT {LATEST_LOAD})")} GROUP BY ALL)
    SELECT pickup_date, removed_rows, old.trips AS trips_before, coalesce(new.trips, 0) AS trips_after,
        old.amount AS amount_before, new.amount AS amount_after
    FROM affected JOIN old USING (pickup_date) LEFT JOIN new USING (pickup_date)"""

# The distance check is the only declared check that staged trips can fail.
PUBLISH_CHECKED_DAYS = f"""
    SELECT pickup_date, trip_count, (violations > 0)::BIGINT AS failed_checks, violations, violations = 0 AS published
    FROM (
        SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
            count(*) FILTER (trip_distance < 0) AS violations
        FROM {STAGED} GROUP BY ALL)"""

COMPACT_RAW_TABLE = f"""
    SELECT * REPLACE (max(extracted_at) AS extracted_at), min(extracted_at) AS first_extracted_at,
        count(*) AS copies
    FROM (SELECT {nan_to_null((*MEASURES, "airport_fee"))} FROM raw_trips) GROUP BY ALL"""

EXPORT_STAGED_TRIPS = f"""
    SELECT {PICKUP_MONTH} AS pickup_month, taxi_type, payment_type_name, count(*) AS row_count,
        count(*) FILTER (trip_distance IS NULL) AS null_distance_rows, min(pickup_datetime) AS first_pickup,
        max(pickup_datetime) AS last_pickup, sum(total_amount) AS total_amount
    FROM {STAGED} GROUP BY ALL"""


def _zone_revenue(trips: str, window: WindowBounds, taxi_types: str) -> str:
    return f"""(
        SELECT pickup_datetime::DATE AS pickup_date, taxi_type, pickup_location_id, count(*) AS trip_count,
            sum(total_amount) AS total_amount
        FROM {trips} WHERE {in_window(window)} AND taxi_type IN ({taxi_types}) GROUP BY ALL)"""


RUN_USER_SQL_TABLE = f"""
    WITH old AS {_zone_revenue(STAGED, ("2022-08-01", "2022-12-01"), "'yellow', 'green'")},
    new AS {_zone_revenue(MERGED, ("2022-11-01", "2023-02-01"), "'yellow'")}
    FROM old ANTI JOIN new ON {keys_match("old", "new", "pickup_date, taxi_type, pickup_location_id")}
    UNION ALL FROM new"""


def _correction_checks(source: str) -> str:
    table_name = "ingestion.corrections"
    cleaned_source = cleaned(source)
    return verdicts(
        *violations(
            table_name, cleaned_source, "not_null", "IS NULL", ["dropoff_datetime"]
        ),
        *violations(table_name, cleaned_source, "non_negative", "< 0", ["fare_amount"]),
        *violations(table_name, cleaned_source, "positive", "<= 0", ["trip_distance"]),
        *violations(
            table_name,
            cleaned_source,
            "accepted_values",
            "NOT IN ('yellow', 'green')",
            ["taxi_type"],
        ),
        *violations(
            table_name,
            cleaned_source,
            "known_zone",
            "NOT IN (SELECT location_id FROM taxi_zones)",
            ["pickup_location_id"],
        ),
    )


ZONE_CHECKS = verdicts(
    *violations("ingestion.zones", "taxi_zones", "not_null", "IS NULL", ["district"]),
    repeats(
        "ingestion.zones",
        "(FROM taxi_zones WHERE zone_name NOT NULL)",
        "zone_name",
        "zone_name",
    ),
)

RECORD_USER_TABLE_CHECKS = f"""
    SELECT 1::BIGINT AS write_number, * FROM ({ZONE_CHECKS})
    UNION ALL SELECT 2, * FROM ({_correction_checks("(FROM trip_corrections WHERE extracted_at < '2023-03-01')")})
    UNION ALL SELECT 3, * FROM ({_correction_checks("trip_corrections")})"""

# The microseconds of `extracted_at` encode a load's position in the run, from which its file's month is derived.
RETIRE_WITHDRAWN_TRIPS = f"""
    WITH ingested AS {loaded((1, 2, 3))},
    everything AS (FROM {RAW_AND_CORRECTIONS} UNION ALL BY NAME FROM ingested),
    named AS (
        FROM raw_loads SEMI JOIN everything USING (taxi_type, extracted_at)
        UNION SELECT taxi_type, extracted_at, taxi_type || '_tripdata_2023_0' || (microsecond(extracted_at) // 2 + 1)
        FROM ingested),
    outdated AS (
        FROM named old SEMI JOIN named new
        ON old.source_file = new.source_file AND old.extracted_at < new.extracted_at),
    old AS {staged("everything")},
    new AS {staged("(FROM everything ANTI JOIN outdated USING (taxi_type, extracted_at))")}
    SELECT pickup_datetime::DATE AS pickup_date, taxi_type, payment_type_name, count(retired) AS retired_trips,
        count(kept) AS trip_count, sum(total_amount) FILTER (kept) AS total_amount
    FROM (
        FROM old UNION ALL BY NAME SELECT *, true AS kept FROM new
        UNION ALL BY NAME SELECT *, true AS retired FROM old ANTI JOIN new ON {keys_match("old", "new")})
    GROUP BY ALL"""

PROMOTION_WINDOW = ("2022-09-01", "2023-01-31")

PROMOTE_ENVIRONMENT = f"""
    WITH production AS {staged(window=(HISTORY_WINDOW[0], "2023-01-25"))},
    development AS {staged(RAW_AND_CORRECTIONS, ("2022-09-03", HISTORY_WINDOW[1]))},
    days AS (
        SELECT pickup_datetime::DATE AS pickup_date, count(*) FILTER (kind = 'production') AS production_rows,
            count(*) FILTER (kind = 'lost') AS production_only, count(*) FILTER (kind = 'gained') AS development_only,
            count(*) FILTER (kind = 'after') AS staged_rows, sum(total_amount) FILTER (kind = 'after') AS amount
        FROM (
            SELECT *, 'production' AS kind FROM production
            UNION ALL SELECT *, 'lost' FROM (FROM production EXCEPT ALL FROM development)
            UNION ALL SELECT *, 'gained' FROM (FROM development EXCEPT ALL FROM production)
            UNION ALL SELECT *, 'after' FROM production WHERE NOT {in_window(PROMOTION_WINDOW)}
            UNION ALL SELECT *, 'after' FROM development WHERE {in_window(PROMOTION_WINDOW)})
        GROUP BY ALL)
    SELECT pickup_date,
        CASE WHEN NOT {in_window(PROMOTION_WINDOW, "pickup_date")} THEN 'outside'
            WHEN production_only + development_only = 0 THEN 'same' WHEN production_rows = 0 THEN 'added'
            WHEN staged_rows = 0 THEN 'removed' ELSE 'replaced' END AS action,
        production_only, development_only, staged_rows, staged_rows AS report_trips, amount AS report_amount
    FROM days"""

TRIP_VERSION_KEY = ", ".join((TRIP_KEY, *VALUE_COLUMNS))

BACKFILL_ADDED_COLUMN = f"""
    WITH trips AS {staged("(FROM raw_trips WHERE extracted_at < '2023-01-01')")},
    fees AS (
        FROM (SELECT {nan_to_null((*MEASURES, "airport_fee"))} FROM raw_trips)
        QUALIFY row_number() OVER (PARTITION BY {TRIP_VERSION_KEY} ORDER BY extracted_at DESC, airport_fee NULLS LAST) = 1),
    totals AS (
        SELECT trips.pickup_datetime::DATE AS pickup_date, trips.taxi_type, payment_type_name,
            sum(airport_fee) AS total_airport_fee
        FROM trips JOIN fees ON {keys_match("trips", "fees", TRIP_VERSION_KEY)} GROUP BY ALL)
    FROM {report("trips")} NATURAL JOIN totals"""
