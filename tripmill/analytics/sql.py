"""Independent DuckDB SQL implementations of the reports, used by the tests as reference queries."""

from tripmill.plans.sql import TRIP_KEY, PICKUP_MONTH, STAGED, keys_match, staged
from tripmill.quality.sql import GAPLESS_DAYS

TIMES_AND_ZONES = TRIP_KEY.removesuffix(", fare_amount")
MATCH_COLUMNS = "pickup_location_id, dropoff_location_id, fare_amount"

TOP_PAYMENT_TYPES = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, payment_type_name) AS place, payment_type_name,
        count(*) AS trip_count
    FROM {STAGED} GROUP BY payment_type_name QUALIFY place <= 10"""

MONTHLY_REPORT_ROLLUP = f"""
    SELECT ['payment', 'taxi', 'month', 'all'][1 + bit_count(grouping(pickup_month, taxi_type, payment_type_name))]
            AS grain,
        pickup_month, taxi_type, payment_type_name, count(*) AS trip_count,
        count(DISTINCT pickup_datetime::DATE) AS active_days, sum(passenger_count)::BIGINT AS total_passengers,
        sum(total_amount) AS total_amount, avg(trip_distance) AS avg_trip_distance, avg(fare_amount) AS avg_fare_amount
    FROM (SELECT *, {PICKUP_MONTH} AS pickup_month FROM {STAGED})
    GROUP BY ROLLUP (pickup_month, taxi_type, payment_type_name) HAVING trip_count > 0"""

PAYMENT_MIX_BY_MONTH = f"""
    WITH names AS (
        SELECT {PICKUP_MONTH} AS pickup_month, taxi_type, payment_type_name, count(*) AS trip_count,
            sum(tip_amount) / nullif(sum(fare_amount), 0) AS tip_rate
        FROM {STAGED} GROUP BY ALL)
    SELECT pickup_month, taxi_type, payment_type_name, trip_count,
        trip_count / sum(trip_count) OVER (PARTITION BY pickup_month, taxi_type) AS trip_share,
        (SELECT sum(if(old.payment_type_name = now.payment_type_name, old.trip_count, 0)) / sum(old.trip_count)
            FROM names old
            WHERE old.taxi_type = now.taxi_type AND old.pickup_month = now.pickup_month - INTERVAL 1 MONTH
        ) AS previous_share, tip_rate
    FROM names now"""

ROLLING_DAILY_REVENUE = f"""
    SELECT *, (sum(trip_count) OVER week)::BIGINT AS trips_7d, sum(revenue) OVER week AS revenue_7d,
        sum(revenue) OVER (PARTITION BY taxi_type, date_trunc('month', pickup_date) ORDER BY pickup_date)
            AS revenue_month_to_date
    FROM {GAPLESS_DAYS} WINDOW week AS (PARTITION BY taxi_type ORDER BY pickup_date RANGE INTERVAL 6 DAY PRECEDING)"""

PAYMENT_NAME_AS_OF_PICKUP = f"""
    SELECT {PICKUP_MONTH} AS pickup_month, payment_type, coalesce(edited_name, payment_type_name) AS name_at_pickup,
        count(*) AS trip_count, sum(total_amount) AS total_amount
    FROM {STAGED} ASOF LEFT JOIN (
        SELECT payment_type_id, edited_at, max(payment_type_name) AS edited_name
        FROM payment_lookup_edits WHERE payment_type_name NOT NULL GROUP BY ALL
    ) ON payment_type = payment_type_id AND pickup_datetime >= edited_at
    GROUP BY ALL"""

MATCH_REFUNDS = f"""
    SELECT {", ".join(f"refund.{name}" for name in TRIP_KEY.split(", "))}, trip.row_number NOT NULL AS matched,
        refund.total_amount AS refund_total, trip.total_amount AS trip_total, refund_total + trip_total AS net_amount
    FROM {staged(fare="< 0")} refund LEFT JOIN {STAGED} trip
        ON {keys_match("refund", "trip", TIMES_AND_ZONES)} AND trip.fare_amount = -refund.fare_amount"""

NET_DAILY_REVENUE = f"""
    WITH gross AS (
        SELECT pickup_datetime::DATE AS pickup_date, count(*) AS trips, sum(total_amount) AS amount
        FROM {STAGED} GROUP BY ALL),
    refunds AS (
        SELECT pickup_datetime::DATE AS pickup_date, matched, count(*) AS refunds, sum(refund_total) AS amount
        FROM ({MATCH_REFUNDS}) GROUP BY ALL)
    SELECT pickup_date, coalesce(trips, 0) AS trip_count, coalesce(gross.amount, 0) AS gross_amount,
        coalesce(found.refunds, 0) AS refunded_trips, coalesce(found.amount, 0) AS refund_amount,
        coalesce(lost.refunds, 0) AS unmatched_refunds, coalesce(lost.amount, 0) AS unmatched_amount,
        gross_amount + refund_amount AS net_amount
    FROM gross FULL JOIN (FROM refunds WHERE matched) found USING (pickup_date)
        FULL JOIN (FROM refunds WHERE NOT matched) lost USING (pickup_date)"""

DISTRICT_FLOWS = f"""
    SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY pickup_month, pickup_district) AS origin_share
    FROM (
        SELECT {PICKUP_MONTH} AS pickup_month, coalesce(origin.district, 'unknown') AS pickup_district,
            coalesce(destination.district, 'unknown') AS dropoff_district, count(*) AS trip_count,
            sum(total_amount) AS total_amount, avg(trip_distance) AS avg_trip_distance
        FROM {STAGED}
        LEFT JOIN taxi_zones origin ON origin.location_id = pickup_location_id
        LEFT JOIN taxi_zones destination ON destination.location_id = dropoff_location_id
        GROUP BY ALL)"""

TOP_ROUTES_PER_ZONE = f"""
    SELECT pickup_month, pickup_location_id,
        row_number() OVER (PARTITION BY pickup_month, pickup_location_id ORDER BY trip_count DESC, dropoff_location_id)
            AS place,
        dropoff_location_id, zone_name AS dropoff_zone_name, trip_count, avg_fare_amount
    FROM (
        SELECT {PICKUP_MONTH} AS pickup_month, pickup_location_id, dropoff_location_id, count(*) AS trip_count,
            avg(fare_amount) AS avg_fare_amount
        FROM {STAGED} WHERE pickup_location_id NOT NULL AND dropoff_location_id NOT NULL GROUP BY ALL)
    LEFT JOIN taxi_zones ON location_id = dropoff_location_id QUALIFY place <= 3"""

ZONE_WEEKLY_DEMAND = f"""
    WITH trips AS {STAGED}, ends AS (
        SELECT pickup_location_id AS zone, pickup_datetime AS time, true AS is_pickup FROM trips
        UNION ALL SELECT dropoff_location_id, dropoff_datetime, false FROM trips)
    SELECT *, (sum(dropoffs - pickups) OVER (PARTITION BY location_id ORDER BY day_of_week, hour_of_day))::BIGINT
        AS running_surplus
    FROM (
        SELECT location_id, day_of_week, hour_of_day, count(*) FILTER (is_pickup) AS pickups,
            count(*) FILTER (NOT is_pickup) AS dropoffs
        FROM (FROM taxi_zones, range(1, 8) days(day_of_week), range(24) hours(hour_of_day))
        LEFT JOIN ends ON zone = location_id AND isodow(time) = day_of_week AND hour(time) = hour_of_day
        GROUP BY ALL)"""

FARE_PERCENTILES = f"""
    SELECT pickup_location_id, taxi_type, count(*) AS trip_count, quantile_cont(fare_amount, 0.5) AS p50_fare,
        quantile_cont(fare_amount, 0.9) AS p90_fare, quantile_cont(fare_amount, 0.99) AS p99_fare
    FROM {STAGED} GROUP BY ALL"""

FARE_OUTLIERS_BY_DISTANCE = f"""
    WITH trips AS (
        SELECT {TRIP_KEY}, floor(trip_distance)::BIGINT AS mile_band, round(fare_amount * 100)::BIGINT AS cents
        FROM {STAGED} WHERE trip_distance > 0 AND trip_distance < 1000 AND fare_amount < 1e9),
    bands AS (
        SELECT mile_band, list(cents ORDER BY cents)[(count(*) + 3) // 4] AS q1_cents,
            list(cents ORDER BY cents)[(3 * count(*) + 3) // 4] AS q3_cents
        FROM trips GROUP BY mile_band HAVING count(*) >= 20)
    SELECT {TRIP_KEY}, mile_band, q1_cents, q3_cents, if(cents > q3_cents, 'high', 'low') AS side
    FROM trips JOIN bands USING (mile_band)
    WHERE cents NOT BETWEEN 4 * q1_cents - 3 * q3_cents AND 4 * q3_cents - 3 * q1_cents"""

PEAK_TRIPS_IN_PROGRESS = f"""
    WITH trips AS (
        FROM {STAGED}
        WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOUR),
    changes AS (
        SELECT taxi_type, pickup_datetime AS instant, 1 AS step FROM trips
        UNION ALL SELECT taxi_type, dropoff_datetime, -1 FROM trips
        UNION ALL SELECT taxi_type, dropoff_datetime::DATE::TIMESTAMP, 0 FROM trips),
    levels AS (SELECT *, sum(step) OVER (PARTITION BY taxi_type ORDER BY instant) AS level FROM changes)
    SELECT taxi_type, instant::DATE AS service_date, max(level)::BIGINT AS peak_trips,
        first(instant ORDER BY level DESC, instant) AS peak_at
    FROM levels WHERE level > 0 GROUP BY ALL"""

NEAR_DUPLICATE_TRIPS = f"""
    WITH trips AS {STAGED}
    SELECT {MATCH_COLUMNS}, a.pickup_datetime AS first_pickup, a.dropoff_datetime AS first_dropoff,
        b.pickup_datetime AS second_pickup, b.dropoff_datetime AS second_dropoff,
        coalesce(a.vendor_id = b.vendor_id, false) AS same_vendor
    FROM trips a JOIN trips b USING ({MATCH_COLUMNS})
    WHERE [a.pickup_datetime, a.dropoff_datetime] < [b.pickup_datetime, b.dropoff_datetime]
        AND abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 15000000
        AND abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 15000000"""

NEAR_DUPLICATE_CLUSTERS = f"""
    WITH RECURSIVE pairs AS ({NEAR_DUPLICATE_TRIPS}),
    links AS (
        SELECT {MATCH_COLUMNS}, [first_pickup, first_dropoff] AS trip, [second_pickup, second_dropoff] AS other FROM pairs
        UNION ALL SELECT {MATCH_COLUMNS}, [second_pickup, second_dropoff], [first_pickup, first_dropoff] FROM pairs),
    reach AS (
        FROM links
        UNION SELECT {MATCH_COLUMNS}, reach.trip, links.other
        FROM reach JOIN links USING ({MATCH_COLUMNS}) WHERE links.trip = reach.other)
    SELECT trip[1] AS pickup_datetime, trip[2] AS dropoff_datetime, {MATCH_COLUMNS}, min(other)[1] AS keeper_pickup,
        min(other)[2] AS keeper_dropoff, count(*) AS cluster_size, trip = min(other) AS is_keeper
    FROM reach GROUP BY {MATCH_COLUMNS}, trip"""
