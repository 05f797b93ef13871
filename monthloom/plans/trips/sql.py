"""DuckDB SQL equivalents of the trip queries; each constant is named after its query."""

from monthloom.functions.dates import DAY_NAMES, MONTH_NAMES
from monthloom.plans.sql import divide_half_up, time_features, total
from monthloom.sources.schemas import TRIP_SOURCE_COLUMNS

_ATTRIBUTES = """
    vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance_miles,
    rate_code_id, is_store_and_forward, pickup_location_id, dropoff_location_id, payment_type_id,
    fare_amount, extra_amount, mta_tax_amount, tip_amount, tolls_amount,
    improvement_surcharge_amount, congestion_surcharge_amount, airport_fee_amount,
    cbd_congestion_fee_amount, total_amount, request_source"""

DIM_LOCATION = """
    SELECT locationid AS location_id,
        if(borough NOT IN ('N/A', 'Unknown'), borough, 'Desconocido') AS borough,
        if(zone_name <> 'N/A', zone_name, 'Desconocido') AS zone_name,
        if(service_zone <> 'N/A', service_zone, 'Desconocido') AS service_zone,
        z.zone_name ILIKE '%airport%' AS is_airport,
        locationid IN (264, 265) AS is_unknown_or_outside
    FROM taxi_zones z"""

DIM_TRIP_CODES = """
    SELECT code_type, code_id, code_name,
        code_type || ':' || code_id IN ('vendor:-1', 'rate:99', 'payment:5') AS is_unknown_member,
        CASE code_type WHEN 'payment' THEN code_id IN (1, 2) END AS is_paid_trip,
        CASE code_type WHEN 'rate' THEN code_id IN (2, 3) END AS is_airport_rate
    FROM trip_codes"""

LAYERS = f"""
    silver AS (
        SELECT * EXCLUDE (rejection_reason) FROM cleaned_trips WHERE rejection_reason IS NULL),
    zones AS ({DIM_LOCATION})"""

DIM_DATE = f"""
    WITH {LAYERS}
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, year(d) AS "year",
        quarter(d) AS "quarter", month(d) AS "month", {list(MONTH_NAMES)}[month(d)] AS month_name,
        strftime(d, '%Y-%m') AS year_month, day(d) AS day_of_month, isodow(d) AS day_of_week,
        {list(DAY_NAMES)}[isodow(d)] AS day_name, week(d) AS week_of_year,
        isodow(d) > 5 AS is_weekend,
        (SELECT count(*) FROM silver WHERE pickup_datetime::DATE = d) AS n_trips
    FROM (SELECT DATE '2024-12-01' + n::INT AS d FROM range(1126) t(n))"""

# The value of trip_key is arbitrary, so these five queries exclude that column.
TRIPS_STANDARDIZE_WITHOUT_KEY = "SELECT * EXCLUDE (rejection_reason) FROM cleaned_trips"

TRIPS_SILVER_WITHOUT_KEY = f"WITH {LAYERS} SELECT * FROM silver"

TRIPS_QUARANTINE_WITHOUT_KEY = """
    SELECT rejection_reason, vendor_id, pickup_datetime, dropoff_datetime, trip_distance_miles,
        fare_amount, total_amount, source_file, source_period, bronze_loaded_at
    FROM cleaned_trips WHERE rejection_reason IS NOT NULL"""

TRIPS_STAR_BUILD_WITHOUT_KEY = f"""
    WITH {LAYERS}
    SELECT strftime(pickup_datetime, '%Y%m%d')::INT AS pickup_date_key,
        strftime(dropoff_datetime, '%Y%m%d')::INT AS dropoff_date_key,
        hour(pickup_datetime)::INT AS pickup_hour_key,
        pickup_location_id, dropoff_location_id, vendor_id, payment_type_id, rate_code_id,
        pickup_datetime, dropoff_datetime, is_store_and_forward, request_source, source_period,
        passenger_count, trip_distance_miles, trip_duration_minutes, COLUMNS('_amount$')
    FROM silver"""

TRIPS_DUPLICATE_GROUPS_WITHOUT_KEY = f"""
    SELECT pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
        total_amount, count(*) AS copies, count(DISTINCT source_file) AS n_files,
        count(DISTINCT source_period) AS n_periods, count(DISTINCT bronze_loaded_at) AS n_loads
    FROM cleaned_trips GROUP BY {_ATTRIBUTES} HAVING copies > 1"""

TRIP_FILES_PLAN = """
    WITH listed AS (
        SELECT source_file, source_period, http_status,
            CASE WHEN http_status < 400
                THEN trim(coalesce(nullif(etag, ''), nullif(last_modified, ''), ''), '"')
            END AS version,
            (SELECT a.etag FROM trip_load_audit a
                WHERE a.source_file = f.source_file AND status = 'LOADED'
                ORDER BY loaded_at DESC, a.etag DESC LIMIT 1) AS loaded_version
        FROM trip_files f WHERE source_period BETWEEN '2025-01-01' AND '2026-08-31')
    SELECT * EXCLUDE (http_status), CASE
        WHEN http_status IN (403, 404) THEN 'not_published' WHEN http_status >= 400 THEN 'error'
        WHEN version = loaded_version THEN 'skipped_unchanged' ELSE 'loaded' END AS decision
    FROM listed"""

TRIPS_RAW_FILE_SUMMARY = """
    WITH files AS (
        SELECT split_part(_source_file, '/', -1) AS source_file, count(*) AS raw_rows,
            count(DISTINCT _ingestion_id) AS ingestions, ingestions = 1 AS loaded_once,
            max(_loaded_at) AS last_loaded_at
        FROM trips_raw GROUP BY 1),
    logged AS (
        SELECT source_file, last(rows_loaded ORDER BY loaded_at, rows_loaded) AS logged_rows
        FROM trip_load_audit WHERE status = 'LOADED' GROUP BY 1)
    SELECT *, logged_rows IS NOT DISTINCT FROM raw_rows AS matches_log
    FROM files LEFT JOIN logged USING (source_file)"""

TRIPS_NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT _source_period AS source_period, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count({column}) AS null_rows,
        {divide_half_up("100 * null_rows", "n_rows", 3)} AS pct_null,
        count(*) FILTER ({column} IS NULL AND payment_type = 0) AS null_rows_payment_zero
    FROM trips_raw GROUP BY 1""" for column in TRIP_SOURCE_COLUMNS)

TRIPS_SOURCE_CHECKS = " UNION ALL ".join(
    f"""
    SELECT _source_period AS source_period, '{name}' AS test_name, count(*) AS n_rows,
        count(*) FILTER ({violation}) AS violations, violations = 0 AS passed
    FROM trips_raw GROUP BY 1"""
    for name, violation in {
        "times_present": "tpep_dropoff_datetime - tpep_pickup_datetime IS NULL",
        "pickup_in_period": "date_trunc('month', tpep_pickup_datetime) <> _source_period",
        "dropoff_not_before_pickup": "tpep_dropoff_datetime < tpep_pickup_datetime",
        "passengers_accepted": "passenger_count < 1 OR passenger_count > 6",
        "flag_accepted": "store_and_fwd_flag <> 'Y' AND store_and_fwd_flag <> 'N'",
        "distance_in_range": "trip_distance < 0 OR trip_distance > 500 OR isnan(trip_distance)",
        "fare_not_negative": "fare_amount < 0",
        "total_in_range": "total_amount < 0 OR total_amount > 1000 OR isnan(total_amount)",
    }.items()
)

TRIPS_UNKNOWN_CODES = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS code_id, count(*) AS n_rows,
        min(_source_period) AS first_period, max(_source_period) AS last_period
    FROM trips_raw WHERE {column} IS NOT NULL AND {column} NOT IN ({lookup_query}) GROUP BY 2"""
    for column, lookup_query in {
        "vendorid": "SELECT code_id FROM trip_codes WHERE code_type = 'vendor'",
        "ratecodeid": "SELECT code_id FROM trip_codes WHERE code_type = 'rate'",
        "payment_type": "SELECT code_id FROM trip_codes WHERE code_type = 'payment'",
        "pulocationid": "SELECT locationid FROM taxi_zones",
        "dolocationid": "SELECT locationid FROM taxi_zones",
    }.items()
)

TRIPS_REVERSAL_MATCHING = """
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
        abs(total_amount) AS amount, count(*) FILTER (total_amount < 0) AS reversals,
        count(*) - reversals AS charges, least(reversals, charges) AS matched,
        reversals - least(reversals, charges) AS unmatched
    FROM cleaned_trips
    WHERE total_amount <> 0 AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6 HAVING reversals > 0"""

TRIPS_REJECTION_BREAKDOWN = f"""
    SELECT rejection_reason, count(*) AS n_rows,
        {divide_half_up("100 * count(*)", "SELECT count(rejection_reason) FROM cleaned_trips", 2)}
            AS pct_rejected,
        {divide_half_up("100 * count(*)", "SELECT count(*) FROM trips_raw", 3)} AS pct_raw
    FROM cleaned_trips WHERE rejection_reason IS NOT NULL GROUP BY 1"""

_OUTSIDE_CALENDAR = "::DATE NOT BETWEEN '2024-12-01' AND '2027-12-31'"
_UNLISTED = "NOT IN (SELECT code_id FROM trip_codes WHERE code_type = '{}')"
_ROW_CHECKS = [
    ("silver", "not_null", "trip_key", "false"),
    ("silver", "unique", "trip_key", "false"),
    ("silver", "not_null", "pickup_datetime", "pickup_datetime IS NULL"),
    ("silver", "not_null", "dropoff_datetime", "dropoff_datetime IS NULL"),
    ("silver", "not_null", "trip_distance_miles", "trip_distance_miles IS NULL"),
    ("silver", "not_null", "fare_amount", "fare_amount IS NULL"),
    ("silver", "not_null", "total_amount", "total_amount IS NULL"),
    (
        "silver",
        "accepted_values",
        "passenger_count",
        "passenger_count NOT BETWEEN 1 AND 6",
    ),
    (
        "silver",
        "accepted_values",
        "rate_code_id",
        "rate_code_id NOT IN (1, 2, 3, 4, 5, 6, 99)",
    ),
    (
        "silver",
        "accepted_values",
        "payment_type_id",
        "payment_type_id NOT BETWEEN 0 AND 6",
    ),
    (
        "silver",
        "accepted_range",
        "trip_duration_minutes",
        "trip_duration_minutes NOT BETWEEN 0 AND 1440",
    ),
    (
        "silver",
        "accepted_range",
        "trip_distance_miles",
        "trip_distance_miles NOT BETWEEN 0 AND 500",
    ),
    ("silver", "accepted_range", "fare_amount", "fare_amount < 0"),
    ("silver", "accepted_range", "total_amount", "total_amount NOT BETWEEN 0 AND 1000"),
    ("fact", "relationships", "pickup_date_key", f"pickup_datetime{_OUTSIDE_CALENDAR}"),
    (
        "fact",
        "relationships",
        "dropoff_date_key",
        f"dropoff_datetime{_OUTSIDE_CALENDAR}",
    ),
    ("fact", "relationships", "pickup_hour_key", "hour(pickup_datetime) > 23"),
    (
        "fact",
        "relationships",
        "pickup_location_id",
        "pickup_location_id NOT IN (FROM zone_ids)",
    ),
    (
        "fact",
        "relationships",
        "dropoff_location_id",
        "dropoff_location_id NOT IN (FROM zone_ids)",
    ),
    ("fact", "relationships", "vendor_id", f"vendor_id {_UNLISTED.format('vendor')}"),
    (
        "fact",
        "relationships",
        "payment_type_id",
        f"payment_type_id {_UNLISTED.format('payment')}",
    ),
    (
        "fact",
        "relationships",
        "rate_code_id",
        f"rate_code_id {_UNLISTED.format('rate')}",
    ),
    (
        "fact",
        "not_before_pickup",
        "dropoff_datetime",
        "dropoff_datetime < pickup_datetime",
    ),
]
_ROW_CHECK_COUNTS = " UNION ALL ".join(
    f"SELECT '{layer}', '{name}', '{column}', count(*) FROM silver WHERE {violation}"
    for layer, name, column, violation in _ROW_CHECKS
)
TRIPS_QUALITY_SUITE = f"""
    WITH {LAYERS},
    zone_ids AS (SELECT locationid FROM taxi_zones),
    found(layer, test_name, column_name, violations) AS (
        {_ROW_CHECK_COUNTS}
        UNION ALL
        SELECT 'raw', 'loaded_once', '_source_file', count(*)
        FROM ({TRIPS_RAW_FILE_SUMMARY}) WHERE NOT loaded_once)
    SELECT *, violations = 0 AS passed FROM found"""

TRIPS_REVENUE_BY_BOROUGH_MONTH = f"""
    WITH {LAYERS}
    SELECT source_period, coalesce(borough, 'Desconocido') AS borough, vendor_id,
        code_name AS vendor_name, count(*) AS n_trips,
        coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
        {total("trip_distance_miles")} AS miles, {total("fare_amount")} AS fare_amount,
        {total("tip_amount")} AS tip_amount,
        ({total("congestion_surcharge_amount")} + {total("airport_fee_amount")}
            + {total("cbd_congestion_fee_amount")})::DECIMAL(20,2) AS fees_amount,
        {total("total_amount")} AS total_amount
    FROM silver
        LEFT JOIN zones ON location_id = pickup_location_id
        LEFT JOIN trip_codes ON code_type = 'vendor' AND code_id = vendor_id
    GROUP BY 1, 2, 3, 4"""

TRIPS_DEMAND_BY_WEEKDAY_HOUR = f"""
    WITH {LAYERS},
    week AS (SELECT (h // 24 + 1)::INT AS day_of_week, (h % 24)::INT AS hour_key
        FROM range(168) t(h)),
    trips AS (SELECT *, trip_distance_miles > 0 AND trip_duration_minutes > 0 AS moved FROM silver)
    SELECT day_of_week, hour_key,
        ['Madrugada', 'Mañana', 'Tarde', 'Noche'][hour_key // 6 + 1] AS day_part,
        hour_key IN (7, 8, 9, 16, 17, 18, 19) AS is_rush_hour,
        count(pickup_datetime) AS n_trips, avg(trip_duration_minutes) AS mean_minutes,
        (60 * sum(trip_distance_miles) FILTER (moved))::DOUBLE
            / sum(trip_duration_minutes) FILTER (moved) AS miles_per_hour
    FROM week
        LEFT JOIN trips ON isodow(pickup_datetime) = day_of_week
            AND hour(pickup_datetime) = hour_key
    GROUP BY 1, 2"""

TRIPS_ROUTE_MATRIX = f"""
    WITH {LAYERS},
    routes AS (
        SELECT pickup_location_id, dropoff_location_id, a.zone_name AS pickup_zone,
            b.zone_name AS dropoff_zone, count(*) AS n_trips,
            {total("total_amount")} AS total_amount,
            median((trip_duration_minutes * 100)::BIGINT) / 100 AS median_minutes
        FROM silver
            LEFT JOIN zones a ON a.location_id = pickup_location_id
            LEFT JOIN zones b ON b.location_id = dropoff_location_id
        GROUP BY 1, 2, 3, 4)
    SELECT *, n_trips / sum(n_trips) OVER origin AS origin_share,
        (row_number() OVER (origin ORDER BY n_trips DESC, dropoff_location_id))::INT AS origin_rank
    FROM routes WINDOW origin AS (PARTITION BY pickup_location_id)"""

TRIPS_AIRPORT_TRAFFIC = f"""
    WITH {LAYERS},
    ends AS (
        SELECT *, pickup_location_id AS location_id, 'from_airport' AS direction FROM silver
        UNION ALL SELECT *, dropoff_location_id, 'to_airport' FROM silver)
    SELECT source_period, location_id, direction, zone_name, count(*) AS n_trips,
        count(*) FILTER (rate_code_id IN (2, 3)) AS airport_rate_trips,
        {total("airport_fee_amount")} AS airport_fee_amount, {total("total_amount")} AS total_amount
    FROM ends JOIN zones USING (location_id) WHERE is_airport GROUP BY 1, 2, 3, 4"""

TRIPS_PAYMENT_MIX = f"""
    WITH {LAYERS},
    months AS (
        SELECT source_period, payment_type_id, count(*) AS n_trips,
            count(*) / sum(count(*)) OVER (PARTITION BY source_period) AS trip_share,
            (sum(tip_amount) FILTER (fare_amount > 0))::DOUBLE
                / sum(fare_amount) FILTER (fare_amount > 0 AND tip_amount IS NOT NULL) AS tip_rate
        FROM silver GROUP BY 1, 2)
    SELECT m.source_period, m.payment_type_id, code_name AS payment_type_name,
        m.payment_type_id IN (1, 2) AS is_paid_trip, m.n_trips, m.trip_share,
        m.trip_share - earlier.trip_share AS share_change, m.tip_rate
    FROM months m
        LEFT JOIN months earlier ON earlier.payment_type_id = m.payment_type_id
            AND earlier.source_period + INTERVAL 1 MONTH = m.source_period
        LEFT JOIN trip_codes ON code_type = 'payment' AND code_id = m.payment_type_id"""

ZONE_DAY_PANEL = f"""
    WITH {LAYERS},
    days AS (
        SELECT generate_series(min(pickup_datetime)::DATE, max(pickup_datetime)::DATE,
            INTERVAL 1 DAY)
        FROM silver),
    grid AS (SELECT location_id, unnest((FROM days))::DATE AS pickup_date FROM zones),
    dense AS (
        SELECT location_id, pickup_date, count(pickup_datetime) AS n_trips,
            {total("total_amount")} AS total_amount
        FROM grid
            LEFT JOIN silver ON pickup_location_id = location_id
                AND pickup_datetime::DATE = pickup_date
        GROUP BY 1, 2)
    SELECT *, {time_features("n_trips", "mean_{}d", "n_lead_{}")}
    FROM dense WINDOW series AS (PARTITION BY location_id ORDER BY pickup_date)"""
