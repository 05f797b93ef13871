"""DuckDB SQL for the final results of the streams. Each constant is named after its query."""

from monthloom.plans.incidents.sql import LAYERS as INCIDENT_LAYERS
from monthloom.plans.sql import total

TRIPS_STREAM_SILVER = f"""
    SELECT source_period, ifnull(rejection_reason, 'valid') AS outcome, count(*) AS n_rows,
        {total("total_amount")} AS total_amount
    FROM cleaned_trips GROUP BY 1, 2"""

TRIPS_STREAM_ZONE_WINDOWS = """
    SELECT ifnull(pulocationid, 264) AS location_id,
        time_bucket(INTERVAL 30 MINUTE, tpep_pickup_datetime) - to_minutes(earlier) AS window_start,
        window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_trips
    FROM (SELECT *, unnest([0, 30]) AS earlier FROM trips_raw)
    WHERE date_trunc('month', tpep_pickup_datetime) = _source_period
        AND ifnull(total_amount, 0) >= 0
    GROUP BY 1, 2"""

INCIDENTS_STREAM_DAILY_COUNTS = f"""
    WITH {INCIDENT_LAYERS}
    SELECT canton_codigo, fecha, servicio_id, count(*) AS n_emergencias FROM silver GROUP BY ALL"""

INCIDENTS_STREAM_SPIKE_ALERTS = f"""
    WITH {INCIDENT_LAYERS},
    daily AS (SELECT canton_codigo, fecha, count(*) AS n FROM silver GROUP BY ALL)
    SELECT d.canton_codigo, d.fecha, d.n AS n_emergencias,
        ifnull(sum(past.n), 0)::BIGINT AS previous_28_days
    FROM daily d LEFT JOIN daily past
        ON past.canton_codigo = d.canton_codigo AND d.fecha - past.fecha BETWEEN 1 AND 28
    WHERE d.n >= 5 AND d.fecha >= (SELECT min(fecha) + 28 FROM silver)
    GROUP BY 1, 2, 3 HAVING 28 * d.n > 3 * previous_28_days"""
