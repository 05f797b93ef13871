"""Schemas of the input tables."""

from __future__ import annotations

from collections.abc import Mapping

# The columns of a trip file, named as in the publisher's documentation.
TRIP_FILE_COLUMNS = {
    "VendorID": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "Airport_fee": "double",
    "cbd_congestion_fee": "double",
    "request_source": "string",
}
TRIP_SOURCE_COLUMNS = {name.lower(): dtype for name, dtype in TRIP_FILE_COLUMNS.items()}

# The fields of an incident file, by position. All are stored as strings in the raw table.
INCIDENT_SOURCE_COLUMNS = (
    "fecha",
    "provincia",
    "canton",
    "cod_parroquia",
    "parroquia",
    "servicio",
    "subtipo",
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


INPUT_SCHEMAS = {
    "trips_raw": f"""
        {to_ddl(TRIP_SOURCE_COLUMNS)},
        _source_file string, _source_period date, _loaded_at timestamp, _ingestion_id string""",
    "trip_files": """
        source_file string, source_period date, http_status int, etag string,
        last_modified string, file_bytes binary""",
    "trip_load_audit": """
        source_file string, source_period date, etag string, rows_loaded bigint,
        ingestion_id string, loaded_at timestamp, status string""",
    "taxi_zones": "locationid bigint, borough string, zone_name string, service_zone string",
    "trip_codes": "code_type string, code_id bigint, code_name string",
    "incidents_raw": f"""
        {to_ddl(dict.fromkeys(INCIDENT_SOURCE_COLUMNS, "string"))},
        _dataset_id bigint, _source_file string, _source_url string, _source_period date,
        _source_row_number bigint, _source_encoding string, _loaded_at timestamp,
        _ingestion_id string""",
    "incident_files": """
        resource_id string, dataset_id bigint, resource_name string, resource_url string,
        format_label string, created string, last_modified string, file_bytes binary""",
    "incident_load_audit": """
        source_period date, dataset_id bigint, source_file string, source_url string,
        source_encoding string, rows_in_file bigint, rows_loaded bigint, ingestion_id string,
        loaded_at timestamp, status string""",
    "incident_services": """
        servicio_id bigint, servicio_nombre string, servicio_clave string, servicio_slug string""",
    "canton_population": """
        canton_codigo string, canton_nombre_oficial string, anio int, poblacion bigint""",
    "population_sheets": """
        canton_codigo string, canton_nombre_oficial string, sheet_name string,
        sheet_title string, sexo string, anio int, habitantes bigint""",
    "public_holidays": "fecha date, nombre_feriado string",
    "panel_validation_log": """
        check_name string, esperado bigint, obtenido bigint, ok boolean, run_at timestamp""",
}
