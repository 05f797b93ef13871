"""Builders for small test input tables. All names, codes and files are synthetic."""

from __future__ import annotations

import io
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from monthloom.sources.schemas import (
    INCIDENT_SOURCE_COLUMNS,
    INPUT_SCHEMAS,
    TRIP_FILE_COLUMNS,
)

JAN = date(2025, 1, 1)
FEB = date(2025, 2, 1)
MAR = date(2025, 3, 1)
EARLY = datetime(2025, 6, 1, tzinfo=UTC)
LATE = datetime(2026, 7, 1, tzinfo=UTC)
CSV_HEADER = ";".join(INCIDENT_SOURCE_COLUMNS)

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
_row_numbers = count(1)

CATALOGUES = {
    "trip_codes": [
        *(("vendor", code, f"Vendor {code}") for code in (-1, 1, 2)),
        *(("rate", code, f"Rate {code}") for code in (1, 2, 3, 99)),
        *(("payment", code, f"Payment {code}") for code in (0, 1, 2, 5)),
    ],
    "taxi_zones": [
        (1, "North", "Old Town", "Yellow"),
        (2, "South", "Big AIRPORT", "Airports"),
        (3, "Unknown", None, "N/A"),
        (264, "N/A", "Unknown", None),
    ],
    "incident_services": [
        (0, "Sin asignar", "SIN ASIGNAR", "sin_asignar"),
        (1, "Patrullaje", "PATRULLAJE", "patrullaje"),
        (2, "Atención Médica", "ATENCION MEDICA", "medica"),
        (3, "Vías", "VIAS", "vias"),
        (4, "Fuegos", "FUEGOS", "fuegos"),
        (5, "Montaña", "MONTAÑA", "rescate"),
        (6, "Clima", "CLIMA", "clima"),
        (7, "Obras", "OBRAS", "obras"),
    ],
    "canton_population": [("0101", "Villa Ñandú", 2025, 8000)],
}


def arrow_table(name: str, rows: Sequence[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with the schema of input ``name`` from mappings or positional rows."""
    fields = [
        column.split() for column in INPUT_SCHEMAS[name].replace("`", "").split(",")
    ]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_inputs(folder: Path, **tables: Sequence) -> str:
    """Write all input tables to ``folder``. Omitted tables default to ``CATALOGUES`` or empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        rows = (CATALOGUES | tables).get(name, [])
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def trip(period: date = JAN, **overrides: object) -> dict:
    """Build a valid raw trip record for ``period``."""
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": datetime(period.year, period.month, 10, 8),
        "tpep_dropoff_datetime": datetime(period.year, period.month, 10, 8, 20),
        "passenger_count": 1,
        "trip_distance": 2.5,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 12.0,
        "_source_file": f"landing/{period:%Y-%m}.parquet",
        "_source_period": period,
        "_loaded_at": EARLY,
        "_ingestion_id": "first",
    } | overrides


def parquet_bytes(table: pa.Table, **options: object) -> bytes:
    """Serialize a table to Parquet bytes."""
    buffer = io.BytesIO()
    pq.write_table(table, buffer, **options)
    return buffer.getvalue()


def trip_table(trips: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table of trips with the publisher's file schema."""
    source_table = arrow_table("trips_raw", trips).select(range(len(TRIP_FILE_COLUMNS)))
    return source_table.rename_columns(list(TRIP_FILE_COLUMNS))


def trip_file(period: date, trips: Sequence[Mapping] = (), **overrides: object) -> dict:
    """Build a ``trip_files`` record for a successfully downloaded file."""
    return {
        "source_file": f"{period:%Y-%m}.parquet",
        "source_period": period,
        "http_status": 200,
        "etag": '"v1"',
        "file_bytes": parquet_bytes(trip_table(trips)),
    } | overrides


def incident(day: date = date(2025, 1, 10), **overrides: object) -> dict:
    """Build a valid raw incident record for ``day``, with a unique row number."""
    return {
        "fecha": f"{day:%d/%m/%Y}",
        "provincia": "Sierra",
        "canton": "Villa Ñandú",
        "cod_parroquia": "010150",
        "parroquia": "Centro, cabecera cantonal",
        "servicio": "Patrullaje",
        "subtipo": "Ruido",
        "_dataset_id": 1,
        "_source_file": f"Avisos_{day:%Y%m}",
        "_source_url": "https://portal.example/old.csv",
        "_source_period": day.replace(day=1),
        "_source_row_number": next(_row_numbers),
        "_source_encoding": "utf-8-sig",
        "_loaded_at": EARLY,
        "_ingestion_id": "first",
    } | overrides


def csv_bytes(incidents: Sequence[Mapping], encoding: str = "utf-8") -> bytes:
    """Serialize incidents to CSV bytes. Values are written verbatim, without quoting."""
    records = (
        ";".join(row[c] or "" for c in INCIDENT_SOURCE_COLUMNS) for row in incidents
    )
    return "\n".join([CSV_HEADER, *records]).encode(encoding)


def resource(
    resource_id: str,
    period: date,
    incidents: Sequence[Mapping] = (),
    **overrides: object,
) -> dict:
    """Build an ``incident_files`` record for a successfully downloaded file."""
    return {
        "resource_id": resource_id,
        "dataset_id": 1,
        "resource_name": f"Avisos_{period:%Y%m}",
        "resource_url": f"https://portal.example/{resource_id}.csv",
        "created": "2026-01-01T00:00:00",
        "file_bytes": csv_bytes(incidents),
    } | overrides
