"""Row-by-row Python reference for the trip and incident cleaning rules, to verify Spark output."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from hashlib import md5

import pyarrow as pa

from monthloom.plans.incidents import cleaning as incident_cleaning
from monthloom.plans.trips import cleaning as trip_cleaning

_TYPES_BY_SUFFIX = {
    ("_amount", "_miles", "_minutes"): pa.decimal128(10, 2),
    ("_id", "_number"): pa.int64(),
    ("_count",): pa.int32(),
    ("_datetime",): pa.timestamp("us"),
    ("_at",): pa.timestamp("us", "UTC"),
    ("_period", "fecha"): pa.date32(),
    ("_forward",): pa.bool_(),
    ("",): pa.string(),
}


def clean_trips(
    raw_rows: Sequence[dict], codes: Sequence[dict], zones: Sequence[dict]
) -> pa.Table:
    """Return the silver columns (excluding the key) and rejection reason for every raw trip."""
    known_codes = {(code["code_type"], code["code_id"]) for code in codes}
    known_zones = {zone["locationid"] for zone in zones}
    sorted_by_filename = sorted(
        raw_rows, key=lambda row: row["_source_file"].split("/")[-1]
    )
    trips, seen_keys = [], set()
    for row in sorted(
        sorted_by_filename, key=lambda row: row["_loaded_at"], reverse=True
    ):
        trip = _trip_attributes(row, known_codes, known_zones)
        dedup_key = tuple(trip.values())
        seconds = _duration_seconds(trip)
        reason = _trip_rejection_reason(trip, row["_source_period"])
        if reason is None:
            reason = "duplicate" if dedup_key in seen_keys else None
            seen_keys.add(dedup_key)
        trips.append(
            trip
            | {
                "trip_duration_minutes": (
                    None if seconds is None else _round_to_cents(seconds / 60)
                ),
                "source_file": row["_source_file"].split("/")[-1],
                "source_period": row["_source_period"],
                "bronze_loaded_at": row["_loaded_at"],
                "rejection_reason": reason,
            }
        )
    return _to_arrow_table(trips, trip_cleaning.SILVER_COLUMNS[1:])


def clean_incidents(raw_rows: Sequence[dict], services: Sequence[dict]) -> pa.Table:
    """Return the silver columns, unparsed date and rejection reason for every raw incident."""
    incidents = []
    for row in raw_rows:
        incident_date = _parse_date(row["fecha"])
        period = row["_source_period"]
        parish_code = re.sub("[^0-9]", "", row["cod_parroquia"] or "")
        parish_code = f"0{parish_code}" if len(parish_code) == 5 else parish_code
        reason = None
        if incident_date is None:
            reason = "fecha_invalida"
        elif incident_date.replace(day=1) != period:
            reason = "fecha_fuera_de_periodo"
        elif len(parish_code) != 6:
            reason = "ubicacion_faltante"
        service, row_id = (
            _normalize_name(row["servicio"]),
            f"{row['_dataset_id']}|{row['_source_row_number']}",
        )
        service_ids = [
            s["servicio_id"] for s in services if s["servicio_clave"] == service
        ]
        incidents.append(
            {name[1:]: value for name, value in row.items() if name[0] == "_"}
            | {
                "emergencia_key": md5(f"{period}|{row_id}".encode()).hexdigest(),
                "fecha": incident_date,
                "fecha_as_written": row["fecha"],
                "provincia_codigo": parish_code[:2],
                "canton_codigo": parish_code[:4],
                "parroquia_codigo": parish_code,
                "provincia_nombre": _normalize_name(row["provincia"]),
                "canton_nombre": _normalize_name(row["canton"]),
                "parroquia_nombre": _normalize_name(row["parroquia"]),
                "servicio_id": min(service_ids, default=0),
                "servicio_original": row["servicio"] and row["servicio"].strip(" "),
                "subtipo": _normalize_name(row["subtipo"]) or "NO ESPECIFICADO",
                "bronze_loaded_at": row["_loaded_at"],
                "rejection_reason": reason,
            }
        )
    return _to_arrow_table(
        incidents, [*incident_cleaning.SILVER_COLUMNS, "fecha_as_written"]
    )


def _trip_attributes(row: dict, known_codes: set[tuple], known_zones: set[int]) -> dict:
    def resolve_code(code_type: str, column: str, default: int) -> int:
        return row[column] if (code_type, row[column]) in known_codes else default

    def trim_and_uppercase(column: str) -> str:
        return (row[column] or "").strip(" ").upper()

    passengers = row["passenger_count"]
    amount_columns = ("fare_amount", "tip_amount", "tolls_amount", "total_amount")
    charge_columns = ("extra", "mta_tax", "improvement_surcharge")
    fee_columns = ("congestion_surcharge", "airport_fee", "cbd_congestion_fee")
    return {
        "pickup_datetime": row["tpep_pickup_datetime"],
        "dropoff_datetime": row["tpep_dropoff_datetime"],
        "pickup_location_id": (
            row["pulocationid"] if row["pulocationid"] in known_zones else 264
        ),
        "dropoff_location_id": (
            row["dolocationid"] if row["dolocationid"] in known_zones else 264
        ),
        "vendor_id": resolve_code("vendor", "vendorid", -1),
        "rate_code_id": resolve_code("rate", "ratecodeid", 99),
        "payment_type_id": resolve_code("payment", "payment_type", 5),
        "passenger_count": passengers if passengers in range(1, 7) else None,
        "is_store_and_forward": {"Y": True, "N": False}.get(
            trim_and_uppercase("store_and_fwd_flag")
        ),
        "request_source": trim_and_uppercase("request_source") or "NOT_REPORTED",
        "trip_distance_miles": _round_to_cents(row["trip_distance"]),
        **{name: _round_to_cents(row[name]) for name in amount_columns},
        **{f"{name}_amount": _round_to_cents(row[name]) for name in charge_columns},
        **{f"{name}_amount": _round_to_cents(row[name] or 0.0) for name in fee_columns},
    }


def _trip_rejection_reason(trip: dict, period: date) -> str | None:
    pickup = trip["pickup_datetime"]
    dropoff = trip["dropoff_datetime"]
    if pickup is None or dropoff is None:
        return "missing_timestamp"
    miles = trip["trip_distance_miles"] or 0
    total = trip["total_amount"] or 0
    violations = {
        "pickup_outside_file_period": pickup.date().replace(day=1) != period,
        "negative_duration": dropoff < pickup,
        "duration_too_long": _duration_seconds(trip) > 86_400,
        "invalid_distance": miles < 0 or miles > 500,
        "negative_amount": (trip["fare_amount"] or 0) < 0 or total < 0,
        "amount_outlier": total > 1000,
    }
    return next(
        (reason for reason, is_violated in violations.items() if is_violated), None
    )


def _duration_seconds(trip: dict) -> float | None:
    start = trip["pickup_datetime"]
    end = trip["dropoff_datetime"]
    if start is None or end is None:
        return None
    return (end.replace(microsecond=0) - start.replace(microsecond=0)).total_seconds()


def _round_to_cents(value: float | None) -> Decimal | None:
    if value is None or not math.isfinite(value):
        return None
    decimal_value = Decimal(repr(value))
    fits_precision = abs(decimal_value) < Decimal("99999999.995")
    return (
        decimal_value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if fits_precision
        else None
    )


def _parse_date(text: str | None) -> date | None:
    text = (text or "").strip(" ")
    for pattern, fmt in (
        (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
        (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    ):
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def _normalize_name(text: str | None) -> str | None:
    unaccented = (text or "").translate(str.maketrans("áéíóúüÁÉÍÓÚÜ", "aeiouuAEIOUU"))
    return " ".join(re.findall(r"\S+", unaccented, re.ASCII)).upper() or None


def _to_arrow_table(rows: Sequence[dict], columns: Sequence[str]) -> pa.Table:
    fields = [
        (
            name,
            next(
                dtype
                for suffixes, dtype in _TYPES_BY_SUFFIX.items()
                if name.endswith(suffixes)
            ),
        )
        for name in (*columns, "rejection_reason")
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))
