"""Synthetic edge-case inputs: boundary values, ties, duplicates and corrupt data."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa

from tests.builders import (
    CATALOGUES,
    CSV_HEADER,
    EARLY,
    FEB,
    JAN,
    LATE,
    MAR,
    csv_bytes,
    incident,
    parquet_bytes,
    resource,
    trip,
    trip_file,
    trip_table,
    write_inputs,
)

APR, MAY, JUN, JUL, NOV = (date(2025, month, 1) for month in (4, 5, 6, 7, 11))
FAR_FUTURE = datetime(2090, 1, 1, tzinfo=UTC)

_AMOUNTS = [
    None,
    0.0,
    -0.0,
    -0.004,
    -0.005,
    -12.0,
    2.675,
    2.6749999999999994,
    1.005,
    12.000000000000002,
    500.0,
    500.004,
    500.005,
    1000.0,
    1000.004,
    1000.005,
    99999999.99,
    99999999.995,
    1e300,
    1e-9,
    math.nan,
    math.inf,
    -math.inf,
]
_CODES = [None, -1, 0, 1, 2, 3, 5, 7, 99, 264, 2**40]
_TRIP_EDGE_CASES = {
    **dict.fromkeys(
        ["vendorid", "ratecodeid", "payment_type", "passenger_count"], _CODES
    ),
    **dict.fromkeys(["pulocationid", "dolocationid"], _CODES),
    **dict.fromkeys(
        ["trip_distance", "fare_amount", "tip_amount", "total_amount"], _AMOUNTS
    ),
    **dict.fromkeys(["extra", "airport_fee", "congestion_surcharge"], _AMOUNTS),
    "store_and_fwd_flag": [None, "", "Y", " y ", "n", "\tN", "yes"],
    "request_source": [
        None,
        "",
        "  ",
        " app",
        "APP",
        "\tapp",
        "not_reported",
        "é" * 3000,
    ],
    "tpep_pickup_datetime": [None, datetime(1969, 12, 31, 23, 59, 59, 500000)],
    "tpep_dropoff_datetime": [None, datetime(2300, 1, 1)],
}
# New York DST cases: the first time is in the spring-forward gap, the second is just before it,
# and the third is in the repeated fall-back hour.
_PICKUPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 1, 59, 59, 900000),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 1, 31, 23, 59, 59, 999999),
    datetime(2025, 2, 1),
    datetime(2025, 2, 14, 17, 30),
]
_DURATIONS_SECONDS = [
    0,
    0.2,
    -0.2,
    59,
    600,
    601,
    1800,
    7200,
    86400,
    86400.5,
    86401,
    -3600,
]
_STORAGE_OPTIONS = [
    {"compression": "brotli"},
    {"compression": "lz4", "data_page_version": "2.0"},
    {"use_dictionary": False, "use_byte_stream_split": ["total_amount"]},
    {"use_deprecated_int96_timestamps": True},
]

_LONG_LABEL = "AVISO MUY LARGO " * 50 + "FIN"
_INCIDENT_EDGE_CASES = {
    "fecha": [
        None,
        "",
        " ",
        "31/02/2025",
        "0/1/2025",
        "1/13/2025",
        "1/1/0000",
        "2025-1-5",
        "2025-02-30",
        " 5/1/2025 ",
        "2025-01-05",
        "05/01/2025\n",
        "\t05/01/2025",
        "5/1/25",
        "1/1/0001",
        "9999-12-31",
        "٥/١/٢٠٢٥",
    ],
    "cod_parroquia": [
        None,
        "",
        "10150",
        "01-01-50",
        " 010151",
        "1234",
        "0101500",
        "020250",
        "900151",
        "٠١٠١٥٠",
    ],
    "provincia": [None, "", "SIERRA", "siérra", "Costa"],
    "canton": [
        None,
        " ",
        "VILLA  ÑANDU",
        "villa\tñandú\r\n",
        "Villa Nandu",
        "Villa Ñandú",
    ],
    "parroquia": [None, "Río", "rio", "Güero\x0bAlto", "𝒜"],
    "servicio": [
        None,
        "",
        " atención  médica ",
        "Atención Médica",
        "montaña",
        "Montana",
        "Vías",
        "Sin asignar",
    ],
    "subtipo": [
        None,
        " ",
        "Ruidos",
        "Ruid",
        "Ruudos",
        "Rüido",
        "Ruiño",
        "A",
        "B",
        "AB",
        "𝒜B",
        _LONG_LABEL,
        _LONG_LABEL[1:],
        _LONG_LABEL[:256] + "X" + _LONG_LABEL[256:],
        _LONG_LABEL + "XY",
    ],
    "_dataset_id": [2, 3],
    "_source_encoding": ["cp1252", "latin-1", "UTF-8"],
    "_loaded_at": [LATE],
}


def write_edge_case_inputs(folder: Path) -> str:
    """Write the edge-case input tables to ``folder``. The output is deterministic."""
    rng = Random(7)
    return write_inputs(
        folder,
        trips_raw=_make_trips(rng),
        trip_files=_make_trip_files(),
        trip_load_audit=[
            ("2025-01.parquet", JAN, "v1", 5, "a", EARLY, "LOADED"),
            ("2025-01.parquet", JAN, "v2", 4, "b", LATE, "LOADED"),
            ("2025-01.parquet", JAN, "v0", 6, "b", LATE, "LOADED"),
            ("2025-02.parquet", FEB, "v1", 5, "b", LATE, "FAILED"),
            ("2025-02.parquet", FEB, "v1", 5, "b", LATE, "loaded"),
            ("2025-03.parquet", MAR, "v1", 5, "a", EARLY, "LOADED"),
            ("2025-03.parquet", MAR, "v1", 5, "a", EARLY, "LOADED"),
            ("2025-11.parquet", NOV, "v0", 5, "c", FAR_FUTURE, "LOADED"),
        ],
        trip_codes=[
            ("rate", 7, "Undocumented"),
            ("zone", 5, "Stray"),
            *CATALOGUES["trip_codes"][1:],
        ],
        taxi_zones=CATALOGUES["taxi_zones"][:3],
        incidents_raw=_make_incidents(rng),
        incident_files=_make_incident_files(),
        incident_load_audit=[
            (JAN, 1, "f", "u", "cp1252", 3, 3, "a", EARLY, "LOADED"),
            (JAN, 1, "f", "u", "cp1252", 9, 9, "a", EARLY, "LOADED"),
            (JAN, 2, "f", "u", "cp1252", 9, 0, "b", LATE, "FAILED"),
            (APR, 1, "f", "u", "cp1252", 0, 0, "b", FAR_FUTURE, "LOADED"),
            (APR, 2, "f", "u", "cp1252", 4, 4, "b", LATE, "LOADED"),
        ],
        canton_population=[
            ("0101", "Villa Ñandú", 2025, 64000),
            ("0101", "Zona Ñandú", 2025, 7),
            ("0101", "Villa Ñandú", 2026, None),
            ("0102", "Sin  avisos", 2025, 0),
            ("0303", "Sólo oficial", 2024, 10),
            ("7", "Corto", 2019, 10),
        ],
        population_sheets=[
            (" 101", "Villa Ñandú ", "nandu_h", "VILLA", "h", 2025, 5),
            ("0101", "\tVilla Ñandú", "la_ña_m", "Otro sitio", "m", 2025, 6),
            ("0101", "\tVilla Ñandú", "la_ña_m", "Otro sitio", "m", 2025, 6),
            ("12345", 'San "José", Alto', "JOSE_h", "", "h", 2026, 7),
            ("12345", 'San "José", Alto', "ａｌｔｏ_m", None, "m", 2027, 7),
            ("", " ", "_h", " ", "h", 2022, 1),
        ],
        public_holidays=[
            (date(2022, 12, 31), "Antes"),
            (date(2025, 1, 6), "Reyes"),
            (date(2025, 1, 6), "Ángeles"),
            (date(2025, 1, 7), "Puente"),
            (date(2027, 1, 1), "Después"),
        ],
    )


def _inject_edge_cases(
    rng: Random, row: dict, edge_cases: dict[str, list], rate: float
) -> dict:
    return row | {
        c: rng.choice(values) for c, values in edge_cases.items() if rng.random() < rate
    }


def _make_trips(rng: Random) -> list[dict]:
    rows = [trip()] * 600
    for _ in range(1200):
        pickup = rng.choice(_PICKUPS)
        row = trip(
            pickup.date().replace(day=1) if rng.random() < 0.95 else JAN,
            tpep_pickup_datetime=pickup,
            tpep_dropoff_datetime=pickup
            + timedelta(seconds=rng.choice(_DURATIONS_SECONDS)),
        )
        rows.append(_inject_edge_cases(rng, row, _TRIP_EDGE_CASES, 0.12))
    lineage_cases = {
        "_source_file": ["other.parquet", "a/b/stray.parquet", "x2025-01.parquet"],
        "_loaded_at": [LATE],
        "_ingestion_id": ["second"],
    }
    return [
        (
            row
            if row["_source_period"] == NOV
            else _inject_edge_cases(rng, row, lineage_cases, 0.2)
        )
        for row in rows
    ]


def _make_trip_files() -> list[dict]:
    base_table = trip_table([trip(MAY, total_amount=float(n)) for n in range(5)])
    pickups = base_table["tpep_pickup_datetime"]
    drifted_table = pa.table(
        {
            "airport_fee": [1.0, 2.0, None, None, 5.0],
            "Airport_fee": [None, 7.0, None, 8.0, math.nan],
            "PASSENGER_COUNT": [0.5, -2.5, math.nan, None, 1.4999],
            "tpep_pickup_datetime": pickups.cast(pa.timestamp("ns")),
            "tpep_dropoff_datetime": pickups.cast(pa.timestamp("ms", "UTC")),
            "VendorID": pa.array([1, 2, 3, 4, 5], pa.uint8()),
            "store_and_fwd_flag": pa.array(
                ["Y", "N", "N", None, "Y"]
            ).dictionary_encode(),
            "request_source": pa.nulls(5),
            "extra#1": [9.0] * 5,
        }
    )
    narrow_table = pa.table(
        {
            "payment_type": pa.array([1, 2], pa.int16()),
            "RatecodeID": pa.array([1.5, None], pa.float32()),
            "fare_amount": [3, 4],
            "tpep_pickup_datetime": pickups[:2].cast(pa.timestamp("ms")),
            "a.b `c`": [[1], [2]],
            "exported_at": pickups[:2].cast(pa.timestamp("ns")),
        }
    )
    valid_bytes = parquet_bytes(base_table, row_group_size=2)
    return [
        trip_file(JAN, [trip(), trip(), trip(total_amount=-1.0)]),
        trip_file(FEB, file_bytes=valid_bytes[:-20]),
        trip_file(MAR, [trip(MAR)]),
        trip_file(APR, [trip(APR)], http_status=404),
        trip_file(
            MAY, file_bytes=valid_bytes, etag="", last_modified="Mon, 02 Jun 2025"
        ),
        trip_file(JUN, http_status=500, file_bytes=b""),
        trip_file(JUL, file_bytes=None, etag=None),
        trip_file(NOV, []),
        trip_file(date(2026, 9, 1), [trip()]),
        trip_file(
            MAY, source_file="stray.parquet", file_bytes=parquet_bytes(drifted_table)
        ),
        trip_file(
            MAY, source_file="_año 100%*.pq", file_bytes=parquet_bytes(narrow_table)
        ),
        *(
            trip_file(
                MAY,
                source_file=f"stored-{n}",
                file_bytes=parquet_bytes(base_table, **options),
            )
            for n, options in enumerate(_STORAGE_OPTIONS)
        ),
        trip_file(
            MAY,
            source_file="torn.parquet",
            file_bytes=valid_bytes[:8] + bytes(200) + valid_bytes[208:],
        ),
        trip_file(
            MAY,
            source_file="alien.parquet",
            file_bytes=parquet_bytes(pa.table({"x": [1]})),
        ),
    ]


def _make_incidents(rng: Random) -> list[dict]:
    days = [JAN + timedelta(days=n) for n in range(240)]
    days = [day for day in days if day.month != APR.month]
    rows = [incident(date(2025, 7, 20)) for _ in range(400)]
    rows += [
        _inject_edge_cases(rng, incident(rng.choice(days)), _INCIDENT_EDGE_CASES, 0.3)
        for _ in range(900)
    ]
    tied_names = [
        ("030350", None),
        ("030350", "B"),
        ("040450", "Ñ"),
        ("040450", "Z"),
        ("050550", None),
    ]
    rows += [
        incident(cod_parroquia=code, canton=name, parroquia=name)
        for code, name in tied_names
    ]
    return [*rows, incident(NOV, cod_parroquia=None)]


def _make_incident_files() -> list[dict]:
    scheduled_period = date(2026, 3, 1)
    malformed_csv = (
        f'﻿\r\n \t\r\n{CSV_HEADER};;\r\n1/3/2026;"a;b";"dijo ""sí""";010150; x ;"";5" tubo;y;z\r\n'
        "\r\n;;;\r\n2/3/2026;corto\r\n3/3/2026;a\rb;#c;010150;\\;N; "
    )
    euro_incident = incident(FEB, subtipo="Daño – 5 €")
    return [
        resource("b-tie", JAN, [incident()]),
        resource(
            "a-tie",
            JAN,
            [incident(), incident()],
            resource_name="\tAvisos_202501 (v2) ",
        ),
        resource("older", JAN, [incident()] * 3, created=None, last_modified=""),
        resource(
            "workbook",
            JAN,
            created="2027",
            resource_url="https://portal.example/a.xlsx",
        ),
        resource(
            "euro",
            FEB,
            file_bytes=csv_bytes([euro_incident], "cp1252"),
            resource_url="A.CSV",
        ),
        resource(
            "latin",
            FEB,
            dataset_id=2,
            file_bytes=csv_bytes([euro_incident], "cp1252") + b"\x81",
        ),
        resource(
            "spans",
            MAR,
            [incident(MAR, subtipo='"dos\r\n\nlíneas"')],
            last_modified="2027",
        ),
        resource("spare", MAR, [incident(MAR)]),
        resource("header", APR, dataset_id=3),
        resource("emptied", NOV),
        resource(
            "two/months",
            MAY,
            [incident(MAY)],
            resource_name="A_202505_202506_202505_202513",
        ),
        resource("longer", JUL, [incident(JUL)], resource_name="Avisos_20250701"),
        resource("nameless", JUL, resource_name=None, dataset_id=4),
        resource("no-url", JUL, resource_url=None),
        resource("messy", scheduled_period, file_bytes=malformed_csv.encode()),
        resource("empty", scheduled_period, dataset_id=2, file_bytes=b""),
        resource("unfetched", scheduled_period, dataset_id=3, file_bytes=None),
    ]
