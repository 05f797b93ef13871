"""Slow, pure-Python reference implementations of the Spark file readers and load jobs."""

from __future__ import annotations

import io
import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from monthloom.plans.incidents.sql import INCIDENT_RESOURCES_RESOLVE
from monthloom.plans.trips.sql import TRIP_FILES_PLAN
from monthloom.sources.schemas import INCIDENT_SOURCE_COLUMNS, TRIP_SOURCE_COLUMNS
from tests.builders import LATE
from tests.support import run_sql, stored

NEW_LOAD = {"_loaded_at": LATE, "_ingestion_id": "this load"}


def open_parquet(content: bytes | None) -> pa.Table | None:
    """Read Parquet bytes into a table, or return None if they are missing or corrupt."""
    try:
        return pq.ParquetFile(io.BytesIO(content or b"")).read()
    except (pa.ArrowException, OSError):
        return None


def read_trip_file(content: bytes | None) -> list[dict] | None:
    """Return the file's rows conformed to the declared schema, or None if it is unreadable."""
    table = open_parquet(content)
    if table is None:
        return None
    return [
        {
            name: _declared_value(row, name, dtype)
            for name, dtype in TRIP_SOURCE_COLUMNS.items()
        }
        for row in table.to_pylist()
    ]


def _declared_value(row: dict, name: str, dtype: str) -> object:
    values = (row[column] for column in sorted(row) if column.lower() == name)
    value = next((value for value in values if value is not None), None)
    if isinstance(value, datetime):
        return datetime.combine(value.date(), value.time())
    if isinstance(value, float) and dtype == "bigint":
        return (
            int(Decimal(value).quantize(1, ROUND_HALF_UP))
            if math.isfinite(value)
            else None
        )
    return float(value) if value is not None and dtype == "double" else value


def load_trips(data_dir: str) -> tuple[list[dict], dict[str, str]]:
    """Return the expected raw trips after a load, and the version of each loaded file."""
    plan = run_sql(TRIP_FILES_PLAN, data_dir).to_pylist()
    to_load = {
        row["source_file"]: row["version"]
        for row in plan
        if row["decision"] == "loaded"
    }
    raw_rows, loaded_versions = stored(data_dir, "trips_raw"), {}
    for file in stored(data_dir, "trip_files"):
        name, rows = file["source_file"], read_trip_file(file["file_bytes"])
        if name in to_load and rows is not None:
            lineage = {
                "_source_file": name,
                "_source_period": file["source_period"],
            } | NEW_LOAD
            raw_rows = [
                row for row in raw_rows if row["_source_file"].split("/")[-1] != name
            ]
            raw_rows += [row | lineage for row in rows]
            loaded_versions[name] = to_load[name]
    return raw_rows, loaded_versions


class CsvFile(NamedTuple):
    """The result of parsing an incident CSV file."""

    encoding: str
    data_lines: int
    records: list[tuple]

    @property
    def complete(self) -> bool:
        return self.data_lines == len(self.records)


def read_csv_file(content: bytes) -> CsvFile:
    """Decode and parse an incident file one character at a time."""
    for encoding in ("utf-8-sig", "cp1252", "latin-1"):
        try:
            text = content.removeprefix(b"\xef\xbb\xbf").decode(
                encoding.removesuffix("-sig")
            )
            break
        except UnicodeDecodeError:
            continue
    lines = [
        line for line in text.replace("\r\n", "\n").split("\n") if line.strip(" \t")
    ]
    num_columns = len(INCIDENT_SOURCE_COLUMNS)
    records = [
        tuple(field or None for field in (fields + [""] * num_columns)[:num_columns])
        for fields in _split_records(text)[1:]
    ]
    return CsvFile(encoding, len(lines) - 1, records)


def _split_records(text: str) -> list[list[str]]:
    records = []
    fields = [""]
    in_quotes = False
    record_start = 0
    pos = 0
    while pos <= len(text):
        char = text[pos : pos + 1]
        pair = text[pos : pos + 2]
        if in_quotes and pair == '""':
            fields[-1] += '"'
            pos += 1
        elif char == '"' and (in_quotes or pos == record_start or text[pos - 1] == ";"):
            in_quotes = not in_quotes
        elif not in_quotes and (char in ("", "\n") or pair == "\r\n"):
            if text[record_start:pos].strip(" \t"):
                records.append(fields)
            pos += pair == "\r\n"
            fields, record_start = [""], pos + 1
        elif not in_quotes and char == ";":
            fields.append("")
        else:
            fields[-1] += char
        pos += 1
    return records


def csv_files(data_dir: str) -> dict[str, CsvFile]:
    """Parse every downloaded CSV in ``incident_files``, keyed by resource id."""
    return {
        row["resource_id"]: read_csv_file(row["file_bytes"])
        for row in stored(data_dir, "incident_files")
        if row["file_bytes"] is not None
        and (row["resource_url"] or "").lower().endswith(".csv")
    }


def load_incidents(data_dir: str) -> tuple[list[dict], set[tuple]]:
    """Return the expected raw incidents after a backfill, and the loaded (dataset, month) keys."""
    files, raw_rows, loaded_keys = (
        csv_files(data_dir),
        stored(data_dir, "incidents_raw"),
        set(),
    )
    for resource in run_sql(INCIDENT_RESOURCES_RESOLVE, data_dir).to_pylist():
        file = files.get(resource["resource_id"])
        key = (resource["dataset_id"], resource["source_period"])
        if file is None or not file.complete:
            continue
        lineage = NEW_LOAD | {
            "_dataset_id": resource["dataset_id"],
            "_source_period": resource["source_period"],
            "_source_file": resource["resource_name"],
            "_source_url": resource["resource_url"],
            "_source_encoding": file.encoding,
        }
        raw_rows = [
            row
            for row in raw_rows
            if (row["_dataset_id"], row["_source_period"]) != key
        ]
        raw_rows += [
            dict(
                zip(INCIDENT_SOURCE_COLUMNS, record),
                _source_row_number=row_number,
                **lineage,
            )
            for row_number, record in enumerate(file.records, 1)
        ]
        loaded_keys.add(key)
    return raw_rows, loaded_keys
