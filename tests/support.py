"""Test helpers for running queries, injecting failures and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from decimal import Decimal
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from monthloom.sources.schemas import INPUT_SCHEMAS
from monthloom.sources.table import Table
from tests.plain_cleaning import clean_incidents, clean_trips


class Interrupted(Exception):
    """Raised to simulate a job being killed."""


def fail_before_commit(table: Table) -> AbstractContextManager:
    """Patch ``table`` so that a job fails after writing its files but before committing them."""
    return patch.object(table, "_swap", side_effect=Interrupted)


def parametrize_queries(*queries: str) -> pytest.MarkDecorator:
    """Parametrize a test to receive each named query's ``result`` for each ``data_dir``."""
    return pytest.mark.parametrize("query", queries)


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@cache
def cleaned_trips(data_dir: str) -> pa.Table:
    """Clean the raw trips in ``data_dir`` with the Python reference implementation."""
    return clean_trips(
        *(stored(data_dir, n) for n in ("trips_raw", "trip_codes", "taxi_zones"))
    )


@cache
def cleaned_incidents(data_dir: str) -> pa.Table:
    """Clean the raw incidents in ``data_dir`` with the Python reference implementation."""
    return clean_incidents(
        stored(data_dir, "incidents_raw"), stored(data_dir, "incident_services")
    )


def run_sql(sql: str, data_dir: str, **views: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the input tables of ``data_dir``, their cleaned rows and ``views``."""
    cleaners = {"cleaned_trips": cleaned_trips, "cleaned_incidents": cleaned_incidents}
    views |= {name: clean(data_dir) for name, clean in cleaners.items() if name in sql}
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        for name, table in views.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples. Row order is not guaranteed."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within a small floating-point tolerance."""
    actual_counts = Counter(collect_tuples(actual))
    expected_counts = Counter(map(tuple, expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(missing), f"surplus: {extra[:3]}, missing: {missing[:3]}"
    for left, right in zip(extra, missing):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, sql: str, data_dir: str, **views: pa.Table
) -> None:
    """Assert that ``actual`` has the same columns and rows as the SQL query result."""
    expected = run_sql(sql, data_dir, **views)
    assert actual.schema.names == expected.column_names
    assert_rows(actual, collect_tuples(expected))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other


def _sort_key(row: tuple) -> list[str]:
    numeric_types = (int, float, Decimal)
    return [
        f"{float(v) + 0.0:.9e}" if isinstance(v, numeric_types) else str(v) for v in row
    ]
