"""Helpers for comparing corpus results with reference SQL and inspecting physical plans."""

from __future__ import annotations

import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support import assert_rows, collect_tuples


def assert_matches_sql(actual_df: DataFrame, sql: str, corpus_dir: str) -> None:
    """Assert that the columns and rows match the result of ``sql`` on the corpus in DuckDB."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    assert actual_df.columns == expected.column_names
    assert_rows(actual_df, collect_tuples(expected))


def find_in_plan(df: DataFrame, pattern: str) -> list[str]:
    """Return all regex matches of ``pattern`` in the physical plan."""
    return re.findall(pattern, df._jdf.queryExecution().executedPlan().toString())
