"""Small corpus fixtures for the corpus operator tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from monthloom.session import create_literal_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "rank",
    "offset",
    "range",
    "sha",
    "digest",
    "body",
    "class_id",
    "number",
    "fingerprint",
    "id",
    "count",
    "goes",
    "score",
    "shard",
    "position",
    "places",
    "kind",
    "a.b",
)


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the path to the sample corpus."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def sample_texts(corpus_dir: str) -> dict[int, str]:
    """Return the sample texts, keyed by document id."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def long_text() -> str:
    """Return a multi-megabyte text, large enough to be processed in multiple chunks."""
    return " ".join(f"Word{i * i % 100_003}" for i in range(260_000))


@pytest.fixture(scope="session")
def make_docs(spark: SparkSession) -> Callable[[Sequence[tuple]], DataFrame]:
    """Return a factory that builds a documents DataFrame from ``(id, text[, source])`` tuples.

    The DataFrame includes ``CONFLICTING_COLUMNS`` to expose column name collisions.
    """

    def make_docs_df(rows: Sequence[tuple]) -> DataFrame:
        padded_rows = [(*row, "web")[:3] for row in rows]
        docs_df = create_literal_df(
            spark, padded_rows, "doc_id long, text string, source string"
        )
        return docs_df.selectExpr(
            "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
        )

    return make_docs_df
