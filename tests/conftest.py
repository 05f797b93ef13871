"""Shared fixtures for the Spark session, input folders and query results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from monthloom.commands import QUERIES
from monthloom.session import build_session
from monthloom.sources.inputs import Inputs
from tests.awkward import write_edge_case_inputs
from tests.builders import write_inputs


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a DST time zone, to catch results that depend on the time zone.

    Failed tasks are retried, as they would be on a cluster.
    """
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the input folders of the edge-case and realistic sample datasets."""
    return {
        "awkward": write_edge_case_inputs(tmp_path_factory.mktemp("awkward")),
        "sample": str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")),
    }


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request: pytest.FixtureRequest, data_dirs: dict[str, str]) -> str:
    """Parametrize a test over both input folders."""
    return data_dirs[request.param]


@pytest.fixture(scope="session", autouse=True)
def started_queries(
    request: pytest.FixtureRequest, spark: SparkSession, data_dirs: dict[str, str]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected tests' queries up front, as running them serially leaves cores idle."""

    def run_query(query: str, data_dir: str) -> pa.Table:
        return QUERIES[query](spark, data_dir).toArrow()

    query_keys = dict.fromkeys(
        (test.callspec.params["query"], data_dirs[test.callspec.params["data_dir"]])
        for test in request.session.items
        if "result" in test.fixturenames
    )
    pool = ThreadPoolExecutor(3)
    yield {key: pool.submit(run_query, *key) for key in query_keys}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    started_queries: dict[tuple[str, str], Future], query: str, data_dir: str
) -> pa.Table:
    """Return the result of the query selected by ``parametrize_queries``."""
    return started_queries[query, data_dir].result()


@pytest.fixture
def make_inputs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Inputs]:
    """Return a factory that builds ``Inputs`` from rows keyed by table name."""
    return lambda **tables: Inputs(
        spark, write_inputs(tmp_path_factory.mktemp("inputs"), **tables)
    )
