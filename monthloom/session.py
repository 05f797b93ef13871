"""SparkSession creation and utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Results never depend on these settings; any session can run the library.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing each column expression's Python call site dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates several hundred classes; cache evictions force recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the INT96 default, this encoding keeps statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # These tables hold about 100,000 rows per megabyte, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    # Listing up to five years of monthly partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
}

# Stack of previous values for each overridden setting: one per active context, oldest first.
_original_conf_values: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_override_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("monthloom").config(
        map=_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, conf_key: str, value: int) -> Iterator[None]:
    """Temporarily override a Spark setting. The setting must not affect query results.

    Contexts may overlap across threads. The last one to exit restores the original value.
    """
    with _conf_override_lock:
        saved_values = _original_conf_values.setdefault((spark, conf_key), [])
        saved_values.append(spark.conf.get(conf_key, None))
        spark.conf.set(conf_key, value)
    try:
        yield
    finally:
        with _conf_override_lock:
            previous_value = saved_values.pop()
            if not saved_values:
                del _original_conf_values[spark, conf_key]
                if previous_value is None:
                    spark.conf.unset(conf_key)
                else:
                    spark.conf.set(conf_key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small jobs, such as writing a dimension, use the cores that a large job leaves idle.
    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
