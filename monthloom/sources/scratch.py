"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from monthloom.sources.filesystem import Location

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_folder_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A session on one machine may leave the setting out and gets a temporary folder, which is
    removed when Python exits. A cluster must name one.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            sc.setCheckpointDir(configured_dir or _local_folder(sc.master))
    return sc.getCheckpointDir()


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="monthloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory that lasts until the application exits, for files backing DataFrames."""
    return Location(spark, shared_folder(spark)).session_subfolder(prefix).uri


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new directory that is deleted when the context exits."""
    with Location(spark, shared_folder(spark)).temporary_subfolder(prefix) as temp_dir:
        yield temp_dir.uri


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, preserving partitioning and order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and read it back.

    Unlike a checkpoint, the result has accurate size statistics. Spark can then choose a broadcast
    join at planning time and avoid needlessly shuffling the other side.
    """
    spark = df.sparkSession
    path = path or f"{new_scratch_folder(spark, 'materialized')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
