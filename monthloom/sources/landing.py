"""Write fetched files to a landing directory where Spark's file readers can split and scan them.

Files are repartitioned by name across all cores to avoid skew, since a few input splits of a
listing may contain all its bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthloom.shipping import ship_library

FileVisitor = Callable[[str, pa.Buffer], Iterable[dict]]


def for_each_file(
    files_df: DataFrame, visitor: FileVisitor, output_ddl: str
) -> DataFrame:
    """Call ``visitor(key, content)`` on the executors for every file with non-null ``file_bytes``.

    The first column of ``files_df`` is the key, a string that uniquely identifies the file. The
    result has one row per dict yielded by ``visitor``, with the columns of ``files_df`` except
    ``file_bytes``, followed by those in ``output_ddl``.
    """
    spark = files_df.sparkSession
    key_column = files_df.columns[0]
    ship_library(spark)
    schema = StructType(
        [*files_df.drop("file_bytes").schema, *StructType.fromDDL(output_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata_rows = batch.drop_columns("file_bytes").to_pylist()
            rows = [
                metadata | row
                for metadata, content in zip(metadata_rows, batch["file_bytes"])
                for row in visitor(metadata[key_column], content.as_buffer())
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    fetched_df = files_df.where("file_bytes IS NOT NULL")
    repartitioned_df = fetched_df.repartition(
        spark.sparkContext.defaultParallelism, key_column
    )
    return repartitioned_df.mapInArrow(process_batches, schema)


def safe_file_name(key: str) -> str:
    """Hash ``key`` into a file name, so publisher-supplied names never become part of a path."""
    return hashlib.sha256(key.encode()).hexdigest()[:32]


def write_file(directory: str, name: str, content: pa.Buffer | memoryview) -> None:
    """Write a file atomically from a task, so a retried or lost task leaves no partial output."""
    fs, path = FileSystem.from_uri(
        quote(directory.replace("s3a://", "s3://", 1), safe="/:@")
    )
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, f"{path}/{name}")
