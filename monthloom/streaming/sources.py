"""Streaming sources for the input tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from monthloom.sources.inputs import Inputs
from monthloom.sources.schemas import INPUT_SCHEMAS
from monthloom.sources.scratch import new_scratch_folder


def read_file_stream(
    spark: SparkSession,
    table_name: str,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the input schema of ``table_name``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(inputs: Inputs, table_name: str, num_batches: int = 3) -> DataFrame:
    """Replay an input table in roughly ``num_batches`` micro-batches, as in a backfill.

    A table with enough files is read in place. Otherwise it is first split into smaller files in
    a scratch folder.
    """
    spark = inputs.spark
    df = inputs[table_name]
    folder = inputs.path(table_name)
    if len(df.inputFiles()) < max(num_batches, 2):
        folder = f"{new_scratch_folder(spark, 'replay')}/{table_name}"
        rows_per_file = math.ceil(
            df.count() / (num_batches * spark.sparkContext.defaultParallelism)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        df = spark.read.schema(df.schema).parquet(folder)
    return read_file_stream(
        spark, table_name, folder, math.ceil(len(df.inputFiles()) / num_batches)
    )
