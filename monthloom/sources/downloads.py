"""Build file listings from a download folder when no publisher listing is available.

Files are versioned by modification time, so replacing a file causes it to be reloaded. File
content is read lazily, only by the steps that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files whose names end in ``YYYY-MM.parquet`` as published trip files."""
    month_expr = r"regexp_extract(name, r'([0-9]{4}-[0-9]{2})\.parquet\z')"
    listing = _files(spark, folder).selectExpr(
        "name AS source_file",
        f"try_cast({month_expr} AS date) AS source_period",
        "200 AS http_status",
        "concat(modified, '/', length) AS etag",
        "modified AS last_modified",
        "content AS file_bytes",
    )
    return listing.filter("source_period IS NOT NULL")


def incident_files(spark: SparkSession, folder: str, dataset_id: int = 1) -> DataFrame:
    """List the files as resources of one dataset; file names should contain ``_YYYYMM``."""
    return _files(spark, folder).selectExpr(
        "name AS resource_id",
        f"{dataset_id}L AS dataset_id",
        "name AS resource_name",
        "path AS resource_url",
        "string(NULL) AS format_label",
        "modified AS created",
        "modified AS last_modified",
        "content AS file_bytes",
    )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .selectExpr(
            "*",
            "substring_index(path, '/', -1) AS name",
            "lpad(string(unix_millis(modificationTime)), 16, '0') AS modified",
        )
    )


LISTINGS = {"trip_files": trip_files, "incident_files": incident_files}
