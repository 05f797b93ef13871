"""Read the jobs' input tables from a directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from monthloom.sources.downloads import LISTINGS
from monthloom.sources.filesystem import Location
from monthloom.sources.schemas import INPUT_SCHEMAS

# RFC 4180 with a header; values round-trip unchanged.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With a nullValue that never occurs, an empty field is null but a quoted one is an empty string.
CSV_READ_OPTIONS = CSV_WRITE_OPTIONS | {
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "\0",
}


@dataclass(frozen=True)
class Inputs:
    """Reads ``<folder>/<name>.parquet``, a file or a directory, with its declared schema.

    Declared columns missing from the data are read as nulls, so a schema can evolve without
    rewriting history. A manually maintained lookup table may be ``<name>.csv`` instead, with its
    columns in the declared order; codes declared as strings keep their leading zeros. A file
    listing may be a directory ``<name>`` of downloaded files.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists as Parquet."""
        return Location(self.spark, self.path(name)).exists()

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(INPUT_SCHEMAS[name])
        base_path = f"{self.folder}/{name}"
        if self.has(name):
            return reader.parquet(self.path(name))
        if Location(self.spark, f"{base_path}.csv").exists():
            return reader.options(**CSV_READ_OPTIONS).csv(f"{base_path}.csv")
        if name in LISTINGS and Location(self.spark, base_path).exists():
            return LISTINGS[name](self.spark, base_path)
        raise FileNotFoundError(f"{self.folder} has no input table {name}")
