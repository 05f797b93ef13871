"""Manage the tables stored in a warehouse directory."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from monthloom.session import create_literal_df, run_concurrently
from monthloom.sources.inputs import Inputs
from monthloom.sources.schemas import INPUT_SCHEMAS
from monthloom.sources.scratch import new_scratch_folder
from monthloom.sources.table import Table


class StoredTables(Mapping[str, DataFrame]):
    """A lazily loaded mapping from table names to their current contents."""

    def __init__(self, **tables: Table) -> None:
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name].read()

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


class Warehouse:
    """A collection of tables under ``folder``, which defaults to a new scratch directory.

    Each job subclasses this to declare its tables in one place.
    """

    # Tables that are seeded with any history already present in the inputs.
    CONTINUED: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_folder(spark, "warehouse")
        self.tables: dict[str, Table] = {}

    def declare(
        self, name: str, period_column: str | None = None, file_format: str = "parquet"
    ) -> Table:
        """Register a table in the warehouse. Nothing is stored until a job writes to it."""
        self.tables[name] = Table(
            self.spark, f"{self.folder}/{name}", period_column, file_format
        )
        return self.tables[name]

    def start_from(self, inputs: Inputs) -> Self:
        """Seed missing ``CONTINUED`` tables from inputs of the same name, or create them empty."""
        self.overwrite_all(
            {
                name: (
                    inputs[name]
                    if inputs.has(name)
                    else create_literal_df(self.spark, [], INPUT_SCHEMAS[name])
                )
                for name in self.CONTINUED
                if not self.tables[name].exists()
            }
        )
        return self

    def overwrite_all(self, dataframes: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        writes = (
            partial(self.tables[name].overwrite, df) for name, df in dataframes.items()
        )
        run_concurrently(self.spark, *writes)

    def register_views(self) -> list[str]:
        """Register every existing table as a temporary view and return the view names."""
        table_names = [name for name, table in self.tables.items() if table.exists()]
        for name in table_names:
            self.tables[name].read().createOrReplaceTempView(name)
        return table_names
