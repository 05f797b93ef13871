"""Population job and report entry points, each taking a Spark session and an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthloom.plans.population import sheets
from monthloom.sources.inputs import Inputs


def population_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly canton population CSV and publish it if the sheets pass validation."""
    warehouse = sheets.PopulationWarehouse(spark)
    return sheets.build(
        Inputs(spark, data_dir)["population_sheets"], warehouse, strict=False
    )


def population_sheet_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheets whose name or title does not match their assigned canton."""
    return sheets.label_mismatches(Inputs(spark, data_dir)["population_sheets"])
