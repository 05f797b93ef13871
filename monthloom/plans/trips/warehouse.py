"""Warehouse table definitions for the trip job."""

from __future__ import annotations

from pyspark.sql import SparkSession

from monthloom.sources.warehouse import StoredTables, Warehouse

DIMENSIONS = (
    "dim_date",
    "dim_time",
    "dim_location",
    "dim_vendor",
    "dim_payment_type",
    "dim_rate_code",
)


class TripWarehouse(Warehouse):
    """Raw, silver, quarantine and star schema tables, plus the load and quality check logs."""

    CONTINUED = ("trips_raw", "trip_load_audit")

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.raw = self.declare("trips_raw", "_source_period")
        self.audit = self.declare("trip_load_audit")
        self.load_report = self.declare("trip_load_report")
        self.inherited_files = self.declare("trip_inherited_files")
        self.silver = self.declare("trips_silver", "source_period")
        self.quarantine = self.declare("trips_quarantine", "source_period")
        self.fact = self.declare("trips_fact", "source_period")
        self.dimensions = {name: self.declare(name) for name in DIMENSIONS}
        self.check_log = self.declare("trip_check_log")

    def layers(self) -> StoredTables:
        """Return the stored tables, keyed by the names used in data quality checks."""
        return StoredTables(
            raw=self.raw,
            silver=self.silver,
            quarantine=self.quarantine,
            fact=self.fact,
            **self.dimensions,
        )
