"""Warehouse table definitions for the incident job."""

from __future__ import annotations

from pyspark.sql import SparkSession

from monthloom.sources.warehouse import StoredTables, Warehouse

DIMENSIONS = (
    "dim_fecha",
    "dim_canton",
    "dim_parroquia",
    "dim_servicio",
    "dim_tipo_emergencia",
)


class IncidentWarehouse(Warehouse):
    """Raw, audit, cleaned, star schema, panel and validation log tables for incidents."""

    CONTINUED = ("incidents_raw", "incident_load_audit")

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.raw = self.declare("incidents_raw", "_source_period")
        self.audit = self.declare("incident_load_audit")
        self.load_report = self.declare("incident_load_report")
        self.held_versions = self.declare("incident_held_versions")
        self.silver = self.declare("incidents_silver", "source_period")
        self.quarantine = self.declare("incidents_quarantine", "source_period")
        self.coverage = self.declare("incidents_coverage")
        self.fact = self.declare("incidents_fact", "source_period")
        self.dimensions = {name: self.declare(name) for name in DIMENSIONS}
        self.check_log = self.declare("incident_check_log")
        self.panel = self.declare("canton_day_panel")
        self.panel_log = self.declare("panel_validation_log")

    def layers(self) -> StoredTables:
        """Return the stored tables, keyed by the names used in the quality checks and the panel."""
        return StoredTables(
            raw=self.raw,
            audit=self.audit,
            silver=self.silver,
            quarantine=self.quarantine,
            coverage=self.coverage,
            fact=self.fact,
            **self.dimensions,
        )
