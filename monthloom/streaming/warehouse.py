"""Table definitions for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from monthloom.sources.warehouse import Warehouse


class StreamWarehouse(Warehouse):
    """Streaming tables, prefixed with ``live_`` so they can share a folder with batch tables."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.trips_silver = self.declare("live_trips_silver", "source_period")
        self.trips_quarantine = self.declare("live_trips_quarantine", "source_period")
        self.zone_windows = self.declare("live_zone_windows", "month")
        self.incidents_raw = self.declare("live_incidents_raw", "_source_period")
        self.incident_file_log = self.declare("live_incident_file_log", "source_period")
        self.incidents_quarantine = self.declare(
            "live_incidents_quarantine", "source_period"
        )
        self.daily_counts = self.declare("live_daily_counts", "month")
        self.daily_totals = self.declare("live_daily_totals", "month")
        self.spike_alerts = self.declare("live_spike_alerts")
