"""Incident layers computed on demand from the inputs, for queries that need no warehouse."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from monthloom.operators.checks import Tables
from monthloom.plans.incidents import cleaning, star
from monthloom.plans.incidents.cleaning import CountBy
from monthloom.plans.incidents.coverage import compute_monthly_coverage
from monthloom.plans.incidents.panel import compute_daily_volumes
from monthloom.plans.incidents.star import StarSettings
from monthloom.session import run_concurrently
from monthloom.sources.inputs import Inputs
from monthloom.sources.scratch import materialize

_DAILY_GRAIN = ("source_period", "fecha", "canton_codigo", "servicio_id")


class IncidentViews:
    """Lazily built incident layers. Shared upstream layers are computed only once."""

    def __init__(self, inputs: Inputs, settings: StarSettings = StarSettings()) -> None:
        self.inputs, self.settings = inputs, settings
        self.raw = inputs["incidents_raw"]
        self.services = inputs["incident_services"]
        self.count_by = cleaning.counts_from_raw(self.raw, self.services)

    @cached_property
    def daily_fact(self) -> DataFrame:
        """The fact table aggregated to the grain the panel needs: canton, day and service."""
        counts = self.count_by(*_DAILY_GRAIN)
        return materialize(counts.withColumnRenamed("n_emergencias", "cantidad"))

    @cached_property
    def coverage(self) -> DataFrame:
        """Monthly coverage, computed from the daily fact table to avoid rescanning raw rows."""
        count_by = cleaning.counts_from_totals(self.daily_fact, "cantidad")
        return materialize(self._coverage(count_by))

    def dim_fecha(self) -> DataFrame:
        """Build the date dimension."""
        return self._days(self.coverage)

    def places(self, *extra_columns: str) -> tuple[CountBy, DataFrame]:
        """Return counts by location and ``extra_columns``, plus ``dim_canton``, in one scan."""
        count_by = star.count_by_location(self.count_by, *extra_columns)
        population = self.inputs["canton_population"]
        years = self.settings.population_years
        return count_by, star.dim_canton(count_by, population, years)

    def dim_canton(self) -> DataFrame:
        """Build the canton dimension."""
        _, cantons = self.places()
        return cantons

    def volumes(self) -> DataFrame:
        """Return only the panel's keys and counts, skipping names, date attributes and coverage."""
        official_cantons = self.inputs["canton_population"].select("canton_codigo")
        cantons = (
            self.daily_fact.select("canton_codigo").union(official_cantons).distinct()
        )
        limits = self.settings.calendar, self.settings.max_services
        volumes = compute_daily_volumes(
            self.daily_fact, cantons, self.services, *limits
        )
        return volumes.rows.select("canton_codigo", "fecha", "n_emergencias")

    def panel_sources(self) -> Tables:
        """Build the panel's source fact table and three dimensions in one scan."""
        count_by, cantons = self.places(*_DAILY_GRAIN)
        cantons, days = run_concurrently(
            self.inputs.spark,
            lambda: materialize(cantons),
            lambda: materialize(self._days(self._coverage(count_by))),
        )
        return {
            "fact": count_by(*_DAILY_GRAIN).withColumnRenamed(
                "n_emergencias", "cantidad"
            ),
            "dim_canton": cantons,
            "dim_fecha": days,
            "dim_servicio": star.dim_servicio(self.services),
        }

    def layers(self) -> Tables:
        """Return the tables for quality checks, with silver pruned to what the fact table needs."""
        valid_rows = cleaning.silver(self.raw, self.services)
        required_columns = [
            column
            for column in valid_rows.columns
            if column in (*star.FACT_COLUMNS, "subtipo")
        ]
        (location_counts, cantons), silver = run_concurrently(
            self.inputs.spark,
            lambda: self.places(*star.PARISH_COLUMNS),
            lambda: materialize(valid_rows.select(*required_columns)),
        )
        count_by = cleaning.counts_from_silver(silver)
        coverage = self._coverage(count_by)
        return {
            "raw": self.raw,
            "audit": self.inputs["incident_load_audit"],
            "silver": silver,
            "quarantine": cleaning.quarantine(self.raw, self.services),
            "coverage": coverage,
            "fact": star.incident_fact(silver),
            "dim_fecha": self._days(coverage),
            "dim_canton": cantons,
            "dim_parroquia": star.dim_parroquia(location_counts, cantons),
            "dim_servicio": star.dim_servicio(self.services),
            "dim_tipo_emergencia": star.dim_tipo_emergencia(count_by, self.services),
        }

    def _coverage(self, count_by: CountBy) -> DataFrame:
        return compute_monthly_coverage(count_by, self.services, self.settings.coverage)

    def _days(self, coverage: DataFrame) -> DataFrame:
        return star.dim_fecha(
            self.inputs["public_holidays"], coverage, self.settings.calendar
        )
