"""Refresh silver and quarantine tables from a single classification pass over the raw rows."""

from __future__ import annotations

import logging
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from monthloom.errors import QualityError
from monthloom.operators.counts import find_unreconciled_periods
from monthloom.operators.incremental import RawPeriods, find_stale_periods
from monthloom.session import run_concurrently
from monthloom.sources.table import StagedWrite, Table, in_periods

logger = logging.getLogger(__name__)


class Cleaner(Protocol):
    """Cleaning rules for a data source."""

    def digest(self) -> str:
        """Return a fingerprint of all settings that affect the cleaned rows."""

    def split(self, raw: DataFrame, silver: Table) -> tuple[StagedWrite, DataFrame]:
        """Classify raw rows once; return the staged silver rows and the quarantine rows."""


def refresh_cleaned_tables(
    raw: RawPeriods,
    cleaner: Cleaner,
    silver: Table,
    quarantine: Table,
    full_refresh: bool = False,
) -> set[date]:
    """Overwrite and return the periods whose raw rows or cleaning settings changed.

    Both tables are staged first, and neither is committed unless their combined row counts
    reconcile with the raw table.
    """
    settings_digest = cleaner.digest()
    states = {
        period: f"{state}/{settings_digest}" for period, state in raw.states.items()
    }
    stale_periods = find_stale_periods(
        states, silver, quarantine, everything=full_refresh
    )
    logger.info("cleaning %d periods for %s", len(stale_periods), silver.folder)
    if stale_periods or not (silver.exists() and quarantine.exists()):
        raw_rows = raw.rows.filter(in_periods("_source_period", stale_periods))
        staged_silver, rejected_rows = cleaner.split(raw_rows, silver)
        staged_quarantine = quarantine.stage(rejected_rows)
        staged_dfs = silver.read_draft(staged_silver), quarantine.read_draft(
            staged_quarantine
        )
        if unreconciled := find_unreconciled_periods(raw_rows, *staged_dfs).collect():
            raise QualityError(
                f"raw rows differ from silver plus quarantine: {unreconciled}"
            )
        run_concurrently(
            silver.spark,
            lambda: quarantine.replace_periods(
                staged_quarantine, stale_periods, built_from=states
            ),
            lambda: silver.replace_periods(
                staged_silver, stale_periods, built_from=states
            ),
        )
    return stale_periods
