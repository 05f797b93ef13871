"""Incremental processing: detect stale periods and replace rows by key within a period.

Each derived table records the state of its source periods and the settings it was built with.
Comparing these with the current values detects new, reloaded, partially deleted and dropped
periods. Tables are tracked independently, so the next run completes one interrupted between tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.sizing import broadcast_if_small
from monthloom.sources.table import Table

logger = logging.getLogger(__name__)

PeriodStates = Mapping[str, str]


@dataclass(frozen=True)
class RawPeriods:
    """Raw rows with a fingerprint per period that changes whenever the period is loaded."""

    rows: DataFrame
    states: PeriodStates

    @classmethod
    def stored(cls, table: Table) -> RawPeriods:
        """Build from a raw warehouse table, using states recorded at load time to avoid a scan."""
        return cls(table.read(), table.revisions())

    @classmethod
    def scanned(cls, df: DataFrame) -> RawPeriods:
        """Build from external raw data, fingerprinting each period's row count and load times."""
        checksum_sql = "sum(pmod(xxhash64(_loaded_at), 1000003))"
        state_expr = F.expr(
            f"concat_ws('/', count(*), unix_micros(max(_loaded_at)), {checksum_sql})"
        )
        period_states = df.groupBy("_source_period").agg(state_expr).collect()
        return cls(df, {str(period): state for period, state in period_states})


def compute_settings_digest(catalogue_df: DataFrame, *thresholds: float) -> str:
    """Return a fingerprint of the catalogue rows and thresholds for change detection."""
    checksum = catalogue_df.selectExpr("sum(CAST(xxhash64(*) AS decimal(20)))").first()[
        0
    ]
    return "/".join(map(str, [checksum, *map(float, thresholds)]))


def find_stale_periods(
    states: PeriodStates, *tables: Table, everything: bool = False
) -> set[date]:
    """Return periods where any table is out of sync with ``states``, or all if ``everything``."""
    return {
        date.fromisoformat(period)
        for stored_states in (
            table.properties().get("built_from", {}) for table in tables
        )
        for period in {*stored_states, *states}
        if everything or stored_states.get(period) != states.get(period)
    }


def refresh_table(
    table: Table, source: Table, transform: Callable[[DataFrame], DataFrame]
) -> set[date]:
    """Rebuild and return the periods in which ``table`` is out of sync with ``source``."""
    states = source.revisions()
    periods = find_stale_periods(states, table)
    logger.info("refreshing %d periods of %s", len(periods), table.folder)
    if periods or not table.exists():
        table.replace_periods(
            transform(source.read(periods)), periods, built_from=states
        )
    return periods


def collect_distinct_periods(df: DataFrame, column: str) -> set[date]:
    """Collect a column's distinct periods. Calendar periods are few enough to fit on the driver."""
    return {period for (period,) in df.select(column).distinct().collect()}


def replace_groups(
    table: Table, df: DataFrame, keys_df: DataFrame, **properties: Any
) -> None:
    """Atomically delete the stored rows that match ``keys_df`` and insert ``df``.

    ``keys_df`` holds key columns of the table, including its period column. A key with no rows in
    ``df`` is simply deleted. Only the Parquet files containing matching rows are rewritten.

    New rows are rebalanced by period, with large periods split across partitions. Otherwise each
    task reading a few source files would write a small file to every period, slowing later scans.
    """
    df = df.hint("rebalance", table.period_column)
    periods = collect_distinct_periods(keys_df, table.period_column)
    keys_df = broadcast_if_small(keys_df)
    if files := table.files_holding(keys_df, periods):
        unmatched_df = table.read_files(files).join(
            keys_df, keys_df.columns, "left_anti"
        )
        df = df.unionByName(unmatched_df, allowMissingColumns=True)
    table.replace_files(df, files, periods, **properties)
