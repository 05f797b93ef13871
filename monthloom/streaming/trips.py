"""Streaming jobs for raw trips. Each function returns a writer that is ready to start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from monthloom.operators.incremental import collect_distinct_periods
from monthloom.plans.trips.cleaning import ZONES, TripCleaner
from monthloom.streaming.sinks import (
    append_once,
    create_table_writer,
    upsert_counts_once,
)
from monthloom.streaming.warehouse import StreamWarehouse


def clean_trips(
    raw_df: DataFrame, cleaner: TripCleaner, warehouse: StreamWarehouse
) -> DataStreamWriter:
    """Append valid trips to silver, and rejected trips to quarantine with a rejection reason.

    The silver table serves as the deduplication state: each batch is checked against the existing
    keys in its month partitions, so duplicates are detected no matter how late they arrive.
    """
    silver = warehouse.trips_silver
    quarantine = warehouse.trips_quarantine

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        periods = collect_distinct_periods(batch_df, "_source_period")
        existing_df = silver.read(periods) if silver.exists() else None
        valid, rejected = cleaner.split(batch_df, silver, existing_df)
        # Commit silver last so that a retried batch is never deduplicated against its own rows.
        append_once(quarantine, rejected, batch_id)
        append_once(silver, valid, batch_id)

    return create_table_writer(raw_df, silver, write_batch)


def count_zone_windows(
    raw_df: DataFrame,
    warehouse: StreamWarehouse,
    window_duration: str = "60 minutes",
    slide_duration: str = "30 minutes",
) -> DataStreamWriter:
    """Maintain pickup counts per zone over sliding windows in local time.

    Reversals (negative totals) and pickups outside their source period are excluded.
    """
    table = warehouse.zone_windows
    pickups_df = (
        raw_df.filter("trunc(tpep_pickup_datetime, 'month') = _source_period")
        .filter("(total_amount < 0) IS NOT TRUE")
        .withColumn(
            "window", F.window("tpep_pickup_datetime", window_duration, slide_duration)
        )
        .selectExpr(
            f"coalesce(pulocationid, {ZONES.unknown_member}) AS location_id",
            "window.start AS window_start",
            "window.end AS window_end",
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(*batch_df.columns).agg(
            F.expr("count(*) AS n_trips")
        )
        upsert_counts_once(
            table, counts_df, "window_start", ["location_id", "window_end"], batch_id
        )

    return create_table_writer(pickups_df, table, write_batch)
