"""Queries that replay a full input table through each streaming job and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthloom.operators.counts import sum_by_keys
from monthloom.plans.incidents.ingest import DATASET_MONTH_KEYS, DEFAULT_MONTHS
from monthloom.plans.trips.cleaning import TripCleaner
from monthloom.sources.inputs import Inputs
from monthloom.streaming import incidents, trips
from monthloom.streaming.sinks import run_available_now
from monthloom.streaming.sources import replay
from monthloom.streaming.warehouse import StreamWarehouse


def trips_stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the trip stream and return row counts and revenue per period and outcome."""
    inputs = Inputs(spark, data_dir)
    warehouse = StreamWarehouse(spark)
    cleaner = TripCleaner.from_inputs(inputs)
    run_available_now(
        trips.clean_trips(replay(inputs, "trips_raw"), cleaner, warehouse)
    )
    select_exprs = ["source_period", "1L AS n_rows", "total_amount"]
    return sum_by_keys(
        ["source_period", "outcome"],
        warehouse.trips_silver.read().selectExpr("'valid' AS outcome", *select_exprs),
        warehouse.trips_quarantine.read().selectExpr(
            "rejection_reason AS outcome", *select_exprs
        ),
    )


def trips_stream_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone in one-hour windows that slide every 30 minutes."""
    inputs = Inputs(spark, data_dir)
    warehouse = StreamWarehouse(spark)
    run_available_now(trips.count_zone_windows(replay(inputs, "trips_raw"), warehouse))
    return warehouse.zone_windows.read().drop("month")


def incident_files_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incident file stream and return the version and row count per dataset and month."""
    inputs = Inputs(spark, data_dir)
    warehouse = StreamWarehouse(spark)
    run_available_now(
        incidents.load_files(
            replay(inputs, "incident_files"), warehouse, DEFAULT_MONTHS
        )
    )
    counts_df = (
        warehouse.incidents_raw.read().groupBy("_dataset_id", "_source_period").count()
    )
    return (
        incidents.held_versions(warehouse)
        .select(*DATASET_MONTH_KEYS, "resource_id", "source_encoding")
        .join(counts_df.toDF(*DATASET_MONTH_KEYS, "n_rows"), DATASET_MONTH_KEYS, "left")
        .fillna({"n_rows": 0})
    )


def incidents_stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid incidents per canton, day and service, and quarantine rejected rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = StreamWarehouse(spark)
    raw_df = replay(inputs, "incidents_raw")
    services_df = inputs["incident_services"]
    run_available_now(incidents.count_daily(raw_df, services_df, warehouse))
    return warehouse.daily_counts.read().drop("month")


def incidents_stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a canton's incident count spikes above its trailing 28-day mean."""
    inputs = Inputs(spark, data_dir)
    warehouse = StreamWarehouse(spark)
    raw_df = replay(inputs, "incidents_raw")
    services_df = inputs["incident_services"]
    run_available_now(incidents.alert_on_spikes(raw_df, services_df, warehouse))
    return warehouse.spike_alerts.read()
