"""Entry points for trip jobs and reports, each taking a Spark session and an input directory.

Jobs that write use a fresh scratch warehouse and never modify the inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthloom.functions.text import file_name
from monthloom.operators.checks import Check, run_checks
from monthloom.operators.counts import count_by_keys
from monthloom.operators.incremental import RawPeriods
from monthloom.plans.gates import QualityGate
from monthloom.plans.trips import ingest, job, profile, quality, reports, star
from monthloom.plans.trips.cleaning import TripCleaner
from monthloom.plans.trips.warehouse import TripWarehouse
from monthloom.sizing import broadcast_if_small
from monthloom.sources.inputs import Inputs
from monthloom.sources.parquet_files import land_parquet
from monthloom.sources.schemas import TRIP_FILE_COLUMNS, TRIP_SOURCE_COLUMNS
from monthloom.sources.scratch import materialize, new_scratch_folder


def trips_elt_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full trip job, logging failed checks without stopping, and summarize each period."""
    inputs = Inputs(spark, data_dir)
    warehouse = TripWarehouse(spark)
    return job.run(inputs, warehouse, stop_on_failure=False, fail_on_server_error=False)


def trips_unchanged_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full trip job twice and report how many files and periods each run processed."""
    inputs = Inputs(spark, data_dir)
    folder = TripWarehouse(spark).folder
    first, second = (
        job.run_with_summary(inputs, TripWarehouse(spark, folder)) for _ in range(2)
    )
    return first.selectExpr("1 AS run", "*").union(second.selectExpr("2 AS run", "*"))


def trips_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new and republished files and return the raw table with newly loaded rows flagged."""
    inputs = Inputs(spark, data_dir)
    warehouse = TripWarehouse(spark).start_from(inputs)
    report = ingest.ingest(inputs["trip_files"], warehouse)
    raw = warehouse.raw.read().withColumn("source_file", file_name("_source_file"))
    outcomes = broadcast_if_small(report.select("source_file", "outcome"))
    return raw.join(outcomes, "source_file", "left").selectExpr(
        *TRIP_SOURCE_COLUMNS,
        "source_file",
        "_source_period AS source_period",
        "outcome <=> 'loaded' AS loaded_now",
    )


def trips_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart ingestion, then report row counts and audit entries per listed file.

    Simulates the worst case: half of the months are committed but not yet in the audit log, and
    the rest are unprocessed.
    """
    inputs = Inputs(spark, data_dir)
    listing = inputs["trip_files"]
    interrupted_warehouse = TripWarehouse(spark).start_from(inputs)
    with closing(
        ingest.ingest_stepwise(listing, interrupted_warehouse, batches=2)
    ) as steps:
        next(steps, None)

    warehouse = TripWarehouse(spark, interrupted_warehouse.folder)
    ingest.ingest(listing, warehouse)

    source_file_col = file_name("_source_file").alias("source_file")
    row_counts = count_by_keys(
        ["source_file"],
        rows_before=inputs["trips_raw"].select(source_file_col),
        rows_after=warehouse.raw.read().select(source_file_col),
    )
    new_loads = warehouse.audit.read().join(
        inputs["trip_load_audit"], "ingestion_id", "left_anti"
    )
    audit_summary = new_loads.groupBy("source_file").agg(
        F.expr("count(*) AS loads_logged"),
        F.expr("max_by(etag, loaded_at) AS logged_version"),
        F.expr("max_by(rows_loaded, loaded_at) AS logged_rows"),
    )
    return (
        listing.select("source_file", "source_period")
        .join(row_counts, "source_file", "left")
        .join(audit_summary, "source_file", "left")
        .fillna(0, ["rows_before", "rows_after", "loads_logged"])
    )


def trips_ingest_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion, counting the raw rows each pending file would keep, add and remove."""
    inputs = Inputs(spark, data_dir)
    return ingest.preview_ingest(
        inputs["trip_files"], inputs["trips_raw"], inputs["trip_load_audit"]
    )


def trip_files_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listed file as unpublished, failed, unchanged or pending load."""
    inputs = Inputs(spark, data_dir)
    return ingest.plan_files(inputs["trip_files"], inputs["trip_load_audit"])


def trip_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all fetched files into the declared schema, logging any that are unreadable."""
    lineage = ("source_file", "source_period")
    files = Inputs(spark, data_dir)["trip_files"].select(*lineage, "file_bytes")
    return land_parquet(
        files, TRIP_FILE_COLUMNS, new_scratch_folder(spark, "landing")
    ).rows(*lineage)


def trip_files_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetched files that are unreadable or have missing, extra or case-mismatched columns."""
    return ingest.schema_drift(Inputs(spark, data_dir)["trip_files"])


def trips_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize raw column names, types and codes, and add trip duration and content key."""
    inputs = Inputs(spark, data_dir)
    return TripCleaner.from_inputs(inputs).standardize(inputs["trips_raw"])


def trips_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver and quarantine tables and return the cleaned, valid, deduplicated trips."""
    return (
        _build_silver(Inputs(spark, data_dir)).silver.read().drop("silver_processed_at")
    )


def trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver and quarantine tables and return each rejected row with its reason."""
    return (
        _build_silver(Inputs(spark, data_dir))
        .quarantine.read()
        .drop("silver_processed_at")
    )


def trips_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, log its key check results and return the fact table."""
    warehouse = _build_star(Inputs(spark, data_dir), quality.STAR_CHECKS)
    return warehouse.fact.read().selectExpr(*star.FACT_COLUMNS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with the trip count for each day."""
    return reports.trips_by_day(_valid_trips(Inputs(spark, data_dir)))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension with the trip count for each hour."""
    return reports.trips_by_hour(_valid_trips(Inputs(spark, data_dir)))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxi zone dimension."""
    return star.dim_location(Inputs(spark, data_dir)["taxi_zones"])


def dim_trip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor, rate code and payment type dimensions as one table."""
    return star.dim_trip_codes(Inputs(spark, data_dir)["trip_codes"])


def trips_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count content check violations in the raw, silver and fact layers, without a warehouse."""
    inputs = Inputs(spark, data_dir)
    silver = materialize(_valid_trips(inputs).drop("source_file", "bronze_loaded_at"))
    layers = {
        "raw": inputs["trips_raw"],
        "silver": silver,
        "fact": star.trip_fact(silver),
    }
    layers |= star.dimensions(inputs["trip_codes"], inputs["taxi_zones"])
    return run_checks(spark, quality.content_checks(), layers).drop(
        "test_order", "severity"
    )


def trips_warehouse_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and return the full check results for all ten warehouse tables."""
    return (
        _build_star(Inputs(spark, data_dir), quality.all_checks())
        .check_log.read()
        .drop("run_at")
    )


def trips_raw_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw table by file, flagging duplicate loads and audit log mismatches."""
    inputs = Inputs(spark, data_dir)
    return profile.file_summary(inputs["trips_raw"], inputs["trip_load_audit"])


def trips_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trips that fail value, range and timestamp order checks per month."""
    return profile.source_checks(Inputs(spark, data_dir)["trips_raw"])


def trips_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per raw column and month."""
    return profile.null_profile(Inputs(spark, data_dir)["trips_raw"])


def trips_unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes in raw trips that are missing from the lookup tables."""
    inputs = Inputs(spark, data_dir)
    return profile.unknown_codes(
        inputs["trips_raw"], TripCleaner.from_inputs(inputs).catalogue()
    )


def trips_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that have duplicates in the raw table."""
    inputs = Inputs(spark, data_dir)
    return profile.duplicate_groups(
        TripCleaner.from_inputs(inputs).typed(inputs["trips_raw"])
    )


def trips_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reversals (negative totals) and how many of them offset an equal charge."""
    inputs = Inputs(spark, data_dir)
    return profile.reversal_matching(
        TripCleaner.from_inputs(inputs).typed(inputs["trips_raw"])
    )


def trips_rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trips rejected by each cleaning rule."""
    inputs = Inputs(spark, data_dir)
    return profile.rejection_breakdown(
        TripCleaner.from_inputs(inputs).outcomes(inputs["trips_raw"])
    )


def trips_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly quantiles of raw distance, total amount and duration."""
    return profile.approx_quantiles(Inputs(spark, data_dir)["trips_raw"])


def trips_revenue_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trip counts and revenue by pickup borough and vendor."""
    inputs = Inputs(spark, data_dir)
    trips = _valid_trips(inputs)
    return reports.revenue_by_borough_month(
        trips, inputs["trip_codes"], inputs["taxi_zones"]
    )


def trips_demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, duration and speed by weekday and hour."""
    return reports.demand_by_weekday_hour(_valid_trips(Inputs(spark, data_dir)))


def trips_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix."""
    inputs = Inputs(spark, data_dir)
    return reports.route_matrix(_valid_trips(inputs), inputs["taxi_zones"])


def trips_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly traffic to and from each airport."""
    inputs = Inputs(spark, data_dir)
    zones = inputs["taxi_zones"]
    cleaner = TripCleaner.from_inputs(inputs)
    trips = cleaner.valid_trips(
        inputs["trips_raw"], among=reports.is_airport_trip(zones)
    )
    return reports.airport_traffic(trips, zones)


def trips_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share and tip rate of each payment type."""
    inputs = Inputs(spark, data_dir)
    return reports.payment_mix(_valid_trips(inputs), inputs["trip_codes"])


def trips_approx_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate trip duration percentiles by pickup zone and hour."""
    return reports.approx_travel_times(_valid_trips(Inputs(spark, data_dir)))


def zone_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dense zone-by-day panel of pickups with time features."""
    inputs = Inputs(spark, data_dir)
    return reports.zone_day_panel(_valid_trips(inputs), inputs["taxi_zones"])


def _valid_trips(inputs: Inputs) -> DataFrame:
    return TripCleaner.from_inputs(inputs).valid_trips(inputs["trips_raw"])


def _build_silver(inputs: Inputs) -> TripWarehouse:
    warehouse = TripWarehouse(inputs.spark)
    raw = RawPeriods.scanned(inputs["trips_raw"])
    job.refresh_silver(raw, TripCleaner.from_inputs(inputs), warehouse)
    return warehouse


def _build_star(inputs: Inputs, checks: Sequence[Check]) -> TripWarehouse:
    warehouse = TripWarehouse(inputs.spark)
    raw = RawPeriods.scanned(inputs["trips_raw"])
    with QualityGate(checks, warehouse.check_log, strict=False) as gate:
        job.build(raw, TripCleaner.from_inputs(inputs), warehouse, gate)
    return warehouse
