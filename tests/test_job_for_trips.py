"""Tests for the trip job's validation rules and incremental runs."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from monthloom.errors import NotPublishedError, QualityError
from monthloom.months import MonthRange
from monthloom.operators.calendar import DaySpan
from monthloom.operators.checks import count_violations
from monthloom.operators.copies import repeat_rows
from monthloom.operators.incremental import RawPeriods
from monthloom.plans.gates import QualityGate
from monthloom.plans.trips import ingest, job, quality, star
from monthloom.plans.trips.cleaning import TripCleaner, TripLimits
from monthloom.plans.trips.warehouse import TripWarehouse
from monthloom.sources.scratch import materialize
from tests.builders import EARLY, FEB, JAN, LATE, MAR, trip, trip_file
from tests.support import Interrupted, assert_rows, fail_before_commit


def _dropoff_after(seconds):
    return {
        "tpep_dropoff_datetime": trip()["tpep_pickup_datetime"]
        + timedelta(seconds=seconds)
    }


def _scan_raw_periods(inputs):
    return RawPeriods.scanned(inputs["trips_raw"])


def test_rejection_rules_at_boundary_values(make_inputs):
    cases = [
        ({"tpep_dropoff_datetime": None, "fare_amount": -1.0}, "missing_timestamp"),
        ({"tpep_pickup_datetime": datetime(2008, 1, 1)}, "pickup_outside_file_period"),
        (_dropoff_after(-0.5), "negative_duration"),
        (_dropoff_after(0), None),
        (_dropoff_after(86_400.9), None),
        (_dropoff_after(86_401), "duration_too_long"),
        ({"trip_distance": 500.004}, None),
        ({"trip_distance": 500.005}, "invalid_distance"),
        ({"trip_distance": -0.01, "total_amount": -1.0}, "invalid_distance"),
        ({"fare_amount": -0.004}, None),
        ({"fare_amount": None, "total_amount": -0.01}, "negative_amount"),
        ({"fare_amount": None, "total_amount": None, "trip_distance": None}, None),
        ({"total_amount": 1000.0}, None),
        ({"total_amount": 1000.01}, "amount_outlier"),
    ]
    raw_rows = [
        trip(**overrides, _source_file=str(n)) for n, (overrides, _) in enumerate(cases)
    ]
    inputs = make_inputs(trips_raw=raw_rows)
    classified_df = TripCleaner.from_inputs(inputs).classify(inputs["trips_raw"])
    expected = [(str(n), reason) for n, (_, reason) in enumerate(cases)]
    assert_rows(classified_df.select("source_file", "rejection_reason"), expected)


def test_deduplication_prefers_latest_load_then_first_file_name(make_inputs):
    loads = [("a", EARLY), ("c", LATE), ("b", LATE), ("b", LATE), ("b", LATE)]
    inputs = make_inputs(
        trips_raw=[trip(_source_file=file, _loaded_at=ts) for file, ts in loads]
    )
    classified_df = TripCleaner.from_inputs(inputs).classify(inputs["trips_raw"])
    assert_rows(
        repeat_rows(classified_df).select("source_file", "rejection_reason"),
        [("b", None), *((file, "duplicate") for file in "bbca")],
    )


def test_date_and_time_dimensions(spark):
    dim_date_df = star.dim_date(spark)
    assert dim_date_df.count() == 1126
    assert_rows(
        dim_date_df.filter("date_key = 20270102").drop("full_date"),
        [(20270102, 2027, 1, 1, "Enero", "2027-01", 2, 6, "Sábado", 53, True)],
    )
    assert_rows(
        star.dim_time(spark).filter("hour_key IN (5, 9, 18)").drop("hour_of_day"),
        [
            (5, "05:00", "Madrugada", False),
            (9, "09:00", "Mañana", True),
            (18, "18:00", "Noche", True),
        ],
    )


def test_refresh_replaces_only_changed_periods_and_recovers_from_interruption(
    spark, make_inputs
):
    inputs = make_inputs(trips_raw=[trip(JAN), trip(FEB, total_amount=-1.0), trip(MAR)])
    updated_raw = _scan_raw_periods(
        make_inputs(trips_raw=[trip(JAN), trip(FEB, _loaded_at=LATE)])
    )
    cleaner = TripCleaner.from_inputs(inputs)
    warehouse = TripWarehouse(spark)
    assert job.refresh(_scan_raw_periods(inputs), cleaner, warehouse) == {JAN, FEB, MAR}
    january_rows = warehouse.fact.read([JAN]).collect()

    with pytest.raises(Interrupted), fail_before_commit(warehouse.fact):
        job.refresh(updated_raw, cleaner, warehouse)
    warehouse = TripWarehouse(spark, warehouse.folder)
    assert job.refresh(updated_raw, cleaner, warehouse) == {FEB, MAR}
    assert_rows(warehouse.fact.read().select("source_period"), [[JAN], [FEB]])
    assert warehouse.fact.read([JAN]).collect() == january_rows
    assert warehouse.quarantine.read().isEmpty()
    assert job.refresh(updated_raw, cleaner, warehouse) == set()

    strict_cleaner = TripCleaner.from_inputs(inputs, TripLimits(max_total_amount=11.99))
    assert job.refresh(updated_raw, strict_cleaner, warehouse) == {JAN, FEB}
    assert warehouse.fact.read().isEmpty()
    assert job.refresh(updated_raw, strict_cleaner, warehouse, full_refresh=True) == {
        JAN,
        FEB,
    }
    fewer_zones_cleaner = TripCleaner(
        cleaner.codes, cleaner.zones.filter("locationid > 1")
    )
    assert fewer_zones_cleaner.digest() != cleaner.digest()


def test_silver_files_have_one_row_per_hot_key_and_no_extra_columns(spark, make_inputs):
    inputs = make_inputs(trips_raw=[trip(), trip(tip_amount=1.0)])
    warehouse = TripWarehouse(spark)
    skewed_df = (
        inputs["trips_raw"]
        .selectExpr("*", "explode(sequence(1, 15000)) AS copy")
        .drop("copy")
    )
    job.refresh_silver(
        RawPeriods.scanned(skewed_df), TripCleaner.from_inputs(inputs), warehouse
    )
    parquet_df = spark.read.parquet(warehouse.silver.folder)
    assert parquet_df.count() == 2 and set(parquet_df.columns) == set(
        warehouse.silver.read().columns
    )
    assert (
        warehouse.quarantine.read().filter("rejection_reason = 'duplicate'").count()
        == 29_998
    )


def test_layers_are_not_written_when_reconciliation_fails(spark, make_inputs):
    class RowDroppingCleaner(TripCleaner):
        def split(self, raw_df, silver):
            valid_df, rejected_df = super().split(raw_df, silver)
            return valid_df, rejected_df.limit(0)

    inputs = make_inputs(trips_raw=[trip(), trip()])
    warehouse = TripWarehouse(spark)
    with pytest.raises(QualityError, match="differ"):
        job.refresh_silver(
            _scan_raw_periods(inputs), RowDroppingCleaner.from_inputs(inputs), warehouse
        )
    assert not warehouse.silver.exists() and not warehouse.quarantine.exists()


def test_failed_silver_check_defers_fact_refresh_to_next_successful_run(
    spark, make_inputs
):
    def run_build(rows, **options):
        inputs = make_inputs(trips_raw=rows)
        gate = QualityGate(quality.content_checks(), warehouse.check_log, **options)
        job.build(
            _scan_raw_periods(inputs),
            TripCleaner.from_inputs(inputs),
            warehouse,
            gate,
            calendar=calendar,
        )
        return [gate.outcome(layer) for layer in ("raw", "silver", "fact")]

    warehouse = TripWarehouse(spark)
    calendar = DaySpan(JAN, date(2030, 1, 31))
    assert run_build([trip()]) == [("pass", 0)] * 3
    fact_rows = warehouse.fact.read().collect()
    new_rows = [trip(), trip(date(2030, 1, 1), fare_amount=None)]
    with pytest.raises(QualityError, match="fare_amount"):
        run_build(new_rows)
    assert warehouse.fact.read().collect() == fact_rows
    assert run_build(new_rows, warn_only=["silver.fare*"]) == [
        ("pass", 0),
        ("warn", 1),
        ("pass", 0),
    ]
    assert (
        warehouse.fact.read().filter("gold_processed_at > silver_processed_at").count()
        == 2
    )


def test_corrupt_star_schema_fails_each_check_type(spark, make_inputs):
    inputs = make_inputs(trips_raw=[trip(), trip(_ingestion_id="second")])
    silver_df = materialize(
        TripCleaner.from_inputs(inputs).valid_trips(inputs["trips_raw"])
    )
    invalid_df = silver_df.withColumns(
        {
            "dropoff_datetime": F.expr("TIMESTAMP_NTZ'2020-01-01 00:00:00'"),
            "passenger_count": F.lit(9),
            "total_amount": F.lit(-1),
            "fare_amount": F.lit(None),
        }
    )
    tables = star.dimensions(inputs["trip_codes"], inputs["taxi_zones"]) | {
        "raw": inputs["trips_raw"],
        "silver": silver_df.union(invalid_df),
        "quarantine": silver_df.selectExpr(
            "source_period", "'whim' AS rejection_reason"
        ),
        "fact": star.trip_fact(invalid_df),
    }
    violation_counts = count_violations(spark, quality.all_checks(), tables)
    assert {
        str(check): n for check, n in violation_counts.items() if n
    } == dict.fromkeys(
        [
            "raw._source_file.loaded_once",
            "raw._source_period.layers_reconcile",
            "silver.trip_key.unique",
            "silver.fare_amount.not_null",
            "silver.passenger_count.accepted_values",
            "silver.total_amount.accepted_range",
            "quarantine.rejection_reason.accepted_values",
            "fact.dropoff_date_key.relationships",
            "fact.dropoff_datetime.not_before_pickup",
            "fact.fact_matches_silver",
        ],
        1,
    )


def test_rerun_is_idempotent_and_failed_check_aborts_job(spark, make_inputs):
    files = [
        trip_file(JAN, [trip(), trip(), trip(fare_amount=None)]),
        trip_file(FEB, file_bytes=b"?"),
    ]
    inputs = make_inputs(trip_files=files)
    warehouse = TripWarehouse(spark)
    summary_df = job.run(inputs, warehouse, stop_on_failure=False)
    assert_rows(summary_df, [(JAN, 1, 3, 2, 1, 2, Decimal("24.00"))])
    tables = (warehouse.raw, warehouse.audit, warehouse.silver, warehouse.fact)
    files_before_rerun = [table.read().inputFiles() for table in tables]

    with pytest.raises(QualityError, match=r"checks: silver\.fare_amount\.not_null$"):
        job.run(inputs, warehouse)
    assert [table.read().inputFiles() for table in tables] == files_before_rerun
    outcomes_df = warehouse.load_report.read().select("source_period", "outcome")
    assert_rows(outcomes_df, [(JAN, "skipped_unchanged"), (FEB, "unreadable")])
    assert warehouse.check_log.read().select("run_at").distinct().count() == 2


def test_force_reloads_only_requested_range_without_duplicates(spark, make_inputs):
    inputs = make_inputs(
        trips_raw=[trip(JAN), trip(FEB)],
        trip_files=[
            trip_file(month, [trip(month, vendorid=2)]) for month in (JAN, FEB)
        ],
        trip_load_audit=[("2025-01.parquet", JAN, "v1", 1, "first", EARLY, "LOADED")],
    )
    warehouse = TripWarehouse(spark).start_from(inputs)
    ingest.ingest(inputs["trip_files"], warehouse, MonthRange(JAN, JAN), force=True)
    assert_rows(
        warehouse.raw.read().select("_source_period", "vendorid"), [(JAN, 2), (FEB, 1)]
    )
    assert warehouse.audit.read().count() == 2


def test_load_missing_from_audit_log_is_replaced_when_source_reverts(
    spark, make_inputs
):
    def make_listing(version):
        return [trip_file(JAN, [trip(vendorid=version)], etag=f"v{version}")]

    initial_state = {
        "trips_raw": [trip(vendorid=1)],
        "trip_load_audit": [
            ("2025-01.parquet", JAN, "v1", 1, "first", EARLY, "LOADED")
        ],
    }
    inputs = make_inputs(trip_files=make_listing(2), **initial_state)
    warehouse = TripWarehouse(spark).start_from(inputs)
    with pytest.raises(Interrupted), fail_before_commit(warehouse.audit):
        ingest.ingest(inputs["trip_files"], warehouse)

    ingest.ingest(make_inputs(trip_files=make_listing(1))["trip_files"], warehouse)
    assert_rows(warehouse.raw.read().select("vendorid"), [[1]])
    audit_rows = warehouse.audit.read().orderBy("loaded_at").collect()
    assert [row.etag for row in audit_rows] == ["v1", "v2", "v1"]


def test_ingest_fails_when_range_has_no_published_files(spark, make_inputs):
    inputs = make_inputs(trip_files=[trip_file(JAN, http_status=403), trip_file(MAR)])
    warehouse = TripWarehouse(spark).start_from(inputs)
    with pytest.raises(NotPublishedError):
        ingest.ingest(inputs["trip_files"], warehouse, MonthRange(JAN, FEB))
