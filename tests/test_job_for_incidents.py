"""Tests for the incident job: ingestion, incremental refresh, coverage and panel validation."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from monthloom.errors import LoadError, QualityError
from monthloom.months import MonthRange
from monthloom.operators.checks import run_checks
from monthloom.operators.incremental import RawPeriods
from monthloom.plans.incidents import ingest, job, quality
from monthloom.plans.incidents.cleaning import counts_from_totals
from monthloom.plans.incidents.coverage import CoverageLimits, compute_monthly_coverage
from monthloom.plans.incidents.panel import Panel, compute_daily_volumes, publish
from monthloom.plans.incidents.views import IncidentViews
from monthloom.plans.incidents.warehouse import IncidentWarehouse
from monthloom.session import create_literal_df
from monthloom.sources.inputs import Inputs
from tests.builders import FEB, JAN, MAR, incident, resource
from tests.support import Interrupted, assert_rows, fail_before_commit


def test_load_error_is_raised_after_valid_files_are_written(spark, make_inputs):
    inputs = make_inputs(
        incidents_raw=[
            incident(subtipo="old", _dataset_id=dataset_id) for dataset_id in (1, 2)
        ],
        incident_files=[
            resource("whole", JAN, [incident(subtipo="new")] * 2),
            resource("torn", JAN, [incident(subtipo='"a\nb"')], dataset_id=2),
        ],
    )
    warehouse = IncidentWarehouse(spark).start_from(inputs)
    for _ in range(2):
        with pytest.raises(LoadError):
            ingest.ingest_month(
                inputs["incident_files"], warehouse, run_date=date(2025, 2, 20)
            )
        raw_df = warehouse.raw.read().select("_dataset_id", "subtipo")
        assert_rows(raw_df, [(1, "new"), (1, "new"), (2, "old")])
    assert_rows(
        warehouse.audit.read().select("dataset_id", "rows_loaded"), [(1, 2), (1, 2)]
    )


def test_refresh_removes_stale_rows_after_interruption(spark, make_inputs):
    inputs = make_inputs(
        incidents_raw=[incident(JAN), incident(FEB, cod_parroquia=None), incident(MAR)],
        incident_files=[
            resource("mended", FEB, [incident(FEB)]),
            resource("emptied", MAR),
        ],
    )
    services_df = inputs["incident_services"]
    warehouse = IncidentWarehouse(spark).start_from(inputs)
    job.refresh(services_df, warehouse)
    january_rows = warehouse.fact.read([JAN]).collect()
    ingest.backfill(inputs["incident_files"], warehouse)

    with pytest.raises(Interrupted), fail_before_commit(warehouse.quarantine):
        job.refresh(services_df, warehouse)
    warehouse = IncidentWarehouse(spark, warehouse.folder)
    assert job.refresh(services_df, warehouse) == {FEB, MAR}
    assert_rows(warehouse.fact.read().select("source_period"), [[JAN], [FEB]])
    assert warehouse.fact.read([JAN]).collect() == january_rows
    assert warehouse.quarantine.read().isEmpty()
    assert job.refresh(services_df, warehouse) == set()


def test_backfill_skips_already_loaded_versions(spark, make_inputs):
    def run_backfill(february_version):
        files = [
            resource("a", JAN, [incident()]),
            resource("b", FEB, created=february_version),
        ]
        inputs = make_inputs(incident_files=files)
        files_df = inputs["incident_files"]
        months = MonthRange(JAN, FEB)
        report_df = ingest.backfill(
            files_df, warehouse.start_from(inputs), months, skip_held=True
        )
        return [row.outcome for row in sorted(report_df.collect())]

    warehouse = IncidentWarehouse(spark)
    assert run_backfill("1") == ["loaded", "loaded"]
    assert run_backfill("2") == ["skipped_unchanged", "loaded"]
    assert run_backfill("2") == ["skipped_unchanged", "skipped_unchanged"]
    assert warehouse.raw.read().count() == 1 and warehouse.audit.read().count() == 3


def test_fact_files_are_clustered_by_date_regardless_of_input_partitioning(
    spark, make_inputs
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    march_rows = [incident(MAR + timedelta(days=n % 31)) for n in range(310)]
    inputs = Inputs(session, make_inputs(incidents_raw=march_rows).folder)
    raw_df = inputs["incidents_raw"].repartition(4)
    warehouse = IncidentWarehouse(session)
    job.refresh_silver(
        RawPeriods.scanned(raw_df), inputs["incident_services"], warehouse
    )
    job.refresh_fact(warehouse)
    fact_df = warehouse.fact.read()
    ranges_df = fact_df.groupBy("_metadata.file_name").agg(
        F.min("fecha_key"), F.max("fecha_key")
    )
    bounds = [
        day for span in sorted(row[1:] for row in ranges_df.collect()) for day in span
    ]
    assert len(bounds) == 8 and bounds == sorted(bounds)
    assert fact_df.filter("gold_processed_at > silver_processed_at").count() == 310


@pytest.mark.parametrize("n_rows", [300, 900])
def test_skewed_day_is_split_into_range_partitions_of_bounded_size(
    spark, make_inputs, monkeypatch, n_rows
):
    monkeypatch.setattr(job, "FACT_RANGE_ROWS", 50)
    inputs = make_inputs(incidents_raw=[incident(MAR) for _ in range(n_rows)])
    warehouse = IncidentWarehouse(spark).start_from(inputs)
    job.refresh(inputs["incident_services"], warehouse)
    rows_per_file_df = warehouse.fact.read().groupBy("_metadata.file_name").count()
    row_counts = [row_count for _, row_count in rows_per_file_df.collect()]
    assert sum(row_counts) == n_rows and max(row_counts) <= 100


def test_coverage_flags_low_totals_and_service_volume_drops(spark, make_inputs):
    months = [date(2025, month, 1) for month in range(1, 8)]
    baseline = (20_000, 1000, 1000, 10)
    volumes = [baseline] * 4 + [
        (20_000, 300, 1000, 0),
        (20_000, 299, 0, 10),
        (15_597, 1000, 1000, 10),
    ]
    totals_df = create_literal_df(
        spark,
        [
            (m, service_id, n)
            for m, row in zip(months, volumes)
            for service_id, n in enumerate(row, 1)
            if n
        ],
        "source_period date, servicio_id bigint, n_emergencias bigint",
    )
    count_by = counts_from_totals(totals_df)
    services_df = make_inputs()["incident_services"]
    assert_rows(
        compute_monthly_coverage(count_by, services_df),
        [
            *((month, 22_010, 1.0, 1.0, None, False) for month in months[:4]),
            (months[4], 21_300, 0.968, 0.3, None, False),
            (months[5], 20_309, 0.923, 0.0, "Atención Médica, Vías", True),
            (months[6], 17_607, 0.8, 0.78, None, True),
        ],
    )
    total_only_df = compute_monthly_coverage(
        count_by, services_df, CoverageLimits(min_service_median=50_000)
    )
    assert_rows(total_only_df.select("cobertura_sospechosa"), [[None]] * 6 + [[True]])


def test_panel_undercounts_incidents_with_out_of_range_date_or_unknown_service(
    spark, make_inputs, caplog
):
    fact_df = create_literal_df(
        spark,
        [
            ("1", date(2026, 12, 30), 1, 2),
            ("1", date(2026, 12, 31), 99, 3),
            ("1", date(2027, 1, 5), 1, 4),
        ],
        "canton_codigo string, fecha date, servicio_id bigint, cantidad int",
    )
    cantons_df = fact_df.select("canton_codigo").distinct()
    panel = compute_daily_volumes(
        fact_df, cantons_df, make_inputs()["incident_services"]
    )
    assert (panel.expected_rows, panel.expected_incidents) == (2, 9)
    assert_rows(panel.rows.select("n_emergencias"), [[2], [0]])
    assert "4 incidents lie outside the calendar" in caplog.text


def test_invalid_or_empty_panel_does_not_overwrite_published_panel(spark):
    warehouse = IncidentWarehouse(spark)
    schema = "canton_codigo string, fecha date, n_emergencias long"
    valid_panel = Panel(
        create_literal_df(spark, [("a", JAN, 1), ("b", JAN, 2)], schema), 2, 3
    )
    assert publish(valid_panel, warehouse).published

    invalid_df = create_literal_df(
        spark, [("a", JAN, 1), ("a", JAN, 1), (None, JAN, 2)], schema
    )
    result = publish(replace(valid_panel, rows=invalid_df), warehouse)
    assert_rows(
        result.checks.select("esperado", "obtenido"), [(2, 3), (3, 2), (3, 4), (0, 1)]
    )
    with pytest.raises(QualityError):
        result.require_published()
    assert not publish(Panel(invalid_df.limit(0), 0, 0), warehouse).published
    assert_rows(
        warehouse.panel.read().drop("obt_construida_en"), valid_panel.rows.collect()
    )
    assert warehouse.panel_log.read().count() == 12


def test_corrupt_star_schema_fails_checks_and_blocks_panel_publishing(
    spark, make_inputs
):
    inputs = make_inputs(incidents_raw=[incident(), incident(), incident(fecha=None)])
    layers = dict(IncidentViews(inputs).layers())
    fact_df = layers["fact"]
    invalid_df = fact_df.replace("010150", "9999").withColumn(
        "fecha", fact_df.fecha + 40
    )
    layers |= {
        "fact": fact_df.union(invalid_df),
        "quarantine": layers["quarantine"].limit(0),
    }

    failed_checks_df = run_checks(spark, quality.BUILD_CHECKS, layers).filter(
        "NOT passed"
    )
    assert_rows(
        failed_checks_df.select("test_name", "violations"),
        [
            ("layers_reconcile", 1),
            ("fact_matches_silver", 2),
            ("fact_key_unique", 2),
            ("fact_relationships", 2),
            ("date_in_period", 2),
            ("parish_in_canton", 2),
            ("coverage_flag_not_null", 1),
        ],
    )
    warehouse = IncidentWarehouse(spark)
    with pytest.raises(QualityError, match="layers_reconcile"):
        job.validate_and_publish(layers, warehouse)
    assert not warehouse.panel.exists()
