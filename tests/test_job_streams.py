"""Tests for failure recovery and late-arriving data in the streaming jobs."""

from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from monthloom.plans.trips.cleaning import TripCleaner
from monthloom.streaming import incidents, trips
from monthloom.streaming.incidents import SpikeRule
from monthloom.streaming.sinks import run_available_now
from monthloom.streaming.sources import read_file_stream
from monthloom.streaming.warehouse import StreamWarehouse
from tests.builders import FEB, JAN, MAR, arrow_table, incident, resource, trip
from tests.support import assert_rows, fail_before_commit


@pytest.fixture
def warehouse(spark):
    return StreamWarehouse(spark)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that writes rows to a new input file and returns a stream of all files."""
    file_counter = count()

    def add_input_file(input_name, *rows):
        pq.write_table(
            arrow_table(input_name, rows), tmp_path / f"{next(file_counter)}.parquet"
        )
        return read_file_stream(spark, input_name, str(tmp_path))

    return add_input_file


def _run_with_restart(writer, table):
    """Fail the micro-batch just before it commits to ``table``, then rerun it to completion."""
    with pytest.raises(
        StreamingQueryException, match="Interrupted"
    ), fail_before_commit(table):
        run_available_now(writer)
    run_available_now(writer)


def test_late_duplicate_is_quarantined_exactly_once_after_restart(
    arrive, warehouse, make_inputs
):
    cleaner = TripCleaner.from_inputs(make_inputs())
    run_available_now(
        trips.clean_trips(arrive("trips_raw", trip(JAN)), cleaner, warehouse)
    )
    stream_df = arrive("trips_raw", trip(MAR), trip(JAN))
    _run_with_restart(
        trips.clean_trips(stream_df, cleaner, warehouse), warehouse.trips_silver
    )
    assert_rows(warehouse.trips_silver.read().select("source_period"), [[JAN], [MAR]])
    rejected_df = warehouse.trips_quarantine.read().select(
        "source_period", "rejection_reason"
    )
    assert_rows(rejected_df, [(JAN, "duplicate")])


def test_trip_arriving_months_late_updates_windows_exactly_once(arrive, warehouse):
    run_available_now(
        trips.count_zone_windows(arrive("trips_raw", trip(JAN), trip(MAR)), warehouse)
    )
    writer = trips.count_zone_windows(arrive("trips_raw", trip(JAN)), warehouse)
    _run_with_restart(writer, warehouse.zone_windows)
    assert_rows(
        warehouse.zone_windows.read().select("window_start", "n_trips"),
        [
            (datetime(2025, 1, 10, 7, 30), 2),
            (datetime(2025, 1, 10, 8), 2),
            (datetime(2025, 3, 10, 7, 30), 1),
            (datetime(2025, 3, 10, 8), 1),
        ],
    )


def test_month_is_replaced_only_by_newer_complete_file(arrive, warehouse):
    def make_file(name, month, created, subtype=None):
        return resource(
            name, month, [incident(month, subtipo=subtype or name)], created=created
        )

    stream_df = arrive(
        "incident_files", make_file("held", JAN, "2"), make_file("replaced", FEB, "2")
    )
    run_available_now(incidents.load_files(stream_df, warehouse))
    new_files = [
        make_file("stale", JAN, "1"),
        make_file("torn", JAN, "3", '"a\nb"'),
        make_file("new", FEB, "3"),
    ]
    writer = incidents.load_files(arrive("incident_files", *new_files), warehouse)
    _run_with_restart(writer, warehouse.incident_file_log)

    assert_rows(warehouse.incidents_raw.read().select("subtipo"), [["held"], ["new"]])
    assert_rows(
        warehouse.incident_file_log.read().select("resource_id", "outcome"),
        [
            ("held", "loaded"),
            ("replaced", "loaded"),
            ("stale", "superseded"),
            ("torn", "refused"),
            ("new", "loaded"),
        ],
    )


def test_retried_batch_updates_counts_and_quarantine_exactly_once(
    arrive, warehouse, make_inputs
):
    raw_df = arrive(
        "incidents_raw", incident(JAN), incident(JAN), incident(JAN, fecha="?")
    )
    writer = incidents.count_daily(
        raw_df, make_inputs()["incident_services"], warehouse
    )
    _run_with_restart(writer, warehouse.daily_counts)
    assert_rows(warehouse.daily_counts.read().drop("month"), [("0101", JAN, 1, 2)])
    assert warehouse.incidents_quarantine.read().count() == 1


def test_late_rows_trigger_and_retract_spike_alerts(arrive, warehouse, make_inputs):
    services_df = make_inputs()["incident_services"]
    spike_date = date(2025, 3, 10)
    rule = SpikeRule(min_count=3, factor=28)

    def ingest_and_read_alerts(day, n_incidents):
        raw_df = arrive("incidents_raw", *(incident(day) for _ in range(n_incidents)))
        writer = incidents.alert_on_spikes(raw_df, services_df, warehouse, rule)
        _run_with_restart(writer, warehouse.spike_alerts)
        return warehouse.spike_alerts.read().drop("canton_codigo")

    assert_rows(ingest_and_read_alerts(spike_date, 3), [])
    assert_rows(
        ingest_and_read_alerts(spike_date - timedelta(days=28), 1), [(spike_date, 3, 1)]
    )
    assert_rows(ingest_and_read_alerts(spike_date - timedelta(days=1), 2), [])
