"""Tests that table writes and data quality checks avoid unnecessary sorts and shuffles."""

import json
import re
from datetime import date
from functools import cache

import pytest

from monthloom import session
from monthloom.commands import QUERIES
from monthloom.operators.checks import unique
from monthloom.operators.incremental import replace_groups
from monthloom.plans.trips import job
from monthloom.plans.trips.cleaning import TripCleaner
from monthloom.plans.trips.warehouse import TripWarehouse
from monthloom.sources.table import Table
from tests.builders import FEB, JAN, incident, resource, trip, trip_file
from tests.support import assert_rows


@pytest.fixture
def sorts_before_writing(spark, tmp_path_factory):
    """Yield a function that checks Spark's event log for a Sort in each write to a table."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_dir = tmp_path_factory.mktemp("events")
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "writes", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )

    @cache
    def stop_listener_and_read_plans():
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
        lines = (log_dir / "writes").read_bytes().splitlines()
        start_events = (
            json.loads(line) for line in lines if b"SQLExecutionStart" in line[:99]
        )
        tagged_events = (
            event for event in start_events if log_dir.name in event["jobTags"]
        )
        return [event["physicalPlanDescription"] for event in tagged_events]

    def get_sort_flags(table_name):
        write_pattern = re.compile(rf"Arguments: \S*/_work/{table_name}/")
        write_plans = filter(write_pattern.search, stop_listener_and_read_plans())
        return [bool(re.search(r"\) Sort\b", plan)) for plan in write_plans]

    listener.start()
    sc.addSparkListener(listener)
    # Tag this test's jobs, since other tests may be running queries in the same session.
    spark.sparkContext.addJobTag(log_dir.name)
    yield get_sort_flags
    spark.sparkContext.removeJobTag(log_dir.name)
    stop_listener_and_read_plans()


def _make_round_robin_rows(spark, n_rows, n_periods, n_tasks=1):
    """Create sequential IDs assigned round-robin to monthly periods starting in January 2025."""
    period_expr = f"add_months(DATE'{JAN}', int(id % {n_periods})) AS period"
    return spark.range(n_rows, numPartitions=n_tasks).selectExpr(period_expr, "id")


def test_accepted_and_rejected_rows_are_staged_unsorted(
    spark, tmp_path, sorts_before_writing
):
    table = Table(spark, str(tmp_path / "silver"), "period")
    df = _make_round_robin_rows(spark, 12, 3).selectExpr(
        "*", "int(id % 2) AS rejections"
    )
    accepted_draft, rejected_df = table.stage_accepted(df, "rejections")
    assert sorts_before_writing("silver") == [False]
    assert_rows(
        table.read_draft(accepted_draft).select("id"), [[n] for n in range(0, 12, 2)]
    )
    assert_rows(rejected_df.select("id"), [[n] for n in range(1, 12, 2)])


def test_task_can_write_more_partitions_than_max_concurrent_writers(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), "period")
    table.overwrite(_make_round_robin_rows(spark, 288, 144))
    expected = [(date(2025 + n % 144 // 12, 1 + n % 12, 1), n) for n in range(288)]
    assert_rows(table.read(), expected)


@pytest.mark.parametrize("own", [None, "3"])
def test_overlapping_overrides_restore_config_on_last_exit(spark, own):
    new_session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if own:
        new_session.conf.set(conf_key, own)
    first_override = session.overridden(new_session, conf_key, 9)
    first_override.__enter__()
    with pytest.raises(KeyError), session.overridden(new_session, conf_key, 9):
        first_override.__exit__(None, None, None)
        assert new_session.conf.get(conf_key) == "9"
        raise KeyError
    assert new_session.conf.get(conf_key, None) == own


def test_incident_refresh_sorts_only_fact_table(
    spark, make_inputs, sorts_before_writing
):
    inputs = make_inputs(
        incidents_raw=[incident(JAN), incident(FEB)],
        incident_files=[
            resource("again", FEB, [incident(FEB), incident(FEB), incident(JAN)])
        ],
    )
    counts_df = QUERIES["incidents_incremental_refresh"](spark, inputs.folder)
    assert_rows(counts_df, [(JAN, False, 1, 0, 1, 0, 1), (FEB, True, 1, 0, 2, 1, 2)])
    for table_name in ("incidents_raw", "incidents_silver", "incidents_quarantine"):
        assert sorts_before_writing(table_name) == [False, False]
    assert sorts_before_writing("incidents_fact") == [True, True]


def test_trip_ingest_does_not_sort_raw_rows(spark, make_inputs, sorts_before_writing):
    inputs = make_inputs(
        trips_raw=[trip(JAN), trip(FEB)],
        trip_files=[trip_file(FEB, [trip(FEB), trip(FEB)])],
    )
    df = QUERIES["trips_ingest"](spark, inputs.folder)
    assert_rows(
        df.select("source_period", "loaded_now"),
        [(JAN, False), (FEB, True), (FEB, True)],
    )
    assert sorts_before_writing("trips_raw") == [False, False]


def test_small_load_with_many_tasks_writes_one_file_per_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path / "raw"), "period")
    df = _make_round_robin_rows(spark, 60, 3, n_tasks=10)
    replace_groups(table, df, df)
    assert table.read().count() == 60 and len(table.read().inputFiles()) == 3


def test_trip_ingest_restart_does_not_sort_raw_rows(
    spark, make_inputs, sorts_before_writing
):
    files = [trip_file(period, [trip(period), trip(period)]) for period in (JAN, FEB)]
    inputs = make_inputs(trips_raw=[trip(JAN)], trip_files=files)
    report_df = QUERIES["trips_ingest_restart"](spark, inputs.folder)
    counts_df = report_df.select(
        "source_period", "rows_before", "rows_after", "loads_logged"
    )
    assert_rows(counts_df, [(JAN, 1, 2, 1), (FEB, 0, 2, 1)])
    assert sorts_before_writing("trips_raw") == [False, False, False]


@pytest.mark.parametrize(("keys", "repeated"), [("abc", 0), ("aaabcc", 2)])
def test_unique_check_shuffles_keys_only_if_duplicates_exist(
    spark, capsys, keys, repeated
):
    df = session.create_literal_df(
        spark, [[key] for key in (*keys, None, None)], "k string"
    )
    violations_df = unique("fact", "k").violations({"fact": df})
    violations_df.explain()
    assert ("hashpartitioning(k#" in capsys.readouterr().out) == bool(repeated)
    assert_rows(violations_df, [[repeated]])


def test_trip_fact_refresh_uses_fact_split_size(spark, make_inputs, monkeypatch):
    inputs = make_inputs(trips_raw=[trip(JAN)])
    warehouse = TripWarehouse(spark)
    silver_df = TripCleaner.from_inputs(inputs).standardize(inputs["trips_raw"])
    for _ in range(4):
        warehouse.silver.append(
            silver_df.selectExpr("*", "now() AS silver_processed_at")
        )
    monkeypatch.setattr(job, "FACT_SPLIT_BYTES", 100_000)
    job.refresh_fact(warehouse)
    assert warehouse.fact.read().count() == len(warehouse.fact.read().inputFiles()) == 4


def test_monthly_incident_ingest_does_not_sort_raw_rows(
    spark, make_inputs, sorts_before_writing
):
    month = date(2026, 3, 1)
    inputs = make_inputs(
        incidents_raw=[incident(JAN), incident(month)],
        incident_files=[resource("new", month, [incident(month), incident(month)])],
    )
    report_df = QUERIES["incidents_month_ingest"](spark, inputs.folder)
    assert_rows(
        report_df.select("outcome", "rows_replaced", "rows_after"), [("loaded", 1, 2)]
    )
    assert sorts_before_writing("incidents_raw") == [False, False]
