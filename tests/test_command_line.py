"""Tests for the CLI, starting from an empty warehouse."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from monthloom.cli import main, parse_arguments
from monthloom.plans.trips.cleaning import TripLimits
from monthloom.plans.trips.warehouse import TripWarehouse
from monthloom.streaming.warehouse import StreamWarehouse
from tests.builders import FEB, JAN, arrow_table, incident, resource, trip, trip_file
from tests.support import assert_rows, collect_tuples

FOLDERS = ["--inputs", "in", "--warehouse", "out"]


@pytest.mark.parametrize(
    "argv",
    [
        ["incidents-month", "--period", "2025-1"],
        ["incidents-backfill", "--start", "2025-02", "--end", "2025-01"],
        ["trips-ingest", "--batches", "0"],
        ["trips-run", "--last-day", "2020-01-01"],
        ["population-build", "--first-year", "2030"],
    ],
)
def test_rejects_invalid_arguments(argv):
    with pytest.raises(SystemExit):
        parse_arguments([*argv, *FOLDERS])


def test_parses_trip_limit_options():
    args = parse_arguments(
        ["trips-run", *FOLDERS, "--max-hours", "1.5", "--max-passengers", "4"]
    )
    assert args.limits == TripLimits(max_hours=1.5, max_passengers=4)


def test_incident_pipeline_publishes_panel_from_source_files(
    spark, make_inputs, tmp_path
):
    rows = [
        incident(JAN),
        incident(JAN),
        incident(JAN + timedelta(days=2), cod_parroquia="020250"),
    ]
    inputs = make_inputs(incident_files=[resource("january", JAN, rows)])
    for history_table in ("incidents_raw", "incident_load_audit"):
        Path(inputs.path(history_table)).unlink()
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    path_args = ["--inputs", inputs.folder, *warehouse_args]

    def run_cli(*argv):
        assert (
            main([*argv, "--output", str(tmp_path / argv[0])], spark.newSession()) == 0
        )
        return pq.read_table(tmp_path / argv[0])

    assert main(["incidents-month", *path_args, "--period", "2025-02"], spark) == 2
    summary = run_cli("incidents-run", *path_args, "--min-service-median", "1")
    assert_rows(summary, [(JAN, 3, 3, 0, 3, 6, 3, False)])
    statuses = run_cli("incidents-panel", *warehouse_args).select(
        ["status", "panel_allowed"]
    )
    assert_rows(statuses, [("pass", True)] * 11 + [("warn", True)])
    violations = run_cli(
        "violations", *warehouse_args, "incidents", "dim_canton.cantons_have_population"
    )
    assert violations["canton_codigo"].to_pylist() == ["0202"]
    patrol_query = (
        "SELECT canton_codigo, tasa_100k FROM canton_day_panel WHERE n_patrullaje > 0"
    )
    assert_rows(
        run_cli("sql", *warehouse_args, patrol_query), [("0101", 25.0), ("0202", None)]
    )


def test_forced_reload_leaves_old_directories_for_cleanup(
    spark, make_inputs, tmp_path, capsys
):
    inputs = make_inputs(trip_files=[trip_file(JAN, [trip()])])
    ingest_args = [
        "trips-ingest",
        "--inputs",
        inputs.folder,
        "--warehouse",
        str(tmp_path),
    ]
    assert main(ingest_args, spark) == main([*ingest_args, "--force"], spark) == 0
    capsys.readouterr()
    assert main(["unused-folders", "--warehouse", str(tmp_path)], spark) == 0
    tables = [path.split("/")[-2] for path in capsys.readouterr().out.split()]
    assert tables == ["trips_raw", "trip_load_audit", "trip_load_report"]


def test_stream_processes_each_file_exactly_once(spark, make_inputs, tmp_path):
    landing_dir = tmp_path / "arrivals"
    warehouse_dir = str(tmp_path / "warehouse")
    landing_dir.mkdir()
    pq.write_table(
        arrow_table("incidents_raw", [incident()]), landing_dir / "first.parquet"
    )
    path_args = ["--inputs", make_inputs().folder, "--warehouse", warehouse_dir]
    for _ in range(2):
        assert (
            main(
                ["stream", "daily-counts", *path_args, "--arrivals", str(landing_dir)],
                spark,
            )
            == 0
        )
    counts_df = StreamWarehouse(spark, warehouse_dir).daily_counts.read()
    assert_rows(counts_df.select("n_emergencias"), [[1]])


def test_file_stream_has_no_end_month_and_logs_skipped_files(spark, tmp_path):
    months = [date(2022, 12, 1), date(2026, 4, 1)]
    files = arrow_table(
        "incident_files", [resource(str(m), m, [incident(m)]) for m in months]
    )
    pq.write_to_dataset(files, tmp_path / "arrivals")
    path_args = ["--inputs", "unused", "--warehouse", str(tmp_path)]
    path_args += ["--arrivals", str(tmp_path / "arrivals")]
    assert (
        main(["stream", "incident-files", *path_args, "--start", "2023-01"], spark) == 0
    )
    log_df = StreamWarehouse(spark, str(tmp_path)).incident_file_log.read()
    assert_rows(
        log_df.select("source_period", "outcome"),
        zip(months, ["out_of_range", "loaded"]),
    )


def test_server_error_fails_ingestion_after_loading_other_files(
    spark, make_inputs, tmp_path
):
    inputs = make_inputs(
        trip_files=[trip_file(JAN, [trip()]), trip_file(FEB, http_status=500)]
    )
    path_args = ["--inputs", inputs.folder, "--warehouse", str(tmp_path)]
    assert main(["trips-ingest", *path_args], spark) == 1
    assert TripWarehouse(spark, str(tmp_path)).raw.read().count() == 1


def test_monthly_run_evaluates_predictions_across_year_boundary(
    spark, make_inputs, tmp_path
):
    last_day = date(2026, 12, 30)
    history = [incident(date(2025, 6, 24)), incident(last_day)]
    new_incidents = [incident(last_day + timedelta(days=days)) for days in (3, 3, 5)]
    files = [resource("new year", date(2027, 1, 1), new_incidents)]
    inputs = make_inputs(incidents_raw=history, incident_files=files)
    warehouse_dir = f"{tmp_path}/all"
    command = ["demand-month", "--inputs", inputs.folder, "--warehouse", warehouse_dir]
    command += [
        "--last-day",
        "2027-12-31",
        "--last-year",
        "2027",
        "--no-stop-on-failure",
    ]
    for period in ("2026-12", "2027-01"):
        assert (
            main(
                [*command, "--period", period, "--output", f"{tmp_path}/{period}"],
                spark,
            )
            == 0
        )

    before, after = (
        pq.read_table(tmp_path / period) for period in ("2026-12", "2027-01")
    )
    assert set(collect_tuples(before.select(range(7)))) < set(
        collect_tuples(after.select(range(7)))
    )
    assert_rows(
        after.select(["fecha", "horizon", "n_target", "label"]),
        [
            (last_day, 3, 2, 1),
            (last_day, 7, None, None),
            (date(2027, 1, 4), 3, None, None),
            (date(2027, 1, 4), 7, None, None),
        ],
    )
    assert (
        spark.read.parquet(f"{warehouse_dir}/canton_day_panel")
        .filter("anio = 2027")
        .count()
        == 4
    )
    assert main(["panel-history", "--warehouse", warehouse_dir], spark) == 0
