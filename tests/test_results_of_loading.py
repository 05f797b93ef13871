"""Compare file-reading queries with a plain Python reference that processes one file at a time."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

from monthloom.plans.demand.sql import HIGH_DEMAND_THRESHOLDS
from monthloom.plans.incidents import sql as incident_sql
from monthloom.plans.trips import sql as trip_sql
from monthloom.sources.schemas import (
    INCIDENT_SOURCE_COLUMNS,
    INPUT_SCHEMAS,
    TRIP_FILE_COLUMNS,
    TRIP_SOURCE_COLUMNS,
)
from tests import brute_force
from tests.brute_force import NEW_LOAD
from tests.builders import write_inputs
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_sql,
    parametrize_queries,
    stored,
    collect_tuples,
)


def _source_file_name(row: dict) -> str:
    return row["_source_file"].split("/")[-1]


def _is_from_new_load(row: dict) -> bool:
    return row["_ingestion_id"] == NEW_LOAD["_ingestion_id"]


def _copy_inputs_with_overrides(data_dir, output_dir, **overrides) -> str:
    return write_inputs(
        output_dir,
        **{name: stored(data_dir, name) for name in INPUT_SCHEMAS} | overrides,
    )


@parametrize_queries("trip_files_read")
def test_trip_files_read(result, data_dir):
    expected = [
        (file["source_file"], file["source_period"], row_number, *row.values())
        for file in stored(data_dir, "trip_files")
        for row_number, row in enumerate(
            brute_force.read_trip_file(file["file_bytes"]) or [], 1
        )
    ]
    assert_rows(result, expected)


@parametrize_queries("trip_files_schema_drift")
def test_trip_files_schema_drift(result, data_dir):
    expected = []
    for file in stored(data_dir, "trip_files"):
        table = brute_force.open_parquet(file["file_bytes"])
        findings = [] if file["file_bytes"] is None else [("unreadable", "")]
        if table is not None:
            actual_columns = {name.lower() for name in table.column_names}
            findings = [
                ("missing", name)
                for name in TRIP_FILE_COLUMNS
                if name.lower() not in actual_columns
            ]
            findings += [
                (
                    (
                        "respelled"
                        if name.lower() in TRIP_SOURCE_COLUMNS
                        else "undeclared"
                    ),
                    name,
                )
                for name in set(table.column_names) - set(TRIP_FILE_COLUMNS)
            ]
        expected += [
            (file["source_file"], file["source_period"], *finding)
            for finding in findings
        ]
    assert_rows(result, expected)


@parametrize_queries("trips_ingest")
def test_trips_ingest(result, data_dir):
    raw_rows, _ = brute_force.load_trips(data_dir)
    expected = [
        (
            *map(row.get, TRIP_SOURCE_COLUMNS),
            _source_file_name(row),
            row["_source_period"],
            _is_from_new_load(row),
        )
        for row in raw_rows
    ]
    assert_rows(result, expected)


def _count_row_changes(before, after, columns):
    """Return (before, after, unchanged, added, removed) row counts, using SQL GROUP BY equality."""

    def to_multiset(rows):
        values = ([row[column] for column in columns] for row in rows)
        return Counter(
            str([v + 0.0 if isinstance(v, float) else v for v in row]) for row in values
        )

    old, new = to_multiset(before), to_multiset(after)
    return (
        old.total(),
        new.total(),
        (old & new).total(),
        (new - old).total(),
        (old - new).total(),
    )


@parametrize_queries("trips_ingest_preview")
def test_trips_ingest_preview(result, data_dir):
    before, (after, loaded_files) = stored(
        data_dir, "trips_raw"
    ), brute_force.load_trips(data_dir)
    expected = []
    for name in loaded_files:
        snapshots = (
            [row for row in rows if _source_file_name(row) == name]
            for rows in (before, after)
        )
        expected.append((name, *_count_row_changes(*snapshots, TRIP_SOURCE_COLUMNS)))
    assert_rows(result.drop_columns("source_period"), expected)


@parametrize_queries("incidents_backfill_preview")
def test_incidents_backfill_preview(result, data_dir):
    after, loaded_partitions = brute_force.load_incidents(data_dir)
    before = stored(data_dir, "incidents_raw")
    expected = []
    for partition_key in loaded_partitions:
        snapshots = (
            [
                row
                for row in rows
                if (row["_dataset_id"], row["_source_period"]) == partition_key
            ]
            for rows in (before, after)
        )
        expected.append(
            (*partition_key, *_count_row_changes(*snapshots, INCIDENT_SOURCE_COLUMNS))
        )
    assert_rows(result, expected)


@parametrize_queries("trips_ingest_restart")
def test_trips_ingest_restart(result, data_dir):
    raw_rows, versions = brute_force.load_trips(data_dir)
    before = Counter(map(_source_file_name, stored(data_dir, "trips_raw")))
    after = Counter(map(_source_file_name, raw_rows))
    expected = []
    for file in stored(data_dir, "trip_files"):
        name = file["source_file"]
        log_summary = (
            (1, versions[name], after[name]) if name in versions else (0, None, None)
        )
        expected.append(
            (name, file["source_period"], before[name], after[name], *log_summary)
        )
    assert_rows(result, expected)


@parametrize_queries("trips_elt_run")
def test_trips_elt_run(result, data_dir, tmp_path):
    loaded_dir = _copy_inputs_with_overrides(
        data_dir, tmp_path, trips_raw=brute_force.load_trips(data_dir)[0]
    )
    summary_sql = """
        SELECT source_period, count(DISTINCT source_file) AS n_files, count(*) AS raw_rows,
            count(*) - count(rejection_reason) AS silver_rows,
            count(rejection_reason) AS rejected_rows, silver_rows AS fact_rows,
            ifnull(sum(total_amount) FILTER (rejection_reason IS NULL), 0) AS total_amount
        FROM cleaned_trips GROUP BY 1"""
    assert_matches_sql(result, summary_sql, loaded_dir)


@parametrize_queries("trips_unchanged_rerun")
def test_trips_unchanged_rerun(result, data_dir, tmp_path):
    raw_rows, loaded_files = brute_force.load_trips(data_dir)
    metrics_sql = f"""
        SELECT count(DISTINCT source_period), count(*), count(*) - count(rejection_reason) AS valid,
            count(rejection_reason), valid, sum(total_amount) FILTER (rejection_reason IS NULL),
            (SELECT count(*) FROM ({trip_sql.TRIPS_QUALITY_SUITE}) WHERE NOT passed)
        FROM cleaned_trips"""
    ((n_periods, *totals),) = collect_tuples(
        run_sql(
            metrics_sql,
            _copy_inputs_with_overrides(data_dir, tmp_path, trips_raw=raw_rows),
        )
    )
    decision_counts = Counter(
        run_sql(trip_sql.TRIP_FILES_PLAN, data_dir)["decision"].to_pylist()
    )
    n_unchanged = decision_counts["skipped_unchanged"]
    n_loaded = len(loaded_files)
    unavailable_counts = (
        decision_counts["not_published"],
        decision_counts["error"] + decision_counts["loaded"] - n_loaded,
    )
    assert_rows(
        result,
        [
            (1, n_loaded, n_unchanged, *unavailable_counts, n_periods, *totals),
            (2, 0, n_unchanged + n_loaded, *unavailable_counts, 0, *totals),
        ],
    )


@parametrize_queries("incident_files_inspect")
def test_incident_files_inspect(result, data_dir):
    resources = {row["resource_id"]: row for row in stored(data_dir, "incident_files")}
    expected = []
    for resource_id, file in brute_force.csv_files(data_dir).items():
        metadata = (
            resources[resource_id]["dataset_id"],
            len(resources[resource_id]["file_bytes"]),
            file.encoding,
        )
        expected.append(
            (resource_id, *metadata, file.data_lines, len(file.records), file.complete)
        )
    assert_rows(result, expected)


@parametrize_queries("incident_files_read")
def test_incident_files_read(result, data_dir):
    dataset_ids = {
        row["resource_id"]: row["dataset_id"]
        for row in stored(data_dir, "incident_files")
    }
    expected = [
        (resource_id, dataset_ids[resource_id], row_number, file.encoding, *record)
        for resource_id, file in brute_force.csv_files(data_dir).items()
        for row_number, record in enumerate(file.records, 1)
    ]
    assert_rows(result, expected)


@parametrize_queries("incidents_backfill")
def test_incidents_backfill(result, data_dir):
    columns = [
        *INCIDENT_SOURCE_COLUMNS,
        "_dataset_id",
        "_source_period",
        "_source_row_number",
        "_source_file",
        "_source_url",
        "_source_encoding",
    ]
    raw_rows, _ = brute_force.load_incidents(data_dir)
    expected = [(*map(row.get, columns), _is_from_new_load(row)) for row in raw_rows]
    assert_rows(result, expected)


@parametrize_queries("incidents_month_ingest")
def test_incidents_month_ingest(result, data_dir):
    month = date(2026, 3, 1)
    files = brute_force.csv_files(data_dir)
    raw_rows = stored(data_dir, "incidents_raw")
    before = Counter(
        row["_dataset_id"] for row in raw_rows if row["_source_period"] == month
    )
    resources_sql = f"""
        SELECT dataset_id, resource_id FROM ({incident_sql.INCIDENT_RESOURCES_RESOLVE})
        WHERE source_period = '{month}'"""
    expected = []
    for dataset_id, resource_id in collect_tuples(run_sql(resources_sql, data_dir)):
        file = files.get(resource_id)
        metadata = (file.encoding, file.data_lines) if file else (None, None)
        if file and file.complete:
            outcome = "loaded"
            counts = (before[dataset_id], len(file.records))
        else:
            outcome = "failed" if resource_id else "not_published"
            counts = (0, before[dataset_id])
        expected.append((dataset_id, month, resource_id, outcome, *metadata, *counts))
    assert_rows(result, expected)


@parametrize_queries("incidents_incremental_refresh")
def test_incidents_incremental_refresh(result, data_dir, tmp_path):
    raw_rows, loaded_partitions = brute_force.load_incidents(data_dir)
    counts_sql = """
        SELECT source_period, [count(*) - count(rejection_reason), count(rejection_reason)]
        FROM cleaned_incidents GROUP BY 1"""
    before = dict(collect_tuples(run_sql(counts_sql, data_dir)))
    after = dict(
        collect_tuples(
            run_sql(
                counts_sql,
                _copy_inputs_with_overrides(data_dir, tmp_path, incidents_raw=raw_rows),
            )
        )
    )
    reprocessed_periods = {period for _, period in loaded_partitions}
    expected = []
    for period in reprocessed_periods.union(before):
        old_counts = before.get(period, [0, 0])
        new_counts = after.get(period, [0, 0])
        expected.append(
            (
                period,
                period in reprocessed_periods,
                *old_counts,
                *new_counts,
                new_counts[0],
            )
        )
    assert_rows(result, expected)


@parametrize_queries("incidents_elt_run")
def test_incidents_elt_run(result, data_dir, tmp_path):
    loaded_dir = _copy_inputs_with_overrides(
        data_dir, tmp_path, incidents_raw=brute_force.load_incidents(data_dir)[0]
    )
    panel_month_clause = (
        "FROM panel WHERE date_trunc('month', panel.fecha) = source_period"
    )
    summary_sql = f"""
        WITH {incident_sql.PANEL_LAYERS}
        SELECT source_period, count(*) AS raw_rows,
            count(*) - count(rejection_reason) AS silver_rows,
            count(rejection_reason) AS rejected_rows, silver_rows AS fact_rows,
            (SELECT count(*) {panel_month_clause}) AS panel_rows,
            (SELECT ifnull(sum(n_emergencias), 0) {panel_month_clause}) AS panel_incidents,
            cobertura_sospechosa
        FROM cleaned_incidents LEFT JOIN coverage USING (source_period)
        GROUP BY source_period, cobertura_sospechosa"""
    assert_matches_sql(result, summary_sql, loaded_dir)


@parametrize_queries("high_demand_monthly_run")
def test_high_demand_monthly_run(result, data_dir, tmp_path):
    def is_in_run_month(row):
        return row["_source_period"] == date(2026, 3, 1)

    raw_rows = [
        row for row in stored(data_dir, "incidents_raw") if not is_in_run_month(row)
    ]
    raw_rows += filter(is_in_run_month, brute_force.load_incidents(data_dir)[0])
    panels = {
        "earlier": run_sql(incident_sql.CANTON_DAY_PANEL, data_dir),
        "later": run_sql(
            incident_sql.CANTON_DAY_PANEL,
            _copy_inputs_with_overrides(data_dir, tmp_path, incidents_raw=raw_rows),
        ),
    }
    latest_dates_sql = " UNION ".join(
        f"SELECT canton_codigo, fecha FROM {name} WHERE fecha = (SELECT max(fecha) FROM {name})"
        for name in panels
    )
    labels_sql = f"""
        SELECT s.*, s.fecha + horizon AS target_date, p90, later.n_emergencias AS n_target,
            (n_target > p90)::INT AS label
        FROM (SELECT *, unnest([3, 7]) AS horizon FROM ({latest_dates_sql})) s
            LEFT JOIN ({HIGH_DEMAND_THRESHOLDS}) t
                ON t.canton_codigo = s.canton_codigo AND t.dia_semana = isodow(s.fecha + horizon)
            LEFT JOIN later
                ON later.canton_codigo = s.canton_codigo AND later.fecha = s.fecha + horizon"""
    result_without_scores = result.drop_columns(["probability", "risk_rank"])
    assert_matches_sql(result_without_scores, labels_sql, data_dir, **panels)


@parametrize_queries("incident_files_stream_load")
def test_incident_files_stream_load(result, data_dir):
    files = brute_force.csv_files(data_dir)
    resources = sorted(
        stored(data_dir, "incident_files"), key=lambda r: r["resource_id"], reverse=True
    )
    resources.sort(key=lambda row: row["last_modified"] or row["created"] or "")
    months = [date(2023 + n // 12, n % 12 + 1, 1) for n in range(39)]
    latest_by_partition = {}
    for row in resources:
        resource_id = row["resource_id"]
        file = files.get(row["resource_id"])
        for month in months if file and file.complete else []:
            if re.search(f"_{month:%Y%m}(?![0-9])", row["resource_name"] or ""):
                latest_by_partition[row["dataset_id"], month] = (
                    resource_id,
                    file.encoding,
                    len(file.records),
                )
    expected = [
        (*partition_key, *version)
        for partition_key, version in latest_by_partition.items()
    ]
    assert_rows(result, expected)
