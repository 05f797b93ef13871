"""Tests of estimates, models and suggested mappings against exact values and holdout data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np

from monthloom.plans.demand.sql import (
    HIGH_DEMAND_BASELINE_BACKTEST,
    HIGH_DEMAND_LABELS,
    HIGH_DEMAND_THRESHOLDS,
)
from monthloom.plans.incidents import sql as incident_sql
from monthloom.plans.population.sql import POPULATION_TABLE_BUILD
from monthloom.plans.trips import sql as trip_sql
from monthloom.plans.trips.profile import QUANTILES_PER_MILLE
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_sql,
    parametrize_queries,
    collect_tuples,
)


def _assert_quantile(values, estimate, quantile, relative_error):
    """Assert that the estimate occurs in the sorted values within the allowed rank error."""
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = 1 + relative_error * len(values)
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


@parametrize_queries("trips_approx_quantiles")
def test_raw_quantiles_are_within_rank_error(result, data_dir):
    sorted_values_sql = """
        WITH measured AS (
            SELECT _source_period, trip_distance, total_amount,
                epoch(date_trunc('second', tpep_dropoff_datetime))
                    - epoch(date_trunc('second', tpep_pickup_datetime)) AS duration_seconds
            FROM trips_raw)
        SELECT _source_period, name, list(value ORDER BY value)
        FROM (UNPIVOT measured ON trip_distance, total_amount, duration_seconds)
        WHERE isfinite(value) GROUP BY 1, 2"""
    exact = {
        (period, name): v
        for period, name, v in collect_tuples(run_sql(sorted_values_sql, data_dir))
    }
    expected = [
        (*group, permille, len(v))
        for group, v in exact.items()
        for permille in QUANTILES_PER_MILLE
    ]
    assert_rows(result.drop_columns("estimate"), expected)
    for period, measure, permille, _, estimate in collect_tuples(result):
        _assert_quantile(exact[period, measure], estimate, permille / 1000, 0.0005)


@parametrize_queries("trips_approx_travel_times")
def test_travel_time_quantiles_are_within_rank_error(result, data_dir):
    sorted_values_sql = f"""
        WITH {trip_sql.LAYERS}
        SELECT pickup_location_id, hour(pickup_datetime), list_sort(list(trip_duration_minutes))
        FROM silver GROUP BY 1, 2"""
    exact = {
        (zone, hour): v
        for zone, hour, v in collect_tuples(run_sql(sorted_values_sql, data_dir))
    }
    assert_rows(
        result.select(range(3)), [(*group, len(v)) for group, v in exact.items()]
    )
    for zone, hour, _, p50, p90 in collect_tuples(result):
        _assert_quantile(exact[zone, hour], p50, 0.5, 0.01)
        _assert_quantile(exact[zone, hour], p90, 0.9, 0.01)
        assert p50 <= p90


@parametrize_queries("incidents_approx_distinct")
def test_distinct_counts_are_within_five_percent(result, data_dir):
    exact_sql = """
        SELECT span, count(*),
            count(DISTINCT [fecha, provincia, canton, cod_parroquia, parroquia, servicio, subtipo]),
            count(DISTINCT subtipo)
        FROM (
            SELECT *, unnest(
                [strftime(_source_period, '%Y-%m'), strftime(_source_period, '%Y'), 'all']) AS span
            FROM incidents_raw)
        GROUP BY 1"""
    pairs = zip(
        sorted(collect_tuples(result)),
        sorted(collect_tuples(run_sql(exact_sql, data_dir))),
        strict=True,
    )
    for estimated, exact in pairs:
        assert estimated[:2] == exact[:2]
        assert all(
            abs(a - b) <= max(3, 0.05 * b) for a, b in zip(estimated[2:], exact[2:])
        )


@parametrize_queries("high_demand_classifier")
def test_classifier_scores_every_test_row_and_beats_base_rate(result, data_dir):
    test_set_sql = f"""
        SELECT canton_codigo, fecha, horizon, target_date, label
        FROM ({HIGH_DEMAND_LABELS}) WHERE split = 'test'"""
    assert_matches_sql(result.drop_columns("probability"), test_set_sql, data_dir)
    base_rates_sql = f"""
        SELECT horizon, avg(label) FROM ({HIGH_DEMAND_LABELS}) WHERE split = 'train' GROUP BY 1"""
    base_rates = dict(collect_tuples(run_sql(base_rates_sql, data_dir)))

    for horizon, pdf in result.to_pandas().groupby("horizon"):
        assert pdf.probability.between(0, 1).all()
        n_positives = pdf.label.sum()
        n_negatives = (1 - pdf.label).sum()
        if min(n_positives, n_negatives) >= 500:
            mean_rank = pdf.probability.rank()[pdf.label == 1].mean()
            assert (mean_rank - (n_positives + 1) / 2) / n_negatives >= 0.6
            brier_score = np.mean((pdf.probability - pdf.label) ** 2)
            assert brier_score < np.mean((base_rates[horizon] - pdf.label) ** 2)


@parametrize_queries("high_demand_score_latest")
def test_latest_scores_rank_every_canton(result, data_dir):
    latest_day_sql = f"""
        WITH panel AS ({incident_sql.CANTON_DAY_PANEL}),
        today AS (
            SELECT canton_codigo, unnest([3, 7]) AS horizon, fecha FROM panel
            WHERE fecha = (SELECT max(fecha) FROM panel))
        SELECT today.*, fecha + horizon AS target_date, p90
        FROM today LEFT JOIN ({HIGH_DEMAND_THRESHOLDS}) t
            ON t.canton_codigo = today.canton_codigo AND dia_semana = isodow(fecha + horizon)"""
    assert_matches_sql(
        result.drop_columns(["probability", "risk_rank"]), latest_day_sql, data_dir
    )
    for _, pdf in result.to_pandas().groupby("horizon"):
        sorted_pdf = pdf.sort_values(
            ["probability", "canton_codigo"], ascending=[False, True]
        )
        assert sorted_pdf.probability.between(0, 1).all()
        assert list(sorted_pdf.risk_rank) == list(range(1, len(pdf) + 1))


@parametrize_queries("canton_volume_forecast")
def test_forecast_covers_every_test_row_and_beats_naive_baseline(result, data_dir):
    test_set_sql = f"""
        SELECT canton_codigo, fecha, horizon, fecha + horizon AS target_date,
            n_emergencias AS n_today, n_target
        FROM (
            SELECT *, unnest([3, 7]) AS horizon, unnest([n_t_mas_3, n_t_mas_7]) AS n_target
            FROM ({incident_sql.CANTON_DAY_PANEL}))
        WHERE fecha > '2025-06-30' AND n_target IS NOT NULL"""
    assert_matches_sql(result.drop_columns("forecast"), test_set_sql, data_dir)
    pdf = result.to_pandas()
    assert pdf.forecast.between(0, math.inf, inclusive="left").all()
    mse = np.mean((pdf.forecast - pdf.n_target) ** 2)
    assert mse < np.mean((pdf.n_today - pdf.n_target) ** 2)


@parametrize_queries("subtype_recategorization_map")
def test_each_retired_subtype_has_one_later_successor(result):
    pdf = result.to_pandas()
    assert not pdf.duplicated(["servicio_id", "retired_subtipo"]).any()
    assert (pdf.retired_last_period < pdf.successor_first_period).all()
    retired_keys = set(zip(pdf.servicio_id, pdf.retired_subtipo))
    assert retired_keys.isdisjoint(zip(pdf.servicio_id, pdf.current_subtipo))


@parametrize_queries("subtype_comparable_series")
def test_relabelling_preserves_incident_counts_per_month_and_service(result, data_dir):
    totals = Counter()
    for period, service, _, n_incidents, n_relabelled in collect_tuples(result):
        assert 0 <= n_relabelled <= n_incidents
        totals[period, service] += n_incidents
    silver_sql = (
        f"WITH {incident_sql.LAYERS} SELECT source_period, servicio_id FROM silver"
    )
    assert totals == Counter(collect_tuples(run_sql(silver_sql, data_dir)))


@parametrize_queries("trips_warehouse_checks")
def test_trip_warehouse_checks_match_reference_quality_suite(result, data_dir):
    actual = set(collect_tuples(result.drop_columns(["test_order", "severity"])))
    assert actual.issuperset(
        collect_tuples(run_sql(trip_sql.TRIPS_QUALITY_SUITE, data_dir))
    )
    assert ("raw", "layers_reconcile", "_source_period", 0, True) in actual


@parametrize_queries("incidents_warehouse_checks")
def test_incident_warehouse_checks_match_reference_quality_suite(result, data_dir):
    actual = set(collect_tuples(result.drop_columns(["layer", "column_name"])))
    assert actual.issuperset(
        collect_tuples(run_sql(incident_sql.INCIDENTS_QUALITY_SUITE, data_dir))
    )


@parametrize_queries("high_demand_model_report")
def test_model_report_aggregates_backtest_by_horizon(result, data_dir):
    totals_sql = f"""
        SELECT horizon, sum(true_positives + false_positives + false_negatives + true_negatives),
            sum(true_positives + false_negatives), sum(true_positives + false_positives),
            sum(true_positives)
        FROM ({HIGH_DEMAND_BASELINE_BACKTEST}) GROUP BY 1"""
    assert_rows(result.select(range(5)), collect_tuples(run_sql(totals_sql, data_dir)))


@parametrize_queries("incidents_year_rollover")
def test_panel_includes_all_incidents_after_calendar_extension(result, data_dir):
    yearly_sql = f"""
        WITH {incident_sql.LAYERS}
        SELECT canton_codigo, year(fecha), count(*) FROM silver GROUP BY ALL"""
    fact_counts = {
        (canton, year): n
        for canton, year, n in collect_tuples(run_sql(yearly_sql, data_dir))
    }
    population_pdf = run_sql(
        POPULATION_TABLE_BUILD.replace("2026", "2027"), data_dir
    ).to_pandas()
    population = (
        population_pdf.groupby(["canton_codigo", "anio"]).poblacion.max().to_dict()
    )
    for run, calendar_years in ((1, range(2023, 2026)), (2, range(2023, 2028))):
        rows = {
            (r["canton_codigo"], r["anio"]): r
            for r in result.to_pylist()
            if r["run"] == run
        }
        assert rows.keys() >= fact_counts.keys()
        assert {year for _, year in rows} == {
            *calendar_years,
            *(year for _, year in fact_counts),
        }
        for key, row in rows.items():
            assert row["fact_rows"] == fact_counts.get(key, 0)
            assert row["outside_calendar"] == (
                0 if key[1] in calendar_years else row["fact_rows"]
            )
            assert row["published"] == all(
                year in calendar_years for _, year in fact_counts
            )
            assert row["panel_incidents"] == (
                row["fact_rows"] if row["published"] else 0
            )
            assert run == 1 or row["poblacion"] == population.get(key)
